"""Readers for saved files: captured pages kept as HTML or text files, and
published result CSV files, each turned into the table the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schema
from seatwise.operators.ordering import number_within
from seatwise.session import ship_package


def read_page_files(spark: SparkSession, path: str, run_id: str, kind: str = "list",
                    fmt: str = "html", manifest: DataFrame | None = None) -> DataFrame:
    """Saved pages of one run (one file per page) as ``captures`` rows.

    ``fmt`` is ``html`` (the markup) or ``text`` (rendered text).  The file
    name gives the page: files are numbered in name order as ``page_no`` for
    results pages or ``attempt`` 1 for listing pages; the capture time is the
    file's modification time and ``capture_id`` a stable hash of the path.
    ``manifest`` (name, url) says which address each file was saved from, which
    listing pages need to be matched with cards; without it the path stands for it."""
    ship_package(spark)
    raw = spark.read.text(path, wholetext=True) \
        .select("value", F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_modification_time").alias("mtime"))
    raw = raw.withColumn("name", F.regexp_extract("file_path", "([^/]+)$", 1))
    # Names are numbered by themselves: the pages stay where they are read.
    names = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file_path")) \
        .withColumn("name", F.regexp_extract("file_path", "([^/]+)$", 1))
    numbered = number_within(names, [], [F.col("name").asc(), F.col("file_path").asc()], "page_no")
    raw = raw.join(numbered.select("file_path", "page_no"), "file_path")
    url = F.col("file_path")
    if manifest is not None:
        raw = raw.join(manifest.select("name", F.col("url").alias("saved_from")), "name", "left")
        url = F.coalesce("saved_from", "file_path")
    page_no = F.col("page_no")
    body = F.col("value")
    out = raw.select(
        F.xxhash64("file_path").alias("capture_id"), F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"),
        url.alias("url"),
        (page_no if kind == "list" else F.lit(None)).cast("int").alias("page_no"),
        F.lit(None if kind == "list" else 1).cast("int").alias("attempt"),
        F.col("mtime").cast("string").cast("timestamp_ntz").alias("captured_at"),
        (body if fmt == "html" else F.lit(None)).cast("string").alias("html"),
        (body if fmt == "text" else F.lit(None)).cast("string").alias("text"),
        F.lit(None).cast("string").alias("error"))
    return out.select(*[f.name for f in schema.CAPTURES.fields])


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Published result CSV files under ``path`` as ``saved_files`` rows, ready
    for :func:`seatwise.sources.snapshots.load` (any of the three layouts)."""
    ship_package(spark)
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_modification_time").cast("string").cast("timestamp_ntz").alias("written_at"),
                      F.col("value").alias("content"))
