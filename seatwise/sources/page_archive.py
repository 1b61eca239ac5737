"""An archive of saved pages, and the manifest that says what each page is.

Pages are stored under names of their own and carry no other facts; run, URL,
attempt, time and error of every fetch stand in the manifest.  Pages can so be
renamed or moved between archives, and both directions can be audited."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schema
from seatwise.session import ship_package

PAGES = "page string, body string"
FETCH = [c for c in schema.CAPTURES.names if c not in ("html", "text")]
MANIFEST = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.CAPTURES.fields if f.name in FETCH) + ", html_page string, text_page string"


def save_pages(captures: DataFrame, folder: str) -> None:
    """Write the pages of all captures below ``folder/pages`` and their manifest to
    ``folder/manifest``.  A redelivered capture is saved once; a fetch without a
    body has an entry but no page."""
    name = lambda c, end: F.when(F.col(c).isNotNull(), F.concat_ws("-", "capture_id", F.lit(end)))
    entries = captures.select(*FETCH, name("html", "page.html").alias("html_page"), name("text", "page.txt").alias("text_page"))
    entries.dropDuplicates(["capture_id"]).write.mode("overwrite").parquet(os.path.join(folder, "manifest"))
    saved = F.explode(F.array(F.struct(name("html", "page.html").alias("page"), F.col("html").alias("body")),
                              F.struct(name("text", "page.txt").alias("page"), F.col("text").alias("body")))).alias("p")
    # Copies of a page stay until reading, so that no page has to be shuffled here.
    captures.select(saved).select("p.*").where(F.col("page").isNotNull()).write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(folder, "pages"))


def load_archive(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The pages (page, body) and the manifest of an archive."""
    ship_package(spark)
    return spark.read.schema(PAGES).parquet(os.path.join(folder, "pages")), spark.read.schema(MANIFEST).parquet(os.path.join(folder, "manifest"))


def saved_captures(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """``captures`` rows from an archive.  A page that the manifest does not name is
    left out; a fetch whose pages are lost has an empty body."""
    named = manifest.select("capture_id", F.explode(F.array(F.struct(F.lit("html").alias("part"), F.col("html_page").alias("page")),
                                                            F.struct(F.lit("text").alias("part"), F.col("text_page").alias("page")))).alias("p")) \
        .select("capture_id", "p.*").where(F.col("page").isNotNull())
    body = lambda part: F.first(F.when(F.col("part") == part, F.col("body")), ignorenulls=True).alias(part)
    bodies = pages.join(named, "page").groupBy("capture_id").agg(body("html"), body("text"))
    return manifest.join(bodies, "capture_id", "left").select(*schema.CAPTURES.names)


def unnamed_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Names of saved pages that no manifest entry mentions, for quarantine."""
    return pages.select("page").distinct().join(_names(manifest).select("page"), "page", "left_anti")


def missing_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """(capture_id, page) of manifest entries whose saved page is not in the archive."""
    return _names(manifest).join(pages.select("page").distinct(), "page", "left_anti").select("capture_id", "page")


def _names(manifest: DataFrame) -> DataFrame:
    return manifest.select("capture_id", F.explode(F.array("html_page", "text_page")).alias("page")).where(F.col("page").isNotNull())
