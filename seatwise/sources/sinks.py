"""Writers: result CSV text exactly as published, per-run CSV files, and the
snapshot table partitioned by city and run time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schema
from seatwise.functions.text import slugify
from seatwise.functions.time import format_compact, format_datetime
from seatwise.session import scratch_path


def csv_field(c: Column, dtype) -> Column:
    """One CSV field: null empty; quoted with inner quotes doubled when needed."""
    if isinstance(dtype, T.TimestampNTZType):
        s = format_datetime(c)
    elif isinstance(dtype, T.DoubleType):
        # Plain digits also from ten million on, where a cast writes an exponent.
        plain = F.regexp_replace(c.cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")
        s = F.when(F.abs(c) >= 1e7, plain).otherwise(c.cast("string"))
    else:
        s = c.cast("string")
    needs = s.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(s), F.lit(""))


def csv_line(layout: list[str]) -> Column:
    types = {h: t for _, h, t in schema.RESULT_COLUMNS}
    names = {h: n for n, h, _ in schema.RESULT_COLUMNS}
    return F.concat_ws(",", *[csv_field(F.col(names[h]), types[h]) for h in layout])


def render_csv(ranked: DataFrame, layout: list[str] = schema.LAYOUT_CURRENT) -> DataFrame:
    """One row per run: its file name and CSV text (BOM, header, LF line ends)."""
    lines = ranked.select("run_id", "rank", "search_city", "scraped_at", csv_line(layout).alias("line"))
    per_run = lines.groupBy("run_id").agg(
        F.first("search_city").alias("search_city"), F.first("scraped_at").alias("scraped_at"),
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_lines"))
    header = "﻿" + ",".join(layout) + "\n"
    body = F.array_join(F.transform("_lines", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    name = F.concat(F.lit("lowongan_magang_"), slugify("search_city"), F.lit("_"),
                    format_compact("scraped_at"), F.lit(".csv"))
    return per_run.select("run_id", name.alias("file_name"), F.concat(F.lit(header), body).alias("csv"),
                          slugify("search_city").alias("city_slug"))


def csv_names(stamps: DataFrame) -> DataFrame:
    """(run_id, city_slug, file_name) of every run's CSV file.  Of runs that share a
    city and second, all but the first carry their id in the name."""
    named = stamps.select("run_id", F.coalesce(F.nullif(slugify("search_city"), F.lit("")), F.lit("unknown")).alias("city_slug"),
                          F.coalesce(format_compact("scraped_at"), F.lit("unknown")).alias("_stamp"))
    first = named.groupBy("city_slug", "_stamp").agg(F.min("run_id").alias("_first"))
    apart = F.when(F.col("run_id") == F.col("_first"), "").otherwise(F.concat(F.lit("_"), F.col("run_id")))
    return named.join(first, ["city_slug", "_stamp"]).select(
        "run_id", "city_slug", F.concat(F.lit("lowongan_magang_"), "city_slug", F.lit("_"), "_stamp", apart, F.lit(".csv")).alias("file_name"))


def _header(layout: list[str]) -> str:
    return "\ufeff" + ",".join(layout)


def write_csv_files(ranked: DataFrame, stamps: DataFrame, out_dir: str, layout: list[str] = schema.LAYOUT_CURRENT) -> int:
    """Write each run's ranked rows as one CSV file ``out_dir/{city slug}/{file name}``
    and leave files of other runs alone.  Returns how many files were written.

    Rows are sorted by file and rank over all tasks, so no run is gathered into
    one value; the parts of a run that was cut between tasks are joined in order."""
    lines = ranked.select("run_id", "rank", csv_line(layout).alias("value"))
    header = lines.select("run_id").distinct().select("run_id", F.lit(0).cast("long").alias("rank"), F.lit(_header(layout)).alias("value"))
    return _write_sorted(lines.unionByName(header).join(csv_names(stamps), "run_id"), out_dir)


def write_search_lists(lists: DataFrame, out_dir: str) -> int:
    """Write each search's ranked listings as ``out_dir/searches/{search_id}.csv`` in rank
    order, and return how many files were written.  Other files stay as they are."""
    fields = [f for f in lists.schema if f.name != "search_id"]
    value = F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in fields])
    lines = lists.select("search_id", "rank", value.alias("value"))
    header = lines.select("search_id").distinct().select("search_id", F.lit(0).cast("long").alias("rank"), F.lit(_header([f.name for f in fields])).alias("value"))
    return _write_sorted(lines.unionByName(header).withColumns({
        "city_slug": F.lit("searches"), "file_name": F.concat("search_id", F.lit(".csv"))}), out_dir)


def _write_sorted(rows: DataFrame, out_dir: str) -> int:
    """One file ``out_dir/{city_slug}/{file_name}`` of each file's lines ``value`` by ``rank``."""
    spark = rows.sparkSession
    parts, order = scratch_path(spark, "csv"), ["city_slug", "file_name", "rank"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("value", "city_slug", "file_name") \
        .write.option("lineSep", "\n").partitionBy("city_slug", "file_name").text(parts)
    return join_parts(spark, parts, out_dir)


def withdraw_csv_files(runs: DataFrame, stamps: DataFrame, out_dir: str, layout: list[str] = schema.LAYOUT_CURRENT) -> None:
    """Leave only the header in the files of ``runs`` that were published before."""
    spark = runs.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for r in csv_names(stamps).join(runs.select("run_id").distinct(), "run_id").toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{r['city_slug']}/{r['file_name']}")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            stream = fs.create(path, True)
            stream.write(bytearray((_header(layout) + "\n").encode()))
            stream.close()


def join_parts(spark, parts: str, out_dir: str) -> int:
    """Give every ``parts/{x}={folder}/{y}={name}/`` its one file ``out_dir/{folder}/{name}``.

    Only file names pass through the driver; contents are copied from file to file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs, to = Path(parts).getFileSystem(conf), Path(out_dir).getFileSystem(conf)
    plain = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    value = lambda status: plain(status.getPath().getName().split("=", 1)[1])
    folders = lambda path: [s for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName()]

    def publish(task: tuple) -> None:
        source, target = task
        files = sorted((s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
        stream = to.create(target, True)
        try:
            for file in files:
                part = fs.open(file)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, stream, conf, False)
                finally:
                    part.close()
        finally:
            stream.close()

    tasks = [(name.getPath(), Path(Path(out_dir, value(slug)), value(name)))
             for slug in folders(Path(parts)) for name in folders(slug.getPath())]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(publish, tasks))
    return len(tasks)


def write_partitions(df: DataFrame, table_dir: str, partition_cols: list[str], small: bool = False) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite); other
    partitions, and readers of them, are untouched.  Rows of a partition are
    brought together, but a large one is spread over several tasks.

    With ``small`` partitions of a few rows it is their number that costs time:
    they are dealt out evenly, however little data they hold."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(n, *partition_cols) if small else df.hint("rebalance", *partition_cols)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(table_dir)
