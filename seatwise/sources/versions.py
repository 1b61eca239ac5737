"""Parquet tables that stay whole for readers while partitions are replaced.

Every write goes to a folder of its own, and a small index then names the
folder that each partition is to be read from.  A pointer file names the
current index and is swapped last, in one rename.  Readers that started before
go on with the old index, whose files are still there.  One writer at a time."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, *parts: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The name of the newest complete version, or None for a new table."""
    path, fs = _path(spark, table_dir, "CURRENT")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _point_to(spark: SparkSession, table_dir: str, version: str) -> None:
    jvm = spark.sparkContext._jvm
    fresh, fs = _path(spark, table_dir, f"CURRENT-{version}")
    stream = fs.create(fresh)
    stream.writeUTF(version)
    stream.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(_path(spark, table_dir, "CURRENT")[0]), replace)


def replace_partitions(df: DataFrame, table_dir: str, keys: list[str]) -> str:
    """Replace the partitions that ``df`` holds and keep all others; returns the new version."""
    spark = df.sparkSession
    before, version = current_version(spark, table_dir), uuid.uuid4().hex
    data = os.path.join(table_dir, "data", f"version={version}")
    df.hint("rebalance", *keys).write.partitionBy(*keys).parquet(data)
    written = spark.read.schema(df.schema).option("basePath", data).parquet(data).select(*keys).distinct().withColumn("version", F.lit(version))
    if before:
        old = spark.read.schema(written.schema).parquet(os.path.join(table_dir, "index", before))
        same = [old[k].eqNullSafe(written[k]) for k in keys]
        written = written.unionByName(old.join(written, same, "left_anti"))
    written.write.parquet(os.path.join(table_dir, "index", version))
    _point_to(spark, table_dir, version)
    return version


def read_version(spark: SparkSession, table_dir: str, keys: list[str], columns: str, version: str | None = None) -> DataFrame:
    """The table as of ``version``, by default the current one; ``columns`` are those written."""
    version = version or current_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(columns + ", version string").parquet(os.path.join(table_dir, "data"))
    index = spark.read.parquet(os.path.join(table_dir, "index", version)).select("version", *keys)
    same = [rows[k].eqNullSafe(index[k]) for k in ["version", *keys]]
    return rows.join(index, same, "left_semi").drop("version")
