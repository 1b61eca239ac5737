"""Parquet table readers with explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise import schema
from seatwise.session import ship_package


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    ship_package(spark)
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    ``root`` may be a landing folder holding many parquet files of the table,
    or a folder holding ``{name}.parquet`` as a single file."""
    ship_package(spark)
    reader = spark.readStream.schema(schema.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(spark, root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A landing folder ``root/name/`` when there is one, else the single file
    ``root/name.parquet`` (as a glob, which the file source accepts)."""
    folder = f"{root.rstrip('/')}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return folder
    return f"{root.rstrip('/')}/{name}[.]parquet"
