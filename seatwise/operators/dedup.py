"""Keep one row per key by a sequence column.

Both are sort aggregations with a map-side partial step, so a key repeated
millions of times is reduced inside each map task before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep(df: DataFrame, keys: list[str], seq: str, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    picker = F.max_by if latest else F.min_by
    row = picker(F.struct(*[F.col(c) for c in rest]), F.col(seq)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def dedup_first(df: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """The whole earliest row per key."""
    return _keep(df, keys, seq, latest=False)


def dedup_last(df: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """The whole latest row per key, even if that row is a failure."""
    return _keep(df, keys, seq, latest=True)


def distinct_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for keys whose rows are verbatim copies."""
    return df.dropDuplicates(keys)
