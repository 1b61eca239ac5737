"""Blocks of vectors for searches of stated queries against all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, VECTOR_BLOCK = 1024, 32768


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """(vec_id, v, size): vectors without null or non-finite components, as doubles."""
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", v.alias("v"), F.size("embedding").alias("size")).where(sound & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    return rows if zero else rows.where(F.exists("v", lambda x: x != 0))


def blocks(n: int, size: int, key: str = "vec_id") -> Column:
    """The block of each row, so that blocks hold about ``size`` of ``n`` rows."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-n // size))))


def matrix(lists: pa.ChunkedArray, size: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
