"""Exact top-k by inner product with a uniform threshold, in three phases.

The components are split into groups, and each group has its own list of
partial scores.  First every list gives its best entries; the k-th highest
full score among them is a safe cutoff, since k vectors reach it.  A vector that
reaches the cutoff must have a partial score of at least cutoff / lists in some
list, so second every list gives all entries from there on.  Last the full
scores of these settle the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm import vectors as blocked
from seatwise.llm.nearest import ranked
from seatwise.llm.work_tables import stored
from seatwise.session import ship_package

GROUPS = 2
#: Queries and vectors that meet in one task; every vector is sent once for each block of queries.
BLOCK = 16384
#: Queries that are multiplied with a block of vectors at a time.
TOGETHER = 64


def exact_top(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, groups: int = GROUPS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of
    each query with all other rows, ties to the smaller vec_id.

    Components count as floor(scale * x).  Vectors that are null, empty or hold null
    or non-finite components take no part; zero vectors do.  Vectors of different
    length do not meet; repeated rows count as rows, but never match their own id."""
    ship_package(vectors.sparkSession)
    rows = blocked.usable(vectors, zero=True).withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    rows = stored(rows, "integer-vectors")
    n, q = rows.select(F.count("*"), F.count_if(is_query)).first()
    upto = lambda m: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
    width = F.ceil(F.col("size") / groups).cast("int")
    part = F.slice("v", F.col("g").cast("int") * width + 1, width)
    data = rows.withColumn("vb", blocked.blocks(n, BLOCK)).withColumn("qb", upto(max(1, -(-q // BLOCK))))
    lists = data.withColumn("g", upto(groups)).select("vec_id", "size", "g", "qb", "vb", part.alias("part")).where(F.size("part") > 0)
    queries = rows.where(is_query).withColumn("qb", blocked.blocks(q, BLOCK))

    def entries(left: pa.Table, right: pa.Table) -> pa.Table:
        """From one list the ids of the best k of each query, or of all from its ``bar`` on."""
        found: list[np.ndarray] = []
        if len(left) and len(right):
            width = len(right.column("part")[0])
            x = blocked.matrix(right.column("part"), width).astype(np.float64).T
            asked = blocked.matrix(left.column("part"), width).astype(np.float64)
            ids, own, bars = (t.to_numpy() for t in (right.column("vec_id"), left.column("vec_id"), left.column("bar")))
            for i in range(0, len(asked), TOGETHER):
                # Whole numbers, exact in doubles.
                for scores, query, bar in zip(asked[i:i + TOGETHER] @ x, own[i:], bars[i:]):
                    scores[ids == query] = -np.inf
                    if np.isfinite(bar):
                        found.append(ids[scores >= bar])
                    else:
                        top = np.argpartition(scores, -k)[-k:] if len(ids) > k else np.arange(len(ids))
                        found.append(ids[top[scores[top] > -np.inf]])
        rows = left.slice(0, len(found))
        return pa.table({"query_id": rows.column("vec_id").cast(pa.int64()), "size": rows.column("size"), "qb": rows.column("qb"),
                         "vb": rows.column("vb"), "ids": pa.array(found, pa.list_(pa.int64()))})

    def settle(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best k by full score among the ids that the lists have given for each query."""
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, dtype=np.int64),) * 3]
        if len(left) and len(right):
            size = left.column("size")[0].as_py()
            x, ids = blocked.matrix(right.column("v"), size).astype(np.float64), right.column("vec_id").to_numpy()
            known, place = np.unique(ids, return_inverse=True)
            for query, v, given in zip(left.column("query_id").to_pylist(), blocked.matrix(left.column("w"), size), left.column("ids")):
                listed = np.zeros(len(known), dtype=bool)
                listed[np.searchsorted(known, given.values.to_numpy())] = True
                rows = np.flatnonzero(listed[place])
                scores = x[rows] @ v.astype(np.float64)
                best = blocked.best(ids[rows], scores, k)
                found.append((np.full(len(best), query), ids[rows[best]], scores[best].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)))))

    def search(asked: DataFrame) -> DataFrame:
        """The k highest full scores of each query among what its lists give."""
        sides = asked.withColumn("g", upto(groups)).select("vec_id", "size", "g", "qb", part.alias("part"), "bar") \
            .where(F.size("part") > 0).withColumn("vb", upto(max(1, -(-n // BLOCK))))
        sides = sides.toDF(*sides.columns)  # both sides come from one table
        keys = ("size", "g", "qb", "vb")
        given = sides.groupBy(*keys).cogroup(lists.groupBy(*keys)) \
            .applyInArrow(entries, "query_id long, size int, qb long, vb long, ids array<long>")
        # One row for each query and block, with no more ids than the block has vectors.
        given = given.groupBy("query_id", "size", "qb", "vb").agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
        given = given.join(queries.select(F.col("vec_id").alias("query_id"), "size", F.col("v").alias("w")), ["query_id", "size"])
        keys = ("size", "qb", "vb")
        return ranked(given.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(settle, "query_id long, vec_id long, score long"), k)

    first = search(queries.withColumn("bar", F.lit(float("-inf"))))
    # With fewer than k found there is no cutoff, and every entry is sent.
    cutoff = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    # Short vectors fill fewer lists than there are groups.
    bar = F.when(F.col("n") >= k, F.col("low") / F.ceil(F.col("size") / width)).otherwise(F.lit(-1e300))
    second = queries.join(cutoff, queries.vec_id == cutoff.query_id, "left").withColumn("bar", F.coalesce(bar, F.lit(-1e300)))
    return search(second)
