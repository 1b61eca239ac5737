"""Approximate nearest neighbours with randomly rotated one-bit codes.

After a random rotation a vector is kept as the signs of its components, its
length and the inner product of its direction with its code.  From these an
unbiased estimate of the inner product with any query follows, with an error
that is small with known probability.  Only vectors whose estimate plus error
reaches the best found so far are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm import vectors as blocked
from seatwise.session import ship_package

#: Errors beyond this many standard deviations are not reckoned with.
CONFIDENCE = 3.0


def rotation(size: int, seed: int = 17) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """Packed signs of rotated vectors with their correction scalars."""

    def __init__(self, x: np.ndarray, turn: np.ndarray):
        turned = x @ turn
        self.size = x.shape[1]
        self.length = np.linalg.norm(x, axis=1)
        self.packed = np.packbits(turned > 0, axis=1)
        self.fit = np.abs(turned).sum(axis=1) / np.sqrt(self.size) / self.length

    def estimate(self, turned_query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with a rotated query, and the error bounds."""
        # Eight signs at a time: what each of the 256 bytes adds up to.
        padded = np.zeros(self.packed.shape[1] * 8)
        padded[:self.size] = turned_query
        signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
        tables = signs @ padded.reshape(-1, 8).T
        total = sum(tables[self.packed[:, i], i] for i in range(self.packed.shape[1]))
        error = np.sqrt(np.maximum(1 - self.fit ** 2, 0) / max(1, self.size - 1)) / self.fit
        return total / np.sqrt(self.size) / self.fit * self.length, CONFIDENCE * error * self.length * np.linalg.norm(turned_query)


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for
    each query among all other rows, ties to the smaller vec_id.

    ``is_query`` is a condition on the rows.  Vectors that are null, empty, zero or
    hold null or non-finite components take no part; vectors of different
    length do not meet.  Repeated rows of an id count as rows, but never match their own id."""
    ship_package(vectors.sparkSession)
    rows = blocked.usable(vectors, zero=False)
    n, q = rows.select(F.count("*"), F.count_if(is_query)).first()
    queries = rows.where(is_query).withColumn("qb", blocked.blocks(q, blocked.QUERY_BLOCK))
    data = rows.withColumn("vb", blocked.blocks(n, blocked.VECTOR_BLOCK))
    parts = lambda m, size: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, -(-m // size)) - 1).cast("long")))
    queries = queries.withColumn("vb", parts(n, blocked.VECTOR_BLOCK))
    data = data.withColumn("qb", parts(q, blocked.QUERY_BLOCK))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            size = left.column("size")[0].as_py()
            asked, x = blocked.matrix(left.column("v"), size), blocked.matrix(right.column("v"), size)
            ids, turn = right.column("vec_id").to_numpy(), rotation(size)
            codes = Codes(x, turn)
            for query, v in zip(left.column("vec_id").to_pylist(), asked):
                about, error = codes.estimate(v @ turn)
                other = ids != query
                low = np.where(other, about - error, -np.inf)
                # At least k vectors reach the k-th highest lower bound.
                bar = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                near = np.flatnonzero(other & (about + error >= bar))
                scores = (x[near] * v).sum(axis=1)
                for i in blocked.best(ids[near], scores, k):
                    found.append((query, int(ids[near[i]]), float(scores[i])))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ("size", "qb", "vb")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    return ranked(found, k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, numbered from 1."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
