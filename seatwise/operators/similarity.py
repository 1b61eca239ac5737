"""Near-duplicate texts (MinHash with banding) and repost clusters (connected
components), both without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.text import casefold
from seatwise.operators.components import connected_components
from seatwise.session import checkpoint_root

_PRIME = (1 << 31) - 1


def word_set(c) -> Column:
    """Distinct case-folded runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(casefold(c), F.lit(r"(?U)[\p{L}\p{N}]+"), 0))


def _coefficients(n: int, seed: int):
    import random

    rnd = random.Random(seed)
    return [rnd.randrange(1, _PRIME) for _ in range(n)], [rnd.randrange(0, _PRIME) for _ in range(n)]


def _minhash_udf(a: list[int], b: list[int]):
    av = np.asarray(a, dtype=np.int64)[:, None]
    bv = np.asarray(b, dtype=np.int64)[:, None]

    @F.pandas_udf("array<long>")
    def minhash(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            hv = np.asarray(h, dtype=np.int64)[None, :]
            out.append(((av * hv + bv) % _PRIME).min(axis=1))
        return pd.Series(out)

    return minhash


def signatures(docs: DataFrame, bands: int, rows: int, seed: int = 7) -> DataFrame:
    """MinHash signature (``bands * rows`` universal hashes) of each (k, w) word set.

    Words are hashed natively; the minimum of every hash function over a
    document's words is one vectorised NumPy reduction per document, in
    Arrow batches inside Spark tasks."""
    a, b = _coefficients(bands * rows, seed)
    hashed = F.transform("w", lambda x: F.xxhash64(x).bitwiseAND(F.lit(_PRIME)))
    return docs.select("k", _minhash_udf(a, b)(hashed).alias("sig"))


def near_duplicates(docs: DataFrame, key: str, text: str, threshold: float = 0.7,
                    bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (key_a < key_b) whose word sets have Jaccard >= ``threshold``.

    Documents with identical word sets are collapsed first, so a large group
    of copies costs one signature; LSH then runs over the distinct sets.
    Candidates share one band of the signature; with 20 bands of 5 rows a pair
    at Jaccard 0.9 is missed with probability below 1e-7, while a pair at 0.05
    becomes a candidate with probability about 6e-6.  Every candidate is
    verified with its exact Jaccard similarity; only then are the sets
    expanded back into key pairs, which is the output itself."""
    d = docs.select(F.col(key).alias("doc"), F.array_sort(word_set(F.col(text))).alias("w")) \
        .where(F.size("w") > 0).withColumn("k", F.sha2(F.array_join("w", "\u0001"), 256))
    members = d.select("k", "doc")
    sets = d.groupBy("k").agg(F.first("w").alias("w"))
    # Distinct word sets are used three times below; keep them once in the shared folder.
    checkpoint_root(sets.sparkSession)
    sets = sets.checkpoint(eager=True)
    sig = signatures(sets, bands, rows)
    banded = sig.select("k", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                                      lambda j: F.xxhash64(F.slice("sig", j * rows + 1, rows))))
                        .alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.k") < F.col("b.k"))).select(F.col("a.k").alias("ka"), F.col("b.k").alias("kb")).distinct()
    wa = sets.select(F.col("k").alias("ka"), F.col("w").alias("wa"))
    wb = sets.select(F.col("k").alias("kb"), F.col("w").alias("wb"))
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    similar = cand.join(wa, "ka").join(wb, "kb").select("ka", "kb", sim.alias("similarity")) \
        .where(F.col("similarity") >= threshold)
    across = similar.join(members.select(F.col("k").alias("ka"), F.col("doc").alias("da")), "ka") \
        .join(members.select(F.col("k").alias("kb"), F.col("doc").alias("db")), "kb") \
        .select(F.least("da", "db").alias("ka"), F.greatest("da", "db").alias("kb"), "similarity")
    same = members.alias("m1").join(members.alias("m2"), (F.col("m1.k") == F.col("m2.k"))
                                    & (F.col("m1.doc") < F.col("m2.doc"))) \
        .select(F.col("m1.doc").alias("ka"), F.col("m2.doc").alias("kb"), F.lit(1.0).alias("similarity"))
    return across.unionByName(same)


def grouped_components(edges: DataFrame) -> DataFrame:
    """(node, component) where every group of ``edges`` (node, group) links all its nodes.

    A group links its nodes through its smallest one, never pair by pair.
    Nodes that share no group with another are left out."""
    centre = edges.groupBy("group").agg(F.min("node").alias("centre"))
    return connected_components(edges.join(centre, "group"), "node", "centre")
