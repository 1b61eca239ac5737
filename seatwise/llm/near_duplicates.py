"""Near-duplicate documents: SuperMinHash, banding, exact checks, components.

Texts with equal shingle sets are one class from the start.  Classes that share
a band of their signature are candidates.  In a first pass each is compared
with one class of the bucket only, which already joins large groups of copies;
the second pass compares just those that are still apart.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.shingles import mix, shingle_sets, super_min_hash
from seatwise.llm.work_tables import stored, with_keys
from seatwise.operators.components import connected_components
from seatwise.session import ship_package

#: Signature cells, number of bands and cells in each.  Two sets at similarity
#: 0.8 share no band with probability 5e-8.
CELLS, BANDS, BAND = 256, 32, 4
#: Each set is dealt over this many places, and a bit tells whether a place got an
#: odd number.  Every place where two sets differ holds a shingle that only one
#: of them has, so the number of such places never exceeds that of these shingles.
PLACES = 2048
SKETCH_WORDS = PLACES // 64


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, size, set_id, sketch, bands) of each document's set of shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            for at in range(0, len(sets), 1000):
                part = sets[at:at + 1000]
                cells = super_min_hash(part, CELLS)
                bands = mix(cells[:, :BANDS * BAND]).reshape(len(part), BANDS, BAND)
                bands = mix((bands * np.arange(3, 2 * BAND + 3, 2, dtype=np.uint64)).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                odd = [np.bincount((s & np.uint64(PLACES - 1)).astype(np.int64), minlength=PLACES) & 1 for s in part]
                sketch = np.packbits(np.array(odd, dtype=np.uint8), axis=1).view(np.int64)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
                         for x in (sketch, bands.view(np.int64))]
                names = pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in part], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + 1000], pa.array([len(s) for s in part], pa.int64()), names, *lists],
                                                 ["doc_id", "size", "set_id", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, size long, set_id binary, sketch array<long>, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "items"])

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    sets = stored(with_keys(docs.select("doc_id", "text"), stored(wanted, "wanted"), "doc_id").dropDuplicates(["doc_id"])
                  .mapInArrow(gather, "doc_id long, items binary"), "shingle-sets")
    a, b = (sets.select(F.col("doc_id").alias(k), F.col("items").alias(f"items_{k}")) for k in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").where(similar("items_a", "items_b")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` hundredths.  ``component_id`` is the smallest
    doc_id that links lead to; ``kept`` marks the document that has it.  Null,
    empty and blank texts are linked with nothing, nor are rows without doc_id;
    repeated rows get the same answer."""
    ship_package(docs.sparkSession)
    signed = stored(signatures(docs, words), "signatures")
    classes = signed.where("size > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = signed.select("doc_id", "size", "set_id")
    heads = signed.join(classes.select("doc_id"), "doc_id", "left_semi").where("size > 0").dropDuplicates(["doc_id"])
    buckets = stored(heads.select("doc_id", F.posexplode("bands").alias("band", "bucket")), "buckets")
    # Each bucket compares its members with one of them, another one in each bucket.
    first = buckets.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("other"), F.count("*").alias("n")).where("n > 1")
    pairs = buckets.join(first, "bucket").where("doc_id != other") \
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    links = stored(confirmed(stored(pairs, "first-pairs"), docs, words, percent), "first-links")
    groups = stored(connected_components(links), "groups")
    labelled = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = labelled.join(mixed.select("bucket"), "bucket").join(heads.select("doc_id", "size", "sketch", "bands"), "doc_id")
    side = lambda k: apart.select("bucket", "band", *[F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "component", "size", "bands")],
                                  *[F.coalesce(F.get("sketch", F.lit(i)), F.lit(0)).alias(f"sketch{i}_{k}") for i in range(SKETCH_WORDS)])
    one, two = side("a"), side("b")
    unlike = sum((F.bit_count(F.col(f"sketch{i}_a").bitwiseXOR(F.col(f"sketch{i}_b"))) for i in range(SKETCH_WORDS)), F.lit(0))
    # Both bounds hold for every pair that is similar enough: no link is lost here.
    likely = (F.col("size_a") * 100 >= F.col("size_b") * percent) & (F.col("size_b") * 100 >= F.col("size_a") * percent) \
        & (unlike * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
    # A pair may share many buckets; it comes up in the first of them only.
    likely &= F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) == one.band + 1
    rest = one.join(two, (one.bucket == two.bucket) & (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")) & likely) \
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    more = confirmed(stored(rest, "second-pairs"), docs, words, percent)
    # The first links are settled: only the groups that a further link joins are gone through again.
    group = lambda k, to: groups.select(F.col("node").alias(k), F.col("component").alias(to))
    between = more.join(group("a", "of_a"), "a", "left").join(group("b", "of_b"), "b", "left") \
        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between).toDF("group", "joined")
    of_class = classes.join(group("doc_id", "group"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")) \
        .join(joined, "group", "left").select("set_id", F.coalesce("joined", "group").alias("component_id"))
    return members.join(of_class, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
