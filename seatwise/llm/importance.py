"""Draw documents so that the draw resembles target texts (importance resampling).

Hashed words and word pairs are counted over all documents and over all target
texts.  A document weighs as much more as its features are commoner in the
target; Gumbel noise from a hash of its id turns the highest scores into a
weighted draw without replacement, the same on every run.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.work_tables import stored
from seatwise.operators.ordering import number_within
from seatwise.session import ship_package

BUCKETS = 10_000
#: Texts are joined up to about this many bytes; a longer one is taken alone.
JOINED_BYTES = 1 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words up to this many bytes are hashed by table.
_SHORT = 48


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 by parts: what a byte adds when d bytes follow it, the value of n
    zero bytes, and what each byte of a value becomes when n more bytes follow."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(2 * _SHORT + 3)], dtype=np.uint32)
    crc = np.array([zlib.crc32(bytes([b])) for b in range(256)], dtype=np.uint32) ^ zeros[1]
    step = lambda x: (x >> np.uint32(8)) ^ crc[x & np.uint32(255)]
    adds = [crc]
    for _ in range(_SHORT):
        adds.append(step(adds[-1]))
    moved = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
    later = [np.stack(moved)]
    for _ in range(_SHORT + 1):
        later.append(step(later[-1]))
    return np.stack(adds), zeros, np.stack(later)


_ADDS, _ZEROS, _LATER = _tables()


def word_buckets(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words of each text, the text each feature is in, its bucket) for
    groups of the texts.  Features are the words and the pairs of neighbouring words."""
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size + len(texts[end] or b"") <= JOINED_BYTES):
            size += len(texts[end] or b"")
            end += 1
        part = [t or b"" for t in texts[row:end]]
        # A zero byte parts the texts: no word holds one.
        joined = b"\0".join(part).lower()
        spans = np.array([m.span() for m in _WORD.finditer(joined)], dtype=np.int64).reshape(-1, 2)
        begins = np.cumsum([0] + [len(t) + 1 for t in part[:-1]])
        starts, length = spans[:, 0], spans[:, 1] - spans[:, 0]
        text = np.searchsorted(begins, starts, side="right") - 1
        pair = np.flatnonzero(text[1:] == text[:-1])  # pairs across texts do not count
        yield row, np.bincount(text, minlength=len(part)), np.concatenate([text, text[pair]]), _buckets(joined, starts, length, pair)
        row = end


def _buckets(joined: bytes, starts: np.ndarray, length: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """CRC-32 modulo ``BUCKETS`` of every word, then of every pair joined by a space."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    short = np.minimum(length, _SHORT)
    first = np.cumsum(short) - short
    place = np.arange(int(short.sum())) - np.repeat(first, short)
    data = np.frombuffer(joined, dtype=np.uint8)[np.repeat(starts, short) + place]
    adds = np.bitwise_xor.reduceat(_ADDS[np.repeat(short, short) - 1 - place, data], first)
    a, b = adds[pair], short[pair + 1]
    moved = np.zeros(len(pair), dtype=np.uint32)
    for i in range(4):
        moved ^= _LATER[b + 1, i, (a >> np.uint32(8 * i)) & np.uint32(255)]
    both = moved ^ _ADDS[b, 32] ^ adds[pair + 1] ^ _ZEROS[short[pair] + 1 + b]
    out = np.concatenate([adds ^ _ZEROS[short], both])
    long = length > _SHORT
    if long.any():
        word = lambda i: joined[starts[i]:starts[i] + length[i]]
        for i in np.flatnonzero(long):
            out[i] = zlib.crc32(word(i))
        for i in np.flatnonzero(long[pair] | long[pair + 1]):
            out[len(starts) + i] = zlib.crc32(word(pair[i]) + b" " + word(pair[i] + 1))
    return out.astype(np.int64) % BUCKETS


def count_features(texts: DataFrame) -> DataFrame:
    """(bucket, n): how often features of each bucket occur in column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, _, bucket in word_buckets(batch.column(0).cast(pa.large_binary()).to_pylist()):
                total += np.bincount(bucket, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def feature_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    counts = []
    for texts in (docs, target):
        n = np.zeros(BUCKETS)
        for r in count_features(texts).collect():  # one row for each bucket at most
            n[r["bucket"]] = r["n"]
        counts.append(n)
    s, t = counts
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(text: Column | str, gains: np.ndarray) -> Column:
    """(n_words, n_features, weight) of each whole text: the floored mean gain of its features."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def mean_gain(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), dtype=np.int64)
        for row, words, text, bucket in word_buckets(texts.cast(pa.large_binary()).to_pylist()):
            at = slice(row, row + len(words))
            out[0, at] = words
            out[1, at] = np.bincount(text, minlength=len(words))
            gained = np.zeros(len(words), dtype=np.int64)
            np.add.at(gained, text, gains[bucket])
            out[2, at] = gained // np.maximum(out[1, at], 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_words", "n_features", "weight"])

    return mean_gain(text)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document's n_features, weight, score and rank among those drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    rounded down; the others have a null rank.  Ties go to the smaller doc_id.
    Null and empty texts have no features and weigh 0.  Repeated rows are
    separate documents.  Returns doc_id, n_features, weight, score, rank."""
    ship_package(docs.sparkSession)
    gains = feature_gains(docs, target)
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296)))
    scored = docs.select("doc_id", weigh("text", gains).alias("w")) \
        .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"), (F.col("w.n_words") >= least_words).alias("long"))
    # Sorting reads its input twice: texts are weighed once, and small rows stored.
    ranked = number_within(stored(scored, "weights"), ["long"], [F.desc("score"), F.asc("doc_id")], "place")
    drawn = ranked.groupBy("long").agg(F.expr(f"count(*) * {percent} div 100").alias("most"))
    rank = F.when(F.col("long") & (F.col("place") <= F.col("most")), F.col("place"))
    return ranked.join(drawn, "long").select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
