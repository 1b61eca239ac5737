"""Phrases whose words occur together more often than their frequencies suggest.

Every word starts one window: itself and the words that follow it in its
piece, up to the longest phrase, padded at the end of the piece.  Only these
windows are counted.  A shorter phrase begins as many windows as it has
occurrences, so its count is the sum over the windows that share that prefix,
and no text is read again for shorter phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.shingles import text_chunks
from seatwise.llm.work_tables import stored
from seatwise.operators.ordering import top_within
from seatwise.session import ship_package

UNKNOWN = "und"
#: Windows that a task counts together before it passes them on.
HELD_WORDS = 1 << 21

#: What a byte is: 0 part of a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts in ``data``, the text each is in, and a number that
    neighbouring words share only within a piece of one text."""
    kind = _KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts] + text
    length = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(length)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
    return words, text, piece


def windows(texts: DataFrame, longest: int = 3) -> DataFrame:
    """Counted windows of ``longest`` words: head, w3, ..., n.  The head holds the
    language and the first two words, parted by tabs: rows stay small and are
    hashed fast.  Words that a window lacks are empty.  A window can have several
    rows, one for each part of a task that met it."""
    names = ["head", *[f"w{i}" for i in range(3, longest + 1)]]

    def counted(held: list) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array([w for w, _, _ in held]).combine_chunks().dictionary_encode()
        lang = pa.chunked_array([x for _, x, _ in held]).combine_chunks().dictionary_encode()
        piece, before = [], 0
        for _, _, p in held:  # pieces of different chunks stay apart
            piece.append(p + before)
            before += int(p[-1]) + 1
        held.clear()  # frees the words before the sorting starts
        piece = np.concatenate(piece)
        known = pa.concat_arrays([pa.array([""], pa.large_string()), words.dictionary])
        langs, ids = lang.dictionary, words.indices.to_numpy() + np.int32(1)
        columns = [lang.indices.to_numpy(), ids]
        del words, lang
        for ahead in range(1, longest):
            lead = np.zeros_like(ids)
            same = piece[ahead:] == piece[:-ahead]
            lead[:-ahead][same] = ids[ahead:][same]
            columns.append(lead)
        # Number equal prefixes alike, one column at a time; the last numbers are the windows.
        del piece
        code = columns[0].astype(np.int64)
        for column in columns[1:]:
            _, first, code, n = np.unique(code << 32 | column, return_index=True, return_inverse=True, return_counts=True)
        columns = [c[first] for c in columns]
        del code, first
        # Numbers become words a part at a time: all windows as text would need far more memory.
        for at in range(0, len(n), 1 << 16):
            lang, *words = (pa.array(c[at:at + (1 << 16)]) for c in columns)
            out = [langs.take(lang).cast(pa.large_string())] + [known.take(w) for w in words]
            out = [pa.compute.binary_join_element_wise(*out[:3], pa.scalar("\t", pa.large_string())), *out[3:]]
            yield pa.RecordBatch.from_arrays([x.cast(pa.string()) for x in out] + [pa.array(n[at:at + (1 << 16)].astype(np.int64))], [*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                words, text, piece = split_words(data, offsets)
                if len(words):
                    held.append((words, batch.column(0).take(pa.array(text + row)), piece))
                    size += len(words)
                if size >= HELD_WORDS:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    schema = ", ".join(f"{c} string" for c in names) + ", n long"
    return texts.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(count, schema)


def phrase_counts(counted: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, size, words, n): phrases of up to ``longest`` words that occur at least
    ``least`` times, and at size 0 the number of all words of each language.

    Each sum is passed on to the phrase without its last word, so the windows,
    by far the most rows, are read and added up only once."""
    total = F.sum("n").alias("n")
    last = lambda c: F.substring_index(c, "\t", -1)
    before = lambda c: F.left(c, F.length(c) - F.length(last(c)) - 1)
    more = [f"w{i}" for i in range(3, longest + 1)]
    none = F.lit(None).cast("string")

    def passed_on(sums: DataFrame, size: int, word: Column, whole: Column, shorter: Column, *keys: str) -> DataFrame:
        """Sums for ``size`` words become sums for one word less; frequent phrases stay beside them."""
        stays = (F.col("n") >= least) & (word != "")
        parts = F.when(F.col("size") > size, F.array(whole)).when(stays, F.array(whole, shorter)).otherwise(F.array(shorter))
        return sums.select(*keys, "n", F.explode(parts).alias("part")).select(*keys, "n", "part.*")

    # Windows with the same head meet in one task; only sums for single words and
    # languages need a further shuffle.
    sums = counted.repartition("head").groupBy("head", *more).agg(total).withColumn("size", F.lit(longest))
    for size in range(longest, 2, -1):
        whole = F.struct("size", *more)
        shorter = F.struct(F.lit(size - 1).alias("size"), *[F.col(w) if i < size else none.alias(w) for i, w in enumerate(more, 3)])
        sums = passed_on(sums, size, F.col(f"w{size}"), whole, shorter, "head").groupBy("head", "size", *more).agg(total)
    sums = sums.select(F.concat_ws("\t", "head", *more).alias("key"), "size", "n")
    for size in (2, 1):
        shorter = F.struct(F.lit(size - 1).alias("size"), before(F.col("key")).alias("key"))
        sums = passed_on(sums, size, last(F.col("key")), F.struct("size", "key"), shorter).groupBy("key", "size").agg(total)
    parts = F.split("key", "\t")
    rest = F.size(parts) - F.col("size")
    return sums.select(F.array_join(F.slice(parts, F.lit(1), rest), "\t").alias("lang"), "size", F.slice(parts, rest + 1, F.col("size")).alias("words"), "n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of 2 to ``longest`` words for each language:
    lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, at least ``least`` times; ``l`` and ``r`` its two
    parts at the cut that scores lowest, score = floor(10^6 a^2 / (l r)), and
    ``n`` all words of the language.  A phrase is left out if a longer one holds
    it and is at least ``share`` percent as frequent.  Rows without a language
    count as ``und``; null and empty texts add nothing; other columns of
    ``docs`` are not read."""
    ship_package(docs.sparkSession)
    found = stored(phrase_counts(windows(docs, longest), longest, least), "phrases").withColumn("phrase", F.array_join("words", " "))
    frequent = found.where("size > 1").withColumnRenamed("n", "a")

    known = found.where("size > 0").select("lang", "phrase", "n")
    part = lambda at, n: F.array_join(F.slice("words", at, n), " ")
    cuts = frequent.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    # Both parts are at least as frequent as the phrase, so the quotient fits a long.
    cuts = cuts.withColumn("score", F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), wide("l") * wide("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase that holds each phrase.
    inner = frequent.where("size > 2").select("lang", "words", "size", F.col("a").alias("longer")) \
        .withColumn("held", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("held") + 1))) \
        .groupBy("lang", part(F.col("at"), F.col("held")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share} * a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_within(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    return best.join(found.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
