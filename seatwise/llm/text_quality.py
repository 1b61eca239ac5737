"""Text quality by perplexity under a word model of trusted text.

The model is an interpolated modified Kneser-Ney model of neighbouring words.
All pairs of words in trusted text are counted; how much better a pair fits
than its two words alone suggest is its *gain* in bits.  A text's surprise is
what its words cost alone, less the gains of its pairs, so only pairs that
trusted text has ever travel, and texts stay where they are.  Pairs travel by
the bucket, sorted, as the steps from each to the next.

Trusted text is split in two halves by content.  Each half has a model of its
own, and every text is judged by the model of the half that it would not be in:
no text is measured by its own counts or by those of its exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.shingles import mix, text_chunks, word_hashes
from seatwise.llm.work_tables import stored, with_keys
from seatwise.session import ship_package

#: Words are told apart by this many bits of their hash; 0 stands before a text's first word.
WORD_BITS = 19
WORDS = 1 << WORD_BITS
#: The most frequent pairs' gains go to all tasks: at most this many for each half.
FREQUENT = 1 << 17
#: Bits of the filter that tells which other pairs have a gain at all.  Each pair
#: has one for each factor, so few pass by mistake and travel for nothing.
SIEVE_BITS = 1 << 27
#: Pairs are dealt to so many buckets by the upper bits of a key, which is the pair
#: times an odd number; the lower bits are its place in the bucket.
BUCKET_BITS, PLACE_BITS = 10, 2 * WORD_BITS + 1 - 10
_TURN, _PAIRS = 0xB5297B, 1 << 2 * WORD_BITS + 1
_BUCKET_BITMAP = SIEVE_BITS >> BUCKET_BITS
_TURN_BACK = pow(_TURN, -1, _PAIRS)
#: Pairs that a task gathers before it sends them.
GATHERED = 1 << 21
#: Gains are summed in these parts of a bit: whole numbers have the same sum in any order.
GAIN_PARTS = 4096
_SPREAD = (0x9E3779, 0xC2B2AF)
#: A text counts as this many words more, at the usual surprise: a few rare
#: words do not condemn a very short text.
PRIOR = 12.0


def text_id(text: str) -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(text)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every word and the text it is in.  Characters of three bytes or more,
    which many scripts write without spaces, are words of their own."""
    words, _, starts = word_hashes(data, offsets)
    wide = np.flatnonzero(data >= 0xE0)
    if len(wide):
        code = np.zeros(len(wide), dtype=np.uint64)
        for i in range(4):
            at = np.minimum(wide + i, len(data) - 1)
            code = code << np.uint64(8) | np.where(i < 3 + (data[wide] >= 0xF0), data[at], 0).astype(np.uint64)
        kept = data[starts] < 0xE0
        starts, words = np.concatenate([starts[kept], wide]), np.concatenate([words[kept], mix(code)])
        order = np.argsort(starts, kind="stable")
        starts, words = starts[order], words[order]
    return (words % np.uint64(WORDS - 1)).astype(np.int64) + 1, np.searchsorted(offsets, starts, side="right") - 1


def pairs(texts: pa.Array, halves: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, the text of each word, its pair) for groups of texts.  A pair
    holds the text's half, the word before and the word."""
    half = halves.to_numpy(zero_copy_only=False).astype(np.int64)
    for first, data, offsets in text_chunks(texts):
        word, row = _words(data, offsets)
        before = np.zeros_like(word)
        before[1:] = np.where(row[1:] == row[:-1], word[:-1], 0)
        yield first, len(offsets) - 1, row, (half[row + first] << 2 * WORD_BITS) | before << WORD_BITS | word


BUCKETED = "bucket int, size long, places binary, more binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 with their first bytes together, then their second ones and
    so on: bytes that are mostly zero take hardly any room once compressed."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :max(1, (int(numbers.max()).bit_length() + 7) // 8)].T.tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), dtype=np.uint8)
    out[:, :len(data) // count] = np.frombuffer(data, np.uint8).reshape(-1, count).T
    return out.view("<i8").reshape(-1)


def bucketed(pair: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """(bucket, size, places, more): the pairs of each bucket in order, and what belongs to each."""
    key = pair * _TURN & _PAIRS - 1
    order = np.argsort(key, kind="stable")
    key, more = key[order], more[order]
    bucket, place = key >> PLACE_BITS, key & (1 << PLACE_BITS) - 1
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(key)]
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[cuts[:-1]], pa.int32()), pa.array(np.diff(cuts), pa.int64()),
        pa.array([_packed(np.diff(place[a:b], prepend=0)) for a, b in pairwise(cuts)], pa.binary()),
        pa.array([_packed(more[a:b]) for a, b in pairwise(cuts)], pa.binary())], ["bucket", "size", "places", "more"])


def opened_bucket(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a row of :func:`bucketed`, in order, and what belongs to each."""
    return np.cumsum(_unpacked(row["places"], row["size"])) + (row["bucket"] << PLACE_BITS), _unpacked(row["more"], row["size"])


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each bucket, from rows that are sorted by it."""
    for _, rows in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["bucket"]):
        yield list(rows)


def count_pairs(texts: DataFrame) -> DataFrame:
    """How often each pair comes up over all rows of ``texts`` (half, text): a row of
    :func:`bucketed` for each bucket, which :func:`single_pairs` opens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, _, pair in pairs(batch.column(1), batch.column(0)):
                held.append(pair)
                size += len(pair)
                if size > 2 * GATHERED:
                    yield bucketed(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if size:
            yield bucketed(*np.unique(np.concatenate(held), return_counts=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(batches):
            key, n = map(np.concatenate, zip(*map(opened_bucket, rows), strict=True))
            order = np.argsort(key, kind="stable")
            key, n = key[order], n[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            yield bucketed(key[first] * _TURN_BACK & _PAIRS - 1, np.add.reduceat(n, first))

    return texts.select("half", "text").mapInArrow(count, BUCKETED).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, BUCKETED)


def single_pairs(counts: DataFrame) -> DataFrame:
    """(pair, n) of all pairs of :func:`count_pairs`."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            key, n = opened_bucket(row)
            yield pa.RecordBatch.from_arrays([pa.array(key * _TURN_BACK & _PAIRS - 1), pa.array(n)], ["pair", "n"])

    return counts.mapInArrow(opened, "pair long, n long")


def _discounts(seen: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for what was seen once, twice and more often,
    from how much was seen once to four times."""
    base = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    return [min(i - 0.05, max(0.05, i - (i + 1) * base * seen[i] / seen[i - 1])) if seen[i - 1] else i / 2 for i in (1, 2, 3)]


class WordModel:
    """One half's words: the cost of each alone, and what a word before it leaves to that."""

    def __init__(self, before: np.ndarray, total: np.ndarray, left: np.ndarray, word: np.ndarray, follows: np.ndarray, discounts: list[float]):
        self.discounts = discounts
        self.total, rest = np.zeros(WORDS, np.float32), np.ones(WORDS, np.float32)
        self.total[before], rest[before] = total, left / np.maximum(total, 1)
        # A word alone counts by how many different words it follows.
        counts = np.zeros(WORDS)
        counts[word] = follows
        one, two, more = _discounts([int((counts == i).sum()) for i in range(1, 5)])
        held = np.select([counts == 0, counts == 1, counts == 2], [0, one, two], more)
        alone = (counts - held + max(held.sum(), 1.0) / WORDS) / max(counts.sum(), 1.0)
        self.word_bits, self.rest_bits = -np.log2(alone).astype(np.float32), -np.log2(np.maximum(rest, 1e-6)).astype(np.float32)

    def bits(self, pair: np.ndarray) -> np.ndarray:
        """What each pair's second word costs without the pair's gain."""
        return self.word_bits[pair & WORDS - 1] + self.rest_bits[pair >> WORD_BITS & WORDS - 1]

    def gain(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        share = (n - np.select([n == 1, n == 2], self.discounts[:2], self.discounts[2])) / np.maximum(self.total[pair >> WORD_BITS & WORDS - 1], 1)
        return np.log2(1 + share * np.exp2(self.bits(pair)))


def fit_words(counts: DataFrame) -> list[WordModel]:
    """The word models of both halves.  At most ``WORDS`` sums of each kind reach the driver."""
    half = F.shiftright("pair", 2 * WORD_BITS).alias("half")
    before, word = F.shiftright("pair", WORD_BITS).bitwiseAND(WORDS - 1), F.col("pair").bitwiseAND(WORDS - 1)
    seen = {r[0]: list(r[1:]) for r in counts.groupBy(half).agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).collect()}
    discounts = [_discounts(seen.get(h, [0] * 4)) for h in (0, 1)]
    held = lambda d: F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    left = F.when(half == 0, held(discounts[0])).otherwise(held(discounts[1]))
    contexts = counts.groupBy(half, before.alias("before")).agg(F.sum("n").alias("total"), F.sum(left).alias("left")).toArrow()
    words = counts.groupBy(half, word.alias("word")).agg(F.count("*").alias("follows")).toArrow()
    column = lambda table, name, h: table[name].to_numpy()[table["half"].to_numpy() == h]
    return [WordModel(*[column(contexts, c, h) for c in ("before", "total", "left")], *[column(words, c, h) for c in ("word", "follows")], discounts[h]) for h in (0, 1)]


def _frequent(counts: DataFrame) -> pa.Table:
    """The pairs seen most often, at most ``2 * FREQUENT``, with their counts."""
    taken, least = 0, None
    for r in counts.groupBy(F.least("n", F.lit(1 << 16)).alias("n")).count().orderBy(F.desc("n")).collect():
        taken += r["count"]
        if taken > 2 * FREQUENT:
            break
        least = r["n"]
    return counts.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()


def sieve_of(counts: DataFrame) -> np.ndarray:
    """The bits of all pairs of ``counts``, for :func:`sifted`."""
    sieve = np.zeros(SIEVE_BITS >> 3, dtype=np.uint8)
    # A bucket has a part of its own, so what tasks gather hardly overlaps.
    part = F.shiftright((F.col("pair") * F.lit(_TURN)).bitwiseAND(_PAIRS - 1), PLACE_BITS) * _BUCKET_BITMAP
    slots = F.array(*[part + F.shiftright(F.col("pair") * F.lit(x), 24).bitwiseAND(_BUCKET_BITMAP - 1) + 1 for x in _SPREAD])
    # Spark numbers the bits of its bitmaps from one.
    for r in counts.select(F.explode(slots).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toLocalIterator():
        at = (r["part"] - 1) * len(r["bits"])
        sieve[at:at + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)[:len(sieve) - at]
    return sieve


def sifted(sieve: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Places of the pairs that the sieve lets pass."""
    at = np.arange(len(pair))
    for x in _SPREAD:
        slot = ((pair[at] * _TURN & _PAIRS - 1) >> PLACE_BITS) * _BUCKET_BITMAP + (pair[at] * x >> 24 & _BUCKET_BITMAP - 1)
        at = at[sieve[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1]
    return at


def text_bits(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, text_id, lang, size, again, bits): words, words that repeat the one before,
    and total surprise of each whole text."""
    spark = docs.sparkSession
    half = F.xxhash64("text").bitwiseAND(1)
    packed = stored(count_pairs(trusted.select(half.alias("half"), "text")), "pair-counts")
    counts = single_pairs(packed)
    models = fit_words(counts)
    common = _frequent(counts)
    pair, n = common["pair"].to_numpy(), common["n"].to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    both = lambda method, pair, *more: np.where(pair >> 2 * WORD_BITS == 0, getattr(models[0], method)(pair, *more), getattr(models[1], method)(pair, *more))
    shared = spark.sparkContext.broadcast((models, pair, both("gain", pair, n) if len(pair) else np.zeros(0)))

    sieve = spark.sparkContext.broadcast(sieve_of(counts))

    def opened(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Each text's words, bits without rare pairs, and its rare pairs that may have a gain."""
        models, common, gained = shared.value
        # The half that the text would not be in.
        halves = pa.array(1 - batch.column(0).to_numpy())
        for first, rows, row, pair in pairs(batch.column(1), halves):
            bits = np.where(pair >> 2 * WORD_BITS == 0, models[0].bits(pair), models[1].bits(pair)).astype(np.float64)
            at = np.minimum(np.searchsorted(common, pair), max(len(common) - 1, 0))
            known = common[at] == pair if len(common) else np.zeros(len(pair), dtype=bool)
            bits[known] -= gained[at[known]]
            yield first, rows, row, pair, bits, known

    @F.arrow_udf("struct<size:long,bits:double,again:long>")
    def local_bits(half: pa.Array, text: pa.Array) -> pa.Array:
        size, again, total = np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64), np.zeros(len(text))
        for first, rows, row, pair, bits, _ in opened(pa.RecordBatch.from_arrays([half, text], ["half", "text"])):
            size[first:first + rows] = np.bincount(row, minlength=rows)
            total[first:first + rows] = np.bincount(row, weights=bits, minlength=rows)
            again[first:first + rows] = np.bincount(row[(pair ^ pair >> WORD_BITS) & WORDS - 1 == 0], minlength=rows)
        return pa.StructArray.from_arrays([pa.array(size), pa.array(total), pa.array(again)], ["size", "bits", "again"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with the number of their text among those gathered with it, and these texts' ids."""
        held, group = [], 0

        def sent() -> Iterator[pa.RecordBatch]:
            ids, pair, text = map(np.concatenate, zip(*held, strict=True))
            rows = pa.RecordBatch.from_arrays([pa.array([(group + (group >> 32)) % (1 << BUCKET_BITS)], pa.int32()), pa.array([len(ids)]), pa.array([ids.tobytes()], pa.binary()),
                                               pa.array([None], pa.binary())], ["bucket", "size", "places", "more"])
            for part in [rows, bucketed(pair, text)] if len(pair) else []:
                yield part.append_column("group", pa.array(np.full(len(part), group)))

        size = texts = 0
        for batch in batches:
            group = group or batch.column(3)[0].as_py() + 1 << 32
            ids = batch.column(2).to_numpy()
            for first, rows, row, pair, _, known in opened(batch):
                maybe = np.flatnonzero(~known)
                maybe = maybe[sifted(sieve.value, pair[maybe])]
                held.append((ids[first:first + rows], pair[maybe], row[maybe] + texts))
                size, texts = size + len(maybe), texts + rows
                if size > GATHERED:
                    yield from sent()
                    held, size, texts, group = [], 0, 0, group + 1
        if held:
            yield from sent()

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the pairs of each bucket save each text; the texts' ids pass through."""
        models, _, _ = shared.value
        row = lambda group, text, text_id, gain: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(text), group)), pa.array(text), text_id, pa.array(gain)], ["group", "text", "text_id", "gain"])
        for rows in _by_bucket(batches):
            counted = [opened_bucket(r) for r in rows if r["group"] == 0]
            key, n = map(np.concatenate, zip(*counted, strict=True)) if counted else (np.zeros(0, np.int64),) * 2
            order = np.argsort(key, kind="stable")
            key, pair, n = key[order], key[order] * _TURN_BACK & _PAIRS - 1, n[order]
            gain = np.rint(np.where(pair >> 2 * WORD_BITS == 0, models[0].gain(pair, n), models[1].gain(pair, n)) * GAIN_PARTS)
            for r in rows:
                if r["group"] and r["more"] is None:
                    ids = np.frombuffer(r["places"], np.int64)
                    yield row(r["group"], np.arange(len(ids)), pa.array(ids), np.zeros(len(ids), np.int64))
                elif r["group"] and len(key):
                    wanted, text = opened_bucket(r)
                    at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                    found = key[at] == wanted
                    saved = np.bincount(text[found], weights=gain[at[found]]).astype(np.int64)
                    some = np.flatnonzero(saved)
                    yield row(r["group"], some, pa.nulls(len(some), pa.int64()), saved[some])

    texts = docs.select(half.cast("long").alias("half"), "text", text_id("text").alias("text_id"), F.spark_partition_id().cast("long").alias("part"))
    both = texts.mapInArrow(rare, f"{BUCKETED}, group long").union(packed.withColumn("group", F.lit(0).cast("long")))
    saved = both.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gains, "group long, text long, text_id long, gain long") \
        .groupBy("group", "text").agg(F.max("text_id").alias("text_id"), F.sum("gain").alias("gain")) \
        .groupBy("text_id").agg((F.sum("gain") / GAIN_PARTS).alias("saved"))
    own = docs.select("doc_id", text_id("text").alias("text_id"), "lang", local_bits(half.cast("long"), F.coalesce("text", F.lit(""))).alias("b")).select("doc_id", "text_id", "lang", "b.size", "b.bits", "b.again")
    copies = own.groupBy("text_id").agg(F.count("*").alias("copies"))
    saved = saved.join(copies, "text_id").select("text_id", (F.col("saved") / F.col("copies")).alias("saved"))
    return own.join(saved, "text_id", "left").select("doc_id", "text_id", "lang", "size", "again", (F.col("bits") - F.coalesce("saved", F.lit(0.0))).alias("bits")).distinct()


def verdicts(docs: DataFrame, labels: DataFrame, spread: float = 2.0, least: int = 30, stutter: float = 0.25) -> DataFrame:
    """(doc_id, text_id, lang, bits, most_bits, accepted) of each different row of ``docs``.

    Trusted text is that of documents whose label has quality 1.  ``bits`` is the
    surprise for each word.  A language's limit is the median of its trusted
    documents plus ``spread`` times its distance to their 99th percentile, blended
    with that of all languages as if ``least`` more documents had it.  Known words
    said over and over surprise no such model, so a text is also rejected if more than
    ``stutter`` of its words repeat the word before.  Empty and null texts are not
    accepted; without trusted text, surprise rejects none."""
    spark = docs.sparkSession
    ship_package(spark)
    good = labels.where("quality = 1").select("doc_id").distinct()
    trusted = with_keys(docs.select("doc_id", "text"), good, "doc_id")
    scored = stored(text_bits(docs, trusted), "text-bits")
    known = scored.where("size > 0").join(good, "doc_id", "left_semi")
    usual = known.agg(F.sum("bits") / F.sum("size")).first()[0] or float(WORD_BITS)
    shrunk = (F.col("bits") + PRIOR * usual) / (F.col("size") + PRIOR)
    middle, high = F.percentile_approx(shrunk, 0.5, 10000), F.percentile_approx(shrunk, 0.99, 10000)
    found = known.cube("lang").agg(F.grouping("lang").alias("whole"), F.count("*").alias("n"), (middle + spread * (high - middle)).alias("most")).collect()
    overall = next((r["most"] for r in found if r["whole"]), None) or float("inf")
    # One entry for each language among the labels.
    limit = F.lit(overall)
    for r in found:
        if not r["whole"] and r["lang"] is not None:
            limit = F.when(F.col("lang") == r["lang"], (r["n"] * r["most"] + least * overall) / (r["n"] + least)).otherwise(limit)
    calm = F.col("again") <= stutter * F.col("size")
    return scored.select("doc_id", "text_id", "lang", F.when(F.col("size") > 0, shrunk).alias("bits"), limit.alias("most_bits"), calm.alias("_calm")) \
        .withColumn("accepted", F.coalesce(F.col("bits") <= F.col("most_bits"), F.lit(False)) & F.col("_calm")).drop("_calm")


def judge(docs: DataFrame, labels: DataFrame, spread: float = 2.0, least: int = 30) -> DataFrame:
    """``docs`` with the columns ``bits``, ``most_bits`` and ``accepted`` of :func:`verdicts`,
    which replace columns of those names; repeated rows are judged alike."""
    found = verdicts(docs, labels, spread, least).toDF("_doc", "_text", "_lang", "_bits", "_most", "_accepted")
    rows = docs.drop("bits", "most_bits", "accepted")
    # A column of its own, so that callers who drop the text need not move it.
    keyed = rows.withColumn("_id", text_id("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_id") == F.col("_text")) & F.col("lang").eqNullSafe(F.col("_lang"))
    return keyed.join(found, same, "left").select(*rows.columns, F.col("_bits").alias("bits"), F.col("_most").alias("most_bits"), F.col("_accepted").alias("accepted"))
