"""Packing tokenized documents into training sequences: concatenate and cut.

A first pass tokenizes each document once, stores its ids and numbers the tokens
within its partition.  The partitions' totals, summed up in order, turn these
into places in the whole corpus; a second pass cuts at fixed distances.  Only
documents that cross a cut become several pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.byte_bpe import rank_file
from seatwise.llm.work_tables import stored
from seatwise.session import ship_package

#: Pieces that a Python worker remembers, from task to task, the longest of
#: them, how many it tokenizes at a time, and the bytes of text that it holds at a time.
MOST_PIECES, LONGEST, AT_ONCE, BLOCK_BYTES = 400_000, 64, 2000, 4 << 20
#: Characters whose case and composition are the same to this module and the tokenizer.
_PLAIN = re.compile(r"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]*")
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[33:127] = _MARK
_KIND[[*range(65, 91), *range(97, 123), 0xC3]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[32, *range(9, 14)]] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' pieces, and the number of pieces up to the end of each text.

    A piece is a contraction's end, a run of letters, a digit or a run of marks, in lower
    case; a word with characters beyond plain Latin text is one piece as it stands.
    Each text closes with a line feed as its last piece."""
    text = lambda t: pa.scalar(t, pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), text("\n"), text(""))
    places = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[places[0]:places[-1]]
    ends = places[1:] - places[0] - 1
    kind, lower = _KIND[data], _LOWER[data]
    # Letters from A-grave to y-diaeresis have two bytes, 0xC3 and one that tells them apart.
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    code = data[second]
    letter = (code != 0x97) & (code != 0xB7)
    kind[second[letter]] = _LETTER
    lower[second[letter & (code < 0x9F)]] += 32
    begins = kind == _DIGIT
    begins[1:] |= kind[1:] != kind[:-1]
    begins[0] = True
    quote = np.flatnonzero((data == 39) & begins)
    one, two = lower[quote + 1], lower[np.minimum(quote + 2, len(data) - 1)]
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[quote[short | long] + 1] = False
    begins[np.concatenate([quote[short] + 2, quote[long] + 3])] = True
    kept = kind != _SPACE
    other = np.flatnonzero(kind == _OTHER)
    if len(other):
        edges = np.flatnonzero(np.diff(kept, prepend=False))
        firsts, lasts = edges[::2], edges[1::2]
        words = np.unique(np.searchsorted(firsts, other, side="right") - 1)
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[firsts[words]], inside[lasts[words]] = 1, -1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        lower[inside], begins[inside] = data[inside], False
        begins[firsts[words]] = True
    kept[ends] = begins[ends] = True
    lower = lower[kept]
    starts = np.append(np.flatnonzero(begins[kept]), len(lower))
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(lower)])
    return pieces, np.searchsorted(starts, np.flatnonzero(lower == 10), side="right")


class WordTokenizer:
    """Tokenizes distinct pieces of text once and remembers them; Arrow puts their ids in place.

    Fit for lower-casing tokenizers that split text into contractions, letters,
    single digits and other marks, and close each of these with a token that
    ends in ``</w>``.  Words with characters beyond plain Latin text are
    given to the tokenizer whole."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize plain pieces, many in one text: it is cut again behind each closing token."""
        for i in range(0, len(pieces), AT_ONCE):
            some = pieces[i:i + AT_ONCE]
            ids = self._ids([" ".join(some)])[0]
            ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
            data = ids.tobytes()
            self.known.update(zip(some, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text, then ``end``, as little-endian unsigned 32-bit integers."""
        pieces, stops = cut_pieces(texts)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > MOST_PIECES:  # those in use stay
            self.known = {p: self.known[p] for p in distinct if p in self.known}
        self.known["\n"] = end
        new = [p for p in distinct if p not in self.known]
        self._learn([p for p in new if _PLAIN.fullmatch(p)])
        whole = [p for p in new if p not in self.known]
        self.known.update(zip(whole, (ids.tobytes() for ids in self._ids(whole)), strict=True))
        placed = pa.array([self.known[p] for p in distinct], pa.binary()).take(pieces.indices)
        for p in new:
            if len(p) > LONGEST:
                del self.known[p]
        # What belongs to a text lies together: only the places between texts are kept.
        places = np.frombuffer(placed.buffers()[1], dtype=np.int32)[np.append(0, stops)]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(places), placed.buffers()[2]])


@lru_cache(maxsize=2)
def _word_tokenizer(path: str) -> WordTokenizer:
    # Spark gives each task a core; threads below it would only compete and take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordTokenizer(tokenizer)


def tokenize(docs: DataFrame, end: int, name: str, folder: str | None) -> DataFrame:
    """(part, before, doc_id, ids): each document's ids with ``end`` after them,
    the partition it was in and the number of ids before it there."""
    last = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = _word_tokenizer(rank_file(name, folder)).encode, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            for first, stop in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]):
                part, doc, text = batch.slice(first, stop - first).columns
                ids = encode(text, last)
                counts = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
                places = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays([part, pa.array(places), doc.cast(pa.int64()), ids],
                                                 ["part", "before", "doc_id", "ids"])

    return docs.select(F.spark_partition_id().alias("part"), "doc_id", "text") \
        .mapInArrow(run, "part int, before long, doc_id long, ids binary")


def pack(docs: DataFrame, length: int = 4096, end: int = 2, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Every sequence is full but for the last tokens of all: they are cut into
    sequences whose lengths are powers of two, which need no padding either.  A null or
    empty text is its end token alone; repeated rows are packed as often as
    they occur; an empty table has no pieces."""
    ship_package(docs.sparkSession)
    held = stored(tokenize(docs, end, tokenizer, folder), "token-ids")
    size = F.floor(F.octet_length("ids") / 4)
    totals = held.groupBy("part").agg(F.sum(size).alias("tokens"))
    # One row for each partition of the input: a few megabytes for a hundred thousand of them.
    bases = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    full, cuts, at = total // length, [], total // length * length
    for power in range(length.bit_length() - 1, -1, -1):
        if (total - at) >> power & 1 and at < total:
            cuts.append((at, 1 << power, full + len(cuts)))
            at += 1 << power
    window = lambda a, n, i: F.struct(a.cast("long").alias("at"), n.cast("long").alias("size"), i.cast("long").alias("id"))
    whole = F.when(F.col("first") < full, F.transform(F.sequence("first", F.least("last", F.lit(full - 1))),
                                                      lambda i: window(i * length, F.lit(length), i)))
    none = F.array().cast("array<struct<at:long,size:long,id:long>>")
    tail = F.filter(F.array(*[window(F.lit(a), F.lit(n), F.lit(i)) for a, n, i in cuts]) if cuts else none,
                    lambda w: (w["at"] < F.col("place") + F.col("doc_tokens")) & (w["at"] + w["size"] > F.col("place")))
    placed = held.join(F.broadcast(bases), "part").select("doc_id", "ids", size.alias("doc_tokens"), (F.col("base") + F.col("before")).alias("place")) \
        .withColumns({"first": F.floor(F.col("place") / length), "last": F.floor((F.col("place") + F.col("doc_tokens") - 1) / length)})
    pieces = placed.withColumn("w", F.explode(F.concat(F.coalesce(whole, none), tail)))
    begin = F.greatest(F.col("place"), F.col("w.at"))
    stop = F.least(F.col("place") + F.col("doc_tokens"), F.col("w.at") + F.col("w.size"))
    start, count = begin - F.col("place"), stop - begin
    return pieces.select("doc_id", start.alias("start"), count.alias("length"),
                         F.substring("ids", (start * 4 + 1).cast("int"), (count * 4).cast("int")).alias("ids"),
                         "doc_tokens", F.col("w.id").alias("sequence_id"), (begin - F.col("w.at")).alias("offset"))
