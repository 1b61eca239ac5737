"""Word shingles of whole texts as 64-bit hashes, and SuperMinHash signatures.

Words are runs of bytes other than ASCII white space, with A-Z lowered.  All
texts of a batch are hashed together: a word's hash is a sum over its bytes,
so one pass over the text buffer gives every word's hash without a loop over
words.  NumPy runs inside Spark tasks on the Arrow buffers as they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to about this many bytes, which bounds the
#: memory of a task; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240607)
#: One random odd number per byte; A-Z share those of a-z, white space counts nothing.
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LANES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the base and of its inverse, modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def at_least(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of ``texts``; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of the texts, each text's range in them, and where they start."""
    none = np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.int64)
    if not len(data):
        return none
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    _Powers.at_least(len(data))
    sums = np.add.reduceat(_BYTE[data] * _Powers.up[:len(data)], starts) * _Powers.down[starts]
    return mix(sums), np.searchsorted(starts, offsets), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted, as hashes.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none."""
    lanes = _LANES[:size]
    for _, data, offsets in text_chunks(texts):
        words, ranges, _ = word_hashes(data, offsets)
        count = max(0, len(words) - size + 1)
        joined = np.zeros(count, dtype=np.uint64)
        for j in range(size):
            joined += words[j:j + count] * lanes[j]
        joined = mix(joined)
        for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * lanes[:b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield joined[:0]


def super_min_hash(sets: list[np.ndarray], cells: int = 128) -> np.ndarray:
    """SuperMinHash signatures: one row of ``cells`` values for each set.

    Every element visits all cells once, in an order of its own; at its j-th
    visit it offers the cell j plus a random fraction.  A cell keeps its least
    offer, so two sets agree in a cell with probability equal to their Jaccard
    similarity, and as ranks within an element exclude each other, the estimate
    varies less than with independent minima.  A set is done once all its
    cells hold less than the next rank: large sets stop after a few visits.
    ``cells`` must be a power of two.  An empty set keeps the largest value."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.full((len(sets), cells), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = out.reshape(-1)
    if not sizes.sum():
        return out
    items = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = mix(items + np.uint64(0xA5A5A5A5))
    mask = np.uint64(cells - 1)
    step, first, flip = (order | np.uint64(1)) & mask, (order >> np.uint64(20)) & mask, (order >> np.uint64(40)) & mask
    for rank in range(cells):
        cell = (((step * np.uint64(rank) + first) & mask) ^ flip).astype(np.int64)
        fraction = mix(items + np.uint64((rank + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1)) >> np.uint64(32)
        np.minimum.at(flat, row * cells + cell, (np.uint64(rank) << np.uint64(32)) | fraction)
        open_rows = out.max(axis=1) >= np.uint64(rank + 1) << np.uint64(32)
        going = open_rows[row]
        if not going.all():
            if not going.any():
                break
            items, row, step, first, flip = (x[going] for x in (items, row, step, first, flip))
    return out
