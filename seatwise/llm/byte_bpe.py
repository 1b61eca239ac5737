"""Byte-level BPE: encoding by a finite-state transducer, streaming decoding.

The merge ranks are compiled into a transducer over bytes.  Its states are
made when first reached.  A state keeps the places where a later token could
still begin and, for each, the tokens that would precede it; tokens on which
all of them agree are final and are emitted.  No place lies further back than
the longest token, so output follows input within that distance.

Nearly all pieces of a text are short words, many of them new.  For these the
same transducer runs over thousands of pieces at once, a byte of each at a time:
its states stay columns of numbers and need not be made one by one.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the .tiktoken rank files expect a text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States and remembered pieces are dropped and built anew beyond these counts.
MOST_STATES, MOST_PIECES = 250_000, 400_000
#: Pieces of up to this many bytes are encoded together, so many at a time.
SHORT, TOGETHER = 32, 1 << 13
#: Texts that are split before their new pieces are encoded together.
TEXTS = 256

#: The same split for the faster standard module, right unless a text holds a
#: number outside the decimal digits or a separator that only Python takes for space.
FAST_PATTERN = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^\s\w]|_)+| ?\d+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _unusual() -> tuple[re.Pattern, re.Pattern]:
    """Finds such characters; everything beyond the basic plane counts as one."""
    numbers = "".join(chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) in ("Nl", "No"))
    return re.compile(f"[\x1c-\x1f{numbers}]"), re.compile("[\U00010000-\U0010ffff]")


class Transducer:
    """Encodes byte strings into the ids that merging by rank gives."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[int, bool] = {}
        self._reset()

    @cached_property
    def longer(self) -> dict[bytes, list[int]]:
        """The tokens that go on after each beginning; made when a long piece first needs states."""
        found: dict[bytes, list[int]] = {}
        for t, i in self.ranks.items():
            for end in range(1, len(t)):
                found.setdefault(t[:end], []).append(i)
        return found

    def _reset(self) -> None:
        # A place is (bytes since it, the token before it, tokens not yet emitted).
        self.states = [((b"", -1, ()),)]
        self.known = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``; none for a single
        byte, or where merging by rank never arrives at the token."""
        if token not in self.halves:
            text = self.token[token]
            parts, halves = [text[i:i + 1] for i in range(len(text))], None
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
                if rank == 1 << 40:
                    halves = None
                    break
                halves = self.ranks[parts[i]], self.ranks[parts[i + 1]]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = halves
        return self.halves[token]

    def grows(self, before: int, since: bytes) -> bool:
        """Whether a longer token that begins with ``since`` may come after ``before``.

        Only a short list of such tokens is worth looking through: leaving a
        place open that can't grow costs a state, not a wrong result."""
        longer = self.longer.get(since, ())
        if len(longer) > 8:
            return True
        return before < 0 and len(longer) > 0 or any(self.follows(before, t) for t in longer)

    def follows(self, before: int, token: int) -> bool:
        """Whether merging leaves the two tokens side by side as they are.

        Their merges are taken back, latest first, keeping the two parts that
        touch: had these parts been joined earlier than the merge just taken
        back, the tokens would not have come about.  Of equal ranks the left
        one merges first."""
        key = before << 32 | token
        if key not in self.fits:
            left, right, until, fits = before, token, 1 << 40, True
            while fits:
                fits = self.ranks.get(self.token[left] + self.token[right], 1 << 41) >= until
                a, b = self.last_merge(left), self.last_merge(right)
                if a is None and b is None:
                    break
                if b is None or a is not None and left > right:
                    left, until = a[1], left
                else:
                    right, until = b[0], right + 1
            self.fits[key] = fits
        return self.fits[key]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        step, places, ended = bytes((byte,)), [], None
        for since, before, waiting in self.states[state]:
            since += step
            if since in self.ranks or since in self.longer:
                if self.grows(before, since):
                    places.append((since, before, waiting))
                # A pair of tokens is part of a merged text exactly if merging keeps the pair.
                if ended is None and (token := self.ranks.get(since)) is not None and (len(since) == 1 or self.last_merge(token)) \
                        and (before < 0 or self.follows(before, token)):
                    ended = (b"", token, waiting + (token,))
        places.append(ended)
        first, last = min(p[2] for p in places), max(p[2] for p in places)
        same = 0
        while same < len(first) and same < len(last) and first[same] == last[same]:
            same += 1
        target = tuple([(since, before, waiting[same:]) for since, before, waiting in places]) if same else tuple(places)
        if target not in self.known:
            self.known[target] = len(self.states)
            self.states.append(target)
            self.moves.append({})
        return self.known[target], first[:same]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MOST_STATES:
            self._reset()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            try:
                state, done = moves[state][byte]
            except KeyError:
                moves[state][byte] = self._move(state, byte)
                state, done = moves[state][byte]
            if done:
                out += done
        out += self.states[state][-1][2]
        return out


class ShortPieces:
    """Runs the transducer over many short pieces at once.

    Each piece keeps the last token of every beginning read so far.  After the
    next byte, that is the one token ending there which may follow the last
    token of what lies before it.  Tokens are found by 64-bit hashes that can be
    joined: hash(a + b) = hash(a) * BASE ** len(b) + hash(b)."""

    BASE = 0x9E3779B97F4A7C15
    SLOT_BITS, MEMO_BITS = 19, 20

    def __init__(self, transducer: Transducer):
        texts = transducer.token
        self.byte = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = np.array([pow(self.BASE, i, 1 << 64) for i in range(1 + max(map(len, texts.values())))], dtype=np.uint64)
        self.hash, self.size = np.zeros(max(texts) + 1, np.uint64), np.zeros(max(texts) + 1, np.int64)
        # The parts of each token's last merge; none for single bytes.
        self.left, self.right = np.full(len(self.hash), -1), np.full(len(self.hash), -1)
        usable = np.zeros(len(self.hash), dtype=bool)
        for i, text in texts.items():
            self.size[i] = len(text)
            halves = transducer.last_merge(i)
            usable[i] = len(text) == 1 or halves is not None
            if halves:
                self.left[i], self.right[i] = halves
        ids = np.array(list(texts))
        data, ends = np.frombuffer(b"".join(texts.values()), np.uint8), np.cumsum(self.size[ids])
        away = np.repeat(ends, self.size[ids]) - 1 - np.arange(len(data))
        self.hash[ids] = np.add.reduceat(self.byte[data] * self.powers[away], ends - self.size[ids])
        self.usable, self.longest = usable, int(self.size[usable].max())
        self.slots = np.full((1 << self.SLOT_BITS) + len(ids), -1, dtype=np.int32)
        for i, at in zip(ids.tolist(), self._slot(self.hash[ids], self.SLOT_BITS).tolist()):
            while self.slots[at] >= 0:
                at += 1
            self.slots[at] = i
        # Pairs looked up before; a later pair takes the place of an earlier one.
        self.pairs, self.fits = np.full(1 << self.MEMO_BITS, -1), np.zeros(1 << self.MEMO_BITS, dtype=bool)

    @staticmethod
    def _slot(values: np.ndarray, bits: int) -> np.ndarray:
        return (values * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The token with each hash, or -1."""
        at = self._slot(hashes, self.SLOT_BITS)
        found = self.slots[at]
        wrong = np.flatnonzero(found >= 0)
        while len(wrong := wrong[(found[wrong] >= 0) & (self.hash[found[wrong]] != hashes[wrong])]):
            at[wrong] += 1
            found[wrong] = self.slots[at[wrong]]
        return found

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`Transducer.follows` for many pairs."""
        fits, at, until = np.ones(len(left), dtype=bool), np.arange(len(left)), np.full(len(left), 1 << 40)
        while len(at):
            joined = self.find(self.hash[left] * self.powers_of(right) + self.hash[right])
            kept = (joined < 0) | (joined >= until)
            fits[at[~kept]] = False
            whole_left, whole_right = self.right[left] < 0, self.left[right] < 0
            go = kept & ~(whole_left & whole_right)
            first = (whole_right | ~whole_left & (left > right))[go]
            at, left, right = at[go], left[go], right[go]
            until = np.where(first, left, right + 1)
            left, right = np.where(first, self.right[left], left), np.where(first, right, self.left[right])
        return fits

    def powers_of(self, tokens: np.ndarray) -> np.ndarray:
        return self.powers[self.size[tokens]]

    def follows(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        pair = before << 32 | token
        at = self._slot(pair.view(np.uint64), self.MEMO_BITS)
        fits, new = self.fits[at], np.flatnonzero(self.pairs[at] != pair)
        if len(new):
            pairs, where = np.unique(pair[new], return_inverse=True)
            found = self._follows(pairs >> 32, pairs & 0xFFFFFFFF)
            fits[new] = found[where]
            # One of the pairs that share a place gets it, with its own answer.
            at = self._slot(pairs.view(np.uint64), self.MEMO_BITS)
            at, one = np.unique(at, return_index=True)
            self.pairs[at], self.fits[at] = pairs[one], found[one]
        return fits

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        size = np.array([len(p) for p in pieces])
        order = np.argsort(-size, kind="stable")
        longest, lengths = int(size.max()), size[order]
        data = np.frombuffer(b"".join([pieces[i].ljust(longest, b"\0") for i in order.tolist()]), np.uint8).reshape(-1, longest)
        # One row for each place; pieces that have ended are the last ones of a row.
        hashes, last = np.zeros((longest + 1, len(pieces)), np.uint64), np.full((longest + 1, len(pieces)), -1)
        for end in range(1, longest + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            hashes[end, :n] = hashes[end - 1, :n] * self.powers[1] + self.byte[data[:n, end - 1]]
            open_ = np.arange(n)
            for width in range(min(end, self.longest), 0, -1):
                token = self.find(hashes[end, open_] - hashes[end - width, open_] * self.powers[width]).astype(np.int64)
                at = np.flatnonzero((token >= 0) & self.usable[token])
                if width < end:
                    at = at[self.follows(last[end - width, open_[at]], token[at])]
                last[end, open_[at]] = token[at]
                open_ = np.delete(open_, at)
                if not len(open_):
                    break
        # A piece that is a token as a whole is that token, however merging would go.
        row = np.arange(len(pieces))
        whole = self.find(hashes[lengths, row])
        last[lengths[whole >= 0], row[whole >= 0]] = whole[whole >= 0]
        steps, place = [], lengths.copy()
        while len(row):
            token = last[place[row], row]
            steps.append((row, token))
            place[row] -= self.size[token]
            row = row[place[row] > 0]
        count = np.zeros(len(pieces), np.int64)
        for row, _ in steps:
            count[row] += 1
        ends = np.cumsum(count)
        ids = np.zeros(ends[-1], np.int32)
        for back, (row, token) in enumerate(steps, 1):
            ids[ends[row] - back] = token
        ids, out = ids.tobytes(), [b""] * len(pieces)
        for i, a, b in zip(order.tolist(), (4 * (ends - count)).tolist(), (4 * ends).tolist()):
            out[i] = ids[a:b]
        return out


class Encoder:
    """Splits texts, encodes each piece and remembers pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.short = ShortPieces(self.transducer)
        self.split = regex.compile(PATTERN)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        coded = [p.encode() for p in new]
        short = [i for i, p in enumerate(coded) if len(p) <= SHORT]
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            self.pieces.update(zip([new[i] for i in part], self.short.encode([coded[i] for i in part])))
        for piece, data in zip(new, coded):
            if len(data) > SHORT:
                self.pieces[piece] = array("i", self.transducer.encode(data)).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit integers; null has none."""
        out = []
        for at in range(0, len(texts), TEXTS):
            found = [(self.split if any(p.search(t) for p in _unusual()) else FAST_PATTERN).findall(t) if t else [] for t in texts[at:at + TEXTS]]
            if len(self.pieces) > MOST_PIECES:
                self.pieces.clear()
            self._learn(list(set().union(*found).difference(self.pieces)))
            out += [b"".join(map(self.pieces.__getitem__, f)) for f in found]
        return out


class Utf8Stream:
    """Decodes UTF-8 that arrives in parts: a sequence cut off at the end of a
    part waits for the next one; bytes that can't be UTF-8 become U+FFFD."""

    #: Least and greatest second byte after the lead bytes that restrict it.
    SECOND = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}

    def __init__(self):
        self.waiting = b""

    def _open(self, data: bytes) -> int:
        """Bytes at the end that begin a sequence which may still be completed."""
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if 0x80 <= lead < 0xC0:
                continue
            size = 2 if 0xC2 <= lead < 0xE0 else 3 if 0xE0 <= lead < 0xF0 else 4 if 0xF0 <= lead < 0xF5 else 1
            low, high = self.SECOND.get(lead, (0x80, 0xBF))
            return back if back < size and (back == 1 or low <= data[1 - back] <= high) else 0
        return 0

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.waiting + data
        cut = len(data) - (0 if last else self._open(data))
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", "replace")


class Decoder:
    """Turns ids back into bytes and text, a block of ids at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        lengths = np.zeros(tokens[-1][1] + 1, dtype=np.int64)
        lengths[[i for _, i in tokens]] = [len(t) for t, _ in tokens]
        self.lengths, self.begins = lengths, np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(t for t, _ in tokens), dtype=np.uint8)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[ids] - ends + size, size)
        return self.data[at].tobytes()

    def text_of(self, ids: np.ndarray, block: int = 1 << 16) -> str:
        stream = Utf8Stream()
        parts = [stream.feed(self.bytes_of(ids[i:i + block])) for i in range(0, len(ids), block)]
        return "".join(parts) + stream.feed(b"", last=True)


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(_ranks(path))


@lru_cache(maxsize=2)
def _decoder(path: str) -> Decoder:
    return Decoder(_ranks(path))


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR of the process that reads it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoded(texts: pa.Array, path: str) -> pa.ListArray:
    coded = _encoder(path).encode(texts.to_pylist())
    offsets = np.cumsum([0, *(len(c) >> 2 for c in coded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))


def _decoded(lists: pa.ListArray, path: str) -> pa.Array:
    decoder = _decoder(path)
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    return pa.array([decoder.text_of(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())


def encode(text: Column | str, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Column:
    """Token ids (array<int>) of each whole text, without special tokens; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _encoded(texts, rank_file(ranks, folder))

    return ids_of(text)


def decode(ids: Column | str, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Column:
    """The text of each list of token ids; null gives an empty text."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, rank_file(ranks, folder))

    return text_of(ids)


def round_trip(text: Column | str, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Column:
    """What :func:`encode` gives and what :func:`decode` makes of it: struct<ids, decoded>.

    Chaining the two would encode each text again for every other use of its ids."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both_of(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, rank_file(ranks, folder))
        return pa.StructArray.from_arrays([ids, _decoded(ids, rank_file(ranks, folder))], ["ids", "decoded"])

    return both_of(text)
