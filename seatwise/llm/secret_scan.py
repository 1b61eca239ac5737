"""Secrets in texts: fixed patterns plus a small character network.

Three patterns (an assigned value, an access key, a long hex string) always
count.  Every other long run of key characters is a candidate; a character
convolutional network judges it together with the text around it.  The network
is trained once per process on made-up labelled findings, its outputs are
calibrated on held-out findings, and the cut is the highest one that keeps the
wanted recall there.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Access keys and hex strings lie within such runs, and so do the network's candidates.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
KINDS = ("assign", "access", "hex", "network")
FINDING = "array<struct<kind:string,start:int,end:int,score:float>>"

BEFORE, INSIDE, AFTER = 24, 44, 4
WIDTH = BEFORE + INSIDE + AFTER
#: A longer candidate is read in overlapping parts that begin this far from each other.
STEP = 11
FILTERS, SPAN = 24, 5
RECALL = 0.98

_CODE = np.full(256, 95, dtype=np.int64)
_CODE[32:127] = np.arange(95)
_CODES = 97  # printable ASCII, anything else, padding


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns, leftmost and non-overlapping per kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    for run in RUN.finditer(text):
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, run.start(), run.end())]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end())]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Runs with a digit and a letter; where a pattern lies in a run, what is left beside it."""
    out, taken, first = [], sorted((a, b) for a, _, b in taken), 0
    for run in RUN.finditer(text):
        at, end = run.span()
        while first < len(taken) and taken[first][1] <= at:
            first += 1
        parts = []
        for a, b in taken[first:]:
            if a >= end:
                break
            parts.append((at, a))
            at = max(at, b)
        parts.append((at, end))
        out += [(a, b) for a, b in parts if RUN.fullmatch(text, a, b) and re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]
    return out


def parts_to_read(a: int, b: int) -> list[tuple[int, int]]:
    """The candidate from ``a`` to ``b``, then overlapping parts that together cover all of it."""
    last = b - INSIDE
    return [(a, b)] + [(i, i + INSIDE) for i in (*range(a + STEP, last, STEP), last) if i > a]


def windows(items: list[tuple[str, int, int]]) -> np.ndarray:
    """Character codes of each (text, start, end) with its surroundings, doubled
    so that a character inside the candidate differs from one beside it."""
    out = np.full((len(items), WIDTH), 96, dtype=np.int64)
    for row, (text, a, b) in enumerate(items):
        parts = ((text[max(0, a - BEFORE):a], BEFORE - min(a, BEFORE), 0), (text[a:min(b, a + INSIDE)], BEFORE, _CODES),
                 (text[b:b + AFTER], BEFORE + INSIDE, 0))
        for part, at, shift in parts:
            codes = _CODE[np.frombuffer(part.encode("latin-1", "replace"), dtype=np.uint8)]
            out[row, at:at + len(codes)] = codes + shift
    return out


class CharNetwork:
    """One convolution over characters, the maximum over positions, one output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.kernel = (rng.normal(size=(SPAN, 2 * _CODES, FILTERS)) * 0.15).astype(np.float32)
        self.bias = np.zeros(FILTERS, dtype=np.float32)
        self.out = (rng.normal(size=FILTERS) * 0.2).astype(np.float32)
        self.shift = 0.0
        self.scale, self.offset, self.cut = 1.0, 0.0, 0.5

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = x.shape[1] - SPAN + 1
        total = sum(self.kernel[k][x[:, k:k + n]] for k in range(SPAN)) + self.bias
        return np.maximum(total.max(axis=1), 0), total.argmax(axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._pooled(x)[0] @ self.out + self.shift

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> None:
        """Adagrad on the logistic loss."""
        rng = np.random.default_rng(1)
        grads = [np.full(p.shape, 1e-3, dtype=np.float32) for p in (self.kernel, self.bias, self.out)]
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                rows = order[i:i + batch]
                pooled, at = self._pooled(x[rows])
                error = (1 / (1 + np.exp(-(pooled @ self.out + self.shift))) - y[rows]) / len(rows)
                back = error[:, None] * self.out * (pooled > 0)
                kernel = np.zeros_like(self.kernel)
                for k in range(SPAN):
                    codes = np.take_along_axis(x[rows], at + k, axis=1)
                    np.add.at(kernel[k], (codes, np.arange(FILTERS)[None, :]), back)
                self.shift -= rate * float(error.sum())
                for p, g, d in zip((self.kernel, self.bias, self.out), grads, (kernel, back.sum(0), error @ pooled)):
                    g += d * d
                    p -= rate * d / np.sqrt(g)

    def calibrate(self, x: np.ndarray, y: np.ndarray, recall: float) -> None:
        """Fit the slope and offset of the logits, then take the highest cut with at least ``recall``."""
        z, a, b = self.logits(x), 1.0, 0.0
        for _ in range(500):
            e = 1 / (1 + np.exp(-(a * z + b))) - y
            a, b = a - 0.1 * float((e * z).mean()), b - 0.1 * float(e.mean())
        self.scale, self.offset = a, b
        found = np.sort(self.score(x)[y == 1])
        self.cut = float(found[int(len(found) * (1 - recall))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.logits(x) + self.offset)))


def labelled_findings(n: int, seed: int) -> tuple[list[tuple[str, int, int]], np.ndarray]:
    """``n`` made-up findings (text, start, end), half of them secrets.

    Secrets are random keys in common shapes; the others are addresses, paths,
    file names, dates, versions, identifiers and record numbers."""
    import random

    r = random.Random(seed)
    any_of = lambda chars, k: "".join(r.choice(chars) for _ in range(k))
    letters, alnum = string.ascii_lowercase, string.ascii_letters + string.digits
    word = lambda: any_of(letters, r.randint(2, 10))
    secrets = (
        lambda: any_of(alnum, r.randint(24, 64)), lambda: any_of(alnum + "+/", r.choice((40, 44, 64))) + r.choice(("", "=", "==")),
        lambda: r.choice(("ghp_", "gho_", "sk-", "sk_live_", "pk_live_", "xoxb-", "glpat-")) + any_of(alnum, r.randint(20, 40)),
        lambda: f"eyJ{any_of(alnum, 20)}.eyJ{any_of(alnum + '_-', 30)}.{any_of(alnum + '_-', 40)}",
        lambda: "AIza" + any_of(alnum + "_-", 35), lambda: any_of(string.digits + "ABCDEF", r.choice((32, 40, 64))))
    plain = (
        lambda: "/".join(word() for _ in range(r.randint(3, 6))) + f"/{r.randint(1, 9999)}",
        lambda: f"{word()}-{word()}-{word()}-{r.randint(1, 99999)}", lambda: f"{word()}.{word()}{r.randint(1, 99)}.example.com",
        lambda: f"{word()}_{word()}_20{r.randint(10, 29)}-{r.randint(10, 12)}-{r.randint(10, 28)}.{r.choice(('txt', 'csv', 'jpg', 'html'))}",
        lambda: f"{word()}{word()}{word()}{r.randint(0, 99)}", lambda: "-".join(any_of("0123456789abcdef", k) for k in (8, 4, 4, 4, 12)),
        lambda: f"v{r.randint(1, 9)}.{r.randint(0, 20)}.{r.randint(0, 99)}-{word()}.{word()}",
        lambda: f"20{r.randint(10, 29)}-0{r.randint(1, 9)}-1{r.randint(0, 9)}T1{r.randint(0, 9)}.{r.randint(10, 59)}.{r.randint(10, 59)}Z",
        lambda: (word().capitalize() + word().capitalize() + word().capitalize() + word().capitalize())[:40] + str(r.randint(1, 99)))
    items, labels = [], np.zeros(n)
    for i in range(n):
        labels[i] = i % 2
        item = r.choice(secrets if i % 2 else plain)()
        item += "x" * (20 - len(item)) if not i % 2 else ""
        lead = " ".join(word() for _ in range(r.randint(0, 6)))
        lead += r.choice(("", " ", " ", ": ", "=", ' "', "\n")) if not i % 2 or r.random() < 0.6 else \
            r.choice((" key ", " credential: ", " auth=", " Bearer ", ' pwd "', " private_key "))
        items.append((f"{lead}{item}{r.choice((' ', '. ', chr(34), chr(10), ', '))}{word()}", len(lead), len(lead) + len(item)))
    return items, labels


@lru_cache(maxsize=4)
def trained_network(findings: int = 3000, recall: float = RECALL) -> CharNetwork:
    """The network after training on two thirds of ``findings`` made-up
    findings; the last third calibrates it and sets the cut."""
    items, labels = labelled_findings(findings, seed=11)
    x, part = windows(items), findings * 2 // 3
    net = CharNetwork()
    net.fit(x[:part], labels[:part])
    net.calibrate(x[part:], labels[part:], recall)
    return net


def find_secrets(text: Column | str, recall: float = RECALL) -> Column:
    """Findings (kind, start, end, score) of each whole text, in order of start.

    Offsets count code points and ``end`` is exclusive.  Kinds ``assign``,
    ``access`` and ``hex`` are the patterns and always stay; ``network`` marks
    further candidates that the network takes for secrets.  ``score`` is the
    network's calibrated probability, of a long candidate the highest of its parts.
    A null or empty text has no findings."""
    net = trained_network(recall=recall)

    @F.arrow_udf(FINDING)
    def scan(texts: pa.Array) -> pa.Array:
        rows, items, places, scores = [], [], [], []

        def read() -> None:
            scores.extend(net.score(windows(items)).tolist())
            items.clear()

        for i, text in enumerate(texts.to_pylist()):
            found = base_findings(text) if text else []
            more = candidates(text, found) if text else []
            rows.append([])
            for kind, a, b in [(k, a, b) for a, k, b in found] + [(3, a, b) for a, b in more]:
                for x, y in parts_to_read(a, b) if kind == 3 else [(a, b)]:
                    items.append((text[max(0, x - BEFORE):y + AFTER], min(x, BEFORE), min(x, BEFORE) + y - x))
                    places.append((i, a, kind, b))
                    if len(items) == 512:
                        read()
        if items:
            read()
        best: dict[tuple[int, int, int, int], float] = {}
        for place, score in zip(places, scores):
            best[place] = max(score, best.get(place, 0.0))
        for (i, a, kind, b), score in best.items():
            if kind < 3 or score >= net.cut:
                rows[i].append((a, kind, b, score))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in sorted(r)] for r in rows],
                        type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                 ("score", pa.float32())])))

    return scan(text)


def redact(text: Column | str, findings: Column | str, mark: str = "[SECRET]") -> Column:
    """The text with every finding replaced by ``mark``; overlapping findings share one."""
    text, findings = (F.col(c) if isinstance(c, str) else c for c in (text, findings))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, f: F.when(f["end"] <= acc["at"], acc).otherwise(F.struct(
        F.when(f["start"] >= acc["at"], F.concat(acc["done"], F.substring(text, acc["at"] + 1, f["start"] - acc["at"]), F.lit(mark)))
        .otherwise(acc["done"]).alias("done"), f["end"].alias("at")))
    return F.when(F.size(findings) > 0, F.aggregate(
        findings, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)
