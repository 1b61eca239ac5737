"""Toxicity by a factorization machine over hashed terms.

Every term has a weight and a short vector.  Two terms in one text add the
product of their vectors, so the model learns pairs, such as an insult beside
the name of a group, that count for more or less than their two weights.
Only terms with evidence are learnt: long harmless texts stay harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.llm.shingles import mix, text_chunks, word_hashes
from seatwise.session import ship_package

TERMS = 1 << 20
#: Labelled documents that training takes of each label at most.
SAMPLE = 3000

#: Words are letters and digits; marks only part them.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:48], _FOLD[58:65], _FOLD[91:97], _FOLD[123:128] = 32, 32, 32, 32


def term_rows(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, the row each term is in, term) for groups of texts, each term
    once for each text; only ``wanted`` terms if given."""
    for first, data, offsets in text_chunks(texts):
        words, ranges, _ = word_hashes(_FOLD[data], offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(ranges))
        term = (words >> np.uint64(44)).astype(np.int64)
        if wanted is not None:
            row, term = row[wanted[term]], term[wanted[term]]
        both = np.unique(row * TERMS + term)
        yield first, len(offsets) - 1, both // TERMS, both % TERMS


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def terms(texts: pa.Array) -> pa.Array:
    """The distinct hashed terms of each whole text; null has none."""
    found = [np.split(t.astype(np.int32), np.cumsum(np.bincount(r, minlength=n))[:-1]) for _, n, r, t in term_rows(texts)]
    return pa.array([t for part in found for t in part], pa.list_(pa.int32()))


class FactorizationMachine:
    """score = bias + sum of weights + sum over pairs of vector products, as log odds."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.weights, self.vectors = bias, weights, vectors
        self.known = (weights != 0) | (vectors != 0).any(axis=1)

    def log_odds(self, rows: int, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each row, and the sum of its terms' vectors."""
        add = lambda x: np.bincount(row, weights=x, minlength=rows)
        v = self.vectors[term]
        total = np.stack([add(v[:, f]) for f in range(v.shape[1])], axis=1)
        return self.bias + add(self.weights[term]) + ((total ** 2).sum(axis=1) - add((v ** 2).sum(axis=1))) / 2, total


def _once(row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
    """A weight for each text, so that copies of one text count about as much as one."""
    least = np.zeros((2, rows), dtype=np.uint64)
    for i, seed in enumerate((0x51ED270B, 0x2545F491)):
        least[i] = np.iinfo(np.uint64).max
        np.minimum.at(least[i], row, mix(term.astype(np.uint64) + np.uint64(seed)))
    _, group, size = np.unique(mix(least[0]) ^ least[1], return_inverse=True, return_counts=True)
    return 1 / size[group]


def _telling(row: np.ndarray, term: np.ndarray, toxic: np.ndarray, weight: np.ndarray, errors: float, least: int = 5) -> np.ndarray:
    """Terms that are in more or fewer toxic texts than chance explains, by ``errors`` standard errors."""
    share = (weight * toxic).sum() / max(weight.sum(), 1e-9)
    n = np.bincount(term, weights=weight[row], minlength=TERMS)
    over = np.bincount(term, weights=(weight * (toxic - share))[row], minlength=TERMS)
    return (n >= least) & (np.abs(over) > errors * np.sqrt(n * share * (1 - share) + 1e-9))


def train(rows: int, row: np.ndarray, term: np.ndarray, toxic: np.ndarray, share: float, factors: int = 4,
          errors: float = 5.0, steps: int = 400, rate: float = 0.1, shrink: float = 1e-4) -> FactorizationMachine:
    """Fit to ``rows`` texts by AdaGrad on the logistic loss.

    ``share`` is how many of all labelled texts are toxic: texts are weighted so
    that scores are probabilities there, whatever the sample's mix.  Learnt are
    terms that tell toxic texts from others by themselves, and terms that do so
    among the texts that hold one of those."""
    once = _once(row, term, rows)
    alone = _telling(row, term, toxic, once, errors)
    near = np.zeros(rows, dtype=bool)
    near[row[alone[term]]] = True
    within = near[row]
    learnt = alone | _telling(row[within], term[within], toxic, once * near, errors)
    row, term = row[learnt[term]], term[learnt[term]]
    ids, term = np.unique(term, return_inverse=True)
    n = len(ids)
    rng = np.random.default_rng(5)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(n), rng.normal(0, 0.1, (n, factors)))
    weight = np.where(toxic, share / max(1e-9, once[toxic].sum()), (1 - share) / max(1e-9, once[~toxic].sum())) * once
    seen_w, seen_v, seen_b = np.full(n, 1e-8), np.full((n, factors), 1e-8), 1e-8
    for _ in range(steps):
        z, total = model.log_odds(rows, row, term)
        slope = weight * (1 / (1 + np.exp(-z)) - toxic)
        by_term = np.bincount(term, weights=slope[row], minlength=n)
        pull = slope[:, None] * total
        by_vector = np.stack([np.bincount(term, weights=pull[row, f], minlength=n) for f in range(factors)], axis=1) - model.vectors * by_term[:, None]
        by_term, by_vector = by_term + shrink * model.weights, by_vector + shrink * model.vectors
        seen_w, seen_v, seen_b = seen_w + by_term ** 2, seen_v + by_vector ** 2, seen_b + slope.sum() ** 2
        model.weights -= rate * by_term / np.sqrt(seen_w)
        model.vectors -= rate * by_vector / np.sqrt(seen_v)
        model.bias -= rate * slope.sum() / np.sqrt(seen_b)
    weights, vectors = np.zeros(TERMS, dtype=np.float32), np.zeros((TERMS, factors), dtype=np.float32)
    weights[ids], vectors[ids] = model.weights, model.vectors
    return FactorizationMachine(float(model.bias), weights, vectors)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn from the ``text`` of ``docs`` whose doc_id ``labels`` marks as toxic 1 or 0.

    At most ``sample`` documents of each label are taken, by a hash of their id.
    With one label alone, every text gets that label's score."""
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"]), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1) if sizes else 1e-3
    taken = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    taken = taken[0].union(taken[1]).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id") \
        .select("toxic", terms("text").alias("terms")).limit(2 * sample).toArrow()
    found = rows.column("terms").combine_chunks()
    if len(sizes) < 2:
        return FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32))
    length = np.diff(found.offsets.to_numpy())
    return train(len(rows), np.repeat(np.arange(len(rows)), length), found.flatten().to_numpy().astype(np.int64),
                 rows.column("toxic").to_numpy() == 1, share)


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """Probability that each whole text is toxic; null and empty texts get that of no terms."""
    known = np.flatnonzero(model.known)
    small = known, model.bias, model.weights[known], model.vectors[known]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ids, bias, weights, vectors = small
        wanted, place = np.zeros(TERMS, dtype=bool), np.zeros(TERMS, dtype=np.int32)
        wanted[ids], place[ids] = True, np.arange(len(ids))
        machine, out = FactorizationMachine(bias, weights, vectors), np.zeros(len(texts))
        for first, n, row, term in term_rows(texts, wanted):
            out[first:first + n] = machine.log_odds(n, row, place[term])[0]
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)
