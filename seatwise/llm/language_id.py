"""Language identification with error-correcting output codes.

Every language gets a codeword; one binary classifier over hashed byte n-grams
predicts each bit.  A text's language is that whose codeword costs the bit
scores least under the logistic loss, so a few wrong bits do no harm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.shingles import text_chunks
from seatwise.session import ship_package

FEATURES = 4096
#: Texts that training takes of each language at most, about.
SAMPLE = 500
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # digits, marks and blanks only part words
_FOLD[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def features(texts: pa.Array) -> np.ndarray:
    """Root frequencies of hashed two- and three-byte sequences, of length one for each text."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, data, offsets in text_chunks(texts):
        c = _FOLD[data]
        pairs = c[:-1] * np.uint32(257) + c[1:]
        two = (pairs * np.uint32(2654435761)) >> np.uint32(20)
        three = ((pairs[:-1] * np.uint32(263) + c[2:]) * np.uint32(2246822519)) >> np.uint32(20)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if b - a > 1:
                out[row + i] = np.bincount(two[a:b - 1], minlength=FEATURES) + np.bincount(three[a:max(a, b - 2)], minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """One row of +1 and -1 for each language, chosen for distance between rows and between columns."""
    bits = max(8, 4 * int(np.ceil(np.log2(max(2, languages)))) + 3)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        words = np.where(rng.random((languages, bits)) < 0.5, -1, 1)
        for bit in range(bits):  # a bit that is the same for all says nothing
            if languages > 1 and abs(words[:, bit].sum()) == languages:
                words[rng.integers(languages), bit] *= -1
        distance = (bits - words @ words.T)[~np.eye(languages, dtype=bool)].min() // 2 if languages > 1 else bits
        if distance > apart:
            best, apart = words, distance
    return best.astype(np.float32)


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, words: np.ndarray, doubt: float):
        self.languages, self.weights, self.words, self.doubt = languages, weights, words, doubt

    def shares(self, x: np.ndarray) -> np.ndarray:
        """How well each language's codeword fits the bit scores; rows add up to one."""
        scores = x @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.logaddexp(0, -scores * word).sum(axis=1) for word in self.words], axis=1)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE, steps: int = 150, rate: float = 20.0) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows that lack either are left out.

    About ``per_language`` texts of each language, picked by a hash of the text,
    are gathered for training.  None if there is nothing to learn from."""
    ship_package(docs.sparkSession)
    known = docs.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = known.where(picked).select("lang", "text").toArrow()
    languages = sorted(sizes)
    x = features(sample.column("text").combine_chunks())
    words = codewords(len(languages))
    target = words[[languages.index(v) for v in sample.column("lang").to_pylist()]]
    weights = np.zeros((FEATURES + 1, words.shape[1]), dtype=np.float32)
    for _ in range(steps):
        slope = -target / (1 + np.exp(target * (x @ weights[:-1] + weights[-1]))) / max(1, len(x))
        weights[:-1] -= rate * (x.T @ slope + 1e-5 * weights[:-1])
        weights[-1] -= slope.sum(axis=0)
    model = LanguageModel(languages, weights, words, 0.0)
    # Doubtful is what fits worse than nearly every text of known language.
    model.doubt = float(min(0.5, np.quantile(model.shares(x).max(axis=1), 0.001))) if len(x) else 0.0
    return model


def identify(text: Column | str, model: LanguageModel | None) -> Column:
    """(lang, score, ambiguous) of each whole text.

    A null text, or one without letters, is ``und`` with score 0; so is every
    text without a model.  ``ambiguous``: the best codeword hardly beats the next."""

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for at in range(0, len(texts) if model else 0, 1024):
            shares = model.shares(features(texts[at:at + 1024]))
            best[at:at + 1024], score[at:at + 1024] = shares.argmax(axis=1), shares.max(axis=1)
        if not model:
            lettered[:] = False
        lang = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        score = np.where(lettered, score, 0.0)
        doubtful = score < model.doubt if model else np.ones(len(texts), dtype=bool)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(doubtful)], ["lang", "score", "ambiguous"])

    return predict(text)

