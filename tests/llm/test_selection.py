"""Collocations, importance resampling and toxicity against brute force and on
held-out texts.  All texts and labels are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from seatwise.llm import collocations, importance, toxicity

DOCS = "doc_id long, text string, lang string, phrase string, n long, score double"
ODD = [None, "", " \n\t ", ".", "x", "Ünï ünï", "日本 ٣ ½ 😀", "a" * 70 + " b", "\x00 a\x0bb"]
LOWER = {c: c + 32 for c in range(65, 91)}


def frame(spark, texts, langs=("en",)):
    """Documents with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "own", -1, 0.5) for i, t in enumerate(texts)], DOCS)


def sentences(rng, n, size=40):
    lexicon = ["in", "spite", "of", "New", "york", "the", "é", "Stock", "exchange", "b2"]
    return ["".join(rng.choice(lexicon) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randrange(size))) for _ in range(n)]


def test_windows_are_read_once(spark, capsys):
    counted = collocations.windows(frame(spark, ["a b c"]))
    collocations.phrase_counts(counted, 3, 10).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "ReusedExchange" not in plan


def test_collocations_equal_brute_force(spark):
    texts, langs = sentences(random.Random(1), 300) + ODD + ["in spite of it all"] * 40, ("en", None, "d\te")
    got = [tuple(r) for r in collocations.collocations(frame(spark, texts, langs).repartition(7), k=50).collect()]
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for i, text in enumerate(texts):
        lang = langs[i % 3] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[at:at + k]) for k in (1, 2, 3) for at in range(len(w) - k + 1))
    want = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:50])]
    assert sorted(got) == sorted(want) and len(want) > 60
    assert collocations.collocations(frame(spark, [])).count() == 0


def features(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return w, [zlib.crc32(f.encode()) % importance.BUCKETS for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def test_importance_resampling_equals_brute_force(spark):
    texts, target = sentences(random.Random(2), 200) + ODD, ["the stock exchange in new york", None, "spite"]
    rows = importance.resample(frame(spark, texts), frame(spark, target)).collect()
    found = [features(t) for t in texts]
    s, t = (collections.Counter(b for f in group for b in f) for group in ([f for _, f in found], [features(x)[1] for x in target]))
    n, m = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    want = {}
    for i, (words, f) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in f) // max(len(f), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    drawn = sorted((i for i in want if len(found[i][0]) >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(drawn[:len(drawn) // 4]):
        want[i][3] = place + 1
    assert {r[0]: list(r[1:]) for r in rows} == want and len(drawn) > 40
    assert importance.resample(frame(spark, []), frame(spark, [])).count() == 0


def test_toxicity_learns_a_pair_that_single_words_do_not_tell(spark):
    rng = random.Random(3)
    filler = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def document(insult, group):
        return " ".join(rng.sample(filler, 30) + ["grobian"] * insult + ["outlanders"] * group).title(), int(insult and group)

    made = [document(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1500)]
    docs = frame(spark, [t for t, _ in made] + ODD)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made[:1000])], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 1000"), labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity("text", model)).collect()]
    assert np.mean([(s >= 0.7) == y for s, (_, y) in zip(scores[1000:1500], made[1000:])]) > 0.99
    assert all(0 <= s < 0.7 for s in scores[1500:])
    # One label alone teaches nothing.
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")).known.sum() == 0
    assert toxicity.fit_toxicity(docs.limit(0), labels).bias < 0
    assert [len(t) for t in toxicity.terms.func(pa.array(["a b, A!", None])).to_pylist()] == [2, 0]
