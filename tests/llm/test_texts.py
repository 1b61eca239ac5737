"""Text operators against brute force, libraries and hand-written cases.  All
texts, keys and labels are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import byte_bpe, jobs, language_id, near_duplicates, packing, secret_scan, text_quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "x", "Ünï", "a b\x0bc", "日本 ٣ ½ 😀", "\x1c \xa0é"]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t in enumerate(texts)], DOCS)


def words(rng, n, letters="abcdefghij"):
    return [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 60))) for _ in range(n)]


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.rank_file(name)


def test_secret_patterns_and_redaction(spark):
    # Made-up credentials.
    hexa, key = "0123456789abcdef" * 2, "AKIA" + "Z9" * 9
    texts = [f'é token = "{hexa}" end', f"{key} and api_key:short1 passwd=abc", "secret:token x", f"x{hexa}", *ODD]
    df = documents(spark, texts).withColumn("f", secret_scan.find_secrets("text"))
    rows = df.select("doc_id", "f", secret_scan.redact("text", "f").alias("clean")).orderBy("doc_id").collect()
    spans = [[(f["kind"], f["start"], f["end"]) for f in r["f"]] for r in rows]
    assert spans[0] == [("assign", 2, 2 + 9 + len(hexa)), ("hex", 11, 11 + len(hexa))]
    assert spans[1] == [("access", 0, 22), ("assign", 27, 41)]
    assert spans[2] == [] and spans[3] == [("hex", 1, 33)]
    assert rows[0]["clean"] == 'é [SECRET]" end' and rows[1]["clean"] == "[SECRET] and [SECRET] passwd=abc"
    assert [r["clean"] for r in rows[4:]] == ODD and not any(spans[4:])


def test_keys_deep_in_a_run_or_beside_a_pattern_are_found(spark):
    # Made-up credentials.
    key, hexa = "Zq8Lw2Xr7Tb4Vn9Kd3Hs6Jm1", "0123456789abcdef0123456789abcdef01234567"
    texts = [f"post to https://hooks.slack.com/services/T00000000/B00000000/{key} now", f"see /{hexa}/ghp_{key}{key[:12]} there"]
    rows = documents(spark, texts).withColumn("f", secret_scan.find_secrets("text")) \
        .select("f.kind", secret_scan.redact("text", "f").alias("clean")).collect()
    assert [r["kind"] for r in rows] == [["network"], ["hex", "network"]]
    assert not any(key in r["clean"] for r in rows)


def test_network_on_held_out_findings():
    net = secret_scan.trained_network()
    items, labels = secret_scan.labelled_findings(1500, seed=77)
    found = net.score(secret_scan.windows(items)) >= net.cut
    assert found[labels == 1].mean() >= 0.95 and found[labels == 0].mean() <= 0.05


def test_byte_bpe_equals_the_library(spark):
    import tiktoken

    ranks = byte_bpe._ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ODD + words(rng, 60) + ["".join(rng.choice(" \n\taé'sRe日½_!\x1c\xa01x") for _ in range(40)) for _ in range(300)]
    rows = documents(spark, texts).select("doc_id", "text", byte_bpe.encode("text").alias("ids")) \
        .select("*", byte_bpe.decode("ids").alias("back")).collect()
    for r in rows:
        assert r["ids"] == library.encode_ordinary(r["text"] or "") and r["back"] == (r["text"] or "")


def test_texts_are_encoded_once_and_words_need_no_states(spark, tmp_path, capsys):
    documents(spark, ["a b"]).write.parquet(str(tmp_path / "documents.parquet"))
    job = jobs.token_round_trip(spark, str(tmp_path))
    job.explain()
    assert re.search(r"ArrowEvalPython \[\w+\(text#\d+\)#\d+\], ", capsys.readouterr().out)
    assert job.first()["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()
    encoder = byte_bpe.Encoder(byte_bpe._ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    encoder.encode(words(random.Random(5), 50))
    assert encoder.pieces and len(encoder.transducer.states) == 1


def test_utf8_stream_equals_decoding_at_once():
    rng = random.Random(2)
    for _ in range(3000):
        data = bytes(rng.choice(b"a\xc3\xa9\xe2\x82\xac\xf0\x9f\x98\x80\xed\xa0\xff\xf4\x90") for _ in range(rng.randint(0, 12)))
        stream, cut = byte_bpe.Utf8Stream(), rng.randint(0, 12)
        assert stream.feed(data[:cut]) + stream.feed(data[cut:]) + stream.feed(b"", last=True) == data.decode("utf-8", "replace")


def brute_groups(texts, size, percent=80):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = ODD + words(rng, 25) + ["One Two", "one two"]
    base = " ".join(f"w{i}" for i in range(90)).split()
    for _ in range(60):  # a large group of copies, some of them too far from all others
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    docs = documents(spark, texts)
    rows = near_duplicates.near_duplicates(docs.union(docs.limit(3)), words=4).distinct().orderBy("doc_id").collect()
    sizes, groups = brute_groups(texts, 4)
    assert [r["n_shingles"] for r in rows] == sizes and [r["component_id"] for r in rows] == groups
    assert [r["kept"] for r in rows] == [i == g for i, g in enumerate(groups)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_long_texts_among_many_near_copies(spark):
    shared = [f"w{i}" for i in range(800)]
    pair = [" ".join(shared + [f"{x}336_{i}" for i in range(100)]) for x in "ab"]  # at 0.8 exactly
    rng = random.Random(6)
    # These share buckets with both, but are linked with nothing.
    others = [" ".join(rng.sample(shared, 730) + [f"c{n}_{i}" for i in range(160)]) for n in range(400)]
    rows = near_duplicates.near_duplicates(documents(spark, others + pair), words=1).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [*range(401), 400]


def test_packing_is_gapless_and_whole(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = ODD + words(random.Random(1), 40)
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    rows = packing.pack(documents(spark, texts).repartition(5), length=64).orderBy("sequence_id", "offset").collect()
    fill, seen = {}, [0] * len(texts)
    for r in rows:
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
        seen[r["doc_id"]] += r["length"]
        assert bytes(r["ids"]) == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()
    assert seen == [len(i) for i in ids] and all(n & (n - 1) == 0 for n in fill.values())
    assert packing.pack(documents(spark, []), length=64).count() == 0


def test_pieces_are_cut_as_the_tokenizer_does():
    """Made-up texts with contractions, accents, odd blanks and other scripts, whole and one after another."""
    words = packing._word_tokenizer(byte_bpe.rank_file("word_bpe_49k.json", None))
    texts = ["", None, "  a  b ", "it's 12345, o'clock! 'LL 'sand ''s '", "s ends", "Don't STOP\x1cnow\x85x \xa0y", "\xc9\u0301 \xe9 \u0130I \xdf \xd7\xf7\xff",
             "\u4e2d\u6587 text's \u5b57's", "a\x0bb\x0cc\x1fd", "x" * 300, "<s> </s> hello"]
    want = [[*words.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for _ in range(2):
        found = words.encode(pa.array(["left out", *texts])[1:], b"\2\0\0\0").to_pylist()
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == want
    pieces, stops = packing.cut_pieces(pa.array(["It's 'S1!", None]))
    assert pieces.to_pylist() == ["it", "'s", "'s", "1", "!", "\n", "\n"] and stops.tolist() == [6, 7]


def test_quality_separates_junk_from_held_out_text(spark):
    rng = random.Random(3)
    good = [f"The {a}. And {b}." for a, b in zip(words(rng, 300), words(rng, 300))]
    junk = [t.upper().replace(" ", "!! ") for t in good[:20]] + [" ".join(w for w in t.split() for _ in range(9)) for t in good[:20]]
    docs = documents(spark, good + junk + [None, ""])
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    rows = text_quality.judge(docs, labels).orderBy("doc_id").collect()
    accepted = [r["accepted"] for r in rows]
    assert all(accepted[:200]) and sum(accepted[200:300]) >= 98 and not any(accepted[300:])
    assert text_quality.judge(docs, labels.limit(0)).count() == len(rows)  # nothing to trust


def test_quality_knows_word_order(spark):
    rng = random.Random(4)
    lexicon = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    follows = {w: rng.sample(lexicon, 3) for w in lexicon}

    def sentence():
        out = [rng.choice(lexicon)]
        while len(out) < 80:
            out.append(rng.choice(follows[out[-1]]))
        return out

    good = [sentence() for _ in range(350)]
    mixed = [rng.sample(t, len(t)) for t in good[:50]]
    docs = documents(spark, [" ".join(t) for t in good + mixed])
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    accepted = [r["accepted"] for r in text_quality.judge(docs, labels).orderBy("doc_id").collect()]
    assert sum(accepted[300:350]) >= 49 and not any(accepted[350:])


def test_quality_is_modified_kneser_ney(spark):
    """Surprise of each text by the textbook formula, in which pairs seen once keep a part of their own."""
    rng = random.Random(6)
    lexicon = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60)]
    texts = [" ".join(lexicon[int(60 * rng.random() ** 2)] for _ in range(12)) for _ in range(80)]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["bits"] for r in text_quality.text_bits(docs, docs).collect()}
    halves = [r[0] for r in docs.orderBy("doc_id").select(F.xxhash64("text").bitwiseAND(1)).collect()]

    def discounts(counts):
        n = [sum(c == i for c in counts) for i in range(1, 5)]
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        return [0] + [min(i - 0.05, max(0.05, i - (i + 1) * base * n[i] / n[i - 1])) if n[i - 1] else i / 2 for i in (1, 2, 3)]

    for half in (0, 1):
        pairs = Counter(p for t, h in zip(texts, halves) if h == half for p in pairwise(["", *t.split()]))
        follows = Counter(w for _, w in pairs)
        off, low = discounts(pairs.values()), discounts(follows.values())
        held, total, left = sum(low[min(c, 3)] for c in follows.values()), Counter(), Counter()
        for (before, _), n in pairs.items():
            total[before] += n
            left[before] += off[min(n, 3)]
        for i in (i for i, h in enumerate(halves) if h != half):
            bits = 0.0
            for before, word in pairwise(["", *texts[i].split()]):
                alone = (follows[word] - low[min(follows[word], 3)] + held / text_quality.WORDS) / len(pairs)
                n, seen = pairs[before, word], total[before]
                bits -= math.log2((n - off[min(n, 3)]) / seen + left[before] / seen * alone if seen else alone)
            assert found[i] == pytest.approx(bits, rel=1e-3)


def test_languages_on_held_out_text(spark):
    rng = random.Random(5)
    texts = {"xx": words(rng, 200, "abcdefgh"), "yy": words(rng, 200, "ijklmnop"), "zz": words(rng, 200, "qrstuvwä")}
    train = [documents(spark, t[:150], lang) for lang, t in texts.items()]
    model = language_id.fit_languages(train[0].union(train[1]).union(train[2]))
    for lang, t in texts.items():
        found = documents(spark, t[150:]).select(language_id.identify("text", model).alias("f")).select("f.*").collect()
        assert sum(r["lang"] == lang for r in found) >= 49
    none = documents(spark, [None, "", "12 !?"]).select(language_id.identify("text", model).alias("f")).select("f.*").collect()
    assert {(r["lang"], r["score"]) for r in none} == {("und", 0.0)}
    assert language_id.fit_languages(train[0].limit(0)) is None


def test_crc_and_digest_of_ids_are_those_of_python(spark):
    row = spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00")).alias("c"), F.sha2(F.lit("1 2"), 256).alias("d")).first()
    assert row["c"] == zlib.crc32(b"\x01\0\0\0") and row["d"] == hashlib.sha256(b"1 2").hexdigest()


def test_word_pairs_travel_in_little_room():
    rng = np.random.default_rng(7)
    pair, n = np.unique(rng.integers(0, 1 << 39, 1 << 20)), 1 + rng.integers(0, 300, 1 << 20)
    n = n[:len(pair)]
    rows = text_quality.bucketed(pair, n).to_pylist()
    key, more = map(np.concatenate, zip(*map(text_quality.opened_bucket, rows)))
    back = key * text_quality._TURN_BACK & (1 << 39) - 1
    order = np.argsort(back)
    assert (back[order] == pair).all() and (more[order] == n).all()
    assert sum(len(r["places"]) for r in rows) <= 3 * len(pair)


def test_the_sieve_passes_all_known_word_pairs_and_few_others(spark):
    known, other = np.random.default_rng(5).integers(0, 1 << 39, (2, 200_000))
    sieve = text_quality.sieve_of(spark.createDataFrame(pa.table({"pair": known})))
    assert len(text_quality.sifted(sieve, known)) == len(known)
    assert len(text_quality.sifted(sieve, other)) < len(other) // 1000
