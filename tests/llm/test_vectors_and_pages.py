"""Vector searches, archives and URL rules against brute force and made-up damage."""

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm import exact_topk, nearest, url_filter, warc

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(spark, n=400, size=24):
    x = np.random.default_rng(6).normal(size=(n, size)).astype(np.float32)
    x[50:90] = x[50]  # ties
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(x)]
    odd = [(n, None, 0), (n + 20, [0.0] * size, 0), (n + 2, [float("nan")] * size, 0), (n + 3, [None] * size, 0), (n + 4, [], 0)]
    return spark.createDataFrame(rows + odd, VECTORS), x.astype(float)


def brute(x, k=20):
    out = {}
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
        out[q] = [(i, scores[i]) for i in order]
    return out


def lists(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_nearest_finds_nearly_all(spark):
    df, x = vectors(spark)
    found, want = lists(nearest.nearest(df, F.col("vec_id") % 20 == 0)), brute(x)
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)
    assert all(abs(s - x[i] @ x[q]) < 1e-9 for q, r in found.items() for i, s in r)
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_top_scores_are_exact(spark):
    df, x = vectors(spark)
    found = lists(exact_topk.exact_top(df, F.col("vec_id") % 20 == 0))
    want = brute(np.floor(np.vstack([x, np.zeros((21, x.shape[1]))]) * 64))
    want = {q: r for q, r in want.items() if q < len(x)}
    few = lists(exact_topk.exact_top(df.where("vec_id < 5"), F.col("vec_id") == 0))
    assert {i for i, _ in few[0]} == {1, 2, 3, 4}
    for q, r in want.items():
        assert [s for _, s in found[q]] == [s for _, s in r]


def test_top_scores_break_ties_by_id_and_keep_lengths_apart(spark):
    rows = [(i, [1.0, 1.0], 0) for i in range(30)] + [(i, [1.0, 1.0, 1.0], 0) for i in range(30, 40)]
    found = lists(exact_topk.exact_top(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 3))
    assert found == {3: [(i, 8192) for i in range(22) if i != 3][:20]}
    assert exact_topk.exact_top(spark.createDataFrame([], VECTORS), F.col("vec_id") == 3).count() == 0


def test_top_scores_of_single_components_below_zero(spark):
    x = np.array([[1.0]] + [[-i / 64] for i in range(1, 60)])
    df = spark.createDataFrame([(i, [float(v[0])], 0) for i, v in enumerate(x)], VECTORS)
    found = lists(exact_topk.exact_top(df, F.col("vec_id") == 0))
    assert found[0] == [(i, -64 * i) for i in range(1, 21)]


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 60
    rows = [(1, "http://a.example/x y", page), (5, None, page), (3, "u", "small"), (4, "u", "small"), (7, "v", None),
            (8, "w", "WARC/1.1\r\nfake\r\n\r\n" * 9)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 6 and all(r["gap_bytes"] is None for r in found.values())
    for i, _, html in rows:
        data, r = (html or "").encode(), found[f"<urn:page:{i}>"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["type"] == ("revisit" if i == 5 else "response")
    assert found["<urn:page:5>"]["refers_to"] == "<urn:page:1>"


def record(i, body=b"text"):
    digest = hashlib.sha256(body).hexdigest()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + warc.END


def test_salvage_recovers_what_follows_damage():
    # Deliberately damaged archives.
    broken = record(2).replace(b"text", b"tost")
    plain = record(1) + broken + b"junk" + record(3)
    found = list(warc.salvage(plain))
    assert [r.get("record_id") for r in found if "gap_bytes" not in r] == ["<1>", "<3>"]
    assert sum(r.get("gap_bytes", 0) for r in found) == len(broken) + 4
    members = [gzip.compress(record(i)) for i in range(4)]
    members[1] = members[1][:20] + b"\0\0\0\0" + members[1][24:]
    found = list(warc.salvage(b"".join(members)))
    assert [r["record_id"] for r in found if "gap_bytes" not in r] == ["<0>", "<2>", "<3>"]
    assert sum(r.get("gap_bytes", 0) for r in found) == len(members[1])
    assert list(warc.salvage(b"")) == []
    # One member that holds all records, cut off: what came before the cut stays.
    whole = gzip.compress(b"".join(record(i, random.Random(i).randbytes(500)) for i in range(9)))
    found = list(warc.salvage(whole[:len(whole) // 2]))
    assert [r["record_id"] for r in found[:-1]] == [f"<{i}>" for i in range(len(found) - 1)] and len(found) > 4
    assert found[-1]["problem"] == "gzip: cut off" and found[-1]["gap_bytes"] == len(whole) // 2


def test_pages_of_all_sizes_come_back(spark, tmp_path):
    rows = [(i, None, "x" * n + str(i // 2)) for i, n in enumerate([10, 10, 70_000, 70_000, 2_000_000, 2_000_000, 65_535, 0])]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).drop("payload").collect()}
    assert {int(k[10:-1]): r["payload_digest"] for k, r in found.items()} == {i: hashlib.sha256(h.encode()).hexdigest() for i, _, h in rows}
    assert {k for k, r in found.items() if r["type"] == "revisit"} == {"<urn:page:3>", "<urn:page:5>"}
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [(1, "https://WWW.Example.com/en/a?x", ""), (2, "http://m.example.com/en/a", None), (3, "http://a.example.net/fr/b#c", ""),
            (4, "http://other.example.org/q", canonical("http://a.example.net/fr/b#c")),
            (5, "http://third.example.org/q", canonical("https://www.example.com/en/a") + '<meta http-equiv="refresh" content="0; url=http://x.net/es/">'),
            (6, None, None), (7, "no address", ""), (8, "http://netx/es/", "")]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i]["verdict"] for i in range(1, 9)] == ["allow", "block", "block", "block", "allow", "allow", "allow", "allow"]
    assert [found[i]["rule"] for i in (1, 2, 3, 4, 8)] == ["www.example.com/en/", "example.com/en/", "net/fr/", None, None]
    assert (found[1]["host"], found[1]["path"], found[6]["host"]) == ("www.example.com", "/en/a", "")
