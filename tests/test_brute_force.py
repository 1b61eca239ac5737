"""Cross-listing jobs against brute-force Python versions on the test tables."""

import collections
import csv
import io
import itertools
import re

import pytest

from seatwise.plans import analytics_jobs, capture_jobs, rowlog_jobs, rowlog_sql, search_jobs, snapshot_jobs
from tests.compare import duck

NOTICE = "Alamat detail dikasih setelah lamaranmu diterima."


def norm(t):
    if t is None:
        return None
    return " ".join(t.split()) or None


def fold(t):
    t = norm(t)
    return t.casefold() if t is not None else None


def repair(row):
    title, org, loc, addr = (norm(row[k]) for k in ("title", "organizer", "location", "address"))
    if loc:
        m = re.fullmatch(r"(.+?)(?: \1)+", loc, re.I)
        loc = m.group(1) if m else loc
    if org and title and loc:
        i = org.find(title)
        if i >= 0:
            j = org.rfind(loc, i + len(title))
            if j >= 0:
                org = org[i + len(title):j].strip() or None
    if addr and addr.endswith(NOTICE):
        addr = addr[: -len(NOTICE)].strip() or None
    progs = re.sub(r"^[: ]+", "", norm(row["programs"]) or "") or None
    split = lambda v: sorted({p.strip() for p in (v or "").split(",") if p.strip()})
    return dict(title=title, organizer=org, location=loc, address=addr, programs=progs,
                program_list=split(progs), level_list=split(norm(row["education"])))


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def current(request, data_root):
    root = f"{data_root}/{request.param}"
    rows, cols = duck(root, rowlog_sql.CURRENT_LISTINGS_SQL)
    return root, [dict(zip(cols, r)) for r in rows]


def test_near_duplicates(spark, current):
    root, cur = current
    words = {}
    for r in cur:
        if r["description"]:
            w = set(re.findall(r"[^\W_]+", r["description"].casefold()))
            if w:
                words[r["url"]] = w
    got = {(r.url_a, r.url_b): r.similarity for r in analytics_jobs.near_duplicate_descriptions(spark, root).collect()}
    for a, b in itertools.combinations(sorted(words), 2):
        j = len(words[a] & words[b]) / len(words[a] | words[b])
        if j >= 0.9:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) < 1e-12


def test_repost_clusters(spark, current):
    root, cur = current
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = collections.defaultdict(list)
    for r in cur:
        rep = repair(r)
        if fold(r["title"]) and rep["address"]:
            groups[("t", fold(r["title"]), rep["address"])].append(r["url"])
        if rep["organizer"] and norm(r["description"]):
            groups[("o", rep["organizer"], norm(r["description"]))].append(r["url"])
    for urls in groups.values():
        for u in urls[1:]:
            parent[find(u)] = find(urls[0])
    comps = collections.defaultdict(set)
    for u in list(parent):
        comps[find(u)].add(u)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r.url: (r.cluster, r.size) for r in analytics_jobs.repost_clusters(spark, root).collect()}
    assert got == want


def _valid_searches(root):
    rows, cols = duck(root, f"SELECT s.*, v.valid FROM searches s JOIN ({rowlog_sql.VALIDATE_SEARCHES_SQL}) v USING (search_id)")
    return [dict(zip(cols, r)) for r in rows if r[-1]]


def test_match_and_many_search_ranking(spark, current):
    root, cur = current
    searches = _valid_searches(root)
    want = set()
    for r in cur:
        rep = repair(r)
        levels = {fold(x) for x in rep["level_list"]}
        progs = {fold(x) for x in rep["program_list"]}
        for s in searches:
            if fold(s["city"]) != fold(rep["location"]):
                continue
            if s["education"] is not None and fold(s["education"]["label"]) not in levels:
                continue
            if not {fold(p["label"]) for p in s["programs"]} & progs:
                continue
            want.add((s["search_id"], r["url"], r["run_id"]))
    got = {tuple(r) for r in search_jobs.match_searches(spark, root).collect()}
    assert got == want
    by_url = {r["url"]: r for r in cur}
    inf = float("inf")
    key = lambda u: ((by_url[u]["ratio"] is None, by_url[u]["ratio"] or 0), (by_url[u]["applicants"] is None,
                     by_url[u]["applicants"] or 0), (by_url[u]["title"] is None, by_url[u]["title"] or ""), u)
    per = collections.defaultdict(list)
    for sid, url, _ in want:
        per[sid].append(url)
    top = {(sid, i + 1): u for sid, us in per.items() for i, u in enumerate(sorted(us, key=key)[:10])}
    got = {(r.search_id, r["rank"]): r.url for r in search_jobs.many_search_ranking(spark, root).collect()}
    assert got == top and inf


def test_frequent_organizers(spark, current):
    root, cur = current
    orgs = collections.Counter(o for o in (norm(repair(r)["organizer"]) for r in cur) if o)
    n = sum(orgs.values())
    got = {r.organizer: r.approx_listings for r in rowlog_jobs.frequent_organizers(spark, root).collect()}
    for org, c in orgs.items():
        if c >= 0.01 * n:
            assert org in got and abs(got[org] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert org not in got


def test_approx_ratio_quantiles(spark, current):
    root, cur = current
    groups = collections.defaultdict(list)
    for r in cur:
        if r["ratio"] is not None:
            groups[norm(r["location"])].append(r["ratio"])
    got = {r.location: r for r in rowlog_jobs.approx_ratio_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for loc, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[loc].n == n
        for q, v in ((0.5, got[loc].p50), (0.9, got[loc].p90)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_approx_distinct_urls(spark, data_root):
    from pyspark.sql import functions as F

    from seatwise.functions.urls import canonical_url
    from seatwise.sources.tables import read_table

    root = f"{data_root}/sf0.1"
    c = capture_jobs.Crawl(spark, root)
    exact = c.captures.where(F.col("kind") == "detail").select("run_id", canonical_url("url").alias("url")) \
        .join(c.stamps, "run_id").groupBy("search_city").agg(F.count_distinct("url").alias("n"))
    exact = {r.search_city: r.n for r in exact.collect()}
    got = {r.search_city: r.estimate for r in capture_jobs.approx_distinct_urls(spark, root).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n
    assert read_table


def test_result_csv_round_trip(spark, data_root):
    """Rendered CSV text parses back to exactly the ranked rows."""
    root = f"{data_root}/sf0.01"
    ranked = {(r.run_id, r.url): r for r in rowlog_jobs.rank_row_log(spark, root).collect()}
    rendered = snapshot_jobs.render_result_csv(spark, root).collect()
    assert rendered
    for r in rendered:
        assert r.csv.startswith("﻿peringkat_peluang,") and r.csv.endswith("\n")
        rows = list(csv.reader(io.StringIO(r.csv[1:], newline="")))
        header, body = rows[0], rows[1:]
        assert len(header) == 24
        assert [int(x[0]) for x in body] == list(range(1, len(body) + 1))
        for rec in body:
            want = ranked[(r.run_id, rec[14])]
            assert rec[1] == (want.title or "") and rec[11] == (want.description or "")
            assert rec[18] == ("" if want.ratio is None else repr(want.ratio))
            assert rec[23] == want.scraped_at.strftime("%Y-%m-%d %H:%M:%S")
    # And the loader reads the same text back into the typed layout.
    files = spark.createDataFrame([(f"/x/{r.file_name}", None, r.csv) for r in rendered],
                                  "file_path string, written_at timestamp_ntz, content string")
    from seatwise.sources import snapshots
    back = {(r.url): r for r in snapshots.load(files).collect()}
    for (run, url), want in ranked.items():
        got = back[url]
        assert (got.peringkat_peluang, got.kuota, got.jumlah_pelamar, got.rasio_pelamar_per_kuota,
                got.estimasi_peluang_sederhana_persen, got.kategori_persaingan, got.deskripsi) == \
            (want["rank"], want.quota, want.applicants, want.ratio, want.chance_pct, want.band, want.description)


def test_cross_run_changes(spark, data_root):
    root = f"{data_root}/sf0.1"
    cards = collections.defaultdict(set)
    for r in capture_jobs.union_pages(spark, root).collect():
        cards[r.run_id].add(r.url)
    captured = {r[0] for r in duck(root, "SELECT DISTINCT run_id FROM captures")[0]}
    logged = collections.defaultdict(set)
    for run, url in duck(root, "SELECT DISTINCT run_id, url FROM scraped_rows")[0]:
        logged[run].add(url)
    runs = duck(root, "SELECT search_id, scraped_at, run_id FROM runs ORDER BY search_id, scraped_at, run_id")[0]
    want = set()
    for search, group in itertools.groupby(runs, key=lambda r: r[0]):
        group = list(group)
        for (_, _, prev), (_, _, run) in zip(group, group[1:]):
            sets = {x: (cards[x] if x in captured else logged[x]) for x in (prev, run)}
            want |= {(search, run, prev, u, "added") for u in sets[run] - sets[prev]}
            want |= {(search, run, prev, u, "removed") for u in sets[prev] - sets[run]}
    got = {tuple(r) for r in capture_jobs.cross_run_changes(spark, root).collect()}
    assert want and got == want


def test_connected_components_follow_long_chains(spark):
    """A chain of 60 links (made up) ends in one component."""
    from seatwise.operators.similarity import grouped_components

    edges = [(f"n{i:03d}", f"g{i}") for i in range(60)] + [(f"n{i + 1:03d}", f"g{i}") for i in range(60)]
    df = spark.createDataFrame(edges, "node string, group string")
    comps = {r.node: r.component for r in grouped_components(df).collect()}
    assert set(comps.values()) == {"n000"} and len(comps) == 61


def test_groups_below_one_root_are_recognized(spark):
    from seatwise.operators.components import _are_stars

    links = lambda *rows: spark.createDataFrame(rows, "node long, parent long")
    assert _are_stars(links((2, 1), (3, 1), (9, 7))) and _are_stars(links((2, 1)).limit(0))
    assert not _are_stars(links((2, 1), (3, 2))) and not _are_stars(links((3, 1), (3, 2)))


def test_search_overlap_equals_all_pairs(spark, current):
    root, _ = current
    fit = {}
    for search_id, url, _ in search_jobs.match_searches(spark, root).collect():
        fit.setdefault(search_id, set()).add(url)
    want = {(a, b, len(fit[a] & fit[b]), len(fit[a]), len(fit[b])) for a in fit for b in fit if a < b and fit[a] & fit[b]}
    assert {tuple(r) for r in search_jobs.search_overlap(spark, root).collect()} == want and want
