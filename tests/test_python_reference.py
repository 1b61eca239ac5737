"""Jobs against plain-Python readings of the same rules on the test tables."""

import collections
import re
from urllib.parse import urlencode

import duckdb
import pytest

from seatwise.plans import capture_jobs, rowlog_sql, search_jobs
from tests.compare import duck
from tests.test_text_parity import LOCATION, first_int, norm, tags


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _searches(root):
    rows, cols = duck(root, f"SELECT s.*, v.valid FROM searches s JOIN ({rowlog_sql.VALIDATE_SEARCHES_SQL}) v "
                            "USING (search_id)")
    return [dict(zip(cols, r)) for r in rows]


def _list_url(s):
    pairs = [("keyword", s["keyword"] or "")]
    if s["education"] is not None:
        pairs += [("education_level[0][id]", s["education"]["id"] or ""),
                  ("education_level[0][label]", s["education"]["label"] or "")]
    pairs += [("city_id[0][id]", s["city_id"]), ("city_id[0][label]", s["city"]),
              ("sort", s["sort"] or "most_applicants")]
    for i, p in enumerate(s["programs"]):
        pairs += [(f"study_program[{i}][id]", p["id"]), (f"study_program[{i}][label]", p["label"])]
    return "https://lowongan.example/magang-nasional/lowongan?" + urlencode(pairs)


def test_search_urls(spark, root):
    want = {s["search_id"]: _list_url(s) for s in _searches(root) if s["valid"]}
    got = {r.search_id: r.list_url for r in search_jobs.search_urls(spark, root).collect()}
    assert got == want


def test_search_manifest(spark, root):
    want = set()
    for s in _searches(root):
        items = [("Jenjang", s["education"]["label"] if s["education"] else None), ("Lokasi", s["city"])]
        items += [(f"Program Studi {i}", p["label"]) for i, p in enumerate(s["programs"] or [], start=1)]
        sort = "Pelamar terbanyak" if s["sort"] in (None, "most_applicants") else s["sort"]
        items += [("Urutan", sort), ("URL", _list_url(s) if s["valid"] else None)]
        want |= {(s["search_id"], i, f, v) for i, (f, v) in enumerate(items, start=1)}
    assert {tuple(r) for r in search_jobs.search_manifest(spark, root).collect()} == want


def _slug_title(url):
    last = url.rstrip("/").rsplit("/", 1)[-1]
    last = re.sub(r"-[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$", "", last)
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), last.replace("-", " "))


def test_slug_titles(spark, root):
    for r in capture_jobs.slug_titles(spark, root).collect():
        assert r.slug_title == _slug_title(r.url), r.url


def _card(t, city, url):
    t = t or ""
    title = None
    if city and city.strip():
        m = re.search(r"^(.*?)\s+" + re.escape(city) + r"\b", t, re.I | re.S)
        title = norm(m.group(1)) if m else norm(t)
    else:
        title = norm(t)
    loc = None
    m = re.search(LOCATION, t, re.I)
    if m:
        loc = norm(m.group(0))
        c = (city or "").strip()
        if c and re.fullmatch(rf"(?:{re.escape(c)})(?:\s+(?:{re.escape(c)}))+", loc, re.I):
            loc = city
    days = re.search(r"Hari Libur\s+(.+?)(?=\s+(?:Kuota|Pelamar|$))", t, re.I)
    return dict(title=title or _slug_title(url), location=loc, education=tags(t),
                workdays=first_int(t, r"(\d+)\s*hari\s*/?\s*minggu"), quota=first_int(t, r"Kuota\s*:?\s*(\d+)"),
                applicants=first_int(t, r"Pelamar\s*:?\s*(\d+)"), days_off=days.group(1) if days else None)


def test_parse_cards(spark, root):
    links = {(r.capture_id, r.pos): r for r in capture_jobs.detail_links(spark, root).collect()}
    urls = {r.href: r.url for r in capture_jobs.canonical_urls(spark, root).collect()}
    city = dict(duck(root, "SELECT r.run_id, s.city FROM runs r JOIN searches s USING (search_id)")[0])
    firsts = {}
    for (cid, pos), l in sorted(links.items()):
        u = urls[l.href]
        if u is not None and (cid, u) not in firsts:
            firsts[(cid, u)] = l
    got = {(r.capture_id, r.url): r for r in capture_jobs.parse_cards(spark, root).collect()}
    assert set(got) == set(firsts)
    for key, l in firsts.items():
        want = _card(l.card_text, city.get(l.run_id), key[1])
        r = got[key]
        assert r.pos == l.pos
        assert {k: r[k] for k in want} == want, key


def _page_text_ok(spark, root):
    return {r.capture_id: r.text is not None for r in capture_jobs.page_text(spark, root).collect()}


def test_reconciliation_chain(spark, root):
    """union_pages, resolve_attempts, merge/fallback and check_completeness."""
    cards = sorted(capture_jobs.parse_cards(spark, root).collect(),
                   key=lambda r: (r.run_id, r.page_no is None, r.page_no or 0, r.capture_id, r.pos))
    union = {}
    for r in cards:
        union.setdefault((r.run_id, r.url), r)
    seqs = collections.defaultdict(int)
    want_union = {}
    for key, r in union.items():
        seqs[key[0]] += 1
        want_union[key] = (seqs[key[0]], r.page_no, r.title, r.quota)
    got_union = {(r.run_id, r.url): (r.seq, r.page_no, r.title, r.quota)
                 for r in capture_jobs.union_pages(spark, root).collect()}
    assert got_union == want_union

    ok_text = _page_text_ok(spark, root)
    urls = {r.href: r.url for r in capture_jobs.canonical_urls(spark, root).collect()}
    con = duckdb.connect()
    det = con.execute(f"SELECT DISTINCT capture_id, run_id, url, attempt, error FROM '{root}/captures.parquet' "
                      "WHERE kind = 'detail' AND attempt <= 3").fetchall()
    from tests.test_url_parity import reference as canon
    groups = collections.defaultdict(list)
    for cid, run, url, attempt, error in det:
        u = canon(url)
        if u is not None:
            groups[(run, u)].append((attempt, cid, error, error is None and ok_text[cid]))
    want_out = {}
    for key, atts in groups.items():
        good = sorted((a, c) for a, c, e, ok in atts if ok)
        if good:
            want_out[key] = (True, good[0][0], good[0][1], None)
        else:
            a, c, e, _ = max(atts, key=lambda x: (x[0], x[1]))
            want_out[key] = (False, a, None, e if e is not None else "RuntimeError: Isi halaman detail kosong.")
    got_out = {(r.run_id, r.url): (r.ok, r.attempts, r.capture_id, r.error)
               for r in capture_jobs.resolve_attempts(spark, root).collect()}
    assert got_out == want_out

    merged = {(r.run_id, r.url) for r in capture_jobs.merge_card_detail(spark, root).collect()}
    failed = {(r.run_id, r.url): (r.attempts, r.error) for r in capture_jobs.fallback_rows(spark, root).collect()}
    assert merged == {k for k in want_union if want_out.get(k, (False,))[0]}
    assert failed == {k: ((want_out[k][1], want_out[k][3]) if k in want_out else (0, None))
                      for k in want_union if not want_out.get(k, (False,))[0]}

    totals = {r.run_id: r.expected for r in capture_jobs.declared_totals(spark, root).collect()}
    found = collections.Counter(k[0] for k in want_union)
    for r in capture_jobs.check_completeness(spark, root).collect():
        f, e = found[r.run_id], totals[r.run_id]
        status = "unknown" if e is None else "complete" if f == e else "short" if f < e else "over"
        assert (r.found, r.expected, r.status) == (f, e, status)
        assert r.published == (f > 0 and status in ("complete", "unknown"))


def _score(q, a):
    ratio = round(a / q * 100) / 100 if q is not None and q > 0 and a is not None else None
    chance = round(min(q / a * 100, 100) * 100) / 100 if q and q > 0 and a and a > 0 else None
    band = (None if ratio is None else "Relatif rendah" if ratio <= 5 else "Sedang" if ratio <= 10
            else "Tinggi" if ratio <= 20 else "Sangat tinggi")
    return ratio, chance, band


def test_merge_values_and_strict_ranking(spark, root):
    cards = {(r.run_id, r.url): r for r in capture_jobs.union_pages(spark, root).collect()}
    outcomes = {(r.run_id, r.url): r for r in capture_jobs.resolve_attempts(spark, root).collect()}
    details = {r.capture_id: r for r in capture_jobs.parse_details(spark, root).collect()}
    city = dict(duck(root, "SELECT r.run_id, s.city FROM runs r JOIN searches s USING (search_id)")[0])
    rows = {}
    for key, c in cards.items():
        o = outcomes.get(key)
        if o is not None and o.ok:
            d = details[o.capture_id]
            pick = lambda f: d[f] if d[f] is not None else c[f]
            row = {f: pick(f) for f in ("title", "quota", "applicants", "workdays", "education", "days_off",
                                        "location")}
            row["title"] = row["title"] or _slug_title(key[1])
            row["location"] = row["location"] or city.get(key[0])
            row.update(organizer=d.organizer, status="Berhasil", attempts=o.attempts)
        else:
            row = {f: c[f] for f in ("title", "quota", "applicants", "workdays", "education", "days_off")}
            row.update(location=c.location or city.get(key[0]), organizer=None, status="Gagal",
                       attempts=o.attempts if o is not None else 0)
        row["seq"] = c.seq
        rows[key] = row
    merged = {(r.run_id, r.url): r for r in capture_jobs.merge_card_detail(spark, root).collect()}
    for key, r in merged.items():
        assert {f: r[f] for f in rows[key] if f != "seq"} == {f: v for f, v in rows[key].items() if f != "seq"}
    published = {r.run_id for r in capture_jobs.check_completeness(spark, root).collect() if r.published}
    want = {}
    per_run = collections.defaultdict(list)
    for (run, url), row in rows.items():
        if run in published:
            per_run[run].append((url, row))
    for run, items in per_run.items():
        def key(item):
            url, row = item
            ratio = _score(row["quota"], row["applicants"])[0]
            return (ratio is None, ratio or 0, row["applicants"] is None, row["applicants"] or 0,
                    row["title"] is None, (row["title"] or "").encode("utf-8"), row["seq"])
        for i, (url, row) in enumerate(sorted(items, key=key), start=1):
            want[(run, url)] = (i,) + _score(row["quota"], row["applicants"])
    got = {(r.run_id, r.url): (r["rank"], r.ratio, r.chance_pct, r.band)
           for r in capture_jobs.strict_city_ranking(spark, root).collect()}
    assert got == want
