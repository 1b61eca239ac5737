"""The text rules as Spark runs them (Java regex) against a plain Python
reading of the same rules, on every captured page of the test tables."""

import re

import duckdb
import pytest

from seatwise.plans import capture_jobs

QUOTA = r"Kuota\s*:?\s*(\d+)"
APPLICANTS = r"Pelamar\s*:?\s*(\d+)"
WD_DETAIL = r"(\d+)\s*hari(?:\s*kerja)?\s*(?:per|/)\s*minggu"
WD_CARD = r"(\d+)\s*hari\s*/?\s*minggu"
S = "Skill yang Bakal Kamu Dapat"
SECTIONS = {
    "description": ("Deskripsi Lowongan", ["Kualifikasi", "Program studi", "Tingkat pendidikan", S, "Hari Libur",
                                           "Lokasi Magang", "Durasi Magang"]),
    "qualification": ("Kualifikasi", ["Program studi", "Tingkat pendidikan", S, "Hari Libur", "Lokasi Magang",
                                      "Durasi Magang"]),
    "programs": ("Program studi", ["Tingkat pendidikan", "Hari kerja", S, "Deskripsi Lowongan", "Lokasi Magang"]),
    "education_section": ("Tingkat pendidikan", ["Program studi", "Hari kerja", S, "Deskripsi Lowongan",
                                                 "Lokasi Magang"]),
    "skills": (S, ["Hari Libur", "Lokasi Magang", "Durasi Magang", "Kuota", "Pelamar"]),
    "days_off": ("Hari Libur", ["Lokasi Magang", "Durasi Magang", "Kuota", "Pelamar", "Lamar Sekarang"]),
    "address": ("Lokasi Magang", ["Durasi Magang", "Kuota", "Pelamar", "Lamar Sekarang"]),
    "organizer": ("Penyelenggara", ["Deskripsi Lowongan", "Kualifikasi", "Program studi", "Tingkat pendidikan",
                                    "Lokasi Magang"]),
}
LOCATION = (r"\b(?:Kota|Kabupaten)\s+[A-Za-zÀ-ÿ0-9 .,'’()/-]+?(?=\s+(?:Diploma|Sarjana|Profesi|\d+\s*hari|Kuota|"
            r"Pelamar|Hari Libur|Program studi|Tingkat pendidikan|Deskripsi Lowongan|$))")


def norm(t):
    if t is None:
        return None
    return " ".join(t.split()) or None


def first_int(t, pat):
    m = re.search(pat, t, re.I)
    return int(m.group(1)) if m else None


def section(t, start, ends):
    low = t.lower()
    i = low.find(start.lower())
    if i < 0:
        return None
    j = i + len(start)
    stops = [k for k in (low.find(e.lower(), j) for e in ends) if k >= 0]
    return norm(t[j:min(stops)] if stops else t[j:])


def tags(t):
    if t is None:
        return None
    out = [lvl for lvl in ("Diploma", "Sarjana", "Profesi") if re.search(rf"\b{lvl}\b", t, re.I)]
    return ", ".join(out) or None


def location(t, city):
    m = re.search(LOCATION, t, re.I)
    if not m:
        return None
    loc = norm(m.group(0))
    if city and city.strip() and loc and re.fullmatch(rf"(?:{re.escape(city.strip())})(?:\s+(?:{re.escape(city.strip())}))+",
                                                      loc, re.I):
        return city
    return loc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, data_root):
    root = f"{data_root}/{request.param}"
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT DISTINCT c.capture_id, c.kind, c.text, s.city
        FROM read_parquet('{root}/captures.parquet') c
        LEFT JOIN read_parquet('{root}/runs.parquet') r USING (run_id)
        LEFT JOIN read_parquet('{root}/searches.parquet') s USING (search_id)
        WHERE c.text IS NOT NULL""").fetchall()
    return root, {r[0]: (r[1], norm(r[2]), r[3]) for r in rows}


def test_page_text_and_counts(spark, pages):
    root, ref = pages
    got = {r.capture_id: r for r in capture_jobs.extract_counts(spark, root).collect()}
    texts = {r.capture_id: r.text for r in capture_jobs.page_text(spark, root).collect()}
    checked = 0
    for cid, (kind, text, _city) in ref.items():
        assert texts[cid] == text
        if text is None:
            continue
        wd = WD_DETAIL if kind == "detail" else WD_CARD
        want = (first_int(text, QUOTA), first_int(text, APPLICANTS), first_int(text, wd))
        r = got[cid]
        assert (r.quota, r.applicants, r.workdays) == want, cid
        checked += 1
    assert checked > 0


def test_sections_tags_locations(spark, pages):
    root, ref = pages
    secs = {r.capture_id: r for r in capture_jobs.detail_sections(spark, root).collect()}
    edu = {r.capture_id: r.education for r in capture_jobs.education_tags(spark, root).collect()}
    locs = {r.capture_id: r.location for r in capture_jobs.listing_locations(spark, root).collect()}
    checked = 0
    for cid, (kind, text, city) in ref.items():
        if kind != "detail" or text is None:
            continue
        for name, (start, ends) in SECTIONS.items():
            assert secs[cid][name] == section(text, start, ends), (cid, name)
        assert edu[cid] == tags(section(text, *SECTIONS["education_section"])), cid
        assert locs[cid] == location(text, city), cid
        checked += 1
    assert checked > 0


def test_declared_totals(spark, pages, data_root):
    root, ref = pages
    con = duckdb.connect()
    firsts = con.execute(f"""
        SELECT run_id, text FROM (SELECT DISTINCT * FROM read_parquet('{root}/captures.parquet') WHERE kind = 'list')
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no, capture_id) = 1""").fetchall()
    got = {r.run_id: (r.shown, r.expected) for r in capture_jobs.declared_totals(spark, root).collect()}
    for run, text in firsts:
        if text is None:
            continue
        t = norm(text)
        m = re.search(r"Menampilkan\s+(\d+)\s+dari\s+(\d+)\s+lowongan", t, re.I)
        shown = int(m.group(1)) if m else None
        expected = int(m.group(2)) if m else (first_int(t, r"Ditemukan\s+(\d+)\s+lowongan")
                                             if re.search(r"Ditemukan\s+(\d+)\s+lowongan", t, re.I)
                                             else first_int(t, r"Total\s+(\d+)\s+lowongan"))
        assert got[run] == (shown, expected), run
