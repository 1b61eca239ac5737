"""A small made-up crawl written as parquet tables, for end-to-end tests."""

import datetime as dt
import os

from seatwise import schema

HOST = "https://lowongan.example"
CITY = "Kota Alfa"


def _uuid(i):
    return f"00000000-0000-4000-8000-{i:012d}"


def url(name, i):
    return f"{HOST}/magang-nasional/lowongan/{name}-{_uuid(i)}"


def card(name, i, quota, applicants):
    title = name.replace("-", " ").title()
    return (f'<article><h3>{title}</h3><p>PT Contoh</p><p>{CITY}</p><p>Sarjana</p><p>5 hari/minggu</p>'
            f'<span>Kuota: {quota}</span><span>Pelamar: {applicants}</span>'
            f'<a href="/magang-nasional/lowongan/{name}-{_uuid(i)}/">Lihat</a></article>')


def list_page(total, cards, shown=None):
    shown = shown if shown is not None else len(cards)
    return (f"<html><body><main><p>Ditemukan {total} lowongan</p>"
            f"<p>Menampilkan {shown} dari {total} lowongan</p>{''.join(cards)}"
            f'<button aria-label="Halaman berikutnya">Next</button></main></body></html>')


def detail_page(title, quota, applicants):
    return (f"<html><body><main><h1>{title}</h1><p>PT Contoh</p><p>{CITY}</p><p>5 hari/minggu</p>"
            f"<h2>Deskripsi Lowongan</h2><p>Deskripsi singkat.</p><h2>Kualifikasi</h2>"
            f"<p>Tingkat pendidikan: Sarjana<p>Program studi: Fisika<h2>Hari Libur</h2><p>Sabtu</p>"
            f"<h2>Lokasi Magang</h2><p>Jl. Satu</p><div>Kuota <b>{quota}</b></div>"
            f"<div>Pelamar <b>{applicants}</b></div></main></body></html>")


def build(spark, root):
    """Three runs: 'full' is complete, 'short' misses a listing, 'loop' repeats a page."""
    t0 = dt.datetime(2026, 3, 1, 8, 0, 0)
    searches = [("s1", CITY, _uuid(99), None, [("p1", "Fisika")], "", None, t0)]
    runs = [("full", "s1", t0, "v3"), ("short", "s1", t0 + dt.timedelta(days=1), "v3"),
            ("loop", "s1", t0 + dt.timedelta(days=2), "v3")]
    caps = []
    cid = [1000]

    def add(run, kind, u, page_no, attempt, minutes, html, error=None, text=None):
        cid[0] += 1
        caps.append((cid[0], run, kind, u, page_no, attempt, t0 + dt.timedelta(minutes=minutes), html, text, error))

    a, b, c = card("alpha", 1, 2, 7), card("beta", 2, 1, 0), card("gamma", 3, 4, 40)
    # full: pages {a,b}, {b,c}; total 3
    add("full", "list", HOST + "/l", 1, None, 0, list_page(3, [a, b]))
    add("full", "list", HOST + "/l", 2, None, 1, list_page(3, [b, c]))
    add("full", "detail", url("alpha", 1), None, 1, 2, detail_page("Alpha", 2, 7))
    add("full", "detail", url("beta", 2), None, 1, 3, None, error="TimeoutError: slow")
    add("full", "detail", url("beta", 2), None, 2, 4, "<html><body> </body></html>")
    add("full", "detail", url("beta", 2), None, 3, 5, detail_page("Beta", 1, 0))
    for n in range(1, 4):
        add("full", "detail", url("gamma", 3), None, n, 5 + n, None, error=f"Error: fail {n}")
    add("full", "detail", url("gamma", 3), None, 4, 9, detail_page("Gamma", 4, 40))
    # short: one page {a}; total 2
    add("short", "list", HOST + "/l", 1, None, 10, list_page(2, [a]))
    add("short", "detail", url("alpha", 1), None, 1, 11, detail_page("Alpha", 2, 9))
    # loop: pages {a,b}, {b,c}, {a,b}; no declared total
    page = lambda cs: list_page(0, cs).replace("<p>Ditemukan 0 lowongan</p><p>Menampilkan 2 dari 0 lowongan</p>", "")
    add("loop", "list", HOST + "/l", 1, None, 20, page([a, b]))
    add("loop", "list", HOST + "/l", 2, None, 21, page([b, c]))
    add("loop", "list", HOST + "/l", 3, None, 22, page([a, b]))
    caps.append(caps[-1])  # a redelivered copy
    tables = {
        "searches": spark.createDataFrame(searches, schema.SEARCHES),
        "runs": spark.createDataFrame(runs, schema.RUNS),
        "captures": spark.createDataFrame(caps, schema.CAPTURES),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, name + ".parquet"))
    return root
