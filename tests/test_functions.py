"""Column expressions on small rows built here, including awkward ones."""

import pytest
from pyspark.sql import functions as F

from seatwise.functions import text as X
from seatwise.functions.urls import canonical_url
from seatwise.operators import scoring


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


SCORES = [
    # quota, applicants, ratio, chance, band
    (2, 7, 3.5, 28.57, "Relatif rendah"),
    (1, 5, 5.0, 20.0, "Relatif rendah"),
    (250, 1251, 5.0, 19.98, "Relatif rendah"),
    (1, 10, 10.0, 10.0, "Sedang"),
    (1, 20, 20.0, 5.0, "Tinggi"),
    (1, 21, 21.0, 4.76, "Sangat tinggi"),
    (8, 1, 0.12, 100.0, "Relatif rendah"),
    (40, 23, 0.57, 100.0, "Relatif rendah"),
    (5, 0, 0.0, None, "Relatif rendah"),
    (0, 9, None, None, None),
    (None, 9, None, None, None),
    (3, None, None, None, None),
]


def test_scores(spark):
    df = spark.createDataFrame([s[:2] for s in SCORES], "quota long, applicants long")
    got = scoring.score(df).collect()
    want = {(q, a): (r, c, b) for q, a, r, c, b in SCORES}
    for row in got:
        assert (row.ratio, row.chance_pct, row.band) == want[(row.quota, row.applicants)]


@pytest.mark.parametrize("raw,want", [
    ("5", 5), ("5.0", 5), (" 7 ", 7), (" 7\t", 7), ("007", 7), ("-3", -3), ("+4", 4),
    ("n/a", None), ("-", None), ("NaN", None), ("1.234", None), ("", None), (None, None),
    ("5.", None), (".5", None), ("1e3", None), ("99999999999999999999", None),
])
def test_count_text(spark, raw, want):
    assert one(spark, X.count_text_to_long, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("  a   b c\x1c d\r\n", "a b c d"), (" \t  ", None), ("", None), (None, None),
    ("x", "x"),
])
def test_normalize(spark, raw, want):
    assert one(spark, X.normalize_ws, raw) == want


def test_sections(spark):
    sec = lambda start, ends: (lambda c: X.section(c, start, ends))
    assert one(spark, sec("Program studi", ["Lokasi Magang"]), "Program studi: Fisika Lokasi Magang X") == ": Fisika"
    assert one(spark, sec("Deskripsi Lowongan", ["Kualifikasi"]), "Deskripsi Lowongan cek kualifikasi vendor") == "cek"
    assert one(spark, sec("Kualifikasi", ["Tingkat pendidikan"]), "Kualifikasi Tingkat pendidikan") is None
    assert one(spark, sec("Hari Libur", ["Kuota"]), "no heading here") is None


def test_counts_first_match(spark):
    from seatwise import profile
    assert one(spark, lambda c: X.first_int(c, profile.QUOTA), "KUOTA : 3 Kuota 9") == 3
    assert one(spark, lambda c: X.first_int(c, profile.APPLICANTS), "Pelamar: 1.234") == 1
    assert one(spark, lambda c: X.first_int(c, profile.WORKDAYS_DETAIL), "5 hari kerja per minggu") == 5
    assert one(spark, lambda c: X.first_int(c, profile.WORKDAYS_CARD), "5 hari kerja per minggu") is None


def test_education_tags(spark):
    assert one(spark, X.education_tags, "sarjana, DIPLOMA, profesional") == "Diploma, Sarjana"
    assert one(spark, X.education_tags, "none") is None


def test_locations(spark):
    df = spark.createDataFrame([
        ("Dinas Kota Alfa Kota Alfa 5 hari", "Kota Alfa"),
        ("Dinas Kota Alfa Kota Alfa 5 hari", "Kota Beta"),
        ("Kab. Beta Sarjana", "Kota Beta"),
        ("di Kota Alfa", "Kota Alfa"),
    ], "t string, city string")
    got = [r.loc for r in df.select(X.fold_repeated_city(X.find_location("t"), F.col("city")).alias("loc")).collect()]
    assert got == ["Kota Alfa", "Kota Alfa Kota Alfa", None, None]


@pytest.mark.parametrize("url,want", [
    ("https://h/magang-nasional/lowongan/r&d--staff-0a1b2c3d-0000-4000-8000-00000000abcd", "R&D  Staff"),
    ("https://h/magang-nasional/lowongan/it-support-0A1B2C3D-0000-4000-8000-00000000ABCD/", "It Support"),
    ("https://h/x/3rd-o'neil", "3Rd O'Neil"),
])
def test_slug_titles(spark, url, want):
    assert one(spark, X.slug_title, url) == want


BASE = "https://lowongan.example"


@pytest.mark.parametrize("href,want", [
    ("/magang-nasional/lowongan/a/?x=1#y", BASE + "/magang-nasional/lowongan/a"),
    ("/magang-nasional/lowongan/", None),
    ("/magang-nasional/lowongan/a/b", None),
    ("//lowongan.example/magang-nasional/lowongan/b?q", BASE + "/magang-nasional/lowongan/b"),
    ("magang-nasional/lowongan/c", BASE + "/magang-nasional/lowongan/c"),
    ("/x/../magang-nasional/./lowongan/d", BASE + "/magang-nasional/lowongan/d"),
    ("https://other.example/Magang-Nasional/Lowongan/E//", "https://other.example/Magang-Nasional/Lowongan/E"),
    ("mailto:someone@example.com", None),
    (" /magang-nasional/lowongan/f ", BASE + "/magang-nasional/lowongan/f"),
])
def test_canonical_urls(spark, href, want):
    assert one(spark, canonical_url, href) == want


def test_canonical_url_is_fixed_point(spark):
    u = BASE + "/magang-nasional/lowongan/a-b"
    assert one(spark, canonical_url, u) == u


def test_slugify(spark):
    assert one(spark, X.slugify, "  Kota Ba-ru (Timur)  ") == "kota_ba_ru_timur"
