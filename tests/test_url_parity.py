"""Canonical listing URLs against Python's urllib resolution, for every link
on the results pages of the test tables, and for awkward links made up here."""

import posixpath
import re
from urllib.parse import urljoin, urlsplit, urlunsplit

import pytest

from seatwise.plans import capture_jobs

BASE = "https://lowongan.example/"


def reference(href):
    h = re.sub(r"[\t\r\n]", "", href).strip("\x00\x01\x02\x03\x04\x05\x06\x07\x08\x0b\x0c\x0e\x0f\x10\x11\x12\x13"
                                             "\x14\x15\x16\x17\x18\x19\x1a\x1b\x1c\x1d\x1e\x1f ")
    u = urljoin(BASE, h)
    parts = urlsplit(u)
    path = parts.path
    if path:
        trailing = path.endswith(("/.", "/..")) or path in (".", "..")
        norm = posixpath.normpath(path) if path.startswith("/") else path
        norm = re.sub(r"^//+", "/", norm)
        if norm == ".":
            norm = "/"
        path = norm + ("/" if trailing and not norm.endswith("/") else "")
    u = urlunsplit((parts.scheme, parts.netloc, path, "", ""))
    u = u.split("#", 1)[0].split("?", 1)[0].rstrip("/")
    return u if re.search(r"/magang-nasional/lowongan/[^/?#]+$", u, re.I) else None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_links_of_test_tables(spark, data_root, folder):
    got = capture_jobs.canonical_urls(spark, f"{data_root}/{folder}").collect()
    assert got
    for r in got:
        assert r.url == reference(r.href), r.href


def test_made_up_links(spark):
    from pyspark.sql import functions as F

    from seatwise.functions.urls import canonical_url
    hrefs = ["/magang-nasional/lowongan/a/./b/../c", "../magang-nasional/lowongan/x", "./magang-nasional/lowongan/y/",
             "/magang-nasional/lowongan/%20z", "HTTPS://LOWONGAN.EXAMPLE/magang-nasional/lowongan/Q",
             "/magang-nasional/lowongan/w#frag?x", "/magang-nasional/lowongan/v?x#y/z",
             "//cdn.example/magang-nasional/lowongan/u", "javascript:void(0)", "#top", "?page=2", ""]
    df = spark.createDataFrame([(h,) for h in hrefs], "href string")
    for r in df.select("href", canonical_url("href").alias("url")).collect():
        assert r.url == reference(r.href), r.href
