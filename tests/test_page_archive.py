"""Rankings from saved pages: what counts is the manifest, never a page's name or place."""

import os
import tempfile

from pyspark.sql import functions as F

from seatwise.plans import capture_jobs
from seatwise.sources import page_archive
from seatwise.sources.tables import read_table
from tests import crawl_fixture


def test_archive_laws(spark):
    root = crawl_fixture.build(spark, tempfile.mkdtemp(prefix="seatwise-crawl-"))
    folder = tempfile.mkdtemp(prefix="seatwise-archive-")
    page_archive.save_pages(read_table(spark, root, "captures"), folder)
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    want = key(capture_jobs.strict_city_ranking(spark, root))
    assert key(capture_jobs.rank_archive(spark, folder, root)) == want and want

    pages, manifest = page_archive.load_archive(spark, folder)
    # Other names in another order, one page that nothing names, and one listing page lost.
    renamed = lambda c: F.sha2(F.concat(F.lit("x"), c), 256)
    lost = manifest.where(F.col("url") == crawl_fixture.url("alpha", 1)).where("run_id = 'full'").first().html_page
    stray = spark.createDataFrame([("stray", crawl_fixture.detail_page("Stray", 1, 1))], page_archive.PAGES)
    other = tempfile.mkdtemp(prefix="seatwise-archive-")
    pages.where(F.col("page") != lost).select(renamed("page").alias("page"), "body").orderBy("page").union(stray).write.parquet(os.path.join(other, "pages"))
    manifest.withColumns({c: renamed(F.col(c)) for c in ("html_page", "text_page")}).write.parquet(os.path.join(other, "manifest"))
    got = {(r.run_id, r.url): r for r in capture_jobs.rank_archive(spark, other, root).collect()}
    assert set(got) == {(r[0], r[15]) for r in want}
    alpha = got["full", crawl_fixture.url("alpha", 1)]
    assert (alpha.status, alpha.attempts) == ("Gagal", 1) and alpha.error
    assert all(tuple(r)[2:] in {w[2:] for w in want} for k, r in got.items() if r.url != alpha.url)

    capture_jobs.audit_archive(spark, other, os.path.join(other, "audit"))
    assert [r.page for r in spark.read.parquet(os.path.join(other, "audit", "unnamed")).collect()] == ["stray"]
    assert [r.page for r in spark.read.parquet(os.path.join(other, "audit", "missing")).collect()] == [spark.range(1).select(renamed(F.lit(lost))).first()[0]]
