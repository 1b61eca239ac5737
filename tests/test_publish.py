"""Publishing jobs write what they promise, and re-publishing replaces only
the runs it covers."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from seatwise.plans import capture_jobs, publish, snapshot_jobs
from seatwise.sources import sinks, snapshots, versions
from tests import crawl_fixture


def _csv_files(spark, folder):
    rows = []
    for path in glob.glob(os.path.join(folder, "*", "lowongan_magang_*.csv")):
        with open(path, encoding="utf-8", newline="") as f:
            rows.append((path, None, f.read()))
    return spark.createDataFrame(rows, "file_path string, written_at timestamp_ntz, content string")


def test_strict_publish_round_trip(spark):
    root = crawl_fixture.build(spark, tempfile.mkdtemp(prefix="seatwise-crawl-"))
    out = tempfile.mkdtemp(prefix="seatwise-pub-")
    audit = {r.run_id: r for r in publish.publish_strict_ranking(spark, root, out).collect()}
    assert set(audit) == {"full", "short", "loop"}
    assert not audit["short"].published
    files = _csv_files(spark, os.path.join(out, "csv"))
    assert files.count() == 2                      # 'short' is withheld
    back = snapshots.load(files).collect()
    ranked = {(r.url, r["rank"]) for r in capture_jobs.strict_city_ranking(spark, root).collect()}
    assert {(r.url, r.peringkat_peluang) for r in back} == ranked
    assert all(f.content.startswith("﻿") for f in files.collect())
    results = spark.read.parquet(os.path.join(out, "results"))
    assert results.select("city_slug").distinct().collect()[0][0] == "kota_alfa"
    assert results.select("run_time").distinct().count() == 2
    saved = spark.read.parquet(os.path.join(out, "audit"))
    assert saved.count() == 3


def test_archive_replaces_only_reimported_partitions_and_stays_whole(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="seatwise-archive-"), "table")
    keys = snapshot_jobs.ARCHIVE_KEYS
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert snapshot_jobs.read_archive(spark, out).count() == 0
    snapshot_jobs.write_archive(spark, sf001, out)
    first = snapshot_jobs.read_archive(spark, out)
    rows, version = key(first), versions.current_version(spark, out)
    assert rows == key(snapshot_jobs._archive_rows(spark, sf001).select(*first.columns)) and rows
    # One partition shrinks and another is new; all others stay.
    one = first.first()
    changed = first.where((F.col("city_slug") == one.city_slug) & (F.col("run_time") == one.run_time)).limit(1)
    changed = spark.createDataFrame(changed.union(changed.withColumn("run_time", F.lit("19990101_000000"))).collect(), first.schema)
    versions.replace_partitions(changed, out, keys)
    same = lambda r: (r[-2], r[-1]) != (one.city_slug, one.run_time)
    assert key(snapshot_jobs.read_archive(spark, out)) == sorted([r for r in rows if same(r)] + key(changed), key=repr)
    # Whoever began to read before the change still gets the whole old table.
    assert key(first) == key(snapshot_jobs.read_archive(spark, out, version)) == rows
    # A write that dies before the pointer moves is not seen.
    spark.createDataFrame(changed.collect(), first.schema).write.partitionBy(*keys).parquet(os.path.join(out, "data", "version=dead"))
    assert len(key(snapshot_jobs.read_archive(spark, out))) == len([r for r in rows if same(r)]) + 2


def test_row_log_csv_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="seatwise-rowlog-")
    snapshot_jobs.publish_row_log_results(spark, sf001, out)
    files = _csv_files(spark, out).collect()
    rendered = {r.file_name: r.csv for r in snapshot_jobs.render_result_csv(spark, sf001).collect()}
    assert len(files) == len(rendered)
    for path, _, content in files:
        folder, name = path.split("/")[-2:]
        assert content == rendered[name] and folder in name


def test_file_readers(spark, sf001):
    """Published CSV files and saved pages read back from plain files."""
    from seatwise.sources import files

    out = tempfile.mkdtemp(prefix="seatwise-files-")
    snapshot_jobs.publish_row_log_results(spark, sf001, out)
    saved = files.read_result_files(spark, os.path.join(out, "*", "*.csv"))
    back = snapshots.load(saved)
    from seatwise.plans import rowlog_jobs
    want = {(r.url, r["rank"]) for r in rowlog_jobs.rank_row_log(spark, sf001).collect()}
    assert {(r.url, r.peringkat_peluang) for r in back.collect()} == want

    pages = tempfile.mkdtemp(prefix="seatwise-pages-")
    caps = spark.read.parquet(os.path.join(sf001, "captures.parquet")).where("kind = 'list' AND html IS NOT NULL") \
        .orderBy("capture_id").limit(2).collect()
    for i, c in enumerate(caps):
        with open(os.path.join(pages, f"page-{i + 1}.html"), "w", encoding="utf-8") as f:
            f.write(c.html)
    read = files.read_page_files(spark, pages, "made-up-run")
    from seatwise.operators import pages as P
    from seatwise.schema import CAPTURES
    links = P.detail_links(read).collect()
    assert sorted({r.page_no for r in read.collect()}) == [1, 2]
    want_links = [len(P.detail_links(spark.createDataFrame([(1, "r", "list", None, 1, None, None, c.html, None, None)],
                                                           CAPTURES)).collect()) for c in caps]
    assert len(links) == sum(want_links) > 0


def test_small_partitions_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(64).withColumn("n", F.lit(1))
    sinks.write_partitions(rows, str(tmp_path / "t"), ["id"], small=True)
    files = list((tmp_path / "t").glob("id=*/*.parquet"))
    assert len(files) == 64 and len({f.name.split("-")[1] for f in files}) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 64
