"""Zone-free times give the same answers whatever the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.functions import time as T
from seatwise.plans import capture_jobs, rowlog_jobs, snapshot_jobs


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_helpers_inside_a_dst_gap(new_york):
    df = new_york.sql("SELECT timestamp_ntz'2026-03-08 01:30:00' a, timestamp_ntz'2026-03-08 02:30:15.5' b")
    r = df.select(T.micros_between("a", "b").alias("d"), T.to_second("b").alias("s"),
                  T.to_hour("b").alias("h"), T.format_datetime("b").alias("f"),
                  T.format_compact("b").alias("c"),
                  T.parse_datetime(F.lit("2026-03-08 02:30:15")).alias("p")).first()
    assert r.d == 3_615_500_000
    assert r.s == dt.datetime(2026, 3, 8, 2, 30, 15) and r.h == dt.datetime(2026, 3, 8, 2, 0)
    assert (r.f, r.c) == ("2026-03-08 02:30:15", "20260308_023015")
    assert r.p == dt.datetime(2026, 3, 8, 2, 30, 15)


JOBS = [rowlog_jobs.stamp_runs, rowlog_jobs.applicant_growth, snapshot_jobs.render_result_csv,
        snapshot_jobs.load_saved_snapshots, snapshot_jobs.archive_snapshots, capture_jobs.crawl_throughput,
        capture_jobs.card_detail_drift]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_do_not_depend_on_session_zone(spark, sf001, job):
    utc = sorted(map(repr, job(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(repr, job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
