"""Captured pages to audits and rankings, on a made-up crawl."""

import glob
import os
import shutil
import tempfile

import pytest

from seatwise.plans import capture_jobs
from tests import crawl_fixture


@pytest.fixture(scope="module")
def crawl_root(spark):
    root = tempfile.mkdtemp(prefix="seatwise-crawl-")
    crawl_fixture.build(spark, root)
    return root


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_progress_and_anomalies(spark, crawl_root):
    prog = by(capture_jobs.crawl_progress(spark, crawl_root), "run_id", "step")
    assert [prog[("loop", s)].n_new for s in (1, 2, 3)] == [2, 1, 0]
    assert [prog[("loop", s)].cumulative for s in (1, 2, 3)] == [2, 3, 3]
    assert prog[("full", 2)].reached is True
    an = by(capture_jobs.page_anomalies(spark, crawl_root), "run_id", "step")
    assert an[("loop", 3)].repeat is True and an[("loop", 3)].unchanged is False
    assert an[("loop", 3)].first_step == 1
    new = sorted((r.step, r.url.split("/")[-1][:5]) for r in capture_jobs.new_urls(spark, crawl_root).collect()
                 if r.run_id == "loop")
    assert new == [(1, "alpha"), (1, "beta-"), (2, "gamma"), (3, "alpha")]


def test_cutoff(spark, crawl_root):
    cut = by(capture_jobs.crawl_cutoff(spark, crawl_root), "run_id")
    assert (cut["full"].reason, cut["full"].cutoff_step, cut["full"]["count"]) == ("total", 2, 3)
    assert (cut["loop"].reason, cut["loop"].cutoff_step) == ("end", 3)


def test_resolve_attempts(spark, crawl_root):
    out = {(r.run_id, r.url.split("/")[-1][:4]): r for r in capture_jobs.resolve_attempts(spark, crawl_root).collect()}
    beta = out[("full", "beta")]
    assert (beta.ok, beta.attempts) == (True, 3)
    gamma = out[("full", "gamm")]
    assert (gamma.ok, gamma.attempts, gamma.error) == (False, 3, "Error: fail 3")


def test_completeness_gate(spark, crawl_root):
    comp = by(capture_jobs.check_completeness(spark, crawl_root), "run_id")
    assert (comp["full"].status, comp["full"].published) == ("complete", True)
    assert (comp["short"].status, comp["short"].missing, comp["short"].published) == ("short", 1, False)
    assert (comp["loop"].status, comp["loop"].published) == ("unknown", True)
    ranked = capture_jobs.strict_city_ranking(spark, crawl_root).collect()
    assert {r.run_id for r in ranked} == {"full", "loop"}
    full = sorted([r for r in ranked if r.run_id == "full"], key=lambda r: r["rank"])
    assert [r["rank"] for r in full] == [1, 2, 3]
    assert full[0].title == "Beta" and full[0].ratio == 0.0 and full[0].attempts == 3
    gamma = [r for r in full if r.status == "Gagal"][0]
    assert gamma.error == "Error: fail 3" and gamma.quota == 4 and gamma.location == "Kota Alfa"
