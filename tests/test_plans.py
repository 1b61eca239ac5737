"""Physical plan shapes that matter at scale."""

import pytest

from seatwise.plans import capture_jobs, rowlog_jobs, search_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LOG_JOBS = [rowlog_jobs.rank_row_log, rowlog_jobs.least_contested_by_city, rowlog_jobs.top_opportunities,
                rowlog_jobs.run_summary, rowlog_jobs.city_competition, rowlog_jobs.program_demand,
                rowlog_jobs.listing_history, search_jobs.match_searches, search_jobs.many_search_ranking]


@pytest.mark.parametrize("job", ROW_LOG_JOBS, ids=[j.__name__ for j in ROW_LOG_JOBS])
def test_row_log_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(rowlog_jobs.least_contested_by_city(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_dedup_is_a_partial_aggregation(spark, sf001):
    plan = plan_of(rowlog_jobs.dedup_last(spark, sf001))
    assert "partial_max_by" in plan


def test_row_log_scan_reads_only_needed_columns(spark, sf001):
    df = rowlog_jobs.least_contested_by_city(spark, sf001)
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "scraped_rows" in line and "ReadSchema" in line][0]
    assert "description" not in scan and "skills" not in scan


def test_page_parsing_gets_a_narrow_input(spark, sf001):
    plan = plan_of(capture_jobs.detail_links(spark, sf001))
    scan = [line for line in plan.splitlines() if "captures" in line and "ReadSchema" in line][0]
    assert "text" not in scan.split("ReadSchema")[1] and "html" in scan
    assert "EqualTo(kind,list)" in scan


def test_card_and_page_parsing_start_no_job_of_their_own(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("parsing", "plans only")
    try:
        for job in (capture_jobs.parse_cards, capture_jobs.parse_details, capture_jobs.check_completeness, capture_jobs.resolve_attempts):
            job(spark, sf001)
        assert not tracker.getJobIdsForGroup("parsing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_page_texts_are_read_before_rows_move_to_their_run(spark, sf001):
    crawl = capture_jobs.Crawl(spark, sf001)
    found = crawl.details._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = found.partition("Join LeftOuter")
    assert "page_text" in below and "page_text" not in above
