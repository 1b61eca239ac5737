"""Jobs over configured searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import rowlog, scoring, search
from seatwise.operators.ordering import top_within
from seatwise.plans.capture_jobs import Crawl
from seatwise.sources.tables import read_table


def validate_searches(spark: SparkSession, root: str) -> DataFrame:
    """All rules each search breaks, and whether it is valid."""
    return search.validate(read_table(spark, root, "searches")).select("search_id", "errors", "valid")


def search_urls(spark: SparkSession, root: str) -> DataFrame:
    """The results-page URL of every valid search: the crawler's seed table."""
    v = search.validate(read_table(spark, root, "searches")).where("valid")
    return v.select("search_id", search.list_url().alias("list_url"))


def search_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each search's filters in long form."""
    return search.manifest(read_table(spark, root, "searches"))


def _current_repaired(spark, root):
    rows = read_table(spark, root, "scraped_rows")
    runs, searches = read_table(spark, root, "runs"), read_table(spark, root, "searches")
    cur = rowlog.current_listings(rows, runs, searches)
    return rowlog.repaired(cur), searches


def match_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every valid search paired with the current listings it matches."""
    cur, searches = _current_repaired(spark, root)
    return search.match(cur, searches)


def search_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many current listings each pair of searches shares, to spot redundant searches."""
    return search.overlap(*_current_repaired(spark, root))


def many_search_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k least contested matching listings of every valid search."""
    rows = read_table(spark, root, "scraped_rows")
    runs, searches = read_table(spark, root, "runs"), read_table(spark, root, "searches")
    cur = rowlog.current_listings(rows, runs, searches)
    pairs = search.match(rowlog.repaired(cur), searches)
    vals = cur.select("url", "title", "location", "quota", "applicants", "ratio", "band")
    df = pairs.join(vals, "url")
    top = top_within(df, ["search_id"], scoring.listing_order(), k)
    return top.select("search_id", "rank", "url", "title", "location", "quota", "applicants", "ratio", "band")


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per search: runs, last run, captured runs and publishable runs."""
    c = Crawl(spark, root)
    v = search.validate(c.searches).select("search_id", "valid")
    lists = c.captures.where(F.col("kind") == "list").select("run_id").distinct() \
        .withColumn("_captured", F.lit(True))
    pub = c.completeness.where("published").select("run_id").withColumn("_published", F.lit(True))
    r = c.runs.join(lists, "run_id", "left").join(pub, "run_id", "left")
    g = r.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max("scraped_at").alias("last_run_at"),
        F.count_if(F.coalesce("_captured", F.lit(False))).alias("captured_runs"),
        F.count_if(F.coalesce("_published", F.lit(False))).alias("published_runs"))
    out = v.join(g, "search_id", "left")
    return out.select("search_id", "valid", F.coalesce("runs", F.lit(0)).alias("runs"), "last_run_at",
                      F.coalesce("captured_runs", F.lit(0)).alias("captured_runs"),
                      F.coalesce("published_runs", F.lit(0)).alias("published_runs"))
