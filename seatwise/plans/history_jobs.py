"""Jobs over all runs, whether kept as pages, as a row log or as a published file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.urls import canonical_url
from seatwise.operators import history, rowlog
from seatwise.plans.capture_jobs import Crawl, strict_city_ranking
from seatwise.sources import sinks, snapshots
from seatwise.sources.tables import read_table


def all_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Every run's result in one table, one row per (source, url)."""
    runs, searches = read_table(spark, root, "runs"), read_table(spark, root, "searches")
    captured = read_table(spark, root, "captures").select("run_id").distinct()
    rows = read_table(spark, root, "scraped_rows").join(captured, "run_id", "left_anti")
    return history.unite(strict_city_ranking(spark, root), rowlog.ranked_result(rows, runs, searches),
                         snapshots.load(read_table(spark, root, "saved_files")), rowlog.run_stamps(runs, searches))


def publish_history(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the history as a table below ``out_dir/results``, and the saved
    records and files that cannot be read below ``out_dir/rejects``."""
    all_run_results(spark, root).write.mode("overwrite").partitionBy("origin").parquet(os.path.join(out_dir, "results"))
    snapshots.quarantine(read_table(spark, root, "saved_files")).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))


def opening_register(spark: SparkSession, root: str) -> DataFrame:
    """The best-known record of every listing ever seen."""
    return history.register(all_run_results(spark, root))


def less_contested_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Up to three easier openings in the same place and field for every heavily contested one."""
    return history.alternatives(opening_register(spark, root))


def run_sightings(spark: SparkSession, root: str, crawl: Crawl | None = None) -> tuple[DataFrame, DataFrame]:
    """The distinct (run_id, url) each run saw, and the runs that were kept in any form.

    A run's results pages come first, then its row log, then its published files."""
    crawl = crawl or Crawl(spark, root)
    listed = crawl.captures.where("kind = 'list'").select("run_id").distinct()
    rows = read_table(spark, root, "scraped_rows").select("run_id", "url").distinct().join(listed, "run_id", "left_anti")
    kept = listed.union(rows.select("run_id").distinct())
    saved = read_table(spark, root, "saved_files")
    owners = history.file_runs(saved, crawl.stamps).select("file_path", "run_id").join(kept, "run_id", "left_anti")
    records = snapshots.load(saved).select("file_path", canonical_url("url").alias("url")).where(F.col("url").isNotNull())
    filed = owners.join(records, "file_path").select("run_id", "url").distinct()
    seen = crawl.links.where(F.col("url").isNotNull()).select("run_id", "url").distinct().union(rows).union(filed)
    return seen, kept.union(owners.select("run_id").distinct())


def listing_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of every listing, and the runs that missed it between and since."""
    seen, kept = run_sightings(spark, root)
    runs = read_table(spark, root, "runs").select("run_id", "search_id", "scraped_at").join(kept, "run_id", "left_semi")
    return history.lifetimes(seen, runs)


def seat_trend_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Seats offered and applicants competing per search city and month, and the change since the month before."""
    rows = all_run_results(spark, root).where(F.col("scraped_at").isNotNull()) \
        .select("search_city", F.trunc("scraped_at", "month").alias("month"), "url", "source", "scraped_at", "quota", "applicants")
    latest = F.max_by(F.struct("quota", "applicants"), F.struct("scraped_at", "source")).alias("v")
    sources = rows.groupBy("search_city", "month").agg(F.count_distinct("source").alias("runs"))
    quota, applicants = F.col("v.quota"), F.col("v.applicants")
    both = (quota > 0) & applicants.isNotNull()
    months = rows.groupBy("search_city", "month", "url").agg(latest).groupBy("search_city", "month").agg(
        F.count("*").alias("listings"), F.coalesce(F.sum(quota), F.lit(0)).alias("seats"), F.coalesce(F.sum(applicants), F.lit(0)).alias("applicants"),
        (F.sum(F.when(both, applicants)) / F.sum(F.when(both, quota))).alias("applicants_per_seat"))
    same = sources["search_city"].eqNullSafe(months["search_city"]) & (sources["month"] == months["month"])
    # A city has one row a month, so its window stays small.
    before = F.lag("applicants_per_seat").over(Window.partitionBy("search_city").orderBy("month"))
    return months.join(sources, same).select(months["search_city"], months["month"], "runs", "listings", "seats", "applicants", "applicants_per_seat") \
        .withColumn("change", F.col("applicants_per_seat") - before)


def where_to_apply(spark: SparkSession, root: str) -> DataFrame:
    """For every programme and level, the places from least to most contested."""
    return history.places(opening_register(spark, root))


def ranking_shelf_life(spark: SparkSession, root: str) -> DataFrame:
    """How listings move between competition bands as weeks pass."""
    return history.band_moves(all_run_results(spark, root))


def open_search_results(spark: SparkSession, root: str) -> DataFrame:
    """Every configured search answered from all that was ever collected, without crawling again.

    Only a complete later run proves that a listing was closed."""
    crawl = Crawl(spark, root).shared("links")  # for the sightings and for completeness
    seen, _ = run_sightings(spark, root, crawl)
    runs = read_table(spark, root, "runs").select("run_id", "search_id", "scraped_at")
    gone = history.closed(seen, runs, crawl.completeness.where("published"))
    return history.open_results(opening_register(spark, root), read_table(spark, root, "searches"), gone)


def publish_search_lists(spark: SparkSession, root: str, out_dir: str) -> int:
    """Write every search's open listings as a CSV file of its own."""
    return sinks.write_search_lists(open_search_results(spark, root), out_dir)
