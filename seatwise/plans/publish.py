"""Publishing jobs: the file outputs of the rankings and the page diagnostic.

Each computes its ranking once (written to the shared checkpoint folder, so
every output is cut from the same rows and a lost executor does not force a
recompute) and then writes its datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import profile, schema
from seatwise.functions.text import slugify
from seatwise.functions.time import format_compact
from seatwise.operators import search
from seatwise.plans import capture_jobs
from seatwise.session import checkpoint_root
from seatwise.sources import sinks


def _once(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_partition_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("city_slug", slugify("search_city")) \
        .withColumn("run_time", format_compact("scraped_at"))


def publish_strict_ranking(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write published runs as CSV files and as a table partitioned by city slug
    run time and run (replacing only those runs), and an audit row for every run.
    Short, over and empty runs are withheld; the job does not fail for them."""
    c = capture_jobs.Crawl(spark, root)
    ranked = _once(c.ranked().select(*capture_jobs.rowlog.RESULT_COLUMNS))
    audit_rows = _once(c.completeness)
    published = ranked.join(audit_rows.where("published").select("run_id"), "run_id", "left_semi")
    sinks.write_csv_files(published, c.stamps, os.path.join(out_dir, "csv"))
    sinks.write_partitions(_with_partition_keys(published), os.path.join(out_dir, "results"),
                           ["city_slug", "run_time", "run_id"])
    audit_rows.write.mode("overwrite").parquet(os.path.join(out_dir, "audit"))
    return audit_rows


def publish_best_effort_ranking(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every non-empty run as a 22-column CSV; short or over runs get a
    warning row but are still published."""
    c = capture_jobs.Crawl(spark, root, profile.SECOND_GENERATION)
    ranked = _once(c.ranked().join(c.published_runs(), "run_id", "left_semi"))
    sinks.write_csv_files(ranked, c.stamps, os.path.join(out_dir, "csv"), schema.LAYOUT_SECOND)
    warnings = c.completeness.where(F.col("status").isin("short", "over")) \
        .select("run_id", "status", "found", "expected", F.lit("published despite count mismatch").alias("note"))
    warnings.write.mode("overwrite").parquet(os.path.join(out_dir, "warnings"))
    return warnings


def publish_ranking_workbook(spark: SparkSession, root: str, out_dir: str) -> None:
    """First-generation report: the ranking once, three datasets per run."""
    c = capture_jobs.Crawl(spark, root, profile.FIRST_GENERATION)
    ranked = _once(c.ranked().join(c.published_runs(), "run_id", "left_semi"))
    sinks.write_csv_files(ranked, c.stamps, os.path.join(out_dir, "listings"), schema.LAYOUT_FIRST)
    ranked.select(*capture_jobs.RECOMMENDATION_COLUMNS).write.mode("overwrite") \
        .partitionBy("run_id").parquet(os.path.join(out_dir, "recommendations"))
    runs = ranked.select("run_id").distinct().join(c.runs.select("run_id", "search_id"), "run_id")
    manifest = search.manifest(c.searches).join(runs, "search_id")
    manifest.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(out_dir, "manifest"))


def publish_page_diagnostic(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the controls of each page, the API calls of each run and the URL
    list of each page, for runs with a network log."""
    c, diag_runs, calls, ctrls, sets = capture_jobs._diagnostic_parts(spark, root)
    ctrls.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(out_dir, "controls"))
    calls.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(out_dir, "api_calls"))
    sets.select("run_id", "capture_id", "page_no", "step", "urls").write.mode("overwrite") \
        .partitionBy("run_id").parquet(os.path.join(out_dir, "page_urls"))
