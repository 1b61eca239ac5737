"""Jobs over published result files and result rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise import schema
from seatwise.functions.text import slugify
from seatwise.functions.time import format_compact
from seatwise.operators import rowlog, scoring
from seatwise.sources import sinks, snapshots, versions
from seatwise.sources.tables import read_table

SNAPSHOT_COLUMNS = ["file_path", "line_no"] + schema.RESULT_HEADERS
ARCHIVE_KEYS = ["city_slug", "run_time"]


def load_saved_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every published record in the current 24-column layout."""
    return snapshots.load(read_table(spark, root, "saved_files")).select(*SNAPSHOT_COLUMNS)


def saved_snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records quarantined by the loader: unknown header or wrong field count."""
    return snapshots.quarantine(read_table(spark, root, "saved_files"))


def _archive_rows(spark, root):
    df = snapshots.load(read_table(spark, root, "saved_files"))
    slug = slugify(F.coalesce(F.col("kota_filter"), F.col("lokasi")))
    return df.withColumn("city_slug", slug) \
        .withColumn("run_time", format_compact("tanggal_scraping"))


def archive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Published records with their city slug and run time partition keys."""
    return _archive_rows(spark, root).select(
        "file_path", "line_no", "city_slug", "run_time", "url", "peringkat_peluang", "jumlah_pelamar",
        "kuota", "rasio_pelamar_per_kuota")


def write_archive(spark: SparkSession, root: str, table_dir: str) -> None:
    """Write all 24 columns partitioned by city slug and run time, replacing only
    re-imported partitions.  Readers (:func:`read_archive`) see the table before
    or after the import, never between."""
    versions.replace_partitions(_archive_rows(spark, root).select(*SNAPSHOT_COLUMNS, *ARCHIVE_KEYS), table_dir, ARCHIVE_KEYS)


def read_archive(spark: SparkSession, table_dir: str, version: str | None = None) -> DataFrame:
    """The archive of published records as of ``version``, by default the current one."""
    columns = ", ".join(f"{header} {kind.simpleString()}" for _, header, kind in schema.RESULT_COLUMNS)
    return versions.read_version(spark, table_dir, ARCHIVE_KEYS, f"file_path string, line_no long, {columns}, city_slug string, run_time string", version)


def snapshot_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Flags for saved records whose ratio, chance, band or rank disagree with their counts."""
    df = snapshots.load(read_table(spark, root, "saved_files"))
    q, a = F.col("kuota"), F.col("jumlah_pelamar")
    ratio = scoring.ratio_expr(q, a)
    chance = scoring.chance_expr(q, a)
    band = scoring.band_expr(ratio)
    title_key = F.when(F.col("n_columns") == 24, F.col("judul_posisi"))
    # A file is one run: a few hundred records, so a per-file window is bounded.
    w = Window.partitionBy("file_path").orderBy(
        F.col("rasio_pelamar_per_kuota").asc_nulls_last(), F.col("jumlah_pelamar").asc_nulls_last(),
        title_key.asc_nulls_last(), F.col("line_no").asc())
    return df.select(
        "file_path", "line_no",
        F.col("rasio_pelamar_per_kuota").eqNullSafe(ratio).alias("ratio_ok"),
        F.col("estimasi_peluang_sederhana_persen").eqNullSafe(chance).alias("chance_ok"),
        F.col("kategori_persaingan").eqNullSafe(band).alias("band_ok"),
        F.col("peringkat_peluang").eqNullSafe(F.row_number().over(w)).alias("rank_ok"))


def render_result_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each row-log run's ranked result as the exact published CSV text."""
    ranked = rowlog.ranked_result(read_table(spark, root, "scraped_rows"), read_table(spark, root, "runs"),
                                  read_table(spark, root, "searches"))
    return sinks.render_csv(ranked).select("run_id", "file_name", "csv")


def publish_row_log_results(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write every row-log run's ranked result as a CSV file under its city slug."""
    runs, searches = read_table(spark, root, "runs"), read_table(spark, root, "searches")
    ranked = rowlog.ranked_result(read_table(spark, root, "scraped_rows"), runs, searches)
    sinks.write_csv_files(ranked, rowlog.run_stamps(runs, searches), out_dir)
