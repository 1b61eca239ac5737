"""Input that is unusual but valid: each case once gave a wrong result.  All values are made up."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schema
from seatwise.functions.html import html_text
from seatwise.operators.search import validation_errors
from seatwise.sources import sinks, snapshots


def test_an_id_followed_by_a_newline_is_invalid(spark):
    row = "struct<city:string,city_id:string,programs:array<struct<id:string,label:string>>>"
    uuid = "01234567-89ab-cdef-0123-456789abcdef"
    df = spark.createDataFrame([("Kota A", uuid, [("1", "x")]), ("Kota A", uuid + "\n", [("1", "x")])], row)
    assert [r[0] for r in df.select(validation_errors()).collect()] == [[], ["city_id_invalid"]]


def test_removed_scripts_leave_no_space():
    assert html_text("<body>Kuo<script>x</script>ta<style>y</style> 5</body>").split() == ["Kuota", "5"]


def test_large_numbers_are_written_in_plain_digits(spark):
    df = spark.createDataFrame([(12345678.0,), (1.25,), (10000000.5,)], "x double")
    assert [r[0] for r in df.select(sinks.csv_field(F.col("x"), T.DoubleType())).collect()] == ["12345678.0", "1.25", "10000000.5"]


def test_long_fields_and_missing_content(spark):
    header = schema.LAYOUTS and next(iter(schema.LAYOUTS.values()))
    long = "x" * 200_000
    content = ",".join(header) + "\n" + ",".join([long] + [""] * (len(header) - 1)) + "\n"
    df = spark.createDataFrame([("a.csv", content), ("b.csv", None)], "file_path string, content string")
    rows = {r["file_path"]: r for r in snapshots.parse_files(df).collect()}
    assert rows["a.csv"]["problem"] is None and rows["a.csv"][header[0]] == long
    assert rows["b.csv"]["problem"] == "no_content"


def test_runs_of_one_city_and_second_keep_their_own_files(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 8)
    stamps = spark.createDataFrame([(r, "Kota A", at) for r in ("r1", "r2")], "run_id string, search_city string, scraped_at timestamp_ntz")
    ranked = stamps.withColumns({n: F.lit(None).cast(t) for n, _, t in schema.RESULT_COLUMNS if n not in stamps.columns}) \
        .withColumn("title", F.col("run_id")).withColumn("rank", F.lit(1).cast("long"))
    assert sinks.write_csv_files(ranked, stamps, str(tmp_path)) == 2
    sinks.write_csv_files(ranked.where("run_id = 'r2'"), stamps, str(tmp_path))
    sinks.withdraw_csv_files(ranked.where("run_id = 'r2'"), stamps, str(tmp_path))
    files = {p.name: p.read_text(encoding="utf-8").splitlines() for p in (tmp_path / "kota_a").glob("*.csv")}
    assert {n: len(v) for n, v in files.items()} == {"lowongan_magang_kota_a_20260301_080000.csv": 2, "lowongan_magang_kota_a_20260301_080000_r2.csv": 1}
    assert files["lowongan_magang_kota_a_20260301_080000.csv"][1].startswith("1,r1,")
