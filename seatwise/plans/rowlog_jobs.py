"""Jobs over the crawler's row log (``scraped_rows``), its runs and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import casefold, normalize_ws
from seatwise.functions.time import micros_between
from seatwise.operators import rowlog, scoring
from seatwise.operators.dedup import dedup_first as _dedup_first
from seatwise.operators.dedup import dedup_last as _dedup_last
from seatwise.operators.ordering import number_within, top_within
from seatwise.sources.tables import read_table

DEDUP_COLUMNS = ["run_id", "url", "seq", "title", "status", "quota", "applicants", "error"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scraped_rows")


def _inputs(spark: SparkSession, root: str):
    return _rows(spark, root), read_table(spark, root, "runs"), read_table(spark, root, "searches")


def coerce_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count columns of each distinct record as nullable longs."""
    df = rowlog.distinct_records(_rows(spark, root).select("run_id", "seq", *scoring.COUNT_COLUMNS))
    return scoring.coerce_counts(df)


def _scored_records(spark, root):
    df = rowlog.distinct_records(_rows(spark, root).select("run_id", "seq", "quota", "applicants"))
    return scoring.score(scoring.coerce_counts(df, ["quota", "applicants"]))


def competition_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Applicants per seat of every distinct record."""
    return _scored_records(spark, root).select("run_id", "seq", "quota", "applicants", "ratio")


def acceptance_chance(spark: SparkSession, root: str) -> DataFrame:
    """Naive chance of acceptance in percent of every distinct record."""
    return _scored_records(spark, root).select("run_id", "seq", "chance_pct")


def competition_band(spark: SparkSession, root: str) -> DataFrame:
    """Competition band of every distinct record."""
    return _scored_records(spark, root).select("run_id", "seq", "ratio", "band")


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """Earliest record per (run_id, url)."""
    return _dedup_first(_rows(spark, root).select(*DEDUP_COLUMNS), ["run_id", "url"], "seq")


def dedup_last(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per (run_id, url), even when it is a failure."""
    return _dedup_last(_rows(spark, root).select(*DEDUP_COLUMNS), ["run_id", "url"], "seq")


def rank_listings(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every run's final records, least contested first."""
    rows = _rows(spark, root).select("run_id", "url", "seq", "title", "quota", "applicants")
    df = scoring.score(scoring.coerce_counts(rowlog.final_records(rows), ["quota", "applicants"]))
    return rowlog.rank_runs(df.select("run_id", "url", "seq", "title", "ratio", "applicants")) \
        .select("run_id", "url", "rank")


def rank_row_log(spark: SparkSession, root: str) -> DataFrame:
    """Each run's published result rebuilt from its row log."""
    return rowlog.ranked_result(*_inputs(spark, root))


def top_opportunities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k least contested listings of each run, by run then rank."""
    rows, runs, searches = _inputs(spark, root)
    df = rowlog.scored_records(rows)
    top = top_within(df, ["run_id"], scoring.rank_order(), k)
    return top.select("run_id", "rank", "title", "location", "quota", "applicants", "ratio",
                      "band", "status").orderBy("run_id", "rank")


def most_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Each run's listings by applicants, most first, ties by URL."""
    rows = _rows(spark, root).select("run_id", "url", "seq", "applicants")
    df = scoring.coerce_counts(rowlog.final_records(rows), ["applicants"])
    order = [F.col("applicants").desc_nulls_last(), F.col("url").asc()]
    return number_within(df, ["run_id"], order, "position").select("run_id", "url", "applicants", "position")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records, distinct URLs, final successes and failures."""
    rows = _rows(spark, root).select("run_id", "url", "seq", "status")
    per_url = rows.groupBy("run_id", "url").agg(
        F.count_distinct("seq").alias("records"),
        F.max_by("status", "seq").alias("status"))
    return per_url.groupBy("run_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.count_if(F.col("status") == profile.STATUS_OK).alias("successes"),
        F.count_if(F.col("status") == profile.STATUS_FAILED).alias("failures"))


def recommendation_view(spark: SparkSession, root: str) -> DataFrame:
    """Short recommendation table of every run."""
    return rank_row_log(spark, root).select(
        "run_id", "rank", "title", "organizer", "location", "quota", "applicants", "ratio",
        "chance_pct", "band", "programs", "education", "url")


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listings per competition band of every run, one column per band."""
    df = rowlog.scored_records(_rows(spark, root).select("run_id", "url", "seq", "quota", "applicants"))
    b = F.col("band")
    return df.groupBy("run_id").agg(
        F.count_if(b == profile.BAND_LOW).alias("low"),
        F.count_if(b == profile.BAND_MEDIUM).alias("medium"),
        F.count_if(b == profile.BAND_HIGH).alias("high"),
        F.count_if(b == profile.BAND_VERY_HIGH).alias("very_high"),
        F.count_if(b.isNull()).alias("unscored"))


def stamp_runs(spark: SparkSession, root: str) -> DataFrame:
    """The search city, city id and timestamp every run's rows carry."""
    st = rowlog.run_stamps(read_table(spark, root, "runs"), read_table(spark, root, "searches"))
    return st.select("run_id", "search_city", "search_city_id", "scraped_at")


def current(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Current listings carrying the row-log columns in ``keep`` (all when None)."""
    return rowlog.current_listings(*_inputs(spark, root), keep=keep)


def least_contested_by_city(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k least contested current listings in each search city."""
    cur = current(spark, root, ["title", "location", "status"])
    top = top_within(cur, ["search_city"], scoring.listing_order(), k, "city_rank")
    return top.select("search_city", "city_rank", "url", "title", "location", "quota",
                      "applicants", "ratio", "chance_pct", "band", "status", "scraped_at")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-normalised free-text fields of every row-log row."""
    df = _rows(spark, root).select("run_id", "seq", *rowlog.TEXT_FIELDS)
    return rowlog.normalize_fields(df)


def repair_fields(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in cleanup of every distinct record's fields."""
    df = rowlog.distinct_records(_rows(spark, root))
    return rowlog.repaired(df).select("run_id", "seq", "organizer", "programs", "address",
                                      "location", "program_list", "level_list", "days_off_list")


def city_competition(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised location: listings, seats, applicants and band counts."""
    cur = current(spark, root, ["location"]).withColumn("location", normalize_ws("location"))
    b = F.col("band")
    return cur.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("quota"), F.lit(0)).cast("long").alias("seats"),
        F.coalesce(F.sum("applicants"), F.lit(0)).cast("long").alias("applicants"),
        F.count_if(F.col("applicants") == 0).alias("no_applicants"),
        F.count_if(b == profile.BAND_LOW).alias("low"),
        F.count_if(b == profile.BAND_MEDIUM).alias("medium"),
        F.count_if(b == profile.BAND_HIGH).alias("high"),
        F.count_if(b == profile.BAND_VERY_HIGH).alias("very_high"),
        F.count_if(b.isNull()).alias("unscored"))


def _demand(df: DataFrame, key: str) -> list:
    valid = F.col("quota").isNotNull() & F.col("applicants").isNotNull() & (F.col("quota") > 0)
    return [F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("quota"), F.lit(0)).cast("long").alias("seats"),
            F.coalesce(F.sum("applicants"), F.lit(0)).cast("long").alias("applicants"),
            (F.sum(F.when(valid, F.col("applicants"))) / F.sum(F.when(valid, F.col("quota"))))
            .alias("applicants_per_seat")]


def program_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per study programme (case-insensitive): listings, seats and applicants."""
    cur = current(spark, root, ["programs"])
    labels = cur.select("url", "quota", "applicants",
                        F.explode(rowlog.program_labels("programs")).alias("label"))
    labels = labels.withColumn("key", casefold("label"))
    per_listing = labels.groupBy("url", "key").agg(
        F.min("label").alias("label"), F.first("quota").alias("quota"),
        F.first("applicants").alias("applicants"))
    out = per_listing.groupBy("key").agg(F.min("label").alias("program"), *_demand(per_listing, "key"))
    return out.select("program", "listings", "seats", "applicants", "applicants_per_seat")


ORGANIZER_INPUTS = ["title", "organizer", "location", "address", "programs", "education", "days_off"]


def _current_repaired(spark, root):
    cur = current(spark, root, ORGANIZER_INPUTS)
    return rowlog.repaired(cur.drop("program_list", "level_list", "days_off_list"))


def organizer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned organizer name: listings, cities, seats and applicants."""
    cur = current(spark, root, ORGANIZER_INPUTS).withColumnRenamed("location", "raw_location")
    rep = rowlog.repaired(cur.withColumn("location", F.col("raw_location")))
    rep = rep.withColumn("organizer", normalize_ws("organizer")).where(F.col("organizer").isNotNull())
    return rep.groupBy("organizer").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("raw_location").alias("cities"),
        F.coalesce(F.sum("quota"), F.lit(0)).cast("long").alias("seats"),
        F.coalesce(F.sum("applicants"), F.lit(0)).cast("long").alias("applicants"))


def level_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per education level: listings accepting it and how contested they are."""
    cur = current(spark, root, ["education"])
    hits = F.array(*[F.when(F.col("education").rlike(r"(?iU)\b" + lvl + r"\b"), F.lit(lvl))
                     for lvl in profile.EDUCATION_LEVELS])
    ex = cur.select("quota", "applicants", "ratio", "band",
                    F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("level"))
    scored = F.count_if(F.col("ratio").isNotNull())
    return ex.groupBy("level").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("quota"), F.lit(0)).cast("long").alias("seats"),
        F.coalesce(F.sum("applicants"), F.lit(0)).cast("long").alias("applicants"),
        scored.alias("scored"),
        (F.count_if(F.col("band") == profile.BAND_LOW) / F.nullif(scored, F.lit(0))).alias("low_share"))


def duplicate_listing_posts(spark: SparkSession, root: str) -> DataFrame:
    """Openings posted under several URLs by one organizer in one place."""
    rep = _current_repaired(spark, root)
    key = rep.select("url",
                     casefold(normalize_ws("title")).alias("title"),
                     casefold(normalize_ws("organizer")).alias("organizer"),
                     casefold(normalize_ws("location")).alias("location"))
    key = key.where(F.col("title").isNotNull() & F.col("organizer").isNotNull()
                    & F.col("location").isNotNull())
    g = key.groupBy("title", "organizer", "location").agg(
        F.array_sort(F.collect_set("url")).alias("urls"))
    g = g.withColumn("n", F.size("urls").cast("long"))
    return g.where(F.col("n") >= 2)


def zero_applicant_openings(spark: SparkSession, root: str) -> DataFrame:
    """Current openings with seats left and no applicants yet."""
    cur = current(spark, root, ["location", "title", "status"])
    return cur.where((F.col("applicants") == 0) & (F.col("quota") > 0)
                     & (F.col("status") == profile.STATUS_OK)) \
        .select("url", "location", "title", "quota", F.col("scraped_at").alias("seen_at"))


def sightings(spark: SparkSession, root: str) -> DataFrame:
    """Every run's final record of every URL, dated by the run."""
    rows, runs, searches = _inputs(spark, root)
    df = rowlog.scored_records(rows.select("run_id", "url", "seq", "quota", "applicants"))
    return df.join(rowlog.run_stamps(runs, searches).select("run_id", "scraped_at"), "run_id", "left")


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Per URL: runs seeing it, first and last sighting and applicants then."""
    s = sightings(spark, root)
    when = F.struct("scraped_at", "run_id")
    return s.groupBy("url").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min_by("applicants", when).alias("first_applicants"),
        F.max_by("applicants", when).alias("last_applicants"),
        F.max("quota").alias("max_quota"))


def consecutive_pairs(s: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Each row of ``s`` with the previous row of its ``key`` (in ``order``) as
    ``prev_*`` columns.  Rows are numbered with the skew-safe numbering and
    paired by an equi-join on (key, n - 1), so a key seen very often is not
    gathered into one task."""
    n = number_within(s, [key], [F.col(c).asc() for c in order], "_n")
    prev = n.select(key, (F.col("_n") + 1).alias("_n"), *[F.col(c).alias("prev_" + c) for c in cols])
    return n.join(prev, [key, "_n"], "left").drop("_n")


def quota_changes(spark: SparkSession, root: str) -> DataFrame:
    """Seat count changes between consecutive sightings of a listing."""
    s = sightings(spark, root).where(F.col("quota").isNotNull()).select("url", "run_id", "scraped_at", "quota")
    d = consecutive_pairs(s, "url", ["scraped_at", "run_id"], ["run_id", "quota"])
    return d.where(F.col("prev_run_id").isNotNull() & (F.col("prev_quota") != F.col("quota"))) \
        .select("url", F.col("prev_run_id").alias("from_run"), F.col("run_id").alias("to_run"),
                F.col("prev_quota").alias("old_quota"), F.col("quota").alias("new_quota"))


def applicant_growth(spark: SparkSession, root: str) -> DataFrame:
    """Applicants gained per day between consecutive sightings of a listing."""
    s = sightings(spark, root).select("url", "run_id", "scraped_at", "applicants")
    d = consecutive_pairs(s, "url", ["scraped_at", "run_id"], ["run_id", "applicants", "scraped_at"])
    d = d.where(F.col("prev_run_id").isNotNull() & F.col("applicants").isNotNull()
                & F.col("prev_applicants").isNotNull())
    days = micros_between("prev_scraped_at", "scraped_at") / F.lit(86400.0 * 1e6)
    delta = (F.col("applicants") - F.col("prev_applicants")).cast("long")
    return d.select("url", F.col("prev_run_id").alias("from_run"), F.col("run_id").alias("to_run"),
                    days.alias("days"), delta.alias("delta"), F.when(days != 0, delta / days).alias("per_day"))


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile ratio per location, no full sort."""
    cur = current(spark, root, ["location"]).where(F.col("ratio").isNotNull()) \
        .withColumn("location", normalize_ws("location"))
    q = F.percentile_approx("ratio", [0.5, 0.9], 10000)
    return cur.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("location", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def frequent_organizers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Organizers holding at least ``share`` of all current listings."""
    cur = current(spark, root, ORGANIZER_INPUTS).withColumnRenamed("location", "raw_location")
    rep = rowlog.repaired(cur.withColumn("location", F.col("raw_location")))
    org = rep.select(normalize_ws("organizer").alias("organizer")).where(F.col("organizer").isNotNull())
    counts = org.groupBy("organizer").agg(F.count(F.lit(1)).alias("n"))
    # One number: how many current listings have an organizer at all.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)) \
        .select("organizer", F.col("n").cast("double").alias("approx_listings"))
