"""The crawler's row log: one record per listing fetch, in fetch order.

From it each run's published result is rebuilt (latest record per URL, counts
coerced, scored, ranked), and the "current" state of every listing across runs
is derived (the record of the latest run that saw the URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import normalize_ws, quote_literal_col
from seatwise.functions.time import to_second
from seatwise.operators import scoring
from seatwise.operators.dedup import dedup_first, dedup_last, distinct_on
from seatwise.operators.ordering import number_within

TEXT_FIELDS = ["title", "organizer", "location", "address", "programs", "days_off",
               "description", "skills"]


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per (run_id, seq); rows equal in those are verbatim copies."""
    return distinct_on(rows, ["run_id", "seq"])


def final_records(rows: DataFrame, keep_last: bool = True) -> DataFrame:
    """One record per (run_id, url): the latest (or earliest) by seq."""
    pick = dedup_last if keep_last else dedup_first
    return pick(rows, ["run_id", "url"], "seq")


def run_stamps(runs: DataFrame, searches: DataFrame) -> DataFrame:
    """Per run: its search's city and city id as configured, and its timestamp.

    Neither side is broadcast by hand: the searches configuration is small and
    Spark broadcasts it by its measured size, while runs grow with the data."""
    s = searches.select("search_id", F.col("city").alias("search_city"),
                        F.col("city_id").alias("search_city_id"))
    return (runs.select("run_id", "search_id", "scraped_at")
            .join(s, "search_id", "left")
            .select("run_id", "search_id", "search_city", "search_city_id",
                    to_second("scraped_at").alias("scraped_at")))


def scored_records(rows: DataFrame, keep_last: bool = True) -> DataFrame:
    """Final record per (run_id, url), counts coerced and scored."""
    return scoring.score(scoring.coerce_counts(final_records(rows, keep_last)))


def stamped(scored: DataFrame, stamps: DataFrame) -> DataFrame:
    return scored.join(stamps.drop("search_id"), "run_id", "left")


RESULT_COLUMNS = ["run_id", "rank", "title", "organizer", "location", "address", "education",
                  "programs", "workdays", "days_off", "quota", "applicants", "description",
                  "qualification", "skills", "url", "status", "attempts", "error", "ratio",
                  "chance_pct", "band", "search_city", "search_city_id", "scraped_at"]


def rank_runs(df: DataFrame, title_tiebreak: bool = True) -> DataFrame:
    """Rank each run's rows 1..n from least to most contested, no shared ranks."""
    return number_within(df, ["run_id"], scoring.rank_order(title_tiebreak), "rank")


def ranked_result(rows: DataFrame, runs: DataFrame, searches: DataFrame) -> DataFrame:
    """Each run's published result, rebuilt from its row log."""
    df = stamped(scored_records(rows), run_stamps(runs, searches))
    return rank_runs(df).select(*RESULT_COLUMNS)


def current_listings(rows: DataFrame, runs: DataFrame, searches: DataFrame,
                     keep: list[str] | None = None) -> DataFrame:
    """Per URL, the scored record of the latest run that saw it (ties: higher run_id).

    A partial max_by aggregation: each map task keeps one row per URL.  ``keep``
    names the row-log columns a caller needs, so the scan reads only those."""
    if keep is not None:
        base = ["run_id", "url", "seq", "quota", "applicants"]
        rows = rows.select(*dict.fromkeys(base + [c for c in keep if c in rows.columns]))
    df = stamped(scored_records(rows), run_stamps(runs, searches))
    cols = [c for c in df.columns if c != "url"]
    latest = F.max_by(F.struct(*cols), F.struct("scraped_at", "run_id")).alias("_cur")
    return df.groupBy("url").agg(latest).select("url", *[F.col(f"_cur.{c}").alias(c) for c in cols])


def normalize_fields(rows: DataFrame, cols: list[str] = TEXT_FIELDS) -> DataFrame:
    return rows.withColumns({c: normalize_ws(c) for c in cols})


def repaired(rows: DataFrame) -> DataFrame:
    """Field repairs on whitespace-normalised fields: doubled city, menu text in
    organizer, programme prefix, address notice; plus sorted label lists."""
    df = normalize_fields(rows, ["title", "organizer", "location", "address", "programs",
                                 "education", "days_off"])
    loc = F.regexp_replace("location", r"(?iu)^(.+?)(?: \1)+$", "$1")
    df = df.withColumn("location", F.nullif(loc, F.lit("")))
    # Organizer: the text between the first occurrence of the title and the last
    # later occurrence of the (repaired) location; unchanged when either is absent.
    org, title, loc = F.col("organizer"), F.col("title"), F.col("location")
    pattern = F.concat(F.lit("(?s)^.*?"), quote_literal_col(title), F.lit("(.*)"), quote_literal_col(loc))
    found = F.regexp_like(org, pattern)
    middle = F.nullif(F.trim(F.call_function("regexp_extract", org, pattern, F.lit(1))), F.lit(""))
    usable = org.isNotNull() & (F.length(title) > 0) & (F.length(loc) > 0)
    df = df.withColumn("organizer", F.when(usable & found, middle).otherwise(org))
    df = df.withColumn("programs", F.nullif(F.regexp_replace("programs", r"^[: ]+", ""), F.lit("")))
    notice = profile.ADDRESS_NOTICE.replace(".", r"\.")
    df = df.withColumn("address", F.nullif(F.trim(F.regexp_replace("address", r"\s*" + notice + "$", "")),
                                           F.lit("")))

    def label_list(c, sep):
        parts = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), sep), lambda x: F.trim(x))
        return F.array_sort(F.array_distinct(F.filter(parts, lambda x: x != "")))

    return df.withColumns({
        "program_list": label_list("programs", ","),
        "level_list": label_list("education", ","),
        "days_off_list": label_list("days_off", " "),
    })


def program_labels(programs) -> F.Column:
    """Programme labels of a listing: prefix removed, split on ',', normalised."""
    stripped = F.regexp_replace(normalize_ws(programs), r"^[: ]+", "")
    parts = F.transform(F.split(F.coalesce(stripped, F.lit("")), ","), lambda x: normalize_ws(x))
    return F.filter(parts, lambda x: x.isNotNull())
