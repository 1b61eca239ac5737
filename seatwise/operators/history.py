"""One history over everything that was ever collected.

A run's result comes from its captured pages, from its row log or from the CSV
file it published.  These functions unite the three, merge all sightings of a
listing into one best-known record, and follow listings over the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise import profile, schema
from seatwise.functions.text import casefold, normalize_ws, slugify
from seatwise.functions.time import format_compact
from seatwise.functions.urls import canonical_url
from seatwise.operators import rowlog, scoring, search
from seatwise.operators.ordering import number_within, prefix_within, top_within
from seatwise.session import checkpoint_root

COLUMNS = ["source", "origin", *schema.RESULT_NAMES]

#: Known facts that a failed or partial fetch must not erase.
FACTS = ["title", "organizer", "location", "address", "education", "programs", "workdays",
         "days_off", "description", "skills"]


def file_runs(files: DataFrame, stamps: DataFrame) -> DataFrame:
    """(file_path, run_id, search_city, search_city_id): the runs whose city and
    time a result file's name carries.  Only names are joined, never contents."""
    name = F.concat(F.lit("lowongan_magang_"), slugify("search_city"), F.lit("_"), format_compact("scraped_at"), F.lit(".csv"))
    named = stamps.select("run_id", "search_city", "search_city_id", name.alias("_name"))
    return files.select("file_path", F.substring_index("file_path", "/", -1).alias("_name")).distinct() \
        .join(named, "_name").drop("_name")


def file_records(loaded: DataFrame) -> DataFrame:
    """The last record of each file and listing URL, under the current column names."""
    names = [F.col(header).alias(name) for name, header, _ in schema.RESULT_COLUMNS if name != "url"]
    rows = loaded.select("file_path", "line_no", canonical_url("url").alias("url"), *names).where(F.col("url").isNotNull())
    rest = [c for c in rows.columns if c not in ("file_path", "url")]
    last = F.max_by(F.struct(*rest), "line_no").alias("_r")
    return rows.groupBy("file_path", "url").agg(last).select("file_path", "url", *[F.col(f"_r.{c}").alias(c) for c in rest if c != "line_no"])


def unite(from_pages: DataFrame, from_log: DataFrame, loaded: DataFrame, stamps: DataFrame) -> DataFrame:
    """All results in one table, one row per (source, url).

    ``from_pages`` and ``from_log`` are ranked results by run, ``loaded`` the
    records of saved files.  A file of a run that already has rows is a copy and
    is left out; other files take a missing search city from their first run."""
    own = from_pages.withColumn("origin", F.lit("pages")).unionByName(from_log.withColumn("origin", F.lit("row_log"))) \
        .withColumnRenamed("run_id", "source").select(*COLUMNS)
    owners = file_runs(loaded, stamps)
    done = from_pages.select("run_id").union(from_log.select("run_id")).distinct().withColumn("_done", F.lit(True))
    files = owners.join(done, "run_id", "left").groupBy("file_path").agg(
        F.max("_done").alias("_copy"), F.min_by(F.struct("search_city", "search_city_id"), "run_id").alias("_run"))
    records = file_records(loaded).join(files, "file_path", "left").where(F.col("_copy").isNull()).withColumns({
        "search_city": F.coalesce("search_city", "_run.search_city"),
        "search_city_id": F.coalesce("search_city_id", "_run.search_city_id"),
        "origin": F.lit("file")}).withColumnRenamed("file_path", "source")
    return own.unionByName(records.select(*COLUMNS))


def register(results: DataFrame) -> DataFrame:
    """One best-known record per listing URL.

    Each column on its own keeps its latest known value; all but the counts
    prefer successful sightings.  Sightings are merged inside each map task
    first, so a listing seen a million times costs one row per task."""
    when = [F.col("scraped_at"), F.col("source")]
    good = F.coalesce(F.col("status") == profile.STATUS_OK, F.lit(False))
    known = lambda c, *order: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c)
    merged = results.groupBy("url").agg(
        *[known(c, good, *when) for c in FACTS], *[known(c, *when) for c in ("quota", "applicants")],
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"), F.count("*").alias("sightings"))
    return scoring.score(merged).select(
        "url", "title", "organizer", "location", "address", "education", "programs", "workdays", "days_off", "quota",
        "applicants", "description", "skills", "ratio", "chance_pct", "band", "first_seen", "last_seen", "sightings")


def alternatives(listings: DataFrame, k: int = 3) -> DataFrame:
    """For every heavily contested listing the ``k`` least contested ones in the
    same place that accept one of its programmes and one of its levels.

    The k best listings of each (place, programme, level) are enough: whatever
    beats one of them there is an alternative too.  So listings meet a short
    list for each of their keys and never each other."""
    keys = ["_place", "_program", "_level"]
    values = ["url", "title", "quota", "applicants", "ratio", "last_seen"]
    fold = lambda c: casefold(normalize_ws(c))
    folded = lambda c: F.array_distinct(F.transform(c, fold))
    fixed = rowlog.repaired(listings.where("ratio is not null").withColumn("_row", F.struct(*values))) \
        .select("_row.*", "band", fold("location").alias("_place"), folded("program_list").alias("_programs"), folded("level_list").alias("_levels"))
    # Used for both sides below; merging all sightings twice would cost far more.
    checkpoint_root(listings.sparkSession)
    fixed = fixed.where(F.col("_place").isNotNull()).checkpoint()
    rows = fixed.withColumn("_program", F.explode("_programs")).withColumn("_level", F.explode("_levels"))
    best = top_within(rows, keys, scoring.listing_order(), k).select(*keys, *[F.col(c).alias("alt_" + c) for c in values])
    contested = rows.where(F.col("band").isin(profile.BAND_HIGH, profile.BAND_VERY_HIGH)).select("url", "ratio", *keys)
    found = contested.join(best, keys).where("alt_ratio < ratio").drop(*keys).dropDuplicates(["url", "alt_url"])
    order = [F.col("alt_" + c).asc_nulls_last() for c in ("ratio", "applicants", "title", "url")]
    return top_within(found, ["url"], order, k, "pos").select(
        "url", F.col("pos").cast("int").alias("pos"), "ratio", "alt_url", "alt_title", "alt_quota", "alt_applicants", "alt_ratio", "alt_last_seen")


def lifetimes(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """When each listing was first and last seen, and how many runs missed it.

    ``sightings`` are distinct (run_id, url), ``runs`` the runs that count, with
    search_id and scraped_at.  A run can miss only listings that its search has
    seen.  Every run gets its number within its search, so the runs between two
    others are a subtraction; URLs are never joined with the runs that missed them."""
    checkpoint_root(runs.sparkSession)
    order = F.struct("scraped_at", "run_id")
    seen = sightings.join(runs, "run_id").groupBy("url", "search_id") \
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"), F.count("*").alias("seen")).checkpoint()
    life = seen.groupBy("url").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("seen").alias("seen"))
    spans = seen.select("url", "search_id").join(life.select("url", "_first", "_last"), "url")
    # How many runs each search had up to a given run, which may be another search's.
    ends = [spans.select("search_id", F.col(f"{c}.scraped_at").alias("scraped_at"), F.col(f"{c}.run_id").alias("run_id")) for c in ("_first", "_last")]
    events = ends[0].union(ends[1]).distinct().withColumn("_run", F.lit(0)) \
        .union(runs.select("search_id", "scraped_at", "run_id").withColumn("_run", F.lit(1)))
    events = events.groupBy("search_id", "scraped_at", "run_id").agg(F.max("_run").cast("long").alias("_run"))
    steps = number_within(events, ["search_id"], [F.asc("scraped_at"), F.asc("run_id")], "_step")
    upto = prefix_within(steps, ["search_id"], "_step", "_run", "_upto")
    totals = runs.groupBy("search_id").agg(F.count("*").alias("_all"))
    at = lambda c: upto.select("search_id", F.struct("scraped_at", "run_id").alias(c), F.col("_upto").alias(c + "_upto"), F.col("_run").alias(c + "_own"))
    gaps = spans.join(at("_first"), ["search_id", "_first"]).join(at("_last"), ["search_id", "_last"]).join(totals, "search_id")
    # Runs strictly between the two; with one run alone, none.
    between = F.greatest(F.col("_last_upto") - F.col("_last_own") - F.col("_first_upto"), F.lit(0))
    missed = gaps.groupBy("url").agg(F.sum(between).alias("_between"), F.sum(F.col("_all") - F.col("_last_upto")).alias("missed_since"))
    inner = F.greatest(F.col("seen") - 2, F.lit(0))
    return life.join(missed, "url").select(
        "url", F.col("_first.run_id").alias("first_run"), F.col("_last.run_id").alias("last_run"),
        F.col("_first.scraped_at").alias("first_seen"), F.col("_last.scraped_at").alias("last_seen"), "seen",
        (F.col("_between") - inner).alias("missed_between"), "missed_since")


def places(listings: DataFrame) -> DataFrame:
    """How contested every place is for each programme and education level.

    A listing counts once in each combination of its place, programmes and levels.
    Labels that differ only in case or white space are one and show their smallest
    spelling.  Listings are summed before anything else, so that all later steps
    work on combinations of labels, whose number does not grow with the listings."""
    fold = lambda c: casefold(normalize_ws(c))
    kinds = {"program": "program_list", "level": "level_list", "location": "_places"}
    rows = rowlog.repaired(listings.select("title", "organizer", "location", "address", "programs", "education", "days_off", "quota", "applicants")) \
        .withColumn("_places", F.array("location"))
    # Each label once in a listing, with its smallest spelling there.
    spelled = lambda c: F.transform(F.filter(F.array_distinct(F.transform(c, fold)), lambda k: k != ""), lambda k: F.struct(
        k.alias("key"), F.array_min(F.filter(F.transform(c, lambda x: normalize_ws(x)), lambda x: fold(x) == k)).alias("name")))
    rows = rows.select("quota", "applicants", *[spelled(c).alias(kind) for kind, c in kinds.items()])
    for kind in kinds:
        rows = rows.withColumn(kind, F.explode(kind))
    both = (F.col("quota") > 0) & F.col("applicants").isNotNull()
    known = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = rows.groupBy(*[F.col(f"{kind}.key").alias("_" + kind) for kind in kinds]).agg(
        *[F.min(f"{kind}.name").alias(kind) for kind in kinds], F.count("*").alias("listings"), known("quota").alias("seats"),
        known("applicants").alias("applicants"), F.sum(F.when(both, F.col("quota"))).alias("_seats"), F.sum(F.when(both, F.col("applicants"))).alias("_rivals"))
    for kind in kinds:
        sums = sums.withColumn(kind, F.min(kind).over(Window.partitionBy("_" + kind)))
    field = Window.partitionBy("_program", "_level")
    sums = sums.withColumns({"applicants_per_seat": F.col("_rivals") / F.col("_seats"),
                             "overall_per_seat": F.sum("_rivals").over(field) / F.sum("_seats").over(field)})
    order = field.orderBy(F.asc_nulls_last("applicants_per_seat"), F.desc("seats"), "location")
    return sums.select("program", "level", "location", F.row_number().over(order).cast("long").alias("place_rank"), "listings", "seats",
                       "applicants", "applicants_per_seat", "overall_per_seat")


def band_moves(results: DataFrame) -> DataFrame:
    """How often a listing's competition band became which other one, by the whole
    weeks between two sightings that follow each other.

    The band comes from a sighting's own counts; sightings without a band or
    time are passed over."""
    seen = results.where(F.col("scraped_at").isNotNull()) \
        .select("url", "scraped_at", "source", scoring.band_expr(scoring.ratio_expr()).alias("band")).where("band is not null")
    following = F.lead(F.struct("scraped_at", "band")).over(Window.partitionBy("url").orderBy("scraped_at", "source"))
    weeks = F.floor(F.extract(F.lit("DAY"), F.col("_next.scraped_at") - F.col("scraped_at")) / 7)
    moves = seen.withColumn("_next", following).where("_next is not null") \
        .groupBy(weeks.alias("weeks"), "band", F.col("_next.band").alias("later_band")).agg(F.count("*").alias("pairs"))
    return moves.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("weeks", "band")))


def closed(sightings: DataFrame, runs: DataFrame, complete: DataFrame) -> DataFrame:
    """The URLs that a later, complete run of one of their searches no longer saw.

    ``sightings`` are distinct (run_id, url), ``runs`` have search_id and scraped_at,
    ``complete`` the run_id of runs whose listings were all collected.  The last
    sighting is the last of all runs, so any later run missed the URL: each search's
    latest complete run is all that has to be compared."""
    order = F.struct("scraped_at", "run_id")
    seen = sightings.join(runs, "run_id").groupBy("url", "search_id").agg(F.max(order).alias("_last"))
    latest = runs.join(complete.select("run_id").distinct(), "run_id").groupBy("search_id").agg(F.max(order).alias("_complete"))
    ends = seen.join(latest, "search_id", "left").groupBy("url").agg(F.max("_last").alias("_last"), F.max("_complete").alias("_complete"))
    return ends.where(F.col("_complete") > F.col("_last")).select("url")


def open_results(listings: DataFrame, searches: DataFrame, gone: DataFrame) -> DataFrame:
    """Every valid search's fitting listings that are not ``gone``, from least to most contested."""
    shown = ["title", "organizer", "location", "education", "programs", "quota", "applicants", "ratio", "chance_pct", "band", "last_seen"]
    rows = listings.join(gone, "url", "left_anti").withColumn("_row", F.struct("url", *shown))
    fixed = rowlog.repaired(rows).select("_row", "location", "level_list", "program_list")
    # A listing meets a search once for each programme they share.
    found = search.fits(fixed, search.filters(searches)).select("search_id", "_row.*").dropDuplicates(["search_id", "url"])
    return number_within(found, ["search_id"], scoring.listing_order(), "rank").select("search_id", "rank", "url", *shown)
