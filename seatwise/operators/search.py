"""Configured searches: validation, seed URLs, manifest, and matching many
searches against current listings in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import UUID_RE, WHITESPACE_RUN, casefold, normalize_ws
from seatwise.session import checkpoint_root

LIST_URL_BASE = profile.SITE_ROOT + "magang-nasional/lowongan?"


def validation_errors() -> Column:
    """Every rule a search breaks, in rule order."""
    city, cid, progs = F.col("city"), F.col("city_id"), F.col("programs")
    blank = city.isNull() | (F.regexp_replace(city, WHITESPACE_RUN, "") == "")
    bad_id = ~F.coalesce(cid.rlike(r"\A" + UUID_RE + r"\z"), F.lit(False))
    empty = progs.isNull() | (F.size(progs) == 0)
    incomplete = F.coalesce(F.exists(progs, lambda p: p["id"].isNull() | (p["id"] == "")
                                     | p["label"].isNull() | (p["label"] == "")), F.lit(False))
    return F.array_compact(F.array(
        F.when(blank, F.lit("city_blank")), F.when(bad_id, F.lit("city_id_invalid")),
        F.when(empty, F.lit("programs_empty")), F.when(incomplete, F.lit("program_incomplete"))))


def validate(searches: DataFrame) -> DataFrame:
    return searches.withColumn("errors", validation_errors()) \
        .withColumn("valid", F.size("errors") == 0)


def form_encode(c) -> Column:
    """HTML form encoding: space '+', letters, digits and '_.-~' kept, %XX otherwise."""
    e = F.url_encode(F.coalesce(c, F.lit("")))
    return F.replace(F.replace(e, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def list_url() -> Column:
    """The filtered results-page URL of a search."""
    def pair(k, v):
        return F.struct(k.alias("k") if isinstance(k, Column) else F.lit(k).alias("k"), v.alias("v"))

    edu = F.col("education")
    head = F.array(pair("keyword", F.coalesce(F.col("keyword"), F.lit(""))))
    edu_pairs = F.when(edu.isNotNull(), F.array(
        pair(profile.FACET_EDUCATION + "[0][id]", edu["id"]),
        pair(profile.FACET_EDUCATION + "[0][label]", edu["label"]))) \
        .otherwise(F.array().cast("array<struct<k:string,v:string>>"))
    city = F.array(pair(profile.FACET_CITY + "[0][id]", F.col("city_id")),
                   pair(profile.FACET_CITY + "[0][label]", F.col("city")),
                   pair("sort", F.coalesce(F.col("sort"), F.lit(profile.DEFAULT_SORT))))
    progs = F.flatten(F.transform(F.coalesce(F.col("programs"), F.array()), lambda p, i: F.array(
        pair(F.concat(F.lit(profile.FACET_PROGRAM + "["), i.cast("string"), F.lit("][id]")), p["id"]),
        pair(F.concat(F.lit(profile.FACET_PROGRAM + "["), i.cast("string"), F.lit("][label]")), p["label"]))))
    pairs = F.concat(head, edu_pairs, city, progs)
    query = F.array_join(F.transform(pairs, lambda x: F.concat(form_encode(x["k"]), F.lit("="),
                                                                form_encode(x["v"]))), "&")
    return F.concat(F.lit(LIST_URL_BASE), query)


def manifest(searches: DataFrame) -> DataFrame:
    """Each search's filters in long form, numbered rows."""
    v = validate(searches).withColumn("list_url", F.when(F.col("valid"), list_url()))
    row = lambda f, val: F.struct(F.lit(f).alias("filter") if isinstance(f, str) else f.alias("filter"),
                                  val.cast("string").alias("value"))
    sort = F.when(F.col("sort").isNull() | (F.col("sort") == profile.DEFAULT_SORT), F.lit("Pelamar terbanyak")) \
        .otherwise(F.col("sort"))
    progs = F.transform(F.coalesce(F.col("programs"), F.array()),
                        lambda p, i: row(F.concat(F.lit("Program Studi "), (i + 1).cast("string")), p["label"]))
    items = F.concat(F.array(row("Jenjang", F.col("education")["label"]), row("Lokasi", F.col("city"))),
                     progs, F.array(row("Urutan", sort), row("URL", F.col("list_url"))))
    return v.select("search_id", F.posexplode(items).alias("pos", "item")).select(
        "search_id", (F.col("pos") + 1).cast("int").alias("pos"), "item.filter", "item.value")


def fold(c) -> Column:
    return casefold(normalize_ws(c))


def filters(searches: DataFrame) -> DataFrame:
    """(search_id, _city, _level, _programs) of every valid search, folded for comparison;
    ``_level`` is null where any level will do, and empty where none can fit."""
    level = F.when(F.col("education").isNotNull(), F.coalesce(fold(F.col("education")["label"]), F.lit("")))
    labels = F.filter(F.transform("programs", lambda p: fold(p["label"])), lambda x: x.isNotNull())
    return validate(searches).where("valid").select(
        "search_id", fold("city").alias("_city"), level.alias("_level"), F.array_sort(F.array_distinct(labels)).alias("_programs"))


def fits(listings: DataFrame, wanted: DataFrame) -> DataFrame:
    """``listings`` beside every search of :func:`filters` that they satisfy, once for
    each programme they share.  Also works on a stream of listings.

    ``listings`` carry repaired ``location``, ``level_list`` and ``program_list``.
    Both sides meet on city and programme together, so a large city's listings
    do not all meet all its searches."""
    program = F.explode(F.array_distinct(F.transform("program_list", lambda x: fold(x)))).alias("_program")
    offered = listings.select("*", fold("location").alias("_city"), program)
    asked = wanted.select("search_id", "_city", "_level", F.explode("_programs").alias("_program"))
    accepted = F.col("_level").isNull() | F.coalesce(F.array_contains(F.transform("level_list", lambda x: fold(x)), F.col("_level")), F.lit(False))
    return offered.join(asked, ["_city", "_program"]).where(accepted)


def match(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, url, run_id): same city, education level accepted, any programme."""
    narrow = listings.select("url", "run_id", "location", "level_list", "program_list")
    return fits(narrow, filters(searches)).select("search_id", "url", "run_id").distinct()


def overlap(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """For each pair of searches that match a common listing: how many they share,
    and how many each matches.

    Searches with the same filters match alike and are counted as one class, and
    so are listings that fit the same classes; pairs are made from those few
    combinations and only then given back their searches."""
    checkpoint_root(listings.sparkSession)
    same = filters(searches).withColumn("_class", F.min("search_id").over(Window.partitionBy("_city", "_level", "_programs")))
    members = same.select("search_id", "_class")
    narrow = listings.select("url", "location", "level_list", "program_list")
    found = fits(narrow, same.where("search_id = _class")).select("search_id", "url").distinct()
    # A listing fits at most as many classes as there are different filters.
    groups = found.groupBy("url").agg(F.array_sort(F.collect_set("search_id")).alias("classes")) \
        .groupBy("classes").agg(F.count("*").alias("n")).checkpoint()
    one = groups.select(F.explode("classes").alias("a"), "classes", "n")
    shared = one.select("a", F.explode("classes").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("shared"))
    total = one.groupBy("a").agg(F.sum("n").alias("n"))
    return shared.join(total.toDF("a", "listings_a"), "a").join(total.toDF("b", "listings_b"), "b") \
        .join(members.toDF("search_a", "a"), "a").join(members.toDF("search_b", "b"), "b").where("search_a < search_b") \
        .select("search_a", "search_b", "shared", "listings_a", "listings_b")
