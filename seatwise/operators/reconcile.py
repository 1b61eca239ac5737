"""From cards and listing pages to one row per (run, listing URL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import slug_title
from seatwise.functions.urls import canonical_url
from seatwise.operators.ordering import number_within
from seatwise.operators.pages import page_text_expr

CARD_FIELDS = ["title", "location", "education", "workdays", "quota", "applicants", "days_off"]
LISTING_COLUMNS = ["run_id", "url", "seq", "title", "organizer", "location", "address",
                   "education", "programs", "workdays", "days_off", "quota", "applicants",
                   "description", "qualification", "skills", "status", "attempts", "error"]


def union_pages(cards: DataFrame) -> DataFrame:
    """A run's distinct cards in first-seen order (page, capture, position)."""
    order = F.struct("page_no", "capture_id", "pos")
    first = F.min_by(F.struct("page_no", "capture_id", "pos", *CARD_FIELDS), order)
    uniq = cards.groupBy("run_id", "url").agg(first.alias("_c")).select(
        "run_id", "url", *[F.col(f"_c.{c}").alias(c) for c in ["page_no", "capture_id", "pos", *CARD_FIELDS]])
    keys = [F.col("page_no").asc_nulls_last(), F.col("capture_id").asc(), F.col("pos").asc()]
    return number_within(uniq, ["run_id"], keys, "seq")


def attempt_rows(captures: DataFrame, rules: profile.CrawlRules = profile.CURRENT) -> DataFrame:
    """Detail fetch attempts with their canonical URL and whether each succeeded.

    Accepts raw captures or :func:`seatwise.operators.pages.detail_pages` rows."""
    if "page_text" in captures.columns:
        d, text = captures.where(F.col("attempt") <= rules.max_attempts), F.col("page_text")
    else:
        d = captures.where((F.col("kind") == "detail") & (F.col("attempt") <= rules.max_attempts))
        text = page_text_expr()
    text_ok = text.isNotNull() if rules.empty_body_fails else F.lit(True)
    return d.select("capture_id", "run_id", canonical_url("url").alias("url"), "attempt", "error",
                    (F.col("error").isNull() & text_ok).alias("ok"))


def resolve_attempts(captures: DataFrame, rules: profile.CrawlRules = profile.CURRENT) -> DataFrame:
    """Per (run, URL): the first successful attempt, or the last error."""
    a = attempt_rows(captures, rules).where(F.col("url").isNotNull())
    err = F.coalesce(F.col("error"), F.lit(profile.EMPTY_DETAIL_ERROR))
    g = a.groupBy("run_id", "url").agg(
        F.min(F.when(F.col("ok"), F.struct("attempt", "capture_id"))).alias("_win"),
        F.max_by(F.struct("attempt", err.alias("error")), F.struct("attempt", "capture_id")).alias("_last"))
    ok = F.col("_win").isNotNull()
    return g.select(
        "run_id", "url", ok.alias("ok"),
        F.when(ok, F.col("_win.attempt")).otherwise(F.col("_last.attempt")).cast("long").alias("attempts"),
        F.when(ok, F.col("_win.capture_id")).alias("capture_id"),
        F.when(~ok, F.col("_last.error")).alias("error"))


def merge_card_detail(cards: DataFrame, outcomes: DataFrame, details: DataFrame, stamps: DataFrame,
                      rules: profile.CrawlRules = profile.CURRENT) -> DataFrame:
    """Cards whose listing page was fetched: the page's values win, the card fills gaps."""
    ok = outcomes.where("ok").select("run_id", "url", "attempts", F.col("capture_id").alias("_cid"))
    c = cards.alias("c").join(ok, ["run_id", "url"], "inner")
    d = details.select(F.col("capture_id").alias("_cid"),
                       *[F.col(x).alias("d_" + x) for x in details.columns if x not in ("capture_id", "run_id", "url", "attempt")])
    m = c.join(d, "_cid", "left").join(stamps.select("run_id", "search_city"), "run_id", "left")
    merged = {f: F.coalesce(F.col("d_" + f), F.col(f)) for f in CARD_FIELDS}
    if not rules.card_titles:
        merged["title"] = F.col("d_title")
    merged["title"] = F.coalesce(merged["title"], slug_title("url"))
    if rules.city_fallback:
        merged["location"] = F.coalesce(merged["location"], F.col("search_city"))
    return m.select(
        "run_id", "url", "seq",
        merged["title"].alias("title"), F.col("d_organizer").alias("organizer"),
        merged["location"].alias("location"), F.col("d_address").alias("address"),
        merged["education"].alias("education"), F.col("d_programs").alias("programs"),
        merged["workdays"].alias("workdays"), merged["days_off"].alias("days_off"),
        merged["quota"].alias("quota"), merged["applicants"].alias("applicants"),
        F.col("d_description").alias("description"), F.col("d_qualification").alias("qualification"),
        F.col("d_skills").alias("skills"), F.lit(profile.STATUS_OK).alias("status"),
        F.col("attempts"), F.lit(None).cast("string").alias("error"))


def fallback_rows(cards: DataFrame, outcomes: DataFrame, stamps: DataFrame,
                  rules: profile.CrawlRules = profile.CURRENT) -> DataFrame:
    """Cards without a successful listing page become failure rows."""
    o = outcomes.select("run_id", "url", "ok", F.col("attempts").alias("_att"), F.col("error").alias("_err"))
    m = cards.join(o, ["run_id", "url"], "left").where(~F.coalesce(F.col("ok"), F.lit(False)))
    m = m.join(stamps.select("run_id", "search_city"), "run_id", "left")
    title = F.col("title") if rules.card_titles else slug_title("url")
    loc = F.coalesce(F.col("location"), F.col("search_city")) if rules.city_fallback else F.col("location")
    null = F.lit(None).cast("string")
    return m.select(
        "run_id", "url", "seq", title.alias("title"), null.alias("organizer"), loc.alias("location"),
        null.alias("address"), "education", null.alias("programs"), "workdays", "days_off", "quota",
        "applicants", null.alias("description"), null.alias("qualification"), null.alias("skills"),
        F.lit(profile.STATUS_FAILED).alias("status"),
        F.coalesce(F.col("_att"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_err").alias("error"))


def completeness(cards: DataFrame, totals: DataFrame) -> DataFrame:
    """Distinct listing URLs per run against the portal's declared total."""
    found = cards.groupBy("run_id").agg(F.count(F.lit(1)).alias("found"))
    t = totals.join(found, "run_id", "left").withColumn("found", F.coalesce("found", F.lit(0)).cast("long"))
    f, e = F.col("found"), F.col("expected")
    status = F.when(e.isNull(), "unknown").when(f == e, "complete").when(f < e, "short").otherwise("over")
    return t.select("run_id", "found", "expected", status.alias("status"),
                    F.when(f < e, e - f).alias("missing"),
                    ((f > 0) & status.isin("complete", "unknown")).alias("published"))
