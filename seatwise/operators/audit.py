"""Crawl audits over results pages: URL sets, progress, anomalies, stop points,
controls.  Page-level tables hold one narrow row per results page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import profile
from seatwise.functions import html as H
from seatwise.operators.ordering import number_within, prefix_within
from seatwise.operators.pages import found_on_pages


def list_pages(captures: DataFrame) -> DataFrame:
    """Distinct list captures numbered as steps within their run."""
    pages = captures.where(F.col("kind") == "list").select("capture_id", "run_id", "page_no") \
        .dropDuplicates(["capture_id"])
    keys = [F.col("page_no").asc_nulls_last(), F.col("capture_id").asc()]
    return number_within(pages, ["run_id"], keys, "step").withColumn("step", F.col("step").cast("int"))


def page_url_sets(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Sorted distinct listing URLs of each page; pages without links keep []."""
    urls = links.where(F.col("url").isNotNull()).groupBy("capture_id").agg(
        F.array_sort(F.collect_set("url")).alias("urls"))
    out = pages.join(urls, "capture_id", "left") \
        .withColumn("urls", F.coalesce(F.col("urls"), F.array().cast("array<string>")))
    return out.withColumn("n_urls", F.size("urls").cast("long"))


def _previous(sets: DataFrame) -> DataFrame:
    """Each page with the URL set of the step before it in its run (an
    equi-join on (run, step - 1), so no run is gathered into one task)."""
    prev = sets.select("run_id", (F.col("step") + 1).alias("step"), F.col("urls").alias("_prev"))
    return sets.join(prev, ["run_id", "step"], "left")


def progress(sets: DataFrame, totals: DataFrame) -> DataFrame:
    """Per page: URLs new to the run, cumulative distinct URLs, total reached."""
    firsts = sets.select("run_id", "step", F.explode("urls").alias("url")) \
        .groupBy("run_id", "url").agg(F.min("step").alias("step")) \
        .groupBy("run_id", "step").agg(F.count(F.lit(1)).alias("n_new"))
    df = sets.join(firsts, ["run_id", "step"], "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
    df = prefix_within(df, ["run_id"], "step", "n_new", "cumulative").withColumn("cumulative", F.col("cumulative").cast("long"))
    df = df.join(totals.select("run_id", "expected"), "run_id", "left")
    return df.withColumn("reached", F.col("expected").isNotNull() & (F.col("cumulative") >= F.col("expected")))


def anomalies(sets: DataFrame) -> DataFrame:
    """Empty pages, pages unchanged from the previous step, repeats of earlier steps."""
    df = _previous(sets)
    first = sets.where(F.col("n_urls") > 0).groupBy("run_id", "urls").agg(F.min("step").alias("_first"))
    df = df.join(first, ["run_id", "urls"], "left")
    nonempty = F.col("n_urls") > 0
    repeat = nonempty & (F.col("_first") < F.col("step"))
    return df.select("capture_id", "run_id", "page_no", "step", "urls", "n_urls",
                     (F.col("n_urls") == 0).alias("empty"),
                     (nonempty & F.coalesce(F.col("_prev") == F.col("urls"), F.lit(False))).alias("unchanged"),
                     F.coalesce(repeat, F.lit(False)).alias("repeat"),
                     F.when(repeat, F.col("_first")).alias("first_step"))


def cutoff(prog: DataFrame, patience: int = 4, max_steps: int = 30) -> DataFrame:
    """First step at which a run should have stopped, and why.

    The cumulative count never decreases, so a step grows exactly when it adds
    new URLs; the last growing step so far is a running maximum."""
    grows = F.col("n_new") > 0
    df = prog.withColumn("_gstep", F.when(grows, F.col("step")).otherwise(F.lit(0)))
    df = prefix_within(df, ["run_id"], "step", "_gstep", "_g", op="max")
    cands = F.array(
        F.when(F.col("reached"), F.struct(F.col("step"), F.lit(0).alias("o"), F.lit("total").alias("reason"))),
        F.when(F.col("step") - F.col("_g") >= patience,
               F.struct(F.col("step"), F.lit(1).alias("o"), F.lit("stalled").alias("reason"))),
        F.when(F.col("step") == max_steps, F.struct(F.col("step"), F.lit(2).alias("o"), F.lit("cap").alias("reason"))),
    )
    df = df.withColumn("_c", F.array_min(F.filter(cands, lambda x: x.isNotNull())))
    per_run = df.groupBy("run_id").agg(F.min("_c").alias("_best"), F.max("step").alias("_last"))
    chosen = per_run.select("run_id",
                            F.coalesce(F.col("_best.step"), F.col("_last")).alias("cutoff_step"),
                            F.coalesce(F.col("_best.reason"), F.lit("end")).alias("reason"))
    return chosen.join(prog.select("run_id", F.col("step").alias("cutoff_step"), F.col("cumulative").alias("count")),
                       ["run_id", "cutoff_step"], "left")


def new_urls(sets: DataFrame) -> DataFrame:
    """URLs of each step absent from the immediately previous step."""
    df = _previous(sets)
    prev = F.coalesce(F.col("_prev"), F.array().cast("array<string>"))
    return df.select("run_id", "step", F.explode(F.array_except("urls", prev)).alias("url"))


_CONTROL = {"pos": "int", "tag": "string", "text": "string", "aria_label": "string", "title": "string", "href": "string",
            "role": "string", "type": "string", "disabled": "boolean", "aria_disabled": "string", "test_id": "string",
            "class_name": "string", "elem_id": "string", "after_progress": "boolean", "usable": "boolean"}
CONTROL_SCHEMA = "capture_id long, run_id string, page_no int, " + ", ".join(f"{name} {kind}" for name, kind in _CONTROL.items())


def controls(captures: DataFrame) -> DataFrame:
    """Every link and button on each results page, with usability."""
    pages = captures.where((F.col("kind") == "list") & F.col("html").isNotNull()) \
        .select("capture_id", "run_id", "page_no", "html")
    found = found_on_pages(pages, lambda html: [tuple(c[name] for name in _CONTROL) for c in H.controls(html)], CONTROL_SCHEMA)
    return found.dropDuplicates(["capture_id", "pos"])


def _place() -> Column:
    """(tier, rule) of a control: its lowest tier, then first matching rule."""
    aria, text = F.col("aria_label"), F.col("text")
    rules = []
    for i, label in enumerate(profile.NEXT_ARIA_LABELS):
        rules.append((1, i, aria == label))
    for i, pat in enumerate(profile.NEXT_TEXT_PATTERNS):
        rules.append((2, i, text.rlike("(?iu)" + pat)))
    for i, (attr, sub) in enumerate(profile.NEXT_HINTS):
        rules.append((3, i, F.lower(F.col(attr)).contains(sub)))
    rules.append((4, 0, F.col("after_progress")))
    e = None
    for tier, rule, cond in rules:
        s = F.struct(F.lit(tier).alias("tier"), F.lit(rule).alias("rule"))
        cond = F.coalesce(cond, F.lit(False))
        e = F.when(cond, s) if e is None else e.when(cond, s)
    return e


def next_controls(ctrls: DataFrame, pages: DataFrame) -> DataFrame:
    """The control to click for the next page, per results page with HTML."""
    c = ctrls.where("usable").withColumn("_p", _place()).where(F.col("_p").isNotNull())
    best = c.groupBy("capture_id").agg(
        F.min(F.struct(F.col("_p.tier").alias("tier"), F.col("_p.rule").alias("rule"),
                       F.col("pos").alias("pos"), F.col("text").alias("text"))).alias("_b"))
    return pages.join(best, "capture_id", "left").select(
        "capture_id", "run_id", "page_no", F.col("_b.pos").alias("pos"),
        F.col("_b.tier").alias("tier"), F.col("_b.text").alias("text"))


def field_coverage(records: DataFrame, captures: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    """Per day and field, how many parsed records there are and how many hold a value,
    beside the share over all earlier days.

    ``records`` carry capture_id and ``fields``.  They are counted for each capture
    first, so only counts meet the captures' times.  Repeated deliveries count once."""
    found = records.groupBy("capture_id").agg(F.count("*").alias("records"), *[F.count(f).alias(f) for f in fields])
    days = captures.groupBy("capture_id").agg(F.to_date(F.min("captured_at")).alias("day"))
    daily = found.join(days, "capture_id").groupBy("day").agg(F.sum("records").alias("records"), *[F.sum(f).alias(f) for f in fields])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("found")) for f in fields])
    # One row a day for each field.
    before = Window.partitionBy("field").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("day", "records", F.inline(pairs)).select(
        F.lit(kind).alias("kind"), "day", "field", "records", "found", (F.col("found") / F.col("records")).alias("found_share"),
        (F.sum("found").over(before) / F.sum("records").over(before)).alias("earlier_share"))
