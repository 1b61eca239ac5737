"""Extraction jobs over captured pages.

Text rules run as native expressions on the normalised page text.  Only the
rules that need element structure (link cards, headings, controls, and body
text for pages captured without rendered text) call the per-page helpers of
:mod:`seatwise.functions.html`, in Arrow batches.  HTML is dropped right after
those projections, before anything is shuffled; repeated deliveries of a
capture are identical, so they are removed after extraction, on small rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import profile
from seatwise.functions import html as H
from seatwise.functions.text import (col_of, education_tags, find_location, first_int,
                                     fold_repeated_city, normalize_ws, quote_literal_col,
                                     section, slug_title)
from seatwise.functions.urls import canonical_url


def each_page(html: pa.Array, read: Callable, kind: pa.DataType) -> pa.Array:
    """``read`` of every page.  Only one page at a time becomes a Python string; the
    others stay in the batch as it arrived."""
    return pa.array((read(page.as_py()) for page in html), kind)


@F.arrow_udf(T.StringType())
def _html_text(html: pa.Array) -> pa.Array:
    return each_page(html, H.html_text, pa.string())


# Keeps Spark from reading every page a second time for a filter on its text.
_html_text = _html_text.asNondeterministic()


@F.arrow_udf(T.StringType())
def _heading(html: pa.Array) -> pa.Array:
    return each_page(html, H.heading, pa.string())


def page_text_expr(text="text", html="html") -> Column:
    """Rendered text when captured, else text derived from the HTML; normalised."""
    t, h = col_of(text), col_of(html)
    return F.when(t.isNotNull(), normalize_ws(t)).otherwise(_html_text(F.when(t.isNull(), h)))


def with_page_text(captures: DataFrame) -> DataFrame:
    return captures.withColumn("page_text", page_text_expr())


def page_text(captures: DataFrame) -> DataFrame:
    """One row per capture with its normalised body text."""
    df = captures.select("capture_id", "run_id", "kind", page_text_expr().alias("text"))
    return df.dropDuplicates(["capture_id"])


def counts(df: DataFrame, text: str = "page_text", kind: str = "kind") -> DataFrame:
    """Quota, applicants and workdays per week by the portal's patterns."""
    wd = F.when(F.col(kind) == "detail", first_int(text, profile.WORKDAYS_DETAIL)) \
        .otherwise(first_int(text, profile.WORKDAYS_CARD))
    return df.withColumns({
        "quota": first_int(text, profile.QUOTA),
        "applicants": first_int(text, profile.APPLICANTS),
        "workdays": wd,
    })


def sections(df: DataFrame, text: str = "page_text") -> DataFrame:
    """The eight headed sections of a listing page."""
    return df.withColumns({name: section(text, start, ends) for name, start, ends in profile.SECTIONS})


def locations(df: DataFrame, text: str = "page_text", city: str = "search_city") -> DataFrame:
    return df.withColumn("location", fold_repeated_city(find_location(text), city))


def declared_counts(text: str = "page_text") -> dict:
    shown = first_int(text, profile.PROGRESS)
    total_progress = F.regexp_extract(col_of(text), "(?iU)" + profile.PROGRESS, 2)
    total_progress = F.when(total_progress != "", total_progress).try_cast("long")
    expected = F.coalesce(total_progress, first_int(text, profile.TOTAL_FOUND),
                          first_int(text, profile.TOTAL_PLAIN))
    return {"shown": shown, "expected": expected}


def declared_totals(captures: DataFrame) -> DataFrame:
    """The portal's own counts from the first results page of every run."""
    lists = captures.where(F.col("kind") == "list").select(
        "run_id", "page_no", "capture_id", page_text_expr().alias("page_text"))
    lists = lists.withColumns(declared_counts()).drop("page_text")
    first = F.min_by(F.struct("shown", "expected"), F.struct("page_no", "capture_id"))
    return lists.groupBy("run_id").agg(first.alias("_t")).select(
        "run_id", F.col("_t.shown").alias("shown"), F.col("_t.expected").alias("expected"))


LINK_SCHEMA = "capture_id long, run_id string, page_no int, pos int, href string, card_text string"


def found_on_pages(pages: DataFrame, find: Callable[[str], list[tuple]], schema: str, most: int = 4096) -> DataFrame:
    """A row of ``pages``' columns before the last, and what ``find`` adds, for each
    thing found in the last column.  About ``most`` rows are held at a time,
    however many pages a batch has."""
    names = [field.split()[0] for field in schema.split(", ")]
    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    types = [arrow[field.split()[1]] for field in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for *page, html in zip(*batch.columns):
                page = [value.as_py() for value in page]
                rows += [(*page, *found) for found in find(html.as_py())]
                if len(rows) >= most:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    return pages.mapInArrow(search, schema)


def detail_links(captures: DataFrame) -> DataFrame:
    """Every link to a listing on each results page, with its card text."""
    pages = captures.where((F.col("kind") == "list") & F.col("html").isNotNull()) \
        .select("capture_id", "run_id", "page_no", "html")
    links = found_on_pages(pages, lambda html: H.detail_links(html, profile.DETAIL_PATH), LINK_SCHEMA)
    return links.dropDuplicates(["capture_id", "pos"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def link_targets(html: pa.Array) -> pa.Array:
    """The address of every listing link of a results page; needs no state, so it also serves streams."""
    return each_page(html, lambda page: [href for _, href, _ in H.detail_links(page, profile.DETAIL_PATH)], pa.list_(pa.string()))


def canonical_links(links: DataFrame) -> DataFrame:
    return links.withColumn("url", canonical_url("href"))


def card_fields(links: DataFrame) -> DataFrame:
    """Card fields from link card text; expects ``search_city`` on each row."""
    t = F.coalesce(F.col("card_text"), F.lit(""))
    city = F.col("search_city")
    pat = F.concat(F.lit("(?isU)^(.*?)\\s+"), quote_literal_col(city), F.lit("\\b"))
    before = F.call_function("regexp_extract", t, pat, F.lit(1))
    has_city = city.isNotNull() & (F.length(city) > 0) & F.regexp_like(t, pat)
    title = normalize_ws(F.when(has_city, before).otherwise(t))
    days = F.regexp_extract(t, "(?iU)" + profile.DAYS_OFF_CARD, 1)
    return links.withColumns({
        "title": F.coalesce(title, slug_title("url")),
        "location": fold_repeated_city(find_location(t), city),
        "education": education_tags(t),
        "workdays": first_int(t, profile.WORKDAYS_CARD),
        "quota": first_int(t, profile.QUOTA),
        "applicants": first_int(t, profile.APPLICANTS),
        "days_off": F.when(days != "", days),
    })


def parse_cards(captures: DataFrame, stamps: DataFrame) -> DataFrame:
    """One card per (results page, canonical listing URL): its first link."""
    return cards_from_links(canonical_links(detail_links(captures)), stamps)


def cards_from_links(links: DataFrame, stamps: DataFrame) -> DataFrame:
    """Card fields from canonicalised links (see :func:`parse_cards`)."""
    links = links.where(F.col("url").isNotNull())
    first = F.min_by(F.struct("pos", "page_no", "run_id", "card_text"), F.col("pos"))
    links = links.groupBy("capture_id", "url").agg(first.alias("_l")).select(
        "capture_id", "url", "_l.pos", "_l.page_no", "_l.run_id", "_l.card_text")
    links = links.join(stamps.select("run_id", "search_city"), "run_id", "left")
    return card_fields(links).select("capture_id", "run_id", "page_no", "pos", "url", "title",
                                     "location", "education", "workdays", "quota", "applicants",
                                     "days_off")


def detail_pages(captures: DataFrame) -> DataFrame:
    """Listing-page captures with their text and heading; HTML dropped."""
    return captures.where(F.col("kind") == "detail").select(
        "capture_id", "run_id", "url", "attempt", "error", page_text_expr().alias("page_text"),
        _heading(F.col("html")).alias("title"))


def parse_details(captures: DataFrame, stamps: DataFrame) -> DataFrame:
    """One typed record per captured listing page with text."""
    return details_from_pages(detail_pages(captures), stamps)


def details_from_pages(pages: DataFrame, stamps: DataFrame) -> DataFrame:
    """Typed listing-page records from :func:`detail_pages` rows.

    Texts are read where they lie: by run, a large run's pages would all meet in one task."""
    d = pages.where(F.col("page_text").isNotNull())
    d = sections(counts(d.withColumn("kind", F.lit("detail"))))
    d = d.withColumn("location", find_location("page_text")) \
        .withColumn("education", education_tags("education_section")) \
        .withColumn("url", canonical_url("url")).drop("page_text")
    d = d.join(stamps.select("run_id", "search_city"), "run_id", "left") \
        .withColumn("location", fold_repeated_city("location", "search_city"))
    out = d.select("capture_id", "run_id", "url", "attempt", "title", "organizer", "location",
                   "address", "education", "programs", "workdays", "days_off", "quota",
                   "applicants", "description", "qualification", "skills")
    return out.dropDuplicates(["capture_id"])
