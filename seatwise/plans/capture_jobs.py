"""Jobs over captured pages: extraction, reconciliation, rankings and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import profile
from seatwise.functions.text import slug_title as slug_title_expr
from seatwise.functions.time import micros_between
from seatwise.functions.urls import canonical_url
from seatwise.operators import audit, pages, reconcile, rowlog, scoring
from seatwise.operators.ordering import number_within
from seatwise.session import checkpoint_root
from seatwise.sources import page_archive
from seatwise.sources.tables import read_table


class Crawl:
    """Lazily built frames shared by the jobs of one captures table."""

    def __init__(self, spark: SparkSession, root: str, rules: profile.CrawlRules = profile.CURRENT):
        self.spark, self.root, self.rules = spark, root, rules
        self.captures = read_table(spark, root, "captures")
        self.runs = read_table(spark, root, "runs")
        self.searches = read_table(spark, root, "searches")
        self.stamps = rowlog.run_stamps(self.runs, self.searches)
        self._cache, self._stored = {}, set()

    @classmethod
    def from_frames(cls, spark, captures, runs, searches, rules=profile.CURRENT) -> "Crawl":
        """A crawl over given frames (for example one micro-batch's runs)."""
        c = cls.__new__(cls)
        c.spark, c.root, c.rules = spark, None, rules
        c.captures, c.runs, c.searches = captures, runs, searches
        c.stamps = rowlog.run_stamps(runs, searches)
        c._cache, c._stored = {}, set()
        return c

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def shared(self, *names: str) -> "Crawl":
        """Store frames that a job uses more than once in the shared checkpoint
        folder.  All others stay plans: no work starts before the caller's action."""
        checkpoint_root(self.spark)
        for name in names:
            if name not in self._stored:
                self._cache[name] = getattr(self, name).checkpoint(eager=True)
                self._stored.add(name)
        return self

    @property
    def links(self):
        return self._get("links", lambda: pages.canonical_links(pages.detail_links(self.captures)))

    @property
    def parsed_cards(self):
        return self._get("parsed_cards", lambda: pages.cards_from_links(self.links, self.stamps))

    @property
    def detail_pages(self):
        return self._get("detail_pages", lambda: pages.detail_pages(self.captures))

    @property
    def cards(self):
        # Numbering stores its rows, so the cards can be used again as they are.
        return self._get("cards", lambda: reconcile.union_pages(self.parsed_cards))

    @property
    def outcomes(self):
        return self._get("outcomes", lambda: reconcile.resolve_attempts(self.detail_pages, self.rules))

    @property
    def details(self):
        return self._get("details", lambda: pages.details_from_pages(self.detail_pages, self.stamps))

    @property
    def totals(self):
        return self._get("totals", lambda: pages.declared_totals(self.captures))

    @property
    def completeness(self):
        # Counting needs no cards; they serve only if they are there already.
        found = lambda: self.links.where(F.col("url").isNotNull()).select("run_id", "url").distinct()
        return self._get("completeness", lambda: reconcile.completeness(self.cards if "cards" in self._cache else found(), self.totals))

    @property
    def pages(self):
        return self._get("pages", lambda: audit.list_pages(self.captures))

    @property
    def sets(self):
        return self._get("sets", lambda: audit.page_url_sets(self.pages, self.shared("links").links))

    @property
    def progress(self):
        return self._get("progress", lambda: audit.progress(self.sets, self.totals))

    def listings(self) -> DataFrame:
        self.shared("detail_pages", "outcomes")
        merged = reconcile.merge_card_detail(self.cards, self.outcomes, self.details, self.stamps, self.rules)
        failed = reconcile.fallback_rows(self.cards, self.outcomes, self.stamps, self.rules)
        return merged.unionByName(failed)

    def ranked(self) -> DataFrame:
        """Scored and ranked rows of every run, before any publishing gate."""
        rows = self.listings()
        # Cards are already one per (run, url); the final dedup is the identity here.
        scored = scoring.score(rows)
        ranked = number_within(scored, ["run_id"], scoring.rank_order(self.rules.title_tiebreak), "rank")
        return ranked.join(self.stamps.drop("search_id"), "run_id", "left")

    def published_runs(self) -> DataFrame:
        c = self.completeness
        if self.rules.strict:
            return c.where("published").select("run_id")
        return c.where(F.col("found") > 0).select("run_id")


def _crawl(spark, root, rules=profile.CURRENT) -> Crawl:
    return Crawl(spark, root, rules)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised body text of every capture."""
    return pages.page_text(read_table(spark, root, "captures"))


def extract_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quota, applicants and workdays read from every page's text."""
    caps = read_table(spark, root, "captures")
    df = caps.select("capture_id", "kind", pages.page_text_expr().alias("page_text")) \
        .where(F.col("page_text").isNotNull())
    return pages.counts(df).select("capture_id", "kind", "quota", "applicants", "workdays") \
        .dropDuplicates(["capture_id"])


def detail_sections(spark: SparkSession, root: str) -> DataFrame:
    """The eight headed sections of every listing page."""
    caps = read_table(spark, root, "captures").where(F.col("kind") == "detail")
    df = caps.select("capture_id", pages.page_text_expr().alias("page_text")).where(F.col("page_text").isNotNull())
    names = [s[0] for s in profile.SECTIONS]
    return pages.sections(df).select("capture_id", *names).dropDuplicates(["capture_id"])


def listing_locations(spark: SparkSession, root: str) -> DataFrame:
    """City or regency named on every listing page."""
    c = _crawl(spark, root)
    df = c.captures.where(F.col("kind") == "detail").select(
        "capture_id", "run_id", pages.page_text_expr().alias("page_text")).where(F.col("page_text").isNotNull())
    df = df.join(c.stamps.select("run_id", "search_city"), "run_id", "left")
    return pages.locations(df).select("capture_id", "run_id", "location").dropDuplicates(["capture_id"])


def education_tags(spark: SparkSession, root: str) -> DataFrame:
    """Education levels named in every listing page's education section."""
    caps = read_table(spark, root, "captures").where(F.col("kind") == "detail")
    df = caps.select("capture_id", pages.page_text_expr().alias("page_text")).where(F.col("page_text").isNotNull())
    start, ends = [(s[1], s[2]) for s in profile.SECTIONS if s[0] == "education_section"][0]
    from seatwise.functions.text import education_tags as tags, section
    return df.select("capture_id", tags(section("page_text", start, ends)).alias("education")) \
        .dropDuplicates(["capture_id"])


def page_headings(spark: SparkSession, root: str) -> DataFrame:
    """Listing title from each listing page's headings."""
    caps = read_table(spark, root, "captures").where((F.col("kind") == "detail") & F.col("html").isNotNull())
    return caps.select("capture_id", pages._heading(F.col("html")).alias("heading")).dropDuplicates(["capture_id"])


def slug_titles(spark: SparkSession, root: str) -> DataFrame:
    """Readable fallback title of every canonical listing URL fetched."""
    caps = read_table(spark, root, "captures").where(F.col("kind") == "detail")
    urls = caps.select(canonical_url("url").alias("url")).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", slug_title_expr("url").alias("slug_title"))


def detail_links(spark: SparkSession, root: str) -> DataFrame:
    """Every listing link on every results page, with its card text."""
    return pages.detail_links(read_table(spark, root, "captures"))


def canonical_urls(spark: SparkSession, root: str) -> DataFrame:
    """Canonical listing URL of every distinct link found on results pages."""
    links = pages.detail_links(read_table(spark, root, "captures"))
    return links.select("href").distinct().select("href", canonical_url("href").alias("url"))


def parse_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card fields of every listing link on results pages."""
    c = _crawl(spark, root)
    return c.parsed_cards


def declared_totals(spark: SparkSession, root: str) -> DataFrame:
    """The portal's declared and shown counts for every run."""
    return pages.declared_totals(read_table(spark, root, "captures"))


def parse_details(spark: SparkSession, root: str) -> DataFrame:
    """One typed record per captured listing page."""
    c = _crawl(spark, root)
    return c.details


def extract_controls(spark: SparkSession, root: str) -> DataFrame:
    """Every link and button on each results page."""
    return audit.controls(read_table(spark, root, "captures"))


def union_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each run's distinct cards in first-seen order."""
    return _crawl(spark, root).cards.select(
        "run_id", "url", "seq", "page_no", "title", "location", "education", "workdays",
        "quota", "applicants", "days_off")


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per (run, listing URL) from its fetch attempts."""
    return reconcile.resolve_attempts(read_table(spark, root, "captures"))


def merge_card_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cards merged with their successful listing pages."""
    c = _crawl(spark, root).shared("detail_pages")
    return reconcile.merge_card_detail(c.cards, c.outcomes, c.details, c.stamps)


def fallback_rows(spark: SparkSession, root: str) -> DataFrame:
    """Failure rows for cards without a successful listing page."""
    c = _crawl(spark, root)
    return reconcile.fallback_rows(c.cards, c.outcomes, c.stamps)


def page_url_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct listing URLs of every results page."""
    return _crawl(spark, root).sets.select("capture_id", "run_id", "page_no", "urls", "n_urls")


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Collected URLs against the declared total, and the publishing decision."""
    return _crawl(spark, root).completeness


def crawl_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per results page: URLs, new URLs, running total, total reached."""
    return _crawl(spark, root).progress.select(
        "capture_id", "run_id", "page_no", "step", "n_urls", "n_new", "cumulative", "expected", "reached")


def page_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Empty, unchanged and repeated results pages."""
    return audit.anomalies(_crawl(spark, root).sets).select(
        "capture_id", "run_id", "step", "empty", "unchanged", "repeat", "first_step")


def crawl_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Where each run should have stopped, and why."""
    return audit.cutoff(_crawl(spark, root).progress)


def new_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs of each results page that the previous page lacked."""
    return audit.new_urls(_crawl(spark, root).sets)


def next_page_controls(spark: SparkSession, root: str) -> DataFrame:
    """The control a crawler should click for the next page."""
    caps = read_table(spark, root, "captures")
    pg = caps.where((F.col("kind") == "list") & F.col("html").isNotNull()) \
        .select("capture_id", "run_id", "page_no").dropDuplicates(["capture_id"])
    return audit.next_controls(audit.controls(caps), pg)


def _ranking_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*names)


def strict_city_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Scored, ranked listings of every run whose URL count matches the declared total."""
    c = _crawl(spark, root)
    ranked = c.ranked().join(c.published_runs(), "run_id", "left_semi")
    return ranked.select(*rowlog.RESULT_COLUMNS)


def rank_archive(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """The strict ranking from an archive of saved pages and its manifest; runs and
    searches come from ``root``."""
    captures = page_archive.saved_captures(*page_archive.load_archive(spark, archive))
    # Several steps read the pages; putting them together is done once.
    checkpoint_root(spark)
    c = Crawl.from_frames(spark, captures.checkpoint(), read_table(spark, root, "runs"), read_table(spark, root, "searches"))
    return c.ranked().join(c.published_runs(), "run_id", "left_semi").select(*rowlog.RESULT_COLUMNS)


def audit_archive(spark: SparkSession, archive: str, out_dir: str) -> None:
    """Write the names of pages that the manifest does not mention to ``out_dir/unnamed``,
    and entries whose saved page is gone to ``out_dir/missing``."""
    pages_kept, manifest = page_archive.load_archive(spark, archive)
    page_archive.unnamed_pages(pages_kept, manifest).write.mode("overwrite").parquet(f"{out_dir}/unnamed")
    page_archive.missing_pages(pages_kept, manifest).write.mode("overwrite").parquet(f"{out_dir}/missing")


BEST_EFFORT_COLUMNS = [x for x in rowlog.RESULT_COLUMNS if x not in ("attempts", "search_city_id")]


def best_effort_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Second-generation rules: one attempt, first row wins, every non-empty run published."""
    c = _crawl(spark, root, profile.SECOND_GENERATION)
    ranked = c.ranked().join(c.published_runs(), "run_id", "left_semi")
    return ranked.select(*BEST_EFFORT_COLUMNS)


RECOMMENDATION_COLUMNS = ["run_id", "rank", "title", "organizer", "location", "quota", "applicants",
                          "ratio", "chance_pct", "band", "programs", "education", "url"]


def ranking_workbook(spark: SparkSession, root: str) -> DataFrame:
    """First-generation report rows: the recommendation view of every non-empty run."""
    c = _crawl(spark, root, profile.FIRST_GENERATION)
    ranked = c.ranked().join(c.published_runs(), "run_id", "left_semi")
    return ranked.select(*RECOMMENDATION_COLUMNS)


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Detail fetch failures per run and error type."""
    c = _crawl(spark, root)
    d = c.captures.where(F.col("kind") == "detail").select(
        "capture_id", "run_id", canonical_url("url").alias("url"), "error",
        pages.page_text_expr().isNull().alias("empty")).dropDuplicates(["capture_id"])
    failed = d.where(F.col("error").isNotNull() | F.col("empty"))
    etype = F.when(F.col("error").isNull(), F.lit("EmptyBody")).otherwise(F.substring_index("error", ":", 1))
    failed = failed.withColumn("error_type", etype)
    lost = c.outcomes.where(~F.col("ok")).select("run_id", "url", F.lit(True).alias("_lost"))
    f = failed.join(lost, ["run_id", "url"], "left")
    return f.groupBy("run_id", "error_type").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.when(F.col("_lost"), F.col("url"))).alias("lost_urls"))


def retry_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Successes and failures per attempt number."""
    caps = read_table(spark, root, "captures").where(F.col("kind") == "detail")
    # Flags first, so only small rows are shuffled by the dedup.
    ok = F.col("error").isNull() & pages.page_text_expr().isNotNull()
    d = caps.select("capture_id", "attempt", ok.alias("ok")).dropDuplicates(["capture_id"])
    ok = F.col("ok")
    g = d.groupBy("attempt").agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"))
    return g.select("attempt", "attempts", "successes", (F.col("attempts") - F.col("successes")).alias("failures"),
                    (F.col("successes") / F.col("attempts")).alias("success_rate"))


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages worth fetching again: never fetched, or failed with tries left."""
    c = _crawl(spark, root)
    o = c.outcomes.select("run_id", "url", "ok", "attempts", "error")
    q = c.cards.select("run_id", "url").join(o, ["run_id", "url"], "left")
    q = q.where(F.col("ok").isNull() | (~F.col("ok") & (F.col("attempts") < c.rules.max_attempts)))
    tried = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    return q.select("run_id", "url", tried.alias("tried"), F.col("error").alias("last_error"),
                    (tried + 1).alias("next_attempt"))


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """One health line per captured run."""
    c = _crawl(spark, root)
    an = audit.anomalies(c.sets).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("empty").alias("empty_pages"),
        F.count_if("unchanged").alias("unchanged_pages"),
        F.count_if("repeat").alias("repeat_pages"))
    cut = audit.cutoff(c.progress).select("run_id", F.col("reason").alias("cutoff_reason"))
    o = c.outcomes.select("run_id", "url", "ok")
    lost = c.cards.select("run_id", "url").join(o, ["run_id", "url"], "left") \
        .groupBy("run_id").agg(F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("lost_details"))
    out = c.completeness.join(an, "run_id", "left").join(cut, "run_id", "left").join(lost, "run_id", "left")
    return out.select("run_id", F.coalesce("pages", F.lit(0)).alias("pages"),
                      F.coalesce("empty_pages", F.lit(0)).alias("empty_pages"),
                      F.coalesce("unchanged_pages", F.lit(0)).alias("unchanged_pages"),
                      F.coalesce("repeat_pages", F.lit(0)).alias("repeat_pages"),
                      "cutoff_reason", "found", "expected", "status", "published",
                      F.coalesce("lost_details", F.lit(0)).cast("long").alias("lost_details"))


def card_detail_drift(spark: SparkSession, root: str) -> DataFrame:
    """Card counts against listing-page counts, and the time between the two."""
    c = _crawl(spark, root).shared("detail_pages")
    ok = c.outcomes.where("ok").select("run_id", "url", F.col("capture_id").alias("_dcid"))
    cards = c.cards.select("run_id", "url", F.col("capture_id").alias("_lcid"),
                           F.col("quota").alias("card_quota"), F.col("applicants").alias("card_applicants"))
    det = c.details.select(F.col("capture_id").alias("_dcid"), F.col("quota").alias("page_quota"),
                           F.col("applicants").alias("page_applicants"))
    times = c.captures.select("capture_id", "captured_at").dropDuplicates(["capture_id"])
    m = cards.join(ok, ["run_id", "url"]).join(det, "_dcid", "left") \
        .join(times.select(F.col("capture_id").alias("_dcid"), F.col("captured_at").alias("_dt")), "_dcid", "left") \
        .join(times.select(F.col("capture_id").alias("_lcid"), F.col("captured_at").alias("_lt")), "_lcid", "left")
    us = micros_between("_lt", "_dt")
    return m.select("run_id", "url", "card_quota", "page_quota", "card_applicants", "page_applicants",
                    (F.col("page_applicants") - F.col("card_applicants")).alias("applicants_delta"),
                    F.floor(us / F.lit(1_000_000)).cast("long").alias("seconds"))


def stale_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each run's share of cards whose counts disagree with their listing page."""
    drift = card_detail_drift(spark, root)
    pairs = [(F.col(f"card_{c}"), F.col(f"page_{c}")) for c in ("quota", "applicants")]
    any_of = lambda test: F.coalesce(test(*pairs[0]), F.lit(False)) | F.coalesce(test(*pairs[1]), F.lit(False))
    judged = drift.groupBy("run_id").agg(
        F.count("*").alias("cards"), F.count_if(any_of(lambda card, page: card.isNotNull() & page.isNotNull())).alias("compared"),
        F.count_if(any_of(lambda card, page: card != page)).alias("stale"),
        F.count_if(any_of(lambda card, page: card.isNull() & page.isNotNull())).alias("lacking"))
    runs = read_table(spark, root, "captures").where("kind = 'list'").select("run_id").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("cards", "compared", "stale", "lacking")]
    return runs.join(judged, "run_id", "left").select("run_id", *counts, F.when(F.col("compared") > 0, F.col("stale") / F.col("compared")).alias("stale_share"))


def crawl_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Run duration and successful listing pages per minute."""
    caps = read_table(spark, root, "captures")
    ok = (F.col("kind") == "detail") & F.col("error").isNull() & pages.page_text_expr().isNotNull()
    d = caps.select("capture_id", "run_id", "captured_at", ok.alias("ok")).dropDuplicates(["capture_id"])
    ok = F.col("ok")
    g = d.groupBy("run_id").agg(F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"),
                                F.count(F.lit(1)).alias("captures"), F.count_if(ok).alias("detail_successes"))
    g = g.withColumn("duration_s", micros_between("first_at", "last_at") / F.lit(1e6))
    return g.select("run_id", "first_at", "last_at", "duration_s", "captures", "detail_successes",
                    F.when(F.col("duration_s") != 0, F.col("detail_successes") / (F.col("duration_s") / 60))
                    .alias("per_minute"))


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listing pages fetched per search city (HyperLogLog++)."""
    c = _crawl(spark, root)
    d = c.captures.where(F.col("kind") == "detail").select("run_id", canonical_url("url").alias("url"))
    d = d.join(c.stamps.select("run_id", "search_city"), "run_id", "left")
    return d.groupBy("search_city").agg(F.approx_count_distinct("url", 0.01).cast("double").alias("estimate"))


def cross_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings that appeared or disappeared between consecutive runs of a search."""
    c = _crawl(spark, root)
    captured = c.captures.select("run_id").distinct()
    rows = read_table(spark, root, "scraped_rows").select("run_id", "url").distinct() \
        .join(captured, "run_id", "left_anti")
    sets = c.cards.select("run_id", "url").unionByName(rows)
    from seatwise.plans.rowlog_jobs import consecutive_pairs
    seq = consecutive_pairs(c.runs.select("run_id", "search_id", "scraped_at"), "search_id",
                            ["scraped_at", "run_id"], ["run_id"]) \
        .where(F.col("prev_run_id").isNotNull()).select("run_id", "search_id", "prev_run_id")
    own = sets.join(seq, "run_id")
    prev_sets = sets.select(F.col("run_id").alias("prev_run_id"), "url")
    added = own.join(prev_sets, ["prev_run_id", "url"], "left_anti").withColumn("change", F.lit("added"))
    removed = prev_sets.join(seq, "prev_run_id").join(sets, ["run_id", "url"], "left_anti") \
        .withColumn("change", F.lit("removed"))
    cols = ["search_id", "run_id", "prev_run_id", "url", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def _diagnostic_parts(spark: SparkSession, root: str):
    c = _crawl(spark, root)
    log = read_table(spark, root, "network_log")
    from seatwise.plans.network_jobs import keep_api_calls

    diag_runs = log.select("run_id").distinct()
    calls = keep_api_calls(log)
    ctrls = audit.controls(c.captures.join(diag_runs, "run_id", "left_semi"))
    sets = c.sets.join(diag_runs, "run_id", "left_semi")
    return c, diag_runs, calls, ctrls, sets


def page_diagnostic(spark: SparkSession, root: str) -> DataFrame:
    """Per results page of diagnosed runs: URLs, new URLs, controls, next control, API calls."""
    c, diag_runs, calls, ctrls, sets = _diagnostic_parts(spark, root)
    new = audit.new_urls(sets).groupBy("run_id", "step").agg(F.count(F.lit(1)).alias("n_new"))
    counts = ctrls.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_controls"),
                                             F.count_if("usable").alias("n_usable"))
    html_pages = c.captures.where((F.col("kind") == "list") & F.col("html").isNotNull()) \
        .select("capture_id", "run_id", "page_no").dropDuplicates(["capture_id"])
    nxt = audit.next_controls(ctrls, html_pages).select("capture_id", F.col("pos").isNotNull().alias("has_next"))
    api = calls.groupBy("run_id").agg(F.count(F.lit(1)).alias("api_calls"))
    out = sets.join(new, ["run_id", "step"], "left").join(counts, "capture_id", "left") \
        .join(nxt, "capture_id", "left").join(api, "run_id", "left")
    return out.select("capture_id", "run_id", "page_no", "step", "n_urls",
                      F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
                      F.coalesce("n_controls", F.lit(0)).cast("long").alias("n_controls"),
                      F.coalesce("n_usable", F.lit(0)).cast("long").alias("n_usable"),
                      F.coalesce("has_next", F.lit(False)).alias("has_next"),
                      F.coalesce("api_calls", F.lit(0)).cast("long").alias("api_calls"))


CARD_FIELDS = ["title", "location", "education", "workdays", "quota", "applicants", "days_off"]
DETAIL_FIELDS = CARD_FIELDS + ["organizer", "address", "programs", "description", "qualification", "skills"]


def layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, how often each field is found on listing pages and on cards: a sudden
    fall means that the portal's layout has changed."""
    c = _crawl(spark, root)
    fetched = c.captures.where("error is null").select("capture_id", "captured_at")
    return audit.field_coverage(c.details, fetched, "detail", DETAIL_FIELDS) \
        .unionByName(audit.field_coverage(c.parsed_cards, c.captures, "card", CARD_FIELDS))
