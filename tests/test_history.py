"""The history over all runs: its laws, and its merges against brute force.
All listings and runs in the random cases are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seatwise import profile, schema
from seatwise.operators import history, rowlog
from seatwise.plans import capture_jobs, history_jobs
from seatwise.sources import sinks, snapshots
from seatwise.sources.tables import read_table

T0 = dt.datetime(2026, 1, 1)
RESULTS = "source string, origin string, " + ", ".join(f"{n} {t.simpleString()}" for n, _, t in schema.RESULT_COLUMNS)
BANDS = [profile.BAND_HIGH, profile.BAND_VERY_HIGH]


def made_up_results(seed, n=400, urls=60):
    rng, rows = random.Random(seed), {}
    some = lambda *values: rng.choice([None, *values])
    for _ in range(n):
        source, url = f"r{rng.randrange(30)}", f"https://lowongan.example/magang-nasional/lowongan/u{rng.randrange(urls)}"
        row = dict.fromkeys(schema.RESULT_NAMES) | {
            "title": some("A", "b", "Ä"), "location": some("Kota Alfa", "kota  alfa", "Kota Beta"), "education": some("Diploma, Sarjana", "Sarjana"),
            "programs": some("Fisika, Kimia", ": Kimia", "Biologi"), "quota": some(0, 1, 2, 3), "applicants": some(0, 5, 9, 40), "url": url,
            "status": some("Berhasil", "Gagal"), "scraped_at": some(*(T0 + dt.timedelta(days=d) for d in range(5)))}
        rows[source, url] = (source, "row_log", *row.values())
    return list(rows.values())


def test_history_has_every_run_once_and_ignores_its_own_files(spark, sf001):
    runs, searches = read_table(spark, sf001, "runs"), read_table(spark, sf001, "searches")
    stamps = rowlog.run_stamps(runs, searches)
    pages = capture_jobs.strict_city_ranking(spark, sf001).cache()
    captured = read_table(spark, sf001, "captures").select("run_id").distinct()
    log = rowlog.ranked_result(read_table(spark, sf001, "scraped_rows").join(captured, "run_id", "left_anti"), runs, searches).cache()
    saved = read_table(spark, sf001, "saved_files")
    key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    before = key(history.unite(pages, log, snapshots.load(saved), stamps))
    assert before == key(history_jobs.all_run_results(spark, sf001)) and len({r[:1] + (r[16],) for r in before}) == len(before)
    assert {r[1] for r in before} == {"pages", "row_log", "file"}
    own = sinks.render_csv(pages.unionByName(log)).select(F.concat(F.lit("/srv/copy/"), "file_name").alias("file_path"),
                                                          F.lit(None).cast("timestamp_ntz").alias("written_at"), F.col("csv").alias("content"))
    assert key(history.unite(pages, log, snapshots.load(saved.unionByName(own)), stamps)) == before


def test_register_keeps_the_latest_known_facts(spark):
    rows = made_up_results(1)
    at = {n: i + 2 for i, n in enumerate(schema.RESULT_NAMES)}
    got = {r.url: r for r in history.register(spark.createDataFrame(rows, RESULTS)).collect()}
    order = lambda r: (r[at["scraped_at"]] or dt.datetime.min, r[0])
    for url in {r[at["url"]] for r in rows}:
        mine = sorted((r for r in rows if r[at["url"]] == url), key=order)
        for c in ("title", "location", "quota", "applicants"):
            known = [r for r in mine if r[at[c]] is not None]
            if c not in ("quota", "applicants"):
                known = [r for r in known if r[at["status"]] == "Berhasil"] or known
            assert got[url][c] == (known[-1][at[c]] if known else None), (url, c)
        times = [r[at["scraped_at"]] for r in mine if r[at["scraped_at"]]]
        assert (got[url].first_seen, got[url].last_seen, got[url].sightings) == (min(times, default=None), max(times, default=None), len(mine))
    # One more sighting that knows nothing changes only the sighting columns.
    blank = [("zz", "pages", *[url if n == "url" else T0 + dt.timedelta(days=9) if n == "scraped_at" else None for n in schema.RESULT_NAMES]) for url in got]
    after = history.register(spark.createDataFrame(rows + blank, RESULTS)).collect()
    facts = lambda r: [v for c, v in r.asDict().items() if c not in ("first_seen", "last_seen", "sightings")]
    assert all(facts(r) == facts(got[r.url]) and r.sightings == got[r.url].sightings + 1 for r in after)


@pytest.mark.parametrize("seed", [2, 3])
def test_alternatives_equal_brute_force(spark, seed):
    listings = history.register(spark.createDataFrame(made_up_results(seed, 900, 150), RESULTS)).cache()
    rows = [r.asDict() for r in rowlog.repaired(listings).collect()]
    for r in rows:
        r["place"] = (r["location"] or "").lower()
    last = lambda v: (v is None, v)
    want = []
    for a in (r for r in rows if r["band"] in BANDS and r["place"]):
        fit = [b for b in rows if b["place"] == a["place"] and set(a["program_list"]) & set(b["program_list"])
               and set(a["level_list"]) & set(b["level_list"]) and b["ratio"] is not None and b["ratio"] < a["ratio"]]
        fit.sort(key=lambda b: (b["ratio"], last(b["applicants"]), last(b["title"]), b["url"]))
        want += [(a["url"], i + 1, b["url"]) for i, b in enumerate(fit[:3])]
    got = [(r.url, r.pos, r.alt_url) for r in history.alternatives(listings).collect()]
    assert len(want) > 20 and sorted(got) == sorted(want)


@pytest.mark.parametrize("seed", [4, 5])
def test_lifetimes_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    runs = [(f"r{i:02d}", f"s{rng.randrange(4)}", T0 + dt.timedelta(days=rng.randrange(12))) for i in range(40)]
    seen = {(r[0], f"u{rng.randrange(12)}") for r in runs for _ in range(rng.randrange(4))}
    got = {r.url: tuple(r)[1:] for r in history.lifetimes(spark.createDataFrame(sorted(seen), "run_id string, url string"),
                                                         spark.createDataFrame(runs, "run_id string, search_id string, scraped_at timestamp_ntz")).collect()}
    inside = sorted(runs, key=lambda r: (r[2], r[0]))
    for url in {u for _, u in seen}:
        saw = [r for r in inside if (r[0], url) in seen]
        missed = [i for i, r in enumerate(inside) if r not in saw and r[1] in {x[1] for x in saw}]
        first, last = inside.index(saw[0]), inside.index(saw[-1])
        assert got[url] == (saw[0][0], saw[-1][0], saw[0][2], saw[-1][2], len(saw), sum(first < i < last for i in missed), sum(i > last for i in missed))


def test_reports_over_the_history(spark, sf001):
    months = history_jobs.seat_trend_by_city(spark, sf001).collect()
    rows = history_jobs.all_run_results(spark, sf001).where("scraped_at is not null").collect()
    latest = {}
    for r in sorted(rows, key=lambda r: (r.scraped_at, r.source)):
        latest[r.search_city, r.scraped_at.date().replace(day=1), r.url] = r
    for m in months:
        mine = [r for k, r in latest.items() if k[:2] == (m.search_city, m.month)]
        assert (m.listings, m.seats, m.applicants) == (len(mine), sum(r.quota or 0 for r in mine), sum(r.applicants or 0 for r in mine))
    assert sum(m.listings for m in months) == len(latest)
    life = {r.url: r for r in history_jobs.listing_lifetime(spark, sf001).collect()}
    assert {r.url for r in rows if r.origin == "pages"} <= set(life)
