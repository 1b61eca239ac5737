"""Places, band moves and field coverage against brute force.  All listings are made up for the tests."""

import csv
import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise.operators import history, rowlog, scoring, search
from seatwise.plans import capture_jobs, history_jobs
from seatwise.sources import sinks
from seatwise.sources.tables import read_table
from tests.test_history import RESULTS, made_up_results


def test_places_equal_brute_force(spark):
    listings = history.register(spark.createDataFrame(made_up_results(6, 900, 200), RESULTS)).cache()
    groups, names = defaultdict(list), defaultdict(set)
    for r in rowlog.repaired(listings).collect():
        labels = [{x.lower(): x for x in values if x} for values in (r.program_list, r.level_list, [r.location])]
        if all(labels):
            for kind, found in enumerate(labels):
                for key, name in found.items():
                    names[kind, key].add(name)
        for key in ((p, lv, o) for p in labels[0] for lv in labels[1] for o in labels[2]):
            groups[key].append((r.quota, r.applicants))
    per_seat = lambda rows: (lambda k: sum(a for _, a in k) / sum(q for q, _ in k) if k else None)([(q, a) for q, a in rows if q and a is not None])
    want = {}
    for key, rows in groups.items():
        every = [x for other, more in groups.items() if other[:2] == key[:2] for x in more]
        want[tuple(min(names[i, k]) for i, k in enumerate(key))] = (
            len(rows), sum(q or 0 for q, _ in rows), sum(a or 0 for _, a in rows), per_seat(rows), per_seat(every))
    got = history.places(listings).collect()
    assert len(got) > 4 and {tuple(r)[:3]: tuple(r)[4:] for r in got} == want
    for field in {tuple(r)[:2] for r in got}:
        mine = sorted((r for r in got if tuple(r)[:2] == field), key=lambda r: r.place_rank)
        assert [r.place_rank for r in mine] == list(range(1, len(mine) + 1))
        order = [(r.applicants_per_seat is None, r.applicants_per_seat or 0, -r.seats, r.location) for r in mine]
        assert order == sorted(order)
    # Letter case changes no count.
    loud = history.places(listings.withColumn("location", F.upper("location"))).collect()
    assert sorted(r.listings for r in loud) == sorted(r.listings for r in got)


def test_band_moves_equal_brute_force(spark):
    at, last = RESULTS.split(", ").index("scraped_at timestamp_ntz"), dt.timedelta(days=7)
    rows = [(*r[:at], r[at] and dt.datetime(2026, 1, 1) + (r[at] - dt.datetime(2026, 1, 1)) * 5, *r[at + 1:]) for r in made_up_results(7, 600, 40)]
    df = spark.createDataFrame(rows, RESULTS)
    seen, want = defaultdict(list), defaultdict(int)
    for r in scoring.score(df).where("band is not null and scraped_at is not null").collect():
        seen[r.url].append((r.scraped_at, r.source, r.band))
    for mine in map(sorted, seen.values()):
        for (a, _, one), (b, _, two) in zip(mine, mine[1:]):
            want[(b - a) // last, one, two] += 1
    got = history.band_moves(df).collect()
    assert {(r.weeks, r.band, r.later_band): r.pairs for r in got} == want and len({k[0] for k in want}) > 1
    shares = defaultdict(float)
    for r in got:
        shares[r.weeks, r.band] += r.share
    assert all(s == pytest.approx(1) for s in shares.values())


def test_layout_drift_counts_every_record(spark, sf001):
    rows = capture_jobs.layout_drift(spark, sf001).collect()
    when = {r.capture_id: (r.captured_at.date(), r.error) for r in read_table(spark, sf001, "captures").select("capture_id", "captured_at", "error").collect()}
    total, found = defaultdict(int), defaultdict(int)
    for kind, records, fields in (("detail", capture_jobs.parse_details, capture_jobs.DETAIL_FIELDS), ("card", capture_jobs.parse_cards, capture_jobs.CARD_FIELDS)):
        for r in records(spark, sf001).collect():
            day, error = when[r.capture_id]
            if kind == "card" or error is None:
                total[kind, day] += 1
                for f in fields:
                    found[kind, day, f] += r[f] is not None
    assert {(r.kind, r.day, r.field): (r.records, r.found) for r in rows} == {k: (total[k[:2]], n) for k, n in found.items()}
    for r in rows:
        before = [k for k in total if k[0] == r.kind and k[1] < r.day]
        share = sum(found[(*k, r.field)] for k in before) / sum(total[k] for k in before) if before else None
        assert r.earlier_share == (share if share is None else pytest.approx(share))


def test_only_complete_later_runs_close_a_listing(spark):
    rng = random.Random(8)
    runs = [(f"r{i:02d}", f"s{rng.randrange(4)}", dt.datetime(2026, 1, 1 + rng.randrange(12))) for i in range(40)]
    seen = sorted({(r[0], f"u{rng.randrange(40)}") for r in runs for _ in range(rng.randrange(4))})
    complete = {r[0] for r in runs if rng.random() < 0.2}
    by_id, want = {r[0]: r for r in runs}, set()
    for url in {u for _, u in seen}:
        saw = [by_id[r] for r, u in seen if u == url]
        last = max((r[2], r[0]) for r in saw)
        if any((r[2], r[0]) > last and r[0] in complete and r[1] in {x[1] for x in saw} for r in runs):
            want.add(url)
    got = history.closed(spark.createDataFrame(seen, "run_id string, url string"),
                         spark.createDataFrame(runs, "run_id string, search_id string, scraped_at timestamp_ntz"),
                         spark.createDataFrame([(r,) for r in complete], "run_id string"))
    assert 0 < len(want) < len({u for _, u in seen}) and sorted(r.url for r in got.collect()) == sorted(want)


def test_open_results_are_whole_and_ranked(spark, sf001, tmp_path):
    results = history_jobs.open_search_results(spark, sf001).cache()
    lists = defaultdict(list)
    for r in results.orderBy("search_id", "rank").collect():
        lists[r.search_id].append(r)
    last = lambda v: (v is None, v)
    for mine in lists.values():
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1)) and len({r.url for r in mine}) == len(mine)
        order = [(last(r.ratio), last(r.applicants), last(r.title), r.url) for r in mine]
        assert order == sorted(order)
    # Every fitting listing is in a list, unless it was closed.
    register = history_jobs.opening_register(spark, sf001).withColumn("run_id", F.lit(None).cast("string"))
    pairs = {(r.search_id, r.url) for r in search.match(rowlog.repaired(register), read_table(spark, sf001, "searches")).collect()}
    kept = {(r.search_id, r.url) for mine in lists.values() for r in mine}
    away = {u for _, u in pairs - kept}
    assert kept and kept <= pairs and not away & {u for _, u in kept}
    assert sinks.write_search_lists(results, str(tmp_path)) == len(lists)
    for search_id, mine in lists.items():
        with open(tmp_path / "searches" / f"{search_id}.csv", encoding="utf-8-sig", newline="") as file:
            assert [r["url"] for r in csv.DictReader(file)] == [r.url for r in mine]
