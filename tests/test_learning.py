"""Band prediction is evaluated on held-out listings; forecasts against a
per-listing least-squares fit computed with NumPy."""

import collections

import numpy as np

from seatwise.plans import analytics_jobs, rowlog_jobs


def test_band_prediction_beats_the_prior_on_held_out_listings(spark, data_root):
    """Held-out log-loss must beat predicting the training class frequencies.

    (Bands are heavily imbalanced, so plain accuracy cannot show learning:
    the majority band stays the most likely one in every group.)"""
    root = f"{data_root}/sf0.1"
    rows = analytics_jobs.band_from_text(spark, root).collect()
    test = [r for r in rows if r.split == "test" and r.band is not None]
    train = [r for r in rows if r.split == "train" and r.band is not None]
    assert test and train
    prior = collections.Counter(r.band for r in train)
    n = sum(prior.values())
    eps = 1e-15
    model_loss = -np.mean([np.log(max(r.band_probabilities.get(r.band, 0.0), eps)) for r in test])
    prior_loss = -np.mean([np.log(max(prior[r.band] / n, eps)) for r in test])
    assert model_loss < prior_loss
    for r in rows:
        assert r.predicted_band is not None and 0 < r.confidence <= 1
        assert abs(sum(r.band_probabilities.values()) - 1) < 1e-9
    scored = {r.url for r in rows}
    current = {r.url for r in rowlog_jobs.current(spark, root, ["title"]).collect()}
    assert scored == current


def test_forecast_follows_each_listing_trend(spark, data_root):
    root = f"{data_root}/sf0.1"
    sights = collections.defaultdict(list)
    for r in rowlog_jobs.sightings(spark, root).collect():
        if r.applicants is not None:
            days = (r.scraped_at - r.scraped_at.replace(year=1970, month=1, day=1, hour=0, minute=0, second=0,
                                                        microsecond=0)).total_seconds()
            sights[r.url].append((r.scraped_at.timestamp() / 86400.0 if days else 0.0, r.applicants))
    got = {r.url: r for r in analytics_jobs.applicant_forecast(spark, root).collect()}
    checked = 0
    for url, pts in sights.items():
        if len({t for t, _ in pts}) < 2 or url not in got:
            continue
        t = np.array([p[0] for p in pts])
        a = np.array([p[1] for p in pts], dtype=float)
        slope = np.cov(t, a, bias=True)[0, 1] / np.var(t)
        assert abs(got[url].per_day - slope) <= 1e-6 * max(1.0, abs(slope))
        assert got[url].forecast_applicants >= got[url].last_applicants
        checked += 1
    assert checked > 0


def test_forecast_covers_listings_without_known_applicants(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = analytics_jobs.applicant_forecast(spark, root).collect()
    current = [r.url for r in rowlog_jobs.current(spark, root, ["title"]).collect()]
    assert sorted(r.url for r in rows) == sorted(current)
    assert any(r.last_applicants is None for r in rows)
    assert all(r.forecast_applicants is not None and r.forecast_applicants >= 0 for r in rows)
