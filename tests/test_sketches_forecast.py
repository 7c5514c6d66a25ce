"""Approximate statistics against exact ones; the forecast against a direct computation."""

from __future__ import annotations

import math

import pandas as pd

from seismark.plans import catalog_jobs
from seismark.operators.forecast import daily_forecast


def _exact_groups(spark, data_dir, key):
    pdf = catalog_jobs.catalog(spark, data_dir, keep=("event_id",)).toPandas()
    pdf["event_date"] = pdf["event_time"].dt.date
    return pdf


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    target = math.ceil(q * n)
    return ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_location_quantiles_within_rank_error(spark, sf001):
    pdf = _exact_groups(spark, sf001, "location")
    pdf = pdf[pdf.magnitude.notna() & pdf.location.notna() & (pdf.location != "")]
    groups = {k: sorted(g.magnitude) for k, g in pdf.groupby("location")}
    for row in catalog_jobs.location_magnitude_quantiles_approx(spark, sf001).collect():
        values = groups[row.location]
        assert row.events == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (row.location, q, v)


def test_daily_quantiles_within_rank_error(spark, odd):
    pdf = _exact_groups(spark, odd, "event_date")
    pdf = pdf[pdf.magnitude.notna()]
    groups = {k: sorted(g.magnitude) for k, g in pdf.groupby("event_date")}
    for row in catalog_jobs.daily_magnitude_quantiles_approx(spark, odd).collect():
        values = groups[row.event_date]
        assert row.events == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)


def test_distinct_events_within_bound(spark, odd):
    pdf = _exact_groups(spark, odd, "event_date")
    exact = pdf.groupby("event_date").agg(rows=("event_id", "size"), distinct=("event_id", "nunique"))
    for row in catalog_jobs.daily_distinct_events_approx(spark, odd).collect():
        want = exact.loc[row.event_date]
        assert row.rows == want["rows"]
        assert abs(row.distinct_events - want["distinct"]) <= max(1, 0.05 * want["distinct"])


def test_forecast_matches_direct_computation(spark, sf0001):
    catalog = catalog_jobs.catalog(spark, sf0001)
    got = daily_forecast(catalog, horizon=3, half_life=10.0).toPandas()
    pdf = catalog.toPandas()
    pdf = pdf[pdf.location.notna() & (pdf.location != "")]
    pdf["day"] = pd.to_datetime(pdf.event_time.dt.date)
    first, last = pdf.day.min(), pdf.day.max()
    decay = 0.5 ** (1 / 10.0)
    span = (last - first).days + 1
    day_weights = sum(decay**a for a in range(span))
    assert set(got.location) == set(pdf.location)
    for location, rows in pdf.groupby("location"):
        age = (last - rows.day).dt.days
        w = decay**age
        events = w.sum() / day_weights
        finite = rows.magnitude.notna() & rows.magnitude.apply(lambda m: m == m and abs(m) != float("inf"))
        mean = (w[finite] * rows.magnitude[finite]).sum() / w[finite].sum() if finite.any() else None
        mine = got[got.location == location]
        assert list(mine.horizon_days) == [1, 2, 3]
        assert all(mine.forecast_date == [(last + pd.Timedelta(days=h)).date() for h in (1, 2, 3)])
        assert math.isclose(mine.expected_events.iloc[0], events, rel_tol=1e-9)
        if mean is not None:
            assert math.isclose(mine.expected_avg_magnitude.iloc[0], mean, rel_tol=1e-9)
