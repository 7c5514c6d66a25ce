"""Physical plans: no Python evaluation, pruned scans, as few exchanges as needed."""

from __future__ import annotations

import contextlib
import io

from seismark.plans import catalog_jobs, feed_jobs
from seismark.plans.workspace import table


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_aggregates_shuffle_once_and_run_in_the_jvm(spark, sf001):
    for job in (catalog_jobs.daily_average, catalog_jobs.magnitude_histogram, catalog_jobs.location_average,
                catalog_jobs.month_daily_average, catalog_jobs.all_months_daily_average):
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text
        assert text.count("Exchange hashpartitioning") == 1, job.__name__
        assert "HashAggregate" in text


def test_weekly_listing_has_no_exchange(spark, sf001):
    text = plan(catalog_jobs.weekly_magnitudes(spark, sf001))
    assert "Exchange" not in text and "EvalPython" not in text


def test_histogram_reads_only_the_magnitude(spark, sf001):
    text = plan(catalog_jobs.magnitude_histogram(spark, sf001))
    assert "ReadSchema: struct<magnitude:double>" in text


def test_location_filter_reaches_the_scan(spark, sf001):
    text = plan(catalog_jobs.location_event_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(location), Not(EqualTo(location,))]" in text


def test_feed_decode_stays_in_the_jvm(spark, sf001):
    text = plan(feed_jobs.feed_reject_counts(spark, sf001))
    assert "EvalPython" not in text and "ReadSchema: struct<line:string>" in text


def test_weekly_band_reaches_the_scan(spark, sf001):
    text = plan(catalog_jobs.weekly_magnitudes(spark, sf001))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(magnitude,0.0),LessThanOrEqual(magnitude,2.0)),IsNull(magnitude))]" in text
    text = plan(catalog_jobs.weekly_magnitudes_custom_band(spark, sf001))
    assert "GreaterThanOrEqual(magnitude" in text.split("PushedFilters:")[1]
