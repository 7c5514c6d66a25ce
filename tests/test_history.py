"""Aftershocks and recurrence with answers worked out by hand, in and out of UTC."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seismark.plans import history_jobs

COLUMNS = (
    "event_id string, updated timestamp, event_time timestamp_ntz, event_type string, magnitude double, location string,"
    " latitude double, longitude double"
)


def quake(name, time, magnitude, latitude, longitude, kind="earthquake"):
    return name, dt.datetime(2021, 1, 1), dt.datetime.fromisoformat(time), kind, magnitude, "ak", latitude, longitude


# Made up. One degree of latitude is 111.19 km.
QUAKES = [
    quake("main", "2020-10-12 00:30:00", 6.0, 10.0, 179.95),
    quake("across-180", "2020-10-12 00:30:01", 2.0, 10.0, -179.95),  # 11 km away
    quake("last-moment", "2020-11-11 00:30:00", 3.0, 10.0, 179.95),  # 30 times 24 hours later, past the end of summer time
    quake("too-late", "2020-11-11 00:30:01", 5.5, 10.0, 179.95),
    quake("same-time", "2020-10-12 00:30:00", 4.0, 10.0, 179.95),
    quake("89-km-north", "2020-10-20 00:00:00", 4.5, 10.8, 179.95),
    quake("111-km-north", "2020-10-20 00:00:00", 4.5, 11.0, 179.95),
    quake("blast", "2020-10-20 00:00:00", 4.9, 10.0, 179.95, "quarry blast"),
    quake("polar", "2020-10-20 00:00:00", 5.0, 89.9, 0.0),
    quake("over-the-pole", "2020-10-21 00:00:00", 1.0, 89.9, 180.0),  # 22 km away
    quake("polar-band", "2020-10-21 00:00:00", 1.5, 88.95, 12.0),
    quake("lonely", "2020-10-12 00:00:00", 5.2, -60.0, 50.0),
]


@pytest.fixture
def quakes(spark, scratch_dir):
    spark.createDataFrame(QUAKES, COLUMNS).write.parquet(os.path.join(scratch_dir, "quake_events.parquet"))
    return scratch_dir


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_aftershocks(spark, quakes, zone):
    found = {r["event_id"]: (r["aftershocks"], r["largest_aftershock"]) for r in history_jobs.aftershock_counts(spark, quakes).collect()}
    assert found == {"main": (3, 4.5), "too-late": (0, None), "polar": (1, 1.0), "lonely": (0, None)}


def test_recurrence(spark, quakes, zone):
    """Nine events from magnitude 2 on, over 30 days and 30 minutes and one second."""
    (row,) = history_jobs.location_recurrence(spark, quakes).collect()
    magnitudes = [q[4] for q in QUAKES if q[3] == "earthquake" and q[4] >= 2]
    slope = 0.4342944819032518 / (sum(magnitudes) / len(magnitudes) - 2)
    years = (30 * 86400 + 1801) / 86400 / 365.25
    assert (row["location"], row["events"]) == ("ak", 9)
    assert row["b_value"] == pytest.approx(slope)
    assert row["expected_per_year"] == pytest.approx(9 / years * 10 ** (-3 * slope))
