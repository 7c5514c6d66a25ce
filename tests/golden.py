"""A small invented catalog with answers worked out by hand.

Every row is made up for the tests. Lines follow the delivered layout: 22
comma-separated fields, time at 0, magnitude at 4, location at 21; unread
positions hold ``x`` and position 20 holds ``prev`` so a shifted field shows.
"""

from __future__ import annotations

import datetime as dt

ROWS = [
    ("2017-01-01T00:10:00.000Z", "1.0", "ak"),
    ("2017-01-01T23:59:59.999Z", "2.0", "ak"),
    ("2017-01-07T12:00:00.000Z", "0.5", "ci"),
    ("2017-01-08T01:00:00.000Z", "1.5", "ci"),
    ("2017-01-08T02:00:00.000Z", "", "ci"),
    ("2017-01-10T03:00:00.000Z", "1.25", "nc"),
    ("2017-01-15T04:00:00.000Z", "1.75", "nc"),
    ("2017-01-15T05:00:00.000Z", "3.0", "us"),
    ("2017-01-22T06:00:00.000Z", "0.0", "ak"),
    ("2017-01-29T07:00:00.000Z", "2.0", "hv"),
    ("2017-01-29T07:00:00.000Z", "2.0", "hv"),
    ("2017-01-31T08:00:00.000Z", "0.25", "ci"),
    ("2017-02-14T09:00:00.000Z", "-0.5", "ak"),
    ("2017-10-20T10:00:00.000Z", "4.0", "us"),
    ("2017-11-05T11:00:00.000Z", "5.0", "us"),
    ("2017-12-28T12:00:00.000Z", "6.0", "us"),
]


def line(time: str, magnitude: str, location: str) -> str:
    fields = [time, "x", "x", "x", magnitude] + ["x"] * 15 + ["prev", location]
    return ",".join(fields)


LINES = [line(*r) for r in ROWS]


def catalog_rows():
    out = []
    for time, magnitude, location in ROWS:
        stamp = dt.datetime.strptime(time[:23], "%Y-%m-%dT%H:%M:%S.%f")
        out.append((stamp, float(magnitude) if magnitude else None, location))
    return out


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


EXPECTED = {
    "daily_average": {
        "2017-01-01": 1.5, "2017-01-07": 0.5, "2017-01-08": 0.75, "2017-01-10": 1.25,
        "2017-01-15": 2.375, "2017-01-22": 0.0, "2017-01-29": 2.0, "2017-01-31": 0.25,
        "2017-02-14": -0.5, "2017-10-20": 4.0, "2017-11-05": 5.0, "2017-12-28": 6.0,
    },
    "magnitude_histogram": {"0-0": 5, "1-2": 4, "2-3": 3, "3-4": 1, "4-5": 1, "5-6": 1},
    "location_average": {"ak": 0.625, "ci": 0.5625, "hv": 2.0, "nc": 1.5, "us": 4.5},
    "month_daily_average": {
        "2017-01-01": 1.5, "2017-01-07": 0.5, "2017-01-08": 1.5, "2017-01-10": 1.25,
        "2017-01-15": 2.375, "2017-01-22": 0.0, "2017-01-29": 2.0, "2017-01-31": 0.25,
        "2017-02-14": 0.0, "2017-10-20": 0.0, "2017-11-05": 0.0, "2017-12-28": 0.0,
    },
    "month_daily_average_legacy": {
        "2017-01-07": 0.5, "2017-01-08": 1.5, "2017-01-10": 1.25, "2017-01-15": 2.375,
        "2017-01-22": 0.0, "2017-01-29": 2.0, "2017-01-31": 0.25, "2017-02-14": 0.0,
        "2017-10-20": 0.0, "2017-11-05": 5.0, "2017-12-28": 0.0,
    },
    "weekly_magnitudes": sorted([
        ("week 1", 1.0), ("week 1", 2.0), ("week 1", 0.5), ("week 2", 1.5), ("week 2", 0.0),
        ("week 2", 1.25), ("week 3", 1.75), ("week 4", 0.0), ("week 5", 2.0), ("week 5", 2.0),
        ("week 5", 0.25),
    ]),
    "weekly_magnitudes_legacy": sorted([
        ("week 1", 1.0), ("week 1", 2.0), ("week 1", 0.5), ("week 1", 1.75), ("week 1", 0.0),
        ("week 1", 0.25), ("week 2", 1.5), ("week 2", 0.0), ("week 2", 2.0), ("week 2", 2.0),
    ]),
}
