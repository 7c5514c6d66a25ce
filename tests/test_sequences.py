"""Earthquake sequences against a plain search of all pairs, on crowded and odd places."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from seismark.operators import sequences as module
from seismark.operators.sequences import sequences

COLUMNS = "event_id string, event_time timestamp_ntz, magnitude double, latitude double, longitude double"
START = dt.datetime(2020, 2, 27)


def plain(events, radius_km, days):
    """The same by comparing every event with every other."""
    group = {e[0]: e[0] for e in events}

    def top(name):
        while group[name] != name:
            name = group[name]
        return name

    for i, a in enumerate(events):
        for b in events[:i]:
            if None in a[3:] + b[3:] or abs(a[1] - b[1]) > dt.timedelta(days=days):
                continue
            north, east = math.radians(a[3] - b[3]), math.radians(a[4] - b[4])
            chord = math.sin(north / 2) ** 2 + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(east / 2) ** 2
            if 2 * 6371 * math.asin(math.sqrt(min(1, chord))) <= radius_km:
                group[top(a[0])] = top(b[0])
    members = {}
    for e in events:
        members.setdefault(top(e[0]), []).append(e)
    found = {}
    for rows in members.values():
        known = [e for e in rows if e[2] is not None and not math.isnan(e[2])]
        first = min(rows, key=lambda e: (e[1], e[0]))[0]
        strongest = min(known, key=lambda e: (-e[2], e[1], e[0]))[0] if known else None
        found.update({e[0]: (first, len(rows), strongest) for e in rows})
    return found


def crowd(seed, count, latitude, longitude, spread_km, days):
    """Made-up events scattered around a place; magnitudes repeat and some are unknown."""
    draw = random.Random(seed)
    wide = spread_km / 111 / max(math.cos(math.radians(latitude)), 1e-3)
    rows = []
    for i in range(count):
        time = START + dt.timedelta(seconds=draw.randrange(days * 86400))
        north = max(-90.0, min(90.0, latitude + draw.uniform(-1, 1) * spread_km / 111))
        east = (longitude + draw.uniform(-1, 1) * wide + 180) % 360 - 180
        rows.append((f"{seed}-{i}", time, draw.choice([1.0, 2.5, 2.5, 3.0, None, float("nan")]), north, east))
    return rows


def found(spark, events, radius_km=20.0, days=3):
    rows = sequences(spark.createDataFrame(events, COLUMNS), radius_km, days).collect()
    assert len(rows) == len(events)
    return {r["event_id"]: (r["sequence_id"], r["sequence_size"], r["mainshock_id"]) for r in rows}


@pytest.mark.parametrize("radius_km, days", [(20.0, 3), (300.0, 1)])
def test_same_as_all_pairs(spark, radius_km, days):
    places = [(0.0, 179.9), (45.0, -0.01), (-63.0, 100.0), (89.95, 10.0), (-90.0, 0.0), (71.0, -180.0)]
    events = [e for i, (lat, lon) in enumerate(places) for e in crowd(i, 90, lat, lon, 6 * radius_km, 12 * days)]
    expected = plain(events, radius_km, days)
    assert len({s for s, _, _ in expected.values()}) > 50 and max(n for _, n, _ in expected.values()) > 3
    assert found(spark, events, radius_km, days) == expected


def test_dense_swarms_near_the_radius(spark):
    """Crowds whose nearest events are just within, or just beyond, the radius take several splits to tell apart."""
    step = math.degrees(20 / 6371)
    events = []
    for i, apart in enumerate((0.9999, 1.0001, 1.05)):
        # Two lines of events each, facing one another across the gap.
        for j in range(60):
            time = START + dt.timedelta(minutes=j)
            events.append((f"{i}-west-{j:02}", time, 1.0, 30.0 * i + j * 0.001, 10 - j * 0.0005))
            east = 10 + step * apart / math.cos(math.radians(30.0 * i)) + j * 0.0005
            events.append((f"{i}-east-{j:02}", time, 2.0, 30.0 * i - j * 0.001, east))
    expected = plain(events, 20.0, 3)
    assert {n for _, n, _ in expected.values()} == {60, 120}
    assert found(spark, events) == expected


def test_exact_limits_repeats_and_missing_places(spark):
    late = START + dt.timedelta(days=3)
    events = [
        ("a", START, 1.0, 10.0, 10.0),
        ("b", late, 1.0, 10.0, 10.0),  # exactly three days later
        ("c", late + dt.timedelta(days=3, microseconds=1), None, 10.0, 10.0),
        ("d", START, 5.0, None, 10.0),
        ("e", START, 5.0, None, 10.0),
        ("same-place", START, 1.0, 10.0, 370.0 - 360.0),
    ]
    assert found(spark, events) == {
        "a": ("a", 3, "a"), "same-place": ("a", 3, "a"), "b": ("a", 3, "a"),
        "c": ("c", 1, None), "d": ("d", 1, "d"), "e": ("e", 1, "e"),
    }
    assert sequences(spark.createDataFrame([], COLUMNS)).count() == 0
    with pytest.raises(ValueError):
        sequences(spark.createDataFrame([], COLUMNS), radius_km=0)


def test_places_around_cells_are_not_broadcast(spark, scratch_dir, monkeypatch, capsys):
    """Every cell has dozens of places around it, which no single machine has to hold."""
    joined, judged = [], module._judged
    monkeypatch.setattr(module, "_judged", lambda pairs, *limits: joined.append(pairs) or judged(pairs, *limits))
    spark.createDataFrame(crowd(1, 20, 10.0, 10.0, 30, 5), COLUMNS).write.parquet(f"{scratch_dir}/events")
    sequences(spark.read.parquet(f"{scratch_dir}/events")).count()
    joined[0].explain()
    assert "SortMergeJoin [period" in capsys.readouterr().out
