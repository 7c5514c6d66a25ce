"""Decoding of malformed and awkward raw lines, one case per line.

All lines are made up for the tests, derived from the golden layout.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from seismark.sources.feed import decode_lines, rejected_lines, valid_lines
from tests.golden import line

BASE = line("2017-01-01T00:10:00.000Z", "1.0", "ak")


def with_field(pos: int, value: str) -> str:
    parts = BASE.split(",")
    parts[pos] = value
    return ",".join(parts)


CASES = [
    ("header", "time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,"
     "horizontalError,depthError,magError,magNst,status,locationSource,magSource", "bad_time", None, "magSource"),
    ("blank", "", "short_row", None, None),
    ("three fields", ",".join(BASE.split(",")[:3]), "short_row", None, None),
    ("five fields", ",".join(BASE.split(",")[:5]), "missing_location", 1.0, None),
    ("empty location", with_field(21, ""), "missing_location", 1.0, None),
    ("empty magnitude", with_field(4, ""), None, None, "ak"),
    ("word magnitude", with_field(4, "abc"), "bad_magnitude", None, "ak"),
    ("nan magnitude", with_field(4, "NaN"), None, "nan", "ak"),
    ("suffix magnitude", with_field(4, "1.0f"), None, 1.0, "ak"),
    ("padded magnitude", with_field(4, "  1.0 "), None, 1.0, "ak"),
    ("exponent magnitude", with_field(4, "-2.5E-1"), None, -0.25, "ak"),
    ("quoted comma", with_field(13, '"a, b"'), None, 1.0, "ak"),
    ("quoted doubled quotes", with_field(13, '"say ""hi"", now"'), None, 1.0, "ak"),
    ("extra field", BASE + ",extra", None, 1.0, "ak"),
    ("impossible date", with_field(0, "2017-02-30T00:00:00.000Z"), "bad_time", 1.0, "ak"),
    ("slash date", with_field(0, "2017/02/03 00:00:00"), "bad_time", 1.0, "ak"),
    ("hour 24", with_field(0, "2017-02-03T24:00:00Z"), "bad_time", 1.0, "ak"),
    ("carriage return", BASE + "\r", None, 1.0, "ak\r"),
    ("spaced location", with_field(21, " AK "), None, 1.0, " AK "),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, c[1]) for i, c in enumerate(CASES)]
    out = decode_lines(spark.createDataFrame(rows, "line_id long, line string")).collect()
    return {r.line_id: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_decode_case(decoded, i):
    _, _, reason, magnitude, location = CASES[i]
    row = decoded[i]
    assert row.reject_reason == reason
    if magnitude == "nan":
        assert math.isnan(row.magnitude)
    else:
        assert row.magnitude == magnitude
    assert row.location == location


def test_zone_suffix_keeps_written_date(spark):
    text = with_field(0, "2017-01-01T23:30:00-08:00")
    row = decode_lines(spark.createDataFrame([(1, text)], "line_id long, line string")).first()
    assert row.event_time == dt.datetime(2017, 1, 1, 23, 30) and row.reject_reason is None


def test_unquoted_split_shifts_location(spark):
    text = with_field(13, '"a, b"')
    df = spark.createDataFrame([(1, text)], "line_id long, line string")
    assert decode_lines(df, quoted=False).first().location == "prev"
    assert decode_lines(df, quoted=True).first().location == "ak"


def test_needs_limit_checks(spark):
    text = with_field(21, "")
    df = spark.createDataFrame([(1, text)], "line_id long, line string")
    assert decode_lines(df, needs=("time", "magnitude")).first().reject_reason is None


def test_long_quoted_place(spark):
    place = '"' + ", felt near town" * 2000 + '"'
    df = spark.createDataFrame([(1, with_field(13, place))], "line_id long, line string")
    row = decode_lines(df).first()
    assert row.reject_reason is None and row.location == "ak"


@pytest.mark.parametrize("kept", [valid_lines, rejected_lines])
def test_keeping_some_lines_decodes_each_once(spark, scratch_dir, capsys, kept):
    spark.createDataFrame([(BASE,)], "line string").write.parquet(f"{scratch_dir}/lines")
    decoded = decode_lines(spark.read.parquet(f"{scratch_dir}/lines"))

    def searches(df):
        df.explain()
        return capsys.readouterr().out.count("regexp")

    assert 0 < searches(kept(decoded)) <= searches(decoded)
