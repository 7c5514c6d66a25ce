"""Reports and the staged catalog from folders of raw text files."""

from __future__ import annotations

import os

import pytest

from seismark.plans.feed_jobs import publish_text_folder, quarantine_text_folder
from seismark.sources.reports import read_report


def _line(time: str, magnitude: str, location: str) -> str:
    return ",".join([time, "", "", "", magnitude, *[""] * 16, location])


# Made up for these tests: two files, one of them in a subfolder and with CR LF ends.
FIRST = [_line("2017-01-01T00:00:00Z", "1.0", "ak"), _line("2017-01-01T09:00:00Z", '"2.0"', "ci"), _line("never", "3.5", "ak")]
SECOND = [_line("2017-02-09T00:00:00Z", "", "ak"), _line("2017-02-09T00:00:00Z", "M4", "ak"), _line("2017-02-10T00:00:00Z", "5.0", ""), ""]


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write("".join(line + end for line in lines))


def test_reports_from_a_text_folder(spark, scratch_dir):
    inbox, out, aside = (os.path.join(scratch_dir, name) for name in ("inbox", "reports", "aside"))
    _write(inbox, "a.csv", FIRST)
    _write(inbox, "2017/b.csv", SECOND, "\r\n")
    _write(out, "other/kept.csv", ["x"])
    with pytest.raises(Exception, match="malformed catalog line in .*csv"):
        publish_text_folder(spark, inbox, out, aside, malformed="fail")
    assert os.listdir(out) == ["other"] and not os.path.exists(aside)
    for _ in range(2):  # the second run replaces the reports of the first
        paths = publish_text_folder(spark, inbox, out, aside)
    found = {name: sorted(map(tuple, read_report(spark, path).collect())) for name, path in paths.items()}
    assert found == {
        "daily": [("2017-01-01", 1.5), ("2017-02-09", 0.0), ("2017-02-10", 5.0)],
        "range": [("1-2", 1.0), ("2-3", 1.0), ("3-4", 1.0), ("5-6", 1.0)],
        "location": [("ak", 1.5), ("ci", 2.0)],
        "month": [("2017-01-01", 1.5), ("2017-02-09", 0.0), ("2017-02-10", 0.0)],
        "weekly": [("week 1", 1.0), ("week 1", 2.0), ("week 2", 0.0)],
    }
    rejected = spark.read.parquet(aside)
    assert rejected.columns == ["file_name", "line_no", "reject_reason", "line"]
    assert sorted((os.path.basename(r.file_name), r.line_no, r.reject_reason) for r in rejected.collect()) == [
        ("a.csv", 3, "bad_time"), ("b.csv", 2, "bad_magnitude"), ("b.csv", 3, "missing_location"), ("b.csv", 4, "short_row"),
    ]
    assert os.path.exists(os.path.join(out, "other/kept.csv"))


@pytest.mark.parametrize("block", ["100b", "1kb", "128mb"])
def test_line_numbers_do_not_depend_on_blocks(spark, scratch_dir, block):
    """Made-up files of good lines with a few rejected ones; a small block is read by a task of its own."""
    inbox, aside = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "aside")
    expected = []
    for name, count, end in (("long.csv", 300, "\n"), ("windows.csv", 80, "\r\n"), ("short.csv", 2, "\n"), ("none.csv", 0, "\n")):
        bad = {i: ("" if i % 2 else f"line {i}") for i in range(1, count + 1) if i % 37 == 1}
        _write(inbox, name, [bad.get(i, FIRST[0]) for i in range(1, count + 1)], end)
        expected += [(name, i, "short_row", text) for i, text in bad.items()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "10b")
    try:
        for _ in range(2):  # a second run replaces the first
            rows = quarantine_text_folder(spark, inbox, aside).collect()
            assert sorted((os.path.basename(r[0]), *r[1:]) for r in rows) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
