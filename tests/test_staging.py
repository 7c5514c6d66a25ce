"""New files reach the staged catalog once, and only their months are written anew."""

from __future__ import annotations

import os

import pytest

from seismark.plans import staging
from seismark.sources.publishing import current_parts

SCHEMA = "line_id long, file_name string, line_no int, line string"


def line(number, file, time, magnitude="1.5"):
    """A made-up catalog line with the fields that the catalog keeps."""
    fields = [time, "1", "2", "3", magnitude, *[""] * 16, "ak"]
    return number, file, number, ",".join(fields)


FIRST = [
    line(1, "a.csv", "2020-01-31T23:59:59Z"),
    line(2, "a.csv", "2020-02-01T00:00:00Z"),
    line(3, "b.csv", "2020-03-05T00:00:00Z", ""),
    line(4, "b.csv", "not a time"),
]
SECOND = [line(5, "c.csv", "2020-02-10T00:00:00Z"), line(6, "c.csv", "2021-02-10T00:00:00Z"), line(7, "d.csv", "no time", "x")]


def ids(df):
    return sorted(r["line_id"] for r in df.collect())


def test_only_touched_months_are_rewritten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalog")
    lines = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert ids(staging.read_staged(spark, path)) == []
    assert staging.load_new_files(lines(FIRST), path) == ["year=2020/month=1", "year=2020/month=2", "year=2020/month=3"]
    before = current_parts(spark, path)
    assert staging.load_new_files(lines(FIRST + SECOND), path) == ["year=2020/month=2", "year=2021/month=2"]
    after = current_parts(spark, path)
    assert {name for name in before if after[name] != before[name]} == {"year=2020/month=2"}
    staged = staging.read_staged(spark, path)
    assert ids(staged) == [1, 2, 3, 5, 6]
    assert ids(staged.where("year = 2020 and month = 2")) == [2, 5]
    assert [(r["line_id"], r["reject_reason"]) for r in staging.staged_rejects(spark, path).orderBy("line_id").collect()] == [
        (4, "bad_time"), (7, "bad_time")
    ]
    # Also a file without any valid line is not read again.
    assert staging.load_new_files(lines(FIRST + SECOND), path) == []
    assert current_parts(spark, path) == after
    assert sorted(r["file_name"] for r in staging.loaded_files(spark, path).collect()) == ["a.csv", "b.csv", "c.csv", "d.csv"]


def test_a_failed_load_changes_nothing_and_can_be_repeated(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "catalog")
    staging.load_new_files(spark.createDataFrame(FIRST, SCHEMA), path)

    def broken(spark, path, write, part):
        write(os.path.join(path, "version=broken"))
        raise OSError("lost before the load was complete")

    with monkeypatch.context() as patch:
        patch.setattr(staging, "publish", broken)
        with pytest.raises(OSError):
            staging.load_new_files(spark.createDataFrame(SECOND, SCHEMA), path)
    assert ids(staging.read_staged(spark, path)) == [1, 2, 3]
    staging.load_new_files(spark.createDataFrame(SECOND, SCHEMA), path)
    assert ids(staging.read_staged(spark, path)) == [1, 2, 3, 5, 6]
