"""Whole jobs on small tables made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import os

from seismark.plans import feed_jobs
from tests.golden import EXPECTED, LINES, ROWS, line

FEED = "line_id long, file_name string, line_no int, arrived_at timestamp, line string"
PARTS = "line_id long, report_name string, file_name string, line_no int, line string"


def save_lines(spark, folder, lines):
    rows = [(i, "feed.csv", i, None, text) for i, text in enumerate(lines, 1)]
    spark.createDataFrame(rows, FEED).write.parquet(os.path.join(folder, "feed_lines.parquet"))


def by_key(df):
    return {str(row[0]): row[1] for row in df.collect()}


def test_month_report_from_lines(spark, scratch_dir):
    save_lines(spark, scratch_dir, [*LINES, "", line("yesterday", "9.0", "ak"), line(ROWS[0][0], "strong", "ak")])
    report, quarantine = f"{scratch_dir}/report", f"{scratch_dir}/quarantine"
    got = feed_jobs.feed_month_daily_average_report(spark, scratch_dir, 1, report, quarantine)
    assert by_key(got) == EXPECTED["month_daily_average"]
    reasons = spark.read.parquet(quarantine).orderBy("line_id").select("reject_reason", "line").collect()
    assert [r.reject_reason for r in reasons] == ["short_row", "bad_time", "bad_magnitude"]
    assert reasons[1].line == line("yesterday", "9.0", "ak")


def test_reports_with_paths_of_their_own_do_not_replace_each_other(spark, scratch_dir):
    results = []
    for name, lines in (("one", LINES[:2]), ("two", LINES[2:3])):
        folder = os.path.join(scratch_dir, name)
        save_lines(spark, folder, lines)
        results.append(feed_jobs.feed_daily_average_report(spark, folder, f"{folder}/report", f"{folder}/quarantine"))
    assert [by_key(r) for r in results] == [{"2017-01-01": 1.5}, {"2017-01-07": 0.5}]
