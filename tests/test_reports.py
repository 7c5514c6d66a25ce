"""Report files: layout, headers, ordering and reading back."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import SparkSession

from seismark.plans import feed_jobs
from seismark.sources.publishing import current
from seismark.sources.reports import DATE_HEADER, RANGE_HEADER, parse_report_lines, read_report, write_report


def part_files(path: str) -> list[str]:
    """Files with lines in the current version of a report, or in a plain folder."""
    path = current(SparkSession.getActiveSession(), path)
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0)


def lines_of(path: str) -> list[str]:
    with open(path, newline="") as handle:
        return handle.read().split("\n")[:-1]


def test_single_file_report_has_one_header_and_sorted_keys(spark, scratch_dir):
    df = spark.createDataFrame([("2017-01-02", 0.5), ("2017-01-01", 2.5e-4), ("2017-01-03", float("nan"))], "k string, v double")
    path = os.path.join(scratch_dir, "daily")
    write_report(df, path, "k", "v", header=DATE_HEADER)
    (only,) = part_files(path)
    assert lines_of(only) == ["Date\tAverage", "2017-01-01\t2.5E-4", "2017-01-02\t0.5", "2017-01-03\tNaN"]


def test_partitioned_report_puts_each_key_in_one_file_with_a_header(spark, scratch_dir):
    rows = [(f"k{i % 7}", i) for i in range(200)]
    path = os.path.join(scratch_dir, "parts")
    write_report(spark.createDataFrame(rows, "k string, v long"), path, "k", "v", header=RANGE_HEADER, partitions=3)
    files = part_files(path)
    assert 1 <= len(files) <= 3
    seen = {}
    for f in files:
        content = lines_of(f)
        assert content[0] == "Range\tTotal" and content.count("Range\tTotal") == 1
        keys = [line.split("\t")[0] for line in content[1:]]
        assert keys == sorted(keys)
        for k in set(keys):
            assert k not in seen
            seen[k] = f
    assert len(seen) == 7


def test_headerless_report_keeps_keys_byte_for_byte(spark, scratch_dir):
    df = spark.createDataFrame([(" qk", 1.0), ("qk\r", 2.0), ("QK", 3.0)], "k string, v double")
    path = os.path.join(scratch_dir, "loc")
    write_report(df, path, "k", "v")
    back = sorted(tuple(r) for r in read_report(spark, path).collect())
    assert back == [(" qk", 1.0), ("QK", 3.0), ("qk\r", 2.0)]


def test_merged_report_lines_drop_repeated_headers(spark):
    # Made-up merged report: two parts each with a header, CRLF ends and a blank line.
    lines = ["Range\tTotal\r", "0-0\t5\r", "1-2\t4\r", "Range\tTotal\r", "2-3\t3\r", "", "junk"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n int, line string")
    got = [(r.key, r.value_text) for r in parse_report_lines(df).orderBy("n").collect()]
    assert got == [("0-0", "5"), ("1-2", "4"), ("2-3", "3")]


def test_fail_fast_keeps_previous_report(spark, scratch_dir, sf0001):
    path = os.path.join(scratch_dir, "histogram")
    # A made-up clean feed publishes first, then the sample feed (with blank lines) must fail.
    good = os.path.join(scratch_dir, "good")
    os.makedirs(good)
    from tests.golden import ROWS, line

    clean = [line(*row) for row in ROWS if row[1] != ""]
    spark.createDataFrame([(i, l) for i, l in enumerate(clean)], "line_id long, line string").write.parquet(
        os.path.join(good, "feed_lines.parquet")
    )
    first = feed_jobs.feed_histogram_fail_fast(spark, good, path=path).collect()
    assert sum(r.total for r in first) == len(clean)
    with pytest.raises(Exception, match="unreadable catalog line"):
        feed_jobs.feed_histogram_fail_fast(spark, sf0001, path=path)
    assert sorted(tuple(r) for r in read_report(spark, path, "string", "bigint").collect()) == sorted(
        tuple(r) for r in first
    )


def test_staging_twice_gives_the_same_rows(spark, sf0001, scratch_dir):
    from seismark.plans import catalog_jobs

    path = os.path.join(scratch_dir, "staged")
    first = catalog_jobs.stage_quake_events(spark, sf0001, path=path).count()
    second = catalog_jobs.stage_quake_events(spark, sf0001, path=path).count()
    assert first == second == catalog_jobs.catalog(spark, sf0001).count()
    assert glob.glob(os.path.join(path, "year=*", "month=*"))


def test_raw_text_files_decode_like_the_line_table(spark, scratch_dir):
    from seismark.sources.feed import decode_lines, read_catalog_text
    from tests.golden import LINES

    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder)
    with open(os.path.join(folder, "feed-1.csv"), "w") as handle:
        handle.write("\n".join(LINES) + "\n")
    decoded = decode_lines(read_catalog_text(spark, folder))
    assert decoded.where("reject_reason IS NULL").count() == len(LINES)
    assert decoded.select("file_name").distinct().count() == 1


def test_keys_with_tabs_and_few_keys_in_many_files(spark, scratch_dir):
    rows = [("a\tk", 1.5), ("week 1", 2.0), ("week 2", 3.0), ("week 3", 4.0)]
    path = os.path.join(scratch_dir, "spread")
    write_report(spark.createDataFrame(rows, "k string, v double"), path, "k", "v", partitions=4)
    assert sorted(map(tuple, read_report(spark, path).collect())) == rows
    assert len(part_files(path)) == 4


def test_staging_without_a_valid_line(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "f", 1, None, "")], "line_id long, file_name string, line_no int, arrived_at timestamp, line string")
    lines.write.parquet(os.path.join(scratch_dir, "feed_lines.parquet"))
    staged = feed_jobs.stage_feed_catalog(spark, scratch_dir, f"{scratch_dir}/staged", f"{scratch_dir}/quarantine")
    assert staged.count() == 0


def test_fail_fast_reads_quoted_magnitudes(spark, scratch_dir):
    schema = "line_id long, file_name string, line_no int, arrived_at timestamp, line string"
    for name, line, fails in (("quoted", 't,1,2,3,"1.5"', False), ("empty", "t,1,2,3,", True), ("blank", "", True)):
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame([(1, "f", 1, None, line)], schema).write.parquet(f"{folder}/feed_lines.parquet")
        if fails:
            with pytest.raises(Exception, match="line_id 1"):
                feed_jobs.feed_histogram_fail_fast(spark, folder, f"{folder}/report")
            assert not os.path.exists(f"{folder}/report")
        else:
            assert [tuple(r) for r in feed_jobs.feed_histogram_fail_fast(spark, folder, f"{folder}/report").collect()] == [("1-2", 1)]
