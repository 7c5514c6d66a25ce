"""Readers find a complete report at any time, whatever happens to the next one."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from seismark.sources import publishing
from seismark.sources.reports import read_report, write_report


def report(spark, run: int, keys: int = 60):
    return spark.range(keys).select(F.format_string("k%03d", "id").alias("k"), F.lit(float(run)).alias("v"))


def test_reader_finds_a_full_report_during_rewrites(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_report(report(spark, 0), path, "k", "v", partitions=3)
    seen, failures, done = [], [], threading.Event()

    def poll():
        while not done.is_set():
            try:
                seen.append([r["value"] for r in read_report(spark, path).collect()])
            except Exception as error:
                failures.append(error)

    reader = threading.Thread(target=poll)
    reader.start()
    for run in range(1, 6):
        write_report(report(spark, run), path, "k", "v", partitions=3)
    done.set()
    reader.join()
    assert not failures and len(seen) > 3
    assert all(len(values) == 60 and len(set(values)) == 1 for values in seen)
    runs = [values[0] for values in seen]
    assert runs == sorted(runs)
    assert {r["value"] for r in read_report(spark, path).collect()} == {5.0}


def test_failed_write_leaves_the_old_report(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_report(report(spark, 1), path, "k", "v")
    broken = report(spark, 2).withColumn("v", F.when(F.col("k") == "k059", F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        write_report(broken, path, "k", "v")
    assert {r["value"] for r in read_report(spark, path).collect()} == {1.0}


def test_parts_are_replaced_one_by_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    assert publishing.current_parts(spark, path) == {} and publishing.superseded(spark, path) == []
    write = lambda run: lambda folder: report(spark, run, 2).write.parquet(folder)
    first = [publishing.publish(spark, path, write(i), part=name) for i, name in enumerate("aba")]
    assert publishing.current_parts(spark, path) == {"a": first[2], "b": first[1]}
    assert publishing.superseded(spark, path) == [first[0]]
    assert spark.read.parquet(*publishing.current_parts(spark, path).values()).count() == 4


def test_few_bytes_are_dealt_out_to_many_tasks(spark):
    rows = publishing.dealt_out(spark.range(400).select((F.col("id") % 100).alias("report")), "report")
    placed = rows.select("report", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(placed) == 100 and len({r["task"] for r in placed}) > 4
