"""Clustered catalogs and indexed reports let readers pass over most files."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seismark.operators.clustering import curve_position, share_position
from seismark.plans.catalog_jobs import stage_clustered_catalog
from seismark.sources.publishing import current
from seismark.sources.reports import index_report, look_up, write_report


def test_curve_takes_bits_in_turn(spark):
    rows = spark.createDataFrame([(0b101, 0b011), (0, 0), (7, 7), (0b100, 0)], "a int, b int")
    found = [r[0] for r in rows.select(curve_position(F.col("a"), F.col("b"), bits=3)).collect()]
    assert found == [0b100111, 0, 63, 0b100000]
    with pytest.raises(ValueError):
        curve_position(F.col("a"), F.col("b"), bits=32)


def test_positions_outside_and_missing(spark):
    rows = spark.createDataFrame([(-5.0,), (0.0,), (1.0,), (9.0,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in rows.select(share_position(F.col("v"), 0.0, 2.0, bits=4)).collect()] == [0, 0, 7, 15, 15, 15]


def groups(path, column, low, high):
    """How many row groups may hold values between ``low`` and ``high``, and how many there are."""
    hit = total = 0
    for name in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(name).metadata
        at = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            kept = meta.row_group(i).column(at).statistics
            total += 1
            hit += not kept.has_min_max or (kept.min <= high and kept.max >= low)
    return hit, total


def test_filters_on_either_column_skip_row_groups(spark, scratch_dir):
    """Made-up events of ten years, with magnitudes that do not depend on the time."""
    draw = F.pmod(F.xxhash64("id"), F.lit(600)) / 100
    time = F.timestamp_seconds(1_420_070_400 + F.col("id") * 7800).cast("timestamp_ntz")
    magnitude = F.when(F.col("id") % 50 > 0, draw)
    events = spark.range(40_000).select(time.alias("event_time"), magnitude.alias("magnitude"), F.lit("ak").alias("location"))
    path = os.path.join(scratch_dir, "catalog")
    stage_clustered_catalog(events, path, files=64)
    folder = current(spark, path)
    strong, total = groups(folder, "magnitude", 5.0, 6.0)
    assert total >= 60 and strong < total / 2
    whole = spark.read.parquet(folder)
    assert whole.exceptAll(events).isEmpty() and whole.count() == 40_000
    # Times are kept apart as well: each file holds a part of the ten years.
    spans = whole.groupBy(F.input_file_name()).agg((F.max(F.unix_date(F.to_date("event_time"))) - F.min(F.unix_date(F.to_date("event_time")))).alias("days"))
    assert spans.agg(F.median("days")).first()[0] < 3650 / 3
    stage_clustered_catalog(events.limit(0), path)
    assert spark.read.parquet(current(spark, path)).count() == 0


def test_look_up_opens_one_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    report = spark.range(500).select(F.format_string("k%03d", "id").alias("k"), F.col("id").cast("double").alias("v"))
    write_report(report, path, "k", "v", partitions=8)
    index_report(spark, path)
    found = look_up(spark, path, "k123")
    assert [tuple(r) for r in found.collect()] == [("k123", 123.0)]
    assert len(found.inputFiles()) == 1
    assert look_up(spark, path, "zzz").count() == 0
