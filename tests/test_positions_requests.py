"""Skew-safe positions against row_number, and request parsing cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seismark.operators.joins import join_bounded
from seismark.operators.positions import with_positions


def test_positions_match_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 == 0 else f"g{rng.randrange(40)}", rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, key int, id int")
    mine = with_positions(df, ["grp"], ["key", "id"], partitions=6).select("id", "position")
    window = Window.partitionBy("grp").orderBy("key", "id")
    want = df.select("id", F.row_number().over(window).alias("position"))
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, want.collect()))


def test_positions_without_group(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"))
    got = with_positions(df, [], ["k"], partitions=5).orderBy("k").collect()
    assert [r.position for r in got] == list(range(1, 501))


@pytest.mark.parametrize(("max_rows", "salt_by"), [(10, None), (0, None), (0, ["id"])])
def test_every_branch_of_the_size_checked_join(spark, max_rows, salt_by):
    big = spark.range(200).withColumn("k", F.col("id") % 3)
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k long, v string")
    joined = join_bounded(big, small, ["k"], max_rows=max_rows, salt_by=salt_by)
    found = sorted((r["id"], r["v"]) for r in joined.collect())
    assert found == sorted((i, v) for i in range(200) for k, v in ((0, "a"), (1, "b"), (1, "c")) if i % 3 == k)
