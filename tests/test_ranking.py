"""Distributed positions, tiles and dense ranks equal Spark's single-task windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import dense_rank_within, global_position, ntile


def _frame(spark, n, seed):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 5), rng.choice([None, 1.5, 2.5, 2.5, 7.0])) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, v int, w double")


@pytest.mark.parametrize("n", [1, 3, 7, 500, 1498])
@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_ntile_matches_native(spark, n, partitions):
    df = _frame(spark, n, n)
    order = [("v", False), ("id", True)]
    ours = ntile(df, order, 5, "tile", partitions=partitions)
    native = df.withColumn("tile", F.ntile(5).over(Window.orderBy(F.desc("v"), "id")))
    assert sorted(ours.select("id", "tile").collect()) == sorted(native.select("id", "tile").collect())


def test_positions_are_a_permutation(spark):
    df = _frame(spark, 777, 3)
    pos, n = global_position(df, [("v", True), ("id", False)], partitions=4)
    got = [r["_pos"] for r in pos.orderBy(F.asc("v"), F.desc("id")).collect()]
    assert n == 777 and got == list(range(777))


def test_seven_equal_rows_and_three_rows(spark):
    seven = spark.createDataFrame([(i, 0) for i in range(1, 8)], "id long, v int")
    tiles = ntile(seven, [("v", True), ("id", True)], 5, "t").orderBy("id").collect()
    assert [r["t"] for r in tiles] == [1, 1, 2, 2, 3, 4, 5]
    three = spark.createDataFrame([(i, 0) for i in range(1, 4)], "id long, v int")
    assert [r["t"] for r in ntile(three, [("id", True)], 5, "t").orderBy("id").collect()] == [1, 2, 3]


@pytest.mark.parametrize("partitions", [None, 5])
def test_dense_rank_matches_native(spark, partitions):
    df = _frame(spark, 300, 9).withColumn("g", (F.col("id") % 3).cast("string"))
    ours = dense_rank_within(df, "g", "w", "r", ascending=False, partitions=partitions)
    native = df.withColumn("r", F.dense_rank().over(
        Window.partitionBy("g").orderBy(F.desc_nulls_last("w"))))
    assert sorted(ours.select("id", "r").collect()) == sorted(native.select("id", "r").collect())
