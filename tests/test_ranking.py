"""Distributed global ranks equal Spark's single-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.operators.ranking import ranked


def _frame(spark, n, distinct, seed, with_nulls=False):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = rnd.randrange(distinct)
        # A third of the rows share one value, to spread one tie over several ranges.
        if rnd.random() < 0.34:
            v = 7
        g = rnd.randrange(3)
        if with_nulls and rnd.random() < 0.05:
            v = None
        rows.append((i, v, g))
    return spark.createDataFrame(rows, "id long, v long, g int")


def _expected(df):
    w = Window.orderBy(F.col("v").desc(), "id")
    wr = Window.orderBy(F.col("v").desc())
    wg = Window.partitionBy("g").orderBy(F.col("v").desc())
    return df.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.rank().over(wr).alias("rk"),
        F.dense_rank().over(wr).alias("dr"),
        F.rank().over(wg).alias("grk"),
    )


@pytest.mark.parametrize("n,distinct,parts,nulls", [
    (500, 20, 7, False), (300, 3, 16, False), (400, 50, 5, True), (1, 1, 4, False),
])
def test_matches_window_functions(spark, n, distinct, parts, nulls):
    df = _frame(spark, n, distinct, seed=n + parts, with_nulls=nulls)
    got = ranked(
        df, [("v", False)], ["id"],
        {"rn": ("row_number", 0), "rk": ("rank", 1), "dr": ("dense_rank", 1)},
        partitions=parts,
    )
    grouped = ranked(df, [("g", True), ("v", False)], ["id"], {"grk": ("group_rank", 2)},
                     partitions=parts)
    exp = {r.id: r for r in _expected(df).collect()}
    for r in got.collect():
        e = exp[r.id]
        assert (r.rn, r.rk, r.dr) == (e.rn, e.rk, e.dr), (r, e)
    for r in grouped.collect():
        assert r.grk == exp[r.id].grk, (r, exp[r.id])


def test_plan_has_no_single_partition_window(spark):
    df = _frame(spark, 100, 10, seed=1)
    out = ranked(df, [("v", False)], ["id"], {"rn": ("row_number", 0)}, partitions=4)
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-range statistics (one row per range) may meet in one partition.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__rk_pid" in lines[i + 1], lines[i + 1]


def test_ranks_hold_when_range_bounds_are_sampled_coarsely(spark):
    """A carried column and a sparse sample must not shift the offsets between ranges."""
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    df = _frame(spark, 500, 60, seed=11).withColumn("carried", F.col("id") * 2)
    spark.conf.set(setting, "1")
    try:
        got = ranked(df, [("v", False)], ["id"], {"rn": ("row_number", 0), "rk": ("rank", 1), "dr": ("dense_rank", 1)}, partitions=8)
        rows = {(r.id, r.rn, r.rk, r.dr) for r in got.collect()}
    finally:
        spark.conf.unset(setting)
    assert rows == {(r.id, r.rn, r.rk, r.dr) for r in _expected(df).collect()}
