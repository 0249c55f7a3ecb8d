"""How many earlier values of the same group are larger, for every value and without comparing pairs.

The input is a table of counts, one row per group, value and period, so repeated values weigh no more than
single ones. It is cut into ranges by group and falling value: a busy group spreads over many ranges, and what
lies in the ranges before is carried into each of them as one count per period. A range then needs one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.session import ensure_checkpoint_dir

LARGEST = 2**63 - 1
ROWS_AT_ONCE = 4000


def _count_larger(rows: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """The counts of sorted ``rows``, and the rows that stand for the last, still open group."""
    peers, size, at = rows["peers"].to_numpy(), rows["size"].to_numpy(), np.arange(len(rows))
    new_group = np.r_[True, peers[1:] != peers[:-1]]
    new_size = new_group | np.r_[True, size[1:] != size[:-1]]
    group_start = np.maximum.accumulate(np.where(new_group, at, 0))
    size_start = np.maximum.accumulate(np.where(new_size, at, 0))
    periods, period = np.unique(rows["period"].to_numpy(), return_inverse=True)
    # before[i, j]: everything in the first i rows that lies before period j.
    before = np.zeros((len(rows) + 1, len(periods) + 1), np.int64)
    before[at + 1, period + 1] = rows["n"].to_numpy()
    before = before.cumsum(axis=0).cumsum(axis=1)
    larger = before[size_start, period] - before[group_start, period]
    passed = rows.iloc[group_start[-1] : size_start[-1]].groupby(["peers", "period"], as_index=False)["n"].sum()
    return larger, pd.concat([passed.assign(size=LARGEST), rows.iloc[size_start[-1] :]])[list(rows.columns)]


def _sweep(pieces: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for piece in pieces:
        for start in range(0, len(piece), ROWS_AT_ONCE):
            rows = pd.concat([held, piece.iloc[start : start + ROWS_AT_ONCE]])
            known = 0 if held is None else len(held)
            larger, held = _count_larger(rows)
            found = rows.assign(larger_earlier=larger).iloc[known:]
            yield found.loc[found["size"] < LARGEST, ["peers", "size", "period", "larger_earlier"]]


def larger_earlier(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """``larger_earlier`` for every row of ``counts``: the peers of an earlier period with a larger size.

    ``counts`` holds ``peers`` (string), ``size`` (bigint, below 2^63 - 1), ``period`` (int) and ``n`` (bigint), none
    null and one row per group, size and period. ``partitions`` is the number of ranges (default: the session's
    shuffle partitions).
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Written down once: planned again, the ranges would be cut at other rows.
    ranged = (
        counts.select("peers", "size", "period", "n")
        .repartitionByRange(parts, F.col("peers"), F.col("size").desc())
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    # Only the first group of a range can have begun in an earlier one, so this has a row per range at most.
    last = ranged.groupBy("part").agg(F.min("peers").alias("peers")).groupBy("peers").agg(F.max("part").alias("last"))
    by_range = (
        ranged.join(F.broadcast(last), "peers").where("part < last")
        .groupBy("peers", "period", "last", "part").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("peers", "period").orderBy("part")
    carried = (
        by_range.withColumn("until", F.coalesce(F.lead("part").over(order), "last"))
        .withColumn("n", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .select("peers", F.lit(LARGEST).alias("size"), "period", "n", F.explode(F.sequence(F.col("part") + 1, "until")).alias("part"))
    )
    return (
        ranged.unionByName(carried).repartitionById(parts, F.col("part"))
        .sortWithinPartitions("peers", F.col("size").desc()).drop("part")
        .mapInPandas(_sweep, "peers string, size bigint, period int, larger_earlier bigint")
    )
