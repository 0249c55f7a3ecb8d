"""Global row numbers, ranks and dense ranks without a single-partition window.

``row_number() OVER (ORDER BY x)`` with no ``PARTITION BY`` makes Spark move every row into one
task. Here the rows are range-partitioned on the full sort key (plus a unique tie-break),
ranked locally inside each range, and shifted by offsets taken from a table with one row per
range. That table's size is the number of ranges, a bound fixed by the caller, so its
broadcast is safe at any data size. Ties that straddle a range boundary are stitched using
each range's first and last key.

Because the tie-break makes the sort key unique, range partitioning balances even a value
held by a third of all rows: that value's run is simply spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.session import ensure_checkpoint_dir

_PID = "__rk_pid"
_LRN = "__rk_lrn"


def _sort_cols(keys: Sequence[tuple[str, bool]], tiebreak: Sequence[str]) -> list[Column]:
    cols = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in keys]
    return cols + [F.col(t).asc() for t in tiebreak]


def _key_struct(keys: Sequence[tuple[str, bool]], k: int) -> Column:
    return F.struct(*[F.col(c) for c, _ in keys[:k]])


def ranked(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    tiebreak: Sequence[str],
    outputs: Mapping[str, tuple[str, int]],
    partitions: int | None = None,
    rank_type: str = "bigint",
) -> DataFrame:
    """Add global ranking columns to ``df``.

    ``keys`` are ``(column, ascending)`` pairs in sort order (ascending puts NULL first,
    descending puts it last, as Spark does); ``tiebreak`` columns make the order total and
    must be unique together with the keys. ``outputs`` maps a new column name to
    ``(kind, k)``: kind ``"row_number"`` (k ignored), ``"rank"`` or ``"dense_rank"`` over the
    first ``k`` keys, or ``"group_rank"``, the rank over the first ``k`` keys within groups of
    equal first ``k - 1`` keys. ``partitions`` is the number of ranges (default: the session's
    shuffle partition count). ``rank_type`` is the type of the new columns: ``bigint`` holds
    any table size; ``int`` (Spark's own window rank type) fails under ANSI arithmetic past
    2^31 - 1 rows instead of wrapping.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(keys, tiebreak)
    prefixes = sorted(
        {k for kind, k in outputs.values() if kind in ("rank", "dense_rank")}
        | {j for kind, k in outputs.values() if kind == "group_rank" for j in (k - 1, k)}
    )
    prefixes = [k for k in prefixes if k > 0]

    # The range of every row is written down once. Planned twice, each use of the range shuffle
    # would sample bounds of its own, and the offsets would belong to other ranges.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *sort_cols).withColumn(_PID, F.spark_partition_id())
    rp = ranged.checkpoint().repartitionById(n, F.col(_PID))
    local = rp.withColumn(_LRN, F.row_number().over(Window.partitionBy(_PID).orderBy(*sort_cols)))
    for k in prefixes:
        wk = Window.partitionBy(_PID).orderBy(*sort_cols[:k])
        local = local.withColumn(f"__rk_r{k}", F.rank().over(wk)).withColumn(
            f"__rk_d{k}", F.dense_rank().over(wk)
        )

    # One row per range: size, and per prefix its first key, last key, where its last run
    # starts and how many distinct keys it holds.
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in prefixes:
        aggs += [
            F.min_by(_key_struct(keys, k), F.col(_LRN)).alias(f"first{k}"),
            F.max_by(_key_struct(keys, k), F.col(_LRN)).alias(f"last{k}"),
            F.max(f"__rk_r{k}").alias(f"laststart{k}"),
            F.max(f"__rk_d{k}").alias(f"d{k}"),
        ]
    stats = local.groupBy(_PID).agg(*aggs)
    order = Window.orderBy(_PID)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("off", F.coalesce(F.sum("n").over(before), F.lit(0)))
    for k in prefixes:
        shared = F.coalesce(F.col(f"first{k}").eqNullSafe(F.lag(f"last{k}").over(order)), F.lit(False))
        offsets = offsets.withColumn(f"shared{k}", shared)
        distinct_before = F.sum(F.col(f"d{k}") - F.col(f"shared{k}").cast("long")).over(before)
        offsets = offsets.withColumn(f"g{k}", F.coalesce(distinct_before, F.lit(0)))
        run_start = (
            offsets.groupBy(F.col(f"last{k}").alias(f"runkey{k}"))
            .agg(F.min(F.col("off") + F.col(f"laststart{k}")).alias(f"runstart{k}"))
        )
        offsets = offsets.join(
            run_start, offsets[f"first{k}"].eqNullSafe(run_start[f"runkey{k}"]), "left"
        ).drop(f"runkey{k}")
    keep = [_PID, "off"] + [c for k in prefixes for c in (f"shared{k}", f"g{k}", f"runstart{k}")]
    offsets = offsets.select(*keep)

    out = local.join(F.broadcast(offsets), _PID)
    rank_col = {}
    for k in prefixes:
        shared, lr = F.col(f"shared{k}"), F.col(f"__rk_r{k}")
        rank_col[k] = F.when(shared & (lr == 1), F.col(f"runstart{k}")).otherwise(F.col("off") + lr)
    for name, (kind, k) in outputs.items():
        if kind == "row_number":
            expr = F.col("off") + F.col(_LRN)
        elif kind == "rank":
            expr = rank_col[k]
        elif kind == "dense_rank":
            expr = F.col(f"g{k}") + F.col(f"__rk_d{k}") - F.col(f"shared{k}").cast("long")
        elif kind == "group_rank":
            expr = rank_col[k] - rank_col[k - 1] + 1 if k > 1 else rank_col[k]
        else:
            raise ValueError(f"unknown ranking kind {kind!r}")
        out = out.withColumn(name, expr.cast(rank_type))
    return out.select(*df.columns, *outputs.keys())
