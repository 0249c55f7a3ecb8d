"""Written intermediate tables, and joins that survive hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import new_run_dir

SALTS = 16
BROADCAST_ROWS = 100_000


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor instead of recomputing ``df``.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written down once: all columns as ``doc``, and a unique ``row`` number.

    Numbers given while scanning depend on how files are split, which changes with the cluster's size.
    Here they are stored with the rows, so every later scan sees the same ones.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return written(docs.select(doc, F.monotonically_increasing_id().alias("row")), "numbered-rows", compression="zstd")


def empty_for_null(text: Column) -> Column:
    """A text column as a string, with NULL as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def look_up(rows: DataFrame, table: DataFrame, on: dict[str, str], spread_by: Column, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table`` where each column in ``on`` equals its counterpart, NULLs included.

    ``table`` holds at most one row per key, is cheap to compute (read from files) and is counted
    first: up to ``BROADCAST_ROWS`` rows are broadcast. A larger one is repeated ``SALTS`` times,
    and ``spread_by``, which must differ between the rows of one key, deals the rows of a hot key
    over that many tasks. It is never broadcast: Spark would judge it by the size of its files, which
    leaves the copies out, and fill the driver's memory with them. The key columns of ``table`` are not part of the result.
    """
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        side, same = F.broadcast(table), []
    else:
        rows = rows.withColumn("__salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
        side = table.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
        same = [F.col("__salt") == F.col("__copy")]
    same += [F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`")) for a, b in on.items()]
    return rows.join(side, reduce(lambda x, y: x & y, same), how).drop("__salt", "__copy", *on.values())
