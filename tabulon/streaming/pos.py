"""Till lines read as a stream: running units per item and remaining stock kept current.

The stateful part is only units sold per item id (one state row per item id seen), updated by
each micro-batch. Each batch's complete totals are then joined to the static menu, recipes,
ingredients and stock inside ``foreachBatch``, so the bill-of-materials fan-out runs over one
row per item, never over till lines. Late lines count in full: there is no watermark, since
the state is bounded by the number of item ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans import restaurant as rs
from tabulon.session import new_run_dir
from tabulon.sources.tables import POS_ORDER_LINES
from tabulon.streaming.snapshots import FILES_PER_BATCH, latest_snapshot, snapshot_writer


def running_units(lines: DataFrame) -> DataFrame:
    """Units per item id (NULL quantities ignored, repeated lines counted), batch or stream."""
    return lines.groupBy("item_id").agg(F.sum("quantity").alias("units"))


def _run(spark: SparkSession, landing_dir: str, job: str, finish, sink_dir, checkpoint_dir,
         files_per_batch: int) -> DataFrame:
    run = new_run_dir(spark, job)
    sink = sink_dir or f"{run}/current"
    stream = (
        spark.readStream.schema(POS_ORDER_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        running_units(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir or f"{run}/checkpoint")
        .foreachBatch(snapshot_writer(sink, finish))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, sink)


def pos_stream_item_quantity(
    spark: SparkSession,
    landing_dir: str,
    items: DataFrame,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Running units sold per item as till-line files land; returns the current totals."""
    return _run(
        spark, landing_dir, "pos_stream_item_quantity",
        lambda units: rs.name_units(units, items), sink_dir, checkpoint_dir, files_per_batch,
    ).select("item_id", "item_name", "order_quantity")


def pos_stream_stock_remaining(
    spark: SparkSession,
    landing_dir: str,
    items: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
    stock: DataFrame,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Remaining stock per ingredient and stock row, kept current as till-line files land."""

    def finish(units: DataFrame) -> DataFrame:
        used = rs.usage_from_units(units, items, recipes)
        return rs.usage_against_stock(used, ingredients, stock)

    return _run(
        spark, landing_dir, "pos_stream_stock_remaining", finish, sink_dir, checkpoint_dir,
        files_per_batch,
    ).select("ing_name", "ordered_weight", "total_inv_weight", "remaining_weight")
