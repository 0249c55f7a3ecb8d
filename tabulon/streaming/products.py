"""The most ordered products, kept current while order lines arrive.

The state holds one count per product. A batch hands on only the products it touched: counts never fall, so a
product of the new list was either touched or on the list before. The work of a batch therefore grows with the
batch and not with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.session import new_run_dir
from tabulon.sources.tables import LINEITEM
from tabulon.streaming.snapshots import FILES_PER_BATCH, latest_snapshot, snapshot_writer
from tabulon.streaming.state import state_on_disk


def top_products_stream(
    spark: SparkSession,
    landing_dir: str,
    k: int = 100,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the order lines that have landed and return the ``k`` products on most of them, ties by product id.

    Lines without a product are left out, repeated lines count again. Called again with the same ``sink_dir`` and
    ``checkpoint_dir`` it goes on with the files landed since; ``k`` may then be smaller than before, not larger.
    """
    run = new_run_dir(spark, "top_products_stream")
    sink = sink_dir or f"{run}/top"
    write = snapshot_writer(sink)

    def update(touched: DataFrame, batch_id: int) -> None:
        if batch_id:
            held = latest_snapshot(touched.sparkSession, sink, before=batch_id)
            listed_for = held.select("k").first()
            if listed_for and listed_for.k < k:
                raise ValueError(f"this list was begun with k={listed_for.k}; start anew for k={k}")
            touched = touched.unionByName(held.select("product_id", "order_count"))
        current = touched.groupBy("product_id").agg(F.max("order_count").alias("order_count"))
        write(current.orderBy(F.desc("order_count"), "product_id").limit(k).withColumn("k", F.lit(k)), batch_id)

    lines = spark.readStream.schema(LINEITEM).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    counts = (
        lines.where(F.col("l_partkey").isNotNull())
        .groupBy(F.col("l_partkey").cast("bigint").alias("product_id")).agg(F.count(F.lit(1)).alias("order_count"))
    )
    with state_on_disk(spark):
        query = (
            counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir or f"{run}/checkpoint")
            .foreachBatch(update).trigger(availableNow=True).start()
        )
    query.awaitTermination()
    position = F.row_number().over(Window.orderBy(F.desc("order_count"), "product_id"))  # at most k rows
    return latest_snapshot(spark, sink).select(position.alias("position"), "product_id", "order_count").where(F.col("position") <= k)
