"""Running ledger control totals over postings read as a stream.

The stream reads Parquet files as they land in a folder (one file or more per load). The
running totals are a stateful aggregate keyed by scenario, kept in the checkpoint's state
store: a restart from the checkpoint resumes after the last committed batch, so no row is
counted twice or lost. There is no watermark, because late postings must still count; the
state stays small as it holds one row per scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import as_date, money
from tabulon.session import new_run_dir
from tabulon.sources.tables import GL_POSTINGS
from tabulon.streaming.snapshots import FILES_PER_BATCH, latest_snapshot, snapshot_writer


def running_control_totals(postings: DataFrame, since: str = "2025-01-01") -> DataFrame:
    """Row count and unsigned amount total per scenario since ``since`` (batch or stream)."""
    return (
        postings.where(F.col("posting_date") >= F.lit(as_date(since)))
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("rows_cnt"), money(F.sum("amount")).alias("total_amount"))
    )


def ledger_stream_control_totals(
    spark: SparkSession,
    landing_dir: str,
    since: str = "2025-01-01",
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process every posting file in ``landing_dir`` and return the running totals.

    Runs with an ``availableNow`` trigger: it reads what has landed, in micro-batches of
    ``files_per_batch`` files, commits each batch to ``sink_dir`` and stops. Calling it again
    with the same ``checkpoint_dir`` and ``sink_dir`` continues with files landed since.
    """
    run = new_run_dir(spark, "ledger_stream_control_totals")
    sink = sink_dir or f"{run}/totals"
    stream = (
        spark.readStream.schema(GL_POSTINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        running_control_totals(stream, since)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir or f"{run}/checkpoint")
        .foreachBatch(snapshot_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, sink).select("scenario", "rows_cnt", "total_amount")
