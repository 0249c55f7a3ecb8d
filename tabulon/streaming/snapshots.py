"""A snapshot sink for running aggregates: every micro-batch writes the complete result.

Each batch has a folder of its own, with one sub-folder per attempt: a batch that is replayed
after a restart writes a second, identical attempt instead of overwriting. Readers take one
attempt of the highest batch and open no other folder. While a stream runs, it removes those of
its own snapshots that two later ones have replaced, so the sink grows by two small results per run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, ATTEMPT = "batch_id", "attempt"
# Bounds the memory for file lists, yet lets a backlog use the whole cluster in few batches.
FILES_PER_BATCH = 1000


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def snapshot_writer(
    path: str, finish: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``finish(batch)`` as the snapshot of each batch.

    ``finish`` turns the running aggregate into the published result (for example by joining
    static tables); the batch frame is the complete aggregate in ``complete`` output mode.
    Its partitions are finished by tasks of their own, then gathered into a file per core.
    """
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        folder = f"{path}/{BATCH}={batch_id}/{ATTEMPT}=a{uuid.uuid4().hex}"
        result.repartition(result.sparkSession.sparkContext.defaultParallelism).write.parquet(folder)
        own.append(folder)
        if len(own) > 2:
            _remove(batch.sparkSession, own.pop(0))

    return write


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The current result held by a snapshot sink, or the one that batch ``before`` found."""
    snaps = spark.read.parquet(path)
    if before is not None:
        snaps = snaps.where(F.col(BATCH) < before)
    last = snaps.agg(F.max(F.struct(BATCH, ATTEMPT)).alias("last")).first().last
    current = (F.col(BATCH) == last[BATCH]) & (F.col(ATTEMPT) == last[ATTEMPT]) if last else F.lit(False)
    return snaps.where(current).drop(BATCH, ATTEMPT)
