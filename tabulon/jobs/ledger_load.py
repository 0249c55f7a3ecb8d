"""Incremental ledger load: append arriving postings to a target table, restartable.

Postings arrive in ``loaded_at`` order and are taken in batches of whole ``loaded_at`` days.
A batch is merged into the target ledger: a row is inserted only if no equal row (all seven
columns equal, NULLs equal) is already there. After its rows are written the batch is recorded
in the target's progress table; a restart reads the progress and resumes after the last
committed batch.

Equal rows always share ``loaded_at`` and therefore a load day, so a batch only ever needs to
be compared with the target rows of its own days: the target is partitioned by load month and
the comparison reads just those partitions. New rows are de-duplicated and checked against the
target with one shuffle: batch rows (tag 0) and target rows (tag 1) are grouped on all columns
and a group is inserted only when no target row is in it. If the job stops after writing rows
but before recording the batch, the replayed batch finds its rows present and inserts nothing.

Several consecutive batches are merged by one Spark job (``batches_per_job``) and recorded
together; this is the same result as merging them one by one, because no two batches can hold
equal rows, and it keeps the job count low when many days are pending.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabulon.functions.columns import year_month
from tabulon.session import new_run_dir
from tabulon.sources.tables import GL_POSTINGS, read_table

LEDGER_COLUMNS = (
    "posting_date", "account_id", "cost_center_id", "entity_id", "scenario", "amount",
    "loaded_at",
)
PART = "load_month"
PROGRESS = "_progress"


_PROGRESS_SCHEMA = "batch_start date, batch_end date, committed_at timestamp_ntz"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """``path`` read with ``schema``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_through(spark: SparkSession, target_dir: str) -> _dt.date | None:
    """The last load day recorded in the target's progress table, or None for a new target."""
    progress = _read(spark, f"{target_dir}/{PROGRESS}", _PROGRESS_SCHEMA)
    return None if progress is None else progress.agg(F.max("batch_end")).first()[0]


def pending_days(source: DataFrame, after: _dt.date | None) -> list[_dt.date]:
    """Distinct load days of ``source`` from ``after`` on, in order.

    The last committed day comes again, because rows may have arrived later that day; merging it
    anew adds only those. One value per calendar day, so the list is bounded by the span of dates, not by rows.
    """
    if after is not None:
        start = F.lit(_dt.datetime.combine(after, _dt.time())).cast("timestamp_ntz")
        source = source.where(F.col("loaded_at") >= start)  # reaches the Parquet scan
    days = source.select(F.to_date("loaded_at").alias("d")).distinct()
    return [r.d for r in days.orderBy("d").collect()]


def _day_range(lo: _dt.date, hi: _dt.date):
    start = _dt.datetime.combine(lo, _dt.time())
    end = _dt.datetime.combine(hi + _dt.timedelta(days=1), _dt.time())
    return (F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")
    )


def merge_days(
    spark: SparkSession, source: DataFrame, target_dir: str, lo: _dt.date, hi: _dt.date
) -> None:
    """Insert the rows of load days ``lo``..``hi`` that the target does not hold yet."""
    cols = list(LEDGER_COLUMNS)
    in_range = _day_range(lo, hi)
    arriving = source.where(in_range).select(*cols).withColumn("__held", F.lit(0))
    target = _read(spark, target_dir, f"{GL_POSTINGS}, {PART} string")
    if target is not None:
        held = (
            target.where(F.col(PART).between(year_month_of(lo), year_month_of(hi)) & in_range)
            .select(*cols)
            .withColumn("__held", F.lit(1))
        )
        arriving = arriving.unionByName(held)
    new = (
        arriving.groupBy(*cols)
        .agg(F.max("__held").alias("__held"))
        .where(F.col("__held") == 0)
        .select(*cols)
    )
    (
        new.withColumn(PART, year_month("loaded_at"))
        .hint("rebalance", PART)
        .write.mode("append")
        .partitionBy(PART)
        .parquet(target_dir)
    )


def year_month_of(d: _dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def _record(spark: SparkSession, target_dir: str, batches: list[tuple[_dt.date, _dt.date]]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(lo, hi, now) for lo, hi in batches]
    spark.createDataFrame(rows, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target_dir}/{PROGRESS}")


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target ledger table with its seven declared columns."""
    return spark.read.schema(f"{GL_POSTINGS}, {PART} string").parquet(target_dir).select(
        *LEDGER_COLUMNS
    )


def incremental_load(
    spark: SparkSession,
    source: DataFrame,
    target_dir: str,
    days_per_batch: int = 1,
    batches_per_job: int = 366,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge every pending batch of ``source`` into ``target_dir`` and return the target.

    ``max_batches`` stops after that many batches (a scheduled window); the next call resumes
    after the last committed batch.
    """
    days = pending_days(source, committed_through(spark, target_dir))
    batches = [
        (days[i], days[min(i + days_per_batch, len(days)) - 1])
        for i in range(0, len(days), days_per_batch)
    ]
    if max_batches is not None:
        batches = batches[:max_batches]
    for j in range(0, len(batches), batches_per_job):
        group = batches[j:j + batches_per_job]
        merge_days(spark, source, target_dir, group[0][0], group[-1][1])
        _record(spark, target_dir, group)
    if _read(spark, target_dir, GL_POSTINGS) is None:
        return spark.createDataFrame([], source.select(*LEDGER_COLUMNS).schema)
    return read_target(spark, target_dir)


def ledger_incremental_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load ``gl_postings`` from ``data_dir`` incrementally into ``target_dir``.

    Without ``target_dir`` a fresh target is created under the shared checkpoint folder;
    scheduled runs pass the same target every time so that each run resumes.
    """
    target = target_dir or f"{new_run_dir(spark, 'ledger_incremental_load')}/ledger"
    return incremental_load(spark, read_table(spark, data_dir, "gl_postings"), target)
