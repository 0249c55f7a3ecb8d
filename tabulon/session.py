"""Session helpers: a configured session for command-line runs and the shared work folder.

Jobs that write tables, checkpoints or stream state put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless the caller names a location. Every run gets
a fresh sub-folder, so a job never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(app_name: str = "tabulon", master: str | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and exact ANSI arithmetic.

    On a cluster, leave ``master`` unset and let ``spark-submit`` supply it together with the
    shuffle partition count sized to the data (rule of thumb: 128-256 MB per partition).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local temporary folder is not safe on a
    cluster, where executors can be lost and state must survive them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``<base>/<job>/<UTC time>-<random>``.

    ``base`` defaults to ``<spark.checkpoint.dir>/tabulon``. The folder is not created here;
    the first write creates it.
    """
    root = (base or f"{checkpoint_root(spark)}/tabulon").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_concurrently(fn: Callable, items: Iterable, parallel: int = 8) -> list:
    """``fn(item)`` for every item, results in item order, up to ``parallel`` at once.

    For independent outputs of one job (a table per source, a report per file): each call
    runs its own Spark jobs, and submitting them from several driver threads lets small
    outputs share the executors with large ones instead of queueing one job at a time.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        return list(pool.map(fn, items))
