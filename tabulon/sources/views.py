"""Reporting views that later sessions can read without a database.

A view's definition is a row in a folder that the cluster shares. Publishing adds a row, and the latest
row of a name counts, so nothing is overwritten and a reader never meets a half-written definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import checkpoint_root

_DEFINITION = "name string, published_at timestamp, query string"


def views_folder(spark: SparkSession) -> str:
    """Where views are kept unless the caller names a folder."""
    return f"{checkpoint_root(spark)}/tabulon-views"


def publish_view(spark: SparkSession, name: str, query: str, folder: str | None = None) -> DataFrame:
    """Keep ``query`` as view ``name``, replacing an earlier one, and return the view as later sessions read it.

    The query must name its tables by path (``parquet.`...```), which holds in every session.
    """
    folder = folder or views_folder(spark)
    spark.sql(query).schema  # a query that does not resolve is not published
    row = [(name, dt.datetime.now(dt.timezone.utc), query)]
    spark.createDataFrame(row, _DEFINITION).coalesce(1).write.mode("append").parquet(folder)
    return open_view(spark, name, folder)


def open_view(spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """Make a published view available to this session's SQL under its name, and return it."""
    known = spark.read.schema(_DEFINITION).parquet(folder or views_folder(spark)).where(F.col("name") == name)
    latest = known.agg(F.max_by("query", "published_at")).first()[0]
    if latest is None:
        raise LookupError(f"no view {name} has been published")
    view = spark.sql(latest)
    view.createOrReplaceTempView(name)
    return view
