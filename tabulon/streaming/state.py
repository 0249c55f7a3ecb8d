"""Where streams with very many keys keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside hold their state on disk, so that it may outgrow the executors' memory.

    A stream notes its kind of state in its checkpoint and keeps it when it is started again.
    """
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)
