"""Alerts for ledger keys that are posted a second time, raised while postings arrive.

The state holds the two earliest load times of every key, whatever the number of its rows. The keys of a posting day
share a few state entries: an entry for each key would cost a call to Python for each. Every alert is written once. Should an earlier row of the key arrive after its alert, the times are corrected by a further row marked
``corrects``; times only ever move back, so the smallest ones are right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tabulon.plans.finance import KEY_COLUMNS
from tabulon.session import new_run_dir
from tabulon.sources.tables import GL_POSTINGS
from tabulon.streaming.snapshots import FILES_PER_BATCH
from tabulon.streaming.state import state_on_disk

KEY = "posting_date date, account_id bigint, cost_center_id bigint, entity_id bigint, scenario string"
ALERT = f"{KEY}, first_loaded_at timestamp_ntz, repeated_at timestamp_ntz, corrects boolean"
NEVER = "~"  # sorts after every time


def _two_earliest(part: tuple, pieces: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    keys, firsts, seconds = state.get if state.exists else ([], [], [])
    times = dict(zip(keys, zip(firsts, seconds)))
    known: dict[str, str] = {}  # the second time that each changed key had before
    for piece in pieces:
        for key, loaded in zip(piece["key"], piece["loaded"]):
            first, second = times.get(key, (NEVER, NEVER))
            if loaded < second:
                known.setdefault(key, second)
                times[key] = min(first, loaded), max(first, loaded)
    state.update((list(times), [t[0] for t in times.values()], [t[1] for t in times.values()]))
    repeated = [(key, *times[key], before != NEVER) for key, before in known.items() if times[key][1] != NEVER]
    if repeated:
        yield pd.DataFrame(repeated, columns=["key", "first", "second", "corrects"])


def ledger_duplicate_alerts(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    parts_per_day: int = 4,
) -> DataFrame:
    """Read the postings that have landed and return every key posted twice or more, with its two earliest load times.

    NULLs in a key equal each other, and exact repeats count as second postings. There is no time limit between the
    two. Called again with the same ``sink_dir`` and ``checkpoint_dir`` it goes on with the files landed since.
    ``parts_per_day`` spreads the keys of one posting day over so many state entries, each held in memory while rows of
    it arrive: set it to keep them below some 100,000 keys, and leave it as it is for the life of a checkpoint.
    """
    run = new_run_dir(spark, "ledger_duplicate_alerts")
    sink = sink_dir or f"{run}/alerts"
    postings = spark.readStream.schema(GL_POSTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    # Keys and times go to Python as text: whole numbers next to NULLs would become floating-point ones there, and
    # times of this form sort as text.
    alerts = (
        postings.select("posting_date", F.to_json(F.struct(*KEY_COLUMNS)).alias("key"), F.col("loaded_at").cast("string").alias("loaded"))
        .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts_per_day)))
        .groupBy("posting_date", "part")
        .applyInPandasWithState(
            _two_earliest, "key string, first string, second string, corrects boolean",
            "keys array<string>, firsts array<string>, seconds array<string>", "append", "NoTimeout",
        )
        .select(
            F.from_json("key", KEY).alias("key"), F.col("first").cast("timestamp_ntz").alias("first_loaded_at"),
            F.col("second").cast("timestamp_ntz").alias("repeated_at"), "corrects",
        )
        .select("key.*", "first_loaded_at", "repeated_at", "corrects")
    )
    with state_on_disk(spark):
        query = (
            alerts.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint_dir or f"{run}/checkpoint").trigger(availableNow=True).start()
        )
    query.awaitTermination()
    return spark.read.schema(ALERT).parquet(sink).groupBy(*KEY_COLUMNS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.min("repeated_at").alias("repeated_at")
    )
