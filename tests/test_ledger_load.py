"""Incremental ledger load: exact content whatever the stops, restarts and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabulon.jobs import ledger_load as ll
from tabulon.sources.tables import read_table
from tabulon.jobs.warehouse import same_bag


def test_resumes_after_stops_and_holds_each_distinct_row_once(spark, odd_dir, tmp_path):
    source = read_table(spark, odd_dir, "gl_postings")
    target = str(tmp_path / "ledger")
    first = ll.incremental_load(spark, source, target, days_per_batch=30, batches_per_job=2,
                                max_batches=3)
    assert 0 < first.count() < source.distinct().count()
    done = ll.committed_through(spark, target)
    assert done is not None
    ll.incremental_load(spark, source, target, days_per_batch=45, batches_per_job=3, max_batches=4)
    assert ll.committed_through(spark, target) > done
    final = ll.incremental_load(spark, source, target, days_per_batch=90, batches_per_job=4)
    assert same_bag(final, source.distinct())
    # A replay of committed days (a stop between writing rows and recording them) adds nothing.
    ll.merge_days(spark, source, target, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert same_bag(ll.read_target(spark, target), source.distinct())
    # Nothing pending: a further run is a no-op.
    again = ll.incremental_load(spark, source, target)
    assert same_bag(again, source.distinct())


def test_registered_load_matches_distinct_rows(spark, small_dir):
    got = ll.ledger_incremental_load(spark, small_dir)
    assert same_bag(got, read_table(spark, small_dir, "gl_postings").distinct())


def test_rows_that_arrive_later_on_a_committed_day_are_loaded(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "gl_postings").limit(1)
    morning, evening = (rows.withColumn("loaded_at", F.lit(f"2024-05-02 {h}:00:00").cast("timestamp_ntz")) for h in ("09", "17"))
    ll.incremental_load(spark, morning, str(tmp_path / "ledger"))
    assert ll.incremental_load(spark, morning.union(evening), str(tmp_path / "ledger")).count() == 2
