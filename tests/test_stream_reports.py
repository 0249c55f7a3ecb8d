"""Order-line and ledger streams over small files, stopped and started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulon.sources.tables import GL_POSTINGS, LINEITEM, POS_ORDER_LINES
from tabulon.streaming.duplicates import ledger_duplicate_alerts
from tabulon.streaming.pos import pos_stream_item_quantity
from tabulon.streaming.products import top_products_stream
from tabulon.streaming.snapshots import latest_snapshot, snapshot_writer


def _land(spark, rows, schema, folder):
    known = [f.name for f in spark.createDataFrame([], schema).schema]
    full = [tuple(r.get(c) for c in known) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


def test_products_climb_the_list_over_several_runs(spark, tmp_path):
    landing, places = f"{tmp_path}/in", dict(sink_dir=f"{tmp_path}/top", checkpoint_dir=f"{tmp_path}/state", files_per_batch=1)
    found = []
    for products in ([1, 1, 1, 2, 2, 3, None, None, None, None], [3, 4, 4], [3, 3, 4], []):
        _land(spark, [{"l_orderkey": 1, "l_partkey": p} for p in products], LINEITEM, landing)
        found.append([tuple(r) for r in top_products_stream(spark, landing, 2, **places).collect()])
    assert found == [[(1, 1, 3), (2, 2, 2)], [(1, 1, 3), (2, 2, 2)], [(1, 3, 4), (2, 1, 3)], [(1, 3, 4), (2, 1, 3)]]
    assert [tuple(r) for r in top_products_stream(spark, landing, 1, **places).collect()] == [(1, 3, 4)]
    _land(spark, [{"l_orderkey": 1, "l_partkey": 4}], LINEITEM, landing)
    with pytest.raises(Exception, match="begun with k=2"):
        top_products_stream(spark, landing, 3, **places)


def test_each_repeated_key_is_alerted_once(spark, tmp_path):
    landing, places = f"{tmp_path}/in", dict(sink_dir=f"{tmp_path}/alerts", checkpoint_dir=f"{tmp_path}/state", files_per_batch=1)

    def posting(account, day):
        loaded = dt.datetime(2025, 1, day, 1, 2, 3, day * 1000)
        return {"posting_date": dt.date(2025, 1, 1), "account_id": account, "cost_center_id": 2**60 + 1, "entity_id": 1, "scenario": 'a"b', "loaded_at": loaded}

    def alerts():
        found = ledger_duplicate_alerts(spark, landing, **places).collect()
        assert all(r.cost_center_id == 2**60 + 1 and r.scenario == 'a"b' for r in found)
        return {r.account_id: (r.first_loaded_at.day, r.repeated_at.day) for r in found}

    _land(spark, [posting(1, 5), posting(None, 6), posting(3, 6), posting(3, 6)], GL_POSTINGS, landing)
    assert alerts() == {3: (6, 6)}
    _land(spark, [posting(1, 9), posting(None, 8), posting(3, 9), posting(4, 9)], GL_POSTINGS, landing)
    assert alerts() == {1: (5, 9), None: (6, 8), 3: (6, 6)}
    _land(spark, [posting(1, 7), posting(None, 20)], GL_POSTINGS, landing)  # the first was loaded earlier and comes late
    assert alerts() == {1: (5, 7), None: (6, 8), 3: (6, 6)}
    written = spark.read.parquet(places["sink_dir"])
    assert written.where("NOT corrects").count() == 3 and written.where("corrects").count() == 1


def test_snapshots_are_finished_by_several_tasks(spark, tmp_path):
    snapshot_writer(f"{tmp_path}/sink", lambda batch: batch.withColumn("double", 2 * F.col("id")))(spark.range(0, 1000, 1, 8), 0)
    assert len(list(tmp_path.glob("sink/*/*/part-*"))) > 1
    assert latest_snapshot(spark, f"{tmp_path}/sink").agg(F.count("id"), F.sum("double")).first()[:] == (1000, 999_000)


def test_running_units_are_named_by_several_tasks(spark, tmp_path):
    """Totals of many items, joined to the menu, do not pass through one task."""
    _land(spark, [{"row_id": i, "item_id": f"it_{i % 50}", "quantity": 2} for i in range(200)], POS_ORDER_LINES, f"{tmp_path}/in")
    menu = spark.sql("SELECT 'it_1' AS item_id, 'Soup' AS item_name")
    found = pos_stream_item_quantity(spark, f"{tmp_path}/in", menu, f"{tmp_path}/sink", f"{tmp_path}/state").collect()
    assert len(found) == 50 and {r.order_quantity for r in found} == {8} and [r.item_id for r in found if r.item_name] == ["it_1"]
    assert len(list(tmp_path.glob("sink/*/*/part-*"))) > 1
