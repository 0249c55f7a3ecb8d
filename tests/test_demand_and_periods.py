"""Demand forecast, shifts, customer periods, ledger revisions and team ranges.

Small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tabulon.jobs import finance, retail
from tabulon.plans import demand, org, restaurant
from tabulon.plans import finance as fin
from tabulon.plans import retail as rt
from tabulon.sources.tables import EMPLOYEES, MENU_ITEMS, POS_ORDER_LINES, read_tables
from tests.oracle import assert_matches, rows_of


def test_revisions_match_sql_and_end_at_the_monthly_series(spark, odd_dir):
    history = finance.pnl_revision_history(spark, odd_dir)
    assert_matches(history, odd_dir, fin.PNL_REVISION_HISTORY_SQL)
    last = history.groupBy("year_month", "pnl_line").agg(F.max_by("known_amt", "load_month").alias("pnl_amount"))
    series = finance.pnl_monthly_series(spark, odd_dir).where("scenario = 'Actual'").select("year_month", "pnl_line", "pnl_amount")
    assert rows_of(last) == rows_of(series)


def test_customers_of_any_period(spark, small_dir, odd_dir, tmp_path):
    for i, data_dir in enumerate((small_dir, odd_dir)):
        report = retail.customers_any_period(spark, data_dir, f"{tmp_path}/{i}")
        assert_matches(report, data_dir, rt.CUSTOMERS_ANY_PERIOD_SQL)


def _forecast_error(rows, lines) -> float:
    sold = defaultdict(int)
    for r in lines.groupBy("item_id", F.to_date("created_at").alias("date")).agg(F.sum("quantity").alias("n")).collect():
        sold[r.item_id, r.date] = r.n or 0
    month = dt.timedelta(days=28)
    return sum((r.forecast_units - r.actual_units) ** 2 for r in rows) / sum((sold[r.item_id, r.date - month] - r.actual_units) ** 2 for r in rows)


def test_forecast_beats_last_month_and_knows_no_future(spark, sf_dir):
    lines, items = read_tables(spark, sf_dir, "pos_order_lines", "menu_items")
    rows = demand.item_demand_forecast(lines, items).collect()
    assert len(rows) == 28 * items.count() and min(r.forecast_units for r in rows) >= 0
    assert _forecast_error(rows, lines) < 0.8
    start = min(r.date for r in rows)
    changed = lines.withColumn("quantity", F.when(F.to_date("created_at") >= F.lit(start), F.col("quantity") * 50).otherwise(F.col("quantity")))
    again = demand.item_demand_forecast(changed, items).collect()
    assert {(r.item_id, r.date): r.forecast_units for r in again} == {(r.item_id, r.date): r.forecast_units for r in rows}


def test_forecast_learns_week_and_year(spark):
    """An item that sells 10 times as much on Sundays and twice as much in the last four weeks of a year."""
    first, days = dt.datetime(2022, 1, 3, 12), 3 * 364
    rows = []
    for i in range(days):
        units = (40 if i % 7 == 6 else 4) * (2 if i % 364 >= 336 else 1)
        rows.append((i, str(i), first + dt.timedelta(days=i), "a", units, None, False, None))
    items = spark.createDataFrame([("a", "a", "a", "", "", None), ("b", "b", "b", "", "", None)], MENU_ITEMS)
    found = demand.item_demand_forecast(spark.createDataFrame(rows, POS_ORDER_LINES), items).collect()
    assert all(r.forecast_units == 0 for r in found if r.item_id == "b")
    late = [r for r in found if r.item_id == "a" and r.date >= max(x.date for x in found) - dt.timedelta(days=16)][:7]
    assert all(abs(r.forecast_units / r.actual_units - 1) < 0.35 for r in late)


def test_forecast_with_little_or_no_history(spark):
    items = spark.createDataFrame([("a", "a", "a", "", "", None)], MENU_ITEMS)
    lines = spark.createDataFrame([(1, "1", dt.datetime(2024, 1, 1, 9), "a", None, None, False, None)], POS_ORDER_LINES)
    assert [(r.actual_units, r.forecast_units) for r in demand.item_demand_forecast(lines, items).collect()] == [(0, 0.0)] * 28
    assert demand.item_demand_forecast(lines.limit(0), items).count() == 0


def test_overnight_and_overlapping_shifts(spark):
    day = dt.datetime(2024, 3, 1)
    rota = spark.createDataFrame([(day, "late", 1), (day, "late", None), (day, "late", 1), (day, "day", 2), (day, "gone", 3)], "date timestamp_ntz, shift_id string, staff_id bigint")
    shifts = spark.createDataFrame([("late", "17:30:00", "02:00:00"), ("day", "09:00:00", "18:00:00")], "shift_id string, start_time string, end_time string")
    items = spark.createDataFrame([("a", "a", "a", "", "", Decimal("2.50"))], MENU_ITEMS)
    sold = [(day.replace(hour=17, minute=45), "1", "a", 2), (day.replace(hour=18), "1", "a", 1), (day + dt.timedelta(hours=25, minutes=59), "2", "a", None),
            (day + dt.timedelta(hours=26), "3", "a", 9), (day.replace(hour=9), "4", "unknown", 9), (day.replace(hour=8, minute=59), "5", "a", 9)]
    lines = spark.createDataFrame([(i, o, t, item, q, None, False, None) for i, (t, o, item, q) in enumerate(sold)], POS_ORDER_LINES)
    found = restaurant.shift_sales(rota, shifts, lines, items)
    assert sorted((r.shift_id, r.workers, r.staff_hours, r.orders, r.sales) for r in found.collect()) == [
        ("day", 1, 9.0, 2, Decimal("5.00")), ("gone", 1, None, 0, Decimal("0.00")), ("late", 1, 25.5, 2, Decimal("7.50"))]
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan


def test_roster_takes_clock_times_from_a_shift_table(spark, odd_dir):
    rota, employees = read_tables(spark, odd_dir, "staff_rota", "employees")
    shifts = rota.select("shift_id", "start_time", "end_time").distinct()
    one_each = shifts.join(shifts.groupBy("shift_id").count().where("count = 1"), "shift_id", "left_semi")
    some = rota.join(one_each, "shift_id", "left_semi")
    split = restaurant.with_clock_times(some.drop("start_time", "end_time"), one_each)
    assert rows_of(restaurant.staff_roster(split, employees)) == rows_of(restaurant.staff_roster(some, employees))


def test_team_ranges_match_a_walk_over_the_tree(spark, odd_dir):
    chain = [(i, "n", "l", "r", i - 1 if i > 5000 else 9, None) for i in range(5000, 5070)]
    made_up = [(9, "n", "l", "r", None, None), (8, "n", "l", "r", 9, None), (1 << 40, "n", "l", "r", 9, None), (7, "n", "l", "r", 6, None), (6, "n", "l", "r", 7, None), (5, "n", "l", "r", 4, None), *chain]
    for staff in (read_tables(spark, odd_dir, "employees")[0], spark.createDataFrame(made_up, EMPLOYEES)):
        reports = defaultdict(list)
        for r in sorted(staff.collect(), key=lambda r: r.employee_id):
            reports[r.manager_id].append(r.employee_id)
        expected, number, stack = {}, 0, [(e, False) for e in reversed(reports[None])]
        while stack:
            employee, done = stack.pop()
            if done:
                expected[employee] = (expected[employee][0], number)
                continue
            number += 1
            expected[employee] = (number, number)
            stack += [(employee, True), *((e, False) for e in reversed(reports[employee]))]
        assert {r.employee_id: (r.range_start, r.range_end) for r in org.org_subtree_ranges(staff).collect()} == expected
