"""Restaurant reports against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabulon.jobs import restaurant as jobs
from tabulon.plans import restaurant as rs
from tests.oracle import assert_matches

CASES = [
    ("order_activity", jobs.order_activity, rs.ORDER_ACTIVITY_SQL),
    ("ingredient_cost", jobs.ingredient_cost, rs.INGREDIENT_COST_SQL),
    ("stock_remaining", jobs.stock_remaining, rs.STOCK_REMAINING_SQL),
    ("reorder_list", jobs.reorder_list, rs.REORDER_LIST_SQL),
    ("staff_roster", jobs.staff_roster, rs.STAFF_ROSTER_SQL),
    ("item_quantity_sold", jobs.item_quantity_sold, rs.ITEM_QUANTITY_SOLD_SQL),
    ("item_unit_cost", jobs.item_unit_cost, rs.ITEM_UNIT_COST_SQL),
    ("labour_cost", jobs.labour_cost, rs.LABOUR_COST_SQL),
    ("labour_cost_monthly", jobs.labour_cost_monthly, rs.LABOUR_COST_MONTHLY_SQL),
    ("item_revenue", jobs.item_revenue, rs.ITEM_REVENUE_SQL),
    ("item_margin", jobs.item_margin, rs.ITEM_MARGIN_SQL),
    ("pos_order_value", jobs.pos_order_value, rs.POS_ORDER_VALUE_SQL),
    ("delivery_city_orders", jobs.delivery_city_orders, rs.DELIVERY_CITY_ORDERS_SQL),
    ("ingredient_usage_monthly", jobs.ingredient_usage_monthly, rs.INGREDIENT_USAGE_MONTHLY_SQL),
    ("pos_order_anomalies", jobs.pos_order_anomalies, rs.POS_ORDER_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf_dir, name, run, sql):
    assert_matches(run(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches(run(spark, odd_dir), odd_dir, sql)


def _menu(spark):
    return spark.createDataFrame(
        [("it_1", "SKU1", "Banoffee pie", "Dessert", "One", Decimal("6.00")),
         ("it_2", "SKU2", "Staff meal", "Other", "One", Decimal("0.00"))],
        "item_id string, sku string, item_name string, item_cat string, item_size string, "
        "item_price decimal(10,2)",
    )


def _lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "row_id bigint, order_id string, created_at timestamp_ntz, item_id string, quantity int, "
        "cust_id bigint, delivery boolean, add_id bigint",
    )


def test_banoffee_stock_goes_negative(spark):
    t = dt.datetime(2024, 1, 1, 12)
    lines = _lines(spark, [(1, "1", t, "it_1", 35, 1, False, None)])
    recipes = spark.createDataFrame([(1, "SKU1", "ING1", 120)],
                                    "row_id bigint, recipe_id string, ing_id string, quantity int")
    ingredients = spark.createDataFrame(
        [("ING1", "Banana", 1200, "grams", Decimal("1.15")),
         ("ING2", "Zero pack", 0, "grams", Decimal("2.00"))],
        "ing_id string, ing_name string, ing_weight int, ing_meas string, ing_price decimal(5,2)")
    stock = spark.createDataFrame([(1, "ING1", 2)], "inv_id bigint, item_id string, quantity int")
    row = rs.stock_remaining(lines, _menu(spark), recipes, ingredients, stock).collect()
    assert [(r.ing_name, r.ordered_weight, r.total_inv_weight, r.remaining_weight)
            for r in row] == [("Banana", 4200, 2400, -1800)]
    cost = rs.ingredient_cost(lines, _menu(spark), recipes, ingredients).collect()[0]
    assert cost.ingredient_cost == pytest.approx(4.025)


def test_overnight_shift_is_four_and_a_half_hours(spark):
    rota = spark.createDataFrame(
        [(1, "r1", dt.datetime(2024, 3, 1), "s1", "Friday", "22:00:00", "02:30:00", 7),
         (2, "r2", dt.datetime(2024, 3, 2), "s2", "Saturday", "10:00:00", "10:00:00", None)],
        "row_id bigint, rota_id string, date timestamp_ntz, shift_id string, day_of_week string, "
        "start_time string, end_time string, staff_id bigint")
    emp = spark.createDataFrame([(7, "Ada", "Lee ", "Cook", 1, Decimal("17.25"))],
                                "employee_id bigint, first_name string, last_name string, "
                                "role string, manager_id bigint, hourly_rate decimal(5,2)")
    got = {r.staff_id: r for r in rs.labour_cost(rota, emp).collect()}
    assert got[7].hours == pytest.approx(4.5)
    assert got[7].labour_cost == pytest.approx(4.5 * 17.25)
    assert got[None].hours == pytest.approx(24.0) and got[None].labour_cost is None


def test_quarantine_keeps_unknown_items_and_bad_quantities(spark):
    t = dt.datetime(2024, 1, 1, 12)
    lines = _lines(spark, [
        (1, "1", t, "it_1", 2, 1, True, 5), (2, "1", t, "IT_1", 1, 1, True, 5),
        (3, "2", t, "it_1", 0, None, False, None), (4, "3", t, "it_2", None, 3, False, None),
    ])
    got = sorted(r.row_id for r in rs.invalid_till_lines(lines, _menu(spark)).collect())
    assert got == [2, 3, 4]


def test_like_filter_against_duckdb(spark, odd_dir):
    assert_matches(jobs.like_filter(spark, odd_dir), odd_dir, rs.LIKE_FILTER_SQL)


def test_like_is_case_sensitive_whole_string_with_escapes(spark):
    items = spark.createDataFrame(
        [("a", "s1", "Pizza Reg", "P", "R", Decimal("1.00")),
         ("b", "s2", "Pizza Reg ", "P", "R", Decimal("1.00")),
         ("c", "s3", "pizza reg", "P", "R", Decimal("1.00")),
         ("d", "s4", "100% Juice", "D", "S", Decimal("1.00")),
         ("e", "s5", "1000 Juice", "D", "S", Decimal("1.00"))],
        "item_id string, sku string, item_name string, item_cat string, item_size string, "
        "item_price decimal(10,2)")
    def ids(p):
        return sorted(r.item_id for r in rs.like_filter(items, p).collect())

    assert ids("%Reg") == ["a"]
    assert ids("Pizza _eg%") == ["a", "b"]
    assert ids("100\\%%") == ["d"]


def _recipes(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, recipe_id string, ing_id string, quantity int")


def _ingredients(spark, rows):
    return spark.createDataFrame(
        rows, "ing_id string, ing_name string, ing_weight int, ing_meas string, ing_price decimal(5,2)")


def test_unknown_item_zero_weight_and_repeated_recipe_line(spark):
    t = dt.datetime(2024, 1, 1, 12)
    lines = _lines(spark, [(1, "1", t, "it_1", 3, 1, False, None), (2, "2", t, "IT_1", 2, 1, False, None)])
    recipes = _recipes(spark, [(1, "SKU1", "ING1", 10), (2, "SKU1", "ING1", 10), (3, "SKU1", "ING0", 5)])
    ingredients = _ingredients(spark, [("ING1", "Flour", 1000, "grams", Decimal("2.00")),
                                       ("ING0", "Air", 0, "grams", Decimal("1.00"))])
    rows = rs.ingredient_cost(lines, _menu(spark), recipes, ingredients).collect()
    by_ing = {r.ing_id: r for r in rows}
    assert by_ing["ING1"].order_quantity == 6 and by_ing["ING1"].ordered_weight == 60
    assert by_ing["ING0"].unit_cost is None and by_ing["ING0"].ingredient_cost is None
    unknown = by_ing[None]
    assert unknown.item_name is None and unknown.order_quantity == 2 and unknown.ing_name is None


def test_missing_and_doubled_stock_rows(spark):
    t = dt.datetime(2024, 1, 1, 12)
    lines = _lines(spark, [(1, "1", t, "it_1", 2, 1, False, None)])
    recipes = _recipes(spark, [(1, "SKU1", "ING1", 10), (2, "SKU1", "ING2", 5)])
    ingredients = _ingredients(spark, [("ING1", "Flour", 1000, "grams", Decimal("2.00")),
                                       ("ING2", "Salt", 500, "grams", Decimal("1.00"))])
    stock = spark.createDataFrame([(1, "ING2", 1), (2, "ING2", 3)],
                                  "inv_id bigint, item_id string, quantity int")
    rows = sorted((r.ing_name, r.ordered_weight, r.total_inv_weight, r.remaining_weight)
                  for r in rs.stock_remaining(lines, _menu(spark), recipes, ingredients,
                                              stock).collect())
    assert rows == [("Flour", 20, None, None), ("Salt", 10, 500, 490), ("Salt", 10, 1500, 1490)]
    flagged = {r.ing_name for r in rs.reorder_list(
        rs.stock_remaining(lines, _menu(spark), recipes, ingredients, stock)).collect()}
    assert flagged == {"Flour"}


def test_three_days_of_two_shifts(spark):
    rota = spark.createDataFrame(
        [(i * 2 + k, f"r{i}", dt.datetime(2024, 5, 1 + i), f"s{k}", "Day", start, end, 1)
         for i in range(3)
         for k, (start, end) in enumerate([("12:00:00", "16:00:00"), ("18:00:00", "22:30:00")])],
        "row_id bigint, rota_id string, date timestamp_ntz, shift_id string, day_of_week string, "
        "start_time string, end_time string, staff_id bigint")
    emp = spark.createDataFrame([(1, "Ann", "Lee", "Cook", 9, Decimal("17.25"))],
                                "employee_id bigint, first_name string, last_name string, "
                                "role string, manager_id bigint, hourly_rate decimal(5,2)")
    row = rs.labour_cost(rota, emp).collect()[0]
    assert row.hours == pytest.approx(25.5) and row.labour_cost == pytest.approx(439.875)


def test_lines_without_address_do_not_meet_in_one_task(spark):
    lines = spark.range(0, 4000, 1, 4).selectExpr(
        "cast(id AS string) AS order_id", "'it' AS item_id", "1 AS quantity", "timestamp_ntz'2025-01-01' AS created_at",
        "false AS delivery", "if(id % 10 = 0, id, NULL) AS add_id",
    )
    items = spark.sql("SELECT 'it' AS item_id, 1.5 AS item_price, 'c' AS item_cat, 'n' AS item_name")
    addresses = spark.range(0, 2000).selectExpr(
        "id AS add_id", "'a' AS delivery_address1", "'b' AS delivery_address2", "'c' AS delivery_city", "'d' AS delivery_zipcode"
    )
    found = rs.order_activity(lines, items, addresses.hint("merge"))
    assert {r[0]: r[1] for r in found.groupBy("delivery_city").count().collect()} == {"c": 200, None: 3800}
    most = found.where("delivery_city IS NULL").groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    assert most <= 1000
