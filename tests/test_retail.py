"""Retail reports against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabulon.jobs import retail as jobs
from tabulon.plans import retail as rt
from tests.oracle import assert_matches

CASES = [
    ("orders_in_state", jobs.orders_in_state, rt.ORDERS_IN_STATE_SQL),
    ("orders_compound_filter", jobs.orders_compound_filter, rt.ORDERS_COMPOUND_FILTER_SQL),
    ("shipping_mode_counts", jobs.shipping_mode_counts, rt.SHIPPING_MODE_COUNTS_SQL),
    ("state_order_span", jobs.state_order_span, rt.STATE_ORDER_SPAN_SQL),
    ("mid_volume_cities", jobs.mid_volume_cities, rt.MID_VOLUME_CITIES_SQL),
    ("shipping_share", jobs.shipping_share, rt.SHIPPING_SHARE_SQL),
    ("shipping_share_big_states", jobs.shipping_share_big_states, rt.SHIPPING_SHARE_BIG_STATES_SQL),
    ("shipping_share_with_totals", jobs.shipping_share_with_totals,
     rt.SHIPPING_SHARE_WITH_TOTALS_SQL),
    ("order_context", jobs.order_context, rt.ORDER_CONTEXT_SQL),
    ("customer_segments", jobs.customer_segments, rt.CUSTOMER_SEGMENTS_SQL),
    ("order_count_histogram", jobs.order_count_histogram, rt.ORDER_COUNT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf_dir, name, run, sql):
    assert_matches(run(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches(run(spark, odd_dir), odd_dir, sql)


def test_orders_until_now_drops_future_dates(spark, sf_dir):
    orders = jobs._orders(spark, sf_dir)
    now = dt.datetime(2022, 6, 1, 15, 30)
    got = rt.orders_until_now(orders, now)
    assert got.where(F.col("order_date") > F.lit(now.date())).count() == 0
    assert got.count() == orders.where(F.col("order_date") <= F.lit(now.date())).count()
    assert got.count() < orders.count()


def test_approx_customers_within_tolerance(spark, sf_dir):
    orders = jobs._orders(spark, sf_dir)
    approx = rt.approx_customers_per_mode(orders)
    exact = orders.groupBy("delivery_state", "shipping_mode").agg(
        F.count_distinct("customer_id").alias("e"), F.count(F.lit(1)).alias("n"))
    cond = (approx.delivery_state.eqNullSafe(exact.delivery_state)
            & approx.shipping_mode.eqNullSafe(exact.shipping_mode))
    rows = approx.join(exact, cond, "full").collect()
    assert len(rows) == approx.count()
    for r in rows:
        assert r.nr_of_orders == r.n
        assert abs(r.approx_customers - r.e) <= (2 if r.e < 40 else 0.05 * r.e), r


def _orders(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        rt.ORDER_COLUMNS, ["long", "long", "date", "string", "string", "string"])))


def test_shares_are_exact_decimals(spark):
    d = dt.date(2020, 1, 1)
    rows = [(i, i, d, "Express" if i < 57 else "Standard", "X", "S1") for i in range(100)]
    rows += [(100 + i, 1000 + i, d, "Express" if i < 23 else "Economy", "Y", "S2") for i in range(80)]
    rows += [(999, 1, d, "Express", "Z", None)]
    orders = _orders(spark, rows)
    share = {(r.delivery_state, r.shipping_mode): r.ds_ratio_percent
             for r in rt.shipping_share(orders).collect()}
    assert share[("S1", "Express")] == "57.00 %"
    assert None not in {k[0] for k in share}
    tot = {(r.delivery_state, r.shipping_mode): r
           for r in rt.shipping_share_with_totals(orders, customers_over=0).collect()}
    assert tot[("S2", "Express")].ds_ratio_percent == Decimal("28.8")
    assert tot[("S2", "Express")].total_orders == 181


def test_segments_and_histogram(spark):
    d = dt.date(2020, 1, 1)
    rows, oid = [], 0
    for cust, n in [(1, 1), (2, 2), (3, 4), (4, 5), (5, 9), (6, 10), (None, 3)]:
        for _ in range(n):
            oid += 1
            rows.append((oid, cust, d, "Express", "X", "S"))
    orders = _orders(spark, rows)
    seg = {r.customer_id: r.customer_type for r in rt.customer_segments(orders).collect()}
    assert seg == {1: "New", 2: "Regular", 3: "Regular", 4: "Loyal", 5: "Loyal", 6: "Very Loyal",
                   None: "Regular"}
    hist = {r.orders: r.prc_distribution_of_customers
            for r in rt.order_count_histogram(orders).collect()}
    assert hist[3] == Decimal("0.0")
    assert hist[1] == Decimal("16.7")


def test_order_context_keeps_null_city_group(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2019, 5, 5)
    orders = _orders(spark, [(1, 1, d1, "E", None, "S"), (2, 2, d2, "E", None, None),
                             (3, 3, d1, "E", "A", "S")])
    got = {r.order_id: (r.city_orders, r.first_state_order)
           for r in rt.order_context(orders).collect()}
    assert got == {1: (2, d1), 2: (2, d2), 3: (1, d1)}


def test_mid_volume_range_is_inclusive(spark):
    d = dt.date(2020, 1, 1)
    rows, oid = [], 0
    for city, n in [("A", 4), ("B", 5), ("C", 200), ("D", 201)]:
        for i in range(n):
            oid += 1
            rows.append((oid, i % 7, d, "Express", city, "S"))
    got = {r.delivery_city for r in rt.mid_volume_cities(_orders(spark, rows)).collect()}
    assert got == {"B", "C"}


def test_forecast_ties(spark):
    forecast = spark.createDataFrame(
        [(1, Decimal("9.00"), 1996), (2, Decimal("9.00"), 1995), (3, Decimal("7.00"), 1995)],
        "cost_forecast_id long, cost_forecast decimal(12,2), cost_year int")
    got = [(r.row_number_ranking, r.rank_ranking, r.dense_rank_ranking)
           for r in rt.forecast_ranks(forecast, partitions=2).orderBy("cost_forecast_id").collect()]
    assert got == [(1, 1, 1), (2, 1, 1), (3, 3, 2)]
    by_year = {r.cost_forecast_id: (r.year_rank, r.cost_date)
               for r in rt.forecast_ranks_by_year(forecast, partitions=2).collect()}
    assert by_year == {1: (1, dt.date(1996, 1, 1)), 2: (1, dt.date(1995, 1, 1)),
                       3: (2, dt.date(1995, 1, 1))}
