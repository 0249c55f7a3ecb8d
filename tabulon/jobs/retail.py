"""Runnable retail reports over a folder holding ``shop_orders``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import retail as rt
from tabulon.session import new_run_dir
from tabulon.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def orders_in_state(spark: SparkSession, data_dir: str, state: str = "California") -> DataFrame:
    """All web orders delivered to ``state``."""
    return rt.orders_in_state(_orders(spark, data_dir), state)


def orders_compound_filter(
    spark: SparkSession,
    data_dir: str,
    id_below: int = 50,
    city: str = "Los Angeles",
    before: str = "2020-01-01",
) -> DataFrame:
    """Orders of low-numbered customers in a city, or placed before a date."""
    return rt.orders_compound_filter(_orders(spark, data_dir), id_below, city, before)


def shipping_mode_counts(
    spark: SparkSession, data_dir: str, city: str = "Los Angeles"
) -> DataFrame:
    """Orders and distinct customers per shipping mode in one city."""
    return rt.shipping_mode_counts(_orders(spark, data_dir), city)


def state_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and earliest order date per state."""
    return rt.state_order_span(_orders(spark, data_dir))


def mid_volume_cities(spark: SparkSession, data_dir: str, lo: int = 5, hi: int = 200) -> DataFrame:
    """Cities with an order count in ``[lo, hi]``."""
    return rt.mid_volume_cities(_orders(spark, data_dir), lo, hi)


def shipping_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping-mode share of each state's orders, as percent text."""
    return rt.shipping_share(_orders(spark, data_dir))


def shipping_share_big_states(
    spark: SparkSession, data_dir: str, customers_over: int = 100
) -> DataFrame:
    """Shipping-mode share for states with many distinct customers."""
    return rt.shipping_share_big_states(_orders(spark, data_dir), customers_over)


def shipping_share_with_totals(
    spark: SparkSession, data_dir: str, customers_over: int = 100
) -> DataFrame:
    """Per state and mode counts with state and grand totals and a one-decimal share."""
    return rt.shipping_share_with_totals(_orders(spark, data_dir), customers_over)


def order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its city's order count and its state's first order date."""
    return rt.order_context(_orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and loyalty segment per customer."""
    return rt.customer_segments(_orders(spark, data_dir))


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of customers having each number of orders."""
    return rt.order_count_histogram(_orders(spark, data_dir))


def orders_until_now(
    spark: SparkSession, data_dir: str, now: _dt.datetime | None = None
) -> DataFrame:
    """Orders dated no later than today, dropping future-dated entry errors."""
    return rt.orders_until_now(_orders(spark, data_dir), now)


def approx_customers_per_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts and approximate distinct customers per state and mode."""
    return rt.approx_customers_per_mode(_orders(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery cities whose spellings collide after normalisation, per state."""
    return rt.city_name_variants(_orders(spark, data_dir))


def customers_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct customers per state for any run of months, for dashboards with a free choice of period.

    Writes the monthly summary to ``<out_dir>/customer_months``; all periods are told from it alone.
    """
    path = f"{out_dir or new_run_dir(spark, 'customers_any_period')}/customer_months"
    rt.customer_month_summary(_orders(spark, data_dir)).coalesce(1).write.parquet(path)
    return rt.customers_any_period(spark.read.parquet(path))
