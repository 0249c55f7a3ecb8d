"""Runnable sales reports over a folder holding ``customer``, ``orders``, ``lineitem``, ``part``.

The folder uses the classic order-entry layout (``c_custkey``, ``o_orderkey``, ``l_partkey``
...). These loaders map it onto the business columns the reports use: a line's unit price is
its extended price rounded half up to cents, its quantity a whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import cents
from tabulon.plans import sales as sl
from tabulon.sources.tables import read_table


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers as ``customer_id, name``."""
    return read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("name")
    )


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as ``order_id, customer_id, order_date`` (a timestamp)."""
    return read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
    )


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as ``order_id, product_id, unit_price, quantity``."""
    return read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("product_id"),
        cents("l_extendedprice").alias("unit_price"),
        F.col("l_quantity").cast("bigint").alias("quantity"),
    )


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products as ``product_id``."""
    return read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("product_id"))


def popular_products(spark: SparkSession, data_dir: str, over: int = 200) -> DataFrame:
    """Products on more order lines than ``over``."""
    return sl.popular_products(lines(spark, data_dir), over)


def frequent_customers(spark: SparkSession, data_dir: str, over: int = 100) -> DataFrame:
    """Customers with more orders than ``over``."""
    return sl.frequent_customers(customers(spark, data_dir), orders(spark, data_dir), over)


def high_value_customers(
    spark: SparkSession,
    data_dir: str,
    year: int = 1997,
    min_orders: int = 5,
    value_over: float = 10000,
) -> DataFrame:
    """Customers with many, valuable orders in one year."""
    return sl.high_value_customers(
        customers(spark, data_dir), orders(spark, data_dir), lines(spark, data_dir),
        year, min_orders, value_over,
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count for every customer, 0 without orders."""
    return sl.orders_per_customer(customers(spark, data_dir), orders(spark, data_dir))


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered for every product, NULL if never ordered."""
    return sl.units_per_product(products(spark, data_dir), lines(spark, data_dir))


def ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ordered at least once, with all their columns."""
    return sl.ordered_products(read_table(spark, data_dir, "part"), lines(spark, data_dir),
                               key="p_partkey")


def active_customers(
    spark: SparkSession, data_dir: str, year: int = 1997, over: int = 3
) -> DataFrame:
    """Customers with more than ``over`` orders in ``year``, with all their columns."""
    return sl.active_customers(read_table(spark, data_dir, "customer"), orders(spark, data_dir),
                               year, over, key="c_custkey")


def customer_value_over(
    spark: SparkSession, data_dir: str, year: int = 1997, value_over: float = 250000
) -> DataFrame:
    """Customers whose ordered value in ``year`` exceeds ``value_over``."""
    return sl.customer_value_over(orders(spark, data_dir), lines(spark, data_dir),
                                  products(spark, data_dir), year, value_over)
