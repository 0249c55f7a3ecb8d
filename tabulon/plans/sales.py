"""Sales reports: popular products, frequent and high-value customers, order counts.

Inputs use plain business columns:

* ``customers``: ``customer_id`` plus any descriptive columns (``name`` where a report shows it)
* ``orders``: ``order_id, customer_id, order_date`` (a date or timestamp)
* ``lines``: ``order_id, product_id, unit_price`` (exact decimal) and ``quantity`` (whole)
* ``products``: ``product_id`` plus any descriptive columns

Reports that return a table's own rows unchanged (``ordered_products``, ``active_customers``)
take the key column's name instead, so the rows pass through untouched.

Plan shape: counts and sums are taken per key before any join to the customer or product
table, so those joins see one row per key. Year filters are half-open ranges on the order date,
which reach the Parquet scan. ``IN (subquery)`` becomes a left semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import in_year


def _in_year(orders: DataFrame, year: int) -> DataFrame:
    ts = dict(orders.dtypes)["order_date"].startswith("timestamp")
    return orders.where(in_year("order_date", year, timestamp=ts))


def line_value() -> F.Column:
    """Value of an order line: unit price times quantity, exact."""
    return F.col("unit_price") * F.col("quantity")


def popular_products(lines: DataFrame, over: int = 200) -> DataFrame:
    """Products on more order lines than ``over``."""
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") > over)
    )


def frequent_customers(customers: DataFrame, orders: DataFrame, over: int = 100) -> DataFrame:
    """Customers with more orders than ``over``, with their names."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        counts.where(F.col("order_count") > over)
        .join(customers.select("customer_id", "name"), "customer_id")
        .select("customer_id", "name", "order_count")
    )


def high_value_customers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    year: int = 1997,
    min_orders: int = 5,
    value_over: float = 10000,
) -> DataFrame:
    """Customers who in ``year`` placed at least ``min_orders`` orders worth over ``value_over``.

    Orders without lines count towards ``order_count``. Sorted by value, largest first.
    """
    yearly = _in_year(orders, year).select("order_id", "customer_id")
    counts = yearly.groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))
    value = (
        lines.join(yearly, "order_id")
        .groupBy("customer_id")
        .agg(F.sum(line_value()).cast("decimal(38,2)").alias("total_value"))
    )
    return (
        counts.where(F.col("order_count") >= min_orders)
        .join(value.where(F.col("total_value") > F.lit(value_over)), "customer_id")
        .join(customers.select("customer_id", "name"), "customer_id")
        .select("customer_id", "name", "order_count", "total_value")
        .orderBy(F.col("total_value").desc())
    )


def orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count for every customer; 0 for customers without orders."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return customers.select("customer_id").join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("order_count")
    )


def units_per_product(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units ordered for every product; NULL (not 0) for products never ordered."""
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    return products.select("product_id").join(units, "product_id", "left")


def ordered_products(products: DataFrame, lines: DataFrame, key: str = "product_id") -> DataFrame:
    """Products ordered at least once, all columns unchanged, each once."""
    ordered = lines.select(F.col("product_id").alias(key)).distinct()
    return products.join(ordered, key, "left_semi")


def active_customers(
    customers: DataFrame, orders: DataFrame, year: int = 1997, over: int = 3,
    key: str = "customer_id",
) -> DataFrame:
    """Customers with more than ``over`` orders in ``year``, all columns unchanged."""
    busy = (
        _in_year(orders, year)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > over)
        .select(F.col("customer_id").alias(key))
    )
    return customers.join(busy, key, "left_semi")


def customer_value_over(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    year: int = 1997,
    value_over: float = 250000,
) -> DataFrame:
    """Customers whose ordered value in ``year`` exceeds ``value_over`` (known products only).

    The year's orders cut the lines first, and sums per customer and product shrink them again
    before unknown products are removed.
    """
    yearly = _in_year(orders, year).select("order_id", "customer_id")
    return (
        lines.join(yearly, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum(line_value()).cast("decimal(38,2)").alias("value"))
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sum("value").cast("decimal(38,2)").alias("order_value"))
        .where(F.col("order_value") > F.lit(value_over))
    )


_LINES_SQL = """(SELECT l_orderkey AS order_id, l_partkey AS product_id,
          round(l_extendedprice, 2)::DECIMAL(12,2) AS unit_price, l_quantity::BIGINT AS quantity
   FROM lineitem)"""

POPULAR_PRODUCTS_SQL = """
SELECT l_partkey AS product_id, count(*)::BIGINT AS order_count FROM lineitem
GROUP BY l_partkey HAVING count(*) > 200
"""

FREQUENT_CUSTOMERS_SQL = """
SELECT c.c_custkey AS customer_id, c.c_name AS name, count(*)::BIGINT AS order_count
FROM customer c JOIN orders o ON c.c_custkey = o.o_custkey
GROUP BY c.c_custkey, c.c_name HAVING count(*) > 100
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH y AS (SELECT o_orderkey, o_custkey FROM orders WHERE year(o_orderdate) = 1997),
cnt AS (SELECT o_custkey, count(DISTINCT o_orderkey) AS order_count FROM y GROUP BY o_custkey),
val AS (SELECT y.o_custkey, sum(l.unit_price * l.quantity)::DECIMAL(38,2) AS total_value
        FROM {_LINES_SQL} l JOIN y ON l.order_id = y.o_orderkey GROUP BY y.o_custkey)
SELECT c.c_custkey AS customer_id, c.c_name AS name, cnt.order_count::BIGINT AS order_count,
       val.total_value
FROM cnt JOIN val ON cnt.o_custkey = val.o_custkey JOIN customer c ON c.c_custkey = cnt.o_custkey
WHERE cnt.order_count >= 5 AND val.total_value > 10000
ORDER BY total_value DESC
"""

ORDERS_PER_CUSTOMER_SQL = """
SELECT c.c_custkey AS customer_id,
       (SELECT count(*) FROM orders o WHERE o.o_custkey = c.c_custkey)::BIGINT AS order_count
FROM customer c
"""

UNITS_PER_PRODUCT_SQL = """
SELECT p.p_partkey AS product_id,
       (SELECT sum(l.l_quantity::BIGINT) FROM lineitem l WHERE l.l_partkey = p.p_partkey)::BIGINT
         AS units
FROM part p
"""

ORDERED_PRODUCTS_SQL = """
SELECT * FROM part WHERE p_partkey IN (SELECT l_partkey FROM lineitem)
"""

ACTIVE_CUSTOMERS_SQL = """
SELECT * FROM customer WHERE c_custkey IN (
  SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997
  GROUP BY o_custkey HAVING count(*) > 3)
"""

CUSTOMER_VALUE_OVER_SQL = f"""
SELECT o.o_custkey AS customer_id, sum(l.unit_price * l.quantity)::DECIMAL(38,2) AS order_value
FROM {_LINES_SQL} l JOIN orders o ON l.order_id = o.o_orderkey
JOIN part p ON l.product_id = p.p_partkey
WHERE year(o.o_orderdate) = 1997
GROUP BY o.o_custkey HAVING sum(l.unit_price * l.quantity) > 250000
"""
