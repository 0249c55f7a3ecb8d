"""Sales reports against DuckDB, at the given defaults and at values that keep some rows."""

from __future__ import annotations

import pytest

from tabulon.jobs import sales as jobs
from tabulon.plans import sales as sl
from tests.oracle import assert_matches

CASES = [
    ("popular_products", jobs.popular_products, sl.POPULAR_PRODUCTS_SQL),
    ("frequent_customers", jobs.frequent_customers, sl.FREQUENT_CUSTOMERS_SQL),
    ("high_value_customers", jobs.high_value_customers, sl.HIGH_VALUE_CUSTOMERS_SQL),
    ("orders_per_customer", jobs.orders_per_customer, sl.ORDERS_PER_CUSTOMER_SQL),
    ("units_per_product", jobs.units_per_product, sl.UNITS_PER_PRODUCT_SQL),
    ("ordered_products", jobs.ordered_products, sl.ORDERED_PRODUCTS_SQL),
    ("active_customers", jobs.active_customers, sl.ACTIVE_CUSTOMERS_SQL),
    ("customer_value_over", jobs.customer_value_over, sl.CUSTOMER_VALUE_OVER_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf_dir, name, run, sql):
    assert_matches(run(spark, sf_dir), sf_dir, sql)


PARAMETERISED = [
    (lambda s, d: jobs.popular_products(s, d, over=35),
     sl.POPULAR_PRODUCTS_SQL.replace("> 200", "> 35")),
    (lambda s, d: jobs.frequent_customers(s, d, over=15),
     sl.FREQUENT_CUSTOMERS_SQL.replace("> 100", "> 15")),
    (lambda s, d: jobs.high_value_customers(s, d, 1997, 3, 15000000),
     sl.HIGH_VALUE_CUSTOMERS_SQL.replace(">= 5", ">= 3").replace("> 10000", "> 15000000")),
    (lambda s, d: jobs.active_customers(s, d, 1996, 2),
     sl.ACTIVE_CUSTOMERS_SQL.replace("1997", "1996").replace("> 3", "> 2")),
    (lambda s, d: jobs.customer_value_over(s, d, 1997, 15000000),
     sl.CUSTOMER_VALUE_OVER_SQL.replace("> 250000", "> 15000000")),
]


@pytest.mark.parametrize("run,sql", PARAMETERISED)
def test_parameters_that_keep_rows(spark, sf_dir, run, sql):
    df = run(spark, sf_dir)
    assert df.count() > 0
    assert_matches(df, sf_dir, sql)


@pytest.mark.parametrize("run", [jobs.high_value_customers, jobs.active_customers, jobs.customer_value_over])
def test_default_year_holds_orders(spark, sf_dir, run):
    assert not run(spark, sf_dir).isEmpty()


def test_zero_versus_null(spark):
    cust = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id long, name string")
    orders = spark.createDataFrame([(10, 1, None)], "order_id long, customer_id long, order_date date")
    got = {r.customer_id: r.order_count for r in sl.orders_per_customer(cust, orders).collect()}
    assert got == {1: 1, 2: 0}
    prods = spark.createDataFrame([(5,), (6,)], "product_id long")
    lines = spark.createDataFrame([(10, 5, None, 3)],
                                  "order_id long, product_id long, unit_price decimal(12,2), quantity long")
    got = {r.product_id: r.units for r in sl.units_per_product(prods, lines).collect()}
    assert got == {5: 3, 6: None}


def test_counts_equal_correlated_subquery_form(spark, sf_dir):
    """The left-join-to-aggregate form equals the correlated scalar subquery it replaces."""
    from tabulon.sources.tables import read_table
    from tests.oracle import rows_of

    c = read_table(spark, sf_dir, "customer")
    o = read_table(spark, sf_dir, "orders").where("o_orderkey % 3 = 0")
    correlated = spark.sql(
        "SELECT c_custkey AS customer_id, "
        "(SELECT count(*) FROM {o} WHERE o_custkey = c_custkey) AS order_count FROM {c}",
        c=c, o=o)
    joined = sl.orders_per_customer(
        c.selectExpr("c_custkey AS customer_id"),
        o.selectExpr("o_orderkey AS order_id", "o_custkey AS customer_id", "o_orderdate AS order_date"))
    assert rows_of(joined) == rows_of(correlated)


def test_value_filter_equals_having_form(spark, sf_dir):
    """Filtering a derived table equals HAVING on the grouped lines."""
    from tests.oracle import rows_of

    got = jobs.customer_value_over(spark, sf_dir, 1997, 15000000)
    lines, orders, products = jobs.lines(spark, sf_dir), jobs.orders(spark, sf_dir), jobs.products(spark, sf_dir)
    having = spark.sql(
        "SELECT o.customer_id, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS order_value "
        "FROM {l} l JOIN {o} o ON l.order_id = o.order_id JOIN {p} p ON l.product_id = p.product_id "
        "WHERE year(o.order_date) = 1997 GROUP BY o.customer_id "
        "HAVING sum(l.unit_price * l.quantity) > 15000000",
        l=lines, o=orders, p=products)
    assert rows_of(got) == rows_of(having)
