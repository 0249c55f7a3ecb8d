"""Retail reports over web orders: filters, shipping mix, city and state context, loyalty.

Input ``orders`` has ``order_id, customer_id, order_date, shipping_mode, delivery_city,
delivery_state``. Texts compare exactly (case, spaces and Unicode form matter) and repeated
rows count again, as the order feed delivers them.

Plan shape: every count is a partial (map-side) aggregate before its shuffle, so a hot state or
customer never lands whole in one task. Per-row context (a city's order count on each order)
is computed as an aggregate joined back on the key, not as a window over the raw rows: a window
would put every order of the largest state into one task, while the join back is broadcast or
split by adaptive skew handling. Shares come from the finest aggregate the report needs; the
state totals are windows over that aggregate, which has one row per (state, mode).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.functions.columns import as_date, percent_1dp, share_percent_text, text_key, year_month
from tabulon.operators.ranking import ranked
from tabulon.session import ensure_checkpoint_dir

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "shipping_mode", "delivery_city", "delivery_state",
)


def orders_in_state(orders: DataFrame, state: str = "California") -> DataFrame:
    """All orders delivered to one state (exact match; NULL states never match)."""
    return orders.where(F.col("delivery_state") == state)


ORDERS_IN_STATE_SQL = "SELECT * FROM shop_orders WHERE delivery_state = 'California'"


def orders_compound_filter(
    orders: DataFrame,
    id_below: int = 50,
    city: str = "Los Angeles",
    before: str = "2020-01-01",
) -> DataFrame:
    """Orders of low-numbered customers in one city, or placed before a cut-off date.

    SQL three-valued logic: a NULL customer or city keeps the row only through the date test.
    """
    low_in_city = (F.col("customer_id") < id_below) & (F.col("delivery_city") == city)
    return orders.where(low_in_city | (F.col("order_date") < F.lit(as_date(before))))


ORDERS_COMPOUND_FILTER_SQL = """
SELECT * FROM shop_orders
WHERE (customer_id < 50 AND delivery_city = 'Los Angeles') OR order_date < DATE '2020-01-01'
"""


def shipping_mode_counts(orders: DataFrame, city: str = "Los Angeles") -> DataFrame:
    """Orders and distinct customers per shipping mode in one city."""
    return (
        orders.where(F.col("delivery_city") == city)
        .groupBy("shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("nr_of_orders"),
            F.count_distinct("customer_id").alias("nr_of_customers"),
        )
    )


SHIPPING_MODE_COUNTS_SQL = """
SELECT shipping_mode, count(*)::BIGINT AS nr_of_orders,
       count(DISTINCT customer_id)::BIGINT AS nr_of_customers
FROM shop_orders WHERE delivery_city = 'Los Angeles' GROUP BY shipping_mode
"""


def state_order_span(orders: DataFrame) -> DataFrame:
    """Latest and earliest order date per delivery state (NULL state one row)."""
    return orders.groupBy("delivery_state").agg(
        F.max("order_date").alias("last_order"), F.min("order_date").alias("first_order")
    )


STATE_ORDER_SPAN_SQL = """
SELECT delivery_state, max(order_date) AS last_order, min(order_date) AS first_order
FROM shop_orders GROUP BY delivery_state
"""


def mid_volume_cities(orders: DataFrame, lo: int = 5, hi: int = 200) -> DataFrame:
    """Cities whose order count lies in ``[lo, hi]``, busiest by distinct customers first.

    A city is its name alone, across states.
    """
    return (
        orders.groupBy("delivery_city")
        .agg(
            F.count_distinct("customer_id").alias("nr_of_customers"),
            F.count(F.lit(1)).alias("nr_of_orders"),
        )
        .where(F.col("nr_of_orders").between(lo, hi))
        .orderBy(F.col("nr_of_customers").desc())
    )


MID_VOLUME_CITIES_SQL = """
SELECT delivery_city, count(DISTINCT customer_id)::BIGINT AS nr_of_customers,
       count(*)::BIGINT AS nr_of_orders
FROM shop_orders GROUP BY delivery_city HAVING count(*) BETWEEN 5 AND 200
ORDER BY nr_of_customers DESC
"""


def _pair_counts(orders: DataFrame) -> DataFrame:
    """Order count per (state, mode), NULL states included."""
    return orders.groupBy("delivery_state", "shipping_mode").agg(F.count(F.lit(1)).alias("n"))


def _state_mode_counts(orders: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Order count per (state, mode) for non-NULL states, with the state's total beside it."""
    p = (pairs if pairs is not None else _pair_counts(orders)).where(
        F.col("delivery_state").isNotNull()
    )
    return p.withColumn("n_state", F.sum("n").over(Window.partitionBy("delivery_state")))


def _big_states(orders: DataFrame, customers_over: int) -> DataFrame:
    """States whose rows carry more than ``customers_over`` distinct non-NULL customers."""
    return (
        orders.where(F.col("delivery_state").isNotNull())
        .groupBy("delivery_state")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where(F.col("customers") > customers_over)
        .select("delivery_state")
    )


def shipping_share(orders: DataFrame) -> DataFrame:
    """Each shipping mode's share of its state's orders as text like ``'57.00 %'``.

    The share is rounded to two places before it is multiplied by 100, so it is always a
    whole percent. Sorted by state, then mode.
    """
    return (
        _state_mode_counts(orders)
        .select(
            "delivery_state",
            "shipping_mode",
            F.col("n_state").alias("nr_of_orders_ds"),
            F.col("n").alias("nr_of_orders"),
            share_percent_text(F.col("n"), F.col("n_state")).alias("ds_ratio_percent"),
        )
        .orderBy("delivery_state", "shipping_mode")
    )


_SHARE_SQL = """
WITH sm AS (
  SELECT delivery_state, shipping_mode, count(*) AS n FROM shop_orders
  WHERE delivery_state IS NOT NULL GROUP BY ALL),
st AS (SELECT delivery_state, sum(n) AS n_state FROM sm GROUP BY ALL)
SELECT sm.delivery_state, sm.shipping_mode, st.n_state::BIGINT AS nr_of_orders_ds,
       sm.n::BIGINT AS nr_of_orders,
       printf('%d.00 %%', ((200 * sm.n + st.n_state) // (2 * st.n_state))::BIGINT)
         AS ds_ratio_percent
FROM sm JOIN st ON sm.delivery_state = st.delivery_state
"""

SHIPPING_SHARE_SQL = _SHARE_SQL + " ORDER BY 1, 2"


def shipping_share_big_states(orders: DataFrame, customers_over: int = 100) -> DataFrame:
    """``shipping_share`` restricted to states with more than ``customers_over`` customers."""
    big = _big_states(orders, customers_over)
    return shipping_share(orders).join(big, "delivery_state", "left_semi").orderBy(
        "delivery_state", "shipping_mode"
    )


SHIPPING_SHARE_BIG_STATES_SQL = _SHARE_SQL + """
WHERE sm.delivery_state IN (
  SELECT delivery_state FROM shop_orders WHERE delivery_state IS NOT NULL
  GROUP BY delivery_state HAVING count(DISTINCT customer_id) > 100)
ORDER BY 1, 2
"""


def shipping_share_with_totals(orders: DataFrame, customers_over: int = 100) -> DataFrame:
    """Per (state, mode) counts with state and grand totals and a one-decimal percent share.

    ``total_orders`` counts every order, including NULL and filtered-out states; it is summed
    from the same (state, mode) aggregate, so the orders are scanned once for the counts and
    once for the distinct customers. The total is attached as a
    scalar subquery, evaluated once.
    """
    pairs = _pair_counts(orders)
    total = pairs.agg(F.sum("n").cast("bigint")).scalar()
    big = _big_states(orders, customers_over)
    return (
        _state_mode_counts(orders, pairs)
        .join(big, "delivery_state", "left_semi")
        .select(
            "delivery_state",
            "shipping_mode",
            F.col("n").alias("orders_ds_sm"),
            F.col("n_state").alias("orders_ds"),
            total.alias("total_orders"),
            percent_1dp(F.col("n"), F.col("n_state")).alias("ds_ratio_percent"),
        )
    )


SHIPPING_SHARE_WITH_TOTALS_SQL = """
WITH sm AS (
  SELECT delivery_state, shipping_mode, count(*) AS n FROM shop_orders
  WHERE delivery_state IS NOT NULL GROUP BY ALL),
st AS (SELECT delivery_state, sum(n) AS n_state FROM sm GROUP BY ALL),
big AS (SELECT delivery_state FROM shop_orders WHERE delivery_state IS NOT NULL
        GROUP BY delivery_state HAVING count(DISTINCT customer_id) > 100),
tot AS (SELECT count(*) AS total_orders FROM shop_orders)
SELECT sm.delivery_state, sm.shipping_mode, sm.n::BIGINT AS orders_ds_sm,
       st.n_state::BIGINT AS orders_ds, tot.total_orders::BIGINT AS total_orders,
       (((2000 * sm.n + st.n_state) // (2 * st.n_state)) / 10)::DECIMAL(5,1) AS ds_ratio_percent
FROM sm JOIN st ON sm.delivery_state = st.delivery_state
JOIN big ON sm.delivery_state = big.delivery_state CROSS JOIN tot
"""


def order_context(orders: DataFrame) -> DataFrame:
    """Every order with its city's order count and its state's first order date.

    Both figures come from one aggregate per (city, state), which is small: the city count is
    a window sum over it by city and the first date a window minimum by state. Orders then
    join that aggregate once, null-safely, because NULL cities and states form groups too.
    """
    pairs = orders.groupBy("delivery_city", "delivery_state").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_date").alias("first")
    )
    context = pairs.select(
        F.col("delivery_city").alias("c_city"),
        F.col("delivery_state").alias("c_state"),
        F.sum("n").over(Window.partitionBy("delivery_city")).alias("city_orders"),
        F.min("first").over(Window.partitionBy("delivery_state")).alias("first_state_order"),
    )
    o = orders.select("order_id", "order_date", "delivery_city", "delivery_state")
    key = o["delivery_city"].eqNullSafe(context["c_city"]) & o["delivery_state"].eqNullSafe(
        context["c_state"]
    )
    return o.join(context, key).select(
        "order_id", "order_date", "delivery_city", "delivery_state", "city_orders",
        "first_state_order",
    )


ORDER_CONTEXT_SQL = """
SELECT order_id, order_date, delivery_city, delivery_state,
       count(*) OVER (PARTITION BY delivery_city)::BIGINT AS city_orders,
       min(order_date) OVER (PARTITION BY delivery_state) AS first_state_order
FROM shop_orders
"""


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def customer_segments(orders: DataFrame) -> DataFrame:
    """Order count per customer and its loyalty segment.

    1 order is New, 2-4 Regular, 5-9 Loyal, 10 or more Very Loyal. NULL customers form one row.
    """
    n = F.col("orders")
    segment = (
        F.when(n == 1, "New")
        .when(n.between(2, 4), "Regular")
        .when(n.between(5, 9), "Loyal")
        .otherwise("Very Loyal")
    )
    return _orders_per_customer(orders).withColumn("customer_type", segment)


CUSTOMER_SEGMENTS_SQL = """
SELECT customer_id, count(*)::BIGINT AS orders,
       CASE WHEN count(*) = 1 THEN 'New' WHEN count(*) BETWEEN 2 AND 4 THEN 'Regular'
            WHEN count(*) BETWEEN 5 AND 9 THEN 'Loyal' ELSE 'Very Loyal' END AS customer_type
FROM shop_orders GROUP BY customer_id
"""


def order_count_histogram(orders: DataFrame) -> DataFrame:
    """Percent of customers having each number of orders, one decimal place.

    The NULL-customer group contributes its count value but no customer. The customer total
    is a scalar subquery over the per-customer counts, evaluated once.
    """
    per = _orders_per_customer(orders)
    hist = per.groupBy("orders").agg(F.count("customer_id").alias("customers"))
    total = per.agg(F.count("customer_id")).scalar()
    return hist.select(
        "orders",
        F.coalesce(percent_1dp(F.col("customers"), total), F.lit(0).cast("decimal(5,1)"))
        .alias("prc_distribution_of_customers"),
    )


ORDER_COUNT_HISTOGRAM_SQL = """
WITH per AS (SELECT customer_id, count(*) AS orders FROM shop_orders GROUP BY customer_id),
tot AS (SELECT count(customer_id) AS total FROM per)
SELECT orders::BIGINT AS orders,
       coalesce((((2000 * count(customer_id) + total) // (2 * total)) / 10)::DECIMAL(5,1), 0)
         ::DECIMAL(5,1) AS prc_distribution_of_customers
FROM per CROSS JOIN tot GROUP BY orders, total
"""


def orders_until_now(orders: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Orders dated on or before the date of ``now`` (default: the local clock at call time)."""
    today = (now or _dt.datetime.now()).date()
    return orders.where(F.col("order_date") <= F.lit(today))


def approx_customers_per_mode(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog++ distinct customers per (state, mode)."""
    return orders.groupBy("delivery_state", "shipping_mode").agg(
        F.count(F.lit(1)).alias("nr_of_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def total_product_price(products: DataFrame) -> DataFrame:
    """Sum of all product prices, one row (NULL when there is no price)."""
    return products.agg(F.sum("product_price").cast("decimal(38,2)").alias("total_price"))


def product_group_prices(products: DataFrame) -> DataFrame:
    """Total, mean, lowest and highest price per product group, money rounded to cents.

    The mean is the exact quotient of the decimal sum and the count, rounded half up once.
    """
    exact_mean = F.try_divide(
        F.sum("product_price").cast("decimal(22,2)"), F.count("product_price").cast("decimal(12,0)")
    )
    return products.groupBy("group_id").agg(
        F.sum("product_price").cast("decimal(38,2)").alias("total_price"),
        F.round(exact_mean, 2).cast("decimal(38,2)").alias("avg_price"),
        F.min("product_price").cast("decimal(12,2)").alias("min_price"),
        F.max("product_price").cast("decimal(12,2)").alias("max_price"),
    )


def returns_with_customer(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Every returned order with its customer; NULL customer when the order is unknown.

    ``orders`` has ``order_id, customer_id``; ``returns`` has ``order_id, next_order_free``.
    Written as a left join from the returns (the right join from orders, turned around).
    """
    o = orders.select(F.col("order_id").alias("o_id"), "customer_id")
    return returns.join(o, returns["order_id"] == o["o_id"], "left").select(
        "customer_id", "order_id", "next_order_free"
    )


def _forecast_ranking(forecast: DataFrame, partitions: int | None) -> DataFrame:
    return ranked(
        forecast,
        [("cost_forecast", False)],
        ["cost_forecast_id"],
        {
            "row_number_ranking": ("row_number", 0),
            "rank_ranking": ("rank", 1),
            "dense_rank_ranking": ("dense_rank", 1),
        },
        partitions,
        rank_type="int",
    )


def forecast_ranks(forecast: DataFrame, partitions: int | None = None) -> DataFrame:
    """Row number, rank and dense rank of every cost forecast, largest first.

    ``forecast`` has ``cost_forecast_id`` (unique), ``cost_forecast`` and ``cost_year``. Row
    numbers break ties by id. The ranking is distributed over ``partitions`` value ranges
    instead of one task (see ``tabulon.operators.ranking``).
    """
    return _forecast_ranking(
        forecast.select("cost_forecast_id", "cost_forecast"), partitions
    )


def forecast_ranks_by_year(forecast: DataFrame, partitions: int | None = None) -> DataFrame:
    """Global forecast ranks plus each forecast's rank within its year.

    Two range-partitioned passes: the first orders by value, the second by (year, value) and
    carries the first pass's columns along, so no join is needed between them. The first
    pass is checkpointed to the shared folder: the second pass's range sampling, statistics
    and output would otherwise each recompute it, and the checkpoint also cuts the lineage a
    lost executor would have to replay.
    """
    ensure_checkpoint_dir(forecast.sparkSession)
    overall = _forecast_ranking(
        forecast.select("cost_forecast_id", "cost_forecast", "cost_year"), partitions
    ).checkpoint()
    by_year = ranked(
        overall,
        [("cost_year", True), ("cost_forecast", False)],
        ["cost_forecast_id"],
        {"year_rank": ("group_rank", 2)},
        partitions,
        rank_type="int",
    )
    return by_year.select(
        "cost_forecast_id",
        "cost_forecast",
        F.make_date(F.col("cost_year"), F.lit(1), F.lit(1)).alias("cost_date"),
        "row_number_ranking",
        "rank_ranking",
        "dense_rank_ranking",
        "year_rank",
    )


def city_name_variants(orders: DataFrame) -> DataFrame:
    """Delivery cities of one state whose spellings differ only in Unicode form, case or spaces.

    One row per spelling in such a group: ``delivery_state, city_key`` (the normalised name),
    ``delivery_city`` as stored and its ``orders``. Spellings are first reduced to one row per
    (state, city) with their order count, so the normalisation runs once per distinct spelling.
    """
    spellings = (
        orders.where(F.col("delivery_city").isNotNull())
        .groupBy("delivery_state", "delivery_city")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("city_key", text_key("delivery_city"))
    )
    state_key = Window.partitionBy("delivery_state", "city_key")
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(state_key))
        .where(F.col("spellings") > 1)
        .select("delivery_state", "city_key", "delivery_city", "orders")
    )


def customer_month_summary(orders: DataFrame) -> DataFrame:
    """Customers per state and month, split by the month of their previous order in that state.

    This tells the exact number of distinct customers of any period: someone counts in the first month of the
    period with an order, which is the one whose ``previous_month`` lies before the period. The
    table grows with the number of months, not with orders or customers. Months in which no
    customer is known have a row with 0.
    """
    months = orders.select("delivery_state", "customer_id", year_month("order_date").alias("month")).distinct()
    own = Window.partitionBy("delivery_state", "customer_id").orderBy("month")
    return (
        months.withColumn("previous_month", F.lag("month").over(own))
        .groupBy("delivery_state", "month", "previous_month").agg(F.count("customer_id").alias("customers"))
    )


def customers_any_period(summary: DataFrame) -> DataFrame:
    """Distinct customers per state for every run of months, from ``customer_month_summary`` alone."""
    begins = summary.select(F.col("delivery_state").alias("state"), F.col("month").alias("from_month")).distinct()
    within = F.col("delivery_state").eqNullSafe(F.col("state")) & (F.col("month") >= F.col("from_month"))
    new = F.when(F.col("previous_month").isNull() | (F.col("previous_month") < F.col("from_month")), F.col("customers"))
    monthly = summary.join(begins, within).groupBy("delivery_state", "from_month", "month").agg(F.coalesce(F.sum(new), F.lit(0)).alias("new"))
    so_far = Window.partitionBy("delivery_state", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("delivery_state", "from_month", F.col("month").alias("to_month"), F.sum("new").over(so_far).alias("customers"))


CUSTOMERS_ANY_PERIOD_SQL = """
WITH o AS (SELECT DISTINCT delivery_state AS s, customer_id AS c, strftime(order_date, '%Y-%m') AS m FROM shop_orders),
months AS (SELECT DISTINCT s, m FROM o)
SELECT a.s AS delivery_state, a.m AS from_month, b.m AS to_month, count(DISTINCT o.c) AS customers
FROM months a JOIN months b ON a.s IS NOT DISTINCT FROM b.s AND a.m <= b.m
JOIN o ON o.s IS NOT DISTINCT FROM a.s AND o.m BETWEEN a.m AND b.m
GROUP BY ALL
"""
