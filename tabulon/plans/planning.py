"""Planning reports: retention, baskets, stock run-out, daily profit and zip code clean-up.

Every report first reduces its large table to one row per day, order or customer, so that joins
and windows see only small frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import money, shift_hours
from tabulon.plans.restaurant import item_unit_cost


def delivery_zip_cleanup(addresses: DataFrame) -> DataFrame:
    """Addresses whose zip code has edge spaces or leading zeros, with the clean code.

    ``city_addresses`` counts such addresses in the same city, as it is spelled.
    """
    bare = F.regexp_replace("delivery_zipcode", r"^\s+|\s+$", "")
    clean = F.when(bare.rlike("^[0-9]+$"), F.regexp_replace(bare, "^0+([0-9])", "$1")).otherwise(bare)
    dirty = addresses.select("add_id", "delivery_city", "delivery_zipcode", clean.alias("clean_zipcode")).where(
        F.col("delivery_zipcode") != F.col("clean_zipcode")
    )
    cities = dirty.groupBy(F.col("delivery_city").alias("city")).agg(F.count(F.lit(1)).alias("city_addresses"))
    return dirty.join(cities, F.col("delivery_city").eqNullSafe(F.col("city"))).drop("city")


DELIVERY_ZIP_CLEANUP_SQL = r"""
WITH bare AS (SELECT *, regexp_replace(delivery_zipcode, '^\s+|\s+$', '', 'g') AS b FROM delivery_addresses),
clean AS (SELECT *, CASE WHEN regexp_full_match(b, '[0-9]+') THEN regexp_replace(b, '^0+([0-9])', '\1') ELSE b END
          AS clean_zipcode FROM bare)
SELECT add_id, delivery_city, delivery_zipcode, clean_zipcode,
       count(*) OVER (PARTITION BY delivery_city)::BIGINT AS city_addresses
FROM clean WHERE delivery_zipcode <> clean_zipcode
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers of each starting month that order again in each later month.

    A customer's months are gathered as one small set, so orders are shuffled once.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    customers = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = (
        customers.select(F.array_min("months").alias("start"), F.explode("months").alias("month"))
        .groupBy("start", (F.col("month") - F.col("start")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("start"))
    return active.withColumn("cohort_customers", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS start FROM o GROUP BY customer_id),
n AS (SELECT start, count(*) AS size FROM c GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort_month, date_diff('month', start, m)::INT AS months_since,
       size::BIGINT AS cohort_customers, count(*)::BIGINT AS active_customers, count(*) / size AS retention
FROM o JOIN c USING (customer_id) JOIN n USING (start) GROUP BY start, m, size
"""


def items_bought_together(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of menu items in one order, with how much more often than by chance.

    Orders with the same set of items are counted first. A set is no larger than the menu, and
    pairs are formed once per different set, not once per order.
    """
    menu = items.select("item_id", F.col("item_id").alias("known"))
    orders = lines.where(F.col("order_id").isNotNull()).join(menu, "item_id", "left").groupBy("order_id")
    baskets = orders.agg(F.array_sort(F.collect_set("known")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("basket").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("orders"))
    first = baskets.select("basket", "n", F.posexplode("basket").alias("at", "item_a"))
    pairs = (
        first.select("n", "item_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("item_b"))
        .groupBy("item_a", "item_b").agg(F.sum("n").alias("orders_together"))
    )
    total = baskets.agg(F.sum("n").alias("total")).scalar()
    a, b, both = F.col("orders_a").cast("double"), F.col("orders_b").cast("double"), F.col("orders_together")
    return (
        pairs.join(single.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
        .join(single.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
        .select("item_a", "item_b", "orders_together", (both / a).alias("share_of_a"), (both / b).alias("share_of_b"), (both * total / (a * b)).alias("lift"))
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT order_id, item_id FROM pos_order_lines
           WHERE order_id IS NOT NULL AND item_id IN (SELECT item_id FROM menu_items)),
s AS (SELECT item_id, count(*) AS n FROM o GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n
      FROM o x JOIN o y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, p.n::BIGINT AS orders_together, p.n / a.n AS share_of_a, p.n / b.n AS share_of_b,
       p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM pos_order_lines) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN s a ON a.item_id = item_a JOIN s b ON b.item_id = item_b
"""


def stock_runout_dates(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame, stock: DataFrame
) -> DataFrame:
    """The first day by whose end each stocked ingredient is used up; NULL when it lasts."""
    packs = stock.groupBy(F.col("item_id").alias("ing_id")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("packs"))
    held = ingredients.join(packs, "ing_id").select("ing_id", "ing_name", (F.col("ing_weight") * F.col("packs")).cast("bigint").alias("stock_weight"))
    daily = lines.where(F.col("created_at").isNotNull()).groupBy("item_id", F.to_date("created_at").alias("day")).agg(F.sum("quantity").alias("units"))
    used = (
        daily.join(items.select("item_id", F.col("sku").alias("recipe_id")), "item_id")
        .join(recipes.select("recipe_id", "ing_id", "quantity"), "recipe_id")
        .groupBy("ing_id", "day").agg(F.sum(F.col("units") * F.col("quantity")).alias("used"))
    )
    so_far = F.sum("used").over(Window.partitionBy("ing_id").orderBy("day"))
    return (
        held.join(used.withColumn("so_far", so_far), "ing_id", "left")
        .groupBy("ing_id", "ing_name", "stock_weight")
        .agg(
            F.coalesce(F.sum("used"), F.lit(0)).cast("bigint").alias("used_weight"),
            F.min(F.when(F.col("so_far") > F.col("stock_weight"), F.col("day"))).alias("runout_date"),
        )
    )


STOCK_RUNOUT_DATES_SQL = """
WITH h AS (SELECT i.ing_id, i.ing_name, (i.ing_weight * coalesce(sum(s.quantity), 0))::BIGINT AS stock_weight
           FROM ingredients i JOIN stock_counts s ON s.item_id = i.ing_id GROUP BY i.ing_id, i.ing_name, i.ing_weight),
u AS (SELECT r.ing_id, o.created_at::DATE AS day, sum(o.quantity * r.quantity) AS used
      FROM pos_order_lines o JOIN menu_items m ON o.item_id = m.item_id JOIN recipe_lines r ON r.recipe_id = m.sku
      WHERE o.created_at IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(used) OVER (PARTITION BY ing_id ORDER BY day) AS so_far FROM u)
SELECT h.ing_id, h.ing_name, h.stock_weight, coalesce(sum(c.used), 0)::BIGINT AS used_weight,
       min(c.day) FILTER (WHERE c.so_far > h.stock_weight) AS runout_date
FROM h LEFT JOIN c ON c.ing_id = h.ing_id GROUP BY ALL
"""


def restaurant_daily_profit(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame, rota: DataFrame, employees: DataFrame
) -> DataFrame:
    """Orders, sales, ingredient cost, labour cost and profit of every day with orders or shifts."""
    dated = lines.where(F.col("created_at").isNotNull()).withColumn("date", F.to_date("created_at"))
    costs = item_unit_cost(items, recipes, ingredients).select("item_id", "unit_cost")
    sold = (
        dated.groupBy("date", "item_id").agg(F.sum("quantity").alias("units"))
        .join(items.select("item_id", "item_price"), "item_id", "left").join(costs, "item_id", "left")
        .groupBy("date").agg(F.sum(F.col("units") * F.col("item_price")).alias("sales"), F.sum(F.col("units") * F.col("unit_cost")).alias("ingredient_cost"))
    )
    orders = dated.groupBy("date").agg(F.count_distinct("order_id").alias("orders"))
    rates = employees.select(F.col("employee_id").alias("staff_id"), "hourly_rate")
    hours = shift_hours("start_time", "end_time")
    labour = (
        rota.where(F.col("date").isNotNull()).join(rates, "staff_id", "left").groupBy(F.to_date("date").alias("date"))
        .agg(F.sum(hours * F.col("hourly_rate").cast("double")).alias("labour_cost"))
    )
    none = F.lit(0)
    sales, food, work = money(F.coalesce("sales", none)), F.coalesce("ingredient_cost", none.cast("double")), F.coalesce("labour_cost", none.cast("double"))
    return sold.join(orders, "date").join(labour, "date", "full").select(
        "date", F.coalesce("orders", none).cast("bigint").alias("orders"), sales.alias("sales"),
        food.alias("ingredient_cost"), work.alias("labour_cost"), (sales.cast("double") - food - work).alias("profit"),
    )


RESTAURANT_DAILY_PROFIT_SQL = """
WITH r AS (SELECT r.recipe_id, sum(r.quantity * n.ing_price::DOUBLE / n.ing_weight) AS cost
           FROM recipe_lines r JOIN ingredients n USING (ing_id) WHERE n.ing_weight <> 0 GROUP BY 1),
s AS (SELECT o.created_at::DATE AS date, count(DISTINCT o.order_id) AS orders, sum(o.quantity * m.item_price) AS sales,
             sum(o.quantity * r.cost) AS food
      FROM pos_order_lines o LEFT JOIN menu_items m ON m.item_id = o.item_id LEFT JOIN r ON r.recipe_id = m.sku
      WHERE o.created_at IS NOT NULL GROUP BY 1),
t AS (SELECT date::DATE AS date, hourly_rate::DOUBLE AS rate,
             date_diff('second', start_time::TIME, end_time::TIME) / 3600.0 AS h
      FROM staff_rota LEFT JOIN employees ON employee_id = staff_id WHERE date IS NOT NULL),
w AS (SELECT date, sum((CASE WHEN h <= 0 THEN h + 24 ELSE h END) * rate) AS work FROM t GROUP BY 1)
SELECT date, coalesce(orders, 0)::BIGINT AS orders, coalesce(sales, 0)::DECIMAL(38,2) AS sales,
       coalesce(food, 0)::DOUBLE AS ingredient_cost, coalesce(work, 0)::DOUBLE AS labour_cost,
       coalesce(sales, 0)::DOUBLE - coalesce(food, 0) - coalesce(work, 0) AS profit
FROM s FULL JOIN w USING (date)
"""
