"""Restaurant reports: sales, recipe costing, stock, labour and till-line checks.

Inputs: till lines (``pos_order_lines``), ``menu_items``, ``recipe_lines``, ``ingredients``,
``stock_counts`` (whose ``item_id`` holds an ingredient id), ``delivery_addresses``,
``staff_rota`` and ``employees``. Ids are compared exactly: ``'IT_001'`` and ``' it_002'``
match no menu item. Repeated till lines count again; NULL quantities are ignored.

Plan shape: till lines are the only large input. Units are summed per item (a partial,
map-side aggregate that also absorbs the item holding a tenth of all lines) before the bill
of materials fans each item out to its recipe lines, so the recipe and ingredient joins see one
row per item instead of one per till line. Menu, recipes, ingredients and stock are small,
fixed-size tables that Spark broadcasts by its size check. Addresses grow with the business;
their join is left to the planner, with adaptive execution splitting the NULL-address skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import clock_seconds, money, ratio, shift_hours, year_month
from tabulon.operators.quality import audit
from tabulon.sources.tables import CONSTRAINTS, column_names


def order_activity(lines: DataFrame, items: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every till line with its menu item and delivery address (NULLs when unmatched).

    Lines without an address id stay out of the address join, which would gather them all in one task.
    """
    menu = items.select("item_id", "item_price", "item_cat", "item_name")
    named = lines.join(menu, "item_id", "left")
    return (
        named.where("add_id IS NOT NULL")
        .join(addresses, "add_id", "left")
        .unionByName(named.where("add_id IS NULL"), allowMissingColumns=True)
        .select(
            "order_id", "item_price", "quantity", "item_cat", "item_name", "created_at",
            "delivery_address1", "delivery_address2", "delivery_city", "delivery_zipcode",
            "delivery",
        )
    )


ORDER_ACTIVITY_SQL = """
SELECT o.order_id, i.item_price, o.quantity, i.item_cat, i.item_name, o.created_at,
       a.delivery_address1, a.delivery_address2, a.delivery_city, a.delivery_zipcode, o.delivery
FROM pos_order_lines o
LEFT JOIN menu_items i ON o.item_id = i.item_id
LEFT JOIN delivery_addresses a ON o.add_id = a.add_id
"""


def _units_per_item(lines: DataFrame, *extra: str) -> DataFrame:
    return lines.groupBy("item_id", *extra).agg(F.sum("quantity").alias("units"))


def _unit_cost(price: str = "ing_price", weight: str = "ing_weight") -> F.Column:
    """Pack price divided by pack weight, as a double; NULL for a zero weight."""
    return ratio(F.col(price), F.col(weight))


def ingredient_cost(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Ordered weight and cost of every ingredient of every ordered item.

    Grouped by (item, sku, name, ingredient, recipe quantity, ingredient name, weight, price),
    so a recipe line stored twice doubles ``order_quantity``. Unknown items and items without
    a recipe keep one row with NULL ingredient columns.
    """
    rec = recipes.select("recipe_id", "ing_id", F.col("quantity").alias("recipe_quantity"))
    ing = ingredients.select("ing_id", "ing_name", "ing_weight", "ing_price")
    fanned = (
        _units_per_item(lines)
        .join(items.select("item_id", "sku", "item_name"), "item_id", "left")
        .join(rec, F.col("sku") == F.col("recipe_id"), "left")
        .join(ing, "ing_id", "left")
    )
    keys = ["item_id", "sku", "item_name", "ing_id", "recipe_quantity", "ing_name", "ing_weight",
            "ing_price"]
    grouped = fanned.groupBy(*keys).agg(F.sum("units").alias("order_quantity"))
    weight = (F.col("order_quantity") * F.col("recipe_quantity")).cast("bigint")
    return grouped.select(
        "item_name", "ing_id", "ing_name",
        F.col("order_quantity").cast("bigint").alias("order_quantity"),
        "recipe_quantity",
        weight.alias("ordered_weight"),
        _unit_cost().alias("unit_cost"),
        (weight * _unit_cost()).alias("ingredient_cost"),
    )


INGREDIENT_COST_SQL = """
WITH g AS (
  SELECT o.item_id, i.sku, i.item_name, r.ing_id, r.quantity AS recipe_quantity, n.ing_name,
         n.ing_weight, n.ing_price, sum(o.quantity) AS order_quantity
  FROM pos_order_lines o
  LEFT JOIN menu_items i ON o.item_id = i.item_id
  LEFT JOIN recipe_lines r ON i.sku = r.recipe_id
  LEFT JOIN ingredients n ON r.ing_id = n.ing_id
  GROUP BY ALL)
SELECT item_name, ing_id, ing_name, order_quantity::BIGINT AS order_quantity, recipe_quantity,
       (order_quantity * recipe_quantity)::BIGINT AS ordered_weight,
       CASE WHEN ing_weight = 0 THEN NULL ELSE ing_price::DOUBLE / ing_weight END AS unit_cost,
       (order_quantity * recipe_quantity)::BIGINT
         * CASE WHEN ing_weight = 0 THEN NULL ELSE ing_price::DOUBLE / ing_weight END
         AS ingredient_cost
FROM g
"""


def ingredient_usage(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, *extra: str, keep_unmatched: bool = True
) -> DataFrame:
    """Ordered weight (units x recipe quantity) per ingredient id and ``extra`` keys.

    With ``keep_unmatched`` the lines whose item has no recipe line form one group with a NULL
    ingredient id; otherwise they drop out.
    """
    return usage_from_units(_units_per_item(lines, *extra), items, recipes, *extra,
                            keep_unmatched=keep_unmatched)


def usage_from_units(
    units: DataFrame, items: DataFrame, recipes: DataFrame, *extra: str,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Ordered weight per ingredient from ``units`` (``item_id``, ``extra`` keys, ``units``)."""
    how = "left" if keep_unmatched else "inner"
    rec = recipes.select("recipe_id", "ing_id", F.col("quantity").alias("recipe_quantity"))
    fanned = (
        units
        .join(items.select("item_id", "sku"), "item_id", how)
        .join(rec, F.col("sku") == F.col("recipe_id"), how)
    )
    return fanned.groupBy(*extra, "ing_id").agg(
        F.sum(F.col("units") * F.col("recipe_quantity")).cast("bigint").alias("ordered_weight")
    )


def stock_remaining(
    lines: DataFrame,
    items: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
    stock: DataFrame,
) -> DataFrame:
    """Stock weight held, weight used by all orders, and what remains, per used ingredient.

    One row per used ingredient and stock row: two stock rows give two rows, none gives NULL
    stock. The remainder may be negative.
    """
    used = ingredient_usage(lines, items, recipes)
    return usage_against_stock(used, ingredients, stock)


def usage_against_stock(used: DataFrame, ingredients: DataFrame, stock: DataFrame) -> DataFrame:
    """Join ordered weight per ingredient to ingredient pack weights and stock rows."""
    ing = ingredients.select("ing_id", "ing_name", "ing_weight")
    held = stock.select(F.col("item_id").alias("stock_ing_id"), F.col("quantity").alias("packs"))
    total = F.col("ing_weight").cast("bigint") * F.col("packs").cast("bigint")
    return (
        used.join(ing, "ing_id", "left")
        .join(held, F.col("ing_id") == F.col("stock_ing_id"), "left")
        .select(
            "ing_name",
            "ordered_weight",
            total.alias("total_inv_weight"),
            (total - F.col("ordered_weight")).alias("remaining_weight"),
        )
    )


STOCK_REMAINING_SQL = """
WITH used AS (
  SELECT r.ing_id, sum(u.units * r.quantity)::BIGINT AS ordered_weight
  FROM (SELECT item_id, sum(quantity) AS units FROM pos_order_lines GROUP BY item_id) u
  LEFT JOIN menu_items i ON u.item_id = i.item_id
  LEFT JOIN recipe_lines r ON i.sku = r.recipe_id
  GROUP BY r.ing_id)
SELECT n.ing_name, used.ordered_weight,
       (n.ing_weight::BIGINT * s.quantity::BIGINT) AS total_inv_weight,
       (n.ing_weight::BIGINT * s.quantity::BIGINT) - used.ordered_weight AS remaining_weight
FROM used LEFT JOIN ingredients n ON used.ing_id = n.ing_id
LEFT JOIN stock_counts s ON used.ing_id = s.item_id
"""


def reorder_list(stock_rows: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Rows of ``stock_remaining`` to reorder.

    Little stock left (remaining below ``min_share`` of the stock held) or a named ingredient
    with no stock row at all. The share is compared exactly, as a decimal.
    """
    share = F.lit(Decimal(str(min_share)))
    low = F.col("remaining_weight") < share * F.col("total_inv_weight")
    unstocked = F.col("ing_name").isNotNull() & F.col("total_inv_weight").isNull()
    return stock_rows.where(low | unstocked)


REORDER_LIST_SQL = "SELECT * FROM (" + STOCK_REMAINING_SQL + """) s
WHERE remaining_weight < 0.25 * total_inv_weight
   OR (ing_name IS NOT NULL AND total_inv_weight IS NULL)
"""


def staff_roster(rota: DataFrame, employees: DataFrame) -> DataFrame:
    """Every rota entry with the worker's name and rate and the shift's clock times."""
    emp = employees.select(
        F.col("employee_id").alias("staff_id"), "first_name", "last_name", "hourly_rate"
    )
    return rota.join(emp, "staff_id", "left").select(
        "date", "first_name", "last_name", "hourly_rate", "start_time", "end_time"
    )


STAFF_ROSTER_SQL = """
SELECT r.date, e.first_name, e.last_name, e.hourly_rate, r.start_time, r.end_time
FROM staff_rota r LEFT JOIN employees e ON r.staff_id = e.employee_id
"""


def item_quantity_sold(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Units ordered per item id seen on the tills, with the menu name when known."""
    return name_units(_units_per_item(lines), items)


def name_units(units: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, item_name, order_quantity`` from units per item id and the menu."""
    return (
        units
        .join(items.select("item_id", "item_name"), "item_id", "left")
        .select("item_id", "item_name", F.col("units").cast("bigint").alias("order_quantity"))
    )


ITEM_QUANTITY_SOLD_SQL = """
SELECT o.item_id, i.item_name, sum(o.quantity)::BIGINT AS order_quantity
FROM pos_order_lines o LEFT JOIN menu_items i ON o.item_id = i.item_id
GROUP BY o.item_id, i.item_name
"""


def _recipe_costs(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient cost of one unit per recipe id; lines with unknown or zero-weight packs skip."""
    ing = ingredients.where(F.col("ing_weight") != 0).select("ing_id", "ing_price", "ing_weight")
    line_cost = F.col("quantity") * F.col("ing_price").cast("double") / F.col("ing_weight")
    return recipes.join(ing, "ing_id").groupBy("recipe_id").agg(F.sum(line_cost).alias("unit_cost"))


def item_unit_cost(items: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient cost of one unit of each menu item (NULL without a costed recipe line)."""
    costs = _recipe_costs(recipes, ingredients)
    return items.join(costs, items["sku"] == costs["recipe_id"], "left").select(
        "item_id", "item_name", "unit_cost"
    )


_UNIT_COST_SQL = """
SELECT i.item_id, i.item_name, c.unit_cost FROM menu_items i LEFT JOIN (
  SELECT r.recipe_id, sum(r.quantity * n.ing_price::DOUBLE / n.ing_weight) AS unit_cost
  FROM recipe_lines r JOIN ingredients n ON r.ing_id = n.ing_id
  WHERE n.ing_weight <> 0 GROUP BY r.recipe_id) c ON i.sku = c.recipe_id
"""
ITEM_UNIT_COST_SQL = _UNIT_COST_SQL


def item_revenue(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, units and sales value per item id sold (value NULL for ids not on the menu)."""
    per = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    menu = items.select("item_id", "item_name", "item_cat", "item_price")
    return per.join(menu, "item_id", "left").select(
        "item_id", "item_name", "item_cat", "lines", "units",
        money(F.col("units") * F.col("item_price")).alias("revenue"),
    )


ITEM_REVENUE_SQL = """
SELECT o.item_id, i.item_name, i.item_cat, count(*)::BIGINT AS lines,
       sum(o.quantity)::BIGINT AS units, sum(o.quantity * i.item_price)::DECIMAL(38,2) AS revenue
FROM pos_order_lines o LEFT JOIN menu_items i ON o.item_id = i.item_id
GROUP BY o.item_id, i.item_name, i.item_cat
"""


def item_margin(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Sales value, ingredient cost and gross margin per menu item."""
    units = _units_per_item(lines)
    costs = _recipe_costs(recipes, ingredients)
    u = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    revenue = u * F.col("item_price").cast("double")
    cost = u * F.col("unit_cost")
    return (
        items.join(units, "item_id", "left")
        .join(costs, items["sku"] == costs["recipe_id"], "left")
        .select(
            "item_id", "item_name", u.alias("units"), revenue.alias("revenue"), "unit_cost",
            cost.alias("ingredient_cost"), (revenue - cost).alias("margin"),
        )
    )


ITEM_MARGIN_SQL = """
WITH u AS (SELECT item_id, sum(quantity) AS units FROM pos_order_lines GROUP BY item_id),
c AS (SELECT r.recipe_id, sum(r.quantity * n.ing_price::DOUBLE / n.ing_weight) AS unit_cost
      FROM recipe_lines r JOIN ingredients n ON r.ing_id = n.ing_id
      WHERE n.ing_weight <> 0 GROUP BY r.recipe_id)
SELECT i.item_id, i.item_name, coalesce(u.units, 0)::BIGINT AS units,
       coalesce(u.units, 0) * i.item_price::DOUBLE AS revenue, c.unit_cost,
       coalesce(u.units, 0) * c.unit_cost AS ingredient_cost,
       coalesce(u.units, 0) * i.item_price::DOUBLE - coalesce(u.units, 0) * c.unit_cost AS margin
FROM menu_items i LEFT JOIN u ON i.item_id = u.item_id LEFT JOIN c ON i.sku = c.recipe_id
"""


def pos_order_value(lines: DataFrame, items: DataFrame) -> DataFrame:
    """One row per restaurant order: lines, units, value, time span, delivery flags, customer."""
    priced = lines.join(items.select("item_id", "item_price"), "item_id", "left")
    return priced.groupBy("order_id").agg(
        F.min("cust_id").alias("cust_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.coalesce(F.sum(F.col("quantity") * F.col("item_price")), F.lit(0))).alias(
            "order_value"
        ),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.bool_or("delivery").alias("is_delivery"),
        (F.bool_or("delivery") & F.bool_or(~F.col("delivery"))).alias("mixed_delivery"),
    )


POS_ORDER_VALUE_SQL = """
SELECT o.order_id, min(o.cust_id) AS cust_id, count(*)::BIGINT AS lines,
       sum(o.quantity)::BIGINT AS units,
       coalesce(sum(o.quantity * i.item_price), 0)::DECIMAL(38,2) AS order_value,
       min(o.created_at) AS first_created_at, max(o.created_at) AS last_created_at,
       bool_or(o.delivery) AS is_delivery,
       bool_or(o.delivery) AND bool_or(NOT o.delivery) AS mixed_delivery
FROM pos_order_lines o LEFT JOIN menu_items i ON o.item_id = i.item_id
GROUP BY o.order_id
"""


def delivery_city_orders(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Delivered orders, lines and units per delivery city as stored (NULL city one group).

    Lines are first reduced to one row per (address, order), so the address join sees
    orders, not lines.
    """
    per = (
        lines.where(F.col("delivery"))
        .groupBy("add_id", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    return (
        per.join(addresses.select("add_id", "delivery_city"), "add_id", "left")
        .groupBy("delivery_city")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )


DELIVERY_CITY_ORDERS_SQL = """
SELECT a.delivery_city, count(DISTINCT o.order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       sum(o.quantity)::BIGINT AS units
FROM pos_order_lines o LEFT JOIN delivery_addresses a ON o.add_id = a.add_id
WHERE o.delivery GROUP BY a.delivery_city
"""


def _hours(rota: DataFrame, *keys) -> DataFrame:
    return rota.groupBy(*keys).agg(F.sum(shift_hours("start_time", "end_time")).alias("hours"))


def labour_cost(rota: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours worked and labour cost per worker (NULL staff id one row)."""
    emp = employees.select(
        F.col("employee_id").alias("staff_id"), "first_name", "last_name", "hourly_rate"
    )
    return _hours(rota, "staff_id").join(emp, "staff_id", "left").select(
        "staff_id", "first_name", "last_name", "hours",
        (F.col("hours") * F.col("hourly_rate").cast("double")).alias("labour_cost"),
    )


_SHIFT_HOURS_SQL = """
  (CASE WHEN (epoch(end_time::TIME) - epoch(start_time::TIME)) <= 0
        THEN epoch(end_time::TIME) - epoch(start_time::TIME) + 86400
        ELSE epoch(end_time::TIME) - epoch(start_time::TIME) END) / 3600.0
"""

LABOUR_COST_SQL = f"""
WITH h AS (SELECT staff_id, sum({_SHIFT_HOURS_SQL})::DOUBLE AS hours FROM staff_rota GROUP BY staff_id)
SELECT h.staff_id, e.first_name, e.last_name, h.hours, h.hours * e.hourly_rate::DOUBLE AS labour_cost
FROM h LEFT JOIN employees e ON h.staff_id = e.employee_id
"""


def labour_cost_monthly(rota: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours and labour cost per worker and month of the rota date."""
    emp = employees.select(F.col("employee_id").alias("staff_id"), "hourly_rate")
    return (
        _hours(rota, year_month("date").alias("year_month"), "staff_id")
        .join(emp, "staff_id", "left")
        .select(
            "year_month", "staff_id", "hours",
            (F.col("hours") * F.col("hourly_rate").cast("double")).alias("labour_cost"),
        )
    )


LABOUR_COST_MONTHLY_SQL = f"""
WITH h AS (SELECT strftime(date, '%Y-%m') AS year_month, staff_id,
                  sum({_SHIFT_HOURS_SQL})::DOUBLE AS hours FROM staff_rota GROUP BY ALL)
SELECT h.year_month, h.staff_id, h.hours, h.hours * e.hourly_rate::DOUBLE AS labour_cost
FROM h LEFT JOIN employees e ON h.staff_id = e.employee_id
"""


def ingredient_usage_monthly(
    lines: DataFrame, items: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Weight and cost of each ingredient used per month (lines without recipe drop out)."""
    monthly = lines.withColumn("year_month", year_month("created_at"))
    used = ingredient_usage(monthly, items, recipes, "year_month", keep_unmatched=False)
    ing = ingredients.select("ing_id", "ing_price", "ing_weight")
    return used.join(ing, "ing_id", "left").select(
        "year_month", "ing_id", "ordered_weight",
        (F.col("ordered_weight") * _unit_cost()).alias("ingredient_cost"),
    )


INGREDIENT_USAGE_MONTHLY_SQL = """
WITH u AS (
  SELECT strftime(o.created_at, '%Y-%m') AS year_month, r.ing_id,
         sum(o.quantity * r.quantity)::BIGINT AS ordered_weight
  FROM pos_order_lines o JOIN menu_items i ON o.item_id = i.item_id
  JOIN recipe_lines r ON i.sku = r.recipe_id GROUP BY ALL)
SELECT u.year_month, u.ing_id, u.ordered_weight,
       u.ordered_weight * CASE WHEN n.ing_weight = 0 THEN NULL
                               ELSE n.ing_price::DOUBLE / n.ing_weight END AS ingredient_cost
FROM u LEFT JOIN ingredients n ON u.ing_id = n.ing_id
"""


def pos_order_anomalies(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose till lines disagree or carry invalid values, for review before reporting.

    An order has few lines, so its distinct values are gathered as sets; two distinct counts would
    copy every line three times.
    """
    menu = items.select("item_id", F.lit(True).alias("on_menu"))
    flagged = lines.join(menu, "item_id", "left")
    q = F.col("quantity")
    per = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.collect_set("created_at")).cast("bigint").alias("n_timestamps"),
        (F.bool_or("delivery") & F.bool_or(~F.col("delivery"))).alias("mixed_delivery"),
        F.count_if(F.col("on_menu").isNull()).alias("unknown_items"),
        F.count_if(q.isNull() | (q < 1)).alias("bad_quantities"),
        (F.count(F.lit(1)) - F.size(F.collect_set("row_id"))).alias("repeated_lines"),
    )
    return per.where(
        (F.col("n_timestamps") > 1) | F.col("mixed_delivery") | (F.col("unknown_items") > 0)
        | (F.col("bad_quantities") > 0) | (F.col("repeated_lines") > 0)
    )


POS_ORDER_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT o.order_id, count(*)::BIGINT AS n_lines,
         count(DISTINCT o.created_at)::BIGINT AS n_timestamps,
         bool_or(o.delivery) AND bool_or(NOT o.delivery) AS mixed_delivery,
         count(*) FILTER (WHERE i.item_id IS NULL)::BIGINT AS unknown_items,
         count(*) FILTER (WHERE o.quantity IS NULL OR o.quantity < 1)::BIGINT AS bad_quantities,
         (count(*) - count(DISTINCT o.row_id))::BIGINT AS repeated_lines
  FROM pos_order_lines o LEFT JOIN menu_items i ON o.item_id = i.item_id
  GROUP BY o.order_id)
WHERE n_timestamps > 1 OR mixed_delivery OR unknown_items > 0 OR bad_quantities > 0
   OR repeated_lines > 0
"""


def invalid_till_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Till lines whose item is not on the menu or whose quantity is NULL or below 1."""
    q = F.col("quantity")
    menu = items.select("item_id", F.lit(True).alias("__on_menu"))
    flagged = lines.join(menu, "item_id", "left")
    bad = F.col("__on_menu").isNull() | q.isNull() | (q < 1)
    return flagged.where(bad).select(*lines.columns)


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Audit restaurant tables against their declared key, not-null and length rules.

    ``tables`` maps table names (keys of ``tabulon.sources.tables.CONSTRAINTS``) to frames.
    One row per (table, rule, column) checked, zero violations included.
    """
    out = None
    for name, df in tables.items():
        rules = CONSTRAINTS[name]
        nullable = set(rules.get("nullable", ()))
        part = audit(
            df, name, rules["key"],
            [c for c in column_names(name) if c not in nullable],
            rules["max_length"],
        )
        out = part if out is None else out.unionByName(part)
    return out


def _constraint_audit_sql() -> str:
    parts = []
    for name, rules in CONSTRAINTS.items():
        k = rules["key"]
        parts.append(
            f"SELECT '{name}' AS table_name, 'key' AS rule, '{k}' AS column_name, "
            f"(count(*) - count(DISTINCT {k}) - count(*) FILTER (WHERE {k} IS NULL))::BIGINT "
            f"AS violations FROM {name}"
        )
        for c in column_names(name):
            if c in rules.get("nullable", ()):
                continue
            parts.append(f"SELECT '{name}', 'not_null', '{c}', "
                         f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT FROM {name}")
        for c, n in rules["max_length"].items():
            parts.append(f"SELECT '{name}', 'max_length', '{c}', "
                         f"(count(*) FILTER (WHERE length({c}) > {n}))::BIGINT FROM {name}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = _constraint_audit_sql()


def like_filter(items: DataFrame, pattern: str) -> DataFrame:
    """Menu items whose ``item_name`` matches the SQL LIKE ``pattern``, all columns.

    ``%`` matches any run of characters and ``_`` exactly one; backslash escapes. Matching is
    case-sensitive over the whole name, spaces included.
    """
    return items.where(F.col("item_name").like(pattern))


LIKE_FILTER_SQL = r"SELECT * FROM menu_items WHERE item_name LIKE '%Reg' ESCAPE '\'"


def with_clock_times(rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """The rota with the clock times of its shifts, for a business that keeps them in a separate table.

    ``shifts`` has ``shift_id``, ``start_time`` and ``end_time``; entries of unknown shifts have none.
    """
    times = shifts.select("shift_id", "start_time", "end_time")
    return rota.drop("start_time", "end_time").join(times, "shift_id", "left")


def shift_sales(rota: DataFrame, shifts: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Staff, orders and sales of every shift worked.

    A shift's time is cut into hour cells, and till lines join it by the hour they fall in before the exact
    times are compared. No line meets a shift of another hour, and a line within several shifts
    counts in each. Shifts without lines or clock times have no orders.
    """
    hours = shift_hours("start_time", "end_time")
    begin = clock_seconds("start_time")
    worked = with_clock_times(
        rota.groupBy(F.to_date("date").alias("date"), "shift_id").agg(
            F.count_distinct("staff_id").alias("workers"), F.count(F.lit(1)).alias("entries")
        ), shifts,
    ).withColumns({"begin": begin, "end": begin + (hours * 3600).cast("int")})
    first = F.unix_date("date") * 24
    cells = F.sequence(first + F.floor(F.col("begin") / 3600), first + F.floor((F.col("end") - 1) / 3600))
    midnight = "cast(date as timestamp_ntz)"
    timed = worked.where("begin is not null").select(
        "date", "shift_id", F.explode(cells).alias("cell"),
        F.expr(f"{midnight} + make_dt_interval(0, 0, 0, begin)").alias("from"),
        F.expr(f"{midnight} + make_dt_interval(0, 0, 0, end)").alias("until"),
    )
    sold = lines.join(items.select("item_id", "item_price"), "item_id", "left").select(
        "order_id", "created_at", (F.col("quantity") * F.col("item_price")).alias("value"),
        (F.unix_date(F.to_date("created_at")) * 24 + F.hour("created_at")).cast("bigint").alias("cell"),
    )
    during = sold.join(timed, "cell").where((F.col("created_at") >= F.col("from")) & (F.col("created_at") < F.col("until")))
    sales = during.groupBy("date", "shift_id").agg(F.count_distinct("order_id").alias("orders"), F.sum("value").alias("sales"))
    return worked.join(sales, ["date", "shift_id"], "left").select(
        "date", "shift_id", "workers", (hours * F.col("entries")).alias("staff_hours"),
        F.coalesce("orders", F.lit(0)).alias("orders"), money(F.coalesce("sales", F.lit(0))).alias("sales"),
    )
