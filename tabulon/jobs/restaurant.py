"""Runnable restaurant reports over a folder holding the till, menu, recipe and staff tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import restaurant as rs
from tabulon.session import new_run_dir
from tabulon.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line with its menu item and delivery address."""
    return rs.order_activity(*_t(spark, data_dir, "pos_order_lines", "menu_items",
                                 "delivery_addresses"))


def ingredient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered weight and cost of every ingredient of every ordered item."""
    return rs.ingredient_cost(*_t(spark, data_dir, "pos_order_lines", "menu_items",
                                  "recipe_lines", "ingredients"))


def stock_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock held, used and remaining per used ingredient."""
    return rs.stock_remaining(*_t(spark, data_dir, "pos_order_lines", "menu_items",
                                  "recipe_lines", "ingredients", "stock_counts"))


def reorder_list(spark: SparkSession, data_dir: str, min_share: float = 0.25) -> DataFrame:
    """Ingredients to reorder."""
    return rs.reorder_list(stock_remaining(spark, data_dir), min_share)


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rota entry with the worker's name, rate and shift times."""
    return rs.staff_roster(*_t(spark, data_dir, "staff_rota", "employees"))


def item_quantity_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per item."""
    return rs.item_quantity_sold(*_t(spark, data_dir, "pos_order_lines", "menu_items"))


def item_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient cost of one unit of each menu item."""
    return rs.item_unit_cost(*_t(spark, data_dir, "menu_items", "recipe_lines", "ingredients"))


def labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and labour cost per worker."""
    return rs.labour_cost(*_t(spark, data_dir, "staff_rota", "employees"))


def labour_cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and labour cost per worker and month."""
    return rs.labour_cost_monthly(*_t(spark, data_dir, "staff_rota", "employees"))


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and sales value per item sold."""
    return rs.item_revenue(*_t(spark, data_dir, "pos_order_lines", "menu_items"))


def item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales value, ingredient cost and margin per menu item."""
    return rs.item_margin(*_t(spark, data_dir, "pos_order_lines", "menu_items", "recipe_lines",
                              "ingredients"))


def pos_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per restaurant order."""
    return rs.pos_order_value(*_t(spark, data_dir, "pos_order_lines", "menu_items"))


def delivery_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, lines and units per delivery city."""
    return rs.delivery_city_orders(*_t(spark, data_dir, "pos_order_lines", "delivery_addresses"))


def ingredient_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and cost of each ingredient used per month."""
    return rs.ingredient_usage_monthly(*_t(spark, data_dir, "pos_order_lines", "menu_items",
                                           "recipe_lines", "ingredients"))


def pos_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose till lines disagree or carry invalid values."""
    return rs.pos_order_anomalies(*_t(spark, data_dir, "pos_order_lines", "menu_items"))


AUDITED = ("pos_order_lines", "menu_items", "recipe_lines", "ingredients", "stock_counts",
           "delivery_addresses", "staff_rota")
STOCK_INPUTS = ("pos_order_lines", "menu_items", "recipe_lines", "ingredients", "stock_counts")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the restaurant tables against their declared keys, not-null rules and lengths."""
    return rs.constraint_audit({n: read_table(spark, data_dir, n) for n in AUDITED})


def stock_refresh(
    spark: SparkSession, data_dir: str, min_share: float = 0.25, out_dir: str | None = None
) -> DataFrame:
    """Restaurant stock job: validate the inputs, publish remaining stock and the reorder list.

    Writes under ``out_dir``: ``constraint_audit``, ``quarantined_lines`` (till lines with an
    unknown item or a quantity that is NULL or below 1), ``stock_remaining`` and
    ``reorder_list``. Validation does not remove rows from the stock figures. Returns the
    remaining-stock table as written.
    """
    out = out_dir or new_run_dir(spark, "stock_refresh")
    tables = {n: read_table(spark, data_dir, n) for n in STOCK_INPUTS}
    lines, items = tables["pos_order_lines"], tables["menu_items"]
    rs.constraint_audit(tables).coalesce(1).write.parquet(f"{out}/constraint_audit")
    rs.invalid_till_lines(lines, items).write.parquet(f"{out}/quarantined_lines")
    rs.stock_remaining(*tables.values()).write.parquet(f"{out}/stock_remaining")
    stock = spark.read.parquet(f"{out}/stock_remaining")
    rs.reorder_list(stock, min_share).write.parquet(f"{out}/reorder_list")
    return stock


def like_filter(spark: SparkSession, data_dir: str, pattern: str = "%Reg") -> DataFrame:
    """Menu items whose name matches the SQL LIKE ``pattern`` (by default names ending 'Reg')."""
    return rs.like_filter(read_table(spark, data_dir, "menu_items"), pattern)
