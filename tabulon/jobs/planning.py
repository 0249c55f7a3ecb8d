"""Runnable planning reports over a folder holding the restaurant and web-shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import demand, planning
from tabulon.session import new_run_dir
from tabulon.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def delivery_zip_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery addresses whose zip code needs cleaning before routing."""
    return planning.delivery_zip_cleanup(*_tables(spark, data_dir, "delivery_addresses"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web customers of each starting month who order again later."""
    return planning.customer_retention(*_tables(spark, data_dir, "shop_orders"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that customers order together, for menus and offers."""
    return planning.items_bought_together(*_tables(spark, data_dir, "pos_order_lines", "menu_items"))


def stock_runout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each ingredient's stock is used up, to time reorders."""
    return planning.stock_runout_dates(
        *_tables(spark, data_dir, "pos_order_lines", "menu_items", "recipe_lines", "ingredients", "stock_counts")
    )


def restaurant_daily_profit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly close: write the profit of every day to ``<out_dir>/daily_profit`` and return it."""
    names = ("pos_order_lines", "menu_items", "recipe_lines", "ingredients", "staff_rota", "employees")
    path = f"{out_dir or new_run_dir(spark, 'restaurant_daily_profit')}/daily_profit"
    planning.restaurant_daily_profit(*_tables(spark, data_dir, *names)).write.parquet(path)
    return spark.read.parquet(path)


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every menu item on the latest four weeks, and what was forecast for them before."""
    return demand.item_demand_forecast(*_tables(spark, data_dir, "pos_order_lines", "menu_items"))
