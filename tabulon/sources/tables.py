"""Declared schemas of the business tables and a reader that applies them.

Reading with a declared schema skips schema inference (no footer scan of every file at
planning time) and fails fast when a file drifts from the declared types. Column pruning and
filter pushdown still reach the Parquet scan, because the schema only fixes types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Finance: general ledger and its two dimensions.
GL_POSTINGS = (
    "posting_date date, account_id bigint, cost_center_id bigint, entity_id bigint, "
    "scenario string, amount decimal(12,2), loaded_at timestamp_ntz"
)
GL_ACCOUNTS = (
    "account_id bigint, account_name string, account_group string, pnl_line string, "
    "sign_multiplier int"
)
COST_CENTERS = "cost_center_id bigint, cost_center_name string"

# Retail: one web order per row.
SHOP_ORDERS = (
    "order_id bigint, customer_id bigint, order_date date, shipping_mode string, "
    "delivery_city string, delivery_state string"
)

# Restaurant: till lines, menu, recipes, ingredients, stock and delivery addresses.
POS_ORDER_LINES = (
    "row_id bigint, order_id string, created_at timestamp_ntz, item_id string, quantity int, "
    "cust_id bigint, delivery boolean, add_id bigint"
)
DELIVERY_ADDRESSES = (
    "add_id bigint, delivery_address1 string, delivery_address2 string, delivery_city string, "
    "delivery_zipcode string"
)
MENU_ITEMS = (
    "item_id string, sku string, item_name string, item_cat string, item_size string, "
    "item_price decimal(10,2)"
)
RECIPE_LINES = "row_id bigint, recipe_id string, ing_id string, quantity int"
INGREDIENTS = (
    "ing_id string, ing_name string, ing_weight int, ing_meas string, ing_price decimal(5,2)"
)
STOCK_COUNTS = "inv_id bigint, item_id string, quantity int"

# Staff: people with reporting lines, and the shift rota.
EMPLOYEES = (
    "employee_id bigint, first_name string, last_name string, role string, manager_id bigint, "
    "hourly_rate decimal(5,2)"
)
STAFF_ROTA = (
    "row_id bigint, rota_id string, date timestamp_ntz, shift_id string, day_of_week string, "
    "start_time string, end_time string, staff_id bigint"
)

# Sales: customers, orders, order lines and products in the classic order-entry layout.
CUSTOMER = (
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
)
ORDERS = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string"
)
LINEITEM = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
    "l_linestatus string, l_shipdate timestamp_ntz"
)
PART = (
    "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
    "p_retailprice double"
)
SUPPLIER = "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"
NATION = "n_nationkey int, n_name string, n_regionkey int"
REGION = "r_regionkey int, r_name string"

SCHEMAS: dict[str, str] = {
    "gl_postings": GL_POSTINGS,
    "gl_accounts": GL_ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "shop_orders": SHOP_ORDERS,
    "pos_order_lines": POS_ORDER_LINES,
    "delivery_addresses": DELIVERY_ADDRESSES,
    "menu_items": MENU_ITEMS,
    "recipe_lines": RECIPE_LINES,
    "ingredients": INGREDIENTS,
    "stock_counts": STOCK_COUNTS,
    "employees": EMPLOYEES,
    "staff_rota": STAFF_ROTA,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
    "supplier": SUPPLIER,
    "nation": NATION,
    "region": REGION,
}

# The business's own tables, in the order jobs load them.
OWN_TABLES = (
    "gl_postings", "gl_accounts", "cost_centers", "shop_orders", "pos_order_lines",
    "menu_items", "recipe_lines", "ingredients", "stock_counts", "delivery_addresses",
    "employees", "staff_rota",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order named."""
    return [read_table(spark, data_dir, n) for n in names]


# Declared constraints of the restaurant tables: primary key (first column), NOT NULL columns
# (every column except delivery_address2) and the declared varchar lengths.
CONSTRAINTS: dict[str, dict] = {
    "pos_order_lines": {
        "key": "row_id",
        "max_length": {"order_id": 10, "item_id": 10},
    },
    "menu_items": {
        "key": "item_id",
        "max_length": {"item_id": 10, "sku": 20, "item_name": 100, "item_cat": 100,
                       "item_size": 10},
    },
    "recipe_lines": {
        "key": "row_id",
        "max_length": {"recipe_id": 20, "ing_id": 10},
    },
    "ingredients": {
        "key": "ing_id",
        "max_length": {"ing_id": 10, "ing_name": 200, "ing_meas": 20},
    },
    "stock_counts": {
        "key": "inv_id",
        "max_length": {"item_id": 10},
    },
    "delivery_addresses": {
        "key": "add_id",
        "nullable": ("delivery_address2",),
        "max_length": {"delivery_address1": 200, "delivery_address2": 200, "delivery_city": 50,
                       "delivery_zipcode": 20},
    },
    "staff_rota": {
        "key": "row_id",
        "max_length": {"rota_id": 20, "shift_id": 20},
    },
}


def column_names(name: str) -> list[str]:
    """Column names of table ``name`` in declared order."""
    fields = re.split(r",(?![^()]*\))", SCHEMAS[name])
    return [f.strip().split(" ")[0] for f in fields]
