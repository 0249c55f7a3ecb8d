"""Warehouse jobs: typed, partitioned table round trip and regional CSV loading.

Both write under ``out_dir`` (default: a fresh run folder under the shared checkpoint folder)
and never overwrite or delete anything they did not create in the same run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.functions.columns import year_month
from tabulon.session import new_run_dir, run_concurrently
from tabulon.sources.csv_locale import load_regional_csv, read_with_faults
from tabulon.sources.tables import OWN_TABLES, SCHEMAS, read_table

# Partition column of each large table: (name, type, expression builder). Till lines are read by
# the day, the ledger by the month. The rebalance hint splits a large folder over several files.
PARTITIONING: dict[str, tuple[str, str, Callable[[], Column]]] = {
    "gl_postings": ("posting_month", "string", lambda: year_month("posting_date")),
    "pos_order_lines": ("created_date", "date", lambda: F.to_date("created_at")),
    "shop_orders": ("order_year", "int", lambda: F.year("order_date")),
}

RESTAURANT_EXPORTS = (
    "pos_order_lines", "menu_items", "recipe_lines", "ingredients", "stock_counts",
    "delivery_addresses", "staff_rota", "employees",
)


def write_typed_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` as table ``name`` with its declared schema, partitioned if it is large.

    The rebalance hint lets adaptive execution spread a large partition value (a busy month)
    over several tasks and files while still grouping rows by partition folder.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(SCHEMAS[name])])
    if name in PARTITIONING:
        col, _, expr = PARTITIONING[name]
        typed.withColumn(col, expr()).hint("rebalance", col).write.partitionBy(col).parquet(path)
    else:
        typed.write.parquet(path)


def read_typed_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table written by ``write_typed_table`` back with its declared schema."""
    if name in PARTITIONING:
        col, typ, _ = PARTITIONING[name]
        return spark.read.schema(f"{SCHEMAS[name]}, {col} {typ}").parquet(path).drop(col)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def compare_bags(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """Row counts of ``a`` and ``b`` and whether they hold the same rows as bags.

    One shuffle: rows are tagged by side, grouped on every column (NULLs group together) and
    counted per side; the bags are equal when no group's two counts differ.
    """
    cols = a.columns
    tagged = a.withColumn("__a", F.lit(1)).withColumn("__b", F.lit(0)).unionByName(
        b.select(*cols).withColumn("__a", F.lit(0)).withColumn("__b", F.lit(1))
    )
    groups = tagged.groupBy(*cols).agg(F.sum("__a").alias("na"), F.sum("__b").alias("nb"))
    row = groups.agg(
        F.coalesce(F.sum("na"), F.lit(0)).alias("na"),
        F.coalesce(F.sum("nb"), F.lit(0)).alias("nb"),
        F.count_if(F.col("na") != F.col("nb")).alias("diff"),
    ).first()
    return int(row.na), int(row.nb), row.diff == 0


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities."""
    return compare_bags(a, b)[2]


def table_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: tuple[str, ...] = OWN_TABLES,
) -> DataFrame:
    """Write every table typed (the three large ones partitioned), read it back and compare."""
    out = out_dir or new_run_dir(spark, "table_roundtrip")

    def one(name: str) -> tuple:
        src = read_table(spark, data_dir, name)
        path = f"{out}/{name}"
        write_typed_table(src, name, path)
        back = read_typed_table(spark, name, path)
        return (name, *compare_bags(src, back))

    rows = run_concurrently(one, tables)
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean"
    )


def csv_locale_load(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    tables: tuple[str, ...] = RESTAURANT_EXPORTS,
) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` exports into typed tables; report failed conversions.

    Writes each loaded table to ``<out_dir>/<table>`` and every failure to
    ``<out_dir>/rejects/<table>``. Returns ``table_name, rows_loaded, rows_rejected``, where a
    row with several failures counts once.
    """
    out = out_dir or new_run_dir(spark, "csv_locale_load")

    def one(name: str) -> tuple:
        good, rejects = load_regional_csv(
            spark, f"{csv_dir}/{name}.csv", StructType.fromDDL(SCHEMAS[name]), name,
            staging=new_run_dir(spark, f"csv_{name}"),
        )
        good.write.parquet(f"{out}/{name}")
        rejects.write.parquet(f"{out}/rejects/{name}")
        loaded = spark.read.parquet(f"{out}/{name}").count()
        rejected = spark.read.parquet(f"{out}/rejects/{name}").where("failure = 1").count()
        return (name, loaded, rejected)

    rows = run_concurrently(one, tables)
    return spark.createDataFrame(
        rows, "table_name string, rows_loaded bigint, rows_rejected bigint"
    )


def till_export_import(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Import till lines from regional CSV exports that contain faulty lines.

    Writes the sound lines to the typed table ``<out_dir>/pos_order_lines`` and the others, with the columns
    that could be read, their faults and their original text, to ``<out_dir>/quarantine``. Returns every
    line of both tables with its faults.
    """
    out = out_dir or new_run_dir(spark, "till_export_import")
    parsed = f"{out}/parsed"
    read_with_faults(spark, csv_path, StructType.fromDDL(SCHEMAS["pos_order_lines"])).write.parquet(parsed)
    lines = spark.read.parquet(parsed)
    write_typed_table(lines.where("faults is null"), "pos_order_lines", f"{out}/pos_order_lines")
    lines.where("faults is not null").write.parquet(f"{out}/quarantine")
    sound = read_typed_table(spark, "pos_order_lines", f"{out}/pos_order_lines").withColumn("faults", F.lit(None).cast("string"))
    return sound.union(spark.read.schema(lines.schema).parquet(f"{out}/quarantine").drop("original"))
