"""Typed round trip, regional CSV conversion, constraint audit and the stock refresh job."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.jobs import restaurant as rjobs
from tabulon.jobs import warehouse
from tabulon.plans import restaurant as rs
from tabulon.sources.csv_locale import load_regional_csv
from tabulon.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_matches


def test_roundtrip_keeps_every_table(spark, odd_dir, tmp_path):
    rows = warehouse.table_roundtrip(spark, odd_dir, str(tmp_path)).collect()
    assert len(rows) == 12
    for r in rows:
        assert r.same_rows and r.rows_written == r.rows_read, r
    assert os.path.isdir(f"{tmp_path}/gl_postings/posting_month=2024-01")
    days = {r.d.isoformat() for r in read_table(spark, odd_dir, "pos_order_lines").select(
        F.to_date("created_at").alias("d")).distinct().collect() if r.d}
    folders = {p.split("=")[1] for p in os.listdir(f"{tmp_path}/pos_order_lines")
               if p.startswith("created_date=")}
    assert folders - {"__HIVE_DEFAULT_PARTITION__"} == days
    assert any(p.startswith("order_year=") for p in os.listdir(f"{tmp_path}/shop_orders"))


def test_same_bag_sees_multiplicity(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "a int, b string")
    assert not warehouse.same_bag(a, b)
    assert warehouse.same_bag(a, a.orderBy("b"))


def test_regional_values_convert_and_bad_values_are_reported(spark, tmp_path):
    # Made-up export lines with every regional quirk and two deliberately broken values.
    text = (
        "﻿ing_id;ing_name;ing_weight;ing_meas;ing_price\r\n"
        'ING1;"Tomatoes, tinned ";2500;grams;3,5\r\n'
        'ING2;"Say ""cheese""";1000;grams;12\r\n'
        'ING3;"\ttab";abc;grams;1,25\r\n'
        "ING4;Salt;500;grams;1.2.3\r\n"
        'ING5;"";10;ml;0,1\r\n'
    )
    path = tmp_path / "ingredients.csv"
    path.write_bytes(text.encode("utf-8"))
    good, rejects = load_regional_csv(
        spark, str(path), StructType.fromDDL(SCHEMAS["ingredients"]), "ingredients")
    rows = {r.ing_id: r for r in good.collect()}
    assert rows["ING1"].ing_name == "Tomatoes, tinned " and rows["ING1"].ing_price == Decimal("3.50")
    assert rows["ING2"].ing_name == 'Say "cheese"' and rows["ING2"].ing_price == Decimal("12.00")
    assert rows["ING5"].ing_name == ""
    assert set(rows) == {"ING1", "ING2", "ING5"}
    bad = sorted((r.row_key, r.column_name, r.raw_value) for r in rejects.collect())
    assert bad == [("ING3", "ing_weight", "abc"), ("ING4", "ing_price", "1.2.3")]


def test_regional_timestamps_and_flags(spark, tmp_path):
    # Made-up till lines: a timestamp with time, one at midnight, an impossible date.
    text = (
        "﻿row_id;order_id;created_at;item_id;quantity;cust_id;delivery;add_id\r\n"
        "1;7;03.02.2024 18:05:09;it_001;2;;1;5\r\n"
        "2;7;03.02.2024;it_002;;3;0;\r\n"
        "3;8;31.02.2024 10:00:00;it_003;1;3;2;\r\n"
        "4;9;10.08.2022 13:22;it_003;1;3;0;\r\n"
        "5;9;10.08.2022 13:22:01.5;it_003;1;3;0;\r\n"
    )
    path = tmp_path / "lines.csv"
    path.write_bytes(text.encode("utf-8"))
    good, rejects = load_regional_csv(
        spark, str(path), StructType.fromDDL(SCHEMAS["pos_order_lines"]), "pos_order_lines")
    rows = {r.row_id: r for r in good.collect()}
    assert rows[1].created_at == dt.datetime(2024, 2, 3, 18, 5, 9) and rows[1].delivery is True
    assert rows[2].created_at == dt.datetime(2024, 2, 3) and rows[2].delivery is False
    assert rows[4].created_at == dt.datetime(2022, 8, 10, 13, 22)
    assert rows[5].created_at == dt.datetime(2022, 8, 10, 13, 22, 1, 500000)
    assert rows[2].quantity is None and rows[1].cust_id is None
    assert sorted(r.column_name for r in rejects.collect()) == ["created_at", "delivery"]


def test_nothing_inexact_or_misshapen_loads_silently(spark, tmp_path):
    # Made-up export lines: a dot, a digit too many, a short line, a long line, two bad values
    # in one row, and two rejected rows with the same key.
    header = "\ufeffing_id;ing_name;ing_weight;ing_meas;ing_price\r\n"
    lines = ["A;a;1;grams;1.234", "B;b;1;grams;4,257", "C;c;1", "D;d;1;grams;1;more",
             "E;e;x;grams;y", "F;f;1;grams;2,5", "B;b;1;grams;9,999"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ingredients.csv").write_bytes((header + "\r\n".join(lines)).encode())
    out = f"{tmp_path}/out"
    counts = warehouse.csv_locale_load(spark, f"{tmp_path}/in", out, ("ingredients",)).first()
    assert (counts.rows_loaded, counts.rows_rejected) == (1, 6)
    assert spark.read.parquet(f"{out}/ingredients").first().ing_price == Decimal("2.50")
    rejects = spark.read.parquet(f"{out}/rejects/ingredients").collect()
    assert sorted((r.row_key, r.column_name or "", r.raw_value) for r in rejects) == [
        ("A", "ing_price", "1.234"), ("B", "ing_price", "4,257"), ("B", "ing_price", "9,999"),
        ("C", "", "C;c;1"), ("D", "", "D;d;1;grams;1;more"),
        ("E", "ing_price", "y"), ("E", "ing_weight", "x"),
    ]


def test_constraint_audit_against_duckdb(spark, odd_dir):
    assert_matches(rjobs.constraint_audit(spark, odd_dir), odd_dir, rs.CONSTRAINT_AUDIT_SQL)


def test_stock_refresh_writes_every_output(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    stock = rjobs.stock_refresh(spark, odd_dir, out_dir=out)
    assert_matches(stock, odd_dir, rs.STOCK_REMAINING_SQL)
    for part in ("constraint_audit", "quarantined_lines", "stock_remaining", "reorder_list"):
        assert os.path.isdir(f"{out}/{part}"), part
    quarantined = spark.read.parquet(f"{out}/quarantined_lines")
    lines = read_table(spark, odd_dir, "pos_order_lines")
    items = read_table(spark, odd_dir, "menu_items")
    on_menu = lines.join(items.select("item_id"), "item_id", "left_semi")
    expected = lines.count() - on_menu.where(F.col("quantity") >= 1).count()
    assert quarantined.count() == expected
    assert_matches(spark.read.parquet(f"{out}/reorder_list"), odd_dir, rs.REORDER_LIST_SQL)
