"""Records of CSV exports whose quoted line breaks fall anywhere, also on the border of two pieces of a file.

All lines are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tabulon.jobs import warehouse
from tabulon.sources.csv_records import fields, read_records

HEADER = "﻿row_id;order_id;created_at;item_id;quantity;cust_id;delivery;add_id\r\n"


@pytest.fixture
def small_pieces(spark):
    """Read files in pieces of a few dozen bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "48", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_quoted_line_breaks_survive_any_split(spark, tmp_path, small_pieces):
    rng = random.Random(4)
    values = ["", "a", "b c", 'say "x"', "one\r\ntwo", "\n", "; ;", "é\n\n\nlong " * 12, '"\n"']
    for name in ("one", "two"):
        rows = [[f"{name}{i}", *(rng.choice(values) for _ in range(3))] for i in range(15)]
        text = io.StringIO()
        csv.writer(text, delimiter=";", lineterminator="\r\n").writerows(rows)
        (tmp_path / f"{name}.csv").write_bytes(("k;a;b;c\r\n" + text.getvalue()).encode())
    expected = []
    for name in ("one", "two"):
        with open(tmp_path / f"{name}.csv", encoding="utf-8", newline="") as file:
            expected += list(csv.reader(file, delimiter=";"))[1:]
    found = read_records(spark, str(tmp_path)).select(fields(F.col("record")).alias("f")).collect()
    assert len(found) == 30
    assert sorted([v or "" for v in r.f] for r in found) == sorted(expected)


def test_misplaced_quotes_make_no_fields(spark):
    rows = [('a;"b"x;c',), ('a;"b;c',), ('"";;"x"',), ("",), ('a"b;c',)]
    found = [r[0] for r in spark.createDataFrame(rows, "r string").select(fields(F.col("r"))).collect()]
    assert found == [None, None, ["", None, "x"], [None], ['a"b', "c"]]


def test_faulty_lines_are_quarantined_with_their_text(spark, tmp_path, small_pieces):
    lines = [
        '1;"7\r\n8";03.02.2024 18:05;it_001;2;;1;5', "2;7;03.02.2024;it_002;1,5;3;0;", "3;7;31.02.2024 10:00;it_003;1;3;x;",
        "4;9;10.08.2022 13:22;it_003;1;3;0", "x5;9;10.08.2022;it_003;1;3;0;;", " 6;9;10.08.2022;it_003; 1;3;0;",
    ]
    (tmp_path / "lines.csv").write_bytes((HEADER + "\r\n".join(lines)).encode())
    rows = warehouse.till_export_import(spark, f"{tmp_path}/lines.csv", f"{tmp_path}/out").collect()
    assert sorted((r.row_id or 0, r.quantity, r.faults or "") for r in rows) == [
        (0, None, "fields"), (0, None, "row_id,quantity"), (1, 2, ""), (2, None, "quantity"), (3, 1, "created_at,delivery"), (4, None, "fields"),
    ]
    assert [r.order_id for r in rows if r.row_id == 1] == ["7\r\n8"]
    assert {r.original for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()} == set(lines[1:])
    assert spark.read.parquet(f"{tmp_path}/out/pos_order_lines").count() == 1
