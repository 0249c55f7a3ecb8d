"""Late arrivals, scenario variants and city spelling variants."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

from tabulon.jobs import finance as fjobs
from tabulon.jobs import retail as rjobs
from tabulon.plans import finance as fin
from tabulon.plans import retail as rt
from tabulon.sources.tables import read_table
from tests.oracle import assert_matches


def test_late_arrivals_against_duckdb(spark, sf_dir):
    df = fjobs.ledger_late_arrivals(spark, sf_dir)
    assert df.where("late_rows > 0").count() > 0
    assert_matches(df, sf_dir, fin.LEDGER_LATE_ARRIVALS_SQL)


def test_scenario_variants_against_duckdb(spark, odd_dir):
    df = fjobs.scenario_variants(spark, odd_dir)
    got = {r.scenario: r.canonical_scenario for r in df.collect()}
    assert got.get("BUDGET") == "Budget" and got.get("Budget ") == "Budget"
    assert "Plan" in got and got["Plan"] is None
    assert_matches(df, odd_dir, fin.SCENARIO_VARIANTS_SQL)


def _brute_force_variants(rows):
    groups = defaultdict(lambda: defaultdict(int))
    for state, city in rows:
        if city is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", city).casefold().split())
        groups[(state, key)][city] += 1
    return {(s, k, c, n) for (s, k), cities in groups.items() if len(cities) > 1
            for c, n in cities.items()}


def test_city_variants_match_brute_force(spark, sf_dir):
    orders = read_table(spark, sf_dir, "shop_orders")
    rows = [(r.delivery_state, r.delivery_city)
            for r in orders.select("delivery_state", "delivery_city").collect()]
    got = {(r.delivery_state, r.city_key, r.delivery_city, r.orders)
           for r in rjobs.city_name_variants(spark, sf_dir).collect()}
    assert got == _brute_force_variants(rows)
    assert any("jos" in k for _, k, _, _ in got)


def test_composed_and_decomposed_names_collide(spark):
    composed, decomposed = "San Jos\u00e9", "San Jose\u0301"
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2020, 1, 1), "Express", composed, "California"),
         (2, 2, dt.date(2020, 1, 1), "Express", decomposed, "California"),
         (3, 3, dt.date(2020, 1, 1), "Express", "san josé ", "California"),
         (4, 4, dt.date(2020, 1, 1), "Express", composed, "Texas")],
        ", ".join(f"{c} {t}" for c, t in zip(
            rt.ORDER_COLUMNS, ["long", "long", "date", "string", "string", "string"])))
    assert composed != decomposed
    got = {(r.delivery_state, r.delivery_city) for r in rt.city_name_variants(orders).collect()}
    assert got == {("California", composed), ("California", decomposed),
                   ("California", "san josé ")}
