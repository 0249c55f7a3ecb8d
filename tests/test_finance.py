"""Finance reports against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tabulon.jobs import finance as jobs
from tabulon.plans import finance as fin
from tests.oracle import assert_matches, rows_of

CASES = [
    ("control_totals", jobs.control_totals, fin.CONTROL_TOTALS_SQL),
    ("pnl_by_line", jobs.pnl_by_line, fin.PNL_BY_LINE_SQL),
    ("budget_variance", jobs.budget_variance, fin.BUDGET_VARIANCE_SQL),
    ("budget_variance_pct", jobs.budget_variance_pct, fin.BUDGET_VARIANCE_PCT_SQL),
    ("top_opex_overspend", jobs.top_opex_overspend, fin.TOP_OPEX_OVERSPEND_SQL),
    ("revenue_mom", jobs.revenue_mom, fin.REVENUE_MOM_SQL),
    ("missing_scenarios", jobs.missing_scenarios, fin.MISSING_SCENARIOS_SQL),
    ("duplicate_keys", jobs.duplicate_keys, fin.DUPLICATE_KEYS_SQL),
    ("unmapped_accounts", jobs.unmapped_accounts, fin.UNMAPPED_ACCOUNTS_SQL),
    ("finance_wide_view", jobs.finance_wide_view, fin.FINANCE_WIDE_VIEW_SQL),
    ("pnl_monthly_series", jobs.pnl_monthly_series, fin.PNL_MONTHLY_SERIES_SQL),
    ("cost_center_variance", jobs.cost_center_variance, fin.COST_CENTER_VARIANCE_SQL),
    ("ledger_quality_gate", jobs.ledger_quality_gate, fin.LEDGER_QUALITY_GATE_SQL),
    ("ledger_month_close", jobs.ledger_month_close, fin.BUDGET_VARIANCE_PCT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf_dir, name, run, sql):
    assert_matches(run(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,run,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_against_duckdb_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches(run(spark, odd_dir), odd_dir, sql)


def _ledger(spark, rows):
    return spark.createDataFrame(
        rows,
        "posting_date date, account_id bigint, cost_center_id bigint, entity_id bigint, "
        "scenario string, amount decimal(12,2), loaded_at timestamp_ntz",
    )


def _accounts(spark):
    return spark.createDataFrame(
        [(1, "Sales", "Revenue", "Net Revenue", 1), (2, "Rent", "OPEX", "Opex", -1),
         (3, "Misc", "Other", None, -1)],
        "account_id bigint, account_name string, account_group string, pnl_line string, "
        "sign_multiplier int",
    )


def test_budget_missing_gives_zero_and_null_ratio(spark):
    d = dt.date(2025, 12, 3)
    ts = dt.datetime(2025, 12, 4)
    ledger = _ledger(spark, [
        (d, 1, 10, 1, "Actual", Decimal("100.00"), ts),
        (d, 3, 10, 1, "Actual", Decimal("5.00"), ts),
        (d, 2, 10, 1, "Budget", Decimal("40.00"), ts),
        (d, 2, 10, 1, "Actual", None, ts),
        (d, 2, 10, 1, "BUDGET", Decimal("999.00"), ts),
    ])
    got = {r.pnl_line: r for r in fin.budget_variance_pct(ledger, _accounts(spark)).collect()}
    assert got["Net Revenue"].budget_amt == Decimal("0.00")
    assert got["Net Revenue"].variance_pct is None
    assert got[None].actual_amt == Decimal("-5.00")
    assert got["Opex"].actual_amt == Decimal("0.00")
    assert got["Opex"].budget_amt == Decimal("-40.00")
    assert got["Opex"].variance_pct == pytest.approx(-1.0)


def test_revenue_mom_uses_absolute_previous_and_skips_gaps(spark):
    ts = dt.datetime(2025, 1, 1)
    ledger = _ledger(spark, [
        (dt.date(2025, 1, 5), 1, 10, 1, "Actual", Decimal("-100.00"), ts),
        (dt.date(2025, 3, 5), 1, 10, 1, "Actual", Decimal("-50.00"), ts),
    ])
    rows = fin.revenue_mom(ledger, _accounts(spark)).collect()
    assert [r.year_month for r in rows] == ["2025-01", "2025-03"]
    assert rows[1].prev_revenue == Decimal("-100.00")
    assert rows[1].mom_change_pct == pytest.approx(0.5)


def test_unmapped_lists_null_and_unknown(spark):
    ts = dt.datetime(2025, 1, 1)
    d = dt.date(2025, 1, 1)
    ledger = _ledger(spark, [
        (d, None, 10, 1, "Actual", Decimal("1.00"), ts),
        (d, 77, 10, 1, "Actual", Decimal("1.00"), ts),
        (d, 1, 10, 1, "Actual", Decimal("1.00"), ts),
    ])
    got = [r.account_id for r in fin.unmapped_accounts(ledger, _accounts(spark)).collect()]
    assert got == [None, 77]
    wide = fin.finance_wide_view(
        ledger, _accounts(spark), spark.createDataFrame([(10, "HQ")], "cost_center_id bigint, cost_center_name string")
    )
    assert wide.count() == 1


def test_pnl_matches_wide_view_totals(spark, sf_dir):
    from pyspark.sql import functions as F

    p, a, c = jobs._ledger(spark, sf_dir)
    pnl = fin.pnl_by_line(p, a, "2025-06", "Actual").agg(F.sum("pnl_amount")).first()[0]
    wide = fin.finance_wide_view(p, a, spark.createDataFrame(
        p.select("cost_center_id").distinct().withColumn("cost_center_name", F.lit("x")).collect(),
        "cost_center_id bigint, cost_center_name string"))
    total = (wide.where((F.col("year_month") == "2025-06") & (F.col("scenario") == "Actual"))
             .agg(F.sum("amount_pnl")).first()[0])
    assert pnl == total


def test_approx_cardinality_within_tolerance(spark, sf_dir):
    from pyspark.sql import functions as F
    from tabulon.functions.columns import year_month

    p = jobs._ledger(spark, sf_dir)[0]
    approx = fin.approx_ledger_key_cardinality(p)
    exact = p.groupBy(year_month("posting_date").alias("year_month"), "scenario").agg(
        F.count_distinct("account_id").alias("ea"),
        F.count_distinct("cost_center_id").alias("ec"),
        F.count_distinct(F.struct("posting_date", "account_id", "cost_center_id", "entity_id")).alias("ek"),
    )
    cond = (approx.year_month == exact.year_month) & approx.scenario.eqNullSafe(exact.scenario)
    rows = approx.join(exact, cond, "full").collect()
    assert rows
    for r in rows:
        for a, e in ((r.approx_accounts, r.ea), (r.approx_centers, r.ec), (r.approx_keys, r.ek)):
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e), r


def test_month_close_writes_every_output_and_a_view_for_all_sessions(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    jobs.ledger_month_close(spark, odd_dir, out_dir=out, view_name="closed_ledger")
    for name, sql in [
        ("control_totals", fin.CONTROL_TOTALS_SQL), ("missing_scenarios", fin.MISSING_SCENARIOS_SQL),
        ("duplicate_keys", fin.DUPLICATE_KEYS_SQL), ("unmapped_accounts", fin.UNMAPPED_ACCOUNTS_SQL),
        ("budget_variance", fin.BUDGET_VARIANCE_PCT_SQL),
    ]:
        assert_matches(spark.read.parquet(f"{out}/{name}"), odd_dir, sql)
    actual = jobs.pnl_by_line(spark, odd_dir, "2025-12", fin.ACTUAL)
    assert rows_of(spark.read.parquet(f"{out}/pnl_by_line")) == rows_of(actual)
    assert_matches(spark.newSession().table("closed_ledger"), odd_dir, fin.FINANCE_WIDE_VIEW_SQL)
