"""Runnable finance reports and the month-end jobs, over a folder of ledger tables.

Every function here takes the session and the folder holding ``gl_postings``, ``gl_accounts``
and ``cost_centers`` (one Parquet file each), reads them with their declared schemas and
returns a DataFrame. The jobs also write their tables under ``out_dir`` (default: a fresh run
folder under the shared checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import finance as fin
from tabulon.plans.forecast import revenue_forecast
from tabulon.session import new_run_dir, run_concurrently
from tabulon.sources.tables import read_table, table_path
from tabulon.sources.views import publish_view

REQUIRED = (fin.ACTUAL, fin.BUDGET, fin.FORECAST)


def _ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "gl_postings"),
        read_table(spark, data_dir, "gl_accounts"),
        read_table(spark, data_dir, "cost_centers"),
    )


def control_totals(spark: SparkSession, data_dir: str, since: str = "2025-01-01") -> DataFrame:
    """Row count and unsigned total per scenario since ``since``."""
    return fin.control_totals(read_table(spark, data_dir, "gl_postings"), since)


def pnl_by_line(
    spark: SparkSession, data_dir: str, month: str = "2025-12", scenario: str = fin.ACTUAL
) -> DataFrame:
    """Signed P&L per line for one month and scenario."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.pnl_by_line(p, a, month, scenario)


def budget_variance(spark: SparkSession, data_dir: str, month: str = "2025-12") -> DataFrame:
    """Signed Actual, Budget and variance per P&L line for one month."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.budget_variance(p, a, month)


def budget_variance_pct(spark: SparkSession, data_dir: str, month: str = "2025-12") -> DataFrame:
    """Budget variance per P&L line with variance as a fraction of budget."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.budget_variance_pct(p, a, month)


def top_opex_overspend(
    spark: SparkSession, data_dir: str, month: str = "2025-12", k: int = 10
) -> DataFrame:
    """The ``k`` cost-centre names with the largest OPEX overspend in one month."""
    p, a, c = _ledger(spark, data_dir)
    return fin.top_opex_overspend(p, a, c, month, k)


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Actual revenue with month-on-month change."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.revenue_mom(p, a)


def missing_scenarios(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-12",
    required: Iterable[str] = REQUIRED,
) -> DataFrame:
    """Required scenarios absent from a month."""
    return fin.missing_scenarios(read_table(spark, data_dir, "gl_postings"), month, required)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger keys held by two or more rows."""
    return fin.duplicate_keys(read_table(spark, data_dir, "gl_postings"))


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger account ids missing from the account dimension."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.unmapped_accounts(p, a)


def finance_wide_view(
    spark: SparkSession, data_dir: str, view_name: str = "finance_wide_view"
) -> DataFrame:
    """The flat reporting view, stored under ``view_name`` (replacing any earlier one)."""
    tables = [table_path(data_dir, name) for name in ("gl_postings", "gl_accounts", "cost_centers")]
    return fin.publish_wide_view(spark, *tables, view_name)


def pnl_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed P&L per month, scenario and line."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.pnl_monthly_series(p, a)


def cost_center_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against Budget per cost centre and month."""
    p, a, c = _ledger(spark, data_dir)
    return fin.cost_center_variance(p, a, c)


def approx_ledger_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts, centres and keys per month and scenario."""
    return fin.approx_ledger_key_cardinality(read_table(spark, data_dir, "gl_postings"))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ledger_quality_gate(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-12",
    required: Iterable[str] = REQUIRED,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the four ledger load checks, write them to a quality results table, return them.

    A refresh pipeline reads ``passed`` and stops when any check fails.
    """
    out = out_dir or new_run_dir(spark, "ledger_quality_gate")
    p, a, _ = _ledger(spark, data_dir)
    checks = fin.quality_checks(p, a, month, required).coalesce(1)
    return _write(checks, f"{out}/quality_results")


def ledger_month_close(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-12",
    out_dir: str | None = None,
    view_name: str = "finance_wide_view",
) -> DataFrame:
    """Month-end close for ``month`` ('yyyy-MM').

    Steps: read the ledger with declared schemas; write control totals since January 1 of the
    month's year; write the three data-quality results (missing scenarios, duplicate keys,
    unmapped accounts); publish the wide reporting view; write the Actual P&L of the month and
    the month's budget variance, which is returned. Each output is a Parquet table under
    ``out_dir``; small results are written as one file. The outputs do not depend on each
    other, so their writes run concurrently, each with its own pruned scan of the ledger.
    """
    out = out_dir or new_run_dir(spark, f"ledger_month_close/{month}")
    p, a, _ = _ledger(spark, data_dir)
    year = month.split("-")[0]
    finance_wide_view(spark, data_dir, view_name)
    outputs = [
        (fin.control_totals(p, f"{year}-01-01").coalesce(1), "control_totals"),
        (fin.missing_scenarios(p, month, REQUIRED).coalesce(1), "missing_scenarios"),
        (fin.duplicate_keys(p), "duplicate_keys"),
        (fin.unmapped_accounts(p, a).coalesce(1), "unmapped_accounts"),
        (fin.pnl_by_line(p, a, month, fin.ACTUAL).coalesce(1), "pnl_by_line"),
        (fin.budget_variance_pct(p, a, month).coalesce(1), "budget_variance"),
    ]
    written = run_concurrently(lambda o: _write(o[0], f"{out}/{o[1]}"), outputs)
    return written[-1].orderBy("pnl_line")


def revenue_forecast_model(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit monthly revenue per P&L line on Actual history and write ``horizon`` months ahead.

    Writes the forecast postings (scenario ``'Forecast'``) to ``<out_dir>/forecast_postings``
    and returns them.
    """
    out = out_dir or new_run_dir(spark, "revenue_forecast_model")
    p, a, _ = _ledger(spark, data_dir)
    return _write(revenue_forecast(p, a, horizon), f"{out}/forecast_postings")


def ledger_late_arrivals(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Actual postings per month that arrived more than ``min_days`` after their date."""
    return fin.ledger_late_arrivals(read_table(spark, data_dir, "gl_postings"), min_days)


def scenario_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical scenario texts with the canonical scenario they resemble."""
    return fin.scenario_variants(read_table(spark, data_dir, "gl_postings"))


def pnl_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the Actual P&L of each month changed with the postings of every later load month."""
    p, a, _ = _ledger(spark, data_dir)
    return fin.pnl_revision_history(p, a)


def posting_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large each posting was among the earlier postings of its account when it was loaded."""
    return fin.posting_amount_ranks(read_table(spark, data_dir, "gl_postings"))


def report_view_reconciliation(
    spark: SparkSession, data_dir: str, view_name: str = "finance_report", views_dir: str | None = None
) -> DataFrame:
    """Publish the wide reporting view and reconcile it with the ledger per month and scenario.

    The definition is kept under ``views_dir`` (default: a folder beside the shared checkpoints), where any later session
    finds it with ``tabulon.sources.views.open_view``. It replaces an earlier view of that name.
    """
    paths = [table_path(data_dir, t) for t in ("gl_postings", "gl_accounts", "cost_centers")]
    view = publish_view(spark, view_name, fin.wide_view_query(*paths), views_dir)
    return fin.view_reconciliation(*_ledger(spark, data_dir), view)
