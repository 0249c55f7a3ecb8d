"""The command line lists the reports and runs one into a Parquet folder."""

from __future__ import annotations

from tabulon.__main__ import main


def test_list_shows_reports(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "budget_variance_pct" in out and "ledger_month_close" in out


def test_run_writes_result(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    assert main(["run", "control_totals", small_dir, "since=2024-06-01", "--out", target]) == 0
    rows = spark.read.parquet(target).collect()
    assert rows and set(rows[0].asDict()) == {"scenario", "rows_cnt", "total_amount"}
