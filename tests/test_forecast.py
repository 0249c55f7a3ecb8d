"""Forecast model: fit equals a brute-force least squares, and it predicts held-out months."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tabulon.jobs import finance as jobs
from tabulon.plans import forecast as fc


def _accounts(spark):
    return spark.createDataFrame(
        [(1, "Sales", "Revenue", "Net Revenue", 1), (2, "Fees", "Revenue", "Other Income", 1),
         (3, "Rent", "OPEX", "Facilities", -1)],
        "account_id bigint, account_name string, account_group string, pnl_line string, "
        "sign_multiplier int")


def _planted(spark, months=48, seed=3):
    """Made-up ledger: trend + seasonality + noise, split over several postings a month."""
    rnd = random.Random(seed)
    rows = []
    for i in range(months):
        d = dt.date(2020 + i // 12, i % 12 + 1, 15)
        truth = 1000 + 25 * i + 200 * math.sin(2 * math.pi * (i % 12) / 12)
        for part in (0.5, 0.3, 0.2):
            amt = truth * part + rnd.uniform(-5, 5)
            rows.append((d, 1, 10, 1, "Actual", Decimal(f"{amt:.2f}"), dt.datetime(2025, 1, 1)))
        rows.append((d, 3, 10, 1, "Actual", Decimal("50.00"), dt.datetime(2025, 1, 1)))
        rows.append((d, 1, 10, 1, "Budget", Decimal("99999.00"), dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(
        rows, "posting_date date, account_id bigint, cost_center_id bigint, entity_id bigint, "
              "scenario string, amount decimal(12,2), loaded_at timestamp_ntz")


def test_fit_equals_least_squares_with_month_dummies(spark, sf_dir):
    p, a, _ = jobs._ledger(spark, sf_dir)
    series = fc.monthly_actuals(p, a)
    trend, levels = fc.fit(series)
    points = series.collect()
    level = {(r.pnl_line, r.moy): r.level for r in levels.collect()}
    for row in trend.collect():
        pts = [r for r in points if r.pnl_line == row.pnl_line]
        moys = sorted({r.moy for r in pts})
        x = np.array([[r.t] + [1.0 if r.moy == m else 0.0 for m in moys] for r in pts])
        coef, *_ = np.linalg.lstsq(x, np.array([r.y for r in pts]), rcond=None)
        assert row.slope == pytest.approx(coef[0], rel=1e-6)
        for m, c in zip(moys, coef[1:]):
            assert level[(row.pnl_line, m)] == pytest.approx(c, rel=1e-6)


def test_held_out_months_are_predicted(spark):
    ledger = _planted(spark)
    cut = dt.date(2023, 1, 1)
    train = ledger.where(ledger.posting_date < cut)
    got = {r.year_month: float(r.amount)
           for r in fc.revenue_forecast(train, _accounts(spark), horizon=12).collect()}
    assert len(got) == 12 and min(got) == "2023-01"
    actual = {}
    for r in ledger.where((ledger.posting_date >= cut) & (ledger.scenario == "Actual")
                          & (ledger.account_id == 1)).collect():
        k = r.posting_date.strftime("%Y-%m")
        actual[k] = actual.get(k, 0.0) + float(r.amount)
    err = [abs(got[k] - v) / v for k, v in actual.items()]
    assert max(err) < 0.01


def test_registered_model_writes_forecast_rows(spark, sf_dir, tmp_path):
    out = jobs.revenue_forecast_model(spark, sf_dir, horizon=6, out_dir=str(tmp_path))
    rows = out.collect()
    lines = {r.pnl_line for r in rows}
    assert lines == {"Net Revenue", "Other Income"}
    assert len(rows) == 12 and {r.scenario for r in rows} == {"Forecast"}
    assert min(r.year_month for r in rows) == "2026-01"
