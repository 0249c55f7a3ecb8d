"""Reports that promise an order return their rows in it."""

from __future__ import annotations

from functools import partial

import pytest

from tabulon.jobs import finance, org, retail, sales

valued = partial(sales.high_value_customers, year=1997, min_orders=1, value_over=1)
ORDERS = [
    ("budget_variance_pct", finance.budget_variance_pct, ["pnl_line"], False),
    ("control_totals", finance.control_totals, ["scenario"], False),
    ("duplicate_keys", finance.duplicate_keys, ["cnt"], True),
    ("high_value_customers", valued, ["total_value"], True),
    ("ledger_month_close", finance.ledger_month_close, ["pnl_line"], False),
    ("mid_volume_cities", retail.mid_volume_cities, ["nr_of_customers"], True),
    ("org_levels", org.org_levels, ["level", "manager_id"], False),
    ("org_paths", org.org_paths, ["level", "reporting_path"], False),
    ("pnl_by_line", finance.pnl_by_line, ["pnl_line"], False),
    ("revenue_mom", finance.revenue_mom, ["year_month"], False),
    ("shipping_share", retail.shipping_share, ["delivery_state", "shipping_mode"], False),
]


@pytest.mark.parametrize("name,report,by,falling", ORDERS, ids=[o[0] for o in ORDERS])
def test_rows_come_in_order(spark, sf_dir, name, report, by, falling):
    frame = report(spark, sf_dir)
    keys = [tuple((row[c] is not None, row[c]) for c in by) for row in frame.collect()]
    assert len(keys) > 1
    pairs = list(zip(keys, keys[1:]))
    assert all(b <= a if falling else a <= b for a, b in pairs)
