"""Physical plans of the reports: no cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from tabulon.jobs import finance, org, restaurant, retail, sales

REPORTS = [
    finance.control_totals, finance.pnl_by_line, finance.budget_variance,
    finance.budget_variance_pct, finance.top_opex_overspend, finance.revenue_mom,
    finance.missing_scenarios, finance.duplicate_keys, finance.unmapped_accounts,
    finance.finance_wide_view, finance.pnl_monthly_series, finance.cost_center_variance,
    finance.approx_ledger_key_cardinality, finance.ledger_late_arrivals,
    finance.scenario_variants,
    org.org_levels, org.org_paths, org.org_span_of_control,
    restaurant.order_activity, restaurant.ingredient_cost, restaurant.stock_remaining,
    restaurant.staff_roster, restaurant.item_quantity_sold, restaurant.item_unit_cost,
    restaurant.reorder_list, restaurant.labour_cost, restaurant.labour_cost_monthly,
    restaurant.item_revenue, restaurant.item_margin, restaurant.pos_order_value,
    restaurant.delivery_city_orders, restaurant.ingredient_usage_monthly,
    restaurant.pos_order_anomalies, restaurant.constraint_audit, restaurant.like_filter,
    retail.orders_in_state, retail.orders_compound_filter, retail.shipping_mode_counts,
    retail.state_order_span, retail.mid_volume_cities, retail.shipping_share,
    retail.shipping_share_big_states, retail.shipping_share_with_totals, retail.order_context,
    retail.customer_segments, retail.order_count_histogram, retail.orders_until_now,
    retail.approx_customers_per_mode,
    sales.popular_products, sales.frequent_customers, sales.high_value_customers,
    sales.orders_per_customer, sales.units_per_product, sales.ordered_products,
    sales.active_customers, sales.customer_value_over,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_cartesian_or_row_python(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad


def test_month_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(finance.budget_variance_pct(spark, small_dir, "2025-06"))
    assert "PushedFilters: [IsNotNull(posting_date), GreaterThanOrEqual(posting_date,2025-06-01)" in plan


def test_ledger_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(finance.control_totals(spark, small_dir))
    assert "ReadSchema: struct<posting_date:date,scenario:string,amount:decimal(12,2)>" in plan
