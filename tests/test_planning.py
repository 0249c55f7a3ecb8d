"""Planning reports against SQL over the same tables, odd rows included."""

from __future__ import annotations

import pytest

from tabulon.jobs import planning as jobs
from tabulon.plans import planning
from tests.oracle import assert_matches

CASES = [
    ("delivery_zip_cleanup", jobs.delivery_zip_cleanup, planning.DELIVERY_ZIP_CLEANUP_SQL),
    ("customer_retention", jobs.customer_retention, planning.CUSTOMER_RETENTION_SQL),
    ("items_bought_together", jobs.items_bought_together, planning.ITEMS_BOUGHT_TOGETHER_SQL),
    ("stock_runout_dates", jobs.stock_runout_dates, planning.STOCK_RUNOUT_DATES_SQL),
    ("restaurant_daily_profit", jobs.restaurant_daily_profit, planning.RESTAURANT_DAILY_PROFIT_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, sf_dir, odd_dir, name, report, sql):
    assert_matches(report(spark, sf_dir), sf_dir, sql)
    assert_matches(report(spark, odd_dir), odd_dir, sql)


def test_zip_codes_keep_their_last_digit(spark):
    # Made-up codes.
    rows = [(1, "A", "000"), (2, "A", " 0012\t"), (3, None, "0A1 "), (4, "A", "12"), (5, None, None), (6, "A", "00-1")]
    found = planning.delivery_zip_cleanup(spark.createDataFrame(rows, "add_id bigint, delivery_city string, delivery_zipcode string"))
    assert sorted((r.add_id, r.clean_zipcode, r.city_addresses) for r in found.collect()) == [(1, "0", 2), (2, "12", 2), (3, "0A1", 1)]
