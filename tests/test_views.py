"""Published views as another session reads them."""

from __future__ import annotations

import pytest

from tabulon.jobs import finance
from tabulon.plans import finance as fin
from tabulon.sources.views import open_view, publish_view
from tests.oracle import assert_matches


def test_later_session_reads_the_latest_definition(spark, tmp_path):
    folder = str(tmp_path / "views")
    publish_view(spark, "v", "SELECT 1 AS a", folder)
    publish_view(spark, "other", "SELECT 3 AS a", folder)
    publish_view(spark, "v", "SELECT 2 AS a", folder)
    later = spark.newSession()
    assert open_view(later, "v", folder).first().a == 2 and later.table("v").first().a == 2
    with pytest.raises(LookupError):
        open_view(later, "missing", folder)
    with pytest.raises(Exception, match="nowhere"):
        publish_view(spark, "v", "SELECT * FROM nowhere", folder)
    assert open_view(later, "v", folder).first().a == 2


def test_report_view_adds_up_with_the_ledger(spark, odd_dir, tmp_path):
    report = finance.report_view_reconciliation(spark, odd_dir, "report", str(tmp_path))
    assert_matches(report, odd_dir, fin.VIEW_RECONCILIATION_SQL)
    rows = report.collect()
    assert all(r.ledger_rows == r.view_rows + r.unknown_account_rows + r.unknown_center_rows for r in rows)
    assert open_view(spark.newSession(), "report", str(tmp_path)).count() == sum(r.view_rows for r in rows)
