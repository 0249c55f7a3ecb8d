"""Hierarchy reports against DuckDB's recursive queries and a brute-force upward walk."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tabulon.jobs import org as jobs
from tabulon.plans import org
from tests.oracle import assert_matches

CASES = [
    ("org_levels", jobs.org_levels, org.ORG_LEVELS_SQL),
    ("org_paths", jobs.org_paths, org.ORG_PATHS_SQL),
    ("org_span_of_control", jobs.org_span_of_control, org.ORG_SPAN_OF_CONTROL_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf_dir, name, run, sql):
    assert_matches(run(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches(run(spark, odd_dir), odd_dir, sql)


def brute_force_unreachable(rows):
    manager = {e: m for e, m in rows}
    out = {}
    for e, m in rows:
        seen, cur = [], e
        while True:
            seen.append(cur)
            mgr = manager[cur]
            if mgr is None:
                break
            if mgr not in manager:
                out[e] = (m, "orphan", mgr)
                break
            if mgr in seen:
                loop = seen[seen.index(mgr):]
                out[e] = (m, "cycle", min(loop))
                break
            cur = mgr
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_unreachable_matches_brute_force(spark, folder):
    import os

    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    emp = jobs.read_table(spark, d, "employees")
    rows = [(r.employee_id, r.manager_id) for r in emp.select("employee_id", "manager_id").collect()]
    expected = brute_force_unreachable(rows)
    got = {r.employee_id: (r.manager_id, r.reason, r.blocking_id)
           for r in jobs.org_unreachable(spark, d).collect()}
    assert got == expected


def _emp(spark, rows):
    return spark.createDataFrame(
        rows, "employee_id long, first_name string, last_name string, role string, "
              "manager_id long, hourly_rate decimal(5,2)")


def test_two_roots_orphan_cycle_and_null_name(spark):
    emp = _emp(spark, [
        (1, "Ann", "A", "CEO", None, None), (2, "Bo", "B", "Chair", None, None),
        (3, None, "C", "Lead", 1, Decimal("20.00")), (4, "Dee", "D", "Cook", 3, Decimal("15.50")),
        (5, "Eve", "E", "Cook", 99, Decimal("14.00")),
        (6, "Fay", "F", "Cook", 7, None), (7, "Gus", "G", "Cook", 6, None),
        (8, "Hal", "H", "Cook", 7, Decimal("12.00")), (9, "Ivy", "I", "Cook", 2, Decimal("13.00")),
    ])
    paths = {r.employee_id: (r.level, r.reporting_path) for r in org.org_paths(emp).collect()}
    assert paths == {1: (0, "Ann"), 2: (0, "Bo"), 3: (1, None), 4: (2, None), 9: (1, "Bo > Ivy")}
    span = {r.employee_id: (r.direct_reports, r.total_reports, r.team_hourly_rate)
            for r in org.org_span_of_control(emp).collect()}
    assert span[1] == (1, 2, Decimal("35.50"))
    assert span[4] == (0, 0, Decimal("0.00"))
    bad = {r.employee_id: (r.reason, r.blocking_id) for r in org.org_unreachable(emp).collect()}
    assert bad == {5: ("orphan", 99), 6: ("cycle", 6), 7: ("cycle", 6), 8: ("cycle", 6)}
    assert [r.employee_id for r in org.org_levels(emp, max_depth=1).collect()] == [1, 2, 3, 9]


def test_levels_and_depth_limit(spark):
    emp = _emp(spark, [
        (1, "Ann", "A", "CEO", None, None), (2, "Bo", "B", "Lead", 1, Decimal("20.00")),
        (3, "Cy", "C", "Cook", 2, Decimal("15.00")), (4, "Di", "D", "Cook", 3, None),
        (5, "Ed", "E", "Cook", 77, Decimal("14.00")),
    ])
    assert {(r.employee_id, r.level) for r in org.climb(emp).collect()} == {(1, 0), (2, 1), (3, 2), (4, 3)}
    assert {r.employee_id for r in org.climb(emp, max_depth=1).collect()} == {1, 2}


def test_reporting_cycles_do_not_prolong_the_climb(spark, monkeypatch):
    # Depth 2 beside a loop of two and many flat staff: three rounds, one checkpoint each.
    rows = [(1, "E1", "L", "Boss", None, None), (2, "E2", "L", "Lead", 1, None)]
    rows += [(i, f"E{i}", "L", "Cook", 2, None) for i in range(3, 60)]
    rows += [(90, "E90", "L", "Cook", 91, None), (91, "E91", "L", "Cook", 90, None)]
    emp, rounds = _emp(spark, rows), []
    checkpoint = type(emp).checkpoint
    monkeypatch.setattr(type(emp), "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a))
    span = {r.employee_id: r.total_reports for r in org.org_span_of_control(emp).collect()}
    assert span == {1: 58, 2: 57} | {i: 0 for i in range(3, 60)}
    assert len(rounds) == 3


def test_span_of_control_on_a_long_chain(spark):
    # A single chain 70 deep: every employee's team is everyone below it.
    rows = [(1, "E1", "L", "Boss", None, Decimal("1.00"))]
    rows += [(i, f"E{i}", "L", "Cook", i - 1, Decimal("1.00")) for i in range(2, 71)]
    span = {r.employee_id: (r.direct_reports, r.total_reports, r.team_hourly_rate)
            for r in org.org_span_of_control(_emp(spark, rows)).collect()}
    assert span == {i: (0 if i == 70 else 1, 70 - i, Decimal(70 - i).quantize(Decimal("0.01")))
                    for i in range(1, 71)}
