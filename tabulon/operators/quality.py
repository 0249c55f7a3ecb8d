"""Constraint audits: key, not-null and length rules checked in one pass per table.

A database enforces these rules when rows are written; a lake of Parquet files does not, so
the rules are re-aimed as an audit that counts violations. All rules of a table are evaluated
by a single aggregate (one scan, partial aggregation before the shuffle) and then unpivoted
into one row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("table_name", "rule", "column_name", "violations")


def audit(
    df: DataFrame,
    table: str,
    key: str | None = None,
    not_null: Iterable[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count violations of each rule: ``table_name, rule, column_name, violations``.

    ``key``: rows minus distinct non-NULL values minus NULL rows (0 for a clean key).
    ``not_null``: rows holding NULL. ``max_length``: rows longer than the limit, counted in
    characters (Unicode code points), spaces and tabs included.
    """
    checks: list[tuple[str, str, F.Column]] = []
    if key:
        k = F.col(key)
        checks.append(("key", key, F.count(F.lit(1)) - F.count_distinct(k) - F.count_if(k.isNull())))
    for c in not_null:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, limit in (max_length or {}).items():
        checks.append(("max_length", c, F.count_if(F.char_length(F.col(c)) > limit)))
    totals = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(col).alias("column_name"), F.col(f"v{i}").cast("bigint").alias("violations"),
        )
        for i, (rule, col, _) in enumerate(checks)
    ])
    return totals.select(F.inline(rows))
