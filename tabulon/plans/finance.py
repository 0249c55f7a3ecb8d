"""Finance reports over the general ledger: control totals, P&L, budget variance, data quality.

Inputs are the ledger fact (``gl_postings``) and its dimensions (``gl_accounts``,
``cost_centers``). Money is summed as exact decimals; ratios are divided once, as doubles,
after summing. Scenario, group and line texts are compared exactly, so ``'BUDGET'`` and
``'Budget '`` are not ``'Budget'``.

Plan shape: the fact is always the streamed side. Month filters are half-open date ranges on
``posting_date`` so they reach the Parquet scan. The dimensions are small, fixed-size tables,
so Spark's size-checked automatic broadcast turns every dimension join into a map-side hash
join; aggregates are partial (map-side) before their shuffle, which also absorbs the hot cost
centre that holds a tenth of all postings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.functions.columns import as_date, in_month, money, ratio, year_month
from tabulon.operators.earlier import larger_earlier

KEY_COLUMNS = ("posting_date", "account_id", "cost_center_id", "entity_id", "scenario")
ACTUAL, BUDGET, FORECAST = "Actual", "Budget", "Forecast"


def _signed(postings: DataFrame, accounts: DataFrame, *account_cols: str) -> DataFrame:
    """Postings with a mapped account, carrying ``signed = amount * sign_multiplier``.

    Inner join: NULL or unknown accounts drop out, as the reports require.
    """
    acc = accounts.select("account_id", "sign_multiplier", *account_cols)
    return postings.join(acc, "account_id").withColumn(
        "signed", F.col("amount") * F.col("sign_multiplier")
    )


def _scenario_sum(scenario: str, value: str = "signed") -> F.Column:
    """Sum of ``value`` over rows of one scenario; 0 when there is none."""
    return F.coalesce(F.sum(F.when(F.col("scenario") == scenario, F.col(value))), F.lit(0))


def control_totals(postings: DataFrame, since: str = "2025-01-01") -> DataFrame:
    """Row count and unsigned amount total per scenario since a date (load sanity check)."""
    return (
        postings.where(F.col("posting_date") >= F.lit(as_date(since)))
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("rows_cnt"), money(F.sum("amount")).alias("total_amount"))
        .orderBy("scenario")
    )


CONTROL_TOTALS_SQL = """
SELECT scenario, count(*)::BIGINT AS rows_cnt, sum(amount)::DECIMAL(38,2) AS total_amount
FROM gl_postings WHERE posting_date >= DATE '2025-01-01'
GROUP BY scenario ORDER BY scenario
"""


def pnl_by_line(
    postings: DataFrame, accounts: DataFrame, month: str = "2025-12", scenario: str = ACTUAL
) -> DataFrame:
    """Signed P&L amount per P&L line for one month and one scenario."""
    rows = postings.where(in_month("posting_date", month) & (F.col("scenario") == scenario))
    return (
        _signed(rows, accounts, "pnl_line")
        .groupBy("pnl_line")
        .agg(money(F.sum("signed")).alias("pnl_amount"))
        .select(F.lit(month).alias("year_month"), "pnl_line", "pnl_amount")
        .orderBy("pnl_line")
    )


PNL_BY_LINE_SQL = """
SELECT '2025-12' AS year_month, a.pnl_line,
       sum(p.amount * a.sign_multiplier)::DECIMAL(38,2) AS pnl_amount
FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
WHERE strftime(p.posting_date, '%Y-%m') = '2025-12' AND p.scenario = 'Actual'
GROUP BY a.pnl_line ORDER BY a.pnl_line
"""


def _variance_base(postings: DataFrame, accounts: DataFrame, month: str) -> DataFrame:
    rows = postings.where(in_month("posting_date", month) & F.col("scenario").isin(ACTUAL, BUDGET))
    return (
        _signed(rows, accounts, "pnl_line")
        .groupBy("pnl_line")
        .agg(
            money(_scenario_sum(ACTUAL)).alias("actual_amt"),
            money(_scenario_sum(BUDGET)).alias("budget_amt"),
        )
        .withColumn("variance_amt", money(F.col("actual_amt") - F.col("budget_amt")))
    )


def budget_variance(postings: DataFrame, accounts: DataFrame, month: str = "2025-12") -> DataFrame:
    """Signed Actual, Budget and their difference per P&L line for one month."""
    return _variance_base(postings, accounts, month).select(
        F.lit(month).alias("year_month"), "pnl_line", "actual_amt", "budget_amt", "variance_amt"
    )


_VARIANCE_BASE_SQL = """
WITH base AS (
  SELECT a.pnl_line,
         coalesce(sum(CASE WHEN p.scenario = 'Actual' THEN p.amount * a.sign_multiplier END), 0)
           ::DECIMAL(38,2) AS actual_amt,
         coalesce(sum(CASE WHEN p.scenario = 'Budget' THEN p.amount * a.sign_multiplier END), 0)
           ::DECIMAL(38,2) AS budget_amt
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE strftime(p.posting_date, '%Y-%m') = '2025-12' AND p.scenario IN ('Actual', 'Budget')
  GROUP BY a.pnl_line)
"""

BUDGET_VARIANCE_SQL = _VARIANCE_BASE_SQL + """
SELECT '2025-12' AS year_month, pnl_line, actual_amt, budget_amt,
       (actual_amt - budget_amt)::DECIMAL(38,2) AS variance_amt
FROM base
"""


def budget_variance_pct(
    postings: DataFrame, accounts: DataFrame, month: str = "2025-12"
) -> DataFrame:
    """Budget variance per P&L line with variance as a fraction of budget (NULL on 0 budget)."""
    return (
        _variance_base(postings, accounts, month)
        .withColumn("variance_pct", ratio(F.col("variance_amt"), F.col("budget_amt")))
        .select("pnl_line", "actual_amt", "budget_amt", "variance_amt", "variance_pct")
        .orderBy("pnl_line")
    )


BUDGET_VARIANCE_PCT_SQL = _VARIANCE_BASE_SQL + """
SELECT pnl_line, actual_amt, budget_amt, (actual_amt - budget_amt)::DECIMAL(38,2) AS variance_amt,
       CASE WHEN budget_amt = 0 THEN NULL
            ELSE (actual_amt - budget_amt)::DOUBLE / budget_amt::DOUBLE END AS variance_pct
FROM base ORDER BY pnl_line
"""


def top_opex_overspend(
    postings: DataFrame,
    accounts: DataFrame,
    centers: DataFrame,
    month: str = "2025-12",
    k: int = 10,
) -> DataFrame:
    """The ``k`` cost-centre names with the largest unsigned OPEX overspend in one month.

    Centres sharing a name merge. Ties break by name, NULL last. ``limit`` after ``orderBy``
    plans as a top-k (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows.
    """
    rows = postings.where(in_month("posting_date", month) & F.col("scenario").isin(ACTUAL, BUDGET))
    opex = accounts.where(F.col("account_group") == "OPEX").select("account_id")
    named = rows.join(opex, "account_id").join(
        centers.select("cost_center_id", "cost_center_name"), "cost_center_id"
    )
    return (
        named.groupBy("cost_center_name")
        .agg(
            money(_scenario_sum(ACTUAL, "amount")).alias("actual_opex"),
            money(_scenario_sum(BUDGET, "amount")).alias("budget_opex"),
        )
        .withColumn("variance_opex", money(F.col("actual_opex") - F.col("budget_opex")))
        .orderBy(F.col("variance_opex").desc(), F.col("cost_center_name").asc_nulls_last())
        .limit(k)
    )


TOP_OPEX_OVERSPEND_SQL = """
SELECT c.cost_center_name,
       coalesce(sum(CASE WHEN p.scenario = 'Actual' THEN p.amount END), 0)::DECIMAL(38,2) AS actual_opex,
       coalesce(sum(CASE WHEN p.scenario = 'Budget' THEN p.amount END), 0)::DECIMAL(38,2) AS budget_opex,
       (coalesce(sum(CASE WHEN p.scenario = 'Actual' THEN p.amount END), 0)
        - coalesce(sum(CASE WHEN p.scenario = 'Budget' THEN p.amount END), 0))::DECIMAL(38,2)
         AS variance_opex
FROM gl_postings p
JOIN gl_accounts a ON p.account_id = a.account_id
JOIN cost_centers c ON p.cost_center_id = c.cost_center_id
WHERE strftime(p.posting_date, '%Y-%m') = '2025-12' AND p.scenario IN ('Actual', 'Budget')
  AND a.account_group = 'OPEX'
GROUP BY c.cost_center_name
ORDER BY variance_opex DESC, c.cost_center_name ASC NULLS LAST
LIMIT 10
"""


def revenue_mom(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly signed Actual revenue and its change against the previous month present.

    The window runs over the monthly aggregate (one row per month), so its single partition
    holds a few dozen rows whatever the ledger size.
    """
    revenue = accounts.where(F.col("account_group") == "Revenue")
    monthly = (
        _signed(postings.where(F.col("scenario") == ACTUAL), revenue)
        .groupBy(year_month("posting_date").alias("year_month"))
        .agg(money(F.coalesce(F.sum("signed"), F.lit(0))).alias("revenue_amt"))
    )
    prev = F.lag("revenue_amt").over(Window.orderBy("year_month"))
    return (
        monthly.withColumn("prev_revenue", prev)
        .withColumn(
            "mom_change_pct",
            ratio(F.col("revenue_amt") - F.col("prev_revenue"), F.abs(F.col("prev_revenue"))),
        )
        .orderBy("year_month")
    )


REVENUE_MOM_SQL = """
WITH m AS (
  SELECT strftime(p.posting_date, '%Y-%m') AS year_month,
         coalesce(sum(p.amount * a.sign_multiplier), 0)::DECIMAL(38,2) AS revenue_amt
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.scenario = 'Actual' AND a.account_group = 'Revenue'
  GROUP BY 1)
SELECT year_month, revenue_amt, lag(revenue_amt) OVER (ORDER BY year_month) AS prev_revenue,
       CASE WHEN lag(revenue_amt) OVER (ORDER BY year_month) = 0 THEN NULL
            ELSE (revenue_amt - lag(revenue_amt) OVER (ORDER BY year_month))::DOUBLE
                 / abs(lag(revenue_amt) OVER (ORDER BY year_month))::DOUBLE END AS mom_change_pct
FROM m ORDER BY year_month
"""


def missing_scenarios(
    postings: DataFrame,
    month: str = "2025-12",
    required: Iterable[str] = (ACTUAL, BUDGET, FORECAST),
) -> DataFrame:
    """Required scenarios that have no ledger row in a month; empty when the month is complete.

    The month's postings are first cut to the required scenarios and reduced to their
    distinct values (a partial aggregate), so the anti join only ever sees a handful of rows.
    """
    wanted = sorted(set(required))
    spark = postings.sparkSession
    req = spark.createDataFrame([(s,) for s in wanted], "scenario string")
    present = (
        postings.where(in_month("posting_date", month) & F.col("scenario").isin(*wanted))
        .select("scenario")
        .distinct()
    )
    return req.join(F.broadcast(present), "scenario", "left_anti")


MISSING_SCENARIOS_SQL = """
SELECT r.scenario FROM (VALUES ('Actual'), ('Budget'), ('Forecast')) AS r(scenario)
WHERE NOT EXISTS (SELECT 1 FROM gl_postings p
                  WHERE p.scenario = r.scenario AND strftime(p.posting_date, '%Y-%m') = '2025-12')
"""


def duplicate_keys(postings: DataFrame, key: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Ledger keys carried by two or more rows, most repeated first (NULLs group together)."""
    cols = list(key)
    return (
        postings.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= 2)
        .orderBy(F.col("cnt").desc(), *cols)  # counts alone would sort nearly all keys in one task
    )


DUPLICATE_KEYS_SQL = """
SELECT posting_date, account_id, cost_center_id, entity_id, scenario, count(*)::BIGINT AS cnt
FROM gl_postings GROUP BY ALL HAVING count(*) >= 2 ORDER BY cnt DESC
"""


def unmapped_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ledger account ids missing from the account dimension, NULL included."""
    used = postings.select("account_id").distinct()
    return used.join(accounts.select("account_id"), "account_id", "left_anti").orderBy(
        "account_id"
    )


UNMAPPED_ACCOUNTS_SQL = """
SELECT DISTINCT p.account_id FROM gl_postings p
WHERE NOT EXISTS (SELECT 1 FROM gl_accounts a WHERE a.account_id = p.account_id)
ORDER BY 1
"""

WIDE_VIEW_COLUMNS = (
    "posting_date", "year", "month", "year_month", "entity_id", "cost_center_name",
    "account_name", "account_group", "pnl_line", "sign_multiplier", "scenario", "amount",
    "amount_pnl",
)


def finance_wide_view(postings: DataFrame, accounts: DataFrame, centers: DataFrame) -> DataFrame:
    """Flat reporting view: every mapped posting with calendar fields, centre, account, sign."""
    acc = accounts.select(
        "account_id", "account_name", "account_group", "pnl_line", "sign_multiplier"
    )
    return (
        postings.join(acc, "account_id")
        .join(centers.select("cost_center_id", "cost_center_name"), "cost_center_id")
        .select(
            "posting_date",
            F.year("posting_date").alias("year"),
            F.month("posting_date").alias("month"),
            year_month("posting_date").alias("year_month"),
            "entity_id", "cost_center_name", "account_name", "account_group", "pnl_line",
            "sign_multiplier", "scenario", "amount",
            money(F.col("amount") * F.col("sign_multiplier")).alias("amount_pnl"),
        )
    )


def wide_view_query(postings: str, accounts: str, centers: str) -> str:
    """The flat reporting view as SQL over three Parquet tables, given by path."""
    return f"""
        SELECT posting_date, year(posting_date) AS year, month(posting_date) AS month,
               date_format(posting_date, 'yyyy-MM') AS year_month, entity_id, cost_center_name,
               account_name, account_group, pnl_line, sign_multiplier, scenario, amount,
               CAST(amount * sign_multiplier AS DECIMAL(38, 2)) AS amount_pnl
        FROM parquet.`{postings}`
        JOIN parquet.`{accounts}` USING (account_id)
        JOIN parquet.`{centers}` USING (cost_center_id)
    """


def publish_wide_view(
    spark: SparkSession, postings: str, accounts: str, centers: str, name: str = "finance_wide_view"
) -> DataFrame:
    """Store the flat reporting view over three Parquet tables, given by path, under ``name``.

    The view is kept in the session catalog, so other sessions see it; with a metastore it
    outlives the application. It replaces any earlier view of that name.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {wide_view_query(postings, accounts, centers)}")
    return spark.table(name)


FINANCE_WIDE_VIEW_SQL = """
SELECT p.posting_date, year(p.posting_date)::INT AS year, month(p.posting_date)::INT AS month,
       strftime(p.posting_date, '%Y-%m') AS year_month, p.entity_id, c.cost_center_name,
       a.account_name, a.account_group, a.pnl_line, a.sign_multiplier, p.scenario, p.amount,
       (p.amount * a.sign_multiplier)::DECIMAL(38,2) AS amount_pnl
FROM gl_postings p
JOIN gl_accounts a ON p.account_id = a.account_id
JOIN cost_centers c ON p.cost_center_id = c.cost_center_id
"""


def pnl_monthly_series(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed P&L amount and row count for every (month, scenario, P&L line)."""
    return (
        _signed(postings, accounts, "pnl_line")
        .groupBy(year_month("posting_date").alias("year_month"), "scenario", "pnl_line")
        .agg(
            money(F.coalesce(F.sum("signed"), F.lit(0))).alias("pnl_amount"),
            F.count(F.lit(1)).alias("rows_cnt"),
        )
    )


PNL_MONTHLY_SERIES_SQL = """
SELECT strftime(p.posting_date, '%Y-%m') AS year_month, p.scenario, a.pnl_line,
       coalesce(sum(p.amount * a.sign_multiplier), 0)::DECIMAL(38,2) AS pnl_amount,
       count(*)::BIGINT AS rows_cnt
FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
GROUP BY ALL
"""


def cost_center_variance(
    postings: DataFrame, accounts: DataFrame, centers: DataFrame
) -> DataFrame:
    """Signed Actual against Budget per cost centre and month, for every month.

    Aggregates first and attaches the centre name afterwards, so the name lookup joins one
    row per (month, centre) instead of one per posting.
    """
    rows = postings.where(F.col("scenario").isin(ACTUAL, BUDGET))
    agg = (
        _signed(rows, accounts)
        .groupBy(year_month("posting_date").alias("year_month"), "cost_center_id")
        .agg(
            money(_scenario_sum(ACTUAL)).alias("actual_amt"),
            money(_scenario_sum(BUDGET)).alias("budget_amt"),
        )
    )
    return (
        agg.join(centers.select("cost_center_id", "cost_center_name"), "cost_center_id", "left")
        .withColumn("variance_amt", money(F.col("actual_amt") - F.col("budget_amt")))
        .withColumn("variance_pct", ratio(F.col("variance_amt"), F.col("budget_amt")))
        .select(
            "year_month", "cost_center_id", "cost_center_name", "actual_amt", "budget_amt",
            "variance_amt", "variance_pct",
        )
    )


COST_CENTER_VARIANCE_SQL = """
WITH agg AS (
  SELECT strftime(p.posting_date, '%Y-%m') AS year_month, p.cost_center_id,
         coalesce(sum(CASE WHEN p.scenario = 'Actual' THEN p.amount * a.sign_multiplier END), 0)
           ::DECIMAL(38,2) AS actual_amt,
         coalesce(sum(CASE WHEN p.scenario = 'Budget' THEN p.amount * a.sign_multiplier END), 0)
           ::DECIMAL(38,2) AS budget_amt
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.scenario IN ('Actual', 'Budget')
  GROUP BY 1, 2)
SELECT g.year_month, g.cost_center_id, c.cost_center_name, g.actual_amt, g.budget_amt,
       (g.actual_amt - g.budget_amt)::DECIMAL(38,2) AS variance_amt,
       CASE WHEN g.budget_amt = 0 THEN NULL
            ELSE (g.actual_amt - g.budget_amt)::DOUBLE / g.budget_amt::DOUBLE END AS variance_pct
FROM agg g LEFT JOIN cost_centers c ON g.cost_center_id = c.cost_center_id
"""


def approx_ledger_key_cardinality(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimates per (month, scenario).

    Each sketch is a fixed-size register array merged map-side, so the cost is one pass and a
    shuffle of one sketch per group and task, whatever the ledger size. ``rsd`` 0.01 keeps
    the estimates well inside 5%.
    """
    key = F.struct("posting_date", "account_id", "cost_center_id", "entity_id")
    return postings.groupBy(
        year_month("posting_date").alias("year_month"), "scenario"
    ).agg(
        F.count(F.lit(1)).alias("rows_cnt"),
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
        F.approx_count_distinct("cost_center_id", rsd).alias("approx_centers"),
        F.approx_count_distinct(key, rsd).alias("approx_keys"),
    )


def quality_checks(
    postings: DataFrame,
    accounts: DataFrame,
    month: str = "2025-12",
    required: Iterable[str] = (ACTUAL, BUDGET, FORECAST),
) -> DataFrame:
    """One row per ledger load check: ``check_name, violations, passed``.

    The whole-ledger checks derive from one aggregate of exact rows (all seven columns): its
    groups give the exact-repeat count directly and, regrouped by the five key columns, the
    duplicate keys; Spark computes that shuffle once and reuses it for both. The unmapped
    check asks for the account ids of those groups, which Catalyst reduces to a one-column
    scan with a map-side distinct.
    """
    all_cols = postings.columns
    exact = postings.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    repeats = exact.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
    dup = (
        exact.groupBy(*KEY_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    unmapped = (
        exact.select("account_id")
        .distinct()
        .join(accounts.select("account_id"), "account_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    missing = missing_scenarios(postings, month, required).agg(
        F.count(F.lit(1)).alias("violations")
    )
    parts = [
        missing.select(F.lit("missing_scenario").alias("check_name"), "violations"),
        dup.select(F.lit("duplicate_key").alias("check_name"), "violations"),
        repeats.select(F.lit("exact_repeat").alias("check_name"), "violations"),
        unmapped.select(F.lit("unmapped_account").alias("check_name"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


LEDGER_QUALITY_GATE_SQL = """
SELECT 'missing_scenario' AS check_name, count(*)::BIGINT AS violations, count(*) = 0 AS passed
FROM (VALUES ('Actual'), ('Budget'), ('Forecast')) AS r(scenario)
WHERE NOT EXISTS (SELECT 1 FROM gl_postings p
                  WHERE p.scenario = r.scenario AND strftime(p.posting_date, '%Y-%m') = '2025-12')
UNION ALL
SELECT 'duplicate_key', count(*)::BIGINT, count(*) = 0 FROM (
  SELECT 1 FROM gl_postings
  GROUP BY posting_date, account_id, cost_center_id, entity_id, scenario HAVING count(*) >= 2)
UNION ALL
SELECT 'exact_repeat', ((SELECT count(*) FROM gl_postings)
                        - (SELECT count(*) FROM (SELECT DISTINCT * FROM gl_postings)))::BIGINT,
       (SELECT count(*) FROM gl_postings) = (SELECT count(*) FROM (SELECT DISTINCT * FROM gl_postings))
UNION ALL
SELECT 'unmapped_account', count(*)::BIGINT, count(*) = 0 FROM (
  SELECT DISTINCT p.account_id FROM gl_postings p
  WHERE NOT EXISTS (SELECT 1 FROM gl_accounts a WHERE a.account_id = p.account_id))
"""


def ledger_late_arrivals(postings: DataFrame, min_days: int = 30) -> DataFrame:
    """Actual postings that arrived more than ``min_days`` after their posting date, per month.

    A close reads this to see how much of a month is still moving: late rows and amount, the
    longest delay, and the late share of the month's Actual rows.
    """
    actual = postings.where(F.col("scenario") == ACTUAL).withColumn(
        "delay", F.datediff(F.to_date("loaded_at"), F.col("posting_date"))
    )
    late = F.col("delay") > min_days
    return (
        actual.groupBy(year_month("posting_date").alias("year_month"))
        .agg(
            F.count_if(late).alias("late_rows"),
            money(F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0))).alias("late_amount"),
            F.max(F.when(late, F.col("delay"))).alias("max_delay_days"),
            ratio(F.count_if(late), F.count(F.lit(1))).alias("late_share"),
        )
        .orderBy("year_month")
    )


LEDGER_LATE_ARRIVALS_SQL = """
SELECT strftime(posting_date, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE loaded_at::DATE - posting_date > 30)::BIGINT AS late_rows,
       coalesce(sum(amount) FILTER (WHERE loaded_at::DATE - posting_date > 30), 0)::DECIMAL(38,2)
         AS late_amount,
       max(loaded_at::DATE - posting_date) FILTER (WHERE loaded_at::DATE - posting_date > 30)
         ::INT AS max_delay_days,
       (count(*) FILTER (WHERE loaded_at::DATE - posting_date > 30))::DOUBLE / count(*)
         AS late_share
FROM gl_postings WHERE scenario = 'Actual' GROUP BY 1 ORDER BY 1
"""


def scenario_variants(
    postings: DataFrame, canonical: Iterable[str] = (ACTUAL, BUDGET, FORECAST)
) -> DataFrame:
    """Scenario texts that are not canonical, with the canonical scenario they most resemble.

    ``canonical_scenario`` is the canonical value equal after trimming spaces and ignoring case
    (``'BUDGET'``, ``'Budget '`` and ``'actual'`` map back), NULL for unknown texts such as
    ``'Plan'`` or a NULL scenario. Counted on the whole ledger before a load is accepted.
    """
    names = sorted(set(canonical))
    known = postings.sparkSession.createDataFrame(
        [(n.strip().lower(), n) for n in names], "key string, canonical_scenario string"
    )
    counts = (
        postings.where(~F.col("scenario").isin(*names) | F.col("scenario").isNull())
        .groupBy("scenario")
        .agg(F.count(F.lit(1)).alias("rows_cnt"))
    )
    return (
        counts.join(F.broadcast(known), F.lower(F.trim("scenario")) == F.col("key"), "left")
        .select("scenario", "canonical_scenario", "rows_cnt")
        .orderBy(F.col("rows_cnt").desc())
    )


SCENARIO_VARIANTS_SQL = """
SELECT p.scenario, k.canonical_scenario, count(*)::BIGINT AS rows_cnt
FROM gl_postings p
LEFT JOIN (VALUES ('actual', 'Actual'), ('budget', 'Budget'), ('forecast', 'Forecast'))
  AS k(key, canonical_scenario) ON lower(trim(p.scenario)) = k.key
WHERE p.scenario IS NULL OR p.scenario NOT IN ('Actual', 'Budget', 'Forecast')
GROUP BY p.scenario, k.canonical_scenario ORDER BY rows_cnt DESC
"""


def view_reconciliation(
    postings: DataFrame, accounts: DataFrame, centers: DataFrame, view: DataFrame
) -> DataFrame:
    """Rows and amounts of the ledger and of a published reporting view, per month and scenario.

    The view drops postings without a known account or cost centre; they are counted, so
    ``ledger_rows = view_rows + unknown_account_rows + unknown_center_rows``.
    """
    known = accounts.select("account_id", F.lit(True).alias("known_account"))
    on_file = centers.select("cost_center_id", F.lit(True).alias("known_center"))
    account, center = (F.col(c).isNotNull() for c in ("known_account", "known_center"))
    total = money(F.coalesce(F.sum("amount"), F.lit(0)))
    ledger = (
        postings.join(known, "account_id", "left").join(on_file, "cost_center_id", "left")
        .groupBy(year_month("posting_date").alias("year_month"), "scenario")
        .agg(
            F.count(F.lit(1)).alias("ledger_rows"), total.alias("ledger_amount"),
            F.count_if(~account).alias("unknown_account_rows"),
            F.count_if(account & ~center).alias("unknown_center_rows"),
        )
    )
    shown = view.groupBy(F.col("year_month").alias("of_month"), F.col("scenario").alias("of_scenario")).agg(
        F.count(F.lit(1)).alias("view_rows"), total.alias("view_amount")
    )
    same = (F.col("year_month") == F.col("of_month")) & F.col("scenario").eqNullSafe(F.col("of_scenario"))
    return ledger.join(shown, same, "left").select(
        "year_month", "scenario", "ledger_rows", "ledger_amount",
        F.coalesce("view_rows", F.lit(0)).alias("view_rows"),
        money(F.coalesce("view_amount", F.lit(0))).alias("view_amount"),
        "unknown_account_rows", "unknown_center_rows",
    )


VIEW_RECONCILIATION_SQL = """
SELECT strftime(p.posting_date, '%Y-%m') AS year_month, p.scenario, count(*) AS ledger_rows,
       coalesce(sum(p.amount), 0)::DECIMAL(38,2) AS ledger_amount,
       count(*) FILTER (a.account_id IS NOT NULL AND c.cost_center_id IS NOT NULL) AS view_rows,
       coalesce(sum(p.amount) FILTER (a.account_id IS NOT NULL AND c.cost_center_id IS NOT NULL), 0)::DECIMAL(38,2) AS view_amount,
       count(*) FILTER (a.account_id IS NULL) AS unknown_account_rows,
       count(*) FILTER (a.account_id IS NOT NULL AND c.cost_center_id IS NULL) AS unknown_center_rows
FROM gl_postings p
LEFT JOIN gl_accounts a ON p.account_id = a.account_id
LEFT JOIN cost_centers c ON p.cost_center_id = c.cost_center_id
GROUP BY 1, 2
"""


def pnl_revision_history(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """The Actual P&L of each month as it was known after each load month.

    Two time axes: the month a posting belongs to and the month it arrived in. The running sum goes over
    the monthly totals only, a few rows per line, so a busy line is no hot key.
    """
    acc = accounts.select("account_id", "pnl_line", "sign_multiplier")
    signed = F.col("amount") * F.col("sign_multiplier")
    added = (
        postings.where(F.col("scenario") == ACTUAL).join(acc, "account_id")
        .groupBy(year_month("posting_date").alias("year_month"), "pnl_line", year_month("loaded_at").alias("load_month"))
        .agg(money(F.coalesce(F.sum(signed), F.lit(0))).alias("added_amt"))
    )
    so_far = Window.partitionBy("year_month", "pnl_line").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("known_amt", money(F.sum("added_amt").over(so_far)))


PNL_REVISION_HISTORY_SQL = """
WITH added AS (
  SELECT strftime(p.posting_date, '%Y-%m') AS year_month, a.pnl_line,
         strftime(p.loaded_at, '%Y-%m') AS load_month,
         coalesce(sum(p.amount * a.sign_multiplier), 0)::DECIMAL(38,2) AS added_amt
  FROM gl_postings p JOIN gl_accounts a ON p.account_id = a.account_id
  WHERE p.scenario = 'Actual' GROUP BY ALL)
SELECT n.year_month, n.pnl_line, n.load_month, n.added_amt,
       (SELECT sum(e.added_amt) FROM added e
        WHERE e.year_month = n.year_month AND e.pnl_line IS NOT DISTINCT FROM n.pnl_line
          AND e.load_month <= n.load_month)::DECIMAL(38,2) AS known_amt
FROM added n
"""


def posting_amount_ranks(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every posting with the number of earlier postings of its account and scenario, and how many were larger.

    Earlier means loaded in an earlier month, so a new load changes nothing for the rows before it. Sizes are
    amounts without their sign; equal ones are not larger. Postings without an amount are left out, repeated ones
    count each time, and a NULL account or scenario is a value like any other.
    """
    loaded = F.col("loaded_at")
    rows = postings.where(F.col("amount").isNotNull()).select(
        *postings.columns,
        F.to_json(F.struct("account_id", "scenario")).alias("peers"),
        (F.abs("amount") * 100).cast("bigint").alias("size"),
        (F.year(loaded) * 12 + F.month(loaded)).alias("period"),
    )
    larger = larger_earlier(rows.groupBy("peers", "size", "period").agg(F.count(F.lit(1)).alias("n")), partitions)
    before = Window.partitionBy("peers").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("peers", "period").agg(F.count(F.lit(1)).alias("n")).select(
        "peers", "period", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier_postings")
    )
    return (
        rows.join(larger, ["peers", "size", "period"]).join(earlier, ["peers", "period"])
        .select(*postings.columns, "earlier_postings", "larger_earlier")
    )


POSTING_AMOUNT_RANKS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER () AS n, date_trunc('month', loaded_at) AS load_month
  FROM gl_postings WHERE amount IS NOT NULL)
SELECT a.posting_date, a.account_id, a.cost_center_id, a.entity_id, a.scenario, a.amount, a.loaded_at,
       count(b.n) AS earlier_postings,
       count(b.n) FILTER (abs(b.amount) > abs(a.amount)) AS larger_earlier
FROM p a LEFT JOIN p b
  ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.scenario IS NOT DISTINCT FROM b.scenario
  AND b.load_month < a.load_month
GROUP BY a.n, a.posting_date, a.account_id, a.cost_center_id, a.entity_id, a.scenario, a.amount, a.loaded_at
"""
