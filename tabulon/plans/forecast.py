"""Revenue forecast: learn monthly amounts per P&L line from Actual history, project them.

Model, per P&L line: amount = level of the calendar month + slope x month index, fitted by
least squares. The slope comes from deviations within each calendar month, which is the exact
solution with month fixed effects. Everything is a grouped aggregate over the monthly series
(a few dozen rows per line), so the fit costs one pass over the ledger to build that series.

The forecast is written as postings of scenario ``'Forecast'`` on the first day of each
coming month, signed like the P&L (revenue positive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import money, year_month

FORECAST_COLUMNS = (
    "posting_date", "year_month", "pnl_line", "scenario", "amount", "trend", "seasonal",
)


def month_index(d: F.Column) -> F.Column:
    """Months since January of year 0: consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def monthly_actuals(
    postings: DataFrame, accounts: DataFrame, account_group: str = "Revenue"
) -> DataFrame:
    """Signed Actual amount per (P&L line, month) for accounts of ``account_group``."""
    acc = accounts.where(F.col("account_group") == account_group).select(
        "account_id", "pnl_line", "sign_multiplier"
    )
    return (
        postings.where(F.col("scenario") == "Actual")
        .join(acc, "account_id")
        .groupBy("pnl_line", F.trunc("posting_date", "month").alias("month_start"))
        .agg(F.sum(F.col("amount") * F.col("sign_multiplier")).alias("amount"))
        .where(F.col("amount").isNotNull())
        .select(
            "pnl_line", "month_start", month_index(F.col("month_start")).alias("t"),
            F.month("month_start").alias("moy"), F.col("amount").cast("double").alias("y"),
        )
    )


def fit(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Least squares with a common slope and one level per calendar month, per P&L line.

    The slope is estimated from deviations within each calendar month (the exact least-squares
    solution with month fixed effects), so a seasonal pattern cannot tilt the trend. Returns
    ``trend`` (``pnl_line, slope, base, t_last``) and ``levels`` (``pnl_line, moy, level``),
    where ``base`` is the mean level over the line's months.
    """
    months = series.groupBy("pnl_line", "moy").agg(
        F.avg("t").alias("t_m"), F.avg("y").alias("y_m")
    )
    m = months.withColumnRenamed("pnl_line", "m_line").withColumnRenamed("moy", "m_moy")
    dev = series.join(
        m, series["pnl_line"].eqNullSafe(m["m_line"]) & (series["moy"] == m["m_moy"])
    ).select(
        series["pnl_line"], "t",
        (F.col("t") - F.col("t_m")).alias("dt"), (F.col("y") - F.col("y_m")).alias("dy"),
    )
    slope = dev.groupBy("pnl_line").agg(
        F.coalesce(
            F.try_divide(F.sum(F.col("dt") * F.col("dy")), F.sum(F.col("dt") * F.col("dt"))),
            F.lit(0.0),
        ).alias("slope"),
        F.max("t").alias("t_last"),
    )
    s = slope.withColumnRenamed("pnl_line", "s_line")
    levels = months.join(s, months["pnl_line"].eqNullSafe(s["s_line"])).select(
        "pnl_line", "moy", (F.col("y_m") - F.col("slope") * F.col("t_m")).alias("level")
    )
    base = levels.groupBy(F.col("pnl_line").alias("b_line")).agg(F.avg("level").alias("base"))
    trend = slope.join(base, slope["pnl_line"].eqNullSafe(base["b_line"])).select(
        "pnl_line", "slope", "base", "t_last"
    )
    return trend, levels


def forecast(trend: DataFrame, levels: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast postings for the ``horizon`` months after each line's last Actual month.

    A calendar month never seen in the history takes the line's mean level.
    """
    ahead = trend.select(
        "pnl_line", "slope", "base",
        F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t"),
    ).withColumn("moy", F.col("t") % 12 + 1)
    lv = levels.withColumnRenamed("pnl_line", "l_line").withColumnRenamed("moy", "l_moy")
    joined = ahead.join(
        lv, ahead["pnl_line"].eqNullSafe(lv["l_line"]) & (ahead["moy"] == lv["l_moy"]), "left"
    )
    posting_date = F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("moy"), F.lit(1))
    trend_value = F.col("base") + F.col("slope") * F.col("t")
    season = F.coalesce(F.col("level") - F.col("base"), F.lit(0.0))
    return joined.select(
        posting_date.alias("posting_date"),
        year_month(posting_date).alias("year_month"),
        "pnl_line",
        F.lit("Forecast").alias("scenario"),
        money(trend_value + season).alias("amount"),
        trend_value.alias("trend"),
        season.alias("seasonal"),
    )


def revenue_forecast(
    postings: DataFrame, accounts: DataFrame, horizon: int = 12, account_group: str = "Revenue"
) -> DataFrame:
    """Fit on the Actual history of ``account_group`` lines and forecast ``horizon`` months."""
    trend, levels = fit(monthly_actuals(postings, accounts, account_group))
    return forecast(trend, levels, horizon)
