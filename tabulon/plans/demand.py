"""Daily demand per menu item: learned from past till lines, judged on the latest four weeks.

An item's forecast is its recent daily average, times how much the weekday sells against an average
day, times how the whole business moved between the same dates a year earlier. The pattern of week and
year comes from the total of all items, since a single item sells too few units a day to show one.
Everything is a sum over the daily table, which has one row per item and day however many lines there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
LEVEL_DAYS = 56
YEAR_DAYS = 364  # whole weeks, so that weekdays meet weekdays
NEAR_DAYS = 7


def daily_units(lines: DataFrame) -> DataFrame:
    """Units sold per ``item_id`` and ``date``."""
    return lines.groupBy("item_id", F.to_date("created_at").alias("date")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )


def _within(first: dt.date, last: dt.date) -> Column:
    return F.col("date").between(F.lit(first), F.lit(last))


def learned_pattern(daily: DataFrame, begin: dt.date, last: dt.date) -> DataFrame:
    """How the ``HORIZON_DAYS`` dates after ``last`` compare with an average day: ``date`` and ``factor``.

    Uses ``daily`` from ``begin`` to ``last`` only. Without a full year and ``LEVEL_DAYS`` of history there is
    no yearly movement to learn, and a weekday that never sold is as good as any other.
    """
    day = dt.timedelta(days=1)
    total = daily.where(_within(begin, last)).groupBy("date").agg(F.sum("units").alias("units"))
    week_from = max(begin, last - (YEAR_DAYS - 1) * day)
    weeks = total.where(_within(week_from, last)).groupBy(F.weekday("date").alias("weekday")).agg(F.avg("units").alias("day_units"))
    mean = weeks.agg(F.avg("day_units")).scalar()
    weeks = weeks.select("weekday", F.when((mean > 0) & (F.col("day_units") > 0), F.col("day_units") / mean).alias("week_factor"))

    ahead = daily.sparkSession.range(1, HORIZON_DAYS + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"))
    ahead = ahead.withColumn("weekday", F.weekday("date")).join(F.broadcast(weeks), "weekday", "left")
    year_factor = F.lit(1.0)
    level_from = last - (YEAR_DAYS + LEVEL_DAYS - 1) * day
    if begin <= level_from:
        then = total.where(_within(level_from, last - YEAR_DAYS * day)).agg(F.sum("units") / LEVEL_DAYS).scalar()
        near = F.sequence(F.date_sub("date", YEAR_DAYS + NEAR_DAYS), F.date_sub("date", YEAR_DAYS - NEAR_DAYS))
        around = ahead.select(F.col("date").alias("target"), F.explode(near).alias("date")).join(total, "date")
        around = around.groupBy(F.col("target").alias("date")).agg((F.sum("units") / (2 * NEAR_DAYS + 1)).alias("near_units"))
        ahead = ahead.join(around, "date", "left")
        year_factor = F.when((then > 0) & (F.col("near_units") > 0), F.col("near_units") / then)
    return ahead.select("date", (F.coalesce("week_factor", F.lit(1.0)) * F.coalesce(year_factor, F.lit(1.0))).alias("factor"))


def item_demand_forecast(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Actual and forecast units of every menu item on the latest ``HORIZON_DAYS`` dates.

    The forecast knows only the dates before them. It is 0 for an item that did not sell lately.
    """
    begin, newest = lines.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    if newest is None:
        return items.select("item_id", F.lit(None).cast("date").alias("date"), F.lit(0).cast("bigint").alias("actual_units"), F.lit(0.0).alias("forecast_units")).limit(0)
    last = newest - dt.timedelta(days=HORIZON_DAYS)
    daily = daily_units(lines)
    recent = last - dt.timedelta(days=LEVEL_DAYS - 1)
    days = max(1, min(LEVEL_DAYS, (last - begin).days + 1))
    level = daily.where(_within(recent, last)).groupBy("item_id").agg((F.sum("units") / days).alias("level"))
    actual = daily.where(F.col("date") > F.lit(last))
    dates = learned_pattern(daily, begin, last).agg(F.collect_list(F.struct("date", "factor"))).scalar()
    grid = items.select("item_id", F.inline(dates))
    return grid.join(level, "item_id", "left").join(actual, ["item_id", "date"], "left").select(
        "item_id", "date", F.coalesce("units", F.lit(0)).alias("actual_units"),
        F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
    )
