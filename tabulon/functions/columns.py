"""Column helpers: calendar keys, exact money and ratio arithmetic, clock times.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation. The one exception is ``text_key``, whose Unicode
normalisation has no Spark built-in and runs as an Arrow-batched pandas function.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
SECONDS_PER_DAY = 86400


def year_month(c: Column | str) -> Column:
    """Calendar month of a date or timestamp as ``'yyyy-MM'`` text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_bounds(month: str) -> tuple[_dt.date, _dt.date]:
    """First day of ``month`` (``'yyyy-MM'``) and first day of the month after it."""
    year, mon = (int(p) for p in month.split("-"))
    start = _dt.date(year, mon, 1)
    end = _dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def in_month(c: Column | str, month: str) -> Column:
    """True when a date column falls in ``month``.

    Written as a half-open range on the raw column rather than ``year_month(c) == month`` so
    that Parquet min/max statistics and partition pruning can skip other months.
    """
    col = F.col(c) if isinstance(c, str) else c
    start, end = month_bounds(month)
    return (col >= F.lit(start)) & (col < F.lit(end))


def in_year(c: Column | str, year: int, timestamp: bool = False) -> Column:
    """True when a date (or timestamp) column falls in calendar ``year``, as a pushable range."""
    col = F.col(c) if isinstance(c, str) else c
    if timestamp:
        lo, hi = _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1)
        return (col >= F.lit(lo).cast("timestamp_ntz")) & (col < F.lit(hi).cast("timestamp_ntz"))
    return (col >= F.lit(_dt.date(year, 1, 1))) & (col < F.lit(_dt.date(year + 1, 1, 1)))


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept an ISO date text or a date."""
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def money(c: Column) -> Column:
    """Money result column: exact decimal with two places."""
    return c.cast(MONEY)


def cents(c: Column | str, precision: int = 12) -> Column:
    """A floating price rounded half up to cents, as an exact decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast(f"decimal({precision},2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL.

    Both sides are summed exactly before this point and divided once, so the only rounding is
    the final conversion to double.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def share_percent_text(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half up to two places, times 100, as text like ``'57.00 %'``.

    Decimal arithmetic keeps 57/100 at exactly 0.57; a double would print 56.99999999999999.
    """
    pct = F.round(F.try_divide(_exact(part), _exact(whole)), 2) * F.lit(100)
    return F.concat(pct.cast("decimal(5,2)").cast("string"), F.lit(" %"))


def percent_1dp(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` computed exactly, rounded half up to one decimal place."""
    return F.round(F.try_divide(_exact(part) * F.lit(100), _exact(whole)), 1).cast("decimal(5,1)")


def clock_seconds(c: Column | str) -> Column:
    """Seconds since midnight of an ``'HH:mm:ss'`` clock time."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(col, ":")
    return (
        parts.getItem(0).cast("int") * 3600
        + parts.getItem(1).cast("int") * 60
        + parts.getItem(2).cast("int")
    )


def shift_hours(start: Column | str, end: Column | str) -> Column:
    """Length of a shift in hours; a shift whose end is not after its start runs past midnight."""
    diff = clock_seconds(end) - clock_seconds(start)
    return F.when(diff <= 0, diff + SECONDS_PER_DAY).otherwise(diff) / F.lit(3600.0)


def _nfc_casefold_trim(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).casefold().split())
    )


def text_key(c: Column | str) -> Column:
    """Comparison key for free text: Unicode NFC form, case folded, spaces collapsed and trimmed.

    Spark has no Unicode normalisation function, so this one step runs as an Arrow-batched
    pandas function; everything around it stays in the JVM.
    """
    fn = F.pandas_udf(_nfc_casefold_trim, "string")
    return fn(F.col(c) if isinstance(c, str) else c)
