"""Bounded, repeatable training samples, and splits by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_is(doc_id: Column, folds: int, held: int) -> Column:
    """True for rows whose ``crc32(doc_id as text) mod folds`` is ``held``; False for NULL ids."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == held, F.lit(False))


def about(rows: DataFrame, size: int, by: str) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, chosen by a hash of the column ``by``."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * size / total))
