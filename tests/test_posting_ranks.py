"""Amounts among earlier postings, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tabulon.operators import earlier
from tabulon.plans import finance as fin
from tabulon.sources.tables import GL_POSTINGS, read_table
from tests.oracle import assert_matches


def test_ranks_on_a_table_with_nulls_and_repeats(spark, odd_dir):
    assert_matches(fin.posting_amount_ranks(read_table(spark, odd_dir, "gl_postings")), odd_dir, fin.POSTING_AMOUNT_RANKS_SQL)


@pytest.mark.parametrize("partitions, rows_at_once", [(1, 4000), (13, 4000), (5, 3)])
def test_one_busy_group_over_many_ranges(spark, monkeypatch, partitions, rows_at_once):
    rng = random.Random(partitions)
    cells = {(rng.choice("aaaab"), rng.randrange(60), rng.randrange(7)): rng.randrange(1, 5) for _ in range(900)}
    counts = spark.createDataFrame([(*k, n) for k, n in cells.items()], "peers string, size bigint, period int, n bigint")
    if rows_at_once == 3:
        pieces = counts.toPandas().sort_values(["peers", "size"], ascending=[True, False])
        monkeypatch.setattr(earlier, "ROWS_AT_ONCE", rows_at_once)
        found = [r for part in earlier._sweep([pieces]) for r in part.itertuples(index=False)]
    else:
        found = earlier.larger_earlier(counts, partitions).collect()
    want = {
        k: sum(n for (g, s, p), n in cells.items() if g == k[0] and s > k[1] and p < k[2]) for k in cells
    }
    assert len(found) == len(want) and {tuple(r)[:3]: r[3] for r in found} == want


def test_no_postings(spark):
    assert fin.posting_amount_ranks(spark.createDataFrame([], GL_POSTINGS)).collect() == []
