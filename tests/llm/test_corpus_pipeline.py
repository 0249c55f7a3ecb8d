"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_distinct_good_documents(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, small_dir)
    rows = after.collect()
    assert 0 < len({r.doc_id for r in rows}) < before.count()
    assert all(r.lossless and r.n_tokens > 0 for r in rows)
    assert set(before.columns) < set(after.columns)
