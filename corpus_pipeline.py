"""From raw documents to tokens: the stages of preparing a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the last returns them
encoded. ``run`` writes every stage's result under the cluster's shared folder and starts the next
stage from the written table, so a lost executor never sends the work back to the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tabulon.llm.tables import written
from tabulon.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return quality.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_dedup.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weight takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, checked to decode to the same text."""
    return bpe.encoded(docs, bpe.vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
