"""The corpus jobs as ``(spark, data_dir)`` functions over a folder of Parquet tables.

``data_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<name>.parquet``. Vocabulary files are
found in the folder ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import alignment, bpe, context_tree, divergence, exact_dedup, language, mixing, near_dedup, page_template, quality, token_shards, toxicity, warc
from tabulon.session import new_run_dir
from tabulon.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text and the number of copies."""
    return exact_dedup.duplicate_report(_read(spark, data_dir, "documents"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC files and list the records read back."""
    return warc.archive_round_trip(_read(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    return near_dedup.near_duplicate_report(_read(spark, data_dir, "documents")).drop("row")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded text."""
    return bpe.token_report(_read(spark, data_dir, "documents"), bpe.vocabulary())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    return quality.quality_report(_read(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards; one index row per sequence."""
    return token_shards.write_shards(_read(spark, data_dir, "documents"), token_shards.vocabulary(), new_run_dir(spark, "token-shards"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources by weight takes."""
    return mixing.mix_report(_read(spark, data_dir, "documents")).drop("row")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_template.main_texts(_read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from part of the labelled ones."""
    return toxicity.toxicity_report(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from part of those with a known one."""
    return language.language_report(_read(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that mark each source."""
    return divergence.divergence_report(_read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return alignment.alignment_report(_read(spark, data_dir, "documents"), alignment.vocabularies())


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a context tree and under word frequencies."""
    return context_tree.score_report(_read(spark, data_dir, "documents"))
