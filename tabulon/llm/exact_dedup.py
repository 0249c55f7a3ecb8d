"""Exact duplicates: documents whose texts are equal after lower-casing A-Z.

Every text becomes a SHA-256 digest. Each scan task first merges its own digests in a cuckoo
index, so a text held by a third of all rows leaves a task as one row; the merged rows are then
dealt by digest and merged in the same way. Only digests travel, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.cuckoo import DigestIndex
from tabulon.llm.tables import empty_for_null, look_up, numbered, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GROUPS = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with A-Z lower-cased; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(empty_for_null(text), _UPPER, _LOWER), 256))


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest: the holder with the largest id (then the first row) and the group size."""
    index = DigestIndex()
    for batch in batches:
        ids = batch["keep_id"].astype("Int64").astype(object).where(batch["keep_id"].notna(), None)
        for digest, doc, row, n in zip(batch["digest"], ids, batch["keep_row"], batch["group_size"]):
            digest = bytes(digest)
            held = index.get(digest)
            if held is None:
                index.put(digest, (doc, row, n))
                continue
            best = max((held[:2], (doc, row)), key=lambda x: (x[0] is not None, x[0] or 0, -x[1]))
            index.put(digest, (*best, held[2] + n))
    rows = [(digest, *value) for digest, value in index.items()]
    for at in range(0, len(rows), 20_000):
        part = pd.DataFrame(rows[at : at + 20_000], columns=["digest", "keep_id", "keep_row", "group_size"])
        yield part.astype({"keep_id": "Int64"})


def copy_groups(digests: DataFrame) -> DataFrame:
    """Groups of equal texts from rows of ``doc_id``, ``row`` (unique) and ``digest``."""
    single = digests.select(
        "digest", F.col("doc_id").cast("bigint").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size")
    )
    return single.mapInPandas(_merge, _GROUPS).repartition("digest").mapInPandas(_merge, _GROUPS)


def live_digests(live: DataFrame, arriving: DataFrame, removed: DataFrame) -> DataFrame:
    """The digests live after a load: ``live`` plus ``arriving`` minus ``removed``.

    Each frame has a binary column ``digest``; repeats and removals of unknown digests are fine.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, gone = DigestIndex(), []
        for batch in batches:
            for digest, leaves in zip(batch["digest"], batch["leaves"]):
                if leaves:
                    gone.append(bytes(digest))
                elif index.get(bytes(digest)) is None:
                    index.put(bytes(digest), ())
        for digest in gone:
            index.delete(digest)
        yield pd.DataFrame({"digest": [digest for digest, _ in index.items()]})

    stays, leaves = F.lit(False).alias("leaves"), F.lit(True).alias("leaves")
    changes = live.select("digest", stays).union(arriving.select("digest", stays)).union(removed.select("digest", leaves))
    return changes.distinct().repartition("digest").mapInPandas(apply, "digest binary")


def _with_group(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Add each row's group; a row without copies has none to look up."""
    groups = written(copy_groups(digests).where("group_size > 1").withColumnRenamed("digest", "of_digest"), "copy-groups")
    return look_up(rows, groups, {"digest": "of_digest"}, F.col("row"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """For every row: the document that stays for its text, the number of copies and its digest.

    Reads ``doc_id`` and ``text``. Of equal texts the largest ``doc_id`` stays (NULL ids are
    smallest); of rows repeated under that id, one is marked as kept. NULL and empty texts are
    equal to each other. Other columns are ignored.
    """
    digests = written(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")), "text-digests"
    )
    alone = F.col("group_size").isNull()
    return _with_group(digests, digests).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with all columns."""
    rows = numbered(docs).withColumn("digest", text_digest(F.col("doc.text")))
    return _with_group(rows, rows.select("doc.doc_id", "row", "digest")).where("group_size is null or row = keep_row").select("doc.*")
