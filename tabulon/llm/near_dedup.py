"""Near-duplicate documents: weighted MinHash over word shingles, checked exactly.

A text is the bag of its five-word shingles (A-Z lower-cased). A shingle weighs its count in the
text times its inverse document frequency. Signatures by consistent weighted sampling are cut
into bands; texts that share a band key are candidates, and a pair is linked when the weighted
Jaccard similarity of the whole texts is at least 0.8. Linked texts form groups.

Inverse document frequency is ``1 / (1 + share of documents with the shingle)``. It lies between
one half and one: passages that everybody quotes count less, but a family of copies that fills
much of the corpus does not lose its own links, as it would with an unbounded logarithm. Document
frequencies cover every shingle of every document, counted by hashed features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm import text_arrays as ta
from tabulon.llm.components import components
from tabulon.llm.tables import empty_for_null, look_up, numbered, written
from tabulon.llm.weighted_minhash import band_keys, signature, weighted_jaccard

WORDS = 5
SIMILARITY = 0.8
FEATURES, FEATURE_PARTS = 1 << 20, 64
CHOSEN = (1, 3, 3)
PAIRS_PER_COPY = 256
HELD, PASSED = 512, 2048
MAX_BROADCAST_IDS = 500_000


def _shingles(texts: ta.Texts) -> list[np.ndarray]:
    """Shingle hashes of each text, repeats included.

    A text of one to four words has one shingle, all its words; an empty text has none.
    """
    words = ta.words(texts)
    hashes = ta.span_hashes(texts, words, lower=True)
    windows, first = ta.window_hashes(hashes, words.text, WORDS)
    ends = np.searchsorted(words.text[first], np.arange(len(texts) + 1))
    found = [windows[a:b] for a, b in zip(ends[:-1], ends[1:])]
    word_ends = np.searchsorted(words.text, np.arange(len(texts) + 1))
    for i in np.flatnonzero((np.diff(word_ends) > 0) & (np.diff(ends) == 0)):
        own = slice(word_ends[i], word_ends[i + 1])
        found[i] = ta.window_hashes(hashes[own], words.text[own], word_ends[i + 1] - word_ends[i])[0]
    return found


def _feature(shingles: np.ndarray) -> np.ndarray:
    """The feature that counts each shingle's documents, from the top bits of its hash."""
    return (shingles >> np.uint64(65 - FEATURES.bit_length())).astype(np.int64)


def _texts_per_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every feature the number of a task's texts that have it, cut into ``FEATURE_PARTS`` rows."""
    counts = np.zeros(FEATURES, dtype=np.int32)
    for batch in batches:
        for _, _, texts in ta.pieces(batch.column(0)):
            for shingles in _shingles(texts):
                counts[np.unique(_feature(shingles))] += 1
    if counts.any():
        parts = [part.tobytes() for part in counts.reshape(FEATURE_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURE_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "texts"])


def _added(tasks: pa.Table) -> pa.Table:
    """One part of the counts, added up over all tasks."""
    total = sum(np.frombuffer(counts.as_py(), dtype=np.int32).astype(np.int64) for counts in tasks["texts"])
    return pa.table({"part": tasks["part"].slice(0, 1), "texts": pa.array([total.tobytes()], pa.binary())})


def document_shares(docs: DataFrame) -> np.ndarray:
    """The share of all documents that have each feature; every shingle of every document is counted.

    Shingles are hashed to ``FEATURES`` features, so the result has the same size for any corpus. Shingles
    that fall together raise a share by about (mean shingles per document) / ``FEATURES``, whatever the corpus size.
    """
    counted = docs.select(empty_for_null(F.col("text")).alias("text")).mapInArrow(_texts_per_feature, "part int, texts binary")
    shares = np.zeros((FEATURE_PARTS, FEATURES // FEATURE_PARTS), dtype=np.float32)
    total = docs.count()
    for row in counted.groupBy("part").applyInArrow(_added, "part int, texts binary").collect():
        shares[row.part] = np.frombuffer(row.texts, dtype=np.int64) / total
    return shares.ravel()


def _weighted(shingles: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order, and their TF-IDF weights."""
    values, counts = np.unique(shingles, return_counts=True)
    return values, counts / (1.0 + shares[_feature(values)])


def _signed(docs: DataFrame, shares) -> DataFrame:
    """``doc_id``, ``row``, ``same`` (digest of the exact text) and the band keys of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in ta.pieces(batch.column(3)):
                keys = [band_keys(signature(*_weighted(s, shares))) if len(s) else np.zeros(0, np.int64) for s in _shingles(texts)]
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, end - first) for i in range(3)), lists], names=["doc_id", "row", "same", "keys"]
                )

    text = empty_for_null(F.col("text"))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "row", F.unhex(F.md5(text)).alias("same"), text.alias("text")
    )
    return rows.mapInArrow(sign, "doc_id bigint, row bigint, same binary, keys array<bigint>")


def _at_rows(docs: DataFrame, numbers: DataFrame, on, how: str = "inner") -> DataFrame:
    """``docs`` joined with a table of row numbers. A long one stays off the driver, however small its files are."""
    return docs.join(F.broadcast(numbers) if numbers.count() <= MAX_BROADCAST_IDS else numbers.hint("merge"), on, how)


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (one row per row number ``of``) with the ``text`` of each row."""
    wanted = written(wanted, "candidate-rows")
    rows = docs.select(F.col("row").alias("of"), empty_for_null(F.col("text")).alias("text"))
    return written(_at_rows(rows, wanted, "of"), "candidate-texts")


def _linked(docs: DataFrame, pairs: DataFrame, shares) -> DataFrame:
    """The groups (``group_a``, ``group_b``) of those pairs (``a``, ``b``) of rows whose whole texts are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(len(batch), dtype=bool)
            sides = [ta.pieces(batch.column(i), max_bytes=1 << 62) for i in (2, 3)]
            for (_, _, left), (_, _, right) in zip(*sides):
                for i in range(len(left)):
                    one, two = (_weighted(_shingles(ta.Texts(t.data[t.starts[i] : t.starts[i + 1]], np.array([0, t.starts[i + 1] - t.starts[i]])))[0], shares) for t in (left, right))
                    near[i] = weighted_jaccard(*one, *two) >= SIMILARITY
            yield batch.select(["group_a", "group_b"]).filter(pa.array(near))

    # A row that many pairs start from is copied once per PAIRS_PER_COPY pairs.
    starts = written(pairs.groupBy(F.col("a").alias("of")).agg(F.ceil(F.count("b") / PAIRS_PER_COPY).cast("int").alias("copies")), "pair-starts")
    dealt = look_up(pairs, starts, {"a": "of"}, F.col("b"), how="inner").withColumn("copy", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int"))
    ends = pairs.select(F.col("b").alias("of"), F.lit(0).cast("int").alias("copies"))
    texts = _texts(docs, starts.union(ends).groupBy("of").agg(F.max("copies").alias("copies")))
    one = texts.where("copies > 0").select(
        F.col("of").alias("a"), F.col("text").alias("text_a"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    two = texts.select(F.col("of").alias("b"), F.col("text").alias("text_b"))
    both = dealt.join(two.hint("merge"), "b").join(one.hint("merge"), ["a", "copy"])
    return both.select("group_a", "group_b", "text_a", "text_b").mapInArrow(check, "group_a bigint, group_b bigint")


class _Held:
    """Texts held in memory, by shingle, to compare each of many other texts with all of them at once."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], groups: list[int]):
        values, weights = (np.concatenate(side) for side in zip(*texts))
        order = np.argsort(values, kind="stable")
        self.values, self.weights = values[order], weights[order]
        self.text = np.repeat(np.arange(len(texts)), [len(v) for v, _ in texts])[order]
        self.total = np.array([w.sum() for _, w in texts])
        self.groups = np.array(groups, dtype=np.int64)

    def similar_groups(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The groups of the held texts that are similar to the given one."""
        first = np.searchsorted(self.values, values)
        found = np.searchsorted(self.values, values, side="right") - first
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(self.text[at], np.minimum(np.repeat(weights, found), self.weights[at]), len(self.total))
        return np.unique(self.groups[shared >= SIMILARITY * (self.total + weights.sum() - shared)])


def _all_links(docs: DataFrame, members: DataFrame, groups: DataFrame, shares) -> DataFrame:
    """Links (``group_a``, ``group_b``) between the groups of every bucket that holds several, with no pair left out.

    The rows outside a bucket's largest group are dealt into blocks of about ``HELD`` rows. Each block is
    held in memory while the bucket's rows pass by, in parts of about ``PASSED`` rows that
    run as separate tasks. Pairs never become rows of a table: a bucket's rows are only repeated once per block.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, texts, groups, held = None, [], [], None
        for batch in batches:
            links = set()
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            passes, group = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, _, part in ta.pieces(batch.column(5)):
                for i, shingles in enumerate(_shingles(part), first):
                    if places[i] != place:
                        place, texts, groups, held = places[i], [], [], None
                    text = _weighted(shingles, shares)
                    if not passes[i]:
                        texts.append(text)
                        groups.append(group[i])
                    elif texts:
                        held = held or _Held(texts, groups)
                        links.update((group[i], int(other)) for other in held.similar_groups(*text) if other != group[i])
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["group_a", "group_b"])

    grouped = look_up(members, groups, {"row": "node"}, F.col("key")).withColumn("component", F.coalesce("component", "row"))
    sizes = grouped.groupBy("key", "component").agg(F.count("row").alias("n")).groupBy(F.col("key").alias("of_key"))
    sizes = sizes.agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    # The two rows of a bucket of two have been compared already.
    several = written(
        sizes.where("n > largest.n and n > 2").select(
            "of_key", F.col("largest.component").alias("largest"), F.ceil((F.col("n") - F.col("largest.n")) / HELD).alias("blocks"), F.ceil(F.col("n") / PASSED).alias("parts")
        ), "open-buckets",
    )
    rows = look_up(grouped, several, {"key": "of_key"}, F.col("row"), how="inner")
    rows = written(rows.withColumn("block", F.when(F.col("component") != F.col("largest"), F.pmod(F.xxhash64("row"), F.col("blocks")))), "open-rows")
    zero = F.lit(0).cast("bigint")
    held = rows.where("block is not null").select("key", "block", F.explode(F.sequence(zero, F.col("parts") - 1)).alias("part"), F.lit(False).alias("passes"), "component", "row")
    passing = rows.select(
        "key", F.explode(F.sequence(zero, F.coalesce("block", F.col("blocks") - 1))).alias("block"), F.pmod(F.xxhash64("row", F.lit(1)), F.col("parts")).alias("part"),
        F.lit(True).alias("passes"), "component", "row",
    )
    texts = _texts(docs, rows.select(F.col("row").alias("of")).distinct()).withColumnRenamed("of", "row")
    dealt = held.union(passing).join(texts, "row").select("key", "block", "part", "passes", "component", "text")
    return dealt.repartition("key", "block", "part").sortWithinPartitions("key", "block", "part", "passes").mapInArrow(compare, "group_a bigint, group_b bigint")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after joining those that ``links`` (``group_a``, ``group_b``) connect."""
    found = written(links, "near-links")
    # Groups found so far act as single nodes: only links between them remain to be followed.
    merged = components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).select(F.col("node").alias("of"), F.col("component").alias("into"))
    moved = look_up(groups, merged, {"component": "of"}, F.col("node")).select("node", F.coalesce("into", "component").alias("component"))
    return written(moved.union(merged).distinct(), "groups")


def _linked_groups(docs: DataFrame, members: DataFrame, shares) -> DataFrame:
    """Groups (``node``, ``component``) of rows that share a band key; ``members`` holds (``key``, ``row``).

    In each bucket one row, chosen by a hash, is compared with all others. Later rounds compare a
    few newly chosen rows with those that are in another group by then. This joins most of a large
    family of copies for ``sum(CHOSEN)`` comparisons per member and not one per pair. Buckets that
    still hold several groups then have all remaining pairs compared, so no shared key is left unchecked.
    """
    shared = members.groupBy(F.col("key").alias("of_key")).agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").select("of_key")
    members = written(look_up(members, written(shared, "shared-keys"), {"key": "of_key"}, F.col("row"), how="inner"), "bucket-rows")
    groups = members.sparkSession.createDataFrame([], "node bigint, component bigint")
    for turn, chosen in enumerate(CHOSEN):
        grouped = look_up(members, groups, {"row": "node"}, F.col("key")).withColumn("component", F.coalesce("component", "row"))
        picks = [F.min(F.struct(F.xxhash64("row", "key", F.lit(turn), F.lit(k)).alias("order"), "row", "component")) for k in range(chosen)]
        leaders = grouped.groupBy(F.col("key").alias("of_key")).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array_distinct(F.array(*picks)).alias("picks"))
        leaders = written(
            leaders.where("low < high").select("of_key", F.explode("picks").alias("pick")).select("of_key", F.col("pick.row").alias("leader"), F.col("pick.component").alias("leader_group")), "leaders"
        )
        open_rows = look_up(grouped, leaders, {"key": "of_key"}, F.col("row"), how="inner").where(F.col("component") != F.col("leader_group"))
        pairs = written(
            open_rows.groupBy(F.col("leader").alias("a"), F.col("row").alias("b")).agg(F.first("leader_group").alias("group_a"), F.first("component").alias("group_b")), "pairs"
        )
        groups = _merged(groups, _linked(docs, pairs, shares))
    return _merged(groups, _all_links(docs, members, groups, shares))


def _groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and ``component`` (smallest row of the group) of every row."""
    shares = document_shares(docs)
    signed = written(_signed(docs, shares), "signatures")
    copies = written(signed.groupBy(F.col("same").alias("of_same")).agg(F.min("row").alias("copy_of"), F.count("row").alias("n")).where("n > 1"), "same-texts")
    rows = written(
        look_up(signed, copies, {"same": "of_same"}, F.col("row")).select("doc_id", "row", F.coalesce("copy_of", "row").alias("first"), "keys"), "rows"
    )
    members = rows.where("row = first").select(F.explode("keys").alias("key"), "row")
    labels = _linked_groups(docs, members, shares).select(F.col("node").alias("of"), "component")
    return look_up(rows, labels, {"first": "of"}, F.col("row")).select("doc_id", "row", F.coalesce("component", "first").alias("component"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    Reads ``doc_id`` and ``text``. A group is named after its smallest ``doc_id``, whose first row
    is the one to keep; a NULL id is named only if the group has no other. Equal texts always
    share a group; so do all NULL and empty texts. Other columns are ignored.
    """
    return _report(numbered(docs.select("doc_id", "text")).select("doc.*", "row"))


def _report(docs: DataFrame) -> DataFrame:
    """The report on documents with a ``row`` number."""
    grouped = written(_groups(docs), "grouped-rows")
    named = written(
        grouped.groupBy(F.col("component").alias("of"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best"), F.count("row").alias("group_size"))
        .where("group_size > 1"), "groups",
    )
    alone = F.col("best").isNull()
    return look_up(grouped, named, {"component": "of"}, F.col("row")).select(
        "doc_id", "row",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when every group of near-duplicates keeps one, all columns."""
    rows = numbered(docs)
    dropped = written(_report(rows.select("doc.doc_id", "doc.text", "row")).where("not kept").select(F.col("row").alias("dropped")), "near-duplicates")
    return _at_rows(rows, dropped, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")
