"""Scoring texts with a context tree over bytes, weighted across all depths.

A text is its words (A-Z lower-cased) joined by single spaces and closed by a line break. Each byte is
eight binary decisions. For every context of 0 to ``DEPTH`` preceding bytes, each decision has counts
of zeros and ones in the training texts and their Krichevsky-Trofimov estimate. Context-tree weighting
mixes the estimates of all depths: a context weighs as much as it explained its own training bits better than
its longer continuations did. A context that training never saw leaves the mixture.

How it runs: texts lie in blocks of some 32 MB. Each block lists its distinct byte strings of ``DEPTH + 1``
bytes once, whose counts are summed over the corpus. The tree is built by ranges of contexts that share
their two latest bytes; only contexts of fewer than two bytes, at most 257, meet on the driver. Each block then gets back
the probabilities of its own byte strings. No task holds the whole tree, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm import text_arrays as ta
from tabulon.llm.sampling import fold_is
from tabulon.llm.tables import written

DEPTH = 5
FOLDS, HELD_OUT = 5, 1
BLOCK_BYTES = 32 << 20
_PIECE_BYTES = 1 << 20
_END = 10
_LOG_2 = float(np.log(2))
_SEEN_NOT = -1.0


def byte_strings(texts: ta.Texts, words: ta.Spans) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``DEPTH`` bytes before it, and the text it belongs to.

    In a key the byte itself is lowest and the context lies above it, latest byte first.
    """
    n = len(texts)
    last = np.ones(len(words.start), dtype=bool)
    last[:-1] = words.text[1:] != words.text[:-1]
    edge = np.zeros(len(texts.data) + 2, dtype=np.int8)
    edge[words.start] += 1
    np.add.at(edge, words.end + ~last, -1)  # the white space after a word stays unless the word is the last
    kept = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    data = ta.lower_bytes(texts.data[kept])
    data[ta.IS_SPACE[data]] = 0x20
    so_far = np.concatenate([[0], np.cumsum(kept)])[texts.starts]
    # Each text is preceded by DEPTH line breaks and followed by one.
    text = np.repeat(np.arange(n), np.diff(so_far))
    at = np.arange(len(data)) + text * (DEPTH + 1)
    stream = np.full(len(data) + n * (DEPTH + 1) + DEPTH, _END, dtype=np.int64)
    stream[at + DEPTH] = data
    keys = stream[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        keys |= stream[DEPTH - k : -k] << 8 * (DEPTH + 1 - k)
    ends = so_far[1:] + np.arange(n) * (DEPTH + 1)
    return keys[np.concatenate([at, ends])], np.concatenate([text, np.arange(n)])


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(values), len(distinct)).astype(np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts in compressed pieces, and a row for each block with its byte strings, words and their counts in training texts.

    A piece has the ids, training marks and lengths of its texts; the closing row of a block has no piece.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, keys, counts, words = 0, 0, [], [], []

        def close() -> pa.RecordBatch:
            distinct, n = _summed(keys, counts)
            terms = pa.table({"word": pa.concat_arrays([w for w, _ in words]), "n": np.concatenate([c for _, c in words])}).group_by("word").aggregate([("n", "sum")]).combine_chunks()
            lists = [terms["word"].combine_chunks(), terms["n_sum"].combine_chunks()]
            lists = [distinct, n, *[x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in lists]]
            return row([None] * 4, lists)

        def row(piece: list, lists: list) -> pa.RecordBatch:
            columns = [pa.array([block], pa.int64()), *[pa.array([value], kind) for value, kind in zip(piece, kinds)]]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) if x is not None else pa.nulls(1, pa.list_(kind)) for x, kind in zip(lists, list_kinds)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for first, end, texts in ta.pieces(batch.column(2), _PIECE_BYTES):
                learn = batch.column(1).slice(first, end - first).to_numpy(zero_copy_only=False)
                spans = ta.words(texts)
                own, text = byte_strings(texts, spans)
                coded = pa.array(own).dictionary_encode()
                keys.append(coded.dictionary.to_numpy())
                counts.append(np.bincount(coded.indices.to_numpy(), learn[text], len(coded.dictionary)))
                terms = ta.span_strings(texts, spans, lower=True).dictionary_encode()
                words.append((terms.dictionary, np.bincount(terms.indices.to_numpy(), learn[spans.text], len(terms.dictionary)).astype(np.int64)))
                ids = batch.column(0).slice(first, end - first).to_pylist()
                yield row([ids, learn, np.diff(texts.starts), zstandard.compress(texts.data.tobytes(), 3)], [None] * 4)
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield close()
                    block, size, keys, counts, words = block + 1, 0, [], [], []
        if keys:
            yield close()

    names = ["block", "doc_ids", "learn", "lengths", "texts", "strings", "string_n", "words", "word_n"]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
    list_kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64()]
    schema = "block bigint, doc_ids array<bigint>, learn array<boolean>, lengths array<bigint>, texts binary, strings array<bigint>, string_n array<bigint>, words array<string>, word_n array<bigint>"
    # Blocks are numbered within a partition; the partition's own number makes them unique once written.
    return docs.mapInArrow(collect, schema).withColumn("block", F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("block"))


@cache
def _log_gammas() -> np.ndarray:
    """``ln Gamma(k / 2)`` for ``k`` below 2**17, from sums of logarithms."""
    table = np.zeros(1 << 17)
    steps = np.log(np.arange(1, len(table)) / 2)  # ln Gamma(x + 1) = ln Gamma(x) + ln x
    table[1], table[2] = np.log(np.pi) / 2, 0.0
    table[3::2] = table[1] + np.cumsum(steps[0:-2:2])
    table[4::2] = np.cumsum(steps[1:-2:2])
    return table


def log_gamma_half(k: np.ndarray) -> np.ndarray:
    """``ln Gamma(k / 2)`` for positive whole ``k``: looked up, or by Stirling's series."""
    table, x = _log_gammas(), np.maximum(k, 1) / 2
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return np.where(k < len(table), table[np.minimum(k, len(table) - 1).astype(np.int64)], series)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a binary sequence with these counts by the Krichevsky-Trofimov estimator."""
    return log_gamma_half(2 * zeros + 1) + log_gamma_half(2 * ones + 1) - log_gamma_half(2 * (zeros + ones) + 2) - np.log(np.pi)


class Nodes:
    """The decisions of all contexts of one depth: counts, and log probabilities of their training bits.

    A decision's key is its context above the bits of the byte known so far (with a leading one).
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, at = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(at, side, len(self.keys)) for side in (zeros, ones))
        own = log_kt(self.zeros, self.ones)
        self.log_p, self.stop = own, np.ones(len(self.keys))
        if below is not None:
            self.log_p = np.logaddexp(own, np.bincount(at, below, len(self.keys))) - _LOG_2
            self.stop = np.exp(own - _LOG_2 - self.log_p)

    def shorter(self) -> Nodes:
        """The contexts that lack the oldest byte of these."""
        return Nodes(self.keys >> 16 << 8 | self.keys & 255, self.zeros, self.ones, self.log_p)

    def mix(self, keys: np.ndarray, bits: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Probability of ``bits``, given that of the longer contexts (negative where training never saw them)."""
        if not len(self.keys):
            return np.full(len(keys), _SEEN_NOT)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        zeros, ones = self.zeros[at], self.ones[at]
        p = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        p = np.where(longer < 0, p, self.stop[at] * p + (1 - self.stop[at]) * longer)
        return np.where(self.keys[at] == keys, p, _SEEN_NOT)


def _decisions(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte string its eight decisions (keys at the full depth) and bits, as two flat arrays."""
    byte = strings & 255
    known = np.stack([1 << k | byte >> 8 - k for k in range(8)], axis=1)
    bits = np.stack([byte >> 7 - k & 1 for k in range(8)], axis=1)
    return ((strings >> 8 << 8)[:, None] | known).reshape(-1), bits.reshape(-1).astype(bool)


def _branches(strings: DataFrame) -> DataFrame:
    """Probabilities from all contexts of two bytes and more, and the sums that shorter contexts need.

    ``strings`` (``string``, ``n``) must arrive with all strings of the same two latest context bytes in one task.
    Rows have either a ``string`` and its eight probabilities ``p``, or a decision (``node``) of a two-byte context.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if not held:
            return
        strings, n = (np.concatenate(side) for side in zip(*held))
        keys, bits = _decisions(strings)
        times = np.repeat(n, 8)
        used = times > 0
        levels = [Nodes(keys[used], times[used] * ~bits[used], times[used] * bits[used], None)]
        while len(levels) < DEPTH - 1:
            levels.append(levels[-1].shorter())
        p = np.full(len(keys), _SEEN_NOT)
        for nodes in levels:
            p = nodes.mix(keys, bits, p)
            keys = keys >> 16 << 8 | keys & 255
        last = levels[-1]
        for at in range(0, len(strings), 50_000):
            part = pa.array(strings[at : at + 50_000])
            eight = pa.FixedSizeListArray.from_arrays(pa.array(p[8 * at : 8 * (at + 50_000)]), 8).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part, eight, *[pa.nulls(len(part), kind) for kind in (pa.int64(), *[pa.float64()] * 3)]], names=names)
        none = [pa.nulls(len(last.keys), pa.int64()), pa.nulls(len(last.keys), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*none, pa.array(last.keys), *[pa.array(x, pa.float64()) for x in (last.zeros, last.ones, last.log_p)]], names=names)

    names = ["string", "p", "node", "zeros", "ones", "log_p"]
    return strings.select("string", "n").mapInArrow(build, "string bigint, p array<double>, node bigint, zeros double, ones double, log_p double")


def _string_scores(strings: DataFrame) -> DataFrame:
    """The base-10 log probability (``value``) of every byte ``string`` (with its count ``n``) given its context."""
    latest = F.shiftright("string", 8 * (DEPTH - 1))
    branches = written(_branches(strings.repartition(latest)), "context-branches")
    shorter = F.shiftright("node", 16) * 256 + F.pmod("node", F.lit(256))
    tops = branches.where("node is not null").groupBy(shorter.alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "log_p")]).toPandas()
    one = Nodes(*(tops[c].to_numpy() for c in ("node", "zeros", "ones", "log_p")))
    shared = strings.sparkSession.sparkContext.broadcast([one, one.shorter()])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, p = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
            byte_keys, bits = _decisions(strings)
            keys = byte_keys >> 8 * DEPTH << 8 | byte_keys & 255
            for nodes in shared.value:
                p = nodes.mix(keys, bits, p)
                keys = keys & 255
            p = np.where(p < 0, 0.5, p)  # nothing to learn from
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.log10(p).reshape(-1, 8).sum(axis=1))], names=["string", "value"])

    return branches.where("string is not null").select("string", "p").mapInArrow(finish, "string bigint, value double")


def _scored(blocks: DataFrame, values: DataFrame, end_count: int, total: int, distinct: int) -> DataFrame:
    """Scores of all texts from their block's byte strings (``string``, ``value``) and words (``word``, ``value``: count)."""

    def log_share(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({n: pa.array([], k) for n, k in zip(names, kinds)})
        is_string = pc.is_valid(known["string"])
        strings, words = known.filter(is_string), known.filter(pc.invert(is_string))
        keys = strings["string"].to_numpy()
        order = np.argsort(keys)
        keys, scores = keys[order], strings["value"].to_numpy()[order]
        word_set, counts = words["word"].combine_chunks(), words["value"].to_numpy()
        found = []
        for piece in rows.to_batches(max_chunksize=1):
            learn, lengths = (piece[c].flatten().to_numpy(zero_copy_only=False) for c in ("learn", "lengths"))
            data = np.frombuffer(zstandard.decompress(piece["texts"][0].as_py()), dtype=np.uint8)
            texts = ta.Texts(data, np.concatenate([[0], np.cumsum(lengths)]))
            spans = ta.words(texts)
            own, text = byte_strings(texts, spans)
            coded = pa.array(own).dictionary_encode()
            terms = ta.span_strings(texts, spans, lower=True).dictionary_encode()
            count = counts[pc.index_in(terms.dictionary, value_set=word_set).to_numpy()][terms.indices.to_numpy()] if len(spans.start) else np.zeros(0)
            n = len(texts)
            found.append((
                piece["doc_ids"].flatten(), pa.array(~learn),
                np.bincount(spans.text, minlength=n) + 1,
                np.bincount(spans.text, count > 0, n).astype(np.int64) + (end_count > 0),
                np.bincount(spans.text, log_share(count), n) + log_share(np.float64(end_count)),
                np.bincount(text, scores[np.searchsorted(keys, coded.dictionary.to_numpy())][coded.indices.to_numpy()], n),
            ))
        return pa.concat_tables([pa.table([*part[:2], *[pa.array(c, k) for c, k in zip(part[2:], kinds[2:])]], names=names) for part in found])

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    texts = blocks.where("texts is not null").select(F.col("block").alias("of_block"), "doc_ids", "learn", "lengths", "texts").groupBy("of_block")
    return texts.cogroup(values.groupBy("block")).applyInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def _summed_over_blocks(blocks: DataFrame, items: str, counts: str, name: str) -> DataFrame:
    """Each listed item as column ``name``, with its count ``n`` in all training texts and the ``blocks`` that hold it."""
    each = blocks.where("texts is null").select("block", F.explode(F.arrays_zip(items, counts)).alias("item"))
    return each.groupBy(F.col(f"item.{items}").alias(name)).agg(F.sum(f"item.{counts}").alias("n"), F.collect_list("block").alias("blocks"))


def score_report(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """The log probability (base 10) of every text under the context tree (``score``) and under word frequencies.

    Both learn from the rows where ``learn`` is true, by default those whose ``crc32(doc_id as text) mod 5`` is not 1.
    Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (each token has probability ``(n + 1/2) / (N + (V + 1) / 2)`` for ``n`` of ``N`` training
    tokens, ``V`` of them distinct) and ``score``. Reads ``doc_id`` and ``text``. NULL and empty texts consist of
    their end. Repeated rows are separate texts. A NULL ``doc_id`` counts as training row. Other columns are ignored.
    """
    learn = ~fold_is(F.col("doc_id"), FOLDS, HELD_OUT) if learn is None else F.coalesce(learn, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), learn.alias("learn"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = written(_blocks(rows), "score-blocks", compression="zstd")
    strings = written(_summed_over_blocks(blocks, "strings", "string_n", "string"), "byte-strings", compression="zstd")
    words = written(_summed_over_blocks(blocks, "words", "word_n", "word"), "word-counts", compression="zstd")
    ends = blocks.select(F.coalesce(F.sum(F.size(F.filter("learn", lambda own: own))), F.lit(0))).first()[0]
    used, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total = used + ends
    scores = written(_string_scores(strings), "string-scores")
    values = strings.join(scores, "string").select(F.explode("blocks").alias("block"), "string", F.lit(None).cast("string").alias("word"), "value").union(
        words.select(F.explode("blocks"), F.lit(None).cast("bigint"), "word", F.col("n").cast("double"))
    )
    scored = _scored(blocks, values, ends, total, distinct + (ends > 0))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
