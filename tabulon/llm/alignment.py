"""Aligning the tokens of two tokenizers, and counting which tokens correspond.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls into groups, and the two
tokens that end there are linked. Stretches in which the tokenizers agree are skipped: as long as the
ends match at the current shift between the two indexes, steps of 1, 2, 4, ... tokens are compared at
once. Only where they differ are ends walked one by one until they meet again at a new shift.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm.bpe import byte_letters
from tabulon.llm.tables import look_up, written
from tabulon.llm.text_arrays import pieces
from tabulon.llm.token_shards import PATTERN
from tabulon.llm.worker_tables import worker_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_PAIRS = 1_000_000
_ID_WIDTH = 8  # digits of a token id and the sign after it
_NEWER_LETTERS = 0xC9  # first UTF-8 byte of characters from U+0240 on


def common_stretches(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Stretches ``(i, j, n)`` of shared ends: ``a[i + k] == b[j + k]`` for all ``k < n``.

    ``a`` and ``b`` are rising and have the same last entry. Together the stretches hold every shared end once.
    """
    found, i, j, size_a, size_b = [], 0, 0, len(a), len(b)
    while i < size_a and j < size_b:
        if a[i] < b[j]:
            i += 1
        elif a[i] > b[j]:
            j += 1
        else:
            n, step, growing = 1, 1, True
            most = min(size_a - i, size_b - j)
            while step:
                end = n + step
                # The last ends differ in most steps that fail, so they are compared before all.
                if end <= most and a[i + end - 1] == b[j + end - 1] and (step == 1 or a[i + n : i + end] == b[j + n : j + end]):
                    n += step
                    step = step * 2 if growing else step // 2
                else:
                    growing, step = False, step // 2
            found.append((i, j, n))
            i, j = i + n, j + n
    return found


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        known = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        ranks = {self.a_bytes[i]: i for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.fast_a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = [np.array([len(t) for t in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes)]
        self.letters = _id_letters(len(self.a_bytes), "|"), _id_letters(len(self.b_bytes), ";")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _ids_a(self, text: str, raw: bytes) -> list[int]:
        """Ids of A. Texts in letters that every Unicode version splits alike take the faster of two equal encoders."""
        old = np.frombuffer(raw, dtype=np.uint8).max() < _NEWER_LETTERS
        return self.fast_a.encode_ordinary(text) if old else self.a.encode(text, add_special_tokens=False).ids

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both tokenizers for each text; none if a text is empty or a tokenizer changes its bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}".encode()
            a = self._ids_a(f" {text}", whole)
            same = text and all(b"".join(map(side.__getitem__, ids)) == whole for side, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (a, b) if same else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[bytes, np.ndarray]:
        """The groups as text (``a1,a2|b1;a3|b2,b3``) and the links ``a * (size of B) + b`` of one text."""
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends = (np.cumsum(lengths[ids]).tolist() for lengths, ids in zip(self.lengths, (ids_a, ids_b)))
        first_a, first_b, n = np.array(common_stretches(*ends), dtype=np.int64).T
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        last_a, last_b = np.repeat(first_a, n) + within, np.repeat(first_b, n) + within
        # Each id has its row of letters. The tokens of A come after all of B in earlier groups, those of B after A in their own.
        letters = np.empty((len(a) + len(b), _ID_WIDTH), dtype=np.uint8)
        for ids, last, other, table in ((ids_a, last_a, np.r_[0, last_b[:-1] + 1], self.letters[0]), (ids_b, last_b, last_a + 1, self.letters[1])):
            closes = np.zeros(len(ids), dtype=np.int64)
            closes[last] = 1
            letters[np.arange(len(ids)) + other[np.cumsum(closes) - closes]] = table[2 * ids + closes]
        return letters[letters != 0].tobytes()[:-1], ids_a[last_a] * len(self.b_bytes) + ids_b[last_b]


def _id_letters(size: int, closing: str) -> np.ndarray:
    """Letters of every id below ``size``, filled up with zeros: followed by a comma, then by the sign that closes its side of a group."""
    texts = [f"{i}{sign}" for i in range(size) for sign in (",", closing)]
    return np.array(texts, dtype=f"S{_ID_WIDTH}").view(np.uint8).reshape(len(texts), _ID_WIDTH)


def vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of both vocabulary files in ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        return a.read(), b.read()


def aligned(docs: DataFrame, vocabulary: tuple[str, bytes]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, token counts, number and digest of the groups, and ``links`` as numbers.

    A link is ``a * (size of vocabulary B) + b``. No token is empty, so each group has one link, between its last tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = worker_table(Tokenizers, *shared.value)
        for batch in batches:
            for first, end, _ in pieces(batch.column(1), 1 << 18):
                rows, links = [], []
                for a, b in both.tokens([t or "" for t in batch.column(1).slice(first, end - first).to_pylist()]):
                    groups, pairs = both.align(a, b) if a else (b"", np.zeros(0, dtype=np.int64))
                    rows.append((len(a), len(b), len(pairs), hashlib.sha256(groups).hexdigest() if a else ""))
                    links.append(pairs)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *columns, lists], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>")


def _with_counts(rows: DataFrame, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum`` over the links in ``known``, and by the links that are not (``rare``)."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(links, values), max(len(links) - 1, 0))
            found = links[at] == values if len(links) else np.zeros(len(values), dtype=bool)
            n_best = np.bincount(text[found], best[at[found]], len(batch)).astype(np.int64)
            total = np.zeros(len(batch), dtype=np.int64)
            np.add.at(total, text[found], counts[at[found]])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text[~found], minlength=len(batch)))]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[~found]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n_best), pa.array(total), rare], names=[*batch.schema.names[:-1], "n_best", "count_sum", "rare"])

    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "links")
    return rows.select(*[c for c in rows.columns if c != "links"], "links").mapInArrow(add, f"{others}, n_best bigint, count_sum bigint, rare array<bigint>")


def alignment_report(docs: DataFrame, vocabulary: tuple[str, bytes], known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Per row of ``docs``: token counts ``n_a`` and ``n_b``, groups and links, the links whose pair of ids is the most
    frequent one of its B id in the corpus (``n_best``, ties included), the summed corpus counts of all links and a
    digest of the groups. Reads ``doc_id`` and ``text``. NULL and empty texts, and texts that a tokenizer changes,
    have no tokens and zeros. Repeated rows stay and count repeatedly. Other columns are ignored.

    Counts of the ``known_pairs`` most frequent pairs are sent to every task; the links of all others are joined.
    """
    rows = written(aligned(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "token-links", compression="zstd")
    size_b = sentencepiece.SentencePieceProcessor(model_proto=vocabulary[1]).get_piece_size()
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("link").alias("n"))
    of_b = Window.partitionBy(F.col("link") % size_b)
    counts = written(counts.withColumn("best", (F.col("n") == F.max("n").over(of_b)).cast("int")), "link-counts")
    many = counts.count() > known_pairs
    table = (counts.orderBy(F.desc("n")).limit(known_pairs) if many else counts).toPandas().sort_values("link")
    result = _with_counts(rows, tuple(table[c].to_numpy() for c in ("link", "n", "best")))
    if many:
        result = written(result, "known-links")
        links = result.select("row", F.explode("rare").alias("rare")).groupBy("row", "rare").agg(F.count("rare").alias("times"))
        added = look_up(links, counts, {"rare": "link"}, F.col("row"), how="inner").groupBy(F.col("row").alias("of_row"))
        added = added.agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
        result = result.join(added, F.col("row") == F.col("of_row"), "left").fillna(0, ["more_best", "more"])
        result = result.withColumn("n_best", F.col("n_best") + F.col("more_best")).withColumn("count_sum", F.col("count_sum") + F.col("more"))
    return result.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
