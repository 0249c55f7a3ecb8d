"""Byte-level byte-pair encoding and decoding from a published vocabulary file.

A text is split into short words, and each word into bytes. The parts of a word and the ranks of
its neighbouring pairs lie in two plain lists. The pair of lowest rank is found by a scan, the
boundary inside it is deleted, and the ranks on both sides are looked up anew, until no pair can
be merged. For words of a few parts this beats any heap. Encoded words are remembered per worker.

Letters are those of the installed ``regex`` package; a letter that other tokenizers do not know
yet because it is newer than their Unicode version may be split differently there.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm.tables import empty_for_null
from tabulon.llm.text_arrays import pieces
from tabulon.llm.worker_tables import worker_table

VOCABULARY = "byte_bpe_50k.json"
# The vocabulary's published split pattern; \s is spelled out as Unicode white space.
_WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_NEVER = 1 << 40
_LONG_WORD = 400
_REMEMBERED = 100_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes take letters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Codec(dict):
    """Encodes and decodes texts; as a dict it maps known words to their ids (4 bytes each)."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = [vocabulary[letter] for letter in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = self._merge(raw) if len(raw) <= _LONG_WORD else self._merge_long(raw)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(raw) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def _merge(self, word: bytes) -> list[int]:
        rank, parts = self.rank, [self.byte_ids[b] for b in word]
        ranks = [rank.get(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == _NEVER:
                break
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank.get((parts[i], parts[i + 1]), _NEVER)
            if i:
                ranks[i - 1] = rank.get((parts[i - 1], parts[i]), _NEVER)
        return parts

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for a long word: a heap finds the lowest pair, links skip merged parts."""
        parts, n = [self.byte_ids[b] for b in word], len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(self.rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or self.rank.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (found := self.rank.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(heap, (found, left))
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.special):
            return b"".join(map(self.__getitem__, _WORDS.findall(text)))
        packed, at = [], 0
        for found in self._specials.finditer(text):
            packed += map(self.__getitem__, _WORDS.findall(text[at : found.start()]))
            packed.append(self.special[found.group()].to_bytes(4, "little"))
            at = found.end()
        return b"".join([*packed, *map(self.__getitem__, _WORDS.findall(text[at:]))])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def codec(definition: str) -> Codec:
    """The codec of a vocabulary file's content, built once per Python worker."""
    return worker_table(Codec, definition)


def vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default ``VOCABULARY`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (packed) and ``lossless`` (decoding gives the text back) to ``docs``.

    NULL counts as the empty text, which has no tokens. The new columns replace any of the same
    name. The vocabulary is a few MB whatever the corpus size and is sent to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c not in ("n_tokens", "token_ids", "lossless")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), empty_for_null(F.col("text")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for first, end, _ in pieces(batch.column(1)):
                texts = batch.column(1).slice(first, end - first).to_pylist()
                ids = [bpe.encode(t) for t in texts]
                lossless = [bpe.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(ids, pa.binary()), pa.array(lossless)], names=["doc", "token_ids", "lossless"]
                )

    schema = T.StructType([rows.schema["doc"], T.StructField("token_ids", T.BinaryType()), T.StructField("lossless", T.BooleanType())])
    return rows.mapInArrow(encode, schema).select(
        "doc.*", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", "lossless"
    )


def token_report(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, token count, and SHA-256 of the packed ids and of the decoded text.

    Reads ``doc_id`` and ``text``. NULL counts as the empty text. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select("doc_id", empty_for_null(F.col("text")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for first, end, _ in pieces(batch.column(1)):
                ids = [bpe.encode(t) for t in batch.column(1).slice(first, end - first).to_pylist()]
                columns = [
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *columns], names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {doc_id}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
