"""Token ids in training order: every sequence gets a place in a global shuffle, on disk.

Texts are encoded, joined with an end-of-text token between them, and cut into sequences of equal
length. A keyed Feistel network permutes the numbers of all sequences; numbers that fall outside
are permuted again until they fall inside. So each sequence knows its place, called slot, without
a global sort, and the same key gives the same order. A range of slots makes a shard: a file of
records of one size, where slot ``s`` lies at a known offset. A trainer reads shards from front to
back and resumes at any slot.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm import files
from tabulon.llm.tables import empty_for_null
from tabulon.session import new_run_dir

LENGTH = 2048
SHARD_BYTES = 256 << 20
SAMPLES = 16
RANKS = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of ``0 .. size - 1`` onto itself, applied to ``numbers``."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), np.random.default_rng(key).integers(0, 1 << 63, 4, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _sequences(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """``part``, ``number`` within the part, ``n_tokens``, ``doc_ids`` and packed ``tokens`` of every sequence.

    Only the last sequence of a part can be short; it is filled up with the end-of-text token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.spark_partition_id().cast("bigint").alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"), empty_for_null(F.col("text")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding, end = tiktoken.Encoding("shards", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), len(table)
        part, number, held, size, ids = 0, 0, [], 0, []

        def batch_of(tokens: np.ndarray, owners: list[tuple[int, int | None]]) -> pa.RecordBatch:
            nonlocal number
            n = -(-len(tokens) // length)
            full = np.full(n * length, end, dtype="<u2")
            full[: len(tokens)] = tokens
            at = np.array([o[0] for o in owners])
            doc_ids = []
            for i in range(n):
                first, last = np.searchsorted(at, [i * length, (i + 1) * length], side="right")
                if last and first != last and at[last - 1] == (i + 1) * length:
                    last -= 1
                doc_ids.append([owners[k][1] for k in range(max(first - 1, 0), last)])
            numbers = np.arange(number, number + n)
            number += n
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, part)), pa.array(numbers), pa.array(np.minimum(len(tokens) - np.arange(n) * length, length)),
                    pa.array(doc_ids, pa.list_(pa.int64())), pa.array([full[i * length : (i + 1) * length].tobytes() for i in range(n)], pa.binary()),
                ],
                names=["part", "number", "n_tokens", "doc_ids", "tokens"],
            )

        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else part
            for doc_id, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                tokens = np.append(encoding.encode_to_numpy(text.as_py(), disallowed_special=()), end).astype("<u2")
                ids.append((size, doc_id))
                held.append(tokens)
                size += len(tokens)
                if size >= 256 * length:
                    joined, keep = np.concatenate(held), size // length * length
                    yield batch_of(joined[:keep], [o for o in ids if o[0] < keep])
                    rest = [o for o in ids if o[0] > keep]
                    open_doc = [o for o in ids if o[0] <= keep][-1:] if keep < size else []
                    ids = [(max(at - keep, 0), doc) for at, doc in open_doc + rest]
                    held, size = [joined[keep:]], size - keep
        if size:
            yield batch_of(np.concatenate(held), ids)

    return rows.mapInArrow(cut, "part bigint, number bigint, n_tokens bigint, doc_ids array<bigint>, tokens binary")


def write_shards(docs: DataFrame, ranks: bytes, folder: str, length: int = LENGTH, key: int = 1) -> DataFrame:
    """Write all texts of ``docs`` (``doc_id``, ``text``) as shards; one row per sequence, in files of ``folder``.

    Rows give the ``slot``, the ``shard`` with its ``path`` and byte ``offset``, the number of real tokens,
    the documents with tokens in the sequence, and a digest. NULL and empty texts leave only their
    end-of-text token. There are at least as many shards as shuffle partitions, so that writing
    keeps the cluster busy, and more once shards would exceed ``SHARD_BYTES``.
    """
    spark = docs.sparkSession
    encoded = new_run_dir(spark, "sequences")
    sequences = _sequences(docs, ranks, length)
    sequences.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "6").parquet(encoded)
    sequences = spark.read.schema(sequences.schema).parquet(encoded)
    total = sequences.count()
    stride = 2 * length
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total * stride // SHARD_BYTES))
    per_shard = max(1, -(-total // shards))
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sequences.groupBy("part").agg(F.count("number").alias("n")).select("part", ahead.alias("ahead"))

    # Sequences are too short to compress well alone; a few of them serve all as common content to refer to.
    common = b"".join(row.tokens for row in sequences.select("tokens").limit(SAMPLES).collect())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the sequences anew and compress each, since all of them are moved."""
        shared = zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=6)
        pack = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True).compress
        for batch in batches:
            slots = permuted(batch.column(0).to_numpy(), total, key)
            packed = pa.array([pack(t.as_buffer()) for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(1), batch.column(2), packed], names=["slot", "n_tokens", "doc_ids", "tokens"])

    # One row per input partition; joined by shuffle, every token would be moved once more.
    numbered = sequences.join(F.broadcast(parts), "part").select(F.col("ahead") + F.col("number"), "n_tokens", "doc_ids", "tokens")
    placed = numbered.mapInArrow(place, "slot bigint, n_tokens bigint, doc_ids array<bigint>, tokens binary")
    dealt = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int")).repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        path, file, offset, unpack = None, None, 0, zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            if file is None:
                path, file = files.create(folder, ".tokens")
            tokens = [unpack(t.as_buffer()) for t in batch.column("tokens")]
            for t in tokens:
                file.write(t)
            columns = [
                batch.column("slot"), batch.column("shard"), pa.array([path] * len(batch), pa.string()), pa.array(offset + stride * np.arange(len(batch))),
                batch.column("n_tokens"), batch.column("doc_ids"), pa.array([hashlib.sha256(t).hexdigest() for t in tokens], pa.string()),
            ]
            offset += stride * len(batch)
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "shard", "path", "offset", "n_tokens", "doc_ids", "sha256"])
        if file is not None:
            file.close()

    out = "slot bigint, shard int, path string, offset bigint, n_tokens bigint, doc_ids array<bigint>, sha256 string"
    index = new_run_dir(spark, "shard-index")
    dealt.mapInArrow(write, out).write.parquet(index)
    return spark.read.schema(out).parquet(index)


def read_shard(path: str, length: int = LENGTH, first: int = 0) -> Iterator[np.ndarray]:
    """Sequences of one shard in training order, from the ``first``-th on."""
    with files.read(path) as file:
        file.seek(first * 2 * length)
        while record := file.read(2 * length):
            yield np.frombuffer(record, dtype="<u2")


def vocabulary(path: str | None = None) -> bytes:
    """Content of a file of token ranks; by default ``RANKS`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()
