"""Web archives (WARC) compressed with Zstandard: one frame per record, a dictionary in front.

An archive may start with a skippable frame that holds the dictionary of all its records. Each
record is a frame of its own, so a reader can start at any record and one broken frame costs
one record. Payloads that occur again are stored once: later pages refer to the first.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm import files
from tabulon.llm.tables import look_up, numbered, written
from tabulon.session import new_run_dir

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 16 << 10
_SAMPLES = 200
_DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
_ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """Headers (lower-case names), the HTTP headers' declared payload length, and the payload."""

    headers: dict[str, str]
    payload_length: int
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(kind: str, name: str, url: str | None, date: str, digest: str, length: int, payload: bytes, refers_to: str | None) -> bytes:
    """An uncompressed ``response`` or ``revisit`` record; a revisit keeps the HTTP headers only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=";/?:@&=+$,#%!*'()[]~"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> Record:
    """Check and split one record; ``ValueError`` names what is wrong with it."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header without a colon: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"missing headers: {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: block of {len(rest) - 4} bytes, {length} declared")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    declared = [line for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
    payload_length = int(declared[0].split(b":")[1]) if declared else len(payload)
    if headers["warc-type"] == "response":
        if payload_length != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: payload of {len(payload)} bytes, {payload_length} declared")
        if (digest := headers.get("warc-payload-digest")) and digest != f"sha1:{payload_digest(payload)}":
            raise ValueError(f"{headers['warc-record-id']}: payload does not match its digest")
    return Record(headers, payload_length, payload)


def write_archive(file: pa.NativeFile, records: list[bytes]) -> None:
    """Write the dictionary, if the records are enough to train one, and a frame per record."""
    trained = None
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[:_SAMPLES])
    except zstandard.ZstdError:
        pass  # too few or too small records: an archive without a dictionary is valid too
    if trained:
        content = zstandard.ZstdCompressor().compress(trained.as_bytes())
        file.write(_DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
    compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    for record in records:
        file.write(compressor.compress(record))


def read_archive(file, chunk: int = 1 << 20) -> Iterator[Record]:
    """Records of an archive, read in order with one record in memory at a time."""
    held = file.read(chunk)
    known = None
    if held[:4] == _DICTIONARY_FRAME:
        size = int.from_bytes(held[4:8], "little")
        while len(held) < 8 + size:
            if not (more := file.read(chunk)):
                raise ValueError("the archive ends inside its dictionary")
            held += more
        content, held = held[8 : 8 + size], held[8 + size :]
        if content[:4] == _ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    while held or (held := file.read(chunk)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                held = frame.unused_data
                break
            if not (held := file.read(chunk)):
                raise ValueError("the archive ends inside a record")
        yield parse_record(b"".join(parts))


def _first_pages(payloads: DataFrame, least_bytes: int) -> DataFrame:
    """Per payload held by several pages: the page to store it with."""
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")
    return (
        payloads.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("of_digest"))
        .agg(F.min(order).alias("first"), F.count("row").alias("n")).where("n > 1").drop("n")
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``folder``; one row per archive.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest id keeps the
    payload (of repeated rows the first) and the others become revisits. NULL html is an empty payload.
    """
    pages = numbered(pages.select("page_id", "url", "html")).select("doc.*", "row")
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", "row", F.octet_length(html).alias("size"), F.unhex(F.sha1(html)).alias("digest"))
    first = written(_first_pages(digests, least_bytes), "first-pages")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "url", html.alias("payload"), "row", F.unhex(F.sha1(html)).alias("digest"))
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce("page", F.lit("")), F.col("row").cast("string"))
    target = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("first.page_id").cast("string"), F.lit("")), F.col("first.row").cast("string"))
    named = look_up(rows, first, {"digest": "of_digest"}, F.col("row")).select(
        name.alias("name"), "url", "payload", "digest", F.when(F.col("first.row") != F.col("row"), target).alias("refers_to")
    )
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(records: list[bytes]) -> pa.RecordBatch:
        path, file = files.create(folder, ".warc.zst")
        with file:
            write_archive(file, records)
        return pa.RecordBatch.from_pydict({"path": [path], "records": [len(records)]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                name, url, payload, digest, refers_to = (batch.column(k)[i].as_py() for k in range(5))
                kind, kept = ("revisit", b"") if refers_to else ("response", payload)
                records.append(record_bytes(kind, name, url, date, base64.b32encode(digest).decode(), len(payload), kept, refers_to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield store(records)
                    records, size = [], 0
        if records:
            yield store(records)

    return written(named.mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives (column ``path``), payloads included."""

    def page_of(name: str | None) -> int | None:
        return int(name.split(":")[2]) if name and name.split(":")[2] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.read(path) as file:
                    for record in read_archive(file):
                        h = record.headers
                        rows.append((
                            page_of(h["warc-record-id"].strip("<>")), h.get("warc-target-uri"), h["warc-type"], page_of(h.get("warc-refers-to", "").strip("<>")),
                            h["warc-payload-digest"].removeprefix("sha1:"), record.payload_length, record.payload,
                        ))
                        size += len(record.payload)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=columns)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=columns)

    spread = archives.select("path").repartition(max(1, min(archives.count(), 10_000)))
    return spread.mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` under the shared folder and list the records read back, without payloads."""
    archives = write_archives(pages, new_run_dir(pages.sparkSession, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
