"""Words, windows and hashes of many texts at once, as numpy arrays over UTF-8 bytes.

A word is a maximal run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Texts
arrive as Arrow string columns; their bytes lie end to end in one buffer, so words, word hashes
and word windows of a whole batch come from a few array operations without a loop over texts.
``pieces`` cuts a column into runs of bounded size, which bounds the memory of those arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    tables = _powers[0][:n], _powers[1][:n]
    if n > 1 << 22:  # one very long text must not leave large tables behind
        _powers[:] = [t[: 1 << 20].copy() for t in _powers]
    return tables


@dataclass
class Texts:
    """Bytes of several texts end to end: text ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def pieces(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Texts]]:
    """``(first row, end row, texts)`` of runs of rows holding about ``max_bytes`` each.

    NULL counts as the empty text. A text longer than ``max_bytes`` makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, Texts(raw[at[first] : at[end]], at[first : end + 1] - at[first])
        first = end


@dataclass
class Spans:
    """Runs of bytes inside texts: where each starts and ends, and the text it belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def _runs(inside: np.ndarray, texts: Texts) -> Spans:
    """Maximal runs of ``inside`` bytes that do not cross from one text into the next."""
    n = len(inside)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Spans(none, none, none)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = texts.starts[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, text_of(start, texts))


def text_of(position: np.ndarray, texts: Texts) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(texts.starts, position, side="right") - 1


def words(texts: Texts) -> Spans:
    """All words in order."""
    return _runs(~IS_SPACE[texts.data], texts)


_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def letter_runs(texts: Texts) -> Spans:
    """Runs of ASCII letters and bytes of other characters: words without digits and ASCII marks."""
    return _runs(_IS_LETTER[texts.data], texts)


def lines(texts: Texts) -> Spans:
    """All non-empty lines (split at ``\\n``) in order."""
    return _runs(texts.data != 10, texts)


def span_hashes(texts: Texts, spans: Spans, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every span's bytes; with ``lower``, A-Z count as a-z."""
    forward, back = _power_tables(len(texts.data) + 1)
    total = np.zeros(len(texts.data) + 1, dtype=np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[texts.data]
    np.cumsum(values * forward[:-1], out=total[1:])
    return mix((total[spans.end] - total[spans.start]) * back[spans.start])


def span_strings(texts: Texts, spans: Spans, lower: bool = False) -> pa.StringArray:
    """The spans as Arrow strings, with A-Z lower-cased on request. They must not overlap or cut a character."""
    edge = np.zeros(len(texts.data) + 1, dtype=np.int8)
    edge[spans.start] += 1
    edge[spans.end] -= 1
    raw = texts.data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(spans.end - spans.start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(spans.start), pa.py_buffer(offsets), pa.py_buffer(lower_bytes(raw) if lower else raw))


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z lower-cased."""
    return _LOWER.astype(np.uint8)[data]


def window_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every window of ``size`` consecutive words of one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = hashes[:n].copy()
    for k in range(1, size):
        value *= _BASE
        value += hashes[k : k + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(value[at]), at


def count_per_text(text: np.ndarray, n: int) -> np.ndarray:
    """How many entries each of ``n`` texts has."""
    return np.bincount(text, minlength=n).astype(np.int64)


def earlier_equal(keys: np.ndarray) -> np.ndarray:
    """Marks every entry that equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    repeats = np.zeros(len(keys), dtype=bool)
    repeats[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return repeats


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Marks every entry whose value occurs at least twice, the first occurrence included."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal entries of the same text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
