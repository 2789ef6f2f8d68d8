"""Vectorised words, lines and n-gram hashes over Arrow string columns.

Helpers for functions that Spark runs with ``mapInArrow``. They work on the
UTF-8 bytes of a whole slice of rows at once, so no Python code runs per word.
Null texts count as empty. Words are maximal runs of bytes outside a separator
set; every separator is an ASCII byte, so a word never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base & _MASK, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWER = _powers(_BASE, _STEP)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _STEP)
_CODES = np.random.default_rng(7).integers(1, _MASK, 256, dtype=np.uint64) | np.uint64(1)

#: White space as the word rules use it: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


#: Bytes of ASCII letters and digits and of all other characters beyond ASCII.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts(NamedTuple):
    """The bytes of a column slice; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte ranges in ``Texts.data`` with the row each lies in, in order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The UTF-8 bytes behind a string column; nulls become empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        # Workers are kept for later tasks; what this batch took need not stay with them.
        pa.default_memory_pool().release_unused()


def spans_of(texts: Texts, separator: np.ndarray) -> Spans:
    """Maximal runs of bytes that are not in ``separator`` (a table of 256 booleans), within rows."""
    inside = ~separator[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    start = np.flatnonzero(first)
    return Spans(np.searchsorted(texts.offsets, start, "right") - 1, start, np.flatnonzero(last) + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(texts: Texts, spans: Spans, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span's bytes, after ``fold`` (a byte table such as ``LOWER``).

    Prefix sums of a polynomial hash give any span's value by one subtraction,
    whatever its length, and are kept for one step of bytes at a time.
    """
    codes = _CODES if fold is None else _CODES[fold]
    at = np.empty(2 * len(spans.start), dtype=np.int64)
    at[0::2], at[1::2] = spans.start, spans.end
    sums = np.empty(len(at), dtype=np.uint64)
    carry, scale, done = np.uint64(0), 1, 0
    for low in range(0, len(texts.data) + 1, _STEP):
        part = texts.data[low : low + _STEP]
        running = np.empty(len(part) + 1, dtype=np.uint64)
        running[0] = 0
        np.cumsum(codes[part] * _POWER[: len(part)], dtype=np.uint64, out=running[1:])
        running *= np.uint64(scale)
        running += carry
        upto = done + np.searchsorted(at[done:], low + _STEP)
        sums[done:upto] = running[at[done:upto] - low]
        carry, done = running[-1], upto
        scale = scale * pow(_BASE, _STEP, 1 << 64) & _MASK
    value = sums[1::2] - sums[0::2]
    whole = _powers(pow(_BASE, -_STEP, 1 << 64), len(texts.data) // _STEP + 1)
    return mixed(value * _INVERSE[spans.start % _STEP] * whole[spans.start // _STEP])


def windows(spans: Spans, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive spans of one row; returns (first span, hash)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(spans.row[:n] == spans.row[width - 1 :])
    value = np.full(len(first), width, dtype=np.uint64)
    for k in range(width):
        value = value * np.uint64(_BASE) + hashes[first + k]
    return first, mixed(value)


def repeated(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once in its own row."""
    keys = mixed(values + rows.astype(np.uint64))
    bits = max(int(len(keys)).bit_length() + 1, 8)
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    # Most values are alone in their bucket; only the others need sorting.
    shared = np.flatnonzero(np.bincount(bucket, minlength=1 << bits)[bucket] > 1)
    found = np.zeros(len(keys), dtype=bool)
    if len(shared):
        _, inverse, counts = np.unique(keys[shared], return_inverse=True, return_counts=True)
        found[shared] = counts[inverse] > 1
    return found


def units(texts: Texts, words: Spans, tails: np.ndarray | None = None) -> Spans:
    """Cut every row before each white space that follows a word, so that the parts make up the row.

    Each part is white space and then a word; what encodes words without looking
    across such a cut can treat equal parts alike. ``tails`` is a byte table of
    marks to cut before as well where they follow a letter or digit. There is no
    cut after a non-ASCII character that may be a kind of space or mark.
    """
    ends = words.end
    if tails is not None:
        ends = np.union1d(ends, np.flatnonzero(tails[texts.data[1:]] & _LETTERS[texts.data[:-1]]) + 1)
    last, lead_2, lead_3 = (texts.data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    doubtful = (last >= 0x80) & ((lead_2 == 0xC2) | (lead_3 >= 0xE1) & (lead_3 <= 0xE3))
    row_starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    start = np.union1d(row_starts, ends[~doubtful & (ends < len(texts.data))])
    return Spans(np.searchsorted(texts.offsets, start, "right") - 1, start, np.append(start[1:], len(texts.data))[: len(start)])


def per_row(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def table(characters: str) -> np.ndarray:
    """A byte table that is true for the given ASCII characters."""
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode("ascii"))] = True
    return out
