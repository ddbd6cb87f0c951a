"""Words and byte strings of Arrow text columns as numpy arrays.

The Python side of the text jobs runs inside Spark tasks, one Arrow batch at a
time. These helpers find the words of a batch and hash them without a Python
loop over words, in pieces of bounded size, so a batch with very long texts
needs little more memory than its own words.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. ``A`` to ``Z`` count as ``a`` to
``z`` when hashing, other letters are left alone.
"""

from __future__ import annotations

import ctypes
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_rng = random.Random(20011)
BYTE_CODE = np.array([_rng.getrandbits(64) | 1 for _ in range(256)], dtype=np.uint64)
LOWER_CODE = BYTE_CODE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2**64. A table for pieces of the
    usual size is kept per process; one for a longer text goes with it."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        usual = PIECE_BYTES + 4096
        table = np.full(max(n, usual), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= usual:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class PrefixHashes:
    """Hashes of any substring of one byte array, from running sums."""

    def __init__(self, data: np.ndarray, code: np.ndarray = BYTE_CODE):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(code[data] * _power_table(_BASE, n)[:n], out=self._sums[1:])
        self._inverse = _power_table(_BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let texts reach Python a few MB at a time; by default a batch may hold
    ten thousand rows. A limit that the session has set itself stays."""
    if "spark.sql.execution.arrow.maxBytesPerBatch" not in spark.conf.getAll:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def return_memory() -> None:
    """Hand freed memory back to the system. Python workers outlive their tasks,
    and what one job leaves allocated would add to the next one's."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most_bytes``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
    return_memory()


def _pieces(separator: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that cut no word."""
    n, a = len(separator), 0
    while a < n:
        b = min(a + PIECE_BYTES, n)
        while b < n and not separator[b]:
            k = int(np.searchsorted(offsets, b))
            next_text = int(offsets[k]) if k < len(offsets) else n
            gap = np.flatnonzero(separator[b : min(b + 4096, next_text)])
            if len(gap):
                b += int(gap[0])
            elif next_text <= b + 4096:
                b = next_text
                break
            else:
                b += 4096
        yield a, b
        a = b


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; no word crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    before[:-1] = inside[1:]
    before[-1] = False
    ends = np.flatnonzero(inside & (~before | edge[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, code: np.ndarray = LOWER_CODE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, in order, and where each text's words begin. With
    BYTE_CODE, ``A`` and ``a`` differ."""
    separator = _SEPARATOR[data]
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(separator, offsets):
        own = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, side="right")] - a
        starts, ends = word_spans(data[a:b], own)
        hashes.append(PrefixHashes(data[a:b], code).of(starts, ends))
        firsts.append(starts + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)
