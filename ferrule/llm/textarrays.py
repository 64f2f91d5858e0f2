"""Whole columns of texts as NumPy arrays: bytes, words and rolling hashes.

A column is handled as the joined UTF-8 bytes of its texts plus the offset where
each text begins, so that one vector operation covers all texts of a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}
#: One random 64-bit number for each byte value, the same in every process.
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close values land far apart."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes of a string column and len + 1 offsets; a null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_rows(table: DataFrame) -> DataFrame:
    """The same table; from now on its session hands Python workers 500 rows at a time at most.

    Spark's default of 10,000 rows suits numbers. With long texts such batches take hundreds
    of megabytes in the executor and again in the worker.
    """
    conf, name = table.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= 500:
        conf.set(name, "500")
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about most_bytes of text, and one row at least."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each run of true bytes, cut where a text ends, and for each
    text the index of its first run (len + 1 values)."""
    before = np.concatenate(([False], mask[:-1])) if len(mask) else mask
    inner = bounds[1:-1][bounds[1:-1] < len(mask)]
    first = mask & ~before
    first[inner] = mask[inner]
    last = np.concatenate((mask[:-1] & ~mask[1:], mask[-1:])) if len(mask) else mask
    ends = inner[inner > 0] - 1
    last[ends] = mask[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and per-text index of the words: runs without ASCII white space."""
    return runs(~((data == 32) | ((data >= 9) & (data <= 13))), bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes hash alike wherever they stand."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power(_BASE, len(data)))))
    own = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of that many consecutive 64-bit symbols."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * _power(_BASE, len(symbols)))))
    return mix((sums[length:] - sums[:n]) * _power(_BASE_INVERSE, n))


def stretch_hashes(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of the symbols between each two neighbouring bounds."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * _power(_BASE, len(symbols)))))[bounds]
    own = np.diff(sums) * _power(_BASE_INVERSE, len(symbols) + 1)[bounds[:-1]]
    return mix(own + np.diff(bounds).astype(np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A 64-bit symbol for each byte, for window_hashes."""
    return _BYTES[data]


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each window start, whether the window ends in the text in which it begins."""
    n = max(0, int(bounds[-1]) - length + 1)
    return np.repeat(bounds[1:], np.diff(bounds))[:n] >= np.arange(length, length + n)


def packed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words alone, with one space after each, and their new begins and ends.

    So a phrase of neighbouring words is one stretch of bytes, however they were parted before."""
    sizes = ends - starts
    to = np.cumsum(sizes + 1) - 1
    out = np.full(int(to[-1]) + 1 if len(to) else 0, 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[to] = False
    out[inside] = data[spread(starts, sizes)]
    return out, to - sizes, to


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the stretches that begin at starts."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def equal_spans(data: np.ndarray, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from each start equal those from the other start; all sizes are above 0."""
    if not len(starts):
        return np.zeros(0, bool)
    same = data[spread(starts, sizes)] == data[spread(others, sizes)]
    return np.logical_and.reduceat(same, np.cumsum(sizes) - sizes)


def span_strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as a column of strings."""
    bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[spread(starts, sizes)])).cast(pa.string())
