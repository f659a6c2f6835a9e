"""Splitting Arrow columns of text into words without a Python loop over rows.

A text column is looked at as one run of UTF-8 bytes with the offset of each
row, so that splitting, hashing and counting are a few numpy calls per
batch.  Null texts count as empty.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: The ASCII white space that separates words: space and \t \n \v \f \r.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """Words of some rows: their bytes end to end, and where words and rows begin."""

    data: np.ndarray  #: uint8, all words without separators
    offsets: np.ndarray  #: int64, one more than there are words
    first: np.ndarray  #: int64, index of each row's first word, one more than there are rows


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offset of each row in them (one more than rows)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Return freed memory to the system: Python workers stay alive between tasks, beside those of other steps."""
    pa.default_memory_pool().release_unused()
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches at row borders so that each piece has about ``size`` bytes of text.

    A longer text is a piece of its own: texts are never cut.  After the last
    one, memory that a task no longer needs goes back to the system.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def bound_batches(spark: SparkSession, size: int = SLICE_BYTES) -> None:
    """Let Spark hand about ``size`` bytes at a time to Python from now on.

    By default it hands over 10,000 rows, which are hundreds of megabytes when
    texts are long, held by both the JVM and Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators; no word crosses rows."""
    inside = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    word_offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts + 1, out=word_offsets[1:])
    return Words(data[inside], word_offsets, np.searchsorted(starts, offsets))


def distinct(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each piece of ``data`` among its distinct pieces, and those pieces."""
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    return pieces.indices.to_numpy(zero_copy_only=False), pieces.dictionary


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's stretch; rows without values have 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
