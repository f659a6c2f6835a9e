"""Vector columns as whole numbers, so that sums and distances come out exact on any number of tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_vectors(vector_col: str, scale: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` for every entry, as ``array<bigint>``."""
    return F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + F.lit(shift).cast("bigint"))


def finite(vector_col: str) -> Column:
    """True for vectors that are not null and have only finite entries."""
    odd = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(F.col(vector_col).isNotNull() & ~odd, F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a matrix with a row for each vector; one of another size is an error."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    if np.any(np.diff(offsets) != size):
        raise ValueError(f"all vectors must have {size} entries")
    return flat.reshape(len(column), size)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), kind))


def row_slices(batches: Iterator[pa.RecordBatch], row_size: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece needs about ``size`` numbers, when a row needs ``row_size``."""
    rows = max(1, size // max(1, row_size))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
