"""Compressing vectors to short codes, one byte for each of their parts.

Every part position has a codebook of entries, fitted by rounds of assigning
parts to their nearest entry and moving entries to the mean of their parts.

Entries soon move little, so most parts keep their entry.  Each part
therefore remembers its closest entries in order, an upper bound on the
distance to the first, lower bounds on those to the others and one outer
bound for all entries that aren't listed (Drake and Hamerly, "Accelerated
k-means with adaptive distance bounds", 2012).  Bounds grow or shrink by how
far entries moved.  Only where they leave it open which entry is nearest are
distances computed, in whole numbers, so that results are exact.  Lists get
shorter as fewer of their places are needed.

The bounds are written with the vectors after each round and replace the
round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.vectors import finite, lists, matrix, row_slices, whole_vectors
from phrasestats.session import delete_own_path, fresh_dir, stage_table

#: Whole numbers up to this keep squared distances within 64 bits.
LARGEST = 1 << 24
#: Lists are shortened as long as at most this share of parts needs a full search for it.
SEARCH_SHARE = 0.01


class Bounds(NamedTuple):
    """What some parts at one position know of their codebook."""

    near: np.ndarray  #: the closest entries, nearest first
    upper: np.ndarray  #: at least the distance to the nearest
    lower: np.ndarray  #: at most the distance to each other one, and in the last column to any unlisted one

    def shortened(self, listed: int) -> Bounds:
        return Bounds(self.near[:, : listed + 1], self.upper, _ordered(self.lower)[:, : listed + 1])


def _ordered(lower: np.ndarray) -> np.ndarray:
    """Lower bounds that rise from place to place: each also holds for all places after it."""
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``entries`` has one more axis than ``parts`` or is the same for all."""
    gap = parts[:, None, :] - entries
    return np.einsum("nkw,nkw->nk", gap, gap)


def search(parts: np.ndarray, book: np.ndarray, listed: int) -> Bounds:
    """Compare parts with the whole codebook; of equally near entries the first counts as nearest."""
    squared = _squared(parts, book)
    order = np.argsort(squared, axis=1, kind="stable")
    distance = np.sqrt(np.take_along_axis(squared, order, 1))
    beyond = np.full((len(parts), 1), np.inf)
    lower = np.hstack([distance[:, 1 : listed + 2], beyond])[:, : listed + 1]
    return Bounds(order[:, : listed + 1], distance[:, 0], lower)


def reassign(parts: np.ndarray, old: Bounds, book: np.ndarray, moved: np.ndarray) -> tuple[Bounds, np.ndarray]:
    """The bounds after entries ``moved`` by these distances, and how many places of its list each part needed.

    One more place than there are stands for a search of the whole codebook.
    """
    listed = old.near.shape[1] - 1
    near, upper = old.near.copy(), old.upper + moved[old.near[:, 0]]
    lower = _ordered(old.lower - np.hstack([moved[near[:, 1:]], np.full((len(parts), 1), moved.max())])).copy()
    open_ = np.flatnonzero(lower[:, 0] <= upper)
    upper[open_] = np.sqrt(_squared(parts[open_], book[near[open_, :1]]))[:, 0] * (1 + 1e-15)
    needed = (lower <= upper[:, None]).sum(1)
    for places in range(1, listed + 1):
        rows = np.flatnonzero(needed == places)
        if len(rows):
            some = np.sort(near[rows, : places + 1], axis=1)
            squared = _squared(parts[rows], book[some])
            order = np.argsort(squared, axis=1, kind="stable")
            distance = np.sqrt(np.take_along_axis(squared, order, 1))
            near[rows, : places + 1] = np.take_along_axis(some, order, 1)
            upper[rows], lower[rows, :places] = distance[:, 0], distance[:, 1:]
    rows = np.flatnonzero(needed == listed + 1)
    if len(rows):
        near[rows], upper[rows], lower[rows] = search(parts[rows], book, listed)
    return Bounds(near, upper, lower), needed


def _outward(values: np.ndarray, up: bool) -> np.ndarray:
    """Bounds in 32 bits, rounded to the safe side."""
    return np.nextafter(values.astype(np.float32), np.float32(np.inf if up else -np.inf))


class _Books(NamedTuple):
    """All codebooks (part, entry, place in the part), with how far each entry last moved."""

    entries: np.ndarray
    moved: np.ndarray
    listed: int  #: length of the lists written last
    keep: int  #: length of the lists to write

    def assign(self, x: np.ndarray, near: np.ndarray | None, bounds: np.ndarray | None) -> Iterator[tuple[Bounds, np.ndarray]]:
        """Each part position's new bounds and needed places, for the vectors ``x``."""
        for p, book in enumerate(self.entries):
            width = book.shape[1]
            parts = x[:, p * width : (p + 1) * width]
            if near is None:
                yield search(parts, book, self.keep), np.full(len(x), self.keep)
                continue
            n = self.listed + 1
            known = bounds[:, p * (n + 1) : (p + 1) * (n + 1)].astype(np.float64)
            old = Bounds(near[:, p * n : (p + 1) * n].astype(np.int64), known[:, 0], known[:, 1:])
            found, needed = reassign(parts, old, book, self.moved[p])
            yield found.shortened(self.keep), needed

    def updated(self, sums: list[int]) -> _Books:
        """Move entries to the mean of their parts, rounded down; ``sums`` is as ``_round`` gives it."""
        n_parts, n_entries, width = self.entries.shape
        each = np.array(sums[: n_parts * n_entries * (width + 1)], object).reshape(n_parts, n_entries, width + 1)
        counts, totals = each[:, :, -1], each[:, :, :-1]
        entries = self.entries.copy()
        used = counts > 0
        entries[used] = (totals[used] // counts[used][:, None]).astype(np.int64)
        gap = entries - self.entries
        needed = np.array(sums[n_parts * n_entries * (width + 1) :], float)
        beyond = needed.sum() - np.cumsum(needed)
        fewest = int(np.argmax(beyond <= SEARCH_SHARE * needed.sum()))
        keep = min(self.keep, max(fewest, n_entries // 8))
        return _Books(entries, np.sqrt((gap * gap).sum(2)) * (1 + 1e-15), self.keep, keep)


def _whole(column: pa.Array, size: int) -> np.ndarray:
    x = matrix(column, size).astype(np.int64)
    if np.abs(x).max(initial=0) > LARGEST:
        raise ValueError(f"vector entries times the scale must be at most {LARGEST}")
    return x


def _round(books: _Books):
    """Assign all vectors; after a task's last row comes one with its sums."""
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        needed = np.zeros(n_entries + 1, np.int64)
        for batch in row_slices(batches, n_entries * width):
            x = _whole(batch.column(1), n_parts * width)
            state = [matrix(batch.column(i), n_parts * (books.listed + i - 1)) for i in (2, 3)] if batch.num_columns > 2 else [None] * 2
            near, bounds = [], []
            for p, (found, places) in enumerate(books.assign(x, *state)):
                near.append(found.near)
                bounds += [_outward(found.upper[:, None], True), _outward(found.lower, False)]
                needed += np.bincount(places, minlength=len(needed))
                own = np.hstack([x[:, p * width : (p + 1) * width], np.ones((len(x), 1), np.int64)])
                chosen = np.zeros((n_entries, len(x)))
                chosen[found.near[:, 0], np.arange(len(x))] = 1
                totals[p] += (chosen @ own).astype(np.int64)
            near, bounds = np.hstack(near).astype(np.int16), np.hstack(bounds)
            columns = [batch.column(0), batch.column(1), lists(near, pa.int16()), lists(bounds, pa.float32()), pa.nulls(len(x), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "x", "near", "bounds", "sums"])
        if needed.any():
            sums = lists(np.append(totals.reshape(-1), needed)[None], pa.int64())
            blank = [pa.nulls(1, c.type) for c in columns[:4]]
            yield pa.RecordBatch.from_arrays([*blank, sums], ["row", "x", "near", "bounds", "sums"])

    return run


def _codes(books: _Books):
    """Assign all vectors for good: each one's entries and squared distance to them."""
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, n_entries * width):
            x = _whole(batch.column(1), n_parts * width)
            state = [matrix(batch.column(i), n_parts * (books.listed + i - 1)) for i in (2, 3)]
            codes = np.column_stack([found.near[:, 0] for found, _ in books.assign(x, *state)])
            gap = x - books.entries[np.arange(n_parts), codes].reshape(len(x), -1)
            code = pa.array([bytes(c) for c in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), code, pa.array((gap * gap).sum(1))], ["row", "code", "error"])

    return run


def codebook_text(entries: np.ndarray) -> str:
    """All entries' numbers by part, entry and place, with commas between."""
    return ",".join(map(str, entries.reshape(-1).tolist()))


def vector_codes(
    table: DataFrame,
    scale: int = 4096,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Fit codebooks on all finite vectors and give each its code.

    Vectors become whole numbers ``floor(scale * entry)`` and are cut into
    ``n_parts`` equal parts.  Codebooks start with the parts of the vectors
    with the smallest ids (at most 256; equal ids in order of their vectors).

    Returns a row for each vector: the id, the label, ``code`` (one byte for
    each part), ``error`` (squared distance from the codes' entries),
    ``label_error`` (the errors of all vectors with an equal label added up;
    null is a label too) and ``codebooks_sha256``.

    Rows whose vector is null or has null or non-finite entries are dropped.
    Ids may be null (these come last) or repeated; other columns are left
    out.  With fewer vectors than ``n_entries``, codebooks have as many
    entries as there are vectors.  Vectors that differ in size, that can't be
    cut equally or with numbers beyond 24 bits are an error.  An empty table
    gives an empty result.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("n_entries must be from 1 to 256")
    spark = table.sparkSession
    row = F.struct(F.col(id_col).alias("id"), F.col(label_col).alias("label")).alias("row")
    state = table.where(finite(vector_col)).select(row, whole_vectors(vector_col, scale).cast("array<int>").alias("x"))
    start = state.orderBy(F.col("row.id").asc_nulls_last(), "x").limit(n_entries).collect()
    kind = state.schema["row"].dataType.simpleString()
    if not start:
        none = state.limit(0).select("row", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return _labelled(none, "", id_col, label_col)
    size = len(start[0].x)
    if not size or size % n_parts:
        raise ValueError(f"vectors of {size} entries can't be cut into {n_parts} equal parts")
    entries = np.array([r.x for r in start], np.int64).reshape(len(start), n_parts, -1).swapaxes(0, 1)
    listed = min(max(1, n_entries // 4), len(start) - 1)
    books = _Books(entries, np.zeros(entries.shape[:2]), listed, listed)
    schema = f"row {kind}, x array<int>, near array<smallint>, bounds array<float>, sums array<bigint>"
    before = None
    for _ in range(n_rounds):
        folder = fresh_dir(spark, "vector-bounds")
        state.mapInArrow(_round(books), schema).write.parquet(folder)
        if before:
            delete_own_path(spark, before)
        before, written = folder, spark.read.schema(schema).parquet(folder)
        sums = written.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        books = books.updated([r.value for r in sums.orderBy("at").collect()])
        state = written.where("x IS NOT NULL").select("row", "x", "near", "bounds")
    codes = stage_table(state.mapInArrow(_codes(books), f"row {kind}, code binary, error bigint"), "vector-codes")
    if before:
        delete_own_path(spark, before)
    return _labelled(codes, codebook_text(books.entries), id_col, label_col)


def _labelled(codes: DataFrame, codebooks: str, id_col: str, label_col: str) -> DataFrame:
    """Add each label's error; labels are summed in each task first and joined back."""
    labels = codes.groupBy(F.col("row.label").alias("label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("row.label").eqNullSafe(F.col("label"))).select(
        F.col("row.id").alias(id_col),
        F.col("row.label").alias(label_col),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks.encode()).hexdigest()).alias("codebooks_sha256"),
    )
