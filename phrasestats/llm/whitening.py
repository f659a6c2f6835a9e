"""Whitening embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first.  Each distinct one takes part in the fit
once, weighted by how often it occurs, and is whitened once; the results are
joined back to all rows.

Vectors are whole numbers here (see ``whole_vectors``).  The covariance is the
sum of ``weight * d * d'`` with ``d`` the vector less the mean rounded to whole
numbers.  Such sums are exact, so they don't depend on the order in which
tasks end; what rounding the mean left over is taken off at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.vectors import finite, lists, matrix, whole_vectors
from phrasestats.session import stage_table


class Whitening(NamedTuple):
    """A fitted transformation."""

    n: int  #: weight of all vectors
    sums: list[int]  #: weighted sum of each entry
    components: np.ndarray  #: unit eigenvectors in columns, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float


def group_vectors(rows: DataFrame) -> DataFrame:
    """Each distinct ``x`` with ``weight``, the number of rows that have it, written as a table."""
    return stage_table(rows.groupBy("x").agg(F.count(F.lit(1)).alias("weight")), "distinct-vectors")


def _summed(parts: DataFrame, kind: str) -> list:
    """Entry by entry sum of the column ``part`` over all rows; sums are combined in each task first."""
    entries = parts.select(F.posexplode("part").alias("at", "value"))
    sums = entries.groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [r.value for r in sums.orderBy("at").collect()]


def fit_whitening(groups: DataFrame, n_components: int) -> Whitening | None:
    """The leading components of weighted distinct vectors (``x``, ``weight``); None without any."""
    head = groups.select(F.size("x").alias("size")).first()
    if head is None:
        return None
    size = head["size"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column(1).to_numpy()
            part = np.append(weight.sum(), weight @ matrix(batch.column(0), size))
            yield pa.RecordBatch.from_arrays([lists(part[None], pa.int64())], ["part"])

    n, *totals = map(int, _summed(groups.select("x", "weight").mapInArrow(sums, "part array<bigint>"), "decimal(38,0)"))
    middle = np.array([(2 * s + n) // (2 * n) for s in totals], np.int64)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (matrix(batch.column(0), size) - middle).astype(np.float64)
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([lists(total[upper][None], pa.float64())], ["part"])

    covariance = np.zeros((size, size))
    covariance[upper] = _summed(groups.select("x", "weight").mapInArrow(products, "part array<double>"), "double")
    rest = np.array([(s - n * int(m)) / n for s, m in zip(totals, middle)])
    covariance = (covariance + np.triu(covariance, 1).T) / n - np.outer(rest, rest)
    values, vectors = np.linalg.eigh(covariance)
    vectors = vectors[:, ::-1][:, :n_components]
    # Either sign is right; the largest entry is made positive, so that a repeated fit gives the same.
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    return Whitening(n, totals, vectors, values[::-1][:n_components], float(np.trace(covariance)))


def whiten_groups(groups: DataFrame, model: Whitening) -> DataFrame:
    """Add ``z``, the whitened vector, and ``deviation``, n² times the squared distance from the mean (exact).

    A component on which the vectors don't differ is 0 for all of them.
    """
    n, size = model.n, len(model.sums)
    middle = np.array([(2 * s + n) // (2 * n) for s in model.sums], np.int64)
    rest = [s - n * int(m) for s, m in zip(model.sums, middle)]
    rest_squared = sum(r * r for r in rest)
    varies = model.eigenvalues > model.trace * 1e-12
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, model.eigenvalues, 1)), 0)
    to_white = model.components * scale

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = matrix(batch.column(0), size) - middle
            z = (d - np.array([r / n for r in rest])) @ to_white
            # Python's whole numbers have no upper limit; with n in the millions these pass 64 bits.
            squares, inner = (d * d).sum(1).tolist(), (d.astype(object) @ np.array(rest, object)).tolist()
            deviation = [str(n * n * a - 2 * n * b + rest_squared) for a, b in zip(squares, inner)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(z, pa.float64()), pa.array(deviation)], ["x", "weight", "z", "deviation"]
            )

    white = groups.select("x", "weight").mapInArrow(whiten, "x array<bigint>, weight bigint, z array<double>, deviation string")
    return white.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(white: DataFrame, n: int, n_components: int) -> float:
    """Largest absolute entry of the whitened vectors' weighted covariance less the identity."""
    z = [F.col("z")[i] for i in range(n_components)]
    means = white.agg(*(F.sum(F.col("weight") * c).alias(f"m{i}") for i, c in enumerate(z))).first()
    centred = [c - F.lit(m / n) for c, m in zip(z, means)]
    pairs = [(i, j) for i in range(n_components) for j in range(i + 1)]
    sums = white.agg(*(F.sum(F.col("weight") * centred[i] * centred[j]).alias(f"p{k}") for k, (i, j) in enumerate(pairs))).first()
    return max(abs(s / n - (i == j)) for s, (i, j) in zip(sums, pairs))


def _key(x: str) -> Column:
    """A short stand-in for a vector in the join."""
    return F.unhex(F.sha2(F.array_join(x, ","), 256))


def whiten(
    table: DataFrame,
    scale: int,
    shift: int = 0,
    n_components: int = 8,
    weighted: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Whiten all finite vectors of a table, which become whole numbers ``floor(scale * entry) + shift`` first.

    Returns a row for each input row: the id, ``n`` (the fit's weight),
    ``deviation`` (n² times the squared distance from the mean, exact),
    ``z`` (the leading components), ``explained`` (each one's share of the
    variance) and ``identity_error``.  With ``weighted`` off, each distinct
    vector counts once in the fit, however often it occurs.

    Rows whose vector is null or has null or non-finite entries are dropped.
    Ids may be null or repeated; other columns are left out.  Vectors of
    different sizes are an error.  A component without variance is 0
    everywhere, and ``identity_error`` is then 1.  An empty table gives an
    empty result.
    """
    x = whole_vectors(vector_col, scale, shift)
    rows = table.where(finite(vector_col)).select(F.col(id_col).alias("id"), x.alias("x"))
    groups = group_vectors(rows)
    fitted = groups if weighted else groups.withColumn("weight", F.lit(1).cast("bigint"))
    model = fit_whitening(fitted, n_components)
    if model is None:
        none = ("0L AS n", "CAST(0 AS decimal(38,0)) AS deviation", "array(0D) AS z", "array(0D) AS explained", "0D AS identity_error")
        return rows.limit(0).selectExpr(f"id AS `{id_col}`", *none)
    white = whiten_groups(fitted, model).select(_key("x").alias("key"), "weight", "z", "deviation")
    # Written before the join, which is then free to split a vector that fills a partition.
    white = stage_table(white, "whitened-vectors")
    error = identity_error(white, model.n, len(model.eigenvalues))
    shares = (model.eigenvalues / (model.trace or 1.0)).tolist()
    return (
        rows.select("id", _key("x").alias("key"))
        .join(white.drop("weight"), "key")
        .select(
            F.col("id").alias(id_col),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "z",
            F.array(*map(F.lit, shares)).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
