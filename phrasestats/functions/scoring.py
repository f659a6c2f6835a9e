"""Dunning's log-likelihood ratio (G-squared) for a word pair, as Column expressions.

For a pair (w1, w2) in one group (such as a corpus and decade) with word
counts c1, c2, pair count c12 and group total n, the 2x2 contingency table is::

    k11 = c12            k12 = c1 - c12
    k21 = c2 - c12       k22 = n - c1 - c2 + c12

and the score is ``2 * (H(k11, k12, k21, k22) - H(k11 + k12, k21 + k22)
- H(k11 + k21, k12 + k22))`` with ``H(x...) = sum over x > 0 of
x * ln(x / sum(x...))``.  A pair whose counts are not all positive, or whose
table has a negative cell, scores 0.0 and is kept.  The score has no sign:
a pair rarer than chance also scores high.

See T. Dunning, "Accurate Methods for the Statistics of Surprise and
Coincidence", Computational Linguistics 19(1), 1993.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contingency_cells(
    c1: Column | str, c2: Column | str, c12: Column | str, n: Column | str
) -> tuple[Column, Column, Column, Column]:
    """The four cells (k11, k12, k21, k22) as doubles.

    The differences are taken exactly in 64-bit integers and only then turned
    into doubles, so counts beyond 32 bits keep their precision.
    """
    c1, c2, c12, n = (_col(c) for c in (c1, c2, c12, n))
    k11 = c12.cast("double")
    k12 = (c1 - c12).cast("double")
    k21 = (c2 - c12).cast("double")
    k22 = (n - c1 - c2 + c12).cast("double")
    return k11, k12, k21, k22


def counts_are_consistent(
    c1: Column | str, c2: Column | str, c12: Column | str, n: Column | str
) -> Column:
    """True when all four counts are positive and no contingency cell is negative."""
    c1, c2, c12, n = (_col(c) for c in (c1, c2, c12, n))
    _, k12, k21, k22 = contingency_cells(c1, c2, c12, n)
    return (
        (c1 > 0) & (c2 > 0) & (c12 > 0) & (n > 0)
        & (k12 >= 0) & (k21 >= 0) & (k22 >= 0)
    )


def _entropy_term(*cells: Column) -> Column:
    """H(x...): sum over positive x of x * ln(x / total), summed left to right."""
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    acc = None
    for x in cells:
        term = F.when(x > 0, x * F.ln(x / total)).otherwise(F.lit(0.0))
        acc = term if acc is None else acc + term
    return acc


def llr(
    c1: Column | str, c2: Column | str, c12: Column | str, n: Column | str
) -> Column:
    """Dunning's log-likelihood ratio of a pair; 0.0 for inconsistent counts."""
    c1, c2, c12, n = (_col(c) for c in (c1, c2, c12, n))
    k11, k12, k21, k22 = contingency_cells(c1, c2, c12, n)
    score = F.lit(2.0) * (
        _entropy_term(k11, k12, k21, k22)
        - _entropy_term(k11 + k12, k21 + k22)
        - _entropy_term(k11 + k21, k12 + k22)
    )
    return F.when(counts_are_consistent(c1, c2, c12, n), score).otherwise(F.lit(0.0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
