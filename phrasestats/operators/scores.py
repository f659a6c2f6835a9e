"""Scoring pairs that carry c1, c2, c12 and n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.scoring import contingency_cells, counts_are_consistent, llr
from phrasestats.operators.counts import BY_DECADE


def contingency_table(pairs: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Each pair's 2x2 table (k11, k12, k21, k22) and whether it is consistent."""
    k11, k12, k21, k22 = contingency_cells("c1", "c2", "c12", "n")
    return pairs.select(
        *by,
        "w1",
        "w2",
        k11.alias("k11"),
        k12.alias("k12"),
        k21.alias("k21"),
        k22.alias("k22"),
        counts_are_consistent("c1", "c2", "c12", "n").alias("valid"),
    )


def score_llr(pairs: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Pairs with their log-likelihood ratio; inconsistent counts score 0.0 and stay."""
    return pairs.select(
        *by, "w1", "w2", "c1", "c2", "c12", "n", llr("c1", "c2", "c12", "n").alias("llr")
    )


def inconsistent_pairs(pairs: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Pairs whose counts cannot form a valid table, with the reason."""
    reason = F.when(
        (F.col("c1") <= 0) | (F.col("c2") <= 0) | (F.col("c12") <= 0) | (F.col("n") <= 0),
        F.lit("nonpositive_count"),
    ).otherwise(F.lit("negative_cell"))
    return pairs.where(~counts_are_consistent("c1", "c2", "c12", "n")).select(
        *by, "w1", "w2", "c1", "c2", "c12", "n", reason.alias("reason")
    )
