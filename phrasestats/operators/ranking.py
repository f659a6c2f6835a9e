"""Top-k per group with a deterministic order among ties.

Ranking uses ``row_number() <= k`` over a window, which Spark plans as a
partial group limit before the shuffle and a final one after it: each map
task sends at most k rows per group, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.operators.counts import BY_DECADE
from phrasestats.session import stage_table

# Scores are compared after rounding to this many decimals, so pairs whose
# scores differ only by floating-point noise rank by their words instead.
SCORE_DIGITS = 6


def score_order(score: str = "llr", digits: int = SCORE_DIGITS) -> list[Column]:
    """Rounded score descending, then w1, then w2 in code-point order."""
    # Adding 0.0 turns a rounded -0.0 into 0.0 so both sort as one value.
    rounded = F.round(score, digits) + F.lit(0.0)
    return [rounded.desc(), F.col("w1").asc(), F.col("w2").asc()]


def top_k(
    df: DataFrame,
    k: int,
    by: Sequence[str] = BY_DECADE,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The first k rows of each group in ``order``, numbered by ``rank`` from 1."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = list(order) if order is not None else score_order()
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ordered_report(ranked: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Report rows (group, rank, 'w1 w2', llr), each group together and in rank order.

    Rows are hash-partitioned by group and sorted within each partition, so
    every group is read back as one contiguous run in rank order.
    """
    return (
        ranked.select(*by, "rank", F.concat_ws(" ", "w1", "w2").alias("phrase"), "llr")
        .repartition(*by)
        .sortWithinPartitions(*by, "rank")
    )


def rank_all(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Number every row of each group from 1 in ``order``, without gathering a group in one task.

    Rows are sorted into ranges; each range numbers its own rows, after as
    many as the ranges before it hold.  The order must leave no ties.
    """
    ranges = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    ranges = stage_table(ranges, "rank-ranges")
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.select(*by, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_range").orderBy(*order)
    numbered = ranges.withColumn("rank", F.row_number().over(inside)).join(sizes, [*by, "_range"])
    return numbered.withColumn("rank", (F.col("rank") + F.col("_before")).cast("int")).drop("_range", "_before")
