"""How well measures of association tell good pairs from bad ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.operators.ranking import SCORE_DIGITS
from phrasestats.session import stage_table


def pair_measures(scored: DataFrame) -> DataFrame:
    """Each pair with positive counts by each ``measure``, with its ``value``."""
    c1, c2, c12, n = (F.col(c).cast("double") for c in ("c1", "c2", "c12", "n"))
    measures = {
        "count": c12,
        "llr": F.col("llr"),
        "pmi": F.log2(c12 * n / (c1 * c2)),
        "t_score": (c12 - c1 * c2 / n) / F.sqrt(c12),
        "dice": 2 * c12 / (c1 + c2),
    }
    rows = F.array(*(F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in measures.items()))
    positive = scored.where((F.col("c1") > 0) & (F.col("c2") > 0) & (F.col("c12") > 0) & (F.col("n") > 0))
    return positive.select("corpus", "w1", "w2", F.inline(rows))


def auc(judged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``n_good``, ``n_bad`` and ``auc`` of ``value`` against the flag ``good``.

    ``auc`` is the share of all combinations of a good and a bad row in which
    the good one has the higher value, equal values counting half; null
    without such a combination.  It follows from how many bad rows lie below
    each value.  Values are sorted into ranges for this; each range counts
    its own, and only the ranges' totals are added up in one place a group.
    """
    values = judged.groupBy(*by, "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ranges = stage_table(values.repartitionByRange(*by, "value").withColumn("range", F.spark_partition_id()), "value-ranges")
    below = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*by, "range").agg(F.sum("bad").alias("_bad"))
    totals = totals.select(*by, "range", F.coalesce(F.sum("_bad").over(below), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*by, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("before") + F.coalesce(F.sum("bad").over(inside), F.lit(0))
    placed = ranges.join(totals, [*by, "range"]).withColumn("wins", F.col("good") * (lower + F.col("bad") / 2))
    sums = placed.groupBy(*by).agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), F.sum("wins").alias("wins"))
    combinations = F.col("n_good").cast("double") * F.col("n_bad")
    return sums.select(*by, "n_good", "n_bad", F.when(combinations > 0, F.col("wins") / combinations).alias("auc"))


def compare_pair_measures(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Each measure's ``auc`` per corpus, over the scored pairs with a good or bad verdict."""
    judged = latest.where(F.col("good").isNotNull()).select("corpus", "w1", "w2", "good")
    values = pair_measures(scored.join(judged.drop("good"), ["corpus", "w1", "w2"], "left_semi"))
    rounded = F.round("value", SCORE_DIGITS) + F.lit(0.0)
    return auc(values.join(judged, ["corpus", "w1", "w2"]).withColumn("value", rounded), ["corpus", "measure"])
