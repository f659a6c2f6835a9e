"""Word counts, pair counts and group totals.

All counts are sums of ``match_count`` grouped by a period key, by default
``("corpus", "decade")``.  Spark sums each partition before the shuffle, so a
word that fills a third of the input still moves as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY_DECADE = ("corpus", "decade")


def unigram_counts(kept_unigrams: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """c = total count of each kept word per group (case-sensitive, byte for byte)."""
    return kept_unigrams.groupBy(*by, "word").agg(F.sum("match_count").alias("c"))


def bigram_counts(kept_bigrams: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """c12 = total count of each kept ordered pair per group."""
    return kept_bigrams.groupBy(*by, "w1", "w2").agg(F.sum("match_count").alias("c12"))


def group_totals(unigrams: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """n = sum of the kept word counts per group (bigrams never add to it)."""
    return unigrams.groupBy(*by).agg(F.sum("c").alias("n"))


def tagged_counts(
    unigrams: DataFrame, bigrams: DataFrame, totals: DataFrame, by: Sequence[str] = BY_DECADE
) -> DataFrame:
    """Word ('U'), pair ('B') and total ('N') counts as one table keyed by kind."""
    null = F.lit(None).cast("string")
    u = unigrams.select(*by, F.lit("U").alias("kind"), F.col("word").alias("w1"), null.alias("w2"), "c")
    b = bigrams.select(*by, F.lit("B").alias("kind"), "w1", "w2", F.col("c12").alias("c"))
    n = totals.select(*by, F.lit("N").alias("kind"), null.alias("w1"), null.alias("w2"), F.col("n").alias("c"))
    return u.unionByName(b).unionByName(n)


def select_kind(tagged: DataFrame, kind: str, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Pick one kind of rows out of a tagged count table, with its own columns."""
    rows = tagged.where(F.col("kind") == kind)
    if kind == "B":
        return rows.select(*by, "w1", "w2", F.col("c").alias("c12"))
    if kind == "U":
        return rows.select(*by, F.col("w1").alias("word"), "c")
    if kind == "N":
        return rows.select(*by, F.col("c").alias("n"))
    raise ValueError(f"unknown kind {kind!r}")
