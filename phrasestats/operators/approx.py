"""Approximate summaries with bounded error, all single-pass aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.operators.counts import BY_DECADE

# Relative standard deviation of the HyperLogLog++ distinct counts: about
# 1% error, so nearly every estimate falls within 5% of the true value.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(
    kept_records: DataFrame, totals: DataFrame, by: Sequence[str] = BY_DECADE, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct words and pairs per group, one HyperLogLog pass over the records.

    Words are distinct byte for byte; a pair is keyed by both words joined
    by a tab (words never contain one).  Groups are those with a total.
    """
    pair_key = F.when(F.col("arity") == 2, F.concat_ws("\t", "w1", "w2"))
    word_key = F.when(F.col("arity") == 1, F.col("w1"))
    est = kept_records.groupBy(*by).agg(
        F.approx_count_distinct(word_key, rsd).alias("words_approx"),
        F.approx_count_distinct(pair_key, rsd).alias("pairs_approx"),
    )
    return totals.select(*by).join(est, list(by), "left").select(
        *by,
        F.coalesce("words_approx", F.lit(0)).cast("bigint").alias("words_approx"),
        F.coalesce("pairs_approx", F.lit(0)).cast("bigint").alias("pairs_approx"),
    )


def approx_heavy_bigrams(
    kept_bigrams: DataFrame, share: float = 0.001, by: Sequence[str] = BY_DECADE
) -> DataFrame:
    """Pairs holding at least ``share`` of their group's positive pair count.

    The pair sums are exact partial-then-final aggregates (each task combines
    its rows before the shuffle, so a hot pair travels as one row per task);
    the group total T is a small per-group aggregate joined back by key.
    Only positive counts take part.
    """
    positive = kept_bigrams.where(F.col("match_count") > 0)
    sums = positive.groupBy(*by, "w1", "w2").agg(F.sum("match_count").alias("c_est"))
    totals = positive.groupBy(*by).agg(F.sum("match_count").alias("_t"))
    return (
        sums.join(totals, list(by))
        .where(F.col("c_est") >= F.lit(share) * F.col("_t"))
        .select(*by, "w1", "w2", F.col("c_est").cast("bigint").alias("c_est"))
    )


def approx_llr_quantiles(
    scored: DataFrame,
    ps: Sequence[float] = (0.5, 0.9, 0.99),
    by: Sequence[str] = BY_DECADE,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate score quantiles per group; each returned value is a score of the group."""
    qs = scored.groupBy(*by).agg(
        F.percentile_approx("llr", list(ps), accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("llr_q"))
    return qs.select(*by, F.inline(pairs)).select(*by, "p", "llr_q")
