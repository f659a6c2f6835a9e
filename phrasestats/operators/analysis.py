"""Analyses over the count and score tables: rankings, histories, audits.

Every function takes and returns DataFrames keyed by the grouping columns
(by default corpus and decade), so they compose with the plan in
:mod:`phrasestats.plans.collocations`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.numbers import power_of_two_band
from phrasestats.operators.counts import BY_DECADE
from phrasestats.operators.ranking import rank_all, top_k
from phrasestats.session import stage_table


def top_collocates_per_word(scored: DataFrame, k: int = 10, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """For each first word, its k highest-scoring second words.

    The window is keyed by (group, w1); its partial limit runs before the
    shuffle, so a first word with millions of pairs sends only k rows per
    map task.
    """
    order = [(F.round("llr", 6) + F.lit(0.0)).desc(), F.col("w2").asc()]
    ranked = top_k(scored, k, [*by, "w1"], order)
    return ranked.select(*by, "w1", "rank", "w2", "c12", "llr")


def collocation_trajectory(scored: DataFrame, ranked: DataFrame) -> DataFrame:
    """Score history over decades of every pair that ever reaches a top list.

    The ranked pairs are few (k per decade), so the semi-join is broadcast
    by the planner; the scored side streams.
    """
    ever = ranked.select("corpus", "w1", "w2").distinct()
    history = scored.join(ever, ["corpus", "w1", "w2"], "left_semi")
    ranks = ranked.select("corpus", "decade", "w1", "w2", "rank")
    return history.join(ranks, ["corpus", "decade", "w1", "w2"], "left").select(
        "corpus", "w1", "w2", "decade", "c12", "llr", "rank"
    )


def new_collocations_by_decade(ranked: DataFrame) -> DataFrame:
    """Ranked pairs that were not in the previous decade's ranking of their corpus."""
    previous = ranked.select(
        "corpus", (F.col("decade") + 10).alias("decade"), "w1", "w2"
    )
    return ranked.join(previous, ["corpus", "decade", "w1", "w2"], "left_anti").select(
        "corpus", "decade", "rank", "w1", "w2", "llr"
    )


def top_unigrams(unigrams: DataFrame, totals: DataFrame, k: int = 100, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """The k most frequent words per group with their share of the group total (null if that is 0)."""
    order = [F.col("c").desc(), F.col("word").asc()]
    ranked = top_k(unigrams, k, by, order)
    return ranked.join(totals, list(by), "left").select(
        *by, "rank", "word", "c", F.try_divide("c", "n").alias("share")
    )


def top_bigrams_by_count(bigrams: DataFrame, ranked: DataFrame, k: int = 100, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """The k most frequent pairs per group, flagged when they are in the score ranking."""
    order = [F.col("c12").desc(), F.col("w1").asc(), F.col("w2").asc()]
    top = top_k(bigrams, k, by, order)
    flags = ranked.select(*by, "w1", "w2", F.lit(True).alias("_in"))
    return top.join(flags, [*by, "w1", "w2"], "left").select(
        *by, "rank", "w1", "w2", "c12", F.coalesce("_in", F.lit(False)).alias("in_top_llr")
    )


def count_frequency_spectrum(bigrams: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Distinct pairs and their total count per power-of-two count band."""
    return (
        bigrams.withColumn("band", power_of_two_band("c12"))
        .groupBy(*by, "band")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("c12").alias("sum_c12"))
    )


def symmetric_pairs(scored: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Pairs scored in both word orders, forward (w1 < w2) beside backward."""
    fwd = scored.where(F.col("w1") < F.col("w2")).select(
        *by, "w1", "w2", F.col("c12").alias("c12_fwd"), F.col("llr").alias("llr_fwd")
    )
    back = scored.where(F.col("w1") > F.col("w2")).select(
        *by,
        F.col("w2").alias("w1"),
        F.col("w1").alias("w2"),
        F.col("c12").alias("c12_back"),
        F.col("llr").alias("llr_back"),
    )
    return fwd.join(back, [*by, "w1", "w2"], "inner")


def dropped_pairs_audit(bigrams: DataFrame, unigrams: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Counted pairs that never get scored, because a word has no count in the group."""
    words = unigrams.select(*by, "word")
    has_first = words.select(*by, F.col("word").alias("w1"), F.lit(True).alias("_has1"))
    has_second = words.select(*by, F.col("word").alias("w2"), F.lit(True).alias("_has2"))
    flagged = bigrams.join(has_first, [*by, "w1"], "left").join(has_second, [*by, "w2"], "left")
    return flagged.where(F.col("_has1").isNull() | F.col("_has2").isNull()).select(
        *by,
        "w1",
        "w2",
        "c12",
        F.when(F.col("_has1").isNull(), F.lit("no_first_count"))
        .otherwise(F.lit("no_second_count"))
        .alias("reason"),
    )


def corpus_decade_profile(
    records: DataFrame,
    unigrams: DataFrame,
    bigrams: DataFrame,
    scored: DataFrame,
    totals: DataFrame,
    by: Sequence[str] = BY_DECADE,
) -> DataFrame:
    """Records, distinct words, pairs, scored pairs and total per group."""
    base = records.groupBy(*by).agg(F.count(F.lit(1)).alias("n_records"))

    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))

    out = (
        base.join(sizes(unigrams, "n_words"), list(by), "left")
        .join(sizes(bigrams, "n_pairs"), list(by), "left")
        .join(sizes(scored, "n_scored"), list(by), "left")
        .join(totals, list(by), "left")
    )
    return out.select(
        *by,
        "n_records",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "n",
    )


def stop_word_impact(records: DataFrame, kept: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Count removed by the stop filter, per group, for words and for pairs."""
    before = records.groupBy(*by).agg(
        F.sum(F.when(F.col("arity") == 1, F.col("match_count")).otherwise(0)).alias("uni_before"),
        F.sum(F.when(F.col("arity") == 2, F.col("match_count")).otherwise(0)).alias("bi_before"),
    )
    after = kept.groupBy(*by).agg(
        F.sum(F.when(F.col("arity") == 1, F.col("match_count")).otherwise(0)).alias("uni_after"),
        F.sum(F.when(F.col("arity") == 2, F.col("match_count")).otherwise(0)).alias("bi_after"),
    )
    out = before.join(after, list(by), "left").fillna(0, ["uni_after", "bi_after"])

    def share(after_col: str, before_col: str) -> F.Column:
        return F.when(
            F.col(before_col) != 0,
            F.lit(1.0) - F.col(after_col) / F.col(before_col),
        )

    return out.select(
        *by,
        F.col("uni_before").cast("bigint").alias("uni_before"),
        F.col("uni_after").cast("bigint").alias("uni_after"),
        F.col("bi_before").cast("bigint").alias("bi_before"),
        F.col("bi_after").cast("bigint").alias("bi_after"),
        share("uni_after", "uni_before").alias("uni_removed_share"),
        share("bi_after", "bi_before").alias("bi_removed_share"),
    )


def hot_word_report(bigrams: DataFrame) -> DataFrame:
    """Every first word by how many distinct pairs it heads, with its share of its group's pairs."""
    heads = bigrams.groupBy("corpus", "decade", F.col("w1").alias("word")).agg(F.count(F.lit(1)).alias("n_pairs"))
    heads = stage_table(heads, "pair-heads")
    totals = heads.groupBy("corpus", "decade").agg(F.sum("n_pairs").alias("_all"))
    ranked = rank_all(heads, ["corpus", "decade"], [F.desc("n_pairs"), F.asc("word")])
    return ranked.join(totals, ["corpus", "decade"]).select(
        "corpus", "decade", "word", "rank", "n_pairs", (F.col("n_pairs") / F.col("_all")).alias("share")
    )
