"""Attaching word counts and group totals to pairs.

All three lookups are many-to-one inner equi-joins: a pair whose word has no
count in its group, or whose group has no total, is left out.

A word that starts a large share of all pairs would put all its pairs on one
task of a shuffle join.  ``hot_words`` names such (group, word) keys; their
pairs are spread over ``salt_buckets`` tasks and the word's single count row
is copied to each of them, so the join stays exact and balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.operators.counts import BY_DECADE

SALT_BUCKETS = 32

# A word is hot when it takes part in at least this share of its group's
# distinct pairs.  At most 1 / share words per group can qualify, which
# bounds the hot-word table that is broadcast to every task.
HOT_SHARE = 0.01


def hot_words(bigrams: DataFrame, word_col: str, by: Sequence[str] = BY_DECADE, share: float = HOT_SHARE) -> DataFrame:
    """(group, word) keys whose word fills ``word_col`` in at least ``share`` of the group's pairs.

    The result has at most ``1 / share`` rows per group, so it is safe to
    broadcast.  Counting is a partial-then-final aggregate over the pair
    table: one row per (group, word) crosses the shuffle per task.
    """
    per_word = bigrams.groupBy(*by, F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("_pairs"))
    per_group = bigrams.groupBy(*by).agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_word.join(F.broadcast(per_group), list(by))
        .where(F.col("_pairs") >= F.lit(share) * F.col("_total"))
        .select(*by, "word")
    )


def _lookup(
    pairs: DataFrame,
    counts: DataFrame,
    keys: list[str],
    spread_col: str,
    hot_words: DataFrame | None,
    salt_buckets: int,
) -> DataFrame:
    if hot_words is None:
        return pairs.join(counts, keys, "inner")
    hot = hot_words.select(*keys).distinct().withColumn("_hot", F.lit(True))
    salted_pairs = pairs.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_col), F.lit(salt_buckets))).otherwise(
            F.lit(0)
        ),
    )
    salted_counts = counts.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    return salted_pairs.join(
        salted_counts.drop("_hot"), keys + ["_salt"], "inner"
    ).drop("_hot", "_salt")


def attach_first_count(
    bigrams: DataFrame,
    unigrams: DataFrame,
    by: Sequence[str] = BY_DECADE,
    hot_words: DataFrame | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Pairs with c1, the count of their first word in the same group."""
    first = unigrams.select(*by, F.col("word").alias("w1"), F.col("c").alias("c1"))
    hot = hot_words.select(*by, F.col("word").alias("w1")) if hot_words is not None else None
    return _lookup(bigrams, first, [*by, "w1"], "w2", hot, salt_buckets).select(
        *by, "w1", "w2", "c12", "c1"
    )


def attach_second_count(
    pairs: DataFrame,
    unigrams: DataFrame,
    by: Sequence[str] = BY_DECADE,
    hot_words: DataFrame | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Pairs that carry c1, with c2, the count of their second word."""
    second = unigrams.select(*by, F.col("word").alias("w2"), F.col("c").alias("c2"))
    hot = hot_words.select(*by, F.col("word").alias("w2")) if hot_words is not None else None
    return _lookup(pairs, second, [*by, "w2"], "w1", hot, salt_buckets).select(
        *by, "w1", "w2", "c12", "c1", "c2"
    )


def attach_total(
    pairs: DataFrame, totals: DataFrame, by: Sequence[str] = BY_DECADE
) -> DataFrame:
    """Pairs with n, their group's total.

    The totals table has one row per group.  Adaptive execution measures it
    at run time and broadcasts it, so the pairs of a big group are never
    gathered on one task; beyond the broadcast limit it falls back to a
    shuffle join.
    """
    return pairs.join(totals.select(*by, "n"), list(by), "inner").select(
        *by, "w1", "w2", "c12", "c1", "c2", "n"
    )
