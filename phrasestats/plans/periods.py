"""Rankings that compare periods or deliveries with each other, each from one pass over the lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.scoring import llr
from phrasestats.operators.counts import BY_DECADE, group_totals
from phrasestats.operators.ranking import SCORE_DIGITS, top_k
from phrasestats.operators.records import parsed_records
from phrasestats.operators.stopwords import stop_word_set
from phrasestats.plans.collocations import Counts, kept_records, rank_pairs, scored_pairs
from phrasestats.session import stage_table


def window_counts(counts: Counts, width: int) -> Counts:
    """Counts over windows of ``width`` decades, of which each decade with a total ends one.

    Windows overlap: a decade's counts go to the windows that end with it and
    with the ``width - 1`` decades after it.
    """
    if width < 1:
        raise ValueError("width must be a positive number of decades")
    by = ["corpus", "last_decade"]
    ends = counts.totals.select("corpus", F.col("decade").alias("last_decade"))

    def spread(table: DataFrame, words: list[str], value: str) -> DataFrame:
        decade = F.col("decade").cast("bigint")
        each = table.select("*", F.explode(F.sequence(decade, decade + 10 * (width - 1), F.lit(10))).alias("last_decade"))
        within = each.join(ends, by, "left_semi").withColumn("last_decade", F.col("last_decade").cast("int"))
        return within.groupBy(*by, *words).agg(F.sum(value).alias(value))

    unigrams = stage_table(spread(counts.unigrams, ["word"], "c"), "window-words")
    return Counts(tuple(by), unigrams, spread(counts.bigrams, ["w1", "w2"], "c12"), group_totals(unigrams, by))


def collocations_by_window(counts: Counts, width: int = 3, k: int = 100) -> DataFrame:
    """The ``k`` best pairs of each corpus and window of decades, from counts by decade."""
    windows = window_counts(counts, width)
    return rank_pairs(scored_pairs(windows, salt_hot=True), k, windows.by)


def latest_month(lines: DataFrame) -> datetime | None:
    """Start of the month (UTC) in which the latest file landed."""
    last = lines.agg(F.date_format(F.to_utc_timestamp(F.max("landed_at"), F.current_timezone()), "yyyy-MM")).first()[0]
    return datetime.strptime(f"{last} +0000", "%Y-%m %z") if last else None


def change_report(lines: DataFrame, stop_lists: DataFrame, since: datetime | None = None, k: int = 100) -> DataFrame:
    """How the rows that landed from ``since`` on changed the ranking: pairs entered, left, moved or the same.

    Without ``since``, the changes of the latest month with a delivery.  Lines
    are counted once, with what had landed before as a sum of its own.
    """
    since = since or latest_month(lines)
    early = F.coalesce(F.col("landed_at") < F.lit(since), F.lit(False))
    kept = kept_records(parsed_records(lines, carry=("landed_at",)), stop_word_set(stop_lists))
    sums = kept.groupBy(*BY_DECADE, "w1", "w2").agg(
        F.sum("match_count").alias("after"), F.sum(F.when(early, F.col("match_count"))).alias("before"), F.max("arity").alias("arity")
    )
    sums = stage_table(sums, "counts-before-and-after")

    def ranking(when: str) -> DataFrame:
        known = sums.where(F.col(when).isNotNull())
        words = known.where("arity = 1").select(*BY_DECADE, F.col("w1").alias("word"), F.col(when).alias("c"))
        pairs = known.where("arity = 2").select(*BY_DECADE, "w1", "w2", F.col(when).alias("c12"))
        ranked = rank_pairs(scored_pairs(Counts(tuple(BY_DECADE), words, pairs, group_totals(words, BY_DECADE)), salt_hot=True), k)
        return ranked.select(*BY_DECADE, "w1", "w2", F.col("rank").alias(f"rank_{when}"), F.col("llr").alias(f"llr_{when}"))

    both = ranking("before").join(ranking("after"), [*BY_DECADE, "w1", "w2"], "full")
    return both.select(
        *BY_DECADE, "w1", "w2", _change(F.col("rank_before"), F.col("rank_after")).alias("change"),
        "rank_before", "rank_after", "llr_before", "llr_after",
    )


def _change(before: Column, after: Column) -> Column:
    return (
        F.when(before.isNull(), "entered").when(after.isNull(), "left").when(before != after, "moved").otherwise("same")
    )


def decade_keywords(counts: Counts, k: int = 100) -> DataFrame:
    """The words that a decade uses far more than its corpus's other decades do, best first.

    A word's count in the decade is set against its count in the whole
    corpus, with the decade's total against that of all decades.
    """
    whole_word = counts.unigrams.groupBy("corpus", "word").agg(F.sum("c").alias("c_all"))
    whole = counts.totals.groupBy("corpus").agg(F.sum("n").alias("n_all"))
    words = counts.unigrams.join(whole_word, ["corpus", "word"]).join(counts.totals, list(BY_DECADE)).join(whole, "corpus")
    scored = words.withColumn("llr", llr("c_all", "n", "c", "n_all"))
    more = F.col("c").cast("double") * F.col("n_all") > F.col("c_all").cast("double") * F.col("n")
    rounded = F.round("llr", SCORE_DIGITS)
    best = top_k(scored.where((rounded > 0) & more), k, BY_DECADE, [rounded.desc(), F.col("word")])
    return best.select(*BY_DECADE, "rank", "word", "c", "c_all", "llr")
