"""The collocation plan: from raw count lines and stop lists to ranked pairs.

In relational terms, per group (by default corpus and decade)::

    kept     = well-formed one- and two-word records, no word a stop word
    c        = SUM(count) of kept one-word records BY group, word
    c12      = SUM(count) of kept two-word records BY group, w1, w2
    n        = SUM(c) BY group
    scored   = pairs JOIN c(w1) JOIN c(w2) JOIN n, with llr(c1, c2, c12, n)
    result   = the k highest-llr pairs of each group

Everything is one lazy DataFrame plan; Spark fuses the parse, the stop-word
anti-joins and the partial sums into the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.numbers import century_of
from phrasestats.operators.counts import BY_DECADE, group_totals, tagged_counts
from phrasestats.operators.joins import attach_first_count, attach_second_count, attach_total
from phrasestats.operators.joins import hot_words as find_hot_words
from phrasestats.operators.ranking import top_k
from phrasestats.operators.records import LineFields, parsed_records
from phrasestats.operators.scores import score_llr
from phrasestats.operators.stopwords import drop_if_stop, stop_word_set
from phrasestats.session import stage_table

RESULT_COLUMNS = ["rank", "w1", "w2", "c1", "c2", "c12", "n", "llr"]


@dataclass
class Counts:
    """The three count tables of one grouping, all lazy."""

    by: tuple[str, ...]
    unigrams: DataFrame  # by..., word, c
    bigrams: DataFrame  # by..., w1, w2, c12
    totals: DataFrame  # by..., n

    def tagged(self) -> DataFrame:
        return tagged_counts(self.unigrams, self.bigrams, self.totals, self.by)


def kept_records(records: DataFrame, stop: DataFrame) -> DataFrame:
    """One- and two-word records with no stop word, in one pass.

    ``w2`` is null for one-word records; a null never matches the second
    anti-join, so one-word records are only tested on ``w1``.  A two-word
    record whose second word is empty is dropped.
    """
    kept = drop_if_stop(drop_if_stop(records, stop, "w1"), stop, "w2")
    return kept.where(F.col("w2").isNull() | (F.col("w2") != ""))


def count_records(
    records: DataFrame,
    stop_lists: DataFrame,
    by: Sequence[str] = BY_DECADE,
    stage: bool = False,
) -> Counts:
    """Count words, pairs and totals of parsed records per group ``by``.

    Word and pair counts come out of one aggregate keyed by (group, w1, w2),
    with the record's arity carried as a value.  With ``stage`` the aggregate
    is written once to the shared folder (see :func:`stage_table`) and the
    word counts, pair counts and totals all read it, so the raw lines are
    scanned and parsed once however many lookups follow.  Without it the
    tables stay lazy, which suits a query that needs only one of them.
    """
    return count_kept(kept_records(records, stop_word_set(stop_lists)), by, stage)


def count_kept(kept: DataFrame, by: Sequence[str] = BY_DECADE, stage: bool = False) -> Counts:
    """Count records that have no stop words any more; see :func:`count_records`."""
    grouped = kept.groupBy(*by, "w1", "w2").agg(
        F.sum("match_count").alias("c"), F.max("arity").alias("arity")
    )
    if stage:
        grouped = stage_table(grouped, "counts")
    unigrams = grouped.where(F.col("arity") == 1).select(*by, F.col("w1").alias("word"), "c")
    bigrams = grouped.where(F.col("arity") == 2).select(*by, "w1", "w2", F.col("c").alias("c12"))
    return Counts(tuple(by), unigrams, bigrams, group_totals(unigrams, by))


def count_lines(
    lines: DataFrame,
    stop_lists: DataFrame,
    by: Sequence[str] = BY_DECADE,
    stage: bool = False,
) -> Counts:
    """Parse raw lines and count them per group ``by`` (any column of the records)."""
    records = with_period_columns(parsed_records(lines), by)
    return count_records(records, stop_lists, by, stage)


def with_period_columns(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``century`` column when the grouping asks for it."""
    if "century" in by and "century" not in records.columns:
        records = records.withColumn("century", century_of("year"))
    return records


def pairs_with_counts(
    counts: Counts, hot_words: DataFrame | None = None, salt_hot: bool = False
) -> DataFrame:
    """Pairs that find c1, c2 and n in their group (inner lookups).

    ``hot_words`` names (group, word) keys whose pairs are spread over
    salted tasks in both lookups.  With ``salt_hot`` the hot words are found
    from the pair table itself, separately for first and second words (see
    :func:`find_hot_words`).
    """
    by = counts.by
    hot_first = hot_second = hot_words
    if salt_hot and hot_words is None:
        # These are a bounded number of words; a caller's own table can have any size.
        hot_first = F.broadcast(find_hot_words(counts.bigrams, "w1", by))
        hot_second = F.broadcast(find_hot_words(counts.bigrams, "w2", by))
    first = attach_first_count(counts.bigrams, counts.unigrams, by, hot_first)
    both = attach_second_count(first, counts.unigrams, by, hot_second)
    return attach_total(both, counts.totals, by)


def scored_pairs(
    counts: Counts, hot_words: DataFrame | None = None, salt_hot: bool = False
) -> DataFrame:
    """Every pair with c1, c2, c12, n and its log-likelihood ratio."""
    return score_llr(pairs_with_counts(counts, hot_words, salt_hot), counts.by)


def rank_pairs(scored: DataFrame, k: int = 100, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """The k best pairs of each group in the result layout."""
    return top_k(scored, k, by).select(*by, *RESULT_COLUMNS)


def extract_collocations(
    lines: DataFrame,
    stop_lists: DataFrame,
    k: int = 100,
    by: Sequence[str] = BY_DECADE,
    hot_words: DataFrame | None = None,
) -> DataFrame:
    """Top k pairs by log-likelihood ratio per group, from raw count lines.

    The counts are written once (see :func:`count_records`); words that
    take part in a large share of a group's pairs are found from them and
    their lookups are salted, so no single task receives all pairs of a
    word however skewed the corpus is.
    """
    counts = count_lines(lines, stop_lists, by, stage=True)
    return rank_pairs(scored_pairs(counts, hot_words, salt_hot=True), k, by)


def sampled_collocations(
    lines: DataFrame,
    stop_lists: DataFrame,
    fraction: float,
    seed: int = 17,
    k: int = 100,
    by: Sequence[str] = BY_DECADE,
) -> DataFrame:
    """A quick estimate of each group's top pairs from a random sample of the pair records.

    Sampling is the point of this query: it explores a large release before
    the full run.  Only two-word records, the bulk of the data, are sampled
    (Bernoulli, with a fixed seed); their counts are scaled back up by
    ``1 / fraction`` and kept within what the word counts allow.  Word counts and totals stay exact, so every sampled
    pair still finds its words.  ``fraction`` is kept in the output.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    records = with_period_columns(parsed_records(lines), by)
    keep = (F.col("arity") == 1) | (F.rand(seed) < F.lit(fraction))
    scaled = F.when(
        F.col("arity") == 2, F.round(F.col("match_count") / F.lit(fraction)).cast("bigint")
    ).otherwise(F.col("match_count"))
    records = records.where(keep).withColumn("match_count", scaled)
    counts = count_records(records, stop_lists, by, stage=True)
    # Scaling may lift a pair count above its words' counts, or leave it too low for the total.
    within = F.greatest(F.least("c12", "c1", "c2"), F.col("c1") + F.col("c2") - F.col("n"))
    scored = score_llr(pairs_with_counts(counts).withColumn("c12", within), counts.by)
    ranked = rank_pairs(scored, k, by)
    return ranked.withColumn("fraction", F.lit(fraction))


JOB_STAGES = (
    "lines_read",
    "lines_rejected",
    "unigram_records",
    "bigram_records",
    "unigrams_stopped",
    "bigrams_stopped",
    "unigram_keys",
    "bigram_keys",
    "decades",
    "pairs_joined",
    "pairs_reported",
)


def job_stats(
    lines: DataFrame, stop_lists: DataFrame, k: int = 100, by: Sequence[str] = BY_DECADE
) -> DataFrame:
    """Rows at each stage of the collocation job, per corpus, as (corpus, stage, n_rows).

    Every corpus that has input lines gets every stage, with 0 where a stage
    has no rows.  The per-corpus figures are plain aggregates, so only a few
    rows per corpus reach the final join.
    """
    f = LineFields()
    per_line = lines.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~f.accepted()).alias("lines_rejected"),
        F.count_if(f.accepted() & (f.arity == 1)).alias("unigram_records"),
        F.count_if(f.accepted() & (f.arity == 2)).alias("bigram_records"),
    )
    kept = kept_records(parsed_records(lines), stop_word_set(stop_lists)).groupBy("corpus").agg(
        F.count_if(F.col("arity") == 1).alias("_uni_kept"),
        F.count_if(F.col("arity") == 2).alias("_bi_kept"),
    )
    counts = count_lines(lines, stop_lists, by, stage=True)
    scored = stage_table(scored_pairs(counts), "scored")

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("corpus").agg(F.count(F.lit(1)).alias(name))

    wide = per_line.join(kept, "corpus", "left")
    for df, name in (
        (counts.unigrams, "unigram_keys"),
        (counts.bigrams, "bigram_keys"),
        (counts.totals, "decades"),
        (scored, "pairs_joined"),
        (rank_pairs(scored, k, by), "pairs_reported"),
    ):
        wide = wide.join(rows(df, name), "corpus", "left")
    wide = wide.fillna(0).withColumns(
        {
            "unigrams_stopped": F.col("unigram_records") - F.col("_uni_kept"),
            "bigrams_stopped": F.col("bigram_records") - F.col("_bi_kept"),
        }
    )
    wide = wide.select("corpus", *[F.col(s).cast("bigint").alias(s) for s in JOB_STAGES])
    return wide.unpivot("corpus", list(JOB_STAGES), "stage", "n_rows")
