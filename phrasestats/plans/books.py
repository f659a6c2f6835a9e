"""Which top pairs of scanned pages rest on a single book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.scoring import llr
from phrasestats.operators.counts import BY_DECADE
from phrasestats.operators.pages import page_ngram_arity, page_ngrams, page_records, text_partitions
from phrasestats.operators.stopwords import stop_word_set
from phrasestats.plans.collocations import count_kept, kept_records, rank_pairs, scored_pairs
from phrasestats.session import stage_table


def single_book_collocations(pages: DataFrame, volumes: DataFrame, stop_lists: DataFrame, k: int = 100) -> DataFrame:
    """The top pairs of each corpus and decade, scored again without the book that uses each most.

    ``n_volumes`` books have the pair; ``top_volume_id`` has it most often,
    ``top_count`` times (of several, the smallest id).  ``llr_without`` is the
    score from the counts of all other books, 0 if there are none.

    A book belongs to one corpus and decade, so its own counts are taken off
    the counts of all: nothing is counted again for each pair.
    """
    by = list(BY_DECADE)
    found = page_ngrams(pages, volumes, text_partitions(pages)).groupBy("corpus", "year", "volume_id", "ngram")
    counted = found.agg(F.sum("n").alias("match_count")).withColumn("arity", page_ngram_arity())
    kept = stage_table(kept_records(page_records(counted, "volume_id"), stop_word_set(stop_lists)), "volume-counts")
    ranked = stage_table(rank_pairs(scored_pairs(count_kept(kept, by, stage=True), salt_hot=True), k, by), "page-ranking")

    # Few pairs are ranked, so only their counts and those of their words are brought together.
    total = F.sum("match_count")
    pair = [*by, "w1", "w2"]
    own = kept.where("arity = 2").join(F.broadcast(ranked.select(pair)), pair, "left_semi").groupBy("volume_id", *pair).agg(total.alias("c"))
    most = F.min(F.struct((-F.col("c")).alias("less"), F.col("volume_id").alias("id")))
    books = (
        ranked.join(own, pair)
        .groupBy(*by, "rank")
        .agg(F.count(F.lit(1)).alias("n_volumes"), most.alias("top"))
        .select(*by, "rank", "n_volumes", F.col("top.id").alias("top_volume_id"), (-F.col("top.less")).alias("top_count"))
    )
    singles = kept.where("arity = 1").select(F.col("volume_id").alias("top_volume_id"), *by, F.col("w1").alias("word"), "match_count")
    ranked_words = ranked.select(F.explode(F.array("w1", "w2")).alias("word")).distinct()
    words = singles.join(F.broadcast(ranked_words), "word", "left_semi").groupBy("top_volume_id", *by, "word").agg(total.alias("c"))
    totals = singles.groupBy("top_volume_id").agg(total.alias("own_n"))

    def of_word(name: str) -> DataFrame:
        return words.select("top_volume_id", F.col("word").alias(name), F.col("c").alias(f"own_{name}"))

    def without(count: str, part: str):
        return F.col(count) - F.coalesce(part, F.lit(0))

    return (
        ranked.join(books, [*by, "rank"])
        .join(of_word("w1"), ["top_volume_id", "w1"], "left")
        .join(of_word("w2"), ["top_volume_id", "w2"], "left")
        .join(totals, "top_volume_id", "left")
        .select(
            *by, "rank", "w1", "w2", "c12", "llr", "n_volumes", "top_volume_id", "top_count",
            llr(without("c1", "own_w1"), without("c2", "own_w2"), without("c12", "top_count"), without("n", "own_n")).alias("llr_without"),
        )
    )
