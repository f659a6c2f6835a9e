"""Stop lists: normalization, per-corpus merging, auditing and filtering.

A stop-list line is normalized by stripping characters U+0000..U+0020 at
both ends (this removes carriage returns and padding) and lower-casing.  A
blank line gives the empty word.  The stop test on corpus words ignores case
but counting does not: 'New' and 'new' stay different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.functions.text import fold_case, strip_padding


def normalize_stop_line(line) -> F.Column:
    return fold_case(strip_padding(line))


def load_stop_words(stop_lists: DataFrame) -> DataFrame:
    """One row per (list_name, word): each list's distinct normalized words."""
    return (
        stop_lists.select("list_name", "corpus", normalize_stop_line("line").alias("word"))
        .dropDuplicates(["list_name", "word"])
    )


def merge_stop_words(stop_lists: DataFrame) -> DataFrame:
    """One row per (corpus, word) over all lists of the corpus, with how many lists hold it."""
    return (
        load_stop_words(stop_lists)
        .groupBy("corpus", "word")
        .agg(F.countDistinct("list_name").cast("int").alias("n_lists"))
    )


def stop_word_set(stop_lists: DataFrame) -> DataFrame:
    """The distinct (corpus, word) stop set used by the filters.

    No broadcast hint is given: the planner broadcasts the set when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-checks the measured size at run time, so an
    unexpectedly large list falls back to a shuffle join instead of being
    shipped to every task.
    """
    return stop_lists.select(
        F.col("corpus").alias("_stop_corpus"),
        normalize_stop_line("line").alias("_stop_word"),
    ).distinct()


def stop_list_audit(stop_lists: DataFrame) -> DataFrame:
    """Per list: lines, distinct words, blank, repeated and altered lines."""
    norm = stop_lists.withColumn("word", normalize_stop_line("line"))
    first_seen = Window.partitionBy("list_name", "word").orderBy("line_no")
    norm = norm.withColumn("_occurrence", F.row_number().over(first_seen))
    return norm.groupBy("list_name").agg(
        F.first("corpus").alias("corpus"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("word").alias("n_words"),
        F.count_if(F.col("word") == "").alias("n_blank"),
        F.count_if(F.col("_occurrence") > 1).alias("n_repeated"),
        F.count_if((F.col("word") != "") & (F.col("word") != F.col("line"))).alias(
            "n_altered"
        ),
    )


def drop_if_stop(df: DataFrame, stop: DataFrame, word_col: str) -> DataFrame:
    """Rows whose ``word_col``, lower-cased, is not a stop word of the row's corpus."""
    keyed = df.withColumn("_folded", fold_case(word_col))
    return keyed.join(
        stop,
        (keyed["corpus"] == stop["_stop_corpus"]) & (keyed["_folded"] == stop["_stop_word"]),
        "left_anti",
    ).drop("_folded")


def drop_stop_unigrams(records: DataFrame, stop: DataFrame) -> DataFrame:
    """One-word records whose word is not a stop word of their own corpus."""
    unigrams = records.where(F.col("arity") == 1)
    return drop_if_stop(unigrams, stop, "w1")


def drop_stop_bigrams(records: DataFrame, stop: DataFrame) -> DataFrame:
    """Two-word records where neither word is a stop word, and the second word is not empty."""
    bigrams = records.where(F.col("arity") == 2)
    kept = drop_if_stop(drop_if_stop(bigrams, stop, "w1"), stop, "w2")
    return kept.where(F.col("w2") != "")


def filter_stop_unigrams(records: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Kept one-word records as (corpus, word, year, decade, match_count)."""
    kept = drop_stop_unigrams(records, stop_word_set(stop_lists))
    return kept.select("corpus", F.col("w1").alias("word"), "year", "decade", "match_count")


def filter_stop_bigrams(records: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Kept two-word records as (corpus, w1, w2, year, decade, match_count)."""
    kept = drop_stop_bigrams(records, stop_word_set(stop_lists))
    return kept.select("corpus", "w1", "w2", "year", "decade", "match_count")
