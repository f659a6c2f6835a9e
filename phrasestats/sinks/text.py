"""Headerless tab-separated text outputs and their readers.

Text is written with ``DataFrame.write.text`` into one folder per corpus
(``corpus=<name>``), so each corpus can be read or shipped on its own.
Numbers are written with Spark's string cast, which for a double gives the
shortest text that parses back to the same value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasestats.operators.joins import attach_first_count
from phrasestats.operators.ranking import score_order
from phrasestats.plans.collocations import Counts
from phrasestats.session import path_exists


class OutputExistsError(FileExistsError):
    """The output folder exists and overwriting was not requested."""


def check_output(spark: SparkSession, path: str, overwrite: bool) -> str:
    """The write mode for ``path``; raises when it exists and ``overwrite`` is false."""
    if path_exists(spark, path) and not overwrite:
        raise OutputExistsError(f"output exists: {path} (pass overwrite to replace it)")
    return "overwrite" if overwrite else "errorifexists"


def report_lines(ranked: DataFrame) -> DataFrame:
    """(corpus, decade, rank, line) with line = decade TAB 'w1 w2' TAB llr."""
    return ranked.select(
        "corpus",
        "decade",
        "rank",
        F.concat_ws(
            "\t",
            F.col("decade").cast("string"),
            F.concat_ws(" ", "w1", "w2"),
            F.col("llr").cast("string"),
        ).alias("line"),
    )


def write_report(ranked: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ranked pairs as report lines, one folder per corpus, each decade in rank order.

    Rows are hash-partitioned by (corpus, decade) and sorted by rank within
    each partition, so a decade's lines sit together in one file in rank
    order.  Overwriting replaces the whole folder, leaving no earlier file.
    """
    spark = ranked.sparkSession
    mode = check_output(spark, path, overwrite)
    (
        report_lines(ranked)
        .repartition("corpus", "decade")
        .sortWithinPartitions("corpus", "decade", "rank")
        .select("corpus", "line")
        .write.mode(mode)
        .partitionBy("corpus")
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Report lines read back as (corpus, decade, rank, line).

    The rank is recomputed from the line's content with the ranking rule
    (score rounded to 6 decimals descending, then w1, then w2), so it does
    not depend on how the files are split when read.
    """
    df = _read_corpus_text(spark, path)
    parts = F.split("value", "\t", -1)
    phrase = F.get(parts, 1)
    parsed = df.select(
        "corpus",
        F.get(parts, 0).try_cast("int").alias("decade"),
        F.substring_index(phrase, " ", 1).alias("w1"),
        F.substring(phrase, F.length(F.substring_index(phrase, " ", 1)) + 2, 1 << 30).alias("w2"),
        F.get(parts, 2).try_cast("double").alias("llr"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("corpus", "decade").orderBy(*score_order())
    return parsed.select(
        "corpus", "decade", F.row_number().over(w).alias("rank"), "line"
    )


def report_pairs(report: DataFrame) -> DataFrame:
    """Report lines taken apart: (corpus, decade, rank, phrase, llr)."""
    parts = F.split("line", "\t", -1)
    return report.select(
        "corpus", "decade", "rank", F.get(parts, 1).alias("phrase"), F.get(parts, 2).cast("double").alias("llr")
    )


def scored_stage_lines(scored: DataFrame) -> DataFrame:
    """(corpus, line) with line = decade TAB llr TAB 'w1 w2', the scored-pair stage layout."""
    return scored.select(
        "corpus",
        F.concat_ws(
            "\t",
            F.col("decade").cast("string"),
            F.col("llr").cast("string"),
            F.concat_ws(" ", "w1", "w2"),
        ).alias("line"),
    )


def write_scored_stage(scored: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the scored pairs as stage text, one folder per corpus."""
    mode = check_output(scored.sparkSession, path, overwrite)
    scored_stage_lines(scored).write.mode(mode).partitionBy("corpus").text(path)


def write_count_stages(counts: Counts, path: str, overwrite: bool = False) -> None:
    """Write the first two stages of the job as text, one folder per corpus and stage.

    ``step1`` has word and pair counts (decade, U or B, word or pair, count),
    ``counters`` the totals (decade, N, ``*``, total), and ``step2`` the pairs
    with the count of their first word (decade, w1, w2, c1, c12).  A line feed
    inside a word becomes a space, so that every row stays one line.
    """
    mode = check_output(counts.bigrams.sparkSession, path, overwrite)
    first = attach_first_count(counts.bigrams, counts.unigrams, counts.by)

    def lines(table: DataFrame, stage: str, *fields: Column | str) -> DataFrame:
        line = F.concat_ws("\t", *(F.col(x).cast("string") if isinstance(x, str) else x for x in ("decade", *fields)))
        return table.select("corpus", F.lit(stage).alias("stage"), F.translate(line, "\n", " ").alias("line"))

    stages = [
        lines(counts.unigrams, "step1", F.lit("U"), "word", "c"),
        lines(counts.bigrams, "step1", F.lit("B"), F.concat_ws(" ", "w1", "w2"), "c12"),
        lines(counts.totals, "counters", F.lit("N"), F.lit("*"), "n"),
        lines(first, "step2", "w1", "w2", "c1", "c12"),
    ]
    every = reduce(DataFrame.unionByName, stages)
    every.write.mode(mode).partitionBy("corpus", "stage").option("lineSep", "\n").text(path)


def read_count_stages(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all stages in a folder: (corpus, stage, line)."""
    schema = "line string, corpus string, stage string"
    files = spark.read.option("basePath", path).option("lineSep", "\n").schema(schema)
    return files.text(path).select("corpus", "stage", "line")


def read_scored_stage(spark: SparkSession, path: str) -> DataFrame:
    """Scored pairs read back from stage text; damaged lines are skipped.

    A line needs at least three tab-separated fields, a decade that is an
    integer and a score that parses as a number; the phrase is split at
    its first space.
    """
    df = _read_corpus_text(spark, path)
    parts = F.split("value", "\t", -1)
    phrase = F.get(parts, 2)
    first = F.substring_index(phrase, " ", 1)
    rows = df.select(
        "corpus",
        F.size(parts).alias("_n"),
        F.get(parts, 0).try_cast("int").alias("decade"),
        first.alias("w1"),
        F.substring(phrase, F.length(first) + 2, 1 << 30).alias("w2"),
        F.get(parts, 1).try_cast("double").alias("llr"),
        F.instr(phrase, " ").alias("_space"),
    )
    return rows.where(
        (F.col("_n") >= 3)
        & F.col("decade").isNotNull()
        & F.col("llr").isNotNull()
        & (F.col("_space") > 0)
    ).select("corpus", "decade", "w1", "w2", "llr")


def _read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    # Partition values stay strings: a corpus name is never a number.
    return (
        spark.read.option("basePath", path)
        .option("lineSep", "\n")
        .schema("value string, corpus string")
        .text(path)
    )
