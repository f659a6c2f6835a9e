"""Cleaning a release of count files, so that no line is counted twice.

Two things go: files that deliver again what an earlier file of the same
corpus holds, and copies of one record within a file.  The cleaned release has
the layout of the line tables, so that every job reads it as it reads them;
beside it lies a log of what was removed and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.operators.audits import redelivered_files
from phrasestats.session import stage_table
from phrasestats.sources.lines import LINE_COLUMNS, read_line_tables
from phrasestats.sources.tables import table_path

RECORD = ["source_arity", "src_file", "row_key"]
TABLES = {1: "onegram_lines", 2: "twogram_lines"}


def clean_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines to keep, and those removed with their ``reason`` and how many rows each stood for.

    Rows with equal file and key are copies of one record; the first of them
    stays, by landing time, corpus and line.  Rows without a key, as text
    files give them, are records of their own.
    """
    again = redelivered_files(lines, match=("corpus", "row_key", "line")).select("source_arity", "src_file")
    again = stage_table(again, "redelivered-files")
    rest = lines.join(again, ["source_arity", "src_file"], "left_anti")
    # Only keys are counted first; whole lines are shuffled just for the few records that have copies.
    copied = rest.where("row_key IS NOT NULL").groupBy(*RECORD).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    copied = stage_table(copied.select(*RECORD), "copied-records")
    single = rest.join(copied, RECORD, "left_anti").select(LINE_COLUMNS)
    variants = rest.join(copied, RECORD, "left_semi").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    first = variants.groupBy(*RECORD).agg(F.min(F.struct("landed_at", "corpus", "line")).alias("first"))
    kept = single.unionByName(first.select(*RECORD, "first.*"))

    other = ~F.struct("landed_at", "corpus", "line").eqNullSafe(F.col("first"))
    copies = variants.join(first, RECORD).withColumn("n_rows", F.col("n_rows") - F.when(other, 0).otherwise(1))
    removed = copies.where("n_rows > 0").select(*LINE_COLUMNS, "n_rows", F.lit("copy").alias("reason"))
    files = lines.join(again, ["source_arity", "src_file"], "left_semi")
    return kept, removed.unionByName(
        files.select(*LINE_COLUMNS, F.lit(1).cast("bigint").alias("n_rows"), F.lit("re-delivery").alias("reason"))
    )


def write_clean_release(lines: DataFrame, folder: str) -> None:
    """Write the cleaned line tables to a new folder, and the removal log as ``removed_lines`` beside them."""
    kept, removed = clean_lines(lines)
    for arity, name in TABLES.items():
        kept.where(F.col("source_arity") == arity).drop("source_arity").write.parquet(table_path(folder, name))
    removed.write.parquet(table_path(folder, "removed_lines"))


def read_clean_release(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a cleaned release, as any job reads them."""
    return read_line_tables(spark, folder)
