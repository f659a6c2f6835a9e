"""Raw n-gram count lines: ``ngram<TAB>year<TAB>match_count[<TAB>...]``.

Lines come from two file sets, the 1-gram files and the 2-gram files.  Which
set a line came from is kept as ``source_arity`` (1 or 2) for auditing only;
the parser classes each line by its own word count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.sources.tables import read_table

LINE_COLUMNS = ["src_file", "row_key", "corpus", "landed_at", "line", "source_arity"]


def tag_source(lines: DataFrame, source_arity: int) -> DataFrame:
    """Label a line table with the file set it came from."""
    return lines.withColumn("source_arity", F.lit(source_arity).cast("int"))


def union_line_sets(onegram_lines: DataFrame, twogram_lines: DataFrame) -> DataFrame:
    """All raw lines of both file sets as one table (UNION ALL, repeats kept)."""
    return tag_source(onegram_lines, 1).select(LINE_COLUMNS).unionByName(
        tag_source(twogram_lines, 2).select(LINE_COLUMNS)
    )


def read_line_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both line tables of a table folder, tagged with their file set."""
    return union_line_sets(
        read_table(spark, base_dir, "onegram_lines"),
        read_table(spark, base_dir, "twogram_lines"),
    )


def _placed_lines(
    df: DataFrame, file_path: Column, landed_at: Column, source_arity: int, decode: Callable[[Column], Column] = lambda c: c
) -> DataFrame:
    """Lines with what their file's place says: ``<corpus>/<n>gram/<file>`` at the end of its path.

    This is worked out for every line, so it takes no regular expressions, and
    only the parts of the path that are needed are decoded.
    """
    tail = F.substring_index(file_path, "/", -3)
    folder = decode(F.substring_index(tail, "/", 1))
    return df.select(
        decode(tail).alias("src_file"),
        F.col("row_key").cast("bigint").alias("row_key"),
        F.when(F.startswith(folder, F.lit("corpus=")), F.substring(folder, len("corpus=") + 1, 1 << 30)).otherwise(folder).alias("corpus"),
        landed_at.alias("landed_at"),
        "line",
        F.lit(source_arity).cast("int").alias("source_arity"),
    )


def read_count_files(spark: SparkSession, path: str, source_arity: int) -> DataFrame:
    """Raw count files stored as plain text under ``<path>/<corpus>/<n>gram/<file>``.

    Each physical line is one row; only a line feed ends a line, so a
    carriage return or other control character inside a line stays part of
    it.  The corpus is the folder two levels above the file (a folder named
    ``corpus=<name>``, as Spark's partitioned writers make, also works) and
    ``src_file`` is the path from the corpus folder on.  ``row_key`` is null because text
    files carry no record key; ``landed_at`` is the file's modification time.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = df.select(F.col("value").alias("line"), F.lit(None).alias("row_key"), "_metadata")

    def decode(part: Column) -> Column:
        # The path is encoded like a URL, but a plus sign in it is meant as one.
        return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))

    return _placed_lines(lines, F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"), source_arity, decode)


def read_sequence_files(spark: SparkSession, path: str, source_arity: int) -> DataFrame:
    """Raw count files stored as Hadoop SequenceFiles of ``<LongWritable, Text>``.

    They lie in the same folders as text files do (see
    :func:`read_count_files`), and every record keeps its own file's name.
    A record's key becomes ``row_key``; ``landed_at`` is null, since these
    files are read without their times.

    Spark reads SequenceFiles only through its RDD API, so records pass through
    Python once.  They return from it many to a row, as each row costs far
    more than a record within one.  Lines that are read again and again are better converted
    once, see :func:`phrasestats.plans.ingest.ingest_ngram_lines`.
    """
    records = spark.sparkContext.sequenceFile(
        f"{path.rstrip('/')}/*/*/*", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    packed = spark.createDataFrame(
        records.mapPartitions(_packed), "row_key array<bigint>, line array<string>", verifySchema=False
    )
    # A task reads a piece of one file, whose name Spark keeps while the task runs.
    lines = packed.select(F.inline(F.arrays_zip("row_key", "line")))
    return _placed_lines(lines, F.input_file_name(), F.lit(None).cast("timestamp"), source_arity)


def _packed(records: Iterator[tuple[int, str]], size: int = 500) -> Iterator[tuple[list[int], list[str]]]:
    """Up to ``size`` records at a time, as a list of keys and a list of lines."""
    while some := list(islice(records, size)):
        keys, lines = zip(*some)
        yield list(keys), list(lines)
