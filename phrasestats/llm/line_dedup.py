"""Removing lines that many documents share, such as menus and licence notes.

Lines are exploded with their position and reduced to a hash of their
normalised form; the hashes found in many documents mark positions to drop,
and each document is put together again from the stretches between them.
Only hashes and positions are shuffled by line; texts move once, to meet
their document's positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasestats.session import stage_table

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
) -> DataFrame:
    """Each document's text without the lines whose key is in ``min_docs`` documents or more.

    Returns the id, the cleaned ``text``, ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line; a key shorter than
    ``min_chars`` is never dropped.  A line repeated within one document
    counts once.  Ids may be null or repeated: each row is a document by
    itself.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Positions find their text by id and text, so that rows with equal ids don't mix.
    source = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("_id"), text.alias("_text"))
    line_hash = [F.xxhash64("_key").alias("_h1"), F.xxhash64("_key", F.lit(1)).alias("_h2")]
    lines = (
        source.select("_id", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
        .select("_id", "_at", line_key(F.col("_line")).alias("_key"))
        .where(F.length("_key") >= min_chars)
        .select("_id", "_at", *line_hash)
    )
    # Keys are made distinct within each text where it is read, so counting needs one shuffle.
    # The shared ones are written first: the join is then free to split a line that fills a partition.
    keys = F.array_distinct(F.transform(F.split("_text", "\n"), line_key))
    shared = stage_table(
        source.select(F.explode(keys).alias("_key"))
        .where(F.length("_key") >= min_chars)
        .groupBy(*line_hash)
        .count()
        .where(F.col("count") >= min_docs)
        .select("_h1", "_h2"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["_h1", "_h2"], "left_semi")
        .groupBy("_id")
        .agg(F.array_sort(F.collect_set("_at")).alias("_drop"))
    )
    joined = source.join(dropped.hint("shuffle_hash"), "_id", "left").select(
        "_id",
        F.split("_text", "\n").alias("_lines"),
        F.coalesce("_drop", F.array().cast("array<int>")).alias("_drop"),
    )
    starts = F.concat(F.array(F.lit(0)), F.transform("_drop", lambda i: i + 1))
    ends = F.concat(F.col("_drop"), F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("_lines", a + 1, b - a)))
    return joined.select(
        F.col("_id.id").alias(id_col),
        F.array_join(kept, "\n").alias("text"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.size("_drop").cast("bigint").alias("n_dropped"),
    )
