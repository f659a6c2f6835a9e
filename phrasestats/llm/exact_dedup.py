"""Exact duplicate removal with a two-pass Bloom filter.

The first pass sends each text's hash, not the text, to a Bloom filter that
remembers which of its bits were set more than once.  A text whose bits were
all set more than once may be repeated; every other text certainly is not.
In the second pass only the possibly repeated rows are shuffled and compared
by SHA-256, while the rest pass straight through.

Texts are equal when they are identical after each run of ASCII white space
is replaced by one space.  A null text counts as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasestats.session import stage_table

PROBES = 3
BLOCK_BITS = 1 << 19


def normalized(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash_filter(hashes: DataFrame, times: int = 1, bits_per_row: int = 16, max_bits: int = 1 << 30):
    """A test, as a function of an array of 64-bit hashes, for those that may occur ``times`` times or more.

    ``hashes`` has one column, ``key``.  The filter has ``bits_per_row`` bits
    a row, and ``max_bits`` (128 MB) at most, which bounds what is broadcast.
    Beyond that more hashes pass by mistake; the test never misses one.
    """
    spark = hashes.sparkSession
    n_bits = 1 << min(max_bits.bit_length() - 1, max(16, (bits_per_row * hashes.count()).bit_length()))
    shift = min(21, max(0, (64 - n_bits.bit_length()) // (PROBES - 1)))

    def bit(key, probe):
        if isinstance(key, Column):
            return F.shiftrightunsigned(key, shift * probe).bitwiseAND(F.lit(n_bits - 1))
        return (key >> np.uint64(shift * probe)) & np.uint64(n_bits - 1)

    def pack(positions: pd.DataFrame) -> pd.DataFrame:
        block = int(positions["block"].iloc[0])
        bits = np.zeros(min(BLOCK_BITS, n_bits), np.uint8)
        bits[positions["bit"].to_numpy() - block * BLOCK_BITS] = 1
        return pd.DataFrame({"block": [block], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    often = (
        hashes.select(F.explode(F.array(*(bit(F.col("key"), i) for i in range(PROBES)))).alias("bit"))
        .groupBy("bit")
        .count()
        .where(F.col("count") >= times)
        .select("bit", F.shiftright("bit", BLOCK_BITS.bit_length() - 1).alias("block"))
    )
    table = np.zeros(n_bits // 8, np.uint8)
    for row in often.groupBy("block").applyInPandas(pack, "block bigint, bits binary").toLocalIterator():
        start = row.block * BLOCK_BITS // 8
        table[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(table)

    def passes(key: np.ndarray) -> np.ndarray:
        hashed, found = key.view(np.uint64), np.ones(len(key), bool)
        for i in range(PROBES):
            at = bit(hashed, i)
            found &= (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    return passes


def repeated_filter(hashes: DataFrame, bits_per_row: int = 16, max_bits: int = 1 << 30, times: int = 2):
    """A test, as a function of a 64-bit hash column, for hashes that may occur ``times`` times or more."""
    passes = hash_filter(hashes, times, bits_per_row, max_bits)

    @F.pandas_udf("boolean")
    def maybe_repeated(key: pd.Series) -> pd.Series:
        return pd.Series(passes(key.to_numpy()))

    return maybe_repeated


def _hashed(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    return docs.select(*columns, normalized(text).alias("_text")).select(
        "*", F.xxhash64("_text").alias("key"), F.sha2("_text", 256).alias("text_sha256")
    ).drop("_text")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, which one of its equals stays.

    Returns one row per input row: the id, ``keep_id`` (the smallest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Other columns are left out, so their names don't
    matter.  Null ids sort last.  An empty table gives an empty result.
    """
    prints = stage_table(_hashed(docs, text_col, F.col(id_col).alias("_id")), "text-hashes")
    maybe = repeated_filter(prints.select("key"))(F.col("key"))
    marked = prints.withColumn("_maybe", maybe)
    repeated = marked.where("_maybe")
    # Written first, so that the join below is free to split a group that fills a partition.
    groups = stage_table(
        repeated.groupBy("text_sha256").agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "text-groups",
    )
    columns = [
        F.col("_id").alias(id_col),
        F.col("keep_id"),
        F.col("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("text_sha256"),
    ]
    single = marked.where(~F.col("_maybe")).select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    return single.select(*columns).unionByName(repeated.join(groups, "text_sha256").select(*columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of equal texts: the one with the smallest id.

    Keeps all columns.  Rows with the same id and text count as copies too,
    and one of them stays.
    """
    rows = _hashed(docs, text_col, F.struct("*").alias("_row"), F.col(id_col).alias("_id"))
    maybe = repeated_filter(rows.select("key"))(F.col("key"))
    marked = rows.withColumn("_maybe", maybe)
    first = (
        marked.where("_maybe")
        .groupBy("text_sha256")
        .agg(F.min_by("_row", F.struct(F.col("_id").isNull(), F.col("_id"))).alias("_row"))
    )
    return marked.where(~F.col("_maybe")).select("_row.*").unionByName(first.select("_row.*"))


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not in ``dropped`` (one column of that name); null ids stay.

    Documents that a Bloom filter of the dropped ids rules out pass straight
    through; only the rest are joined, so hardly any text is shuffled.
    """
    maybe = repeated_filter(dropped.select(F.xxhash64(id_col).alias("key")), times=1)(F.xxhash64(id_col))
    marked = docs.withColumn("_maybe", maybe)
    rest = marked.where("_maybe").join(dropped, id_col, "left_anti")
    return marked.where(~F.col("_maybe")).unionByName(rest).select(docs.columns)
