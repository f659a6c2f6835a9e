"""Audits of the raw count lines: repeated lines and re-delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.session import stage_table


def duplicate_lines_audit(lines: DataFrame) -> DataFrame:
    """Lines (per file set and corpus) that occur in two or more input rows.

    Comparing full line texts would shuffle every line.  Instead the lines
    are first grouped by a 64-bit hash and their length, which moves a few
    bytes per line; only lines whose hash occurs twice are then grouped by
    their exact text, so hash collisions cannot create false repeats.
    """
    keyed = lines.select(
        "source_arity",
        "corpus",
        "src_file",
        "row_key",
        "line",
        F.xxhash64("line").alias("_h"),
        F.length("line").alias("_len"),
    )
    repeated = (
        keyed.groupBy("source_arity", "corpus", "_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
    candidates = keyed.join(repeated, ["source_arity", "corpus", "_h", "_len"], "left_semi")
    per_key = candidates.groupBy("source_arity", "corpus", "line", "src_file", "row_key").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_file = per_key.groupBy("source_arity", "corpus", "line", "src_file").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_keys")
    )
    per_line = per_file.groupBy("source_arity", "corpus", "line").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_keys").alias("_keys"),
    )
    return per_line.where(F.col("n_rows") >= 2).select(
        "source_arity",
        "corpus",
        "line",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_files").cast("bigint").alias("n_files"),
        (F.col("_keys") == 1).alias("same_key"),
    )


def redelivered_files(lines: DataFrame, match: Sequence[str] = ("row_key", "line")) -> DataFrame:
    """Files whose lines an earlier file of the same file set all holds already.

    A file is its set of distinct rows, told apart by the columns ``match``.
    Returned are the file, ``duplicate_of`` (the earliest file that holds its
    set, by landing time and then name), ``n_lines`` (the size of its set) and
    ``n_original_lines`` (that of the earlier file's).  The two are equal when
    the re-delivery is complete.

    Comparing every file with every other would be far too much.  Files with
    equal sets are represented by the earliest of them; and a file that holds
    another one's set also holds its rarest row, so only the holders of that
    row are compared.  Most files have a row of their own and are done then.
    Rows are compared by MD5 hashes, so lines themselves are never shuffled.
    """
    file, other = ["source_arity", "src_file"], "duplicate_of"
    text = F.to_json(F.struct(*match), {"ignoreNullFields": "false"})
    rows = lines.select(*file, "landed_at", F.unhex(F.md5(text)).alias("row"))
    rows = stage_table(rows.groupBy(*file, "row").agg(F.min("landed_at").alias("landed_at")), "file-rows")

    # Files with equal sets, each named by its earliest file.
    first = F.struct("landed_at", "src_file")
    files = rows.groupBy(*file).agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("row")).alias("_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("_b"),
    )
    same_set = ["source_arity", "n_lines", "_a", "_b"]
    files = stage_table(files, "files")
    sets = files.groupBy(*same_set).agg(F.min(first).alias("first"))
    files = files.join(sets, same_set).select(*file, "landed_at", "n_lines", F.col("first.src_file").alias("first"))
    firsts = files.where(F.col("src_file") == F.col("first")).select(*file, "landed_at", "n_lines")
    firsts = stage_table(firsts.withColumn("number", F.monotonically_increasing_id()), "sets")
    set_rows = rows.drop("landed_at").join(F.broadcast(firsts), file)

    # Most sets have a row of their own, so no other file holds them.
    by_row = set_rows.groupBy("source_arity", "row").agg(F.count(F.lit(1)).alias("holders"), F.max("number").alias("number"))
    alone = by_row.where("holders = 1").select("number").distinct()
    shared = stage_table(firsts.join(alone, "number", "left_anti"), "shared-sets")

    shared_rows = set_rows.join(F.broadcast(shared.select("number")), "number", "left_semi").select("source_arity", "row")
    # Only the rows of the other sets matter from here on, with every file that holds them.
    set_rows = stage_table(set_rows.join(stage_table(shared_rows.distinct(), "shared-rows"), ["source_arity", "row"], "left_semi"), "set-rows")

    # Each such set's rarest row, and the earlier files that hold it.
    held = set_rows.groupBy("source_arity", "row").agg(F.count(F.lit(1)).alias("holders"))
    rarest = (
        set_rows.join(F.broadcast(shared.select("number")), "number", "left_semi")
        .join(held, ["source_arity", "row"])
        .groupBy(*file)
        .agg(F.min(F.struct("holders", "row")).alias("rarest"), F.first("landed_at").alias("landed_at"), F.first("n_lines").alias("n_lines"))
        .select("source_arity", "src_file", "landed_at", "n_lines", F.col("rarest.row").alias("row"))
    )
    earlier = set_rows.select(
        "source_arity", "row", F.col("src_file").alias(other), F.col("landed_at").alias("_landed"), F.col("n_lines").alias("n_original_lines")
    )
    pairs = rarest.join(earlier, ["source_arity", "row"]).where(
        ((F.col("_landed") < F.col("landed_at")) | (F.col("_landed").eqNullSafe(F.col("landed_at")) & (F.col(other) < F.col("src_file"))))
        & (F.col("n_original_lines") > F.col("n_lines"))
    )
    pairs = pairs.select(*file, "n_lines", other, "_landed", "n_original_lines")
    whole = (
        pairs.join(set_rows.select(*file, "row"), file)
        .join(earlier.select("source_arity", other, "row"), ["source_arity", other, "row"])
        .groupBy(*file, "n_lines", other, "_landed", "n_original_lines")
        .agg(F.count(F.lit(1)).alias("_matched"))
        .where(F.col("_matched") == F.col("n_lines"))
        .groupBy("source_arity", F.col("src_file").alias("first"))
        .agg(F.min(F.struct("_landed", other, "n_original_lines")).alias("holder"))
    )
    # A set that no earlier file holds was delivered again only by the later files with that same set.
    found = files.join(whole, ["source_arity", "first"], "left").select(
        *file,
        F.coalesce(F.col(f"holder.{other}"), "first").alias(other),
        "n_lines",
        F.coalesce("holder.n_original_lines", "n_lines").alias("n_original_lines"),
    )
    return found.where(F.col(other) != F.col("src_file"))
