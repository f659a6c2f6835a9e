"""Keeping counts and rankings current as count files land in batches.

Standing tables are written as versions: each merge writes a complete new
version folder and then a ``CURRENT`` marker naming it, so readers never see
a half-written table and a failed merge leaves the previous version in
force.  The count table's versions also carry the list of merged files,
which makes replays harmless: a file already merged is skipped when offered
again.  Each count is kept with the number of records behind it, so that a
file can be withdrawn by taking its own sums off again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.operators.counts import BY_DECADE, select_kind
from phrasestats.operators.records import parsed_records
from phrasestats.operators.stopwords import stop_word_set
from phrasestats.plans import collocations as plan
from phrasestats.plans.staged import _read_marker
from phrasestats.session import path_exists, stage_table, write_marker

TAGGED_KEY = ["corpus", "decade", "kind", "w1", "w2"]
TAGGED_SCHEMA = "corpus string, decade int, kind string, w1 string, w2 string, c bigint"
STANDING_SCHEMA = f"{TAGGED_SCHEMA}, n_records bigint"
STREAMED_SCHEMA = f"{TAGGED_SCHEMA}, batch bigint"
RANKING_SCHEMA = (
    "corpus string, decade int, rank int, w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint, llr double"
)
#: A file is known by its name within its file set.
FILE_KEY = ["source_arity", "src_file"]
LOG_SCHEMA = "source_arity int, src_file string, withdrawn boolean"


class VersionedTable:
    """A table stored as immutable versions under one folder, with a CURRENT marker."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def current_path(self) -> str | None:
        marker = f"{self.root}/CURRENT"
        if not path_exists(self.spark, marker):
            return None
        return f"{self.root}/{_read_marker(self.spark, marker)}"

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame, partition_by: Sequence[str] = (), label: str = "v") -> DataFrame:
        """Write ``df`` as the next version, whose name begins with ``label``, and make it current."""
        version = f"{label}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        write_marker(self.spark, f"{self.root}/CURRENT", version)
        return self.read()


def _standing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current counts and the log of files merged into them."""
    current = VersionedTable(spark, root, STANDING_SCHEMA).current_path()
    if current is None:
        return spark.createDataFrame([], STANDING_SCHEMA), spark.createDataFrame([], LOG_SCHEMA)
    return (
        spark.read.schema(STANDING_SCHEMA).parquet(f"{current}/counts"),
        spark.read.schema(LOG_SCHEMA).parquet(f"{current}/files"),
    )


def _commit(spark: SparkSession, root: str, changes: DataFrame, counts: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``changes`` to ``counts`` and make them current together with the log ``files``."""
    merged = (
        counts.unionByName(changes)
        .groupBy(*TAGGED_KEY)
        .agg(F.sum("c").alias("c"), F.sum("n_records").alias("n_records"))
        .where("n_records > 0")
    )
    version = f"v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(f"{root}/{version}/counts")
    files.write.mode("errorifexists").parquet(f"{root}/{version}/files")
    write_marker(spark, f"{root}/CURRENT", version)
    return read_merged_counts(spark, root)


def tagged_records(lines: DataFrame, stop_lists: DataFrame, sign: int = 1) -> DataFrame:
    """What each kept record adds to the tagged counts: its own key and, for a word, its group's total."""
    kept = plan.kept_records(parsed_records(lines), stop_word_set(stop_lists))
    null = F.lit(None).cast("string")
    total = F.struct(F.lit("N").alias("kind"), null.alias("w1"), null.alias("w2"))
    own = F.struct(F.when(F.col("arity") == 1, "U").otherwise("B").alias("kind"), "w1", "w2")
    keys = F.when(F.col("arity") == 1, F.array(own, total)).otherwise(F.array(own))
    return kept.select(
        "corpus", "decade", F.inline(keys), (sign * F.col("match_count")).alias("c"), F.lit(sign).cast("bigint").alias("n_records")
    )


def merge_stream_batch(lines: DataFrame, stop_lists: DataFrame, table: VersionedTable, batch_id: int) -> DataFrame:
    """Add a stream's batch to a table of tagged counts, once however often it is replayed; returns the table.

    Each key carries the last ``batch`` that changed it.  A version's name says
    which batch it ends with.  Batch 0 begins the counts anew, as a stream
    without progress reads every file again.
    """
    current = table.current_path() if batch_id else None
    last = int(current.rsplit("/", 1)[-1].split("-")[1]) if current else -1
    if last == batch_id:
        return table.read()
    if last != batch_id - 1:
        raise ValueError(f"batch {batch_id} can't follow batch {last}: {table.root} and the stream's progress differ")
    counts = tagged_records(lines, stop_lists).drop("n_records").withColumn("batch", F.lit(batch_id).cast("bigint"))
    if current:
        counts = counts.unionByName(table.read())
    merged = counts.groupBy(*TAGGED_KEY).agg(F.sum("c").alias("c"), F.max("batch").alias("batch"))
    return table.commit(merged, label=f"batch-{batch_id}")


def merge_batch_counts(batch_lines: DataFrame, stop_lists: DataFrame, table_root: str) -> DataFrame:
    """Merge one batch of lines into the standing tagged-count table; returns it.

    Each version folder holds the counts (``counts``) and the cumulative
    list of merged files (``files``); both move together when the CURRENT
    marker is rewritten, so counts and log can never disagree.  Files already
    in the log are dropped from the batch, also those withdrawn since; the
    batch's records are added to the standing counts by key, new keys inserted.
    """
    spark, root = batch_lines.sparkSession, table_root.rstrip("/")
    standing, logged = _standing(spark, root)
    # A list of files is small beside their lines, which needn't be shuffled to look them up.
    fresh = batch_lines.join(F.broadcast(logged), FILE_KEY, "left_anti")
    files = fresh.select(*FILE_KEY, F.lit(False).alias("withdrawn")).distinct()
    return _commit(spark, root, tagged_records(fresh, stop_lists), standing, logged.unionByName(files))


def withdraw_files(lines: DataFrame, files: DataFrame, stop_lists: DataFrame, table_root: str) -> DataFrame:
    """Take files back out of the standing counts; returns the groups (corpus, decade) that changed.

    ``files`` (source_arity, src_file) are withdrawn if they were merged and are
    still counted; others change nothing.  ``lines`` must hold all lines that
    these files had when they were merged, and only those are read.  A key is
    gone with its last record; one whose other records add up to 0 stays.
    ``stop_lists`` must be the lists that the files were merged with.
    """
    spark, root = lines.sparkSession, table_root.rstrip("/")
    standing, logged = _standing(spark, root)
    counted = logged.where("NOT withdrawn").join(files.select(FILE_KEY), FILE_KEY, "left_semi")
    going = stage_table(counted.select(FILE_KEY), "withdrawn-files")
    gone = lines.join(F.broadcast(going), FILE_KEY, "left_semi")
    marked = logged.join(going.withColumn("_going", F.lit(True)), FILE_KEY, "left").select(
        *FILE_KEY, (F.col("withdrawn") | F.col("_going").isNotNull()).alias("withdrawn")
    )
    _commit(spark, root, tagged_records(gone, stop_lists, -1), standing, marked)
    return stage_table(touched_groups(gone), "touched-groups")


def withdrawn_files(spark: SparkSession, table_root: str) -> DataFrame:
    """The files (source_arity, src_file) withdrawn from the standing counts so far."""
    return _standing(spark, table_root.rstrip("/"))[1].where("withdrawn").select(FILE_KEY)


def read_merged_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The standing tagged counts of the current version."""
    return _standing(spark, table_root.rstrip("/"))[0].drop("n_records")


def ranking_from_counts(tagged: DataFrame, k: int = 100, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """The top k pairs per group computed from a tagged-count table."""
    counts = plan.Counts(
        tuple(by), select_kind(tagged, "U", by), select_kind(tagged, "B", by), select_kind(tagged, "N", by)
    )
    return plan.rank_pairs(plan.scored_pairs(counts), k, by)


def rank_again(tagged: DataFrame, touched: DataFrame, ranking_root: str, k: int = 100) -> DataFrame:
    """Replace the ``touched`` groups of a standing ranking by what the standing counts give now; returns it."""
    by = list(BY_DECADE)
    touched = stage_table(touched, "touched-groups")
    ranking = VersionedTable(tagged.sparkSession, ranking_root, RANKING_SCHEMA)
    fresh = ranking_from_counts(tagged.join(touched, by, "left_semi"), k)
    return ranking.commit(ranking.read().join(touched, by, "left_anti").unionByName(fresh))


def touched_groups(batch_lines: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """The groups (corpus, decade) that any well-formed line of the batch falls in."""
    return parsed_records(batch_lines).select(*by).distinct()


def refresh_collocations(
    landed_lines: DataFrame,
    batch_lines: DataFrame,
    stop_lists: DataFrame,
    result_root: str,
    k: int = 100,
    by: Sequence[str] = BY_DECADE,
) -> DataFrame:
    """Recompute the groups a batch touches from all landed lines and upsert them.

    Only the touched groups' lines are counted again (a semi-join on the
    group key prunes the rest before parsing work is aggregated), and once: the
    counts are written and all lookups read them.  Their
    ranking rows replace the old ones and every other group's rows are
    carried over unchanged into the new version.
    """
    spark = landed_lines.sparkSession
    schema = ", ".join(
        [f"{c} string" if c == "corpus" else f"{c} int" for c in by]
        + ["rank int", "w1 string", "w2 string", "c1 bigint", "c2 bigint", "c12 bigint",
           "n bigint", "llr double"]
    )
    table = VersionedTable(spark, result_root, schema)
    touched = stage_table(touched_groups(batch_lines, by), "touched-groups")
    records = parsed_records(landed_lines).join(touched, list(by), "left_semi")
    counts = plan.count_records(records, stop_lists, by, stage=True)
    fresh_rows = plan.rank_pairs(plan.scored_pairs(counts, salt_hot=True), k, by)
    kept_rows = table.read().join(touched, list(by), "left_anti")
    return table.commit(kept_rows.unionByName(fresh_rows))
