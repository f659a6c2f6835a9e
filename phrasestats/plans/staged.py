"""The four-stage batch job with kept, restartable stage tables.

Stages, each a Parquet table under the job folder:

1. ``stage1``: tagged counts (kinds U, B and N), partitioned by ``kind`` so
   the decade totals (``kind=N``) can be read without the word and pair
   counts;
2. ``stage2``: pairs with their first word's count;
3. ``stage3``: every scored pair;
4. ``final``: the top k pairs of each group.

Every attempt at a stage writes into a new ``<stage>/attempt-<id>`` folder
and, only once the write has succeeded, a ``<stage>.done`` marker naming that
attempt.  A restarted job reuses every stage with a marker and redoes the
others in new attempt folders, so a stage stopped half-way is never read:
no pair can be counted twice or lost, and nothing needs deleting.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.operators.counts import BY_DECADE, select_kind
from phrasestats.operators.joins import attach_first_count, attach_second_count, attach_total
from phrasestats.operators.scores import score_llr
from phrasestats.plans import collocations as plan
from phrasestats.session import _fs_and_path, path_exists, write_marker

STAGES = ("stage1", "stage2", "stage3", "final")


def _read_marker(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine().strip()
    finally:
        stream.close()


def completed_stage(spark: SparkSession, job_dir: str, stage: str) -> str | None:
    """The folder of a stage's committed attempt, or None when it has not finished."""
    marker = f"{job_dir}/{stage}.done"
    if not path_exists(spark, marker):
        return None
    return f"{job_dir}/{stage}/{_read_marker(spark, marker)}"


def _run_stage(
    spark: SparkSession,
    job_dir: str,
    stage: str,
    build,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Reuse a committed stage, or write a new attempt and commit it."""
    done = completed_stage(spark, job_dir, stage)
    if done is not None:
        return spark.read.parquet(done), False
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    path = f"{job_dir}/{stage}/{attempt}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_marker(spark, f"{job_dir}/{stage}.done", attempt)
    return spark.read.parquet(path), True


def read_totals(spark: SparkSession, stage1_path: str) -> DataFrame:
    """Decade totals from a stage-1 table; only the ``kind=N`` folder is scanned."""
    return select_kind(spark.read.parquet(stage1_path), "N")


def run_staged_job(
    lines: DataFrame,
    stop_lists: DataFrame,
    job_dir: str,
    k: int = 100,
    by: Sequence[str] = BY_DECADE,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run (or resume) the staged job in ``job_dir``; returns each stage's table.

    ``stop_after`` ends the run after the named stage, leaving the later
    stages to a following run with the same arguments.  The result of a
    complete run is in ``["final"]``.
    """
    spark = lines.sparkSession
    by = tuple(by)
    out: dict[str, DataFrame] = {}
    ran: dict[str, bool] = {}

    def counts_table() -> DataFrame:
        counts = plan.count_lines(lines, stop_lists, by, stage=True)
        return counts.tagged()

    out["stage1"], ran["stage1"] = _run_stage(spark, job_dir, "stage1", counts_table, ["kind"])
    if stop_after == "stage1":
        return out
    stage1_path = completed_stage(spark, job_dir, "stage1")
    unigrams = select_kind(out["stage1"], "U", by)
    bigrams = select_kind(out["stage1"], "B", by)

    out["stage2"], ran["stage2"] = _run_stage(
        spark, job_dir, "stage2", lambda: attach_first_count(bigrams, unigrams, by)
    )
    if stop_after == "stage2":
        return out

    def scored() -> DataFrame:
        both = attach_second_count(out["stage2"], unigrams, by)
        return score_llr(attach_total(both, read_totals(spark, stage1_path), by), by)

    out["stage3"], ran["stage3"] = _run_stage(spark, job_dir, "stage3", scored)
    if stop_after == "stage3":
        return out
    out["final"], ran["final"] = _run_stage(
        spark, job_dir, "final", lambda: plan.rank_pairs(out["stage3"], k, by)
    )
    out["ran"] = spark.createDataFrame(
        [(s, bool(ran.get(s, False))) for s in STAGES], "stage string, ran boolean"
    )
    return out


def totals_side_output(lines: DataFrame, stop_lists: DataFrame, job_dir: str) -> DataFrame:
    """Write the tagged counts split by kind and read only the totals back."""
    spark = lines.sparkSession
    run_staged_job(lines, stop_lists, job_dir, stop_after="stage1")
    return read_totals(spark, completed_stage(spark, job_dir, "stage1")).select(
        "corpus", "decade", F.col("n")
    )
