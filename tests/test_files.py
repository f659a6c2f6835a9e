import os

import pytest
from pyspark.sql import functions as F

from phrasestats import cli, runs
from phrasestats.plans import incremental, staged
from phrasestats.session import fresh_dir
from phrasestats.sinks.text import (
    OutputExistsError,
    read_report,
    read_scored_stage,
    write_report,
    write_scored_stage,
)
from phrasestats.sources.lines import read_line_tables
from phrasestats.sources.stoplists import read_stop_list_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_round_trip_and_overwrite(spark, small_dir, tmp_path):
    ranked = runs.extract_collocations(spark, small_dir)
    path = str(tmp_path / "report")
    write_report(ranked, path)
    back = read_report(spark, path)
    expected = ranked.select(
        "corpus", "decade", "rank",
        F.concat_ws("\t", F.col("decade").cast("string"), F.concat_ws(" ", "w1", "w2"), F.col("llr").cast("string")).alias("line"),
    )
    assert _same(back, expected)
    with pytest.raises(OutputExistsError):
        write_report(ranked, path)
    write_report(ranked.where(F.col("rank") <= 3), path, overwrite=True)
    assert read_report(spark, path).count() == ranked.where(F.col("rank") <= 3).count()


def test_report_lines_follow_rank_within_each_decade(spark, small_dir, tmp_path):
    path = str(tmp_path / "report")
    write_report(runs.extract_collocations(spark, small_dir), path)
    for root, _, files in os.walk(path):
        for name in files:
            if not name.startswith("part-"):
                continue
            last = {}
            for line in open(os.path.join(root, name), encoding="utf-8"):
                decade, _, score = line.rstrip("\n").split("\t")
                prev = last.get(decade)
                assert prev is None or round(float(score), 6) <= prev
                last[decade] = round(float(score), 6)


def test_stage_text_skips_damaged_lines(spark, small_dir, tmp_path):
    scored = runs.score_llr(spark, small_dir)
    path = str(tmp_path / "stage")
    write_scored_stage(scored, path)
    # Made-up damaged lines added to one corpus folder.
    bad = tmp_path / "stage" / "corpus=eng-us" / "part-damaged.txt"
    bad.write_text("1990\tnot-a-number\ta b\n1990\t1.5\n\n1990\t2.5\tnospace\n", encoding="utf-8")
    back = read_scored_stage(spark, path)
    assert _same(back, scored.select("corpus", "decade", "w1", "w2", "llr"))


def test_staged_job_resumes_and_ignores_partial_stage(spark, small_dir):
    lines, stops = read_line_tables(spark, small_dir), read_stop_list_table(spark, small_dir)
    job = fresh_dir(spark, "job-test")
    staged.run_staged_job(lines, stops, job, stop_after="stage2")
    # A stage-3 attempt that stopped half-way: a folder with no commit marker.
    spark.range(3).write.parquet(f"{job}/stage3/attempt-partial")
    out = staged.run_staged_job(lines, stops, job)
    ran = {r.stage: r.ran for r in out["ran"].collect()}
    assert ran == {"stage1": False, "stage2": False, "stage3": True, "final": True}
    assert _same(out["final"].select(*runs.RESULT_KEY, *runs.plan.RESULT_COLUMNS), runs.extract_collocations(spark, small_dir))
    again = staged.run_staged_job(lines, stops, job)
    assert not any(r.ran for r in again["ran"].collect())
    assert _same(out["stage2"], runs.attach_first_count(spark, small_dir))
    assert _same(out["stage3"], runs.score_llr(spark, small_dir))


def test_merge_skips_files_offered_again(spark, small_dir):
    lines, stops = read_line_tables(spark, small_dir), read_stop_list_table(spark, small_dir)
    root = fresh_dir(spark, "merge-test")
    files = [r.src_file for r in lines.select("src_file").distinct().orderBy("src_file").collect()]
    half = files[: len(files) // 2]
    first = lines.where(F.col("src_file").isin(half))
    incremental.merge_batch_counts(first, stops, root)
    incremental.merge_batch_counts(first, stops, root)
    incremental.merge_batch_counts(lines, stops, root)
    assert _same(incremental.read_merged_counts(spark, root), runs.tagged_counts(spark, small_dir))


def test_command_line_statuses(spark, tmp_path):
    assert cli.main([], spark=spark) == 2
    # Made-up count and stop-list files.
    root = tmp_path / "in"
    (root / "one" / "eng-us" / "1gram").mkdir(parents=True)
    (root / "two" / "eng-us" / "2gram").mkdir(parents=True)
    (root / "one" / "eng-us" / "1gram" / "data-0").write_text("New\t1990\t100\nYork\t1991\t200\nfiller\t1992\t9700\nthe\t1990\t50\n")
    (root / "two" / "eng-us" / "2gram" / "data-0").write_text("New York\t1990\t50\nthe York\t1990\t9\nbad line\n")
    (root / "stop.txt").write_text("The\r\n")
    out = str(tmp_path / "out")
    args = [str(root / "one"), str(root / "two"), out, f"--stop=eng-us={root / 'stop.txt'}"]
    assert cli.main(args, spark=spark) == 0
    rows = read_report(spark, out).collect()
    assert [r.line.split("\t")[1] for r in rows] == ["New York"]
    assert cli.main(args, spark=spark) == 1
    assert cli.main(args + ["--overwrite"], spark=spark) == 0
    swapped = [str(root / "two"), str(root / "one"), str(tmp_path / "out2"), args[3]]
    assert cli.main(swapped, spark=spark) == 0
    assert [r.line for r in read_report(spark, str(tmp_path / "out2")).collect()] == [r.line for r in rows]
    missing = [str(root / "one"), str(root / "two"), str(tmp_path / "out3"), f"--stop=eng-us={root / 'nope.txt'}"]
    assert cli.main(missing, spark=spark) == 1
    assert not os.path.exists(tmp_path / "out3" / "_SUCCESS")


def test_ingest_every_row_once(spark, small_dir):
    typed = runs.ingest_ngram_lines(spark, small_dir)
    lines = read_line_tables(spark, small_dir)
    assert typed.count() + runs.quarantine_bad_lines(spark, small_dir).count() == lines.count()
