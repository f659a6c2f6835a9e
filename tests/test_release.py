"""Re-delivered files and the cleaned release, on made-up deliveries."""

from datetime import datetime, timedelta

import pytest

from phrasestats.operators import audits
from phrasestats.operators.audits import redelivered_files
from phrasestats.plans.release import clean_lines, read_clean_release, write_clean_release
from phrasestats.session import stage_table
from phrasestats.sources.lines import LINE_COLUMNS
from line_tables import LINE_SCHEMA


def deliveries(spark):
    """(file, day it landed, keys): a row's text follows from its key."""
    files = [
        ("a", 1, range(10)),
        ("a-all", 3, range(10)),
        ("a-again", 5, range(10)),
        ("a-part", 4, [2, 3, 3]),
        ("a-more", 4, [*range(10), 10]),  # one row that no earlier file has
        ("a-early", 0, [5]),  # landed before the file that holds it
        ("b", 1, range(100, 105)),
        ("b-same-day", 1, range(100, 105)),
        ("part-of-part", 6, [3]),
    ]
    start = datetime(2020, 1, 1)
    rows = [(f, k, "eng", start + timedelta(days=day), f"w{k}\t1990\t1", 2) for f, day, keys in files for k in keys]
    # Another file set, another key or another text makes another row.
    rows += [("one", 1, "eng", start, "w1\t1990\t1", 1), ("key", 99, "eng", start + timedelta(9), "w1\t1990\t1", 2)]
    rows += [("text", 1, "eng", start + timedelta(9), "W1\t1990\t1", 2), ("nothing", None, "eng", start, None, 2)]
    rows += [("corpus", 1, "ger", start + timedelta(9), "w1\t1990\t1", 2)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_complete_and_partial_redeliveries(spark):
    found = {r.src_file: (r.duplicate_of, r.n_lines, r.n_original_lines) for r in redelivered_files(deliveries(spark)).collect()}
    assert found == {
        "a-all": ("a", 10, 10),
        "a-again": ("a", 10, 10),
        "a-part": ("a", 2, 10),
        "b-same-day": ("b", 5, 5),
        "part-of-part": ("a", 1, 10),
        "corpus": ("a", 1, 10),
    }
    assert redelivered_files(deliveries(spark).limit(0)).collect() == []


def test_files_with_a_row_of_their_own_are_done_early(spark, monkeypatch):
    staged = {}

    def stage(df, label):
        staged[label] = stage_table(df, label)
        return staged[label]

    monkeypatch.setattr(audits, "stage_table", stage)
    # Made up for the test: two large files with rows of their own, and a part of one delivered again.
    keys = [("a", 1, range(100)), ("b", 1, range(50, 200)), ("part", 2, range(10))]
    rows = [(f, k, "eng", datetime(2020, 1, day), f"w{k}\t1990\t1", 2) for f, day, some in keys for k in some]
    found = redelivered_files(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [(r.src_file, r.duplicate_of, r.n_lines, r.n_original_lines) for r in found] == [("part", "a", 10, 100)]
    assert staged["set-rows"].count() == 20


def test_cleaning_keeps_every_record_once_and_logs_the_rest(spark, tmp_path):
    lines = deliveries(spark)
    lines = lines.union(lines.where("src_file = 'b' AND row_key = 101")).union(lines.where("src_file = 'nothing'"))
    kept, removed = clean_lines(lines)
    left_out = {r.src_file for r in removed.where("reason = 're-delivery'").collect()}
    # The same text in another corpus isn't the same line here.
    assert left_out == {"a-all", "a-again", "a-part", "b-same-day", "part-of-part"}
    assert [(r.src_file, r.row_key, r.n_rows) for r in removed.where("reason = 'copy'").collect()] == [("b", 101, 1)]
    assert kept.count() + removed.agg({"n_rows": "sum"}).first()[0] == lines.count()
    record = ["corpus", "row_key", "line"]
    assert lines.select(record).distinct().exceptAll(kept.select(record).distinct()).count() == 0

    write_clean_release(lines, str(tmp_path / "once"))
    once = read_clean_release(spark, str(tmp_path / "once"))
    write_clean_release(once, str(tmp_path / "twice"))
    twice = read_clean_release(spark, str(tmp_path / "twice"))
    assert once.count() == kept.count() == twice.count()
    assert once.select(LINE_COLUMNS).exceptAll(twice.select(LINE_COLUMNS)).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_clean_release(lines, str(tmp_path / "once"))
