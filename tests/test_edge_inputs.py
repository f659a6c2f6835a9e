"""Legal but unusual inputs: zero totals, control characters, folder names, repeated markers."""

from phrasestats.operators.analysis import top_unigrams
from phrasestats.plans.staged import _read_marker
from phrasestats.session import fresh_dir, write_marker
from phrasestats.sinks.text import read_scored_stage, write_scored_stage
from phrasestats.sources.lines import read_count_files


def test_zero_total_gives_a_null_share(spark):
    words = spark.createDataFrame([("c", 1990, "a", 5), ("c", 1990, "b", -5)], "corpus string, decade int, word string, c bigint")
    totals = spark.createDataFrame([("c", 1990, 0)], "corpus string, decade int, n bigint")
    assert [r.share for r in top_unigrams(words, totals).collect()] == [None, None]


def test_carriage_return_in_a_word_survives_the_stage_text(spark):
    scored = spark.createDataFrame([("c", 1990, "a\rx", "b", 2.5)], "corpus string, decade int, w1 string, w2 string, llr double")
    path = fresh_dir(spark, "scored")
    write_scored_stage(scored, path)
    assert [tuple(r) for r in read_scored_stage(spark, path).collect()] == [("c", 1990, "a\rx", "b", 2.5)]


def test_corpus_folder_with_a_space(spark, tmp_path):
    folder = tmp_path / "old books+1" / "1gram"
    folder.mkdir(parents=True)
    (folder / "data").write_text("a\t1990\t1\n")
    row = read_count_files(spark, str(tmp_path), 1).first()
    assert (row.corpus, row.src_file) == ("old books+1", "old books+1/1gram/data")


def test_marker_is_replaced_whole(spark, tmp_path):
    for text in ("first", "second"):
        write_marker(spark, f"{tmp_path}/CURRENT", text)
        assert _read_marker(spark, f"{tmp_path}/CURRENT") == text
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["CURRENT"]
