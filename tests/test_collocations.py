import math

import pytest
from pyspark.sql import functions as F

from phrasestats.operators.ranking import top_k
from phrasestats.plans.collocations import count_lines, extract_collocations, scored_pairs
from phrasestats.sources.stoplists import read_stop_list_files
from phrasestats.operators.stopwords import merge_stop_words

from line_tables import make_lines, make_stops

# A small made-up corpus: (ngram, year, count).
CORPUS = [
    ("New", 1990, 60), ("New", 1999, 40), ("York", 1995, 200), ("new", 1991, 300),
    ("car", 1992, 400), ("filler", 1993, 9000), ("the", 1990, 5000), ("The", 1991, 700),
    ("New", 2000, 10), ("York", 2009, 10), ("filler", 2001, 9980),
    ("New York", 1990, 20), ("New York", 1999, 30), ("new car", 1992, 40),
    ("the car", 1992, 99), ("New York", 2005, 5), ("ghost York", 1990, 3),
]


def _lines(spark):
    return make_lines(spark, [f"{g}\t{y}\t{c}" for g, y, c in CORPUS])


def test_small_corpus_end_to_end(spark):
    stops = make_stops(spark, ["the", "of"])
    rows = {(r.decade, r.w1, r.w2): r for r in extract_collocations(_lines(spark), stops).collect()}
    assert set(rows) == {(1990, "New", "York"), (1990, "new", "car"), (2000, "New", "York")}
    first = rows[(1990, "New", "York")]
    assert (first.c1, first.c2, first.c12, first.n) == (100, 200, 50, 10000)
    assert math.isclose(first.llr, 267.5407003243481, rel_tol=1e-12)
    assert rows[(2000, "New", "York")].n == 10000


def test_totals_count_kept_unigrams_only(spark):
    counts = count_lines(_lines(spark), make_stops(spark, ["the"]))
    totals = {r.decade: r.n for r in counts.totals.collect()}
    assert totals == {1990: 10000, 2000: 10000}


def test_stop_words_of_another_corpus_do_not_apply(spark):
    stops = make_stops(spark, ["york"], corpus="heb")
    rows = extract_collocations(_lines(spark), stops.unionByName(make_stops(spark, ["the"]))).collect()
    assert any(r.w2 == "York" for r in rows)


def test_stop_list_files(tmp_path, spark):
    # Made-up stop-list files: CRLF endings, padding, case variants, a blank line.
    (tmp_path / "list (1).txt").write_bytes("The\r\n of \r\nthe".encode())
    (tmp_path / "other.txt").write_bytes('OF\n"\nשל\n\n'.encode())
    lists = read_stop_list_files(
        spark, {"eng-us": [str(tmp_path / "list (1).txt"), str(tmp_path / "other.txt")]}
    )
    words = {r.word: r.n_lists for r in merge_stop_words(lists).collect()}
    assert words == {"the": 1, "of": 2, '"': 1, "של": 1, "": 1}


def test_missing_stop_list_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_stop_list_files(spark, {"eng-us": [str(tmp_path / "missing.txt")]}).count()


def test_ties_break_by_words_and_top_k_is_a_prefix(spark):
    rows = [("c", 1990, w1, w2, 1.0) for w1, w2 in [("b", "a"), ("a", "b"), ("a", "a"), ("c", "a")]]
    rows += [("c", 1990, "z", "z", 2.0), ("c", 1990, "y", "y", 1.0000000001)]
    df = spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, llr double")
    ranked = [(r.w1, r.w2) for r in top_k(df, 10).orderBy("rank").collect()]
    assert ranked == [("z", "z"), ("a", "a"), ("a", "b"), ("b", "a"), ("c", "a"), ("y", "y")]
    for k in range(1, 6):
        shorter = [(r.w1, r.w2) for r in top_k(df, k).orderBy("rank").collect()]
        assert shorter == ranked[:k]


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from phrasestats.sources.lines import read_line_tables
    from phrasestats.sources.stoplists import read_stop_list_table

    lines = read_line_tables(spark, small_dir)
    stops = read_stop_list_table(spark, small_dir)
    a = extract_collocations(lines, stops)
    b = extract_collocations(lines.repartition(7), stops.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_word_salting_gives_the_same_scores(spark, small_dir):
    from phrasestats.sources.lines import read_line_tables
    from phrasestats.sources.stoplists import read_stop_list_table

    counts = count_lines(read_line_tables(spark, small_dir), read_stop_list_table(spark, small_dir))
    hot = counts.unigrams.orderBy(F.desc("c")).limit(5)
    plain = scored_pairs(counts)
    salted = scored_pairs(counts, hot_words=hot)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_plan_uses_partial_group_limit_and_no_python_or_cartesian(spark, small_dir):
    from phrasestats.runs import extract_collocations as run

    df = run(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in final
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in final
