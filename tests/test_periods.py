"""Rankings that compare periods and deliveries, on made-up lines."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from phrasestats import runs
from phrasestats.operators.ranking import rank_all
from phrasestats.plans.collocations import count_lines
from phrasestats.plans.periods import change_report, decade_keywords, latest_month
from line_tables import LINE_SCHEMA, make_lines, make_stops


def test_a_window_of_one_decade_gives_the_usual_ranking(spark, small_dir):
    windows = runs.collocations_by_window(spark, small_dir, width=1).withColumnRenamed("last_decade", "decade")
    usual = runs.extract_collocations(spark, small_dir)
    assert usual.count() > 0 and windows.exceptAll(usual).count() == 0 == usual.exceptAll(windows).count()
    with pytest.raises(ValueError, match="positive"):
        runs.collocations_by_window(spark, small_dir, width=0)


def test_pairs_that_entered_left_and_moved(spark):
    early, late = datetime(2020, 1, 31, 23, 59, tzinfo=timezone.utc), datetime(2020, 2, 1, tzinfo=timezone.utc)
    words = [(w, 100) for w in "abcdef"] + [("filler", 9000)]
    old = [f"{w}\t1990\t{n}" for w, n in words] + ["a b\t1990\t50", "c d\t1990\t40", "e f\t1990\t30"]
    new = ["c d\t1990\t20", "a c\t1990\t45"]
    rows = [("f", i, "eng", early, x, 2) for i, x in enumerate(old)] + [("g", i, "eng", late, x, 2) for i, x in enumerate(new)]
    lines, stops = spark.createDataFrame(rows, LINE_SCHEMA), make_stops(spark, ["the"], corpus="eng")
    assert latest_month(lines) == late

    def report(**options):
        return {f"{r.w1} {r.w2}": (r.change, r.rank_before, r.rank_after) for r in change_report(lines, stops, **options).collect()}

    assert report() == {"a b": ("moved", 1, 2), "c d": ("moved", 2, 1), "e f": ("moved", 3, 4), "a c": ("entered", None, 3)}
    assert report(k=2) == {"a b": ("moved", 1, 2), "c d": ("moved", 2, 1)}
    assert report(k=1) == {"a b": ("left", 1, None), "c d": ("entered", None, 1)}
    assert {x[0] for x in report(since=early).values()} == {"entered"}


def test_words_typical_of_a_decade(spark):
    lines = make_lines(spark, ["old\t1900\t90", "both\t1900\t10", "new\t1950\t180", "both\t1950\t20", "NEW\t1950\t0"])
    lines = lines.union(make_lines(spark, ["single\t1900\t5", "other\t1900\t7"], corpus="ger"))
    rows = decade_keywords(count_lines(lines, make_stops(spark, ["the"]), stage=True)).collect()
    # A word as common in both decades is typical of neither, and a corpus of one decade has none.
    assert {(r.decade, r.rank, r.word, r.c, r.c_all) for r in rows} == {(1900, 1, "old", 90, 90), (1950, 1, "new", 180, 180)}


def test_ranks_of_whole_groups(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), F.pmod(F.xxhash64("id"), F.lit(40)).alias("v"), "id")
    ranked = rank_all(rows, ["g"], [F.desc("v"), F.asc("id")]).collect()
    for g in (0, 1):
        own = sorted((r for r in ranked if r.g == g), key=lambda r: (-r.v, r.id))
        assert [r.rank for r in own] == list(range(1, 1501))
