"""Repeated spellings among scored pairs, and yearly shares of phrases, on made-up rows."""

import pytest

from phrasestats.operators.respellings import respelled_pairs
from phrasestats.operators.trends import phrase_frequency_by_year

SCORED = "corpus string, decade int, w1 string, w2 string, llr double"


def test_other_case_repeats_the_best_spelling(spark):
    rows = [
        ("eng", 1990, "New", "York", 9.0),
        ("eng", 1990, "new", "york", 9.0000001),  # the same score after rounding, so the order of words decides
        ("eng", 1990, "NEW", "York", 3.0),
        ("eng", 1980, "new", "york", 20.0),  # another decade
        ("ger", 1990, "new", "york", 20.0),  # another corpus
        ("eng", 1990, "néw", "york", 20.0),
        ("eng", 1990, "york", "new", 20.0),
    ]
    found = respelled_pairs(spark.createDataFrame(rows, SCORED)).collect()
    assert {(r.w1, r.w2, r.kind, r.llr, r.other_w1, r.other_w2, r.other_llr) for r in found} == {
        ("new", "york", "case", 9.0000001, "New", "York", 9.0),
        ("NEW", "York", "case", 3.0, "New", "York", 9.0),
    }
    assert len(found) == 2


def test_hebrew_prefixes_are_taken_off_one_at_a_time(spark):
    # Made up: 'בית' with one and two prefixes, and words that only look like it.
    words = ["בית", "הבית", "והבית", "ת", "ית", "ב", "", "ג", "xבית"]
    rows = [("heb", 1990, w, "גדול", float(i)) for i, w in enumerate(words)]
    rows += [("heb", 1990, "הספר", "גדול", 1.0), ("heb", 1990, "ספר", "קטן", 1.0), ("eng", 1990, "בית", "x", 1.0), ("eng", 1990, "הבית", "x", 1.0)]
    found = respelled_pairs(spark.createDataFrame(rows, SCORED)).collect()
    assert {(r.w1, r.other_w1, r.kind, r.llr, r.other_llr) for r in found} == {
        ("הבית", "בית", "prefix", 1.0, 0.0),
        ("והבית", "הבית", "prefix", 2.0, 1.0),
        ("בית", "ית", "prefix", 0.0, 4.0),
    }


def test_shares_and_moving_average(spark):
    counts = [("eng", "a", "b", 1990, 1), ("eng", "a", "b", 1990, 1), ("eng", "x", "y", 1990, 6)]
    counts += [("eng", "x", "y", 1992, 4), ("eng", "a", "b", 1993, 5), ("eng", "x", "y", 1993, -5)]
    counts += [("eng", "a", "b", 1997, 3), ("eng", "A", "b", 1997, 3), ("ger", "a", "b", 1991, 3), ("eng", "a", "b", 2147483647, 1)]
    records = [(c, w1, w2, 2, y, n) for c, w1, w2, y, n in counts] + [("eng", "a", None, 1, 1995, 9)]
    records = spark.createDataFrame(records, "corpus string, w1 string, w2 string, arity int, year int, match_count bigint")
    phrases = spark.createDataFrame([("eng", "a", "b")] * 2 + [("fre", "a", "b")], "corpus string, w1 string, w2 string")
    rows = {r.year: r for r in phrase_frequency_by_year(records, phrases).collect()}
    assert {y: (r.match_count, r.total, r.share) for y, r in rows.items()} == {
        1990: (2, 8, 0.25),
        1992: (0, 4, 0.0),
        1993: (5, 0, None),  # counts can be negative
        1997: (3, 6, 0.5),
        2147483647: (1, 1, 1.0),
    }
    assert {y: r.smoothed for y, r in rows.items()} == pytest.approx({1990: 0.125, 1992: 0.125, 1993: 0.125, 1997: 0.5, 2147483647: 1.0})
    assert phrase_frequency_by_year(records.limit(0), phrases).count() == 0
