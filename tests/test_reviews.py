"""Verdicts over a ranking, and the order of reports, on a made-up ranking."""

from datetime import datetime

from phrasestats.operators.analysis import symmetric_pairs
from phrasestats.operators.ranking import ordered_report, top_k
from phrasestats.operators.reviews import judged_precision_at_k, latest_judgements, review_collocations

RANKED = "corpus string, decade int, rank int, w1 string, w2 string, llr double"


def ranking(spark):
    rows = [("eng", 1990, i + 1, f"a{i}", "b", 100.0 - i) for i in range(12)]
    return spark.createDataFrame(rows + [("eng", 1980, 1, "a0", "b", 5.0), ("ger", 1990, 1, "a0", "b", 4.0)], RANKED)


def judgements(spark):
    rows = [
        (1, "eng", "a0", "b", "good", 1),
        (2, "eng", "a0", "b", " BAD\n", 2),  # the later verdict counts
        (3, "eng", "a1", "b", "Good", 1),
        (4, "eng", "a2", "b", None, 1),
        (5, "eng", "a11", "b", "good", 1),
        (6, "eng", "A3", "b", "good", 1),  # another spelling is another pair
        (7, "eng", "b", "a1", "bad", 1),  # and so is another order
    ]
    rows = [(i, c, a, b, v, datetime(2020, 1, day)) for i, c, a, b, v, day in rows]
    return spark.createDataFrame(rows, "judgement_id long, corpus string, w1 string, w2 string, verdict string, judged_at timestamp")


def test_good_bad_and_unjudged_pairs_are_tallied(spark):
    latest = latest_judgements(judgements(spark))
    assert {(r.w1, r.good, r.disagree) for r in latest.collect() if r.w1 in ("a0", "a2")} == {("a0", False, True), ("a2", None, False)}
    tally = {(r.corpus, r.decade): (r.n_good, r.n_bad, r.n_unjudged) for r in review_collocations(ranking(spark), latest).collect()}
    assert tally == {("eng", 1990): (2, 1, 9), ("eng", 1980): (0, 1, 0), ("ger", 1990): (0, 0, 1)}


def test_precision_among_the_first_pairs(spark):
    found = judged_precision_at_k(ranking(spark), latest_judgements(judgements(spark)), (1, 10, 50))
    rows = {r.k: (r.n_judged, r.n_good, r.precision) for r in found.where("corpus = 'eng' AND decade = 1990").collect()}
    assert rows == {1: (1, 0, 0.0), 10: (2, 1, 0.5), 50: (3, 2, 2 / 3)}
    assert found.where("corpus = 'ger'").first().precision is None


def test_reports_leave_each_decade_together_and_in_rank_order(spark):
    rows = [("eng", 1900 + 10 * (i % 7), i // 7 + 1, f"w{i}", "x", 1.0) for i in range(700)]
    report = ordered_report(spark.createDataFrame(rows, RANKED).repartition(9))
    seen = [(r.decade, r.rank) for r in report.collect()]
    starts = [i for i, (_, rank) in enumerate(seen) if rank == 1]
    assert len(starts) == 7
    for at in starts:
        assert seen[at : at + 100] == [(seen[at][0], rank) for rank in range(1, 101)]


def test_a_thousand_best_pairs(spark):
    rows = [("eng", 1990, 0, f"w{i:04}", "x", float(i // 2)) for i in range(1500)]
    best = top_k(spark.createDataFrame(rows, RANKED).drop("rank"), 1000).collect()
    assert sorted(r.rank for r in best) == list(range(1, 1001))
    order = sorted(best, key=lambda r: r.rank)
    assert [(r.llr, r.w1) for r in order] == sorted(((v[5], v[3]) for v in rows), key=lambda x: (-x[0], x[1]))[:1000]


def test_pairs_in_both_orders(spark):
    rows = [("eng", 1990, "a", "b", 9, 8, 3, 99, 7.0), ("eng", 1990, "b", "a", 8, 9, 2, 99, 1.0), ("eng", 1980, "b", "a", 8, 9, 2, 99, 1.0), ("eng", 1990, "c", "c", 5, 5, 2, 99, 1.0)]
    scored = spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, c1 long, c2 long, c12 long, n long, llr double")
    [row] = [r for r in symmetric_pairs(scored).collect() if "c" not in r]
    assert row.decade == 1990 and {"a", "b"} <= set(row)
