"""Similar words, measures of pairs and the concordance, on made-up pairs and pages."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from phrasestats import runs
from phrasestats.operators.measures import auc, compare_pair_measures, pair_measures
from phrasestats.operators.similar import LEAST_BLOCKS, _numbered_words, closest_words, similar_words, word_contexts

SCORED = "corpus string, w1 string, w2 string, c1 long, c2 long, c12 long, n long, llr double"


def test_words_with_shared_neighbours(spark):
    """Most words stand before 'of', so that one context has far more words than a block."""
    rng = random.Random(4)
    pairs = {(f"w{i}", "of") for i in range(90)} | {(f"w{rng.randrange(90)}", f"v{rng.randrange(12)}") for _ in range(400)}
    rows = [("eng", a, b, 10, 10, 5, 1000, 20.0) for a, b in sorted(pairs)]
    rows += [("ger", "w1", "of", 10, 10, 5, 1000, 20.0), ("eng", "w1", "weak", 10, 10, 5, 1000, 9.0)]
    rows += [("eng", "w1", "rare", 500, 500, 5, 1000, 99.0)]  # rarer than chance
    contexts = defaultdict(set)
    for a, b in pairs:
        contexts[a].add(("after", b))
        contexts[b].add(("before", a))
    want = defaultdict(list)
    for a, b in itertools.permutations(contexts, 2):
        n = len(contexts[a] & contexts[b])
        if n >= 2:
            want[a].append((-n, -n / len(contexts[a] | contexts[b]), b))
    want = {("eng", a, i + 1, b, -n, -s) for a, found in want.items() for i, (n, s, b) in enumerate(sorted(found)[:10])}
    scored = spark.createDataFrame(rows, SCORED)
    for block in (7, 500):
        assert {tuple(r) for r in similar_words(scored, block=block).collect()} == want


def test_a_common_context_makes_no_row_for_each_pair_of_its_words(spark):
    scored = spark.range(2000).selectExpr(
        "'eng' AS corpus", "'w' || id AS w1", "explode(array('of', 'in')) AS w2", "10L AS c1", "10L AS c2", "5L AS c12", "1000L AS n", "20D AS llr"
    )
    contexts = word_contexts(scored)
    assert closest_words(contexts, _numbered_words(contexts), 10, 2).count() <= 2002 * LEAST_BLOCKS * 10
    assert similar_words(scored).count() == 2000 * 10 + 2


def test_auc_is_that_of_all_combinations(spark):
    rng = random.Random(2)
    rows = [(g, float(rng.randrange(9)), rng.random() < 0.4) for g in "ab" for _ in range(60)] + [("c", 1.0, True)]
    found = {r.g: r for r in auc(spark.createDataFrame(rows, "g string, value double, good boolean"), ["g"]).collect()}
    for g in "ab":
        good, bad = ([v for k, v, x in rows if k == g and x is flag] for flag in (True, False))
        wins = [1.0 if a > b else 0.5 if a == b else 0.0 for a in good for b in bad]
        assert (found[g].n_good, found[g].n_bad) == (len(good), len(bad))
        assert found[g].auc == pytest.approx(sum(wins) / len(wins))
    assert found["c"].auc is None and found["c"].n_bad == 0


def test_measures_of_a_pair(spark):
    scored = spark.createDataFrame([("eng", "a", "b", 8, 4, 2, 64, 7.5), ("eng", "a", "c", 8, 0, 2, 64, 0.0)], SCORED)
    values = {r.measure: r.value for r in pair_measures(scored).collect()}
    assert values == pytest.approx({"count": 2, "llr": 7.5, "pmi": 2, "t_score": 1.5 / 2**0.5, "dice": 1 / 3})
    judged = spark.createDataFrame([("eng", "a", "b", True), ("eng", "A", "b", False)], "corpus string, w1 string, w2 string, good boolean")
    rows = compare_pair_measures(scored, judged).collect()
    assert len(rows) == 5 and all((r.n_good, r.n_bad, r.auc) == (1, 0, None) for r in rows)


def test_every_ranked_pair_is_found_as_often_as_it_was_counted(spark, small_dir):
    places = runs.collocation_concordance(spark, small_dir).groupBy("corpus", "decade", "rank").agg(F.count(F.lit(1)).alias("c12"))
    counted = runs.collocations_from_pages(spark, small_dir).select("corpus", "decade", "rank", "c12")
    assert counted.count() > 0 and places.exceptAll(counted).count() == 0 == counted.exceptAll(places).count()
