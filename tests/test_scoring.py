import math

import pytest
from pyspark.sql import functions as F

from phrasestats.functions.scoring import counts_are_consistent, llr

# (c1, c2, c12, n) -> expected score
GOLDEN = [
    ((100, 200, 50, 10000), 267.5407003243481),
    ((100, 100, 1, 10000), -4.547473508864641e-13),
    ((100, 100, 0, 10000), 0.0),
    ((200, 100, 50, 10000), 267.54070032434856),
    ((1000, 1000, 1, 10000), 211.0272408415767),
    ((10, 10, 10, 10000), 158.14510224464175),
    ((5, 5, 5, 5), 0.0),
    ((10, 200, 50, 10000), 0.0),
    ((80, 80, 10, 100), 0.0),
    ((4000000000, 4000000000, 1000000000, 100000000000), 2390475086.5738525),
]


def _scores(spark, cases):
    df = spark.createDataFrame([c for c, _ in cases], "c1 bigint, c2 bigint, c12 bigint, n bigint")
    return [r[0] for r in df.select(llr("c1", "c2", "c12", "n")).collect()]


def test_golden_scores(spark):
    for (case, expected), got in zip(GOLDEN, _scores(spark, GOLDEN)):
        assert math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-9), case


def test_swapping_word_counts_keeps_score(spark):
    cases = [((c1, c2, c12, n), 0) for c1, c2, c12, n in [(30, 70, 5, 1000), (7, 900, 3, 50000)]]
    swapped = [((c2, c1, c12, n), 0) for (c1, c2, c12, n), _ in cases]
    for a, b in zip(_scores(spark, cases), _scores(spark, swapped)):
        assert math.isclose(a, b, rel_tol=1e-9)


def test_scaling_counts_scales_score(spark):
    base = [((30, 70, 5, 1000), 0)]
    scaled = [((300, 700, 50, 10000), 0)]
    assert math.isclose(_scores(spark, scaled)[0], 10 * _scores(spark, base)[0], rel_tol=1e-9)


@pytest.mark.parametrize(
    "counts,valid",
    [((100, 200, 50, 10000), True), ((100, 100, 0, 10000), False), ((10, 200, 50, 10000), False),
     ((80, 80, 10, 100), False), ((0, 5, 1, 10), False)],
)
def test_consistency_flag(spark, counts, valid):
    df = spark.createDataFrame([counts], "c1 bigint, c2 bigint, c12 bigint, n bigint")
    assert df.select(counts_are_consistent("c1", "c2", "c12", "n")).first()[0] is valid
    assert df.select(F.lit(1)).count() == 1
