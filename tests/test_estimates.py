from pyspark.sql import functions as F

from phrasestats import runs


def test_vocabulary_estimates_within_bounds(spark, small_dir):
    est = runs.approx_vocabulary_size(spark, small_dir)
    words = runs.unigram_counts(spark, small_dir).groupBy("corpus", "decade").agg(F.count("*").alias("w"))
    pairs = runs.bigram_counts(spark, small_dir).groupBy("corpus", "decade").agg(F.count("*").alias("p"))
    rows = est.join(words, ["corpus", "decade"], "left").join(pairs, ["corpus", "decade"], "left").fillna(0).collect()
    assert len(rows) == runs.decade_totals(spark, small_dir).count()
    for r in rows:
        for approx, exact in ((r.words_approx, r.w), (r.pairs_approx, r.p)):
            assert abs(approx - exact) <= 0.15 * exact


def test_heavy_pairs_meet_the_error_bounds(spark, small_dir):
    kept = runs.filter_stop_bigrams(spark, small_dir).where(F.col("match_count") > 0)
    exact = kept.groupBy("corpus", "decade", "w1", "w2").agg(F.sum("match_count").alias("c"))
    totals = kept.groupBy("corpus", "decade").agg(F.sum("match_count").alias("t"))
    truth = exact.join(totals, ["corpus", "decade"])
    got = runs.approx_heavy_bigrams(spark, small_dir)
    both = truth.join(got, ["corpus", "decade", "w1", "w2"], "left")
    assert both.where((F.col("c") >= 0.001 * F.col("t")) & F.col("c_est").isNull()).count() == 0
    assert both.where((F.col("c") < 0.0005 * F.col("t")) & F.col("c_est").isNotNull()).count() == 0
    assert both.where(F.abs(F.col("c_est") - F.col("c")) > 0.0005 * F.col("t")).count() == 0


def test_quantiles_are_scores_of_the_group_at_the_right_rank(spark, small_dir):
    scored = runs.score_llr(spark, small_dir).select("corpus", "decade", "llr")
    qs = runs.approx_llr_quantiles(spark, small_dir)
    joined = qs.join(scored, ["corpus", "decade"]).groupBy("corpus", "decade", "p", "llr_q").agg(
        F.avg((F.col("llr") <= F.col("llr_q")).cast("double")).alias("frac"),
        F.max((F.col("llr") == F.col("llr_q")).cast("int")).alias("is_score"),
        F.count("*").alias("n"),
    )
    for r in joined.collect():
        assert r.is_score == 1
        assert r.n == 1 or abs(r.frac - r.p) <= 0.01 or r.n < 100


def test_classifier_gives_every_pair_a_probability(spark, small_dir):
    out = runs.collocation_classifier(spark, small_dir)
    pairs = runs.collocations_all_years(spark, small_dir)
    assert out.count() >= pairs.count()
    assert out.where((F.col("p_good") < 0) | (F.col("p_good") > 1) | F.col("p_good").isNull()).count() == 0


def test_sampled_ranking_keeps_its_fraction(spark, small_dir):
    out = runs.sampled_collocations(spark, small_dir)
    assert out.where(F.col("fraction") != 0.25).count() == 0
