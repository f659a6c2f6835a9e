"""Reviewer judgements of pairs: current verdicts and tallies over a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.text import fold_case, strip_padding

PAIR_KEY = ["corpus", "w1", "w2"]


def verdict_flag(verdict) -> F.Column:
    """'good' -> true, 'bad' -> false, anything else or null -> null (case and padding ignored)."""
    v = fold_case(strip_padding(verdict))
    return F.when(v == "good", F.lit(True)).when(v == "bad", F.lit(False))


def latest_judgements(judged: DataFrame) -> DataFrame:
    """One current verdict per pair (latest judged_at, then judgement_id) and a disagreement flag."""
    flagged = judged.withColumn("_good", verdict_flag("verdict"))
    return flagged.groupBy(*PAIR_KEY).agg(
        F.max(F.struct("judged_at", "judgement_id", "_good")).getField("_good").alias("good"),
        F.count(F.lit(1)).alias("n_judgements"),
        (F.max(F.col("_good").cast("int")).eqNullSafe(1) & F.min(F.col("_good").cast("int")).eqNullSafe(0)).alias(
            "disagree"
        ),
    )


def _with_verdicts(ranked: DataFrame, latest: DataFrame) -> DataFrame:
    return ranked.join(latest.select(*PAIR_KEY, "good"), PAIR_KEY, "left")


def review_collocations(ranked: DataFrame, latest: DataFrame, by: Sequence[str] = ("corpus", "decade")) -> DataFrame:
    """Per group of the ranking: pairs judged good, judged bad and not judged."""
    return (
        _with_verdicts(ranked, latest)
        .groupBy(*by)
        .agg(
            F.count_if(F.col("good")).alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
            F.count_if(F.col("good").isNull()).alias("n_unjudged"),
        )
    )


def judged_precision_at_k(
    ranked: DataFrame,
    latest: DataFrame,
    ks: Sequence[int] = (10, 50, 100),
    by: Sequence[str] = ("corpus", "decade"),
) -> DataFrame:
    """Share of judged pairs that are good among the top k, for each k."""
    cutoffs = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    rows = _with_verdicts(ranked, latest).select("*", cutoffs).where(F.col("rank") <= F.col("k"))
    out = rows.groupBy(*by, "k").agg(
        F.count_if(F.col("good").isNotNull()).alias("n_judged"),
        F.count_if(F.col("good")).alias("n_good"),
    )
    return out.select(
        *by,
        F.col("k").cast("int").alias("k"),
        "n_judged",
        "n_good",
        F.when(F.col("n_judged") > 0, F.col("n_good") / F.col("n_judged")).alias("precision"),
    )
