"""A probability that a scored pair is a good collocation, learnt from reviewer verdicts.

Features use only the pair's counts, its score and its corpus: log counts,
pointwise mutual information, the log score and a one-hot corpus.  The
model is Spark ML logistic regression: the labelled pairs are few, and
scoring every pair is a distributed column transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_c1", "log_c2", "log_c12", "log_n", "pmi", "log_llr"]


def pair_features(scored: DataFrame) -> DataFrame:
    """Numeric features of each (corpus, w1, w2) from c1, c2, c12, n and llr."""
    def pos(c: str) -> F.Column:
        return F.greatest(F.col(c).cast("double"), F.lit(1.0))

    return scored.withColumns(
        {
            "log_c1": F.ln(pos("c1")),
            "log_c2": F.ln(pos("c2")),
            "log_c12": F.ln(pos("c12")),
            "log_n": F.ln(pos("n")),
            "pmi": F.ln(pos("c12")) + F.ln(pos("n")) - F.ln(pos("c1")) - F.ln(pos("c2")),
            "log_llr": F.log1p(F.greatest(F.col("llr"), F.lit(0.0))),
        }
    )


def in_training_half(seed: int = 7) -> F.Column:
    """A fixed pseudo-random half of the pairs, chosen by a hash of the pair key."""
    return F.pmod(F.xxhash64(F.lit(seed), "corpus", "w1", "w2"), F.lit(2)) == 0


def train_and_score(scored: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Fit on the labelled pairs of the training half; give every pair p_good.

    ``labels`` has (corpus, w1, w2, good) with good not null.  The other
    half of the labelled pairs is left out of training for evaluation.
    """
    feats = pair_features(scored)
    train = (
        feats.join(labels.select("corpus", "w1", "w2", F.col("good").cast("double").alias("label")),
                   ["corpus", "w1", "w2"])
        .where(in_training_half(seed))
    )
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="corpus", outputCol="_ci", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_ci"], outputCols=["_co"], handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_nums", withMean=True),
            VectorAssembler(inputCols=["_nums", "_co"], outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.05),
        ]
    ).fit(train)
    return model.transform(feats).select(
        "corpus", "w1", "w2", "llr", vector_to_array("probability")[1].alias("p_good")
    )
