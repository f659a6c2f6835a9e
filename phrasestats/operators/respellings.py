"""Scored pairs that repeat another pair in a different spelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.functions.text import fold_case
from phrasestats.operators.counts import BY_DECADE
from phrasestats.operators.ranking import score_order

#: Hebrew letters that are written as one word with the word after them.
HEBREW_PREFIXES = "בהוכלמש"


def respelled_pairs(scored: DataFrame, by: Sequence[str] = BY_DECADE) -> DataFrame:
    """Pairs that another scored pair of the group has in other case or without a Hebrew prefix.

    ``kind`` 'case': all spellings that are equal in lower case repeat the best
    scored of them.  ``kind`` 'prefix': in corpus 'heb', the first word is the
    other pair's with one more letter of :data:`HEBREW_PREFIXES` in front.
    """
    pairs = scored.select(*by, "w1", "w2", "llr")
    columns = [*by, "w1", "w2", "kind", "llr", "other_w1", "other_w2", "other_llr"]

    spellings = Window.partitionBy(*by, fold_case("w1"), fold_case("w2")).orderBy(*score_order())
    best = F.first(F.struct("w1", "w2", "llr")).over(spellings)
    cases = (
        pairs.withColumns({"_place": F.row_number().over(spellings), "_best": best})
        .where("_place > 1")
        .withColumns({"kind": F.lit("case"), "other_w1": F.col("_best.w1"), "other_w2": F.col("_best.w2"), "other_llr": F.col("_best.llr")})
    )

    hebrew = pairs.where("corpus = 'heb'")
    bare = hebrew.select(*by, F.col("w1").alias("other_w1"), "w2", F.col("llr").alias("other_llr")).where("other_w1 != ''")
    prefixed = (
        hebrew.where(F.substring("w1", 1, 1).isin(*HEBREW_PREFIXES))
        .withColumn("other_w1", F.expr("substring(w1, 2)"))
        .join(bare, [*by, "other_w1", "w2"])
        .withColumns({"kind": F.lit("prefix"), "other_w2": F.col("w2")})
    )
    return cases.select(columns).unionByName(prefixed.select(columns))
