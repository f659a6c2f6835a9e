"""How common chosen phrases were from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.session import stage_table


def phrase_frequency_by_year(records: DataFrame, phrases: DataFrame, span: int = 3) -> DataFrame:
    """Each phrase's share of all word pairs in every year of its corpus, and a moving average.

    ``records`` are typed records, of which those with two words count;
    ``phrases`` (corpus, w1, w2) may repeat and are matched letter by letter.
    A year in which the corpus has pairs but not the phrase has a count of 0.
    ``share`` is null if the year's counts add up to 0.  ``smoothed`` is the
    mean of the shares known within ``span`` years either way.

    The records are read once: each task adds up the counts of each phrase and
    those of all other pairs together, so few rows are shuffled.
    """
    phrase = ["corpus", "w1", "w2"]
    phrases = phrases.select(phrase).distinct()
    pairs = records.where("arity = 2").select(*phrase, "year", "match_count")
    wanted = F.col("_wanted").isNotNull()
    sums = (
        pairs.join(phrases.withColumn("_wanted", F.lit(True)), phrase, "left")
        .groupBy("corpus", "year", F.when(wanted, F.col("w1")).alias("w1"), F.when(wanted, F.col("w2")).alias("w2"))
        .agg(F.sum("match_count").alias("match_count"))
    )
    sums = stage_table(sums, "phrase-years")
    totals = sums.groupBy("corpus", "year").agg(F.sum("match_count").alias("total"))
    near = Window.partitionBy(*phrase).orderBy(F.col("year").cast("bigint")).rangeBetween(-span, span)
    return (
        phrases.join(totals, "corpus")
        .join(sums, [*phrase, "year"], "left")
        .select(*phrase, "year", F.coalesce("match_count", F.lit(0)).alias("match_count"), "total")
        .withColumn("share", F.when(F.col("total") != 0, F.col("match_count") / F.col("total")))
        .withColumn("smoothed", F.avg("share").over(near))
    )
