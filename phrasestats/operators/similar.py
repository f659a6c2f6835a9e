"""A thesaurus from pairs: words that keep the same company."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.session import stage_result, stage_table

#: Score above which a pair is significant at 0.1%.
SIGNIFICANT = 10.83
#: Words of a block, on average.
BLOCK = 300_000
#: Blocks at least, so that there is work for many tasks.
LEAST_BLOCKS = 4
#: Words of contexts that are counted at once.
CHUNK = 4_000_000


def word_contexts(scored: DataFrame, least_llr: float = SIGNIFICANT) -> DataFrame:
    """(corpus, word, side, other): the words that stand significantly often after or before a word.

    Pairs that are rarer than chance score high too and are left out.
    """
    expected = F.col("c1").cast("double") * F.col("c2") / F.col("n")
    pairs = scored.where((F.col("llr") >= least_llr) & (F.col("c12") > expected))
    after = pairs.select("corpus", F.col("w1").alias("word"), F.lit("followed by").alias("side"), F.col("w2").alias("other"))
    before = pairs.select("corpus", F.col("w2").alias("word"), F.lit("preceded by").alias("side"), F.col("w1").alias("other"))
    return after.unionByName(before)


def _numbered_words(contexts: DataFrame) -> DataFrame:
    """(corpus, word, number): each word with its place in the order of all words."""
    words = contexts.select("corpus", "word").distinct().orderBy("corpus", "word")
    placed = stage_table(words.withColumn("_id", F.monotonically_increasing_id()), "ordered-words")
    # The id holds the number of the partition, and the place in it in the lower 33 bits.
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return stage_table(placed.join(F.broadcast(starts), "_part").select("corpus", "word", number.alias("number")), "numbered-words")


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Contexts and words of a block, ordered by context and word."""
    lists = table.column("entries").combine_chunks()
    both = np.sort(lists.flatten().to_numpy(zero_copy_only=False))
    return both >> 32, both & 0xFFFFFFFF


def _table(found: list[tuple]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (int, int, int, float)]
    return pa.table(dict(zip(("number", "other", "n_shared", "similarity"), columns)))


def _closest(left: pa.Table, right: pa.Table, k: int, least_shared: int) -> pa.Table:
    """For each word of the left block, the ``k`` words of the right block with the most contexts in common."""
    if not (len(left) and len(right)):  # a block without words has no columns either
        return _table([])
    context, word = _entries(right)
    others, place = np.unique(word, return_inverse=True)
    n_others = np.bincount(place, minlength=len(others))
    contexts, first = np.unique(context, return_index=True)
    ends = np.append(first[1:], len(context))
    context, word = _entries(left)
    order = np.argsort(word, kind="stable")
    words, start, n_words = np.unique(word[order], return_index=True, return_counts=True)
    found = []
    for own, a, n in zip(words, start, n_words):
        wanted = context[order[a : a + n]]
        at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
        at = at[contexts[at] == wanted]
        if len(at) < least_shared:
            continue
        total = np.cumsum(ends[at] - first[at])
        shared = np.zeros(len(others), np.int64)
        for some in np.split(at, np.searchsorted(total, np.arange(CHUNK, total[-1], CHUNK))):
            if len(some):
                shared += np.bincount(np.concatenate([place[first[i] : ends[i]] for i in some]), minlength=len(others))
        near = np.flatnonzero(shared >= least_shared)
        near = near[others[near] != own]
        if len(near) > k:
            near = near[shared[near] >= np.partition(shared[near], -k)[-k]]
        n_shared = shared[near]
        similarity = n_shared / (n + n_others[near] - n_shared)
        best = np.lexsort((near, -similarity, -n_shared))[:k]
        found.append((np.full(len(best), own), others[near[best]], n_shared[best], similarity[best]))
    return _table(found)


def closest_words(contexts: DataFrame, words: DataFrame, k: int, least_shared: int, block: int = BLOCK) -> DataFrame:
    """(number, other, n_shared, similarity): candidates for the ``k`` most similar words of each word.

    A common context has a great many pairs of words, so pairs are never
    written or shuffled.  Words are dealt into blocks, each two blocks meet in
    one task, and only the best ``k`` words of each block leave it.
    """
    other = words.select("corpus", F.col("word").alias("other"), F.col("number").alias("_other"))
    context = F.col("_other") * 2 + (F.col("side") == "followed by").cast("int")
    blocks = max(LEAST_BLOCKS, -(-words.count() // block))
    packed = (
        contexts.join(words, ["corpus", "word"])
        .join(other, ["corpus", "other"])
        .groupBy((F.col("number") % blocks).alias("own"), (F.col("_other") % 64).alias("part"))
        .agg(F.collect_list(F.shiftleft(context, 32).bitwiseOR(F.col("number"))).alias("entries"))
    )
    packed = stage_table(packed, "word-blocks")
    # The two sides must not share a column, or one of them loses it: hence the new alias.
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = packed.select(F.col("own").cast("int").alias("a"), every.alias("b"), "entries")
    right = packed.select(every.alias("a"), F.col("own").cast("int").alias("b"), F.col("entries").alias("entries"))

    schema = "number bigint, other bigint, n_shared bigint, similarity double"
    met = left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
    return met.applyInArrow(lambda x, y: _closest(x, y, k, least_shared), schema)


def similar_words(scored: DataFrame, k: int = 10, least_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """For each word, the ``k`` words with the most contexts in common.

    ``similarity`` is the share of common contexts among those that at least
    one of the two words has.  Order: common contexts, similarity, word.
    """
    contexts = word_contexts(scored)

    def ranked() -> DataFrame:
        words = _numbered_words(contexts)
        # Numbers are in the order of the words.
        order = Window.partitionBy("number").orderBy(F.desc("n_shared"), F.desc("similarity"), "other")
        best = closest_words(contexts, words, k, least_shared, block).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        other = words.select(F.col("number").alias("other"), F.col("word").alias("similar_word"))
        return best.join(words, "number").join(other, "other").select("corpus", "word", "rank", "similar_word", "n_shared", "similarity")

    return stage_result(scored.sparkSession, ranked, "similar-words")
