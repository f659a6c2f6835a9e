import re
import string

import pyarrow.parquet as pq
import pytest
from phrasestats.llm.phrase_index import build_index, contamination, find_phrases
from small_texts import texts_of

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, size=13):
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1) if n else ():
            windows.setdefault(tuple(own[i : i + n]), set()).add(str(item))
    result = {}
    for doc, text in texts_of(docs).items():
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if items_here := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        result[doc] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return result


def check(docs, items):
    want = expected(docs, [tuple(r) for r in items.select("item_id", "text").collect()])
    rows = contamination(docs, items).collect()
    assert len(rows) == len(want)
    assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in rows} == want
    return sum(w[3] for w in want.values())


def test_matches_sliding_windows(spark, documents, data_root):
    assert check(documents, spark.read.parquet(f"{data_root}/odd/benchmark.parquet")) > 0


def test_odd_texts(spark, odd_docs):
    items = [(1, "one TWO, three four"), (2, "word " * 20), (3, None), (4, "..."), (5, "same line other"), (5, "a")]
    assert check(odd_docs, spark.createDataFrame(items, "item_id bigint, text string")) > 0


def test_null_and_repeated_ids(spark):
    docs = [(None, "one two"), (None, "three"), (4, "one six"), (4, "one six"), (5, "two")]
    items = [(None, "one"), (None, "six"), (7, "six")]
    rows = contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    found = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r.n_items, r.items) for r in rows.collect()))
    assert found == [(0, 1, 0, 0, []), (0, 2, 1, 1, []), (4, 2, 2, 2, ["7"]), (4, 2, 2, 2, ["7"]), (5, 1, 0, 0, [])]
    # A block in which no item has an id.
    unnamed = spark.createDataFrame(items[:2], "item_id string, text string")
    assert contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), unnamed).where("contaminated").count() == 3


def test_no_rows(no_docs, odd_docs):
    items = no_docs.selectExpr("doc_id as item_id", "text")
    assert contamination(no_docs, items).count() == 0
    assert contamination(odd_docs, items).where("n_hit > 0").count() == 0


def test_index_is_read_a_few_segments_at_a_time(spark):
    """However many texts a task has, a row group of its index stays small."""
    index = build_index(spark.range(0, 24, 1, 1).selectExpr("id AS doc_id", "repeat('some words ', 90000) AS text"))
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in groups for i in range(m.num_row_groups)]
    assert index.selectExpr("sum(size(doc_ids))").first()[0] == 24
    assert len(sizes) > 1 and max(sizes) < 12 << 20


@pytest.mark.parametrize("block_chars", [4_000_000, 10])
def test_proximity(spark, block_chars):
    docs = spark.createDataFrame([(1, "x the quick old brown fox jumps"), (2, "quick the fox"), (3, "the quick brown fox")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "the quick brown fox"), ("b", "jumps")], "item_id string, text string")
    found = lambda slop: sorted(tuple(r)[:2] for r in find_phrases(build_index(docs), items, slop=slop, block_chars=block_chars).collect())
    assert found(0) == [(1, "b"), (3, "a")]
    assert found(1) == [(1, "a"), (1, "b"), (3, "a")]
