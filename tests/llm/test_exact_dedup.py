import hashlib
import re

from small_texts import texts_of
from phrasestats.llm import exact_dedup
from phrasestats.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def expected(texts):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    return {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in norm.items()
    }


def check(docs):
    want = expected(texts_of(docs))
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(want)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_matches_grouping_by_text(documents):
    check(documents)


def test_odd_texts_and_clashing_columns(odd_docs):
    check(odd_docs)


def test_saturated_filter_misses_nothing(documents, monkeypatch):
    from phrasestats.llm import exact_dedup

    small = exact_dedup.repeated_filter
    monkeypatch.setattr(exact_dedup, "repeated_filter", lambda hashes: small(hashes, max_bits=1 << 8))
    check(documents)


def test_no_rows(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0


def test_documents_without_some_ids(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (2, "b", 1), (None, "c", 0)], "doc_id long, text string, _x int")
    dropped = spark.createDataFrame([(2,), (7,), (None,)], "doc_id long")
    left = exact_dedup.without_ids(docs, dropped)
    assert left.columns == docs.columns and {r.text for r in left.collect()} == {"a", "c"}
    assert exact_dedup.without_ids(docs, dropped.limit(0)).count() == 4
