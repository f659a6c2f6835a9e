import string

from small_texts import texts_of
from phrasestats.llm.line_dedup import drop_shared_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def check(docs, min_docs):
    texts = texts_of(docs)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    seen = {}
    for i, t in texts.items():
        for k in {key(x) for x in t.split("\n")} - {""}:
            seen[k] = seen.get(k, 0) + 1
    want = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if seen.get(key(x), 0) < min_docs]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    rows = drop_shared_lines(docs, min_docs=min_docs).collect()
    assert len(rows) == len(want)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == want
    return sum(w[2] for w in want.values())


def test_matches_counting_lines(documents):
    assert check(documents, 10) > 0


def test_odd_texts_and_clashing_columns(odd_docs):
    assert check(odd_docs, 2) > 0


def test_no_rows(no_docs):
    assert drop_shared_lines(no_docs).count() == 0


def test_repeated_and_null_ids(spark):
    rows = [(1, "a\nshared\nb"), (1, "a\nshared\nb"), (1, "shared\nc"), (None, "d\nshared"), (None, "e"), (None, None)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=3).collect()
    assert sorted((str(r.doc_id), r.text, r.n_dropped) for r in found) == [
        ("1", "a\nb", 1), ("1", "a\nb", 1), ("1", "c", 1), ("None", "", 0), ("None", "d", 1), ("None", "e", 0),
    ]
