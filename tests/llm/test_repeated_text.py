import random
from collections import Counter

import pytest
from phrasestats.llm import repeated_text
from phrasestats.llm.repeated_text import remove_repeated_text
from small_texts import texts_of


def expected(texts, length=200):
    seen, result = Counter(), {}
    for text in texts.values():
        seen.update(text[i : i + length] for i in range(len(text) - length + 1))
    for doc, text in texts.items():
        covered = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans = sum(covered[i] and not (i and covered[i - 1]) for i in range(len(text)))
        result[doc] = (bytes(b for b, c in zip(text, covered) if not c), len(text), sum(covered), spans)
    return result


def check(docs):
    want = expected({i: t.encode() for i, t in texts_of(docs).items()})
    rows = remove_repeated_text(docs).collect()
    assert len(rows) == len(want)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows}
    assert [i for i in want if got[i] != want[i]] == []
    return sum(w[3] for w in want.values())


def test_matches_counting_every_string(spark, data_root):
    assert check(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")) > 0


def test_odd_texts(odd_docs):
    assert check(odd_docs) > 0


@pytest.mark.parametrize("chunk", [1 << 21, 700])
def test_edges_periods_and_partners(spark, chunk, monkeypatch):
    """Passages with different neighbours, strings that repeat within one text, and lengths about 200."""
    monkeypatch.setattr(repeated_text, "CHUNK", chunk)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcd \n", k=n))
    passage = noise(500)
    texts = [noise(rng.randrange(400)) + passage[(a := rng.randrange(200)) : a + rng.randrange(180, 320)] + noise(rng.randrange(300)) for _ in range(40)]
    texts += ["ab" * 101, "ab" * 100, "x" * 200, "x" * 201, "y" * 199 + "z" + "y" * 199, noise(7) * 40, passage[:200], passage[:199], noise(1500)]
    assert check(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)) > 0


def test_no_rows(no_docs):
    assert remove_repeated_text(no_docs).count() == 0
