import random
import string
from itertools import combinations

import pytest
from phrasestats.llm.near_duplicates import near_duplicates
from small_texts import texts_of

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(texts, size=5):
    sets, holders = {}, {}
    for doc, text in texts.items():
        words = text.translate(LOWER).encode().split()
        own = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[doc] = own
        for x in own:
            holders.setdefault(x, set()).add(doc)
    root = {doc: doc for doc in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    pairs = {pair for docs in holders.values() if len(docs) > 1 for pair in combinations(sorted(docs), 2)}
    links = 0
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            links += 1
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}, links


def check(docs):
    want, links = expected(texts_of(docs))
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(want)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert {i: (got[i], w) for i, w in want.items() if got[i] != w} == {}
    return links


def test_matches_comparing_all_pairs(documents):
    assert check(documents) > 0


def test_odd_texts(odd_docs):
    assert check(odd_docs) > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_near_copies(spark, seed):
    """Copies of a few texts, and copies of copies, changed by more and less than the limit."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    common = [word() for _ in range(14)]
    texts = [[word() for _ in range(n)] for n in (6, 9, 20, 45, 63, 66, 130, 200, 400)]
    for _ in range(350):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(0, 2 + len(text) // 18)):
            text[rng.randrange(len(text))] = word()
        if rng.random() < 0.3:
            text = text[: rng.randrange(len(text) * 3 // 4, len(text)) + 1]
        if rng.random() < 0.2:
            text = text + common
        texts.append(text)
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert check(docs.repartition(3)) > 100


@pytest.mark.parametrize("n_words, added, replaced", [(7, 1, 0), (10, 2, 0), (11, 0, 1)])
def test_short_texts_at_the_limit(spark, n_words, added, replaced):
    """Pairs of short texts of which exactly 75% is in common, so few parts of their sets can agree."""
    rng = random.Random(n_words)
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=8))
    texts = []
    for _ in range(3000):
        text = [word() for _ in range(n_words)]
        texts += [text, text[: n_words - replaced] + [word() for _ in range(added + replaced)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert check(docs.repartition(3)) == 3000


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_null_and_repeated_ids(spark):
    long = [f"w{i}" for i in range(40)]
    near, other = " ".join(long[:38]), " ".join(f"v{i}" for i in range(30))
    long = " ".join(long)
    rows = [(3, long), (3, long), (2, near), (2, near), (None, near), (None, near), (None, other), (None, other), (9, None), (9, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found)
    assert got == [(0, 26, 0), (0, 26, 0), (0, 34, 2), (0, 34, 2), (2, 34, 2), (2, 34, 2), (3, 36, 2), (3, 36, 2), (9, 0, 9), (9, 0, 9)]


def test_one_id_for_different_texts(spark):
    texts = [" ".join(f"{x}{i}" for i in range(30)) for x in "ab"]
    rows = [(1, texts[0]), (2, texts[0]), (1, texts[1]), (3, texts[1])]
    with pytest.raises(Exception, match="different texts have the id 1"):
        near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
