"""Mending split words and scoring pairs without their main book."""

import pytest
import regex

from line_tables import make_stops
from phrasestats.plans.books import single_book_collocations

PAGES = "page_id bigint, volume_id bigint, page_no int, text string, ocr_confidence double"
VOLUMES = "volume_id bigint, corpus string, pub_year int"

#: Made-up pages; the second corpus has words of its own.
TEXTS = [
    (1, "The gov-\nernment is well-\nknown. Also gov-\r\nernment, gov-\n ernment and gov-\n\nernment"),
    (1, 'Say "Government!" or un-\ncom-\nmon, uncom ncommon'),
    (1, "common"),
    (1, "café-\nteria 12-\nth x-\n9 --\nabc (CAFÉTERIA)"),
    (1, None),
    (1, ""),
    (2, "gov-\nernment wellknown re-\npeat repeat"),
    (None, "re-\npeat"),
    (9, "gov-\nernment"),
    (1, "-\na b-\nc bc-" + "x" * 5000 + "-" * 5000 + "\nz"),
]


def expected(pages, corpora):
    core = lambda token: regex.sub(r"^[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+$", "", token.lower())
    words = {(corpora[v], core(t)) for _, v, text in pages if text and v in corpora for t in regex.findall(r"[^ \t\n\r]+", text)}
    result = {}
    for page, volume, text in pages:
        breaks = list(regex.finditer(r"(?<=[\p{L}\p{M}])-\r?\n(?=\p{L})", text or ""))
        mended, n = text, 0
        for gap in reversed(breaks):
            before = regex.split(r"[ \t\n\r]", text[: gap.start()])[-1]
            after = regex.split(r"[ \t\n\r]", text[gap.end() :])[0]
            if volume in corpora and (corpora[volume], core(before + after)) in words:
                mended, n = mended[: gap.start()] + mended[gap.end() :], n + 1
        result[page] = (mended, len(breaks), n)
    return result


def test_scores_without_the_main_book(spark):
    texts = {
        1: "a b a b a b f g h the b",
        2: "a b c d e c d",
        3: "a b e e e e",
        4: "p q",  # the only book of its decade
        5: "c d c d",
    }
    pages = spark.createDataFrame([(v, v, 1, text, 0.5) for v, text in texts.items()], PAGES)
    volumes = spark.createDataFrame([(v, "eng-us", 1980 if v == 4 else 1990 + v) for v in texts], VOLUMES)
    stops = make_stops(spark, ["the"])
    found = {(r.w1, r.w2): r for r in single_book_collocations(pages, volumes, stops).collect()}
    assert {k: (r.n_volumes, r.top_volume_id, r.top_count) for k, r in found.items() if k in {("a", "b"), ("c", "d"), ("p", "q")}} == {
        ("a", "b"): (3, 1, 3),
        ("c", "d"): (2, 2, 2),  # two books have it twice
        ("p", "q"): (1, 4, 1),
    }
    for pair, row in found.items():
        others = pages.where(pages.volume_id != row.top_volume_id)
        if pair in {("a", "b"), ("c", "d")}:
            again = {(r.w1, r.w2): r.llr for r in single_book_collocations(others, volumes, stops).collect() if r.decade == row.decade}
            assert row.llr_without == pytest.approx(again[pair], abs=1e-9)
        if row.n_volumes == 1:
            assert row.llr_without == 0


def test_only_ranked_pairs_are_counted_again_by_book(spark):
    pages = spark.createDataFrame([(1, 1, 1, "a b c", 0.5)], PAGES)
    volumes = spark.createDataFrame([(1, "eng", 1994)], VOLUMES)
    plan = single_book_collocations(pages, volumes, make_stops(spark, ["the"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 3  # pairs once, words for each of a pair's two places
