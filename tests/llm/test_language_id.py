import numpy as np
import pytest
from phrasestats.llm.language_id import fit_language_model, forward_backward, keep_recognized, predict_languages
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.where("doc_id % 4 != 0"), texts_per_language=60)


def test_held_out_accuracy(documents, model):
    rows = predict_languages(documents, model).join(documents.select("doc_id", "lang"), "doc_id")
    rows = rows.where("doc_id % 4 = 0 and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_switching_text_is_labelled_word_by_word(documents, model):
    parts = {r.lang: r.text for r in documents.where("length(text) between 300 and 900").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    labels = [lang for _, lang in model.label_words(parts["en"] + " " + parts["de"])]
    half = len(labels) // 4
    assert labels[:half].count("en") > 0.9 * half and labels[-half:].count("de") > 0.9 * half


def test_odd_texts(odd_docs, model):
    rows = {r.doc_id: r for r in predict_languages(odd_docs, model).collect()}
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for i, row in rows.items():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")), i
    kept = keep_recognized(odd_docs, model, min_score=0.5)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.lang_pred != "und" and r.score >= 0.5}


def test_nothing_to_learn_from(no_docs, odd_docs):
    rows = predict_languages(odd_docs, fit_language_model(no_docs)).collect()
    assert {r.lang_pred for r in rows} == {"und"}
    assert predict_languages(no_docs, fit_language_model(no_docs)).count() == 0


def test_copies_take_no_places_in_the_sample(documents):
    once = fit_language_model(documents, texts_per_language=10, rounds=2)
    often = fit_language_model(documents.union(documents).union(documents), texts_per_language=10, rounds=2)
    assert once.index == often.index and np.array_equal(once.weights, often.weights)


@pytest.mark.parametrize("min_score", [0.0, 0.5])
def test_texts_with_letters_stay_if_no_language_is_known(no_docs, odd_docs, min_score):
    kept = keep_recognized(odd_docs, fit_language_model(no_docs), min_score)
    want = {r.doc_id for r in odd_docs.collect() if any(c.isalpha() for c in r.text or "")}
    assert {r.doc_id for r in kept.collect()} == want


def test_forward_backward_sums_over_all_labelings():
    rng = np.random.default_rng(1)
    scores, moves, numbers = rng.normal(size=(5, 3)), rng.normal(size=(3, 3)), np.array([4, 0, 2, 2, 1])
    want, pairs = np.zeros((5, 3)), np.zeros((3, 3))
    labelings = np.array(np.meshgrid(*[range(3)] * 3, indexing="ij")).reshape(3, -1).T
    for begin, n in ((0, 3), (3, 2)):
        paths = np.unique(labelings[:, :n], axis=0)
        own = np.array([np.exp(sum(scores[numbers[begin + t], p[t]] for t in range(n)) + sum(moves[p[t], p[t + 1]] for t in range(n - 1))) for p in paths])
        for p, weight in zip(paths, own / own.sum()):
            for t in range(n):
                want[begin + t, p[t]] += weight
                if t:
                    pairs[p[t - 1], p[t]] += weight
    each, got = np.zeros((5, 3)), np.zeros((3, 3))
    total = forward_backward(scores, numbers, np.ones(5, bool), np.array([0, 3, 3, 5]), moves, each, got)
    assert np.allclose(each, want, atol=1e-5) and np.allclose(got, pairs, atol=1e-5)
    assert np.allclose(total, [want[:3].sum(0), [0, 0, 0], want[3:].sum(0)], atol=1e-5)
