"""Whitening and vector codes against plain versions that hold all vectors."""

import hashlib

import numpy as np
import pytest
from phrasestats.llm.vector_codes import vector_codes
from phrasestats.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, z string, n string, weight int"


def table(spark, vectors, ids=None, labels=None):
    ids = ids if ids is not None else range(len(vectors))
    labels = labels if labels is not None else [i % 3 for i in range(len(vectors))]
    return spark.createDataFrame([(i, v, k, "x", "z", "n", 7) for i, v, k in zip(ids, vectors, labels)], SCHEMA)


def made_up_vectors(n=700, size=16, seed=3):
    """Clustered vectors; a third of them are copies of one, and some can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, size))
    found = (centres[rng.integers(0, 9, n)] + rng.normal(scale=0.2, size=(n, size))).astype(np.float32)
    found[rng.random(n) < 0.33] = found[0]
    vectors = [v.tolist() for v in found]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [None] * size, [float("nan")] * size, [float("-inf")] * size
    return vectors


def whole(vectors, scale, shift=0):
    kept = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()]
    return kept, np.floor(np.array([vectors[i] for i in kept], np.float32).astype(float) * scale).astype(np.int64) + shift


def test_whitening_matches_all_vectors_at_once(spark):
    vectors = made_up_vectors()
    kept, x = whole(vectors, 1024, 100_000)
    rows = {r.vec_id: r for r in whiten(table(spark, vectors), 1024, 100_000).collect()}
    assert sorted(rows) == kept
    z = np.array([rows[i].z for i in kept])
    centred = x - x.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(z) - np.abs(want)).max() < 1e-8
    assert np.allclose(rows[0].explained, values[::-1][:8] / values.sum())
    assert np.allclose(z.T @ z / len(x), np.eye(8), atol=1e-9) and rows[0].identity_error < 1e-9
    total = x.sum(0).tolist()
    for i, v in zip(kept, x.tolist()):
        assert int(rows[i].deviation) == sum((len(x) * a - s) ** 2 for a, s in zip(v, total))


def test_whitening_can_count_each_distinct_vector_once(spark):
    vectors = made_up_vectors()
    _, x = whole(vectors, 1024)
    row = whiten(table(spark, vectors), 1024, weighted=False).first()
    assert row.n == len(np.unique(x, axis=0)) < len(x)


def test_whitening_of_odd_tables(spark):
    assert whiten(table(spark, [None]), 1024).collect() == []
    same = whiten(table(spark, [[1.0, 2.0]] * 3, ids=[4, 4, None]), 1024).collect()
    assert len(same) == 3 and all(r.z == [0.0, 0.0] and r.deviation == 0 and r.identity_error == 1 for r in same)
    with pytest.raises(Exception, match="must have"):
        whiten(table(spark, [[1.0, 2.0], [1.0]]), 1024).collect()


def plain_codes(x, n_parts, n_entries, rounds):
    parts = x.reshape(len(x), n_parts, -1)
    books = parts[:n_entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        squared = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squared.argmin(-1)
        if turn == rounds:
            return codes, squared.min(-1).sum(-1), books
        for p in range(n_parts):
            for k in range(books.shape[1]):
                own = parts[codes[:, p] == k, p]
                if len(own):
                    books[p, k] = own.sum(0) // len(own)


@pytest.mark.parametrize("scale, seed", [(4096, 3), (4096, 4), (2, 5), (1, 6)])
def test_codes_match_a_search_of_all_entries(spark, scale, seed):
    """Small scales make many ties and empty codebook entries."""
    vectors = made_up_vectors(seed=seed)
    kept, x = whole(vectors, scale)
    labels = [None if i % 4 == 0 else i % 4 for i in range(len(vectors))]
    rows = {r.vec_id: r for r in vector_codes(table(spark, vectors, labels=labels), scale).collect()}
    codes, errors, books = plain_codes(x, 8, 16, 6)
    assert sorted(rows) == kept
    for i, code, error in zip(kept, codes, errors):
        assert list(rows[i].code) == code.tolist() and rows[i].error == error
        assert rows[i].label_error == sum(e for j, e in zip(kept, errors) if labels[j] == labels[i])
    text = ",".join(map(str, books.reshape(-1).tolist()))
    assert rows[kept[0]].codebooks_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_codes_of_odd_tables(spark):
    assert vector_codes(table(spark, [None])).collect() == []
    few = vector_codes(table(spark, [[0.5] * 8, [0.5] * 8, [0.25] * 8], ids=[1, 1, None])).collect()
    assert len(few) == 3 and all(r.error == 0 for r in few)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(table(spark, [[1.0] * 9]))
