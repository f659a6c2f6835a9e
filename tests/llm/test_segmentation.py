import os
import random

import numpy as np
import pytest
from phrasestats.llm.segmentation import Segmenter, decode, encode, log_probabilities, segmented
from small_texts import texts_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(MODEL)


def every_score(model, text):
    """Scores of all segmentations of a short text, best first."""
    known = {k: v for k, v in model.known.items() if v}
    scores = {len(text): [0.0]}
    for i in range(len(text) - 1, -1, -1):
        edges = [(j, known[text[i:j]][0]) for j in range(i + 1, len(text) + 1) if text[i:j] in known]
        if all(j != i + 1 for j, _ in edges):
            edges.append((i + 1, model.rare))
        scores[i] = [s + rest for j, s in edges for rest in scores[j]]
    return sorted(scores[0], reverse=True)


def test_n_best_match_all_segmentations(segmenter):
    import pyarrow as pa

    rng = random.Random(5)
    texts = ["".join(rng.choices("thean .\né☃", k=rng.randrange(1, 11))) for _ in range(150)]
    ids, offsets, ranked = segmenter.segment(pa.array(texts), 6)
    for i, text in enumerate(texts):
        want = every_score(segmenter, " " + text)[:6]
        assert [x["score"] for x in ranked[i]] == pytest.approx(want), text
        for option in ranked[i]:
            own = ids[offsets[i] : offsets[i + 1]].tolist()
            for change in sorted(option["changes"], key=lambda c: -c["at"]):
                own[change["at"] : change["at"] + change["size"]] = change["ids"]
            assert b"".join(segmenter.forms[x] for x in own).decode() == " " + text


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_round_trip(table, request):
    docs = request.getfixturevalue(table)
    rows = decode(encode(docs, MODEL), MODEL).collect()
    assert {r.doc_id: r.text for r in rows} == texts_of(docs)
    assert all(a.score >= b.score for r in rows for a, b in zip(r.ranked, r.ranked[1:]))


def test_scores_that_are_ranks_favour_whole_words(segmenter):
    [(_, ids)] = segmenter.best(" government", 1)
    assert segmenter.forms[ids[0]] == b" government"
    assert log_probabilities([-1.5, -2.5]) == [-1.5, -2.5]


def test_most_ids_are_those_of_the_library(segmenter, documents):
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    library, texts = SentencePieceProcessor(model_file=MODEL), [t for t in texts_of(documents).values() if t]
    ids, offsets, _ = segmenter.segment(pa.array(texts), 1)

    def ends(own):
        return set(zip(np.cumsum([len(segmenter.forms[i]) for i in own]).tolist(), own))

    pairs = [(ends(ids[a:b].tolist()), ends(library.encode(t))) for t, a, b in zip(texts, offsets, offsets[1:])]
    assert sum(len(a & b) for a, b in pairs) > 0.8 * sum(len(b) for _, b in pairs)


def test_long_parts_are_not_kept(segmenter):
    import pyarrow as pa

    segmenter.ids_limit = 1000
    for i in range(5):
        segmenter.segment(pa.array([chr(0x4E00 + i) * 3000]), 2)
        assert segmenter.n_ids() <= 1000 + 3 * 3001


def test_large_batches_are_segmented_in_small_parts(segmenter):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": list(range(30)), "text": ["a few words " * 10_000] * 30})
    found = list(segmented(segmenter, iter([batch]), 2))
    assert [i for part in found for i in part.column(0).to_pylist()] == list(range(30))
    assert max(part.num_rows for part in found) * 120_000 <= 1 << 20
