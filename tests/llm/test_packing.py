import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from phrasestats.llm.packing import pack_documents, place_all
from small_texts import texts_of
from tokenizers import Tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def ids_of(text):
    return tokenizer().encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
@pytest.mark.parametrize("block_tokens", [1 << 23, 20_000])
def test_sequences_hold_every_document_whole(table, block_tokens, request):
    docs = request.getfixturevalue(table)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, TOKENIZER, 2, 1024, block_tokens=block_tokens).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    texts = texts_of(docs)
    assert set(documents) == set(texts)
    total = 0
    for doc_id, pieces in documents.items():
        pieces.sort()
        want = ids_of(texts[doc_id])
        assert [t for _, _, ids in pieces for t in ids] == want
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert [s for _, s, _ in pieces] == np.cumsum([0] + [len(ids) for _, _, ids in pieces])[:-1].tolist()
        assert all(len(ids) == 1024 for _, _, ids in pieces[1:])
        total += len(want)
    # With few documents, the last sequences can't all be filled; the small blocks hold about twenty.
    assert len(sequences) <= total / 1024 * (1.03 if block_tokens > total else 1.06) + 2


def test_repeated_and_null_ids_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, TOKENIZER, 2, 4).collect()
    assert len(rows) == 4 and sum(r.length for r in rows) == 7
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4


def test_documents_just_over_half_a_sequence_stay_alone(spark):
    docs = spark.createDataFrame([(i, "a b c d") for i in range(50)], "doc_id long, text string")
    rows = pack_documents(docs, TOKENIZER, 2, 8, block_tokens=20).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) == 50


def test_packing_is_nearly_as_tight_as_can_be():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 5000)
    sequence, offset = place_all(lengths, 1024)
    assert len(np.unique(sequence)) <= 1.035 * lengths.sum() / 1024
