import io
import os

import numpy as np
import pytest
from small_texts import texts_of
from phrasestats.llm import token_records
from phrasestats.llm.token_counts import token_counts
from phrasestats.llm.token_records import read_token_records, write_token_records
from tokenizers import Tokenizer


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_counts_equal_whole_text_encoding(table, request):
    docs = request.getfixturevalue(table)
    encode = Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode
    want = {i: (len(t.encode()), len(encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs).items()}
    rows = token_counts(docs, vocabulary("word_bpe_49k.json"), n_frequent=500).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_records_round_trip(spark, table, request, tmp_path):
    docs = request.getfixturevalue(table)
    encode = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode
    folder = f"file://{tmp_path}/records"
    write_token_records(docs, folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    rows = {r.doc_id: r for r in read_token_records(spark, folder).collect()}
    texts, start = texts_of(docs), 0
    assert rows.keys() == texts.keys()
    for i in sorted(texts):
        ids = encode(texts[i], add_special_tokens=False).ids + [2]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_index_finds_single_records(spark, documents, tmp_path):
    write_token_records(documents, str(tmp_path / "r"), vocabulary("byte_bpe_50k.json"), end_id=2)
    row = token_records.read_index(spark, str(tmp_path / "r")).where("doc_id = 77").first()
    with open(tmp_path / "r" / row.file, "rb") as file:
        file.seek(row.position)
        doc_id, ids = token_records.unpack_ids(token_records.read_frame(file))
    assert (doc_id, len(ids)) == (77, row.n_tokens)


def test_damage_is_found():
    # Made up for the test: one flipped bit in the payload.
    record = bytearray(token_records.frame(b"payload"))
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(bytes(record)))
