"""Counting each document's tokens without shuffling words.

No token of the vocabularies this serves crosses white space or joins a word
to the mark after it, so a text has as many tokens as these pieces have
together.  The
lengths of the most frequent pieces are broadcast as a compact hash table
(sorted 64-bit hashes beside one-byte lengths); other pieces are encoded by
the tokenizer once and remembered by the Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.batches import BLANKS, Words, byte_set, distinct, row_sums, slices, split_words, text_bytes
from phrasestats.llm.pieces import TokenizerMemory, hash_pieces, marks_after_letters, share_file

SEPARATORS = byte_set(BLANKS)

_workers: dict[str, "PieceLengths"] = {}


class PieceLengths(TokenizerMemory):
    """Token counts of pieces, as far as this worker has met them."""

    def forget(self) -> None:
        super().forget()
        self.lengths = np.zeros(0, np.int64)

    def learn(self, texts: list[str]) -> None:
        ids = self.encode(texts)
        self.lengths = np.append(self.lengths, np.fromiter(map(len, ids), np.int64, len(ids)))

    def __call__(self, pieces: pa.Array) -> np.ndarray:
        numbers = self.numbers(pieces)
        return self.lengths[numbers]


def _lengths(tokenizer_file: str) -> PieceLengths:
    if tokenizer_file not in _workers:
        _workers[tokenizer_file] = PieceLengths(tokenizer_file)
    return _workers[tokenizer_file]


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words between white space, parted from marks that follow a letter."""
    words = split_words(data, offsets, SEPARATORS)
    parted = marks_after_letters(words.data)
    parted[words.offsets[:-1]] = True
    starts = np.append(np.flatnonzero(parted), len(words.data))
    return Words(words.data, starts, np.searchsorted(starts, words.offsets[words.first]))


def frequent_pieces(docs: DataFrame, text_col: str, n_pieces: int) -> list[bytes]:
    """Up to ``n_pieces`` pieces, the most frequent ones of all texts first.

    Each slice of texts reports only the pieces that make up at least
    ``1 / n_pieces`` of it.  A piece with that share of all texts has it in some
    slice too, so none is missed, and texts and rare pieces stay where they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_pieces(*text_bytes(batch.column(0)))
            which, pieces = distinct(words.data, words.offsets)
            if len(pieces):
                n = np.bincount(which, minlength=len(pieces))
                often = n * n_pieces >= len(which)
                yield pa.RecordBatch.from_arrays([pieces.filter(pa.array(often)).cast(pa.binary()), pa.array(n[often])], ["piece", "n"])

    texts = docs.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(count, "piece binary, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    return [bytes(r.piece) for r in counts.orderBy(F.desc("n"), "piece").limit(n_pieces).collect()]


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_frequent: int = 50_000,
) -> DataFrame:
    """Per document: the id, ``n_bytes`` of its UTF-8 text and ``n_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokens never cross
    ASCII white space or the end of a word.  Begin and end tokens aren't counted; special strings
    inside texts are one token, as the library has it.  Null and empty texts
    have 0.  Ids may be null or repeated: each row is counted by itself.
    """
    name = share_file(docs, tokenizer_file)
    often = pa.array(frequent_pieces(docs, text_col, n_frequent), pa.binary())
    hashes, lengths = hash_pieces(often), PieceLengths(tokenizer_file)(often)
    order = np.argsort(hashes)
    fits = lengths[order] < 256
    table = docs.sparkSession.sparkContext.broadcast((hashes[order][fits], lengths[order][fits].astype(np.uint8)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (known, sizes) = _lengths(SparkFiles.get(name)), table.value
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column(1))
            words = split_pieces(data, offsets)
            which, pieces = distinct(words.data, words.offsets)
            n = np.zeros(len(pieces), np.int64)
            if len(pieces):
                missing = np.ones(len(pieces), bool)
                if len(known):
                    hashed = hash_pieces(pieces)
                    at = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
                    missing = known[at] != hashed
                    n[~missing] = sizes[at[~missing]]
                n[missing] = encode(pieces.filter(pa.array(missing)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(row_sums(n[which], words.first))],
                ["id", "n_bytes", "n_tokens"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
