"""Remembering what a tokenizer made of pieces of text.

Python workers live through many tasks, and most words come again.  A worker
numbers the pieces it has met; they are found by 64-bit hashes in a sorted
array, which takes a tenth of the memory of a dictionary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

IS_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
#: Marks that end a token when they follow a letter, in every vocabulary that splits words from marks.
IS_MARK = np.isin(np.arange(256), list(b".,;!?"))


def hash_pieces(pieces: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(pieces.to_pylist(), object), categorize=False)


def marks_after_letters(data: np.ndarray) -> np.ndarray:
    """Where a mark follows a letter: such places part a word from its full stop or comma."""
    found = np.zeros(len(data), bool)
    found[1:] = IS_MARK[data[1:]] & IS_LETTER[data[:-1]]
    return found


def share_file(df: DataFrame, path: str) -> str:
    """Send a small file to all executors; returns the name by which ``SparkFiles`` finds it."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


class PieceMemory:
    """Numbers for pieces of text; subclasses keep what they learn about each number."""

    def __init__(self, limit: int = 1_500_000, ids_limit: int = 16_000_000):
        self.limit, self.ids_limit = limit, ids_limit
        self.forget()

    def forget(self) -> None:
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def learn(self, texts: list[str]) -> None:
        """Encode the next pieces and keep what is needed of them."""
        raise NotImplementedError

    def n_ids(self) -> int:
        """Token ids held; a few long pieces, such as pages without white space, can have as many as all words."""
        return 0

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of some distinct pieces; new ones are learned."""
        hashed = hash_pieces(pieces)
        found = self._find(hashed)
        full = len(self.hashes) + np.count_nonzero(found < 0) > self.limit or self.n_ids() > self.ids_limit
        if full and len(self.hashes):
            self.forget()
            found = self._find(hashed)
        new = found < 0
        if new.any():
            texts = [x.decode() for x in pieces.filter(pa.array(new)).to_pylist()]
            for i in range(0, len(texts), 20_000):
                self.learn(texts[i : i + 20_000])
            found[new] = len(self.hashes) + np.arange(len(texts))
            hashes = np.concatenate([self.hashes, hashed[new]])
            order = np.concatenate([self.order, found[new].astype(np.int32)])
            by_hash = np.argsort(hashes, kind="stable")
            self.hashes, self.order = hashes[by_hash], order[by_hash]
        return found

    def _find(self, hashed: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashed), -1, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashed, self.order[at], -1).astype(np.int64)


class TokenizerMemory(PieceMemory):
    """Remembers the work of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
