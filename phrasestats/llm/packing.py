"""Packing documents into training sequences of a fixed number of tokens.

Each document goes where the sum of squares becomes smallest: the squares are
the numbers of open sequences with each number of places left.  That keeps
many different gaps open, so that a fitting one is likely to be there for any
document (Csirik, Johnson et al., "On the sum-of-squares algorithm for bin
packing", 2006).  Longer documents go first.

Tasks pack their own documents in blocks of bounded size.  Documents in
sequences that a block leaves open are packed anew, by fewer and fewer tasks,
until one block holds them all; the other documents never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.batches import slices, text_bytes
from phrasestats.llm.pieces import share_file
from phrasestats.llm.token_records import token_encoder
from phrasestats.session import stage_table

#: Tokens that a task holds at a time.
BLOCK_TOKENS = 8 << 20
COLUMNS = "piece int, start bigint, length bigint, ids binary, sequence_id bigint, `offset` bigint"


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's sequence and its offset there, and how full each sequence is."""
    open_with: list[list[int]] = [[] for _ in range(size + 1)]
    n = np.zeros(size + 1, np.int64)  # open sequences by places left
    sequence, offset, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        gaps = n[length:]
        # What the sum of squares grows by, halved, for each gap the document may take.
        growth = n[: size - length + 1] - gaps + 1.0
        growth[0] = 0.5 - gaps[0]  # it fills the gap: no open sequence comes in its place
        growth[gaps == 0] = np.inf
        growth[-1] = n[size - length] + 0.5 if length < size else 0.0  # a new sequence
        gap = length + int(np.argmin(growth))
        if gap == size:
            at = len(filled)
            filled.append(0)
        else:
            at = open_with[gap].pop()
            n[gap] -= 1
        sequence[i], offset[i] = at, filled[at]
        filled[at] += length
        if gap > length:
            open_with[gap - length].append(at)
            n[gap - length] += 1
    return sequence, offset, np.array(filled, np.int64)


def place_all(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``place``, but what is left in open sequences is packed again as long as that saves any."""
    sequence, offset, filled = place(lengths, size)
    while True:
        again = np.flatnonzero(filled[sequence] < size)
        new, places, full = place(lengths[again], size)
        if len(full) >= np.count_nonzero(filled < size):
            return sequence, offset
        # New sequences take new numbers; those emptied stay in the list as full.
        sequence[again], offset[again] = new + len(filled), places
        filled = np.append(np.full(len(filled), size), full)


def _cut(n_tokens: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces; only the first can be shorter than ``size``."""
    first = n_tokens % size or min(size, n_tokens)
    yield 0, first
    for start in range(first, n_tokens, size):
        yield start, size


class _Block:
    """Pieces of documents that one task packs together."""

    def __init__(self, size: int, schema: pa.Schema, first_id: int, last: bool):
        self.size, self.schema, self.next_id, self.last = size, schema, first_id, last
        self.rows: list[tuple] = []  # id, piece, start, length, ids
        self.tokens = 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.tokens += row[3]

    def pack(self) -> Iterator[pa.RecordBatch]:
        """All rows with their places; without one are those to pack again, unless this is the last time."""
        rows, self.rows, self.tokens = self.rows, [], 0
        lengths = np.array([r[3] for r in rows], np.int64)
        if self.last:
            sequence, offset = place_all(lengths, self.size)
            placed = np.ones(len(rows), bool)
        else:
            sequence, offset, filled = place(lengths, self.size)
            placed = filled[sequence] == self.size
        ids = pa.array(sequence + self.next_id, mask=~placed)
        offsets = pa.array(offset, mask=~placed)
        self.next_id += int(sequence.max(initial=-1)) + 1
        for i in range(0, len(rows), 1000):
            own = [pa.array(x, f.type) for x, f in zip(zip(*rows[i : i + 1000]), self.schema)]
            yield pa.RecordBatch.from_arrays([*own, ids[i : i + 1000], offsets[i : i + 1000]], schema=self.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``size`` tokens.

    ``end_id`` follows each document.  A longer document is cut into pieces of
    ``size`` tokens, of which the first may be shorter; no other is cut.
    Returns a row for each piece: the document's id, ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``, its place
    in the sequence.  Sequences have no holes.

    Null and empty texts are a document of one token, ``end_id``.  Ids may be
    null or repeated: each row is a document by itself.  Other columns are
    left out.  An empty table gives an empty result.
    """
    name = share_file(docs, tokenizer_file)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType
    schema = f"id {kind.simpleString()}, {COLUMNS}"

    def block(like: pa.DataType, turn: int, last: bool) -> _Block:
        fields = [("id", like), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        first_id = (turn << 56) + (TaskContext.get().partitionId() << 32)
        return _Block(size, pa.schema([*fields, ("sequence_id", pa.int64()), ("offset", pa.int64())]), first_id, last)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = token_encoder(SparkFiles.get(name)), None
        for batch in slices(batches, "text", 2 << 20):
            held = held or block(batch.column(0).type, 0, False)
            ids, first = encoder(*text_bytes(batch.column(1)))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[first[i] : first[i + 1]].astype("<u4"), np.uint32(end_id))
                for piece, (start, length) in enumerate(_cut(len(own), size)):
                    held.add(doc_id, piece, start, length, own[start : start + length].tobytes())
                    if held.tokens >= block_tokens:
                        yield from held.pack()
        if held:
            yield from held.pack()

    def again(turn: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                held = held or block(batch.column(0).type, turn, last)
                for row in zip(*(x.to_pylist() for x in batch.columns)):
                    held.add(*row)
                    if held.tokens >= block_tokens:
                        yield from held.pack()
            if held:
                yield from held.pack()

        return pack

    table = stage_table(source.mapInArrow(encode, schema), "packed")
    done, before, last = [], math.inf, False
    for turn in range(1, 64):
        done.append(table.where("sequence_id IS NOT NULL"))
        left = table.where("sequence_id IS NULL").select("id", "piece", "start", "length", "ids")
        tokens = left.agg(F.sum("length")).first()[0] or 0
        if not tokens:
            break
        # Where hardly any sequence gets full, as when all documents are just over half as long, more turns don't help.
        last = tokens < block_tokens or tokens > before * 3 / 4
        before = tokens
        table = stage_table(left.repartition(-(-tokens // block_tokens)).mapInArrow(again(turn, last), schema), "packed")
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed.withColumnRenamed("id", id_col)
