"""Token ids as length-delimited binary records with a separate offset index.

A data file is a run of records, one for each document, in ascending order
of id over the files' numbers:

    uint64  payload length in bytes
    uint32  masked CRC-32 of those eight bytes
    payload
    uint32  masked CRC-32 of the payload

A payload is the document's id (int64), the width of a token id in bytes
(uint8: 2 or 4) and the token ids.  Everything is little-endian.  A checksum
``c`` is masked as ``((c >> 15 | c << 17) + 0xa282ead8) mod 2**32``, so that a
checksum stored inside a payload isn't mistaken for one.

The index is a Parquet table beside the data files with each record's file,
position, size, number of tokens and number of tokens before it, so that a
loader can read records in any order.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasestats.llm.batches import distinct, slices, text_bytes
from phrasestats.llm.files import open_store, write_once
from phrasestats.llm.pieces import TokenizerMemory, marks_after_letters, share_file

INDEX_SCHEMA = "file string, position bigint, size bigint, doc_id bigint, n_tokens bigint"
#: ASCII white space, and the UTF-8 forms of the other characters that a regular expression's \s matches.
ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
WIDE_SPACE = "\x85\xa0                　"
_workers: dict[str, "PieceEncoder"] = {}


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(file: BinaryIO) -> bytes | None:
    """The next record's payload, or None at the end; a damaged record is an error."""
    head = file.read(12)
    if not head:
        return None
    size, crc = struct.unpack("<QI", head)
    if crc != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    payload = file.read(size)
    if masked_crc(payload) != struct.unpack("<I", file.read(4))[0]:
        raise ValueError("damaged record")
    return payload


def pack_ids(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    return struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> tuple[int, np.ndarray]:
    doc_id, width = struct.unpack_from("<qB", payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=9)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places that no token of a byte-level vocabulary crosses.

    These are where white space follows other text, where a mark follows a
    letter, and the end of a single line break.
    """
    space = ASCII_SPACE[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & ~space[:-1]
    # A wide space before an ASCII one belongs to the same run of white space.
    at = np.flatnonzero(starts)
    at = at[data[at - 1] >= 0x80]
    for char in WIDE_SPACE:
        form = np.frombuffer(char.encode(), np.uint8)
        here = at[at >= len(form)]
        same = np.ones(len(here), bool)
        for i, byte in enumerate(form[::-1]):
            same &= data[here - 1 - i] == byte
        starts[here[same]] = False
    # A single line break between plain characters is a token of its own.
    plain = ~space & (data < 0x80)
    starts[2:] |= plain[2:] & (data[1:-1] == ord("\n")) & plain[:-2]
    starts |= marks_after_letters(data)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class PieceEncoder(TokenizerMemory):
    """Token ids of pieces of text, remembered by this worker in one array."""

    def forget(self) -> None:
        super().forget()
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.ids = np.zeros(1 << 16, f"u{self.width}")
        self.starts = np.zeros(1, np.int64)

    def n_ids(self) -> int:
        return int(self.starts[-1])

    def learn(self, texts: list[str]) -> None:
        ids = self.encode(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        old = self.starts[-1]
        self.starts = np.concatenate([self.starts, old + np.cumsum(sizes)])
        if self.starts[-1] > len(self.ids):
            self.ids = np.resize(self.ids, self.starts[-1] * 3 // 2)
        self.ids[old : self.starts[-1]] = np.fromiter(itertools.chain.from_iterable(ids), self.ids.dtype, sizes.sum())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' token ids end to end, and the offset of each row among them."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, self.ids.dtype), np.zeros(len(offsets), np.int64)
        which, pieces = distinct(data, np.append(starts, len(data)))
        which = self.numbers(pieces)[which]
        begin, size = self.starts[which], self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]


def token_encoder(tokenizer_file: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file."""
    if tokenizer_file not in _workers:
        _workers[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _workers[tokenizer_file]


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode whole texts and write them as records in ascending order of id.

    Texts are dealt into ranges of ids; each range becomes one data file in
    ``folder`` (new or empty, and visible to all executors), and the index
    goes to ``index`` in it.  ``end_id`` follows each document.  Null texts
    count as empty.  Rows with a null id are an error, as they have no place
    in the order; rows with equal ids are written one after another.
    """
    name = share_file(docs, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows = token_encoder(SparkFiles.get(name)), []
        file = f"part-{TaskContext.get().partitionId():06d}.records"

        def records(out) -> None:
            position = 0
            for batch in slices(batches, "text"):
                ids, first = encode(*text_bytes(batch.column(1)))
                for i, doc_id in enumerate(batch.column(0).to_pylist()):
                    own = np.append(ids[first[i] : first[i + 1]].astype(np.uint32), np.uint32(end_id))
                    record = frame(pack_ids(doc_id, own, encode.width if end_id < 1 << 16 else 4))
                    out.write(record)
                    rows.append((file, position, len(record), doc_id, len(own)))
                    position += len(record)

        write_once(folder, file, records)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 5, (pa.string(), *[pa.int64()] * 4))],
            ["file", "position", "size", "doc_id", "n_tokens"],
        )

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with ``start``, the number of tokens in all records before each one.

    Only each file's total is added up in one place; within a file, records
    are numbered by the file's own group.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_n")).select(
        "file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        index.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("file", "position", "size", "doc_id", "n_tokens", (F.col("_before") + F.col("_inside")).alias("start"))
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records read back: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    Each file is read by one task, record by record, with its checksums checked.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name, start in zip(*(x.to_pylist() for x in batch.columns)):
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}") as file:
                    while (payload := read_frame(file)) is not None:
                        doc_id, ids = unpack_ids(payload)
                        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held > 1 << 21:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"]
        )

    files = read_index(spark, folder).groupBy("file").agg(F.min("start").alias("start"))
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
