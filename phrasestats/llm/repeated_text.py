"""Removing long passages that occur more than once, with a family of suffix arrays.

A passage is repeated if one of its ``length``-byte strings starts anywhere
else too.  Sorting the suffix at every byte would take many times the size of
the text, so the arrays are sparse: each string of ``length`` bytes is
represented by the suffix at its least ``SEED``-byte stretch (by hash, the
leftmost of equals).  Equal strings have equal seeds at equal places, so they
always meet.  A run of neighbouring strings with the same seed makes one
record: a 64-bit hash of the seed, by which suffixes are ordered, and one of
the run's whole text.

1. Texts are written once in blocks, and each block's records are dealt out
   by seed.
2. Each part of the seeds keeps a logarithmic family of sorted arrays.  A new
   batch of records is sorted, scanned against the levels it meets, and
   merged with a level of its own size until there is none.
3. Runs that are equal as a whole are repeated.  Where only the seeds are
   equal, as at the edges of a passage, the blocks send the hashes of the
   single strings through the same family.
4. Each block cuts the bytes that repeated strings cover.

Texts never move; only records do.  Strings are compared by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.batches import slices, text_bytes
from phrasestats.llm.files import open_store, write_once
from phrasestats.session import fresh_dir, stage_table

SEED = 100
CHUNK = 1 << 21
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(24)
PART_BYTES = 8 << 20
#: What a record's owner is told: all its strings are repeated, or send them one by one.
REPEATED, UNSURE = 1, 2
MESSAGE = "part int, block string, seed binary, whole binary, often binary"
REPLY = "block string, whole binary, verdict binary"
NO_MESSAGE = pa.table({
    "part": pa.array([], pa.int32()),
    "block": pa.array([], pa.string()),
    **{name: pa.array([], pa.binary()) for name in ("seed", "whole", "often")},
})


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the base and of its inverse."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)

    def powers(x: int) -> np.ndarray:
        factors = np.full(CHUNK + (1 << 12), x, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return values, powers(BASE), powers(pow(BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


class Runs(NamedTuple):
    """Runs of neighbouring strings with one seed: the first and last string's place, and hashes."""

    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    whole: np.ndarray


class Chunk:
    """A stretch of a block's bytes with the strings that start in it."""

    def __init__(self, data: np.ndarray, is_start: np.ndarray, length: int):
        values, self.powers, self.inverse = _tables()
        self.is_start, self.length = is_start, length
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.powers[: len(data)], out=self.sums[1:], dtype=np.uint64)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        plain = (self.sums[end] - self.sums[first]) * self.inverse[first]
        return _mix(plain + (end - first).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))

    def runs(self) -> Runs:
        seeds = _mix((self.sums[SEED:] - self.sums[:-SEED]) * self.inverse[: len(self.sums) - SEED])
        place = np.arange(len(seeds), dtype=np.uint64)
        least = _sliding_min(seeds >> PLACE_BITS << PLACE_BITS | place, self.length - SEED + 1)
        same = self.is_start[1:] & self.is_start[:-1] & (least[1:] == least[:-1])
        first = np.flatnonzero(self.is_start & ~np.append(False, same))
        last = np.flatnonzero(self.is_start & ~np.append(same, False))
        seed = seeds[(least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)]
        return Runs(first, last, seed, self.hashes(first, last + self.length))


def chunks(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, Chunk]]:
    """Cut a block's bytes into chunks that share ``length`` - 1 bytes, so that each string is in one."""
    is_start = np.zeros(max(0, len(data) - length + 1), bool)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        is_start[begin : max(begin, end - length + 1)] = True
    for begin in range(0, len(is_start), CHUNK):
        own = is_start[begin : begin + CHUNK]
        if own.any():
            yield begin, Chunk(data[begin : begin + len(own) + length - 1], own, length)


class SuffixFamily:
    """Sorted arrays of records whose sizes grow geometrically.

    A record is (seed, whole, verdict, owner).  Each merge compares two levels'
    records, so any two records meet exactly once.
    """

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    def add(self, batch: list[np.ndarray]) -> None:
        level = self._scan(batch)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._scan([np.concatenate(x) for x in zip(self.levels.pop(), level)])
        self.levels.append(level)

    def finish(self) -> list[np.ndarray]:
        while len(self.levels) > 1:
            last = self.levels.pop()
            self.levels.append(self._scan([np.concatenate(x) for x in zip(self.levels.pop(), last)]))
        return self.levels[0] if self.levels else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.uint8), np.zeros(0, np.int64)]

    @staticmethod
    def _scan(level: list[np.ndarray]) -> list[np.ndarray]:
        """Sort records and mark those that meet an equal run, or an equal seed with another run."""
        order = np.lexsort((level[1], level[0]))
        seed, whole, verdict, owner = (x[order] for x in level)
        if len(seed):
            same_seed = seed[1:] == seed[:-1]
            same = same_seed & (whole[1:] == whole[:-1])
            verdict[1:][same] |= REPEATED
            verdict[:-1][same] |= REPEATED
            begin = np.flatnonzero(np.append(True, ~same_seed))
            size = np.diff(np.append(begin, len(seed)))
            verdict[np.repeat(whole[begin] != whole[begin + size - 1], size)] |= UNSURE
        return [seed, whole, verdict, owner]


def _messages(block: str, seed: np.ndarray, whole: np.ndarray, n_parts: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct records, dealt out by seed; ``often`` marks those it has more than once."""
    order = np.lexsort((whole, seed, seed % np.uint64(n_parts)))
    seed, whole = seed[order], whole[order]
    new = np.append(True, (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1]))[: len(seed)]
    begin = np.flatnonzero(new)
    often = (np.diff(np.append(begin, len(seed))) > 1).astype(np.uint8)
    seed, whole = seed[begin], whole[begin]
    part = (seed % np.uint64(n_parts)).astype(np.int32)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    ends = np.append(cuts[1:], len(part))
    if len(cuts):
        blobs = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in (seed, whole, often)]
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array([block] * len(cuts)), *blobs], ["part", "block", "seed", "whole", "often"])


def _compare(messages: DataFrame, n_parts: int) -> DataFrame:
    """Bring records with equal seeds together and tell each block about those that met."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, owners = SuffixFamily(), {}
        for batch in batches:
            names, seeds, wholes, often = (batch.column(i).to_pylist() for i in range(1, 5))
            numbers = [owners.setdefault(x, len(owners)) for x in names]
            family.add([
                np.frombuffer(b"".join(seeds), np.uint64),
                np.frombuffer(b"".join(wholes), np.uint64),
                np.frombuffer(b"".join(often), np.uint8).copy(),
                np.repeat(numbers, [len(x) for x in often]),
            ])
        seed, whole, verdict, owner = family.finish()
        # Of equal runs, one sends its strings for the others.
        again = np.append(False, (seed[1:] == seed[:-1]) & (whole[1:] == whole[:-1]))[: len(seed)]
        verdict[again] &= ~np.uint8(UNSURE)
        met = np.flatnonzero(verdict)
        met = met[np.argsort(owner[met], kind="stable")]
        names = list(owners)
        cuts = np.flatnonzero(np.append(True, np.diff(owner[met]) > 0)[: len(met)])
        for a, b in zip(cuts, np.append(cuts[1:], len(met))):
            own = met[a:b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[owner[own[0]]]]), pa.array([whole[own].tobytes()]), pa.array([verdict[own].tobytes()])],
                ["block", "whole", "verdict"],
            )

    return messages.repartition(n_parts, "part").select("part", "block", "seed", "whole", "often").mapInArrow(scan, REPLY)


class Verdicts:
    """What a block was told about its records, found by the record's hash."""

    def __init__(self, replies: pa.Table):
        whole = np.frombuffer(b"".join(x or b"" for x in replies.column("whole").to_pylist()), np.uint64)
        verdict = np.frombuffer(b"".join(x or b"" for x in replies.column("verdict").to_pylist()), np.uint8)
        order = np.argsort(whole)
        self.whole, self.verdict = whole[order], verdict[order]

    def __call__(self, whole: np.ndarray) -> np.ndarray:
        if not len(self.whole):
            return np.zeros(len(whole), np.uint8)
        at = np.minimum(np.searchsorted(self.whole, whole), len(self.whole) - 1)
        return np.where(self.whole[at] == whole, self.verdict[at], np.uint8(0))


def _unsure_strings(chunk: Chunk, verdicts: Verdicts) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's runs, their verdicts, and place, seed and hash of each string to compare by itself."""
    runs = chunk.runs()
    told = verdicts(runs.whole)
    ask = np.flatnonzero(told & UNSURE)
    size = runs.last[ask] - runs.first[ask] + 1
    place = np.repeat(runs.first[ask] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return runs, told, place, np.repeat(runs.seed[ask], size), chunk.hashes(place, place + chunk.length)


def remove_repeated_text(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other place in any document, the same one included, so
    all copies of a passage go.  Returns the id, ``kept`` (the other bytes; a
    cut can fall within a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of stretches cut.  Null texts count as empty;
    texts shorter than ``length`` stay whole.  Ids may be null or repeated.
    ``length`` must be at least 1.5 times the seed of 100 bytes.
    """
    if length < SEED * 3 // 2:
        raise ValueError(f"length must be at least {SEED * 3 // 2}")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "text-blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, "text")):
            name = f"{task:06d}-{i:05d}.arrow"
            options = pa.ipc.IpcWriteOptions(compression="zstd")

            def save(out) -> None:
                with pa.ipc.new_stream(out, batch.schema, options=options) as writer:
                    writer.write_batch(batch)

            write_once(folder, name, save)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([text_bytes(batch.column(1))[1][-1]])], ["block", "size"])

    def read(name: str) -> pa.Table:
        store, path = open_store(folder)
        with store.open_input_stream(f"{path}/{name}") as file:
            return pa.ipc.open_stream(file).read_all().combine_chunks()

    def bytes_of(name: str) -> tuple[np.ndarray, np.ndarray]:
        return text_bytes(read(name).column(1).combine_chunks())

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = stage_table(source.mapInArrow(write, "block string, size bigint"), "text-block-names")
    n_blocks, size = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_tasks = n_blocks // 2 + 1
    n_parts = size * 2 * 17 // (length - SEED) // PART_BYTES + 1

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                runs = [chunk.runs() for _, chunk in chunks(*bytes_of(name), length)]
                if runs:
                    yield from _messages(name, *(np.concatenate([getattr(r, x) for r in runs]) for x in ("seed", "whole")), n_parts)

    def send_strings(replies: pa.Table) -> Iterator[pa.RecordBatch]:
        name, verdicts = replies.column("block")[0].as_py(), Verdicts(replies)
        found = [_unsure_strings(chunk, verdicts)[3:] for _, chunk in chunks(*bytes_of(name), length)]
        return _messages(name, *(np.concatenate(x) for x in zip(*found)), n_parts)

    def cut(replies: pa.Table) -> Iterator[pa.RecordBatch]:
        name = replies.column("block")[0].as_py()
        by_run, by_string = (Verdicts(replies.filter(pa.array([x == step for x in replies.column("step").to_pylist()]))) for step in (1, 2))
        table = read(name)
        data, offsets = text_bytes(table.column(1).combine_chunks())
        repeated = np.zeros(len(data) + 1, np.int32)
        for begin, chunk in chunks(data, offsets, length) if len(by_run.whole) else ():
            runs, told, place, _, whole = _unsure_strings(chunk, by_run)
            sure = told & REPEATED > 0
            edges = np.zeros(len(chunk.is_start) + 1, np.int32)
            edges[runs.first[sure]] += 1
            edges[runs.last[sure] + 1] -= 1
            own = np.cumsum(edges)[:-1]
            own[place[by_string(whole) & REPEATED > 0]] = 1
            repeated[begin + 1 : begin + 1 + len(own)] = own
        total = np.cumsum(repeated)
        # A byte is covered if a repeated string starts at it or up to length - 1 bytes before.
        covered = total[1:] - total[np.maximum(np.arange(len(data)) - length + 1, 0)] > 0
        starts = covered.copy()
        starts[1:] &= ~covered[:-1]
        borders = offsets[1:-1][offsets[1:-1] < len(data)]
        starts[borders] = covered[borders]
        counts = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (covered, starts)]
        kept = np.append(0, np.cumsum(np.diff(offsets) - counts[0]))
        yield pa.RecordBatch.from_arrays(
            [
                table.column(0).combine_chunks(),
                pa.Array.from_buffers(pa.large_binary(), len(kept) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~covered])]).cast(pa.binary()),
                *(pa.array(x, pa.int64()) for x in (np.diff(offsets), *counts)),
            ],
            ["id", "kept", "n_bytes", "n_removed", "n_spans"],
        )

    first = blocks.select("block").repartition(n_tasks).mapInArrow(send_runs, MESSAGE)
    told = stage_table(_compare(first, n_parts), "repeated-runs")
    unsure = _by_block(told.where(F.col("verdict").isNotNull()), n_tasks, send_strings, MESSAGE)
    strings = _compare(unsure, n_parts)
    empty = blocks.select("block", *(F.lit(None).cast("binary").alias(x) for x in ("whole", "verdict")))
    replies = [x.withColumn("step", F.lit(i)) for i, x in enumerate((empty, told, strings))]
    kind = source.schema["id"].dataType.simpleString()
    out = _by_block(
        replies[0].unionByName(replies[1]).unionByName(replies[2]),
        n_tasks,
        cut,
        f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint",
    )
    return out.withColumnRenamed("id", id_col)


def _by_block(replies: DataFrame, n_tasks: int, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on all replies to each block; the number of tasks follows the blocks, not the replies."""

    def run(replies: pa.Table) -> pa.Table:
        found = list(work(replies))
        return pa.Table.from_batches(found) if found else NO_MESSAGE

    return replies.repartition(n_tasks, "block").groupBy("block").applyInArrow(run, schema)
