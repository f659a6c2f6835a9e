"""A positional inverted index of a corpus, and phrase search in it.

The index is a Parquet table of segments.  A segment covers some documents:
its distinct words, and for each word the ascending list of its positions.
Since a phrase never leaves its document, every segment is searched by
itself: the rarest word's positions, moved by that word's place in the
phrase, are intersected with the other words' moved lists from the rarest
on, and most phrases end at a word that the segment doesn't have.

Words are runs of digits, letters and non-ASCII characters, with A-Z in
lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.llm.batches import bound_batches, distinct, release_memory, slices, split_words, text_bytes
from phrasestats.session import stage_table

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SEPARATORS = np.array([i < 128 and not (chr(i).isdigit() or chr(i).islower()) for i in range(256)])
#: Bytes of text that a segment covers, unless a single text is longer.
SEGMENT_BYTES = 2 << 20
#: A row of the index is about as large as its text.  Parquet looks at the size of a row group
#: only after 100 rows, and writers and readers hold a whole one, so its rows are limited.
INDEX_OPTIONS = {"parquet.block.row.count.limit": "4", "parquet.enable.dictionary": "false"}
INDEX_SCHEMA = (
    "segment string, doc_ids array<bigint>, first array<bigint>, words binary, word_offsets binary, lists binary, positions binary"
)


def _words(column: pa.Array):
    data, offsets = text_bytes(column)
    return split_words(LOWER[data], offsets, SEPARATORS)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every whole text; the segments are written and read back.

    ``segment`` names a segment, ``doc_ids`` are its documents and ``first`` the
    number of the first word of each, with the number of words at the end.  A
    task holds a few segments at a time, however many documents it has.
    """
    bound_batches(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = _words(batch.column(1))
            which, names = distinct(words.data, words.offsets)
            lists = np.append(0, np.cumsum(np.bincount(which, minlength=len(names))))
            positions = np.argsort(which, kind="stable").astype(np.uint32)
            _, name_offsets, name_bytes = names.buffers()
            name_offsets = np.frombuffer(name_offsets, np.int64)[: len(names) + 1] if len(names) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([f"{task}-{i}"]),
                    pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([words.first], pa.list_(pa.int64())),
                    *(
                        pa.array([bytes(x)], pa.binary())
                        for x in (name_bytes or b"", name_offsets.tobytes(), lists.tobytes(), positions.tobytes())
                    ),
                ],
                ["segment", "doc_ids", "first", "words", "word_offsets", "lists", "positions"],
            )

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return stage_table(source.mapInArrow(index, INDEX_SCHEMA), "phrase-index", options=INDEX_OPTIONS)


class Phrases:
    """Items to search for: windows of ``size`` words, or a shorter item whole."""

    def __init__(self, ids: list[str], texts: list[str | None], size: int):
        words = _words(pa.array(texts, pa.string()))
        self.ids, self.size = ids, size
        self.which, self.names = distinct(words.data, words.offsets)
        self.first = words.first

    def search(self, segment: dict, slop: int) -> Iterator[tuple[int, int, int, int]]:
        """(document, first word, word after the last, item) of each stretch of matching windows."""
        buffers = [None, pa.py_buffer(segment["word_offsets"]), pa.py_buffer(segment["words"])]
        names = pa.Array.from_buffers(pa.large_binary(), len(segment["word_offsets"]) // 8 - 1, buffers)
        lists, positions = np.frombuffer(segment["lists"], np.int64), np.frombuffer(segment["positions"], np.uint32)
        first = np.array(segment["first"])
        here = pc.fill_null(pc.index_in(self.names, value_set=names), -1).to_numpy(zero_copy_only=False)
        which = here[self.which] if len(here) else self.which
        for item in range(len(self.ids)):
            own = which[self.first[item] : self.first[item + 1]]
            size = min(self.size, len(own))
            if not size:
                continue
            missing = np.append(0, np.cumsum(own < 0))
            found = []
            for at in np.flatnonzero(missing[size:] == missing[: len(own) - size + 1]):
                starts = _intersect(own[at : at + size], lists, positions, first, slop)
                found.append(starts)
            starts = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            if not len(starts):
                continue
            doc = np.searchsorted(first, np.maximum(starts, 0), "right") - 1
            breaks = np.flatnonzero((np.diff(starts) > size) | (np.diff(doc) > 0)) + 1
            for a, b in zip(np.append(0, breaks), np.append(breaks, len(starts))):
                d = doc[a]
                yield int(d), max(0, int(starts[a] - first[d])), int(min(starts[b - 1] + size, first[d + 1]) - first[d]), item


def _intersect(words: np.ndarray, lists: np.ndarray, positions: np.ndarray, first: np.ndarray, slop: int) -> np.ndarray:
    """Where the words stand one after another, each at most ``slop`` words from its place."""
    order = np.argsort(lists[words + 1] - lists[words], kind="stable")
    own = positions[lists[words[order[0]]] : lists[words[order[0]] + 1]].astype(np.int64)
    doc = np.searchsorted(first, own, "right")
    low, high = first[doc - 1], first[doc]
    starts = own - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        other = positions[lists[words[i]] : lists[words[i] + 1]]
        at = np.searchsorted(other, np.maximum(starts + i - slop, low))
        near = other[np.minimum(at, len(other) - 1)]
        good = (at < len(other)) & (near <= starts + i + slop) & (near < high)
        starts, low, high = starts[good], low[good], high[good]
    return np.maximum(starts, low)


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    size: int = 13,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Where windows of ``size`` consecutive words of ``items`` occur in the indexed documents.

    An item with fewer words is one window; one without words matches
    nothing.  With ``slop`` 0 matches are exact; otherwise each word may be
    up to ``slop`` words from its place beside the window's rarest word.
    Returns ``doc_id``, ``item_id`` and the stretch of words [``start``,
    ``end``) that an item's overlapping matches cover, with the document's
    ``segment`` and ``place`` in it, which tell rows with the same id apart.

    Items are broadcast in blocks of about ``block_chars`` characters, and the
    index is read once for each block.
    """
    bound_batches(index.sparkSession)
    items = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // block_chars + 1
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        matches = _find_block(index, [r.item_id for r in rows], [r.text for r in rows], size, slop, kind)
        found = found.unionByName(matches) if found else matches
    return found


def _find_block(index: DataFrame, ids: list, texts: list, size: int, slop: int, kind: str) -> DataFrame:
    phrases = index.sparkSession.sparkContext.broadcast((ids, texts))
    id_type = pa.array(ids).type if any(i is not None for i in ids) else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = phrases.value
        wanted = Phrases(ids, texts, size)
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                rows = [(segment["doc_ids"][d], d, a, b, item) for d, a, b, item in wanted.search(segment, slop)]
                if rows:
                    doc, place, start, end, item = zip(*rows)
                    names = pa.array([segment["segment"]] * len(rows))
                    own = pa.array([ids[i] for i in item], id_type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc, pa.int64()), own, pa.array(start), pa.array(end), names, pa.array(place, pa.int32())],
                        ["doc_id", "item_id", "start", "end", "segment", "place"],
                    )
        release_memory()

    return index.mapInArrow(search, f"doc_id bigint, item_id {kind}, start bigint, end bigint, segment string, place int")


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, min_share: float = 0.05) -> DataFrame:
    """How much of each document consists of benchmark text.

    A document's word is hit if it lies in an exact occurrence of a window of
    ``size`` benchmark words.  Returns for every document ``doc_id``,
    ``n_words``, ``n_hit``, ``n_items``, the ``items`` found (sorted as
    strings) and ``contaminated``: at least one hit, and hits make up
    ``min_share`` of the words or more.  Each row is judged by itself, also where
    document ids are null or repeat.  Items without an id count as one item, which
    ``items`` doesn't list.
    """
    index = build_index(docs)
    found = find_phrases(index, items, size)
    row = ["segment", "place"]
    before = Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        found.withColumn("done", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
        .groupBy(*row)
        .agg(
            F.sum(F.greatest(F.lit(0), F.col("end") - F.col("done"))).alias("n_hit"),
            F.max(F.col("item_id").isNull().cast("int")).alias("unnamed"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    last = F.get("first", F.col("place") + 1)
    rows = index.select("segment", "first", F.posexplode("doc_ids").alias("place", "doc_id"))
    rows = rows.select(*row, "doc_id", (last - F.get("first", "place")).alias("n_words"))
    n_hit, items_found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, row, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        (F.size(items_found) + F.coalesce("unnamed", F.lit(0))).cast("bigint").alias("n_items"),
        items_found.alias("items"),
        ((n_hit > 0) & (n_hit >= F.lit(min_share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
    )
