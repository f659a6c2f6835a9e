"""The n best segmentations of text into a SentencePiece model's pieces, and decoding.

A text is a lattice of all pieces that match somewhere in it.  A forward
Viterbi pass gives the best score of every prefix; a backward A* search uses
these as exact estimates of what is left, so it completes segmentations in
order of score and looks at no more than it needs.

The lattice falls apart at places that no piece crosses, such as most word
starts.  The parts come again and again, so a worker searches each only once,
and a text's next best segmentations are those that change the parts with the
smallest loss.

A segmentation's score is the sum of its pieces' log-probabilities.  A model
made by merging pairs (BPE) has merge ranks instead, whose sum would favour
short pieces; there, a piece's probability follows from its rank by Zipf's
law.  A character that the model lacks is spelled in byte pieces.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasestats.llm.batches import distinct, slices, text_bytes
from phrasestats.llm.pieces import PieceMemory, share_file

SPACE = "▁"
#: What a spelled character costs beyond the model's rarest piece.
SPELLING_COST = 10.0
#: Ranks from which on pieces get rarer in proportion to their rank.
FIRST_RANKS = 100
#: Longer parts hardly come again, and what is found in them takes much memory.
LONGEST_REMEMBERED = 40
#: Bytes of text looked at together; what a search notes about them takes dozens of times as much.
SEGMENT_BYTES = 1 << 20
_workers: dict[str, "Segmenter"] = {}


class Model:
    """A SentencePiece model's pieces, as text and as bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.spelled = {}
        self.forms = [b""] * size
        plain = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.spelled[int(piece[3:-1], 16)] = i
                self.forms[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.forms[i] = piece.encode()
                plain.append((piece, model.get_score(i), i))
        self.plain = [(piece, score, i) for (piece, _, i), score in zip(plain, log_probabilities([s for _, s, _ in plain]))]


def log_probabilities(scores: list[float]) -> list[float]:
    """A model's scores, or what follows from them if they are ranks: 0, -1, -2 and so on.

    They are rounded to binary fractions whose sums are exact.  Otherwise,
    equally good segmentations would differ by rounding errors, and a search
    would look at all of them.
    """
    given = np.array(scores)
    usual = given > -1e8  # pieces that users added have very low scores
    if np.all(given[usual] == np.round(given[usual])) and len(np.unique(given[usual])) == usual.sum():
        weights = 1 / (FIRST_RANKS - given[usual])
        given[usual] = np.log(weights / weights.sum())
    return (np.round(given * (1 << 20)) / (1 << 20)).tolist()


class Segmenter(PieceMemory):
    """Segmentations under one model, remembered by this worker."""

    def __init__(self, model_file: str):
        model = Model(model_file)
        self.spelled, self.forms, plain = model.spelled, model.forms, model.plain
        self.known: dict[str, tuple[float, int] | None] = {}
        self.rare = min((score for _, score, _ in plain if score > -1e8), default=0.0) - SPELLING_COST
        # All beginnings of pieces, so that a search knows when no longer piece can match.
        for piece, _, _ in plain:
            for end in range(1, len(piece)):
                self.known.setdefault(piece[:end], None)
        self.known |= {piece: (score, i) for piece, score, i in plain}
        self.joined = np.zeros((256, 256), bool)
        for form in self.forms:
            for a, b in itertools.pairwise(form):
                self.joined[a, b] = True
        self.joined[0x80:, 0x80:] = True
        self._remembered = lru_cache(20_000)(self._best)
        super().__init__(ids_limit=8_000_000)

    def forget(self) -> None:
        super().forget()
        self.ids, self.starts = np.zeros(1 << 16, np.int32), np.zeros(1, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)

    def n_ids(self) -> int:
        return int(self.starts[-1])

    def best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        return (self._remembered if len(text) <= LONGEST_REMEMBERED else self._best)(text, n)

    def _best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of one part, best first: score and piece ids."""
        known, size = self.known, len(text)
        ahead = [-np.inf] * (size + 1)
        ahead[0] = 0.0
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for i in range(size):
            here, single = ahead[i], False
            for j in range(i + 1, size + 1):
                found = known.get(text[i:j], self)
                if found is self:
                    break
                if found:
                    single |= j == i + 1
                    into[j].append((i, found[0], (found[1],)))
                    ahead[j] = max(ahead[j], here + found[0])
            if not single:
                spelled = tuple(self.spelled[b] for b in text[i].encode())
                into[i + 1].append((i, self.rare, spelled))
                ahead[i + 1] = max(ahead[i + 1], here + self.rare)
        # Of equal estimates, the one nearest to the text's start goes first.
        agenda, result, order = [(-ahead[size], size, 0, 0.0, None)], [], itertools.count(1)
        while agenda and len(result) < n:
            _, at, _, behind, path = heapq.heappop(agenda)
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                result.append((behind, tuple(ids)))
                continue
            for i, score, ids in into[at]:
                total = behind + score
                heapq.heappush(agenda, (-ahead[i] - total, i, next(order), total, (ids, path)))
        return result

    def learn(self, texts: list[str]) -> None:
        found = [self._best(text, 2) for text in texts]
        ids = [x[0][1] for x in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        old = self.starts[-1]
        self.starts = np.concatenate([self.starts, old + np.cumsum(sizes)])
        if self.starts[-1] > len(self.ids):
            self.ids = np.resize(self.ids, self.starts[-1] * 3 // 2)
        self.ids[old : self.starts[-1]] = np.fromiter(itertools.chain.from_iterable(ids), np.int32, sizes.sum())
        self.scores = np.append(self.scores, [x[0][0] for x in found])
        self.losses = np.append(self.losses, [x[0][0] - x[1][0] if len(x) > 1 else np.inf for x in found])

    def segment(self, column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        """The best ids of all texts end to end, each text's offset among them, and its ``n`` best."""
        data, offsets = text_bytes(column)
        # Like the model, a text is read as if a space came before it.
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], ord(" "))
        offsets = offsets + np.append(0, np.cumsum(full))
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut &= data & 0xC0 != 0x80
        cut[offsets[:-1][full]] = True
        starts = np.flatnonzero(cut)
        which, parts = distinct(data, np.append(starts, len(data))) if len(starts) else (np.zeros(0, np.int64), pa.array([], pa.binary()))
        numbers = self.numbers(parts)[which] if len(starts) else which
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        first = np.searchsorted(starts, offsets)
        ranked = []
        for a, b in itertools.pairwise(first):
            losses = self.losses[numbers[a:b]]
            least = np.argsort(losses, kind="stable")[: n - 1] if b - a < 4 * n else _least(losses, n - 1)
            options = [
                (int(ends[a + i] - ends[a]), int(sizes[a + i]), self.best(parts[which[a + i]].as_py().decode(), n))
                for i in least
                if losses[i] < np.inf
            ]
            ranked.append(_combine(float(self.scores[numbers[a:b]].sum()), options, n))
        return ids, ends[first], ranked


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values, the first of equals."""
    limit = np.partition(values, n - 1)[n - 1] if n else -np.inf
    at = np.flatnonzero(values <= limit)
    return at[np.argsort(values[at], kind="stable")][:n]


def _combine(score: float, options: list[tuple[int, int, list]], n: int) -> list[dict]:
    """The ``n`` least losses over all choices of one segmentation for each part."""
    chosen: list[tuple[float, list[dict]]] = [(0.0, [])]
    for at, size, best in options:
        more = [(best[0][0] - s, [{"at": at, "size": size, "ids": list(ids)}]) for s, ids in best[1:]]
        chosen = heapq.nsmallest(n, [*chosen, *((a + b, x + y) for a, x in chosen for b, y in more)], key=lambda c: c[0])
    return [{"score": score - loss, "changes": changes} for loss, changes in chosen]


def _segmenter(model_file: str) -> Segmenter:
    if model_file not in _workers:
        _workers[model_file] = Segmenter(model_file)
    return _workers[model_file]


RANKED = "array<struct<score:double,changes:array<struct<at:int,size:int,ids:array<int>>>>>"
_CHANGE = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
_RANKED = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def segmented(model: Segmenter, batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Segment batches of ``id`` and ``text``, few texts at a time."""
    for batch in slices(batches, "text", SEGMENT_BYTES):
        ids, offsets, ranked = model.segment(batch.column(1), n)
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(ranked, _RANKED)], ["id", "ids", "ranked"])


def encode(docs: DataFrame, model_file: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segment every whole text: the id, ``ids`` (the best segmentation) and ``ranked``.

    ``ranked`` has the ``n`` best segmentations, best first, with their scores.
    Each is given by its ``changes`` to ``ids``: at place ``at``, ``size`` ids are
    replaced by others.  There are fewer if the text has no more.  Null and
    empty texts have no ids and one segmentation with score 0.
    """
    name = share_file(docs, model_file)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from segmented(_segmenter(SparkFiles.get(name)), batches, n)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(segment, f"id {kind}, ids array<int>, ranked {RANKED}").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, which may also be another model user's; null ids count as empty."""
    forms = Model(model_file).forms

    @F.pandas_udf("string")
    def text(ids):
        # The space before each text isn't part of it.
        return ids.map(lambda own: "" if own is None else b"".join([forms[i] for i in own.tolist()]).decode()[1:])

    return encoded.withColumn("text", text("ids"))
