"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word's features are the word itself if the lexicon has it, its prefixes and
suffixes, and the letter pairs and triples within it; learned transitions tie
neighbouring words together.  Forward-backward gives each word's probability
of each language, so text that switches between languages is labelled word
by word.  A text's language is the one with the largest mean probability.

The model is fitted with numpy on a bounded sample of labelled texts.
Prediction runs in tasks over whole texts, many texts side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasestats.llm.batches import distinct, slices, split_words, text_bytes

#: Bytes that never belong to a word: ASCII other than letters.
SEPARATORS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
UNKNOWN = "und"
CACHE_WORDS = 500_000
SEQUENCE = 64


def letters(word: bytes) -> str:
    """The word's letters in lower case; empty if it has none."""
    word = word.decode(errors="replace").lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def features(word: str) -> list[str]:
    """Lexicon entry, affixes of up to three letters, and letter pairs and triples with word ends."""
    edged = f"<{word}>"
    return [
        "=" + word,
        *("^" + word[:n] for n in (1, 2, 3)),
        *(word[-n:] + "$" for n in (1, 2, 3)),
        *(edged[i : i + 2] for i in range(len(edged) - 1)),
        *(edged[i : i + 3] for i in range(len(edged) - 2)),
    ]


class LanguageModel:
    """Weights of the field: one row per feature and one column per language."""

    def __init__(self, languages: list[str], index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.index, self.weights, self.moves = languages, index, weights, moves
        self.forget()

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("languages", "index", "weights", "moves")}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.languages)), np.float32)
        self.is_word = np.zeros(0, bool)

    def _learn(self, words: list[bytes]) -> None:
        found, sizes, is_word = [], [], []
        for word in words:
            plain = letters(word)
            own = [i for f in features(plain) if (i := self.index.get(f)) is not None] if plain else []
            found += own
            sizes.append(len(own))
            is_word.append(bool(plain))
        scores = sum_rows(self.weights[found], np.array(sizes))
        # Scaled by length, so that a long word doesn't outweigh its neighbours.
        self.scores = np.concatenate([self.scores, scores / np.sqrt(np.maximum(sizes, 1))[:, None]]).astype(np.float32)
        self.is_word = np.concatenate([self.is_word, np.array(is_word, bool)])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def word_numbers(self, words: pa.Array) -> np.ndarray:
        """Rows of ``scores`` for distinct words; unmet words are scored and remembered."""
        names = words.to_pylist()
        new = [x for x in names if x not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self.forget()
            new = names
        if new:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))

    def posteriors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's mean probability of each language, and its number of words with letters."""
        words = split_words(*text_bytes(column), SEPARATORS)
        which, pieces = distinct(words.data, words.offsets)
        numbers = self.word_numbers(pieces)[which] if len(pieces) else np.zeros(0, np.int64)
        is_word = self.is_word[numbers]
        total = forward_backward(self.scores, numbers, is_word, words.first, self.moves)
        count = np.diff(np.append(0, np.cumsum(is_word))[words.first])
        return total / np.maximum(count, 1)[:, None], count

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of one text with its most probable language."""
        words = split_words(*text_bytes(pa.array([text])), SEPARATORS)
        which, pieces = distinct(words.data, words.offsets)
        numbers = self.word_numbers(pieces)[which]
        each = np.zeros((len(numbers), len(self.languages)))
        forward_backward(self.scores, numbers, self.is_word[numbers], words.first, self.moves, each)
        names = pieces.to_pylist()
        return [(names[w].decode(), self.languages[k]) for w, k in zip(which, each.argmax(1))]


def sum_rows(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``rows``; a group of size 0 sums to 0."""
    total = np.zeros((len(sizes), rows.shape[1]))
    full = sizes > 0
    if full.any():
        total[full] = np.add.reduceat(rows, (np.cumsum(sizes) - sizes)[full], axis=0)
    return total


def forward_backward(
    scores: np.ndarray,
    numbers: np.ndarray,
    counted: np.ndarray,
    first: np.ndarray,
    moves: np.ndarray,
    each: np.ndarray | None = None,
    pairs: np.ndarray | None = None,
) -> np.ndarray:
    """Sum of the label probabilities of each text's counted words.

    All texts advance together, one word at a time, longest text first, so
    that those still running are always the first rows.  ``each`` receives
    the probabilities of single words, and ``pairs`` is increased by the
    expected number of moves from one label to another.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, k = first[:-1][order], scores.shape[1]
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    potential = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    ahead = np.empty((len(numbers), k), np.float32)
    now = np.full((len(order), k), 1.0)
    for t, n in enumerate(running):
        at = begin[:n] + t
        now = (now[:n] @ step if t else now[:n]) * potential[numbers[at]]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    total, back = np.zeros((len(order), k)), np.ones((len(order), k))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        share = ahead[at] * back[:n]
        share /= share.sum(1, keepdims=True)
        if each is not None:
            each[at] = share
        total[:n] += share * counted[at, None]
        later = potential[numbers[at]] * back[:n]
        if pairs is not None and t:
            joint = ahead[at - 1][:, :, None] * step * later[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[:n] = later @ step.T
        back[:n] /= back[:n].sum(1, keepdims=True)
    result = np.empty_like(total)
    result[order] = total
    return result


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 200,
    chars_per_text: int = 1000,
    rounds: int = 40,
) -> LanguageModel:
    """Fit the field on labelled texts; rows with a null label or text are left out.

    The sample is bounded: ``texts_per_language`` different texts of each
    language, chosen by a hash of the text, and from each a stretch of
    ``chars_per_text`` characters from anywhere in it.  Stretches of
    different languages are joined into sequences, from which the field
    learns how often text switches.
    """
    text, hashed = F.col(text_col), F.xxhash64(text_col)
    start = F.pmod(hashed, F.greatest(F.lit(1), F.length(text) - chars_per_text + 1)).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    labelled = labelled.where(F.col(lang_col).isNotNull() & text.isNotNull())
    texts = labelled.select(F.col(lang_col).alias("lang"), hashed.alias("hash"), F.substring(text, start, F.lit(chars_per_text)).alias("text"))
    # Copies are dropped by their hashes alone, so that no text is shuffled for it.
    chosen = texts.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    sample = (
        texts.join(F.broadcast(chosen.drop("rank")), ["lang", "hash"])
        .dropDuplicates(["lang", "hash"])
        .orderBy("hash", "lang")
        .select("lang", "text")
        .collect()
    )
    languages = sorted({r.lang for r in sample})
    return _fit([r.text for r in sample], [languages.index(r.lang) for r in sample], languages, rounds)


def _fit(texts: list[str], labels: list[int], languages: list[str], rounds: int) -> LanguageModel:
    k = len(languages)
    words = split_words(*text_bytes(pa.array(texts, pa.string())), SEPARATORS)
    which, pieces = distinct(words.data, words.offsets)
    truth = np.repeat(np.array(labels, np.int64), np.diff(words.first))
    plain = [letters(x) for x in pieces.to_pylist()]
    often = Counter(f for w in plain if w for f in features(w))
    # The lexicon holds words met at least three times; other features must be in three words.
    met = np.bincount(which, minlength=len(plain))
    lexicon = {"=" + w for w, n in zip(plain, met) if n >= 3}
    names = [f for f, n in often.items() if (f in lexicon if f[0] == "=" else n >= 3)]
    index = {f: i for i, f in enumerate(names)}
    own = [[index[f] for f in features(w) if f in index] if w else [] for w in plain]
    sizes = np.array([len(x) for x in own], np.int64)
    flat = np.array([i for x in own for i in x], np.int64)
    of_word = np.repeat(np.arange(len(own)), sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    weights, moves = np.zeros((len(index), k)), np.eye(k)
    used = len(which) // SEQUENCE * SEQUENCE or len(which)
    first = np.append(np.arange(0, used, min(SEQUENCE, used) or 1), used)
    which, truth = which[:used], truth[:used]
    inner = np.ones(used, bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.bincount(truth[inner - 1] * k + truth[inner], minlength=k * k).reshape(k, k)
    past_slopes = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(rounds if used and k > 1 else 0):
        scores = sum_rows(weights[flat], sizes) * scale[:, None]
        each, pairs = np.zeros((used, k)), np.zeros((k, k))
        forward_backward(scores, which, np.ones(used, bool), first, moves, each, pairs)
        gap = -each
        gap[np.arange(used), truth] += 1
        by_word = np.stack([np.bincount(which, gap[:, i], len(own)) for i in range(k)], 1) * scale[:, None]
        slope = np.stack([np.bincount(flat, by_word[of_word, i], len(index)) for i in range(k)], 1) - 0.1 * weights
        slopes = slope, seen - pairs - 0.1 * moves
        for value, gradient, past in zip((weights, moves), slopes, past_slopes):
            past += gradient**2
            value += 0.3 * gradient / np.sqrt(past + 1e-8)
    return LanguageModel(languages, index, weights.astype(np.float32), moves)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id, ``lang_pred``, ``score`` and ``shares``.

    ``score`` is the mean probability of ``lang_pred`` over the text's words,
    and ``shares`` has that of every language.  A text that is null or has no
    letters is ``und`` with score 0, and so is every text if the model knows
    no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            names, score, mean = best_language(model, batch.column(1))
            shares = pa.MapArray.from_arrays(
                np.arange(0, mean.size + 1, max(1, mean.shape[1]), dtype=np.int32)[: len(mean) + 1]
                if mean.shape[1] else np.zeros(len(mean) + 1, np.int32),
                pa.array(model.languages * len(mean), pa.string()),
                pa.array(mean.ravel(), pa.float64()),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), shares], ["id", "lang_pred", "score", "shares"]
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(predict, f"id {kind}, lang_pred string, score double, shares map<string,double>")
    return out.withColumnRenamed("id", id_col)


def best_language(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language and score, and its mean probability of every language."""
    if not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros((len(column), 0))
    mean, count = model.posteriors(column)
    names = [model.languages[i] if n else UNKNOWN for i, n in zip(mean.argmax(1), count)]
    return names, np.clip(mean.max(1), 0, 1), mean


def have_letters(column: pa.Array) -> list[bool]:
    """Whether each text has a letter; a null text has none."""
    texts = column.cast(pa.large_binary()).to_pylist()
    return [any(map(str.isalpha, (x or b"").decode(errors="replace"))) for x in texts]


def keep_recognized(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.0, text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, whose language is recognised with ``min_score`` or more.

    By default only texts without letters go.  A text in two known languages
    has a score near a half, so a higher limit drops such texts too.  If the
    model knows no language, every text with a letter stays, whatever the limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            if not shared.value.languages:
                yield batch.filter(pa.array(have_letters(batch.column(text_col)), pa.bool_()))
                continue
            names, score, _ = best_language(shared.value, batch.column(text_col))
            yield batch.filter(pa.array((score >= min_score) & (np.array(names) != UNKNOWN)))

    return docs.mapInArrow(keep, docs.schema)
