"""Scoring texts for toxicity with a recurrent network that is trained on labelled documents.

A word enters the network as the embedding of its spelling beside that of its character n-grams, so
an unseen form of a known insult still counts. The network reads overlapping windows that cover the
whole text, and a document is as toxic as its worst window. Labels belong to documents, so training
too learns from each document's worst window.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm import arrays, recurrent
from meterledger.llm.corpus import select_id_and_text
from meterledger.llm.prefixes import build_shingle_sets
from meterledger.llm.word_features import FeatureCounts, Vocabulary, Words
from meterledger.sources.scratch import materialize

WINDOW, STRIDE = 96, 80

_EMBEDDING, _UNITS = 8, 12
_TELLING, _COMMON, _MIN_EVIDENCE = 2048, 64, 24.0
_TEXTS_PER_STEP, _RATE, _DECAY = 32, 0.02, 0.05
_WINDOWS_PER_PASS = 512
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabularies, network weights, and the line that turns a logit into log odds."""

    words: Vocabulary
    grams: Vocabulary
    weights: recurrent.Weights
    slope: float = 1.0
    intercept: float = 0.0

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability of label 1, and the first word of its worst window."""
        logits, places = _Windows(column, self).worst(self.weights)
        odds = self.slope * np.nan_to_num(logits, neginf=0) + self.intercept
        return (
            np.where(np.isfinite(logits), recurrent.sigmoid(odds), 0.0).round(6),
            places,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 8 << 20,
    steps: int = 200,
) -> ToxicityModel:
    """Learn from the documents for which ``labels`` (``doc_id``, ``toxic``) says 0 or 1.

    The model is fitted on a sample: of either label at most half of ``max_documents``, chosen by
    the hash of their ids, and without the longest ones if together they exceed ``max_bytes``. The
    same input gives the same model. A document with both labels is toxic, and of rows that share a
    ``doc_id`` the least text counts.
    """
    toxic = F.col("toxic").cast("int")
    usable = labels.filter(toxic.isin(0, 1)).select(F.col("doc_id").cast("long"), toxic)
    present = usable.join(documents.select("doc_id"), "doc_id", "left_semi")
    labelled = materialize(present.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    clean, marked = (
        labelled.filter(toxic == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    chosen = select_id_and_text(documents).join(
        F.broadcast(clean.union(marked)), "doc_id"
    )
    sample = materialize(
        chosen.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    sizes = np.sort(
        [size for (size,) in sample.select(F.octet_length("text")).collect()]
    )
    too_long = sizes[np.cumsum(sizes) > max_bytes].min(initial=max_bytes + 1)
    rows = (
        sample.filter(F.octet_length("text") < int(too_long))
        .toArrow()
        .sort_by("doc_id")
    )
    share = labelled.agg((F.count_if(toxic == 1) + 0.5) / (F.count("*") + 2)).first()[0]
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), share, steps)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id``, ``score`` from 0 to 1, and ``worst_word``, the worst window's first.

    Only the text plays a part, and all of it, however long. One that is null or has no word scores
    0. Null and repeated ids pass through, and an empty table gives an empty result. Nothing is
    shuffled, and the model's size is fixed at a few thousand embeddings.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            columns = [chunk["doc_id"], *model.scores(chunk["text"])]
            yield pa.record_batch(columns, ["doc_id", "score", "worst_word"])

    return select_id_and_text(documents).mapInArrow(
        score, "doc_id long, score double, worst_word long"
    )


def fit(
    column: pa.Array, labels: np.ndarray, toxic_share: float, steps: int
) -> ToxicityModel:
    """Train on texts and their labels, for a corpus in which ``toxic_share`` has label 1.

    Unless both labels have a text with words, the model gives every text that share as its score.
    """
    random = np.random.default_rng(0)
    distinct = _select_deduplicated_texts(column, labels)
    column, labels = column.take(distinct), labels[distinct]
    words, grams = _build_vocabularies(column, labels)
    weights = recurrent.init_weights(2 * _EMBEDDING, _UNITS, random)
    for name, vocabulary in (("words", words), ("grams", grams)):
        direction = random.normal(0, 0.2, _EMBEDDING).astype(np.float32)
        weights[name] = np.outer(vocabulary.leanings, direction)
    model = ToxicityModel(words, grams, weights)
    parts = [_Windows(part["text"], model) for part in _iter_text_chunks(column)]
    has_words = np.concatenate([[], *(part.counts for part in parts)]) > 0
    if len(set(labels[has_words])) < 2:
        return replace(
            model, slope=0.0, intercept=float(np.log(toxic_share / (1 - toxic_share)))
        )
    windows = parts[0].extended_by(parts[1:])
    _train_weights(weights, windows, labels, steps, random)
    logits = windows.worst(weights)[0]
    slope, intercept = _fit_platt_scaling(
        logits[has_words], labels[has_words], toxic_share
    )
    return replace(model, slope=slope, intercept=intercept)


class _Windows:
    """Texts cut into windows of *inputs*.

    All spellings without a known feature are input 0. Any other has a number, and ``features``
    lists for either table of embeddings which rows belong to which input, in order of the inputs.
    """

    def __init__(self, column: pa.Array, model: ToxicityModel) -> None:
        words = Words(column)
        known_words, word_rows = model.words.find(words.whole)
        known_grams, gram_rows = model.grams.find(words.grams)
        by_word = np.argsort(words.gram_words[known_grams], kind="stable")
        gram_words = words.gram_words[known_grams[by_word]]
        is_known = np.zeros(len(words.whole), bool)
        is_known[known_words] = is_known[gram_words] = True
        number = np.cumsum(is_known) * is_known
        self._inputs = number[words.tokens]
        self._n_inputs = int(is_known.sum()) + 1
        self._features = {
            "words": np.stack([number[known_words], word_rows]),
            "grams": np.stack([number[gram_words], gram_rows[by_word]]),
        }
        self._cut(np.diff(words.offsets))

    def extended_by(self, others: list["_Windows"]) -> "_Windows":
        """Append the texts of ``others``."""
        for other in others:
            shift = self._n_inputs - 1
            self._inputs = np.append(
                self._inputs, other._inputs + shift * (other._inputs > 0)
            )
            for name, pairs in other._features.items():
                self._features[name] = np.hstack(
                    [self._features[name], pairs + [[shift], [0]]]
                )
            self._n_inputs += other._n_inputs - 1
            self._cut(np.append(self._sizes, other._sizes))
        return self

    def worst(self, weights: recurrent.Weights) -> tuple[np.ndarray, np.ndarray]:
        """Each text's greatest logit, minus infinity without words, and where its window starts."""
        logits = np.empty(len(self._starts))
        for first in range(0, len(logits), _WINDOWS_PER_PASS):
            some = slice(first, first + _WINDOWS_PER_PASS)
            logits[some] = self.read(weights, some)[0].logits
        has_words = self.counts > 0
        best = np.lexsort((-logits, arrays.segment_ids(self.counts)))[
            self.firsts[has_words]
        ]
        greatest = np.full(len(has_words), -np.inf)
        places = np.zeros(len(has_words), np.int64)
        greatest[has_words], places[has_words] = logits[best], self._places[best]
        return greatest, places

    def read(
        self,
        weights: recurrent.Weights,
        chosen: np.ndarray | slice,
        remember: bool = False,
    ) -> tuple[recurrent.ForwardPass, "_Embedding"]:
        """Run the network over some of the windows."""
        lengths = self._lengths[chosen]
        words = self._starts[chosen] + np.minimum(
            np.arange(WINDOW)[:, None], lengths - 1
        )
        embedding = _Embedding(self._inputs[words], self._n_inputs, self._features)
        return (
            recurrent.forward(weights, embedding.of(weights), lengths, remember),
            embedding,
        )

    def _cut(self, sizes: np.ndarray) -> None:
        """A text's last window ends with the text, so only a short text has a short window."""
        self._sizes, beyond = sizes, np.maximum(sizes - WINDOW, 0)
        self.counts = np.where(sizes > 0, 1 - (-beyond // STRIDE), 0)
        self.firsts = arrays.lengths_to_offsets(self.counts)[:-1]
        text = arrays.segment_ids(self.counts)
        self._places = np.minimum(
            STRIDE * arrays.concat_ranges(0, self.counts), beyond[text]
        )
        self._starts = arrays.lengths_to_offsets(sizes)[text] + self._places
        self._lengths = np.minimum(sizes, WINDOW)[text]


class _Embedding:
    """The vectors of a batch of inputs: per table, its rows' sum over the root of their number."""

    def __init__(
        self, inputs: np.ndarray, n_inputs: int, features: dict[str, np.ndarray]
    ) -> None:
        is_used = np.zeros(n_inputs, bool)
        is_used[inputs] = True
        number = np.cumsum(is_used) - 1
        self._inputs = number[inputs]
        self._size = number[-1] + 1
        self._terms = {}
        for name, pairs in features.items():
            owner, rows = pairs[:, is_used[pairs[0]]]
            self._terms[name] = (
                number[owner],
                rows,
                np.bincount(owner)[owner, None] ** -0.5,
            )

    def of(self, weights: recurrent.Weights) -> np.ndarray:
        """The vectors, of the shape (step, window, feature)."""
        halves = [
            _scatter_add(owner, weights[name][rows] * scale, self._size)
            for name, (owner, rows, scale) in self._terms.items()
        ]
        return np.hstack(halves).take(self._inputs, axis=0)

    def gradients(
        self, weights: recurrent.Weights, slopes: np.ndarray
    ) -> recurrent.Weights:
        """The tables' gradients, given those of the vectors."""
        summed = _scatter_add(
            self._inputs.ravel(), slopes.reshape(-1, slopes.shape[2]), self._size
        )
        return {
            name: _scatter_add(rows, half[owner] * scale, len(weights[name]))
            for half, (name, (owner, rows, scale)) in zip(
                np.hsplit(summed, 2), self._terms.items()
            )
        }


def _scatter_add(targets: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    columns = [np.bincount(targets, column, size) for column in vectors.T]
    return np.stack(columns, axis=1).astype(np.float32)


def _iter_text_chunks(column: pa.Array) -> Iterator[pa.RecordBatch]:
    return arrays.iter_chunks([pa.record_batch({"text": column})], _CHUNK_BYTES)


def _select_deduplicated_texts(column: pa.Array, labels: np.ndarray) -> np.ndarray:
    """One text per label and least shingle, or a flood of copies would taint their every word."""
    hashes, offsets = build_shingle_sets(pa.table({"text": column}), words=5)
    least = np.append(hashes, np.uint64(0))[offsets[:-1]] * (np.diff(offsets) > 0)
    return np.sort(np.unique(least + labels.astype(np.uint64), return_index=True)[1])


def _build_vocabularies(
    column: pa.Array, labels: np.ndarray
) -> tuple[Vocabulary, Vocabulary]:
    whole, grams = FeatureCounts(), FeatureCounts()
    for label in (0, 1):
        for part in _iter_text_chunks(column.filter(labels == label)):
            words = Words(part["text"])
            whole.add(label, *words.by_text(words.whole, np.arange(len(words.whole))))
            grams.add(label, *words.by_text(words.grams, words.gram_words))
    return (
        whole.vocabulary(_TELLING, _COMMON, _MIN_EVIDENCE),
        grams.vocabulary(_TELLING, 0, _MIN_EVIDENCE),
    )


def _train_weights(
    weights: recurrent.Weights,
    windows: _Windows,
    labels: np.ndarray,
    steps: int,
    random: np.random.Generator,
) -> None:
    """Each step pits a random window of each text against its worst so far, and learns from one."""
    classes = [
        np.flatnonzero((labels == label) & (windows.counts > 0)) for label in (0, 1)
    ]
    worst = windows.firsts + random.integers(np.maximum(windows.counts, 1))
    optimizer = recurrent.Adam(weights, _DECAY)
    for step in range(steps):
        batch = np.concatenate(
            [random.choice(some, _TEXTS_PER_STEP // 2) for some in classes]
        )
        rivals = windows.firsts[batch] + random.integers(windows.counts[batch])
        chosen = np.concatenate([worst[batch], rivals])
        done, embedding = windows.read(weights, chosen, remember=True)
        winners = done.logits.reshape(2, -1).argmax(axis=0) * len(batch) + np.arange(
            len(batch)
        )
        worst[batch] = chosen[winners]
        slopes = np.zeros_like(done.logits)
        slopes[winners] = (
            recurrent.sigmoid(done.logits[winners]) - labels[batch]
        ) / len(batch)
        gradients, d_inputs = recurrent.backward(weights, done, slopes)
        gradients |= embedding.gradients(weights, d_inputs)
        optimizer.step(gradients, _RATE * (1 - step / steps))


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, toxic_share: float
) -> list[float]:
    """Platt's scaling by Newton's method, with either label weighted to its share of the corpus."""
    shares = np.array([1 - toxic_share, toxic_share])
    importance = (shares * len(labels) / np.bincount(labels))[labels]
    design = np.column_stack([logits, np.ones(len(logits))])
    line = np.zeros(2)
    ridge = 0.1
    for _ in range(30):
        predicted = recurrent.sigmoid(design @ line)
        gradient = design.T @ (importance * (predicted - labels)) + ridge * line
        curvature = design.T * (importance * predicted * (1 - predicted)) @ design
        line -= np.linalg.solve(curvature + ridge * np.eye(2), gradient)
    return line.tolist()
