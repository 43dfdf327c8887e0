"""Quality scores from random-indexing word vectors and a small calibrated network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' vectors over the whole corpus.  Words share
a fixed number of rows by hash, so the table has the same size for any corpus.
A document is the mean and spread of its words' vectors; two layers of weights,
trained in NumPy, turn that into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.sampling import sample_per_class
from tallyho.llm.words import WORDS_AND_SIGNS, Words, word_chunks

ROWS, SIZE = 8192, 32
DOCS_PER_CLASS = 2000
HIDDEN = 24


def _rows_of(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(51)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each row's own random vector: the places of its +1 and of its -1."""
    random = np.random.default_rng(7)
    plus = random.integers(0, SIZE, ROWS)
    return plus, (plus + random.integers(1, SIZE, ROWS)) % SIZE


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word row and task: the sum of the index vectors seen next to its words."""
    plus, minus = _index_vectors()
    total = np.zeros(ROWS * SIZE, dtype=np.int64)
    for batch in batches:
        for _, _, words in word_chunks(batch.column("text"), kinds=WORDS_AND_SIGNS):
            row, text = _rows_of(words), words.text_of
            pair = np.flatnonzero(text[1:] == text[:-1])
            for word, neighbour in ((row[pair], row[pair + 1]), (row[pair + 1], row[pair])):
                total += np.bincount(word * SIZE + plus[neighbour], minlength=len(total))
                total -= np.bincount(word * SIZE + minus[neighbour], minlength=len(total))
    seen = np.flatnonzero(total.reshape(ROWS, SIZE).any(axis=1))
    columns = total.reshape(ROWS, SIZE)[seen].T
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, columns)], ["row", *(f"v{i}" for i in range(SIZE))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors (ROWS, SIZE) from the neighbours of all words of all texts."""
    names = [f"v{i}" for i in range(SIZE)]
    sums = texts.select("text").mapInArrow(_context_sums, ", ".join(["row long", *(f"{n} long" for n in names)]))
    vectors = np.zeros((ROWS, SIZE), dtype=np.float32)
    for row in sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_features(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    out = np.zeros((len(words.counts), 2 * SIZE), dtype=np.float32)
    full = np.flatnonzero(words.counts)
    if len(full):
        each, first, n = vectors[_rows_of(words)], words.first[full], words.counts[full, None]
        mean = np.add.reduceat(each, first) / n
        out[full, :SIZE] = mean
        out[full, SIZE:] = np.sqrt(np.maximum(np.add.reduceat(each * each, first) / n - mean * mean, 0))
    return out


@dataclass
class QualityNet:
    """Two layers over standardised features; ``temperature`` divides the log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        first, bias, _, _ = self.layers
        return np.tanh((features - self.centre) / self.scale @ first + bias)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        _, _, last, bias = self.layers
        return 1 / (1 + np.exp(-np.clip((self.hidden(features) @ last + bias) / self.temperature, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = 60,
          rate: float = 0.01, seed: int = 0) -> QualityNet:
    """Fit on four fifths of the rows by Adam, then set the temperature on the last fifth."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(features))
    fitted, rest = order[len(order) // 5:], order[:len(order) // 5]
    layers = [random.normal(0, 0.15, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.15, HIDDEN), np.zeros(1)]
    net = QualityNet(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
    mean, square = [np.zeros_like(v) for v in layers], [np.zeros_like(v) for v in layers]
    weights = weights / weights.mean()
    step = 0
    for _ in range(epochs):
        fitted = random.permutation(fitted)
        for at in range(0, len(fitted), 128):
            rows = fitted[at:at + 128]
            hidden = net.hidden(features[rows])
            wrong = (net.probabilities(features[rows]) - labels[rows]) * weights[rows] / len(rows)
            back = wrong[:, None] * layers[2] * (1 - hidden * hidden)
            inputs = (features[rows] - net.centre) / net.scale
            slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True)]
            step += 1
            for v, s, m, q in zip(layers, slopes, mean, square):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)

    def loss(temperature):
        chance = QualityNet(net.centre, net.scale, layers, temperature).probabilities(features[rest])
        right = np.where(labels[rest] == 1, chance, 1 - chance)
        return -(weights[rest] * np.log(np.maximum(right, 1e-12))).sum()

    if len(rest):
        net.temperature = float(min(np.geomspace(0.5, 8, 33), key=loss))
    return net


def _sampled_features(vectors: np.ndarray) -> Callable:
    def rows(batches):
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), kinds=WORDS_AND_SIGNS):
                features = document_features(words, vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n)[at:to] for n in ("doc_id", "label", "weight")] + [pa.array(list(features))],
                    ["doc_id", "label", "weight", "features"])
    return rows


def _scores(vectors: np.ndarray, net: QualityNet) -> Callable:
    def rows(batches):
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), kinds=WORDS_AND_SIGNS):
                chance = net.probabilities(document_features(words, vectors))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:to], pa.array(chance)], ["doc_id", "score"])
    return rows


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of good quality: (doc_id, score), one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` needs ``doc_id``
    and ``label`` (1 good, 0 bad, null unknown).  Word vectors come from all
    texts; the network learns from about 2000 labelled documents of each class,
    weighted to the classes' real sizes.  Null and empty texts are scored like
    any text, from features of zero.  Without labels every score is 0.5.
    """
    texts = docs.select("doc_id", "text")
    picked = sample_per_class(labels.select("doc_id", F.col("label").cast("int").alias("label")), "label", DOCS_PER_CLASS)
    vectors = word_vectors(texts)
    seen = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "weight", "text").mapInArrow(
        _sampled_features(vectors), "doc_id long, label int, weight double, features array<float>").collect()
    if not seen:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    seen.sort(key=lambda r: (r.doc_id, r.label, r.features))
    net = train(np.array([r.features for r in seen]), np.array([r.label for r in seen]), np.array([r.weight for r in seen]))
    return texts.mapInArrow(_scores(vectors, net), "doc_id long, score double")
