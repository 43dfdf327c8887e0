"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes.  Filters two to four
bytes wide slide over each window, the largest answer of each filter goes into
a softmax layer, and the text takes the mean of its windows' probabilities.
The network is trained in NumPy on a bounded sample of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.sampling import sample_per_class
from tallyho.llm.words import text_buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOWS_AT_ONCE = 128
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 400, 2
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """``filters[k]`` has the answers (width, 256, FILTERS) of one width's filters to each byte."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def features(self, windows: np.ndarray, places: bool = False):
        """Largest answers per window and, on request, where each filter gave it."""
        most, where = [], []
        # One row per place: the largest answers are then taken over whole rows, several times faster.
        data = np.ascontiguousarray(windows.T).astype(np.intp)
        for table in self.filters:
            span = len(data) - len(table) + 1
            answers = table[0].take(data[:span], axis=0)
            for k in range(1, len(table)):
                answers += table[k].take(data[k:k + span], axis=0)
            most.append(answers.max(axis=0))
            if places:
                where.append(answers.argmax(axis=0))
        return (np.concatenate(most, axis=1), where) if places else np.concatenate(most, axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = np.maximum(features, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all bytes of the texts, the last of each filled up with zeros, and their text."""
    sizes = np.diff(borders)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(first[-1] * WINDOW, dtype=np.uint8)
    moved = np.repeat(first[:-1] * WINDOW - (borders[:-1] - borders[0]), sizes)
    out[np.arange(len(moved)) + moved] = data[borders[0]:borders[-1]]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6,
          batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteConvNet:
    """Fit by Adam on the cross-entropy; only the place of a filter's largest answer learns."""
    random = np.random.default_rng(seed)
    filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteConvNet(languages, filters, random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), dtype=np.float32))
    values = [*net.filters, net.weights, net.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            features, where = net.features(windows[rows], places=True)
            wrong = net.probabilities(features)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ net.weights.T) * (features > 0)
            slopes = []
            for i, table in enumerate(net.filters):
                slope, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(table)):
                    seen = windows[rows[:, None], where[i] + k]
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [np.maximum(features, 0).T @ wrong, wrong.sum(axis=0)]
            step += 1
            for v, s, m, q in zip(values, slopes, mean, square):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame) -> ByteConvNet | None:
    """Train on up to two windows of about 400 documents of each ``lang``; None without labels."""
    start = F.pmod(F.xxhash64("doc_id", "part"), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)) + 1
    parts = sample_per_class(labelled.where("text rlike '\\\\p{L}'"), "lang", DOCS_PER_LANGUAGE)
    rows = (parts.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOC))))
            .select("doc_id", "part", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
            .collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.part, r.text))
    languages = sorted({r.lang for r in rows})
    windows = np.zeros((len(rows), WINDOW), dtype=np.uint8)
    for window, row in zip(windows, rows):
        data = row.text.encode()[:WINDOW]
        window[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return train(windows, np.array([languages.index(r.lang) for r in rows]), languages)


def _predictions(net: ByteConvNet) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = text_buffers(batch.column("text"))
            total = np.zeros((len(batch), len(net.languages)))
            at = 0
            while at < len(batch):
                to = int(np.searchsorted(borders, borders[at] + WINDOW * WINDOWS_AT_ONCE, side="right")) - 1
                to = min(max(to, at + 1), len(batch))
                windows, text = cut_windows(data, borders[at:to + 1])
                for k in range(0, len(windows), WINDOWS_AT_ONCE):
                    part = windows[k:k + WINDOWS_AT_ONCE]
                    chances = net.probabilities(net.features(part)) * (part != 0).sum(axis=1, keepdims=True)
                    np.add.at(total, text[k:k + WINDOWS_AT_ONCE] + at, chances)
                at = to
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            best = total.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(net.languages).take(pa.array(best)),
                 pa.array(total[np.arange(len(best)), best]), batch.column("letters")],
                ["doc_id", "lang_pred", "score", "letters"])
    return rows


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each document's language: (doc_id, lang_pred, score).

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labelled`` also ``lang``,
    whose values are the languages to learn.  ``score`` is the probability of
    the prediction, averaged over all windows of the whole text.  A null text,
    or one without a letter, is ``und`` with score 0, and so is every text if
    no labelled row is there.  One row is returned per input row.
    """
    net = fit(labelled)
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters"))
    if net is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.mapInArrow(_predictions(net), "doc_id long, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
