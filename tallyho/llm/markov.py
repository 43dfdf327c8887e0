"""Text likelihood under a hidden Markov language model.

Hidden states emit word classes.  A frequent word is a class of its own, the
others share classes by their first bytes, and a word's share of its class is
its smoothed corpus count.  All counts cover every training text: words are
counted with a shuffle, and each Baum-Welch round adds up the expected counts
of all partitions.  Scoring runs the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import Words, hash_ranges, mix, word_chunks

STATES = 8
ROUNDS = 6
FIRST_BYTES, SHARED_CLASSES = 3, 1024
#: A word counts as frequent from this share of all tokens; so there are two million of them at most.
FREQUENT = 5e-7
OWN_CLASSES = 4096
CLASS_TYPE = np.dtype(np.int16)
SEGMENT = 64
SEGMENTS_AT_ONCE = 6000
SCORE_CHUNK_BYTES = 8_000_000

END = np.int64(-(2**62) - 7)  # stands for the end of a text among the word hashes


def _hashes_and_classes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    start = hash_ranges(words.data, words.start, np.minimum(words.end, words.start + FIRST_BYTES))
    return words.hashes().view(np.int64), (start >> np.uint64(54)).astype(np.int32)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, shared, n) for the distinct words of each batch, and its ends of texts."""
    for batch in batches:
        found = [_hashes_and_classes(w) for _, _, w in word_chunks(batch.column("text"), lower=True)]
        if not found:
            continue
        word, shared = (np.concatenate(x) for x in zip(*found))
        word, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(word, END)), pa.array(np.append(shared[first], np.int32(0))),
             pa.array(np.append(n, len(batch)))], ["word", "shared", "n"])


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with count and own class (-1: shared), and each shared class's size."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    shared_mass: np.ndarray
    n_own: int

    def look_up(self, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not frequent) and class of each word."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        there = self.words[place] == words
        own = np.where(there, self.own[place], -1)
        return np.where(there, self.counts[place], -1), np.where(own >= 0, own, self.n_own + shared)


@dataclass
class Chain:
    """``start`` is the state before a text, ``move`` [from, to], ``emit`` [class, state]."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def expected_counts(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of segments (rows) of classes; -1 fills up."""
        none = len(self.emit)  # the class that fills up, which any state emits
        classes = np.where(classes < 0, none, classes).T.copy()
        emit = np.append(self.emit.T, np.ones((len(self.start), 1)), axis=1)
        start = np.repeat(self.start[:, None], classes.shape[1], axis=1)
        seen = np.empty((len(classes), *start.shape))  # [place, state, segment]
        alpha, now = np.empty_like(seen), start
        for t, row in enumerate(classes):
            seen[t] = emit[:, row]
            now = (self.move.T @ now) * seen[t]
            scale = 1 / now.sum(axis=0)
            now *= scale
            seen[t] *= scale
            alpha[t] = now
        moves, beta = np.zeros_like(self.move), np.ones_like(start)
        for t in range(len(classes) - 1, -1, -1):
            alpha[t] *= beta
            ahead = seen[t] * beta
            before = alpha[t - 1] if t else start
            moves += (before * (classes[t] < none)) @ ahead.T
            beta = self.move @ ahead
        emissions = np.stack([np.bincount(classes.ravel(), alpha[:, s].ravel(), minlength=none + 1)[:none]
                              for s in range(len(start))], axis=1)
        return (start * beta).sum(axis=1), self.move * moves, emissions

    @staticmethod
    def from_counts(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> Chain:
        emissions = emissions + 0.1 * (emissions.sum(axis=1, keepdims=True) + 1) / emissions.sum()
        return Chain((starts + 0.1) / (starts + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True),
                     emissions / emissions.sum(axis=0))

    def log10_likelihood(self, classes: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """Scaled forward recursion over whole texts, the end of text included.

        Text i has ``classes[first[i]:first[i + 1]]``; the texts advance together, longest first.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begin, active = first[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(sizes), 1))
        total = np.zeros(len(sizes))
        for t, n in enumerate(active):
            now = (state[:n] @ self.move) * self.emit[classes[begin[:n] + t]]
            scale = now.sum(axis=1)
            state[:n] = now / scale[:, None]
            total[:n] += np.log10(scale)
        total += np.log10(state @ self.move @ self.emit[end])
        out = np.empty(len(sizes))
        out[order] = total
        return out


def _segments(classes: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The texts' classes, each with its end, in rows of ``SEGMENT``; -1 fills up the last."""
    sizes = np.diff(first) + 1
    rows = -(-sizes // SEGMENT)
    used = np.full(rows.sum(), SEGMENT)
    used[np.cumsum(rows) - 1] = sizes - (rows - 1) * SEGMENT
    out = np.full((len(used), SEGMENT), -1, dtype=classes.dtype)
    out[np.arange(SEGMENT) < used[:, None]] = np.insert(classes, first[1:], end)
    return out


def _class_rows(vocabulary: Vocabulary) -> Callable:
    """Every text's classes, two bytes a word, so at most about as much as the text itself."""
    def rows(batches):
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), lower=True):
                _, classes = vocabulary.look_up(*_hashes_and_classes(words))
                borders = (words.first * CLASS_TYPE.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
                    pa.binary(), to - at, [None, pa.py_buffer(borders), pa.py_buffer(classes.astype(CLASS_TYPE))])], ["classes"])
    return rows


def _expected_count_rows(chain: Chain, end: int) -> Callable:
    """(kind, s0, s1, ...): a task's expected emissions by class, moves (-1 - state) and starts (-1000)."""
    def rows(batches):
        starts, moves, emissions = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(chain.emit)
        for batch in batches:
            texts = batch.column("classes").to_pylist()
            first = np.cumsum([0, *map(len, texts)]) // CLASS_TYPE.itemsize
            segments = _segments(np.frombuffer(b"".join(texts), dtype=CLASS_TYPE), first, end)
            for at in range(0, len(segments), SEGMENTS_AT_ONCE):
                found = chain.expected_counts(segments[at:at + SEGMENTS_AT_ONCE])
                starts, moves, emissions = starts + found[0], moves + found[1], emissions + found[2]
        used = np.flatnonzero(emissions.any(axis=1))
        values = np.concatenate([emissions[used], moves, starts[None]])
        kinds = np.concatenate([used, -1 - np.arange(STATES), [-1000]])
        yield pa.RecordBatch.from_arrays([pa.array(kinds), *map(pa.array, values.T.copy())],
                                         ["kind", *(f"s{i}" for i in range(STATES))])
    return rows


def _first_chain(vocabulary: Vocabulary) -> Chain:
    """States that stay for a while and emit each class by its corpus count times a random factor."""
    own = vocabulary.own >= 0
    mass = np.ones(vocabulary.n_own + SHARED_CLASSES)
    mass[vocabulary.own[own]] += vocabulary.counts[own]
    mass[vocabulary.n_own:] = vocabulary.shared_mass
    factors = np.random.default_rng(5).gamma(2.0, 1.0, (len(mass), STATES))
    return Chain.from_counts(np.ones(STATES), 1 + 50 * np.eye(STATES), mass[:, None] * factors)


def _train(texts: DataFrame, vocabulary: Vocabulary, end: int) -> Chain:
    """Baum-Welch rounds, each over all training texts, whose words are looked up once."""
    classes = texts.select("text").mapInArrow(_class_rows(vocabulary), "classes binary").checkpoint()
    chain = _first_chain(vocabulary)
    n_classes = len(chain.emit)
    names = [f"s{i}" for i in range(STATES)]
    for _ in range(ROUNDS):
        counts = classes.mapInArrow(_expected_count_rows(chain, end), ", ".join(["kind long", *(f"{n} double" for n in names)]))
        moves, starts, emissions = np.zeros((STATES, STATES)), np.zeros(STATES), np.zeros((n_classes, STATES))
        for row in counts.groupBy("kind").agg(*[F.sum(n).alias(n) for n in names]).collect():
            if row[0] >= 0:
                emissions[row[0]] = row[1:]
            elif row[0] == -1000:
                starts[:] = row[1:]
            else:
                moves[-1 - row[0]] = row[1:]
        if emissions.any():
            chain = Chain.from_counts(starts, moves, emissions)
    return chain


def _score_rows(vocabulary: Vocabulary, chain: Chain, end: int, end_count: int) -> Callable:
    """A row per text with what its frequent words give, and one for each of its other words.

    Only the latter still need their corpus count; a text's own row gets a word of its own.
    """
    def rows(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, to, words in word_chunks(batch.column("text"), lower=True, chunk_bytes=SCORE_CHUNK_BYTES):
                hashes, shared = _hashes_and_classes(words)
                counts, classes = vocabulary.look_up(hashes, shared)
                text_of, n, frequent = words.text_of, to - at, counts >= 0
                share = np.where(classes >= vocabulary.n_own, -np.log10(vocabulary.shared_mass[shared]), 0.0)
                own = np.where(frequent, np.log10(np.maximum(counts, 0) + 1.0), 0.0)
                base = np.bincount(text_of, own, minlength=n) + np.log10(end_count + 1.0)
                inside = np.bincount(text_of, share + np.where(classes >= vocabulary.n_own, own, 0.0), minlength=n)
                score = chain.log10_likelihood(classes, words.first, end) + inside
                known = np.bincount(text_of, frequent, minlength=n).astype(np.int64) + (end_count > 0)
                rare = np.flatnonzero(~frequent)
                order = rare[np.lexsort((hashes[rare], text_of[rare]))]
                word, text = hashes[order], text_of[order]
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[:len(word)])
                times = np.diff(np.append(new, len(word)))
                none = np.zeros(len(new))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (
                        np.concatenate([ids[at:to], ids[at:to][text[new]]]),
                        np.concatenate([mix(ids[at:to].view(np.uint64)).view(np.int64), word[new]]),
                        np.concatenate([np.zeros(n, dtype=np.int64), times]),
                        np.concatenate([words.counts + 1, np.zeros(len(new), dtype=np.int64)]),
                        np.concatenate([known, np.zeros(len(new), dtype=np.int64)]),
                        np.concatenate([base, none]), np.concatenate([score, none]))],
                    ["doc_id", "word", "times", "n_tokens", "n_known", "base", "score"])
    return rows


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a unigram and a hidden Markov model.

    Both frames need ``doc_id`` (long) and ``text``.  Tokens are the words of a
    text, A-Z taken as a-z, and one end of text; a null text is empty.  Returns
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: known
    tokens occur in the training texts, ``base_score`` adds log10((c + 1) / (N +
    V + 1)) over all tokens, and ``score`` is the hidden Markov model's.  Rows
    that repeat a ``doc_id`` and its text give one row; rows without an id none.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    training = training.select("doc_id", "text").where("doc_id is not null")
    counts = training.select("text").mapInArrow(_token_counts, "word long, shared int, n long").groupBy("word").agg(
        F.min("shared").alias("shared"), F.sum("n").alias("n")).checkpoint()
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") >= n_tokens * FREQUENT).toArrow().sort_by("word")
    words, n = often["word"].to_numpy(), often["n"].to_numpy()
    if not len(words):
        words, n = np.array([END]), np.array([0])
    own = np.full(len(words), -1, dtype=np.int64)
    most = np.argsort(-n, kind="stable")[:OWN_CLASSES]
    own[most] = np.arange(len(most))
    end = int(own[np.searchsorted(words, END)]) if END in words else -1
    n_own = len(most)
    if end < 0:  # the end of a text always is a class of its own
        end, n_own = n_own, n_own + 1
    single = counts.sparkSession.createDataFrame([(int(w),) for w in words[most]], "word long")
    mass = np.ones(SHARED_CLASSES)
    for row in counts.join(F.broadcast(single), "word", "left_anti").groupBy("shared").agg(
            F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[row[0]] += row[1]
    vocabulary = Vocabulary(words, n, own, mass, n_own)
    chain = _train(training, vocabulary, end)
    end_count = int(n[np.searchsorted(words, END)]) if END in words else 0

    parts = docs.mapInArrow(
        _score_rows(vocabulary, chain, end, end_count),
        "doc_id long, word long, times long, n_tokens long, n_known long, base double, score double")
    # Frequent words are settled already, so the join only needs the others.
    rest = counts.where(F.col("n") < n_tokens * FREQUENT).select("word", "n")
    gain = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)
    copies = F.count(F.when(F.col("n_tokens") > 0, 1))
    sums = parts.join(rest, "word", "left").groupBy("doc_id").agg(
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_known"),
        (F.sum(F.col("base") + gain) / copies).alias("base"), (F.sum(F.col("score") + gain) / copies).alias("score"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(n_tokens + n_words + 1.0))).alias("base_score"),
                       "score")
