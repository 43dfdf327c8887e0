"""Sampling documents that resemble a target collection: importance weights over hashed word runs.

Every run of words falls into a bucket.  A bucket's gain is the log ratio of
its share in the target texts to its share in the corpus, a document's weight
is the mean gain of its runs, and documents are drawn without replacement by
weight plus Gumbel noise, which equals sampling in proportion to exp(weight).

Tasks intern the runs of some megabytes of text in an open-addressed table, so
each distinct run is bucketed once and its gain is then gathered per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.words import WORDS, Words, word_chunks
from tallyho.session import shared_dir

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Words are made of ASCII letters and digits and of all longer characters.
LETTERS_AND_DIGITS = np.zeros_like(WORDS)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

_U = np.uint64
# The five multipliers of xxHash64.
_P1, _P2, _P3, _P4, _P5 = (_U(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(64 - bits))


class _Bytes:
    """Reads up to eight bytes from many places of a buffer at once."""

    def __init__(self, data: np.ndarray):
        self.blocks = np.concatenate([data, np.zeros(24 - len(data) % 8, dtype=np.uint8)]).view("<u8")

    def read(self, at: np.ndarray, size) -> np.ndarray:
        shift = ((at & 7) << 3).astype(_U)
        both = (self.blocks[at >> 3] >> shift) | ((self.blocks[(at >> 3) + 1] << (_U(63) - shift)) << _U(1))
        unused = ((8 - np.minimum(size, 8)) << 3).astype(_U) if isinstance(size, np.ndarray) else _U(8 * (8 - size))
        return (both << unused) >> unused


def xxhash64(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """xxHash64 (seed 0) of the byte ranges ``data[start:end]``; ranges must not be empty."""
    source, size, at = _Bytes(data), end - start, start.copy()
    out = np.full(len(start), _P5)
    long = np.flatnonzero(size >= 32)
    if len(long):
        seeds = (int(_P1) + int(_P2)) % 2**64, int(_P2), 0, 2**64 - int(_P1)
        lanes = [np.full(len(long), _U(seed)) for seed in seeds]
        going = np.arange(len(long))
        while len(going):
            for k in range(4):
                lanes[k][going] = _turn(lanes[k][going] + source.read(at[long[going]] + 8 * k, 8) * _P2, 31) * _P1
            at[long[going]] += 32
            going = going[end[long[going]] - at[long[going]] >= 32]
        mixed = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            mixed = (mixed ^ (_turn(lane * _P2, 31) * _P1)) * _P1 + _P4
        out[long] = mixed
    out += size.astype(_U)
    left = np.flatnonzero(end - at >= 8)
    while len(left):
        lane = _turn(source.read(at[left], 8) * _P2, 31) * _P1
        out[left] = _turn(out[left] ^ lane, 27) * _P1 + _P4
        at[left] += 8
        left = left[end[left] - at[left] >= 8]
    left = np.flatnonzero(end - at >= 4)
    out[left] = _turn(out[left] ^ (source.read(at[left], 4) * _P1), 23) * _P2 + _P3
    at[left] += 4
    left = np.flatnonzero(end > at)
    while len(left):
        out[left] = _turn(out[left] ^ (data[at[left]].astype(_U) * _P5), 11) * _P1
        at[left] += 1
        left = left[end[left] > at[left]]
    out ^= out >> _U(33)
    out *= _P2
    out ^= out >> _U(29)
    out *= _P3
    return out ^ (out >> _U(32))


def _same_bytes(source: _Bytes, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    same = np.ones(len(left), dtype=bool)
    going, done = np.arange(len(left)), 0
    while len(going):
        rest = size[going] - done
        same[going] = source.read(left[going] + done, rest) == source.read(right[going] + done, rest)
        done += 8
        going = going[same[going] & (size[going] > done)]
    return same


class RunTable:
    """The distinct byte ranges of a buffer in an open-addressed table.

    ``slots`` holds each range's slot.  A slot holds ``bucket`` and ``count``
    of its range.  Keys are compared by hash first, then byte by byte.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int):
        keys, source = xxhash64(data, start, end), _Bytes(data)
        places = 1 << max(4, (2 * len(start)).bit_length())
        owner = np.full(places, -1)
        probe = (keys & _U(places - 1)).astype(np.int64)
        self.slots = np.empty(len(start), dtype=np.int64)
        pending = np.arange(len(start))
        while len(pending):
            at = probe[pending]
            free = owner[at] < 0
            owner[at[free]] = pending[free]
            held = owner[at]
            size = end[pending] - start[pending]
            found = (keys[held] == keys[pending]) & (end[held] - start[held] == size)
            check = np.flatnonzero(found & (held != pending))
            found[check] = _same_bytes(source, start[held[check]], start[pending[check]], size[check])
            self.slots[pending[found]] = at[found]
            pending = pending[~found]
            probe[pending] = (probe[pending] + 1) & (places - 1)
        used = np.flatnonzero(owner >= 0)
        view = memoryview(np.ascontiguousarray(data))
        first, last = start[owner[used]].tolist(), end[owner[used]].tolist()
        self.bucket = np.zeros(places, dtype=np.int64)
        self.bucket[used] = [crc32(view[a:b]) % buckets for a, b in zip(first, last)]
        self.count = np.bincount(self.slots, minlength=places)


def _runs(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start, end and text number of every run of 1 to ``longest`` words, joined by single spaces."""
    if longest == 1:
        return words.data, words.start, words.end, words.text_of
    inside = LETTERS_AND_DIGITS[words.data] != 0
    keep = np.append(inside, True)
    keep[words.end] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    data = np.append(np.where(inside, words.data, 0x20), 0x20)[keep].astype(np.uint8)
    start, end, text = place[words.start], place[words.end], words.text_of
    parts = [(start, end, text)]
    for more in range(1, longest):
        whole = np.flatnonzero(text[more:] == text[:max(len(text) - more, 0)])
        parts.append((start[whole], end[whole + more], text[whole]))
    return data, *(np.concatenate(x) for x in zip(*parts))


def _bucket_rows(longest: int, buckets: int) -> Callable:
    """(bucket, n): how many runs of a task's texts fall into each bucket."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, words in word_chunks(batch.column("text"), lower=True, kinds=LETTERS_AND_DIGITS):
                table = RunTable(*_runs(words, longest)[:3], buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return rows


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Runs per bucket over all ``text`` values; each task sends at most one row per bucket."""
    found = texts.select("text").mapInArrow(_bucket_rows(longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket floor(1000 ln(target share / corpus share)), one added to every count."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def _weight_rows(longest: int, gains: np.ndarray) -> Callable:
    """(doc_id, n_words, n_features, weight) of every text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), lower=True, kinds=LETTERS_AND_DIGITS):
                data, start, end, text = _runs(words, longest)
                table = RunTable(data, start, end, len(gains))
                features = np.bincount(text, minlength=to - at)
                total = np.zeros(to - at, dtype=np.int64)
                np.add.at(total, text, gains[table.bucket][table.slots])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:to], pa.array(words.counts.astype(np.int64)),
                     pa.array(features), pa.array(total // np.maximum(features, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return rows


def _gumbel(seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                       longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents so that the drawn ones resemble ``target``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``target`` needs ``text``;
    other columns don't matter.  Returns one row per row of ``docs``:
    ``doc_id, n_features`` (runs of 1 to ``longest`` words, repeats counted),
    ``weight`` (mean gain, rounded down), ``score`` (weight plus noise) and
    ``rank``, 1 for the highest score, null if the document was not drawn.

    Only documents of at least ``least_words`` words are drawn; ties go to the
    smaller id.  A null or empty text has no features and a weight of 0.  Rows
    that repeat an id are documents of their own with the same noise; rows
    without an id share one noise value and come first among ties.  An empty
    target gives the rarer words of the corpus the larger gains.
    """
    shared_dir(docs.sparkSession)  # gives a local session its checkpoint folder
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = texts.mapInArrow(_weight_rows(longest, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _gumbel(seed)).withColumn(
        "open", F.col("n_words") >= least_words)
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    # Each partition holds a range of the ranking.  Its borders come from a sample, so the rows are kept.
    ranged = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("part").agg(F.count_if("open").alias("n")).orderBy("part").collect()
    draws = sum(r.n for r in sizes) * percent // 100
    before, starts = 0, []
    for r in sizes:
        starts.append((r.part, before))
        before += r.n
    starts = docs.sparkSession.createDataFrame(starts, "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return ranged.join(F.broadcast(starts), "part").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("open") & (F.col("place") <= draws), F.col("place")).alias("rank"))
