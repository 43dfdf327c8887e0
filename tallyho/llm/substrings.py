"""Removal of passages that an earlier document already holds.

A passage is repeated if each run of ``min_words`` consecutive words in it also
starts in a document with a smaller id.  Runs are compared level by level: at
the first level each run is represented by one short window of about half, a
quarter, ... of its length, and only runs whose window occurs in two documents
go on to the next level, where windows are twice as long.  The last level
compares the runs themselves.  Text that nobody copied, usually most of it,
thus leaves after the first, thin level.

One Arrow batch settles its own copies first, so a passage that a third of all
documents share sends one row per batch, not per document, to its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallyho.llm.words import Words, full_windows, window_hashes, word_chunks

MIN_WORDS = 13
SHORTEST_WINDOW = 8
ROWS_PER_BATCH = 500_000


def level_lengths(min_words: int) -> list[int]:
    """Window lengths that double, rounded, up to ``min_words``."""
    lengths = [min_words]
    while lengths[0] > SHORTEST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _chosen_windows(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each position the leftmost place of the smallest hash among it and the next ``reach``.

    The choice depends on the words alone, so equal runs choose equal windows.
    """
    least, place, have = hashes, np.arange(len(hashes)), 0
    while have < reach:
        step = min(have + 1, reach - have)
        right, right_place = least[step:], place[step:]
        better = np.flatnonzero(right < least[:len(right)])
        least, place = least.copy(), place.copy()
        least[better], place[better] = right[better], right_place[better]
        have += step
    return place


def _marked(words: Words, positions: pa.Array) -> np.ndarray:
    """A flag per word: whether its place in its text is listed for that text."""
    flags = np.zeros(len(words.start), dtype=bool)
    sizes = positions.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flags[np.repeat(words.first[:-1], sizes) + positions.flatten().to_numpy()] = True
    return flags


def _candidates(words: Words, min_words: int, length: int, before: int | None,
                alive: pa.Array | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows that stand for the runs still in question."""
    hashes = words.hashes()
    open_runs = full_windows(words, min_words)
    if before is not None:
        chosen = _chosen_windows(window_hashes(hashes, before), min_words - before)
        open_runs &= _marked(words, alive)[chosen]
    windows = window_hashes(hashes, length)
    chosen = _chosen_windows(windows, min_words - length)[open_runs]
    if length < min_words and len(chosen):
        chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    return chosen, windows[chosen]


def _window_rows(min_words: int, length: int, before: int | None) -> Callable:
    """Rows (key, doc_id, place, copied) for the candidate windows of each batch.

    ``key`` groups equal windows.  If several documents of a batch hold a
    window, only the smallest id keeps that key; the others are known to be
    copies and travel under their own id, which spreads them.
    """
    last = length == min_words

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            docs, places, keys = [], [], []
            for at, to, words in word_chunks(batch.column("text")):
                alive = None if before is None else batch.column("places")[at:to]
                chosen, hashes = _candidates(words, min_words, length, before, alive)
                text = words.text_of[chosen]
                docs.append(ids[at:to][text])
                places.append((chosen - words.first[text]).astype(np.int32))
                keys.append(hashes)
            if not docs:
                continue
            doc, place, key = (np.concatenate(x) for x in (docs, places, keys))
            if not len(doc):
                continue
            order = np.argsort(key)
            doc, place, key = doc[order], place[order], key[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            group = np.cumsum(new) - 1
            start = np.flatnonzero(new)
            first = np.minimum.reduceat(doc, start)[group]
            copied = doc > first
            key = np.where(copied, doc, key.view(np.int64))
            if not last:  # the first holder goes on too: others are compared with it
                copied = copied | (np.maximum.reduceat(doc, start)[group] > first)
            out = pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc, place, copied)],
                                             ["key", "doc_id", "place", "copied"])
            for at in range(0, len(doc), ROWS_PER_BATCH):
                yield out.slice(at, ROWS_PER_BATCH)

    return rows


def _repeated_places(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, places): starts of the runs that a document with a smaller id holds too."""
    before = places = None
    for length in level_lengths(min_words):
        texts = docs if places is None else docs.join(places, "doc_id")
        rows = texts.mapInArrow(_window_rows(min_words, length, before),
                                "key long, doc_id long, place int, copied boolean")
        same = Window.partitionBy("key")
        first = F.min("doc_id").over(same)
        other = F.col("doc_id") if length == min_words else F.max("doc_id").over(same)
        places = (rows.withColumn("elsewhere", first < other)
                  .where("copied or elsewhere")
                  .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
        before = length
    return places


def _covered(words: Words, runs: np.ndarray, min_words: int) -> np.ndarray:
    """Whether each word lies in one of the runs that start at the flagged words."""
    total = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(len(runs))
    return total[at + 1] > total[np.maximum(at + 1 - min_words, 0)]


def _cut(words: Words, gone: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes left without the words that are gone, and the texts' new borders.

    A removed word takes the white space behind it along; at the end of a text
    the white space before the removed words goes instead.
    """
    n = len(words.start)
    texts = np.append(words.text_start, size)
    kept = np.flatnonzero(~gone)
    removed = np.flatnonzero(gone)
    text = words.text_of[removed]
    following = np.searchsorted(kept, removed)
    next_kept = np.append(kept, n)[following]
    last_kept = np.append(-1, kept)[following]
    at_end = next_kept >= words.first[text + 1]
    has_before = last_kept >= words.first[text]
    begin = np.where(at_end, np.where(has_before, np.append(words.end, 0)[last_kept], texts[text]),
                     words.start[removed])
    stop = np.where(at_end, texts[text + 1], np.append(words.start, size)[next_kept])
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, begin, 1)
    np.subtract.at(change, stop, 1)
    keep = np.cumsum(change[:-1]) == 0
    return words.data[keep], np.concatenate([[0], np.cumsum(keep)])[texts]


def _remove_runs(min_words: int) -> Callable:
    """Replace ``text``, drop ``places`` and append ``n_words`` and ``n_removed``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text")):
                part = batch.slice(at, to - at)
                runs = _marked(words, part.column("places"))
                # A run never reaches the next text, so covered words belong to the run's own text.
                gone = _covered(words, runs, min_words)
                data, borders = _cut(words, gone, len(words.data))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                text = pa.LargeStringArray.from_buffers(
                    len(part), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
                text = pc.if_else(part.column("text").is_valid(), text, None)
                columns = {name: part.column(name) for name in part.schema.names if name != "places"}
                columns |= {"text": text, "n_words": pa.array(words.counts.astype(np.int64)),
                            "n_removed": pa.array(removed.astype(np.int64))}
                yield pa.RecordBatch.from_pydict(columns)

    return rows


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every word that lies in a run of ``min_words`` words which an earlier document holds.

    ``docs`` needs ``doc_id`` (long) and ``text``.  All its rows and columns
    come back: ``text`` is what is left, its words as they were with their own
    white space, and ``n_words`` and ``n_removed`` (replaced if ``docs`` has
    them, as is ``places``) count the words before and those that went.  All
    runs are judged on the input, so the smallest id keeps each passage.

    A null text stays null and has no words; a text shorter than a run loses
    nothing.  Rows that repeat a ``doc_id`` must repeat its text; they are one
    document and treated alike.  Rows without an id are neither compared nor
    changed.  Equal runs are recognised by 64-bit hashes.
    """
    docs = docs.drop("places", "n_words", "n_removed")
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    # Both joins on the id ask for the same rows, so texts are shuffled once for both.
    known, unknown = docs.where("doc_id is not null"), docs.where("doc_id is null")
    places = _repeated_places(known.select("doc_id", "text"), min_words)
    schema = StructType([*docs.schema.fields]).add("n_words", "long").add("n_removed", "long")
    judged = known.join(places, "doc_id", "left").select(*docs.columns, "places").unionByName(
        unknown, allowMissingColumns=True)
    return judged.mapInArrow(_remove_runs(min_words), schema)
