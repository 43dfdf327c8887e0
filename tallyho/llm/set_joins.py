"""Exact join of texts by the Jaccard similarity of their word runs, with signature trees.

Two linked sets share a run among the first few of each in one common order, so
sets that list the same early run form a group.  Runs that many texts hold come
last in that order, which keeps groups small.  Long sets are dealt by hash into
more parts than the runs in which linked sets can differ, so they share a whole
part and are grouped by that.  Each group is a tree: a node holds the combined
bitmap of its sets' runs, their range of sizes and their classes.  The tree is
walked against itself from the top; a pair of nodes whose bitmaps and sizes rule
out a link is dropped with everything below it.  Two single sets are held
against each other by their parities, which bound the runs that only one of
them has, and what remains is compared run by run.

Before that, each group's sets are compared with one of them.  That links most
of a large group of edited copies, and pairs within one class need no look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.id_filter import probably_among
from tallyho.llm.near_copies import connected_classes
from tallyho.llm.scratch import Scratch
from tallyho.llm.words import Words, full_windows, join_hashes, mix, window_hashes, word_chunks

RUN_WORDS = 5
PERCENT = 80
BITMAP_LONGS = 16
#: Texts are hashed in small chunks, which keeps tasks small: the counts behind a bitmap take 8 KB even for a short text.
CHUNK_BYTES, CHUNK_TEXTS = 500_000, 512
#: Sets of this size and more are grouped by parts of 1.7 runs (3.4 at the end of a doubling of the size).
LONG_SET = 1024
RUNS_PER_PART = 1.7
#: Children of a tree node, and levels above the sets.
FANOUT, LEVELS = 32, 2
#: Runs in at least this many texts of so many bytes may be common; so many of the most frequent are listed.
COMMON_IN_TEXTS, COUNTED_BYTES, MOST_COMMON = 8, 2_000_000, 1 << 16

_U = np.uint64
_BITS = [f"b{i}" for i in range(BITMAP_LONGS)]
_PARITIES = [f"p{i}" for i in range(BITMAP_LONGS)]


def _text_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run; a text with fewer words is one run."""
    hashes = words.hashes()
    full = full_windows(words, length)
    runs, texts = window_hashes(hashes, length)[full], words.text_of[full]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = hashes[words.first[short]] if len(short) else np.zeros(0, dtype=_U)
    for k in range(1, length - 1):
        more = words.counts[short] > k
        whole[more] = join_hashes(whole[more], hashes[words.first[short[more]] + k])
    # The number of words keeps short texts apart from each other and from full runs.
    whole = join_hashes(whole, words.counts[short].astype(_U))
    return np.concatenate([texts, short]), np.concatenate([runs, whole])


def _sets(words: Words, length: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct run of each text, common runs last."""
    texts, runs = _text_runs(words, length)
    keys = [runs, texts]
    if common is not None and len(common):
        at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        keys.insert(1, common[at] == runs)
    order = np.lexsort(keys)
    texts, runs = texts[order], runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], runs[new]


def _common_rows(length: int) -> Callable:
    """(run, n): runs that several neighbouring texts hold."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for _, to, words in word_chunks(batch.column("text"), lower=True, chunk_bytes=CHUNK_BYTES):
                found.append(_sets(words, length)[1])
                size += len(words.data)
                if size < COUNTED_BYTES and to < batch.num_rows:
                    continue
                runs = np.concatenate(found)
                found, size = [], 0
                runs.sort()
                apart = COMMON_IN_TEXTS - 1
                often = np.unique(runs[apart:][runs[apart:] == runs[:-apart]])
                n = np.searchsorted(runs, often, side="right") - np.searchsorted(runs, often)
                yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n)], ["run", "n"])

    return rows


def _digests(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set that doesn't depend on the order of its runs."""
    total = np.concatenate([[_U(0)], np.cumsum(mix(runs), dtype=_U)])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values.view(np.int64)))


def _whole_parts(texts: np.ndarray, runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every part of the long sets.

    Sizes of one doubling have the same number of parts.  A set that a linked
    one may outgrow into the next doubling is dealt again with that number.
    With a similarity of 80 % sets differ in at most 2/9 (0.222) of the larger
    size, and 0.25 times the size or more parts hold two runs or more, so at
    least one of those is equal.  Smaller parts are left out, since a passage
    that many texts share would fill some of them alone.
    """
    found = [(texts[:0], runs[:0])]
    for larger in (False, True):
        doubling = np.floor(np.log2(np.maximum(n, LONG_SET) / LONG_SET)).astype(np.int64)
        dealt = (n >= LONG_SET) & (not larger or 10 * n >= 16 * (LONG_SET << doubling))
        mine = np.flatnonzero(dealt[texts])
        if len(mine):
            parts = ((LONG_SET << (doubling + larger)) / RUNS_PER_PART).astype(np.int64)[texts[mine]]
            part = (runs[mine] >> _U(32)).astype(np.int64) * parts >> 32
            order = np.lexsort((part, texts[mine]))
            text, part, parts = texts[mine][order], part[order], parts[order]
            start = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])]))
            whole = join_hashes(np.add.reduceat(mix(runs[mine][order]), start), (part + parts)[start].astype(_U))
            several = np.diff(np.append(start, len(part))) > 1
            found.append((text[start][several], whole[several]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _signed_rows(length: int, percent: int, common: np.ndarray) -> Callable:
    """(doc_id, n, digest, leads, groups, extra, bitmap, parities) of every text.

    ``groups`` lists the early runs or parts of which a linked set must share
    one; only the first of equal sets in a batch ``leads`` and lists them.
    ``extra`` is how many runs share a bit of the bitmap with another; a parity
    tells whether an odd number of runs falls on the bit.
    """
    by_parts = percent >= 80
    longest = LONG_SET * 5 // 4 if by_parts else np.inf

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, dtype=np.int64)
            for at, to, words in word_chunks(batch.column("text"), lower=True, chunk_bytes=CHUNK_BYTES, most_texts=CHUNK_TEXTS):
                texts, runs = _sets(words, length, common)
                n_texts = to - at
                first = np.searchsorted(texts, np.arange(n_texts + 1))
                n = np.diff(first)
                digest = _digests(runs, first)
                leads = np.zeros(n_texts, dtype=bool)
                leads[np.unique(digest, return_index=True)[1]] = True
                leads &= ~np.isin(digest, seen)
                seen = np.concatenate([seen, digest[leads]])
                early = np.where(leads & (n > 0) & (n <= longest), n - (percent * n + 99) // 100 + 1, 0)
                listed = np.arange(len(runs)) - first[texts] < early[texts]
                group_of, groups = texts[listed], runs[listed]
                if by_parts:
                    more = _whole_parts(texts, runs, np.where(leads, n, 0))
                    group_of, groups = np.concatenate([group_of, more[0]]), np.concatenate([groups, more[1]])
                    order = np.argsort(group_of, kind="stable")
                    group_of, groups = group_of[order], groups[order]
                cells = 64 * BITMAP_LONGS
                held = np.bincount(texts * cells + (runs % _U(cells)).astype(np.int64), minlength=n_texts * cells)
                extra = n - np.count_nonzero(held.reshape(n_texts, cells), axis=1)
                bitmap, parities = (np.packbits(x).view(np.int64).reshape(n_texts, BITMAP_LONGS) for x in (held > 0, held & 1 > 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:to], pa.array(n), pa.array(digest), pa.array(leads),
                     _lists(groups, np.searchsorted(group_of, np.arange(n_texts + 1))), pa.array(extra),
                     *[pa.array(x[:, i]) for x in (bitmap, parities) for i in range(BITMAP_LONGS)]],
                    ["doc_id", "n", "digest", "leads", "groups", "extra", *_BITS, *_PARITIES])

    return rows


def _run_lists(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_chunks(batch.column("text"), lower=True, chunk_bytes=CHUNK_BYTES):
                texts, runs = _sets(words, length)
                first = np.searchsorted(texts, np.arange(to - at + 1))
                yield pa.RecordBatch.from_arrays([pa.array(_digests(runs, first)), _lists(runs, first)], ["digest", "runs"])

    return rows


def _may_link(percent: int) -> Column:
    """Whether any set below node ``a`` may be linked with one below node ``b``."""
    shared = sum(F.bit_count(F.col(f"a.{b}").bitwiseAND(F.col(f"b.{b}"))) for b in _BITS)
    overlap = F.least(shared + F.least("a.extra", "b.extra"), "a.most", "b.most")
    one_class = (F.col("a.class_low") == F.col("b.class_high")) & (F.col("a.class_high") == F.col("b.class_low"))
    return (overlap * (100 + percent) >= (F.col("a.least") + F.col("b.least")) * percent) & ~one_class


def _sets_may_link(percent: int) -> Column:
    """Whether the sets ``a`` and ``b`` may be linked: each run that only one of them has changes one parity."""
    differ = sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITIES)
    return ((differ * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))
            & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent))


def _verified(pairs: DataFrame, runs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough; only the runs of sets in ``pairs`` are moved."""
    left, right = (probably_among(runs.select(F.col("digest").alias(x), F.col("runs").alias(f"runs_{x}")), x, pairs)
                   for x in ("a", "b"))
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(left, "a").join(right, "b").where(
        both * 100 >= (F.size("runs_a") + F.size("runs_b") - both) * percent).select("a", "b")


def _nodes(members: DataFrame, width: int) -> DataFrame:
    """Tree nodes over ``width`` neighbouring sets of a group each."""
    return members.groupBy("run", F.expr(f"place div {width}").alias("node")).agg(
        *[F.bit_or(b).alias(b) for b in _BITS], F.max("extra").alias("extra"), F.min("n").alias("least"),
        F.max("n").alias("most"), F.min("class_id").alias("class_low"), F.max("class_id").alias("class_high"),
        F.min("digest").alias("digest"))


def _pairs(digest_a: str, digest_b: str) -> list[Column]:
    return [F.least(digest_a, digest_b).alias("a"), F.greatest(digest_a, digest_b).alias("b")]


def _tree_pairs(groups: DataFrame, marks: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of sets from different classes of a group that no node of its tree rules out."""
    order = ["run", "class_id", "n", "digest"]
    # Neighbours have one class and similar sizes.  Their places are kept, since range borders are sampled.
    members = scratch.keep(groups.join(marks, "digest").repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("place", F.monotonically_increasing_id()))
    pairs = None
    for level in range(LEVELS, -1, -1):
        nodes = _nodes(members, FANOUT**level) if level else members.select(
            "run", F.col("place").alias("node"), "digest", "class_id", "n", *_PARITIES)
        if pairs is None:
            found = nodes.alias("a").join(nodes.alias("b"), "run")
        else:
            parent = F.expr(f"node div {FANOUT}")
            found = (pairs.join(nodes.withColumn("left", parent).alias("a"), ["run", "left"])
                     .join(nodes.withColumn("right", parent).alias("b"), ["run", "right"]))
        if level:
            found = found.where("a.node <= b.node").where(_may_link(percent))
            pairs = found.select("run", F.col("a.node").alias("left"), F.col("b.node").alias("right"))
    found = found.where("a.node < b.node AND a.class_id <> b.class_id").where(_sets_may_link(percent))
    return found.select(*_pairs("a.digest", "b.digest")).distinct()


def _centre_pairs(groups: DataFrame, marks: DataFrame, by: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of each group's set with the highest ``by`` and its other sets that may link with it."""
    centre = groups.join(marks.select("digest", "meets"), "digest").groupBy("run").agg(
        F.max(F.struct(by.alias("by"), "digest", "class_id")).alias("centre"))
    pairs = groups.join(centre, "run").where("class_id <> centre.class_id").select(
        *_pairs("digest", "centre.digest")).distinct()
    single = marks.select("digest", "n", *_PARITIES)
    return (pairs.withColumnsRenamed({"a": "left", "b": "right"})
            .join(single.withColumn("left", F.col("digest")).alias("a"), "left")
            .join(single.withColumn("right", F.col("digest")).alias("b"), "right")
            .where(_sets_may_link(percent)).select(F.col("left").alias("a"), F.col("right").alias("b")))


def _open_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that still hold several classes; of groups with the same sets only one."""
    classes = connected_classes(links).withColumnsRenamed({"doc_id": "digest", "class_id": "joined"})
    groups = groups.join(classes, "digest", "left").select("run", "digest", F.coalesce("joined", "digest").alias("class_id"))
    members = groups.groupBy("run").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("digest")).alias("first"), F.bit_xor(F.xxhash64("digest", F.lit(1))).alias("second"))
    chosen = members.where("low < high").groupBy("size", "first", "second").agg(F.min("run").alias("run"))
    return groups.join(chosen.select("run"), "run", "left_semi")


def _links(texts: DataFrame, signed: DataFrame, first: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    """All pairs (a, b) of different sets needed to connect what links connect."""
    # Of equal sets one is enough.  Most runs are listed once, so they are shuffled a single time.
    listed = probably_among(signed, "doc_id", first.select(F.col("leader").alias("doc_id"))).select(
        "digest", F.explode("groups").alias("run"))
    same_run = Window.partitionBy("run")
    groups = scratch.keep(listed.withColumns({"low": F.min("digest").over(same_run), "high": F.max("digest").over(same_run)})
                          .where("low < high").select("run", "digest").distinct())
    meets = scratch.keep(groups.groupBy("digest").agg(F.count("*").alias("meets")).join(first, "digest"))
    marks = scratch.keep(probably_among(signed, "digest", meets).drop("groups", "doc_id", "leads").join(
        meets.select("digest", "meets"), "digest").dropDuplicates(["digest"]))
    runs = scratch.keep(probably_among(texts, "doc_id", meets).mapInArrow(
        _run_lists(length), "digest long, runs array<long>"))
    groups, links, compared = groups.withColumn("class_id", F.col("digest")), None, None
    for by in (F.col("meets"), F.xxhash64("digest", "run"), None):
        pairs = _tree_pairs(groups, marks, percent, scratch) if by is None else _centre_pairs(groups, marks, by, percent)
        pairs = scratch.keep(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        compared = pairs if compared is None else compared.unionAll(pairs)
        found = _verified(pairs, runs, percent)
        links = scratch.keep(found if links is None else links.unionAll(found))
        if by is not None:
            groups = scratch.keep(_open_groups(groups, links))
    return links


def linked_components(docs: DataFrame, percent: int = PERCENT, length: int = RUN_WORDS) -> DataFrame:
    """Connected components of documents whose sets of word runs have a Jaccard similarity of ``percent`` %.

    ``docs`` needs ``doc_id`` (long) and ``text``.  A document's set holds its
    distinct runs of ``length`` words (A-Z taken as a-z); a text with fewer
    words is one run.  Returns one row per row of ``docs`` that has an id:
    ``doc_id, n_shingles`` (size of the set) and ``component_id``, the smallest
    id that links reach.  No link is missed.

    Null texts and texts without words have an empty set and are linked with
    nothing.  Rows that repeat an id are documents of their own.  Runs and equal
    sets are recognised by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "set_joins")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    often = texts.mapInArrow(_common_rows(length), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    common = np.sort(np.array([r.run for r in often.orderBy(F.desc("n"), "run").limit(MOST_COMMON).collect()],
                              dtype=np.int64).view(_U))
    signed = scratch.keep(texts.mapInArrow(
        _signed_rows(length, percent, common),
        "doc_id long, n long, digest long, leads boolean, groups array<long>, extra long, "
        + ", ".join(f"{b} long" for b in _BITS + _PARITIES)))
    first = scratch.keep(signed.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("leader")))
    links = _links(texts, signed, first, length, percent, scratch)
    classes = connected_classes(links).withColumnRenamed("doc_id", "digest")
    sets = first.join(classes, "digest", "left").withColumn("class_id", F.coalesce("class_id", "digest"))
    smallest = sets.groupBy("class_id").agg(F.min("doc_id").alias("component_id"))
    component = sets.join(smallest, "class_id").select("digest", "component_id")
    return scratch.finish(signed.select("doc_id", "n", "digest").join(component, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
