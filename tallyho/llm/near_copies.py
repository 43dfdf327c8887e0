"""Classes of near-copies: weighted MinHash signatures, banding and exact verification.

A text is the bag of its runs of five words.  Its signature follows BagMinHash:
each distinct run starts one Poisson process per power-of-two slice of its
weight axis, a point counts if it lies below the run's weight in the text, and
each signature component keeps the earliest point dealt to it.  Two components
agree with a probability equal to the weighted Jaccard similarity of the bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.id_filter import probably_among
from tallyho.llm.words import Words, full_windows, join_hashes, mix, window_hashes, word_chunks
from tallyho.session import fresh_work_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
#: Places of a band's leaders in the rounds that join most of a large group at little cost.
LEADERS = ((0, 1), (0, 4))
#: Members of one band that a task compares with the texts outside the band's largest class.
MEMBERS_PER_TASK = 1000
#: Of 64 one-bit signature components, those that may differ between candidates.  At a similarity of
#: 0.8 about 6 differ, and more than 16 in one pair of some ten thousand.
MOST_DIFFERENT_BITS = 16
PARITY_LONGS = 16

_ID_BITS = 48
_ID_MASK = np.uint64((1 << _ID_BITS) - 1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of five words; a shorter text is a single run."""
    hashes = words.hashes()
    full = full_windows(words, SHINGLE_WORDS)
    runs, texts = window_hashes(hashes, SHINGLE_WORDS)[full], words.text_of[full]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = hashes[words.first[short]]
        for k in range(1, SHINGLE_WORDS - 1):
            more = words.counts[short] > k
            whole[more] = join_hashes(whole[more], hashes[words.first[short[more]] + k])
        runs, texts = np.concatenate([runs, whole]), np.concatenate([texts, short])
    return texts, runs


def _sorted_bags(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 48-bit run id, sorted by text and id, with repeats next to each other."""
    texts, runs = _shingles(words)
    both = np.sort((texts.astype(np.uint64) << np.uint64(_ID_BITS)) | (runs >> np.uint64(64 - _ID_BITS)))
    return (both >> np.uint64(_ID_BITS)).astype(np.int64), both & _ID_MASK


def bag_signatures(texts: np.ndarray, ids: np.ndarray, weights: np.ndarray, n_texts: int,
                   size: int) -> np.ndarray:
    """BagMinHash signatures, one row per text, from its distinct ids and their whole weights.

    Points of all processes are drawn in rounds, earliest first; a process ends
    once its time lies behind every component of its text's signature.
    """
    signature = np.full(n_texts * size, np.inf)
    base, low, width, weight, text = [ids], [np.zeros(len(ids))], [np.ones(len(ids))], [weights], [texts]
    floor = 1
    while (heavy := np.flatnonzero(weights > floor)).size:
        base.append(mix(ids[heavy] + np.uint64(floor) * _ID_MASK))
        low.append(np.full(len(heavy), floor, dtype=float))
        width.append(low[-1])
        weight.append(weights[heavy])
        text.append(texts[heavy])
        floor *= 2
    base, low, width, weight, text = (np.concatenate(x) for x in (base, low, width, weight, text))
    time, step = np.zeros(len(base)), np.array([0xA24BAED4963EE407], dtype=np.uint64)
    draw = step
    while len(base):
        draw = draw + step
        random = mix(base + draw)
        time = time - np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / width
        random = mix(random)
        part = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        counts = low + np.floor((random >> np.uint64(32)) * 2.0**-32 * width) < weight
        np.minimum.at(signature, text[counts] * size + part[counts], time[counts])
        going = time < signature.reshape(n_texts, size).max(axis=1)[text]
        base, low, width, weight, text, time = (x[going] for x in (base, low, width, weight, text, time))
    return signature.reshape(n_texts, size)


def _bag_items(texts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A 32-bit id for every run of sorted bags, where the n-th repeat of a run has its own id."""
    start = np.concatenate([[True], (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])])[:len(ids)]
    place = np.arange(len(ids))
    repeat = (place - np.maximum.accumulate(np.where(start, place, 0))).astype(np.uint64)
    return (join_hashes(ids, repeat) >> np.uint64(32)).astype(np.uint32)


def _parities(texts: np.ndarray, items: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, for each of 1024 cells, whether an odd number of its items falls there.

    An item that only one of two texts has changes one cell, so two texts
    differ in at least as many items as cells.
    """
    cells = 64 * PARITY_LONGS
    odd = np.bincount(texts * cells + items % cells, minlength=n_texts * cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n_texts, PARITY_LONGS)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, digest, n_runs, bits, parity, bands) for texts that have words."""
    for batch in batches:
        for at, to, words in word_chunks(batch.column("text"), lower=True):
            texts, ids = _sorted_bags(words)
            if not len(ids):
                continue
            start = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])]))
            weights = np.diff(np.append(start, len(ids)))
            signature = bag_signatures(texts[start], ids[start], weights, to - at, BANDS * ROWS)
            parts = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
            for k in range(ROWS):
                bands = join_hashes(bands, parts[:, :, k])
            bits = (mix(parts.reshape(len(parts), -1)) & np.uint64(1)) << np.arange(BANDS * ROWS, dtype=np.uint64)
            full = np.flatnonzero(words.counts)
            # Texts of the same words in the same order are copies: their digests are equal.
            place = (np.arange(len(words.start)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
            digest = np.add.reduceat(join_hashes(words.hashes(), place), words.first[full])
            parity = _parities(texts, _bag_items(texts, ids), to - at)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * x.shape[1]),
                                              pa.array(x[full].view(np.int64).ravel())) for x in (parity, bands)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at:to].take(pa.array(full)), pa.array(digest.view(np.int64)),
                 pa.array(np.bincount(texts, minlength=to - at)[full]),
                 pa.array(np.bitwise_or.reduce(bits, axis=1)[full].view(np.int64)), *lists],
                ["doc_id", "digest", "n_runs", "bits", "parity", "bands"])


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, bag): the ids of the text's runs."""
    for batch in batches:
        for at, to, words in word_chunks(batch.column("text"), lower=True):
            texts, ids = _sorted_bags(words)
            items = _bag_items(texts, ids).view(np.int32)
            borders = np.searchsorted(texts, np.arange(to - at + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at:to], pa.ListArray.from_arrays(pa.array(borders), pa.array(items))],
                ["doc_id", "bag"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read again.

    Unlike a checkpoint, files have a known size.  A checkpoint keeps the
    planner's estimate, which every join multiplies: over many rounds it grows
    until planning never ends.
    """
    spark = rows.sparkSession
    path = fresh_work_path(spark, "near_copies")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_classes(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every document in ``links(a, b)``; the class id is its smallest member.

    Each round takes the smallest label among the neighbours and then that
    label's own label, so long chains shorten by half or more a round.
    """
    edges = links.select(F.col("a").alias("doc_id"), F.col("b").alias("other")).unionAll(
        links.select(F.col("b"), F.col("a"))).distinct()
    edges = _stored(edges)
    labels = _stored(edges.groupBy("doc_id").agg(F.min("other").alias("least")).select(
        "doc_id", F.least("doc_id", "least").alias("class_id")))
    while True:
        of = labels.select(F.col("doc_id").alias("other"), F.col("class_id").alias("next"))
        nearest = edges.join(of, "other").groupBy("doc_id").agg(F.min("next").alias("near"))
        moved = labels.join(nearest, "doc_id").select(
            "doc_id", F.col("class_id").alias("was"), F.least("class_id", "near").alias("other"))
        labels = _stored(moved.join(of, "other").select(
            "doc_id", "was", F.least("other", "next").alias("class_id")))
        if labels.where("class_id < was").isEmpty():
            return labels.select("doc_id", "class_id")
        labels = labels.drop("was")


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose bags overlap enough, counting repeats."""
    left = bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    either = F.size("bag_a") + F.size("bag_b") - common
    return pairs.join(left, "a").join(right, "b").where(common >= SIMILARITY * either).select("a", "b")


def _candidates(members: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """Pairs (a, b) from different classes whose sizes, parities and signature bits allow the similarity."""
    fields = ["doc_id", "class_id", "n_runs", "bits", "parity"]
    others = others.select(*on, *[F.col(x).alias(f"other_{x}") for x in fields])
    cells = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("other_parity", F.lit(i))))
                for i in range(PARITY_LONGS))
    both = F.col("n_runs") + F.col("other_n_runs")
    return (members.join(others, on).where("class_id <> other_class_id")
            .where(F.least("n_runs", "other_n_runs") >= SIMILARITY * F.greatest("n_runs", "other_n_runs"))
            .where(cells <= (1 - SIMILARITY) / (1 + SIMILARITY) * both + 1e-6)
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= MOST_DIFFERENT_BITS)
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
            .distinct())


def _open_pairs(shared: DataFrame) -> DataFrame:
    """Candidates among all pairs of a band that are still in different classes.

    At least one text of such a pair lies outside the band's largest class, so
    only those texts meet the whole band, which is dealt to several tasks.
    """
    largest = shared.groupBy("band", "class_id").count().groupBy("band").agg(
        F.max_by("class_id", F.struct("count", "class_id")).alias("largest"),
        F.ceil(F.sum("count") / MEMBERS_PER_TASK).cast("int").alias("parts"),
        F.count("*").alias("classes")).where("classes > 1")
    members = shared.join(largest, "band")
    outside = members.where("class_id <> largest").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    return _candidates(members, outside, ["band", "part"])


def _links(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Verified links (a, b) that join different texts found in one band to their class.

    In each band every text is first compared with the text that meets most
    others, the centre of a group of edited copies, then with a few members
    picked by a hash of band and document.  That joins most of a large group
    without comparing all its pairs.  A last round compares whatever pairs of a
    band are still in different classes, so no link between classes is missed.
    """
    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = _stored(members.join(sizes, "band"))
    meets = _stored(shared.groupBy("doc_id").agg(F.sum("n").alias("meets")))
    marks = distinct.drop("bands", "digest").join(meets, "doc_id").withColumn("class_id", F.col("doc_id"))
    shared = _stored(shared.drop("n").join(marks, "doc_id"))
    # No exact join here: it would shuffle all texts, and the few bags too many meet no pair.
    bags = _stored(probably_among(texts, "doc_id", meets).mapInArrow(
        _bag_rows, "doc_id long, bag array<int>").dropDuplicates(["doc_id"]))
    links = None
    for done, leaders in LEADERS:
        order = F.desc("meets") if links is None else F.xxhash64("band", "doc_id")
        first = Window.partitionBy("band").orderBy(order, "doc_id")
        led = shared.withColumn("place", F.row_number().over(first)).where(F.col("place") <= leaders).where(
            F.col("place") > done)
        found = _verified(_candidates(shared, led, ["band"]), bags)
        links = _stored(found if links is None else links.unionAll(found))
        classes = connected_classes(links).withColumnRenamed("class_id", "joined")
        shared = _stored(shared.drop("class_id").join(classes, "doc_id", "left").withColumn(
            "class_id", F.coalesce("joined", "doc_id")).drop("joined"))
    return _stored(links.unionAll(_verified(_open_pairs(shared), bags)))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Class of every document: (doc_id, class_id), where class_id is the smallest id of the class.

    Two documents are linked if the bags of their five-word runs (A-Z taken as
    a-z) have a weighted Jaccard similarity of at least 0.8, and a class is
    whatever links connect.  Texts that are equal word by word always share a
    class.  A text of one to four words is one run.  Null texts and texts
    without words are nobody's copy and form classes of their own.  Rows that
    repeat a ``doc_id`` give one row; rows without an id are left out.

    Banding finds a pair of similarity 0.8 with a probability above 0.999.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = _stored(texts.mapInArrow(
        _signature_rows, "doc_id long, digest long, n_runs long, bits long, parity array<long>, bands array<long>"))
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = signed.select("doc_id", "digest").join(first, "digest").select("doc_id", "first_id")
    distinct = signed.join(first, (signed.digest == first.digest) & (signed.doc_id == first.first_id),
                           "left_semi").dropDuplicates(["doc_id"])
    classes = connected_classes(_links(texts, distinct)).withColumnRenamed("doc_id", "first_id")
    copies = copies.join(classes, "first_id", "left").select(
        "doc_id", F.coalesce("class_id", "first_id").alias("class_id"))
    everyone = texts.select("doc_id").withColumn("class_id", F.col("doc_id"))
    return copies.unionAll(everyone).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
