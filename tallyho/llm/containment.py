"""Search for short test items inside long documents.

The items are partitioned by size.  Each partition keeps so many of the
smallest run hashes of its items (their MinHash sketch) that a document which
holds the asked share of an item must hold at least one of them.  Looking those
few hashes up among all runs of all documents yields the candidates; comparing
the runs themselves settles them.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.joins import bounded_broadcast

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_ROWS = 1_000_000
WHITE_SPACE = " \t\n\x0b\f\r"


def _runs(of) -> Column:
    """``of(word, ...)`` for every run of five lower-cased words of ``text``; null for shorter texts."""
    words = F.split(F.btrim(F.lower("text"), F.lit(WHITE_SPACE)), "[ \\t-\\r]+")

    def runs(words):
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        every = F.transform(starts, lambda i: of(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) >= SHINGLE_WORDS, every)

    # A list of one binds the words to a name: they are split once per text, not once per run.
    return F.get(F.transform(F.array(words), runs), 0)


def _written(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _sketches(items: DataFrame) -> DataFrame:
    """(item_id, run): the smallest hashes of each item, as many as its size partition needs.

    Partition c holds items of 2^c to 2^(c+1) - 1 different runs.  One more hash
    than such an item may lack guarantees that a sufficient match shows up.
    """
    hashes = items.select("item_id", F.explode(_runs(F.xxhash64)).alias("run")).distinct()
    item = Window.partitionBy("item_id")
    largest = F.pow(2.0, F.floor(F.log2(F.count("*").over(item))) + 1) - 1
    needed = F.floor((1 - CONTAINMENT) * largest + 1e-9) + 1
    return (hashes.withColumn("needed", needed)
            .withColumn("place", F.row_number().over(item.orderBy("run")))
            .where("place <= needed").select("item_id", "run"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold at least 80 % of an item's different five-word runs.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, item_id,
    containment``, one row per pair, where containment is the share of the
    item's runs found anywhere in the document.  Upper and lower case count as
    equal.  Null texts, and items or documents of fewer than five words, match
    nothing.  Rows that repeat an id and its text give no further rows.
    """
    texts = docs.select("doc_id", "text")
    runs = texts.select("doc_id", F.explode(_runs(F.xxhash64)).alias("run"))
    candidates = runs.join(bounded_broadcast(_sketches(items), BROADCAST_ROWS), "run").select(
        "doc_id", "item_id").distinct().checkpoint()
    written = items.select("item_id", F.array_distinct(_runs(_written)).alias("item_runs"))
    in_question = candidates.join(bounded_broadcast(written), "item_id")
    pairs = texts.join(bounded_broadcast(in_question), "doc_id").select(
        "doc_id", "item_id", F.size("item_runs").alias("n"),
        F.size(F.array_intersect("item_runs", _runs(_written))).alias("held"))
    return (pairs.select("doc_id", "item_id", (F.col("held") / F.col("n")).alias("containment"))
            .where(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no test item."""
    found = contained_items(docs, items).select("doc_id").distinct()
    return docs.join(bounded_broadcast(found, BROADCAST_ROWS), "doc_id", "left_anti")
