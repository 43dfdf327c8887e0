"""Exact top-k inner products in three phases around one uniform cut-off.

1. Every batch of vectors reports its best few scores for each query.
2. The k-th best of those is a safe cut-off: k vectors reach it, so nothing
   below it can be in the answer.  It is broadcast, and every batch sends the
   entries whose estimated score may reach it.
3. The remaining entries are scored exactly, in integers, and ranked.

Queries are taken in blocks of a bounded size, each against all vectors; a
block's answer is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import fresh_work_path

QUERY_BLOCK = 4096
SCALE = 1024
ROWS_AT_ONCE = 2048
#: Queries whose entries are gathered at once, and entries scored at once: they bound a task's memory.
QUERIES_AT_ONCE, ENTRIES_AT_ONCE = 128, 16384


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _estimates(batch: pa.RecordBatch, queries: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, estimated scores and their largest error, some rows at a time."""
    width = queries.shape[1]
    floats = queries.astype(float)
    length = np.linalg.norm(floats, axis=1)
    for at in range(0, len(batch), ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        rows = _matrix(part.column("vector"), width)
        values = rows.astype(float)
        error = np.outer(np.linalg.norm(values, axis=1), length) * (width * 2.0**-51)
        yield part.column("vec_id").to_numpy(), rows, values @ floats.T, np.where(error < 0.5, 0, error)


def _local_scores(ids: np.ndarray, queries: np.ndarray, k: int) -> Callable:
    """Phase 1: for each query the k best scores, as safe lower values, of a task's vectors."""
    def rows(batches):
        best = np.full((k, len(ids)), -np.inf)
        for batch in batches:
            for vec_ids, _, scores, error in _estimates(batch, queries):
                low = scores - error
                low[vec_ids[:, None] == ids] = -np.inf
                best = -np.partition(-np.concatenate([best, low]), k - 1, axis=0)[:k]
        place, query = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(best[place, query])], ["query_id", "low"])
    return rows


def _exact_scores(vectors: np.ndarray, queries: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs of a vector and a query, in integers."""
    exact = np.empty(len(row), dtype=np.int64)
    for at in range(0, len(row), ENTRIES_AT_ONCE):
        part = slice(at, at + ENTRIES_AT_ONCE)
        exact[part] = np.einsum("ij,ij->i", vectors[row[part]], queries[query[part]])
    return exact


def _sufficient_entries(ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, k: int) -> Callable:
    """Phases 2 and 3: exact scores of all vectors whose estimate may reach the cut-off.

    Of the vectors at hand together, a query needs only its k best, so many
    vectors that tie at the cut-off are not all sent.
    """
    def rows(batches):
        for batch in batches:
            for vec_ids, vectors, scores, error in _estimates(batch, queries):
                enough = (scores + error >= cutoff) & (vec_ids[:, None] != ids)
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    row, query = np.nonzero(enough[:, at:at + QUERIES_AT_ONCE])
                    query += at
                    exact = _exact_scores(vectors, queries, row, query)
                    order = np.lexsort((vec_ids[row], -exact, query))
                    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                    best = order[place < k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query[best]]), pa.array(vec_ids[row[best]]), pa.array(exact[best])],
                        ["query_id", "vec_id", "score"])
    return rows


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k vectors with the highest integer inner product for every query vector.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (numbers, all of one
    length); ``is_query`` picks the query rows.  Components count as
    floor(1024 * x).  Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id, a query never finds its own id, and fewer than k candidates
    give fewer rows.  Vectors that are null or hold a null or non-finite
    component, and rows without an id, take no part.  Products must fit a long.
    Of rows that repeat an id, the one with the largest vector (compared
    component by component) asks, and each of them can be found.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where("vec_id is not null").where(F.size("embedding") > 0).where(finite)
    clean = clean.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    asking = clean.where("asks").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    blocks = max(1, -(-asking.count() // query_block))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    folder = fresh_work_path(spark, "top-products")
    schema = "query_id long, vec_id long, score long, rank int"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not mine:
            continue
        ids = np.array([r.vec_id for r in mine], dtype=np.int64)
        queries = np.array([r.vector for r in mine], dtype=np.int64)
        local = clean.select("vec_id", "vector").mapInArrow(_local_scores(ids, queries, k), "query_id long, low double")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("low")))
        cut = {r.query_id: r.low for r in local.withColumn("place", place).where(F.col("place") <= k)
               .groupBy("query_id").agg(F.min("low").alias("low")).collect()}
        cutoff = np.array([cut.get(i, -np.inf) for i in ids.tolist()])
        found = clean.select("vec_id", "vector").mapInArrow(
            _sufficient_entries(ids, queries, cutoff, k), "query_id long, vec_id long, score long")
        best = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        best.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select("query_id", "rank", "vec_id", "score")
