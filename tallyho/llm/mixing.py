"""Order documents so that each source keeps its target share at every point.

Each source's documents are shuffled and cut into blocks.  Under Pfair
scheduling block j of a source with share w may start at slot floor(j / w) and
must be done by slot ceil((j + 1) / w); giving each slot to the released block
with the earliest deadline keeps every source less than one block from its
share.  Releases and deadlines come from the exact weights, so this holds for
any number of sources and blocks.  The driver holds one number per block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.joins import bounded_broadcast

BLOCK_DOCS = 16
DOCS_PER_BUCKET = 5_000
MAX_BROADCAST_BUCKETS = 20_000


def block_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, np.ndarray]:
    """The slots of each source's blocks, by earliest deadline among released blocks.

    Weights are positive, in any unit.  Once a source has run out, the others
    go on at their own rates and close the gaps.
    """
    names, exact = list(blocks), [Fraction(weights[s]) for s in blocks]
    unit = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    whole, left = sum(parts), [blocks[s] for s in names]
    slots = [np.empty(n, dtype=np.int64) for n in left]
    done, time = [0] * len(names), 0
    waiting, ready = [(0, i) for i, n in enumerate(left) if n], []
    for slot in range(sum(left)):
        if not ready:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            i = heappop(waiting)[1]
            heappush(ready, (-(-(done[i] + 1) * whole // parts[i]), i))
        i = heappop(ready)[1]
        slots[i][done[i]] = slot
        done[i] += 1
        time += 1
        if done[i] < left[i]:
            heappush(waiting, (done[i] * whole // parts[i], i))
    return dict(zip(names, slots))


def _source_key() -> Column:
    """A text per source that keeps a null source apart from every named one."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_docs: int = BLOCK_DOCS, seed: int = 0) -> DataFrame:
    """Add the training order that mixes sources by weight: sort by ``slot``, then ``place``.

    ``weights`` gives each source's target share of documents, in any unit; a
    source it lacks, or gives no weight, gets none of the target and follows
    after all others.  By default the weights are the square roots of the
    sources' sizes, which lifts small sources.  Documents without a source are a source of their own (key None).

    All rows and columns of ``docs`` are kept and three are added (a column of
    the same name is replaced): ``slot`` (long), ``place`` in the block (int),
    and ``on_target``, true up to the slot where the first source runs out;
    from there on the others go on among themselves.  Needs ``doc_id`` and
    ``source``.  Documents are ordered within a source by a seeded hash of
    their id; the order of rows that repeat an id is open.
    """
    docs = docs.drop("slot", "place", "on_target").withColumn("_source", _source_key())
    sizes = {r[0]: r[1] for r in docs.groupBy("_source").count().collect()}
    if not sizes:
        return docs.drop("_source").select("*", F.lit(0).cast("long").alias("slot"), F.lit(0).alias("place"),
                                           F.lit(True).alias("on_target"))
    if weights is None:
        shares = {s: n ** 0.5 for s, n in sizes.items()}
    else:
        named = {"" if s is None else f"={s}": w for s, w in weights.items()}
        shares = {s: named.get(s, 0.0) for s in sizes}
    blocks = {s: -(-n // block_docs) for s, n in sizes.items()}
    wanted = {s: n for s, n in blocks.items() if shares[s] > 0}
    slots = block_slots(shares, wanted) if wanted else {}
    last = min((int(at[-1]) for at in slots.values()), default=-1)
    if rest := {s: n for s, n in blocks.items() if s not in wanted}:
        slots |= {s: at + sum(wanted.values()) for s, at in block_slots(rest, rest).items()}

    # Number a source's documents bucket by bucket of their hash, so no task orders a whole source.
    large = [F.lit(x) for s, n in sizes.items() if n > DOCS_PER_BUCKET for x in (s, -(-n // DOCS_PER_BUCKET))]
    buckets = F.coalesce(F.element_at(F.create_map(*large), F.col("_source")), F.lit(1)) if large else F.lit(1)
    docs = docs.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "_bucket", F.floor((F.shiftrightunsigned("_order", 33) * buckets) / F.lit(2.0**31)))
    starts, before = [], dict.fromkeys(sizes, 0)
    for source, bucket, n in sorted(docs.groupBy("_source", "_bucket").count().collect()):
        first = before[source]
        before[source] += n
        starts.append((source, bucket, first % block_docs,
                       slots[source][first // block_docs:(first + n - 1) // block_docs + 1]))
    starts = docs.sparkSession.createDataFrame(pa.table(
        [pa.array(column) for column in zip(*starts)], ["_source", "_bucket", "_start", "_slots"]))

    within = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id")
    numbered = docs.withColumn("_row", F.row_number().over(within) - 1).join(
        bounded_broadcast(starts, MAX_BROADCAST_BUCKETS), ["_source", "_bucket"])
    number = F.col("_start") + F.col("_row")
    return (numbered.withColumn("slot", F.get("_slots", F.floor(number / block_docs).cast("int")))
            .withColumn("place", (number % block_docs).cast("int"))
            .withColumn("on_target", F.col("slot") <= last)
            .drop("_source", "_bucket", "_order", "_row", "_start", "_slots"))
