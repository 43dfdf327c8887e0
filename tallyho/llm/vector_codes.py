"""Short codes for vectors: a small codebook per part of the vector, fitted on all vectors.

Vectors are cut into equal parts.  Each part is a member of the codebook entry
nearest to it and lives in a task that owns (position, entry, salt).  A round
moves every entry to the mean of its members: owners add up the members they
hold, and only those sums travel.  Then owners look up each member's nearest
entry.  Members that keep their entry stay where they are; only those that
change it go through the next shuffle, to their new owner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Members of one entry that one owner holds at most, about.
MEMBERS_PER_OWNER = 500_000
_DISTANCES_AT_ONCE = 1 << 20


@dataclass
class VectorCodes:
    """``rows`` has one row per coded vector, ``codebooks`` is an array (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def _nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each member's nearest entry; ties go to the lower number."""
    found, errors = [], []
    step = max(1, _DISTANCES_AT_ONCE // max(entries.size, 1))
    for at in range(0, len(members), step):
        apart = members[at:at + step, None, :] - entries[None]
        distance = np.einsum("mec,mec->me", apart, apart)
        found.append(distance.argmin(axis=1))
        errors.append(distance.min(axis=1))
    return np.concatenate(found), np.concatenate(errors)


def _look_up(codebooks: np.ndarray) -> Callable:
    """Set ``next`` and ``error`` from the codebook of each member's position."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            members = batch.column("part").flatten().to_numpy().reshape(len(batch), codebooks.shape[2])
            entry, error = np.zeros(len(batch), dtype=np.int32), np.zeros(len(batch), dtype=np.int64)
            for p in np.unique(position):
                mine = np.flatnonzero(position == p)
                entry[mine], error[mine] = _nearest(members[mine], codebooks[p])
            columns = dict(zip(batch.schema.names, batch.columns)) | {"next": pa.array(entry), "error": pa.array(error)}
            yield pa.RecordBatch.from_pydict(columns, schema=batch.schema)

    return rows


def _looked_up(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    return members.mapInArrow(_look_up(codebooks), members.schema)


def _settled(members: DataFrame, salts: int) -> DataFrame:
    """Members whose entry is the nearest one, each with its owner."""
    salt = F.pmod(F.xxhash64("row"), F.lit(salts))
    return members.withColumn("entry", F.col("next")).repartition("position", "entry", salt)


def _means(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its members, rounded down; entries without members stay."""
    sums = [F.sum(F.get("part", F.lit(i))) for i in range(codebooks.shape[2])]
    moved = codebooks.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        moved[position, entry] = [x // count for x in total]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     keep: tuple[str, ...] = ()) -> VectorCodes:
    """Code every vector by the nearest codebook entry of each of its parts.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (numbers, all of one
    length that ``parts`` divides); columns named in ``keep`` are carried along.
    Components count as floor(256 * x) and should stay below a million.  The
    codebooks start as the parts of the ``entries`` (256 at most) smallest ids
    and take ``rounds`` steps.

    Returns ``vec_id``, the kept columns, ``code`` (two hexadecimal digits per
    part) and ``error`` (squared distance between vector and code).  Vectors
    that are null or empty or hold a null or non-finite component are left out.
    Rows that repeat an id are coded each for itself; a row without an id is
    coded too and counts as the smallest.  An empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "vector_codes")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(F.size("embedding") > 0).where(finite).select(
        F.struct(F.col("vec_id").cast("long").alias("vec_id"), *keep).alias("head"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    first = [r.vector for r in clean.orderBy("head.vec_id", "vector").limit(entries).collect()]
    if len({len(v) % parts for v in first} | {0}) > 1 or len({len(v) for v in first}) > 1:
        raise ValueError(f"vectors must have one length that {parts} divides")
    width = len(first[0]) // parts if first else 1
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, width))
    members = clean.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "head", F.posexplode(cut).alias("position", "part")).select(
        "row", F.when(F.col("position") == 0, F.col("head")).alias("head"), "position", "part",
        F.lit(0).alias("entry"), F.lit(0).alias("next"), F.lit(0).cast("long").alias("error"))
    salts = clean.count() // MEMBERS_PER_OWNER + 1
    if first:
        members = _settled(_looked_up(members, codebooks), salts)
    members = scratch.keep(members)
    for done in range(rounds if first else 0):
        codebooks = _means(members, codebooks)
        members = scratch.keep(_looked_up(members, codebooks))
        if done + 1 < rounds:
            stay, go = members.where("next = entry"), members.where("next <> entry")
            members = stay.unionAll(_settled(go, salts))
    digits = F.transform(F.array_sort(F.collect_list(F.struct("position", "next"))),
                         lambda x: F.lower(F.lpad(F.hex(x["next"]), 2, "0")))
    coded = members.groupBy("row").agg(F.first("head", ignorenulls=True).alias("head"),
                                       F.array_join(digits, "").alias("code"), F.sum("error").alias("error"))
    return VectorCodes(scratch.finish(coded.select("head.*", "code", "error")), codebooks)
