"""Dropping rows early whose key is not in a set of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter, which bounds what is broadcast to some tens of megabytes.
CELLS = 1 << 20


def _cell_and_mask(key: str) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(hashed, at).bitwiseAND(63).cast("int")) for at in (40, 52)]
    return hashed.bitwiseAND(CELLS - 1), bits[0].bitwiseOR(bits[1])


def probably_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``, and a few others.

    A Bloom filter of fixed size is broadcast, so rows that no later join needs
    leave in the scan, before their texts are shuffled.  Rows of wanted keys
    always stay; the more keys, the more others stay too, which only costs
    their transport.  Null keys leave.  A semi join of the result would be
    planned before the filter and shuffle all rows; an inner join is not.
    """
    cell, mask = _cell_and_mask(key)
    cells = wanted.where(F.col(key).isNotNull()).select(cell.alias("_cell"), mask.alias("_mask")).groupBy("_cell").agg(
        F.bit_or("_mask").alias("_bits"))
    marked = rows.where(F.col(key).isNotNull()).withColumns({"_cell": cell, "_mask": mask})
    return marked.join(F.broadcast(cells), "_cell").where(
        F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask")).select(*rows.columns)
