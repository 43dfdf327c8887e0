"""Folds and bounded samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """A fold from 0 to ``parts - 1`` by CRC-32 of ``doc_id`` written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label value, picked by a hash of ``doc_id``.

    Adds ``weight``, the number of rows each picked row stands for.  Rows with
    a null label are left out; a class of fewer rows is taken whole.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows.withColumn("weight", F.lit(1.0))
    stands_for = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max(1.0, n / per_class))])
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("weight", F.element_at(stands_for, F.col(label))).where(chance * F.col("weight") < 1)
