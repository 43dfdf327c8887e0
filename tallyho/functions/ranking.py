"""Exact running totals and exact quantiles without a single-task sort.

A window ordered over a whole table (``Window.orderBy(x)`` with no partition)
runs in one task, and ``percentile_disc`` keeps every distinct value of a group
in one aggregation buffer.  Neither survives a table of billions of rows.

The helpers here let Spark range-partition the rows by (group, value) instead:

1. Each partition then holds a contiguous range, so its number serves as the
   bucket.  The rows are checkpointed once: the bounds come from a sample, and a
   recomputed task must not see others.
2. Per-bucket totals (at most ``groups + partitions`` rows) give each bucket's
   offset.
3. A window partitioned by (group, bucket) adds the running sum inside the
   bucket to the offset.

Tasks shrink as partitions are added, whatever the number and size of groups.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import col_of
from tallyho.session import shared_dir


def cumulative_sums(df: DataFrame, order_col: str, weights: list[str],
                    group_cols: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Add ``cum_<w>`` (sum of ``w`` over rows of the group whose ``order_col``
    is <= this row's, ties included) and ``total_<w>`` for each weight column.

    ``order_col`` must be non-NULL; a NULL group is a group of its own.  Rows
    are typically pre-aggregated to one per distinct order value, which also
    removes skew from repeated values.  ``buckets`` defaults to the session's
    shuffle partitions.
    """
    shared_dir(df.sparkSession)  # gives a local session its checkpoint folder
    order = [*group_cols, order_col]
    ranged = df.repartitionByRange(*order) if buckets is None else df.repartitionByRange(buckets, *order)
    bucketed = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()

    keys = [*group_cols, "_bucket"]
    per_bucket = bucketed.groupBy(*keys).agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    whole = Window.partitionBy(*(group_cols or [F.lit(0)]))
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(k).alias(f"_at_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_bt_{w}").over(whole).alias(f"total_{w}") for w in weights],
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys])
    running = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(offsets, same).select(
        *df.columns,
        *[(F.col(f"_off_{w}") + F.sum(w).over(running)).alias(f"cum_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
    )


def _fraction(p) -> Fraction:
    return Fraction(str(p)) if not isinstance(p, Fraction) else p


def exact_quantiles(df: DataFrame, value_col, disc: dict | None = None,
                    linear: dict | None = None, group_cols: tuple[str, ...] = (),
                    buckets: int | None = None) -> DataFrame:
    """Exact quantiles of a column, one row per group.

    ``disc``   maps an output name to p: the smallest value v such that at least
               p of the non-NULL rows are <= v (``percentile_disc``).
    ``linear`` maps an output name to p: linear interpolation between the sorted
               values at 0-based position p * (n - 1) (NumPy's default).
    Also returns ``n``, the number of non-NULL values.
    """
    disc = disc or {}
    linear = linear or {}
    groups = list(group_cols)
    value = col_of(value_col)
    base = df.select(*groups, value.alias("_v")).where(F.col("_v").isNotNull())
    counts = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_w"))
    cum = cumulative_sums(counts, "_v", ["_w"], tuple(groups), buckets=buckets)
    c, n, v = F.col("cum__w"), F.col("total__w"), F.col("_v")

    aggs = [F.max(n).alias("n")]
    for name, p in disc.items():
        fr = _fraction(p)
        aggs.append(F.min(F.when(c * fr.denominator >= n * fr.numerator, v)).alias(name))
    post = []
    for name, p in linear.items():
        fr = _fraction(p)
        scaled = (n - 1) * fr.numerator
        lo = F.floor(scaled / fr.denominator)
        has_frac = (scaled % fr.denominator) != 0
        aggs.append(F.min(F.when(c > lo, v)).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(c > lo + F.when(has_frac, 1).otherwise(0), v)).alias(f"_{name}_hi"))
        post.append((name, fr))
    grouped = cum.groupBy(*groups).agg(*aggs) if groups else cum.agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("n")] + [F.col(k) for k in disc]
    for name, fr in post:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        frac = ((F.col("n") - 1) * fr.numerator % fr.denominator) / F.lit(float(fr.denominator))
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return grouped.select(*cols)
