"""Table profiling: shape, column types and presence, duplicates, correlations,
box-plot figures, class balance and histograms.

Every profile is one or two passes over the table.  Per-column profiles are
one built-in aggregation reshaped afterwards; all-pairs correlations use
per-partition moment matrices (``functions.moments``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import present, round_half_up
from tallyho.functions.moments import pairwise_moments, pearson_from_moments
from tallyho.functions.ranking import exact_quantiles


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_info(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: its Spark type (simple form) and the count of values
    that are neither NULL nor NaN.  With ``table_name`` also n_rows and the name."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(present(F.col(f.name), f.dataType.simpleString())).alias(f"_c{i}")
             for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
                     F.col("_n").alias("n_rows"), F.col(f"_c{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if table_name is None:
        return out.select("column", "dtype", "non_null")
    return out.select(F.lit(table_name).alias("table_name"), "column", "dtype", "n_rows", "non_null")


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: rows minus groups of rows equal in ``cols`` (NULL equals NULL).

    Grouping combines map-side, so a value repeated in a third of all rows
    collapses to one partial count per task before the shuffle.
    """
    cols = cols or df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def duplicates_by(df: DataFrame, key_expr, key_name: str) -> DataFrame:
    """Lines and exact duplicates per value of ``key_expr`` (a function of the
    row that is never NULL, so equal rows share it), and overall.

    The overall row has a NULL key and is there for an empty table too.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = groups.groupBy(key_expr.alias(key_name)).agg(
        F.sum("_n").alias("lines"), F.sum(F.col("_n") - 1).alias("n_duplicates"))
    # Each key's row counts once for itself and once overall, so the table is read once.
    both = per_key.select(F.explode(F.array(F.col(key_name), F.lit(None))).alias(key_name), "lines", "n_duplicates")
    none = df.sparkSession.range(1).select(F.lit(None).cast(per_key.schema[key_name].dataType).alias(key_name),
                                           F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("n_duplicates"))
    return both.unionAll(none).groupBy(key_name).agg(F.sum("lines").alias("lines"), F.sum("n_duplicates").alias("n_duplicates"))


def _pearson(df: DataFrame, cols: list[str]) -> list[list[float | None]]:
    """k x k pairwise-complete Pearson r (None for < 2 rows or a constant column).

    One distributed pass of per-partition moment matrices; the diagonal is 1
    wherever the column varies.
    """
    r = pearson_from_moments(pairwise_moments(df, cols))
    out = []
    for i in range(len(cols)):
        row = []
        for j in range(len(cols)):
            v = r[i, j]
            if i == j and not np.isnan(v):
                v = 1.0
            row.append(None if np.isnan(v) else float(v))
        out.append(row)
    return out


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b) of ``cols``, a = b included."""
    r = _pearson(df, cols)
    rows = [(a, b, r[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def correlation_pairs(df: DataFrame, cols: list[str], places: int = 2) -> DataFrame:
    """Strict lower triangle (a after b in column order), r rounded half away from zero."""
    r = _pearson(df, cols)
    rows = [(a, b, r[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols) if i > j]
    out = df.sparkSession.createDataFrame(rows, "a string, b string, r double")
    return out.select("a", "b", round_half_up("r", places).alias("r"))


def target_correlation(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Each column's r with ``target``, strongest positive first."""
    feats = [c for c in cols if c != target]
    r = _pearson(df, feats + [target])
    rows = [(c, r[i][len(feats)]) for i, c in enumerate(feats)]
    out = df.sparkSession.createDataFrame(rows, "feature string, r double")
    return out.orderBy(F.desc_nulls_last("r"))


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))


def boxplot_stats(df: DataFrame, cols: list[str], approximate: bool = False,
                  accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers and outlier count per column.

    Exact quartiles interpolate linearly at p * (n - 1) (distributed exact
    ranks); approximate ones come from ``percentile_approx``.  Whiskers are the
    most extreme values within 1.5 IQR of the quartiles; the fences are one
    row per column, joined back by broadcast for the second pass.
    """
    long = _long(df, cols)
    if approximate:
        q = long.groupBy("column").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
        q = q.select("column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3"))
    else:
        q = exact_quantiles(long, "value", linear={"q1": 0.25, "median": 0.5, "q3": 0.75},
                            group_cols=("column",)).select("column", "q1", "median", "q3")
    fences = q.select("column", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One row per profiled column: bounded by the column list.
    joined = long.join(F.broadcast(fences), "column", "inner")
    v = F.col("value")
    stats = joined.groupBy("column", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("n_outliers"))
    return stats.select("column", "q1", "median", "q3", "low", "high",
                        F.col("n_outliers").cast("bigint").alias("n_outliers"))


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Count, share and ratio to the largest class per value (NULL is a value)."""
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # A single row of totals, attached to each class.
    totals = counts.agg(F.sum("n").alias("_total"), F.max("n").alias("_max"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "value", "n", (F.col("n") / F.col("_total")).alias("share"),
        (F.col("n") / F.col("_max")).alias("ratio"))


def histogram(df: DataFrame, col: str, bins: int = 2) -> DataFrame:
    """Equal-width bins between the minimum and maximum; empty bins kept, the
    last bin closed.  A constant column spans value - 0.5 to value + 0.5."""
    v = F.col(col).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    ends = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    ends = ends.select("lo", "hi", ((F.col("hi") - F.col("lo")) / bins).alias("w"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = all_bins.crossJoin(F.broadcast(ends)).select(
        "bin", "lo", "hi", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("low"),
        F.when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("high"))
    # Division may land one bin off when a value lies on an edge; the published edges decide.
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1
    moved = (F.when(F.col("v") < F.col("lo") + (F.col("guess") - 1) * F.col("w"), F.col("guess") - 1)
             .when(F.col("v") >= F.col("lo") + F.col("guess") * F.col("w"), F.col("guess") + 1)
             .otherwise(F.col("guess")))
    binned = values.crossJoin(F.broadcast(ends)).withColumn("guess", guess).select(
        F.greatest(F.lit(1), F.least(moved, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    # ``bins`` rows: bounded by the parameter.
    return (F.broadcast(edges).join(counts, "bin", "left")
            .select("bin", "low", "high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def majority_baseline(df: DataFrame, label: str) -> DataFrame:
    """The most frequent non-NULL label value (smaller on a tie) and its share."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(
        F.max(F.struct(F.col("n"), F.negative(F.col(label)).alias("neg"))).alias("best"),
        F.sum("n").alias("total"))
    return best.select((-F.col("best.neg")).cast("int").alias("class"),
                       (F.col("best.n") / F.col("total")).alias("accuracy"))
