"""Recency / frequency / monetary (RFM) segmentation of retail customers.

Steps:

1. :func:`rfm_metrics` -- one row per (customer_id, country) over a time window.
   Frequency is a distinct count of invoices, computed as a two-level
   aggregation: first per (customer, country, invoice), then per group.  The
   first shuffle is keyed by invoice, so one customer holding a large share of
   all lines still spreads over many tasks, and both levels combine map-side.
2. :func:`quartile_boundaries` -- b25, b50, b75 and the maximum per metric,
   either exact (distributed bucketed ranks, see ``functions.ranking``) or
   from mergeable ``percentile_approx`` sketches.  Only a handful of values.
3. :func:`rfm_scores` -- 1..4 per metric against those boundaries (a one-row
   broadcast), then ``fm_score`` and the three-digit ``rfm_score``.
4. :func:`rfm_segments` -- one of eleven names from (r_score, fm_score).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import elapsed_days, month_end
from tallyho.functions.ranking import exact_quantiles
from tallyho.session import shared_dir

WINDOW_START = dt.datetime(2010, 12, 1, 0, 0, 0)
WINDOW_END = dt.datetime(2011, 12, 2, 0, 0, 0)

METRICS = ("recency", "frequency", "monetary")
METRIC_COLUMNS = ["customer_id", "country", "recency", "frequency", "monetary"]
SCORE_COLUMNS = METRIC_COLUMNS + ["r_score", "f_score", "m_score", "rfm_score", "fm_score"]

# Segment names by recency score (rows) and rounded mean of frequency and
# monetary scores (columns 1..4).
SEGMENT_GRID = {
    4: ("New Customers", "New Customers", "Champions", "Champions"),
    3: ("Promising", "Potential Loyalists", "Need Attention", "Loyal Customers"),
    2: ("Hibernating", "About to Sleep", "About to Sleep", "At Risk"),
    1: ("Lost", "Hibernating", "Cant Lose Them", "Cant Lose Them"),
}

QUARTILES = {"b25": 0.25, "b50": 0.5, "b75": 0.75}


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def in_window(lines: DataFrame, start=WINDOW_START, end=WINDOW_END) -> F.Column:
    return F.col("invoice_ts").between(_ts(start), _ts(end))


def counted_lines(lines: DataFrame, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Lines that can count towards RFM: in the window, positive quantity, known customer."""
    return lines.where(in_window(lines, start, end) & (F.col("quantity") > 0)
                       & F.col("customer_id").isNotNull())


def group_metrics(lines: DataFrame, end=WINDOW_END, recency: str = "elapsed") -> DataFrame:
    """Recency, frequency and monetary per (customer_id, country) of the given lines,
    before the monetary filter.

    ``recency="elapsed"`` counts whole 24-hour periods to ``end``;
    ``recency="calendar"`` counts calendar days between the two dates.
    """
    per_invoice = lines.groupBy("customer_id", "country", "invoice_no").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
        F.max("invoice_ts").alias("last_ts"))
    per_group = per_invoice.groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.max("last_ts").alias("last_ts"))
    if recency == "elapsed":
        days = elapsed_days(F.col("last_ts"), _ts(end))
    elif recency == "calendar":
        days = F.datediff(F.to_date(_ts(end)), F.to_date("last_ts"))
    else:
        raise ValueError(f"recency must be 'elapsed' or 'calendar', not {recency!r}")
    return per_group.select(
        "customer_id", "country",
        days.cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"))


def rfm_metrics(lines: DataFrame, start=WINDOW_START, end=WINDOW_END,
                recency: str = "elapsed") -> DataFrame:
    """One row per (customer_id, country) with positive spend in the window.

    Lines with quantity <= 0 are dropped (returns are not netted), repeated
    lines count each time, and recency is whole 24-hour periods from the
    group's last purchase to ``end``.
    """
    metrics = group_metrics(counted_lines(lines, start, end), end, recency)
    return metrics.where(F.col("monetary") > 0).select(*METRIC_COLUMNS)


def quartile_boundaries(metrics: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row: ``<metric>_b25``, ``_b50``, ``_b75`` and ``_max`` for each metric.

    Exact boundaries are the smallest values with at least p of the rows at or
    below them.  Approximate ones come from ``percentile_approx`` (rank error at
    most n / accuracy); the maximum is always exact.
    """
    if exact:
        # All three metrics in one grouped pass: unpivot to a common exact type
        # (every boundary is an actual metric value, so casting back is exact).
        types = dict(metrics.select(*METRICS).dtypes)
        long = metrics.select(*[F.col(m).cast("decimal(38,4)").alias(m) for m in METRICS]).unpivot(
            [], list(METRICS), "metric", "value")
        q = exact_quantiles(long, "value", disc=QUARTILES, group_cols=("metric",))
        picked = q.agg(*[F.max(F.when(F.col("metric") == m, F.col(k))).cast(types[m]).alias(f"{m}_{k}")
                         for m in METRICS for k in QUARTILES])
        maxes = metrics.agg(*[F.max(m).alias(f"{m}_max") for m in METRICS])
        # Two one-row frames side by side.
        return maxes.crossJoin(picked)
    aggs = []
    for m in METRICS:
        arr = F.percentile_approx(m, list(QUARTILES.values()), accuracy)
        aggs.append(arr.alias(f"{m}_arr"))
        aggs.append(F.max(m).alias(f"{m}_max"))
    raw = metrics.agg(*aggs)
    cols = []
    for m in METRICS:
        cols += [F.col(f"{m}_arr")[i].alias(f"{m}_{k}") for i, k in enumerate(QUARTILES)]
        cols.append(F.col(f"{m}_max"))
    return raw.select(*cols)


def _band(metric: str) -> F.Column:
    """1..4: the first of b25, b50, b75, max that the value does not exceed."""
    v = F.col(metric)
    return (F.when(v <= F.col(f"{metric}_b25"), 1)
            .when(v <= F.col(f"{metric}_b50"), 2)
            .when(v <= F.col(f"{metric}_b75"), 3)
            .when(v <= F.col(f"{metric}_max"), 4))


def rfm_scores(metrics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Quartile scores per metric (recency reversed), fm_score and rfm_score.

    ``boundaries`` is the one-row frame of :func:`quartile_boundaries`.
    """
    scored = metrics.crossJoin(F.broadcast(boundaries)).select(
        *metrics.columns,
        (F.lit(5) - _band("recency")).cast("int").alias("r_score"),
        _band("frequency").cast("int").alias("f_score"),
        _band("monetary").cast("int").alias("m_score"))
    fm = F.floor((F.col("f_score") + F.col("m_score") + F.lit(1)) / F.lit(2)).cast("int")
    return scored.select(
        *metrics.columns, "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
        fm.alias("fm_score"))


def segment_of(r_score="r_score", fm_score="fm_score", grid=None) -> F.Column:
    """Segment name for (r_score, fm_score) from a 4 x 4 grid."""
    grid = grid or SEGMENT_GRID
    r, fm = F.col(r_score), F.col(fm_score)
    expr = None
    for r_value, names in grid.items():
        for fm_value, name in enumerate(names, start=1):
            cond = (r == r_value) & (fm == fm_value)
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def rfm_segments(scores: DataFrame, grid=None) -> DataFrame:
    return scores.withColumn("rfm_segment", segment_of(grid=grid))


def segment_summary(segments: DataFrame, by=("rfm_segment",), with_means: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast("decimal(38,4)").alias("monetary")]
    if with_means:
        aggs += [F.avg(F.col("recency").cast("double")).alias("mean_recency"),
                 F.avg(F.col("frequency").cast("double")).alias("mean_frequency")]
    return segments.groupBy(*by).agg(*aggs)


def boundaries_long(boundaries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Boundaries as one row per metric with exact p0 and p100, as doubles."""
    mins = metrics.agg(*[F.min(m).alias(f"{m}_min") for m in METRICS])
    # Two one-row frames side by side.
    both = boundaries.crossJoin(mins)
    rows = [F.struct(F.lit(m).alias("metric"),
                     F.col(f"{m}_min").cast("double").alias("p0"),
                     F.col(f"{m}_b25").cast("double").alias("p25"),
                     F.col(f"{m}_b50").cast("double").alias("p50"),
                     F.col(f"{m}_b75").cast("double").alias("p75"),
                     F.col(f"{m}_max").cast("double").alias("p100")) for m in METRICS]
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quarantine(lines: DataFrame, start=WINDOW_START, end=WINDOW_END,
               broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every line with a ``reason`` column: NULL for lines RFM counts, else the
    first reason that excludes it.

    One pass over the lines finds the groups whose total spend is not positive;
    that set is usually small and is kept.  If a size check allows to broadcast
    it, a second pass gives every line its reason.  Otherwise only the lines
    that pass the row-level rules are joined, by shuffle, so that lines with a
    NULL customer cannot pile up in one task.
    """
    shared_dir(lines.sparkSession)  # gives a local session its checkpoint folder
    qualifies = in_window(lines, start, end) & (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    row_reason = (F.when(~in_window(lines, start, end), "out_of_range")
                  .when(F.col("quantity") <= 0, "non_positive_quantity")
                  .when(F.col("customer_id").isNull(), "missing_customer"))
    kept = lines.where(qualifies)
    bad_groups = (kept.groupBy("customer_id", "country")
                  .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_spend"))
                  .where(F.col("_spend") <= 0)
                  .select("customer_id", "country", F.lit("non_positive_monetary").alias("_group_reason")).checkpoint())
    if bad_groups.count() <= broadcast_rows:
        judged = lines.join(F.broadcast(bad_groups), ["customer_id", "country"], "left")
        return judged.select(*lines.columns, F.when(qualifies, F.col("_group_reason")).otherwise(row_reason).alias("reason"))
    excluded = lines.where(~qualifies | qualifies.isNull()).select(*lines.columns, row_reason.alias("reason"))
    judged = kept.join(bad_groups, ["customer_id", "country"], "left")
    return excluded.unionByName(judged.select(*lines.columns, F.col("_group_reason").alias("reason")))


def order_customer_metrics(orders: DataFrame) -> DataFrame:
    """RFM metrics of warehouse accounts from their orders: recency against the
    newest order of the whole table."""
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_ts"),
        F.count("order_id").alias("frequency"),
        F.sum("total_due").alias("monetary"))
    # A one-row aggregate: the newest order time of the whole table.
    newest = F.broadcast(orders.agg(F.max("order_ts").alias("newest_ts")))
    return per_customer.crossJoin(newest).select(
        "customer_id",
        elapsed_days(F.col("last_ts"), F.col("newest_ts")).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(29,4)").alias("monetary"))


def window_segments(lines: DataFrame, start, end) -> DataFrame:
    """Exact-boundary RFM segments over lines with ``start <= invoice_ts < end``,
    recency measured to ``end``."""
    kept = lines.where((F.col("invoice_ts") >= _ts(start)) & (F.col("invoice_ts") < _ts(end))
                       & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    metrics = group_metrics(kept, end).where(F.col("monetary") > 0).checkpoint(eager=True)
    scores = rfm_scores(metrics, quartile_boundaries(metrics, exact=True))
    return rfm_segments(scores).select("customer_id", "country", "rfm_segment")


ABSENT = "Not Active"


def segment_transitions(lines: DataFrame, start, split, end) -> DataFrame:
    """Customers per (from_segment, to_segment) between two consecutive windows
    [start, split) and [split, end).  A customer and country missing from a
    window counts as 'Not Active' there.  Both sides have one row per
    (customer_id, country), so the full outer join is one-to-one."""
    before = window_segments(lines, start, split).withColumnRenamed("rfm_segment", "from_segment")
    after = window_segments(lines, split, end).withColumnRenamed("rfm_segment", "to_segment")
    joined = before.join(after, ["customer_id", "country"], "full_outer")
    return (joined.select(F.coalesce("from_segment", F.lit(ABSENT)).alias("from_segment"),
                          F.coalesce("to_segment", F.lit(ABSENT)).alias("to_segment"))
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Monthly purchase cohorts: for customers whose first purchase fell in
    ``cohort_month``, how many bought again ``months_since`` months later.

    Purchases are lines with a positive quantity and a known customer.  Lines
    are first reduced to distinct (customer, month) pairs, so the join with each
    customer's first month is one row per customer on one side and a handful of
    months per customer on the other; no customer can skew it.
    """
    bought = (lines.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
              .select("customer_id", month_end("invoice_ts").alias("month")).distinct())
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = bought.join(first, "customer_id", "inner").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))
