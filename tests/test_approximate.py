"""Approximate results checked by their allowed error against exact ranks."""

import math

import numpy as np

from tallyho.operators import rfm
from tallyho.plans import regional_sales, relational, retail_rfm


def _rank_window(sorted_values, value):
    """1-based positions (first, last) that ``value`` occupies in the sorted list."""
    first = int(np.searchsorted(sorted_values, value, side="left")) + 1
    last = int(np.searchsorted(sorted_values, value, side="right"))
    return first, last


def test_order_value_quantiles_rank_error(spark, sf001):
    rows = relational.order_value_quantiles(spark, sf001).orderBy("position").collect()
    totals = np.sort(np.array([float(r[0]) for r in
                               spark.read.parquet(f"{sf001}/order_header.parquet").select("total_due").collect()]))
    n = len(totals)
    assert len(rows) == 5
    assert rows[0]["boundary"] == totals[0] and rows[-1]["boundary"] == totals[-1]
    for r in rows[1:-1]:
        target = max(1, math.ceil(r["position"] / 4 * n))
        first, last = _rank_window(totals, r["boundary"])
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_rfm_approximate_boundaries_within_rank_error(spark, sf001):
    metrics = rfm.rfm_metrics(spark.read.parquet(f"{sf001}/invoice_line.parquet"))
    approx = {r["metric"]: r for r in retail_rfm.rfm_quartile_boundaries(spark, sf001).collect()}
    for m in rfm.METRICS:
        values = np.sort(np.array([float(r[0]) for r in metrics.select(m).collect()]))
        n = len(values)
        row = approx[m]
        assert row["p0"] == values[0] and row["p100"] == values[-1]
        assert row["p0"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["p100"]
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(p * n)
            first, last = _rank_window(values, row[key])
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_sketch_counts_close_to_exact(spark, sf001):
    exact = {tuple(r[:3]): r for r in regional_sales.monthly_sales(spark, sf001).collect()}
    approx = {tuple(r[:3]): r for r in regional_sales.monthly_sales_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["total_with_tax"] == e["total_with_tax"]
        for c in ("number_orders", "number_customers", "number_sales_persons"):
            if e[c] < 100:
                assert a[c] == e[c]
            else:
                assert abs(a[c] - e[c]) <= 0.15 * e[c]
