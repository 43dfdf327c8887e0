"""Feed queries without a fixed SQL statement, checked by their laws."""

from pyspark.sql import functions as F

from tallyho.operators import rfm
from tallyho.plans import cohort_profile, dashboard_feeds, retail_rfm


def test_approximate_scores_differ_only_between_boundaries(spark, sf001):
    approx = {(r["customer_id"], r["country"]): r for r in retail_rfm.rfm_scores(spark, sf001).collect()}
    exact = {(r["customer_id"], r["country"]): r for r in retail_rfm.rfm_scores_exact(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    metrics = rfm.rfm_metrics(spark.read.parquet(f"{sf001}/invoice_line.parquet"))
    eb = rfm.quartile_boundaries(metrics, exact=True).first()
    ab = rfm.quartile_boundaries(metrics, exact=False).first()
    for key, a in approx.items():
        e = exact[key]
        for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
            if a[score] != e[score]:
                v = a[metric]
                assert any(min(eb[f"{metric}_{k}"], ab[f"{metric}_{k}"]) <= v
                           <= max(eb[f"{metric}_{k}"], ab[f"{metric}_{k}"]) for k in ("b25", "b50", "b75"))
        assert a["rfm_score"] == f"{a['r_score']}{a['f_score']}{a['m_score']}"


def test_segments_feed_is_published_and_complete(spark, sf001):
    seg = retail_rfm.rfm_segments(spark, sf001)
    assert seg.where(F.col("rfm_segment").isNull()).count() == 0
    assert seg.count() == retail_rfm.rfm_metrics(spark, sf001).count()


def test_boxplot_approx_follows_its_quartiles(spark, sf001):
    stats = {r["column"]: r for r in cohort_profile.boxplot_stats_approx(spark, sf001).collect()}
    patients = spark.read.parquet(f"{sf001}/patient.parquet")
    for col in ("age", "glucose", "bmi"):
        s = stats[col]
        values = sorted(float(r[0]) for r in patients.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        lo, hi = s["q1"] - 1.5 * (s["q3"] - s["q1"]), s["q3"] + 1.5 * (s["q3"] - s["q1"])
        assert s["low"] == min(v for v in values if v >= lo)
        assert s["high"] == max(v for v in values if v <= hi)
        assert s["n_outliers"] == sum(1 for v in values if v < lo or v > hi)
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            left = values[max(0, int(p * (n - 1) - 0.01 * n))]
            right = values[min(n - 1, int(p * (n - 1) + 0.01 * n + 1))]
            assert left <= s[key] <= right


def test_extract_export_counts_match_sources(spark, sf001):
    counts = {r["extract"]: r["row_count"] for r in dashboard_feeds.dashboard_extract_export(spark, sf001).collect()}
    assert counts["employee"] == dashboard_feeds.employee_snapshot(spark, sf001).count()
    assert counts["sales_product"] == dashboard_feeds.sales_product_lines(spark, sf001).count()
    assert counts["sales_territory"] == dashboard_feeds.sales_territories(spark, sf001).count()
    assert counts["rfm"] == retail_rfm.rfm_metrics(spark, sf001).count()
    again = {r["extract"]: r["row_count"] for r in dashboard_feeds.dashboard_extract_export(spark, sf001).collect()}
    assert again == counts


def test_dashboard_measures_agree_with_feeds(spark, sf001):
    m = {(r["dashboard"], r["measure"]): r["value"] for r in dashboard_feeds.dashboard_measures(spark, sf001).collect()}
    kpis = dashboard_feeds.sales_kpis(spark, sf001).first()
    assert m[("sales", "orders")] == kpis["orders"]
    assert abs(m[("sales", "revenue")] - float(kpis["revenue"])) < 1e-6
    assert m[("hr", "headcount")] == dashboard_feeds.employee_snapshot(spark, sf001).count()
    per_segment = sum(v for (d, k), v in m.items() if d == "rfm" and k.startswith("customers: "))
    assert per_segment == m[("rfm", "customers")]
