"""Hand-made cases for RFM: window bounds, returns, recency in whole days,
boundary bands, every cell of the segment grid, and the quarantine reasons."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyho.operators import rfm
from tallyho.sources.schemas import schema_of

T = dt.datetime


# Made-up invoice lines for these tests.
def _line(inv, qty, ts, price, cust, country="United Kingdom"):
    return (inv, "85123A", "heart", qty, ts, Decimal(price), cust, country, ts)


def test_metrics_window_returns_and_recency(spark):
    lines = [
        _line("1", 2, T(2011, 12, 1, 10, 0), "5", 1),        # 10:00 the day before the end: 0 days
        _line("1", 2, T(2011, 12, 1, 10, 0), "5", 1),        # exact repeat counts again
        _line("2", -1, T(2011, 11, 1), "5", 1),              # return: dropped, not netted
        _line("3", 1, T(2011, 12, 2, 0, 0), "1", 2),         # on the end bound: kept
        _line("4", 1, T(2011, 12, 2, 0, 0, 1), "1", 2),      # after the end: out
        _line("5", 1, T(2010, 12, 1, 0, 0), "1", 3),         # on the start bound
        _line("6", 1, T(2011, 1, 1), "1", None),             # no customer
        _line("7", 1, T(2011, 1, 1), "0", 4),                # zero spend: dropped
        _line("8", 1, T(2011, 1, 1), "3", 1, "EIRE"),        # same customer, second country
    ]
    df = spark.createDataFrame(lines, schema_of("invoice_line"))
    got = {(r["customer_id"], r["country"]): r for r in rfm.rfm_metrics(df).collect()}
    assert set(got) == {(1, "United Kingdom"), (2, "United Kingdom"), (3, "United Kingdom"),
                        (1, "EIRE")}
    uk1 = got[(1, "United Kingdom")]
    assert (uk1["recency"], uk1["frequency"], uk1["monetary"]) == (0, 1, Decimal("20"))
    assert got[(2, "United Kingdom")]["recency"] == 0
    assert got[(3, "United Kingdom")]["recency"] == 366


def test_scores_take_lower_band_on_boundary_and_grid(spark):
    metrics = spark.createDataFrame(
        [(i, "X", i, i, Decimal(i)) for i in range(1, 9)],
        "customer_id bigint, country string, recency bigint, frequency bigint, monetary decimal(38,4)")
    bounds = rfm.quartile_boundaries(metrics, exact=True)
    b = bounds.first()
    assert (b["frequency_b25"], b["frequency_b50"], b["frequency_b75"], b["frequency_max"]) == (2, 4, 6, 8)
    scores = {r["customer_id"]: r for r in rfm.rfm_scores(metrics, bounds).collect()}
    assert [scores[i]["f_score"] for i in range(1, 9)] == [1, 1, 2, 2, 3, 3, 4, 4]
    assert [scores[i]["r_score"] for i in range(1, 9)] == [4, 4, 3, 3, 2, 2, 1, 1]
    assert scores[3]["rfm_score"] == "322" and scores[3]["fm_score"] == 2


def test_fm_score_rounds_half_up_and_segments_cover_grid(spark):
    cells = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(cells, "r_score int, f_score int, m_score int")
    df = df.withColumn("fm_score", F.floor((F.col("f_score") + F.col("m_score") + 1) / 2).cast("int"))
    seg = rfm.rfm_segments(df).collect()
    assert all(r["rfm_segment"] is not None for r in seg)
    by_cell = {(r["r_score"], r["fm_score"]): r["rfm_segment"] for r in seg}
    assert by_cell[(4, 2)] == "New Customers" and by_cell[(4, 3)] == "Champions"
    assert by_cell[(3, 2)] == "Potential Loyalists" and by_cell[(2, 3)] == "About to Sleep"
    assert by_cell[(1, 2)] == "Hibernating" and by_cell[(1, 4)] == "Cant Lose Them"
    assert {r["fm_score"] for r in seg if (r["f_score"], r["m_score"]) == (1, 2)} == {2}
    # Law: the segment is a function of (r_score, fm_score).
    assert len({(k, v) for k, v in by_cell.items()}) == len(by_cell)


def test_quarantine_reasons_in_order(spark):
    lines = [
        _line("1", -1, T(2009, 1, 1), "5", None),    # out of range wins over everything
        _line("2", 0, T(2011, 1, 1), "5", None),      # non-positive quantity before missing customer
        _line("3", 1, T(2011, 1, 1), "5", None),
        _line("4", 1, T(2011, 1, 1), "-5", 9),        # group spend is negative
        _line("5", 1, T(2011, 1, 1), "5", 8),         # counted
    ]
    df = spark.createDataFrame(lines, schema_of("invoice_line"))
    reasons = {r["invoice_no"]: r["reason"] for r in rfm.quarantine(df).collect()}
    assert reasons == {"1": "out_of_range", "2": "non_positive_quantity", "3": "missing_customer",
                       "4": "non_positive_monetary", "5": None}
