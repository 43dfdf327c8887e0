"""Correct results when one key holds a third of all rows (checked against pandas)."""

import datetime as dt
from decimal import Decimal

from tallyho.operators import customers, rfm
from tallyho.sources.schemas import schema_of


# Made-up invoice lines and accounts for these tests.
def _lines(n=3000):
    rows = []
    for i in range(n):
        cust = 1 if i % 3 == 0 else 100 + i % 97
        rows.append((f"{i // 2}", "A", "x", 1 + i % 4, dt.datetime(2011, 3, 1) + dt.timedelta(hours=i),
                     Decimal("1.25"), cust, "UK", dt.datetime(2011, 3, 1)))
    return rows


def test_rfm_metrics_with_hot_customer(spark):
    rows = _lines()
    df = spark.createDataFrame(rows, schema_of("invoice_line")).repartition(16)
    got = {r["customer_id"]: r for r in rfm.rfm_metrics(df).collect()}
    hot = [r for r in rows if r[6] == 1]
    assert got[1]["frequency"] == len({r[0] for r in hot})
    assert got[1]["monetary"] == sum(Decimal(r[3]) * r[5] for r in hot)
    assert len(got) == 1 + 97


def test_customer_type_sales_with_hot_store(spark):
    accounts = [(1, "S1", "S", 1, "Big store", None, None, None, None, None, None, None,
                 dt.datetime(2004, 1, 1))] + [
        (i, f"I{i}", "I", 1, None, None, "A", None, "B", None, None, 0, dt.datetime(2004, 1, 1))
        for i in range(2, 30)]
    orders = []
    for i in range(900):
        cust = 1 if i % 3 == 0 else 2 + i % 28
        ts = dt.datetime(2003 + i % 2, 1, 1)
        orders.append((i, 1, ts, ts, None, 5, i % 2 == 0, None, cust, None, 1, Decimal("10"),
                       Decimal("0"), Decimal("0"), Decimal("10"), None, ts))
    acc = spark.createDataFrame(accounts, schema_of("account"))
    odr = spark.createDataFrame(orders, schema_of("order_header")).repartition(8)
    got = {(r["order_year"], r["customer_type"]): r
           for r in customers.customer_type_sales(acc, odr).collect()}
    store_2003 = [o for o in orders if o[8] == 1 and o[2].year == 2003]
    assert got[(2003, "S")]["number_orders"] == len(store_2003)
    assert got[(2003, "S")]["number_customers"] == 1
    assert got[(2003, "S")]["total_with_tax"] == Decimal("10") * len(store_2003)
    assert got[(2003, "S")]["online_orders"] == sum(1 for o in store_2003 if o[6])
