"""Hand-made cases for regional sales: running totals on rounded months, ranks
with ties, and tax coverage with empty, NULL and multiple rates."""

import datetime as dt
from decimal import Decimal

from tallyho.operators import sales
from tallyho.sources.schemas import schema_of


def _order(order_id, customer_id, sp, ts, total, territory=1):
    return (order_id, 1, ts, ts, None, 5, False, None, customer_id, sp, territory,
            Decimal(total), Decimal("0"), Decimal("0"), Decimal(total), None, ts)


def test_monthly_running_sum_and_rank(spark):
    orders = [
        _order(1, 1, 7, dt.datetime(2003, 1, 5), "10.6"),
        _order(2, 1, None, dt.datetime(2003, 1, 20), "0.4"),
        _order(3, 2, 7, dt.datetime(2003, 2, 1), "11.2"),
        _order(4, 3, 8, dt.datetime(2003, 3, 31, 23, 59), "5.5"),
        _order(5, 3, 8, dt.datetime(2003, 3, 1), "5.5"),
        _order(6, 3, 8, dt.datetime(2003, 3, 1), "1", territory=99),
    ]
    terr = spark.createDataFrame([(1, "France", "FR", "Europe")], schema_of("territory"))
    odr = spark.createDataFrame(orders, schema_of("order_header"))
    rows = sales.ranked_monthly_sales(odr, terr).orderBy("order_month").collect()
    assert [r["order_month"] for r in rows] == [dt.date(2003, 1, 31), dt.date(2003, 2, 28),
                                                dt.date(2003, 3, 31)]
    assert [r["total_with_tax"] for r in rows] == [11, 11, 11]
    assert [r["cumulative_sum"] for r in rows] == [11, 22, 33]
    assert [r["sales_rank"] for r in rows] == [1, 1, 1]
    jan = rows[0]
    assert (jan["number_orders"], jan["number_customers"], jan["number_sales_persons"]) == (2, 1, 1)
    # The last running total equals the territory's sum of rounded months.
    assert rows[-1]["cumulative_sum"] == sum(r["total_with_tax"] for r in rows)


def rate(value):
    return (1, 1, Decimal(value) if value is not None else None, "t")


def test_tax_coverage_counts_entries_or_provinces(spark):
    provinces = [
        (1, "A", "A", "US", "United States", 1, [rate("8.25"), rate("1.00")]),
        (2, "B", "B", "US", "United States", 1, []),
        (3, "C", "C", "US", "United States", 1, None),
        (4, "D", "D", "US", "United States", 1, [rate(None)]),
        (5, "E", "E", "FR", "France", 7, None),
    ]
    df = spark.createDataFrame(provinces, schema_of("province"))
    per_entry = {r["country_code"]: r for r in sales.tax_coverage(df).collect()}
    assert per_entry["US"]["total_provinces"] == 5
    assert per_entry["US"]["provinces_with_tax"] == 2
    assert per_entry["US"]["perc_provinces_w_tax"] == 0.4
    assert per_entry["US"]["mean_tax_rate"] == 4.6
    assert per_entry["FR"]["mean_tax_rate"] is None and per_entry["FR"]["perc_provinces_w_tax"] == 0.0
    distinct = {r["country_code"]: r for r in sales.tax_coverage(df, distinct_provinces=True).collect()}
    assert distinct["US"]["total_provinces"] == 4
    assert distinct["US"]["provinces_with_tax"] == 1
    assert distinct["US"]["perc_provinces_w_tax"] == 0.25
    assert distinct["US"]["mean_tax_rate"] == 4.6
