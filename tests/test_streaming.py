"""Streaming feeds: input arriving as several files, late rows, a stop and a
restart from the checkpoint; the final tables equal the batch results."""

import datetime as dt
import os
from decimal import Decimal


from tallyho.operators import rfm, sales
from tallyho.sources.schemas import schema_of
from tallyho.streaming import feeds

from frames import normalise


def _order(order_id, customer_id, sp, ts, total, modified=None):
    return (order_id, 1, ts, ts, None, 5, False, None, customer_id, sp, 1,
            Decimal(total), Decimal("0"), Decimal("0"), Decimal(total), None, modified or ts)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_monthly_sales_stream_resumes_and_counts_late_rows(spark, scratch):
    landing = os.path.join(scratch, "orders")
    territory = spark.createDataFrame([(1, "France", "FR", "Europe")], schema_of("territory"))
    schema = schema_of("order_header")
    first = [_order(1, 10, 7, dt.datetime(2003, 1, 5), "10.5"),
             _order(2, 11, None, dt.datetime(2003, 2, 5), "4")]
    # A late update: modified long after its order month.
    second = [_order(3, 10, 8, dt.datetime(2003, 1, 9), "1", modified=dt.datetime(2003, 9, 1)),
              _order(4, 12, 7, dt.datetime(2003, 2, 7), "2.5")]
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(landing + "/*")
        feeds.run_feed(feeds.monthly_sales_updates(stream, territory), table, checkpoint)

    _land(spark, first, schema, landing, "part1")
    run()
    _land(spark, second, schema, landing, "part2")
    run()
    got = normalise(feeds.monthly_sales_view(spark.read.parquet(table)).collect())
    batch = spark.createDataFrame(first + second, schema)
    want = normalise(sales.monthly_sales(batch, territory).collect())
    assert got == want
    jan = [r for r in got if r[0] == dt.date(2003, 1, 31)][0]
    assert jan[3:] == (2, 1, 2, 12)


def test_rfm_stream_merges_groups_and_lets_groups_enter_later(spark, scratch):
    landing = os.path.join(scratch, "lines")
    schema = schema_of("invoice_line")

    def line(inv, qty, price, cust, day):
        ts = dt.datetime(2011, 6, day)
        return (inv, "A", "x", qty, ts, Decimal(price), cust, "UK", ts)

    first = [line("1", 1, "-5", 1, 1), line("2", 2, "3", 2, 1), line("2", 2, "3", 2, 1)]
    second = [line("3", 1, "10", 1, 3), line("4", 1, "1", 3, 2)]
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    keys = ["customer_id", "country"]

    def run():
        stream = spark.readStream.schema(schema).parquet(landing + "/*")
        feeds.run_feed(feeds.rfm_state_updates(stream), table, checkpoint, mode="update")

    _land(spark, first, schema, landing, "part1")
    run()
    after_first = feeds.rfm_metrics_view(feeds.read_feed(spark, table, keys=keys)).collect()
    assert [r["customer_id"] for r in after_first] == [2]
    _land(spark, second, schema, landing, "part2")
    run()
    run()
    got = normalise(feeds.rfm_metrics_view(feeds.read_feed(spark, table, keys=keys)).collect())
    want = normalise(rfm.rfm_metrics(spark.createDataFrame(first + second, schema)).collect())
    assert got == want and len(got) == 3


def test_daily_sales_stream_updates_earlier_days(spark, scratch):
    landing = os.path.join(scratch, "lines")
    schema = schema_of("invoice_line")

    def line(inv, qty, price, day, loaded_day):
        return (inv, "A", "x", qty, dt.datetime(2011, 6, day), Decimal(price), 1, "UK",
                dt.datetime(2011, 6, loaded_day))

    first = [line("1", 1, "2", 1, 1), line("C2", -1, "2", 1, 1)]
    second = [line("1", 3, "1", 1, 9)]
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    for name, rows in (("part1", first), ("part2", second)):
        _land(spark, rows, schema, landing, name)
        stream = spark.readStream.schema(schema).parquet(landing + "/*")
        feeds.run_feed(feeds.daily_sales_updates(stream), table, checkpoint)
    row = spark.read.parquet(table).first()
    assert (row["invoices"], row["lines"], row["revenue"]) == (2, 3, Decimal("3"))
    assert row["invoice_date"] == dt.date(2011, 6, 1)
