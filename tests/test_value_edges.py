"""Values on edges: histogram bins, empty sales, clock changes, exact money, sort order, emptied partitions."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyho.functions.columns import elapsed_days
from tallyho.operators import dashboards, profiling
from tallyho.plans import dashboard_feeds, relational
from tallyho.session import build_session
from tallyho.sources import Tables
from tallyho.sources.sinks import merge_by_key, read_keyed_extract, write_keyed_extract


def test_histogram_counts_match_its_own_edges(spark):
    values = [44 + 0.5 * i for i in range(199)] * 3
    bins = profiling.histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", 14).collect()
    for b in bins:
        last = b.bin == 14
        assert b.n == sum(b.low <= v < b.high or (last and v == b.high) for v in values)


def test_no_lines_count_as_zero(spark, sf0001):
    t = Tables(spark, sf0001)
    row = dashboards.sales_kpis(t.order_header.limit(0), t.order_detail, t.product).first()
    assert (row.orders, row.lines) == (0, 0)


def test_days_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp_ntz'2011-03-13 02:30:00' AS a, timestamp_ntz'2011-03-14 02:45:00' AS b")
        assert rows.select(elapsed_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_net_revenue_is_rounded_after_summing(spark, sf0001):
    t = Tables(spark, sf0001)
    detail = t.order_detail.limit(1).withColumn("order_qty", F.lit(1)).withColumn(
        "unit_price", F.lit(Decimal("51.0001")).cast("decimal(19,4)")).withColumn(
        "unit_price_discount", F.lit(Decimal("0.0001")).cast("decimal(19,4)"))
    assert dashboards.product_sales_monthly(t.order_header, detail, t.product).first().net_revenue == Decimal("50.99")


def test_sorted_queries_return_their_order(spark, sf0001):
    prices = {r.product_id: r.list_price for r in Tables(spark, sf0001).product.collect()}
    listed = [prices[r.product_id] for r in relational.products_by_list_price(spark, sf0001).collect()]
    assert listed == sorted(listed, reverse=True)
    places = [(r.state_id, r.city, r.address_id) for r in relational.addresses_by_place(spark, sf0001).collect()]
    assert places == sorted(places)


def test_running_session_keeps_its_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "5000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_merge_empties_a_partition_and_ignores_no_changes(spark, scratch):
    target = os.path.join(scratch, "extract")
    base = spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], "order_id long, qty int, part string")
    write_keyed_extract(base, target, "order_id", partition_col="part")
    gone = spark.createDataFrame([(1, "a")], "order_id long, part string")
    for keys in (gone, gone.limit(0), gone):
        merge_by_key(spark, target, base.limit(0), "order_id", changed_keys=keys, partition_col="part")
        left = read_keyed_extract(spark, target, base.schema).collect()
        assert [tuple(r) for r in left] == [(2, 5, "b")]


def test_merge_gives_the_whole_extract_for_any_cutoff(spark, sf0001):
    whole = dashboard_feeds.sales_product_lines(spark, sf0001)
    for cutoff in (dt.datetime(1990, 1, 1), dt.datetime(2030, 1, 1)):
        merged = dashboard_feeds.sales_lines_incremental_merge(spark, sf0001, cutoff)
        assert merged.exceptAll(whole).isEmpty() and merged.count() == whole.count()


def test_extracts_of_two_folders_lie_apart(spark, sf0001, sf001):
    first = dashboard_feeds.employee_snapshot(spark, sf001)
    n = first.count()
    dashboard_feeds.employee_snapshot(spark, sf0001)
    assert first.count() == n
