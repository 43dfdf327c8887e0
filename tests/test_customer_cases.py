"""Hand-made cases for the customer reports: salutations, latest address,
activity boundary, address split and the top-k tie rule."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyho.operators import customers
from tallyho.sources.schemas import schema_of

# Made-up accounts, addresses and orders for these tests; no real people.
ACCOUNTS = [
    # customer_id, account_number, type, territory, store, title, first, middle, last, email, phone, promo, ts
    (1, "AW1", "I", 1, None, "Mr.", "Ann", None, "Achong", "a@x", "1", 0, dt.datetime(2004, 1, 1)),
    (2, "AW2", "I", 1, None, None, "Bob", None, "Baker", "b@x", "2", 0, dt.datetime(2004, 1, 1)),
    (3, "AW3", "I", 1, None, None, None, None, "Cole", "c@x", "3", 0, dt.datetime(2004, 1, 1)),
    (4, "AW4", "S", 1, "Shop", None, None, None, None, None, None, None, dt.datetime(2004, 1, 1)),
    (5, "AW5", "I", 1, None, None, "Eve", None, "Dunn", "e@x", "5", 0, dt.datetime(2004, 1, 1)),
]
ADDRESSES = [
    (10, 1, "Home", "12 Main St", None, "Austin", 1, "1", dt.datetime(2004, 1, 1)),
    (30, 1, "Home", "99 Elm St", "Apt 2", "Austin", 1, "1", dt.datetime(2001, 1, 1)),
    (20, 2, "Home", "NoSpaceLine", None, "Ottawa", 2, "2", dt.datetime(2004, 1, 1)),
    (40, 3, "Home", "5 Oak Ave", None, "Austin", 99, "3", dt.datetime(2004, 1, 1)),
    (50, 5, "Home", "7 Pine Rd", None, "Ottawa", 2, "5", dt.datetime(2004, 1, 1)),
]
PROVINCES = [(1, "TX", "Texas", "US", "United States", 4, None),
             (2, "ON", "Ontario", "CA", "Canada", 6, [])]
NEWEST = dt.datetime(2004, 7, 31, 12, 0, 0)


def _order(order_id, customer_id, ts, total):
    return (order_id, 1, ts, ts, None, 5, False, None, customer_id, None, 1,
            Decimal(total), Decimal("0"), Decimal("0"), Decimal(total), None, ts)


def _frames(spark, orders):
    acc = spark.createDataFrame(ACCOUNTS, schema_of("account"))
    adr = spark.createDataFrame(ADDRESSES, schema_of("address"))
    prv = spark.createDataFrame(PROVINCES, schema_of("province"))
    odr = spark.createDataFrame(orders, schema_of("order_header"))
    return acc, adr, prv, odr


def test_profile_salutation_and_latest_address(spark):
    orders = [_order(1, 1, NEWEST, "3000.0005"), _order(2, 2, NEWEST, "10"),
              _order(3, 3, NEWEST, "10"), _order(4, 4, NEWEST, "10")]
    acc, adr, prv, odr = _frames(spark, orders)
    rows = {r["customer_id"]: r for r in
            customers.customer_profiles(acc, adr, prv, odr).collect()}
    # Store 4 is not an individual, 3's address has no province, 5 never ordered.
    assert sorted(rows) == [1, 2]
    assert rows[1]["addressing_title"] == "Mr. Achong"
    assert rows[2]["addressing_title"] == "Dear Baker"
    assert rows[1]["full_name"] == "Ann Achong"
    # Largest address_id wins even though it is the oldest row.
    assert rows[1]["address_line1"] == "99 Elm St" and rows[1]["address_line2"] == "Apt 2"
    assert rows[1]["total_amount"] == Decimal("3000.001")
    assert rows[1]["state"] == "Texas" and rows[1]["country"] == "United States"


def test_missing_first_name_gives_null_full_name(spark):
    acc, adr, prv, odr = _frames(spark, [_order(1, 3, NEWEST, "5")])
    adr = adr.withColumn("state_id", F.lit(1))
    rows = customers.customer_profiles(acc, adr, prv, odr).collect()
    assert rows[0]["full_name"] is None and rows[0]["addressing_title"] == "Dear Cole"


def test_activity_boundary_is_exactly_365_days(spark):
    edge = NEWEST - dt.timedelta(days=365)
    orders = [_order(1, 1, edge, "10"), _order(2, 2, edge - dt.timedelta(microseconds=1), "10"),
              _order(3, 4, NEWEST, "10")]
    acc, adr, prv, odr = _frames(spark, orders)
    act = customers.with_activity(customers.customer_profiles(acc, adr, prv, odr), odr)
    labels = {r["customer_id"]: r["activity"] for r in act.collect()}
    # The newest order belongs to a store account and still sets the clock.
    assert labels == {1: "Active", 2: "Inactive"}


def test_address_split_and_high_value_filter(spark):
    orders = [_order(1, 1, NEWEST, "2500"), _order(2, 2, NEWEST, "10")] + [
        _order(10 + i, 5, NEWEST, "1") for i in range(5)]
    acc, adr, prv, odr = _frames(spark, orders)
    act = customers.with_activity(customers.customer_profiles(acc, adr, prv, odr), odr)
    rows = {r["customer_id"]: r for r in customers.active_high_value_customers(act).collect()}
    assert sorted(rows) == [1, 5]
    assert (rows[1]["address_no"], rows[1]["address_st"]) == ("99", "Elm St")
    split = act.where("customer_id = 2").select(
        *customers.split_first_space("address_line1")).first()
    assert tuple(split) == (None, "NoSpaceLine")


def test_lapsed_top_uses_exact_sum_and_id_tiebreak(spark):
    old = NEWEST - dt.timedelta(days=400)
    orders = [_order(1, 1, old, "100.0004"), _order(2, 2, old, "100.0001"),
              _order(3, 5, old, "100.0004"), _order(4, 4, NEWEST, "1")]
    acc, adr, prv, odr = _frames(spark, orders)
    adr = adr.withColumn("state_id", F.lit(1))
    act = customers.with_activity(customers.customer_profiles(acc, adr, prv, odr), odr)
    top = [r["customer_id"] for r in customers.lapsed_top_customers(act, limit=2).collect()]
    assert top == [1, 5]
