"""Customer reports over the sales warehouse.

The building block is :func:`customer_profiles`: one row per individual account
with an address and at least one order.  Orders and addresses are each reduced
to one row per customer *before* joining, so every join is one-to-one on
``customer_id`` and a customer with a huge number of orders cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import (days_before, join_words, round_half_up,
                                       split_first_space)
from tallyho.functions.joins import bounded_broadcast

PROFILE_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "addressing_title", "email_address",
    "phone", "account_number", "customer_type", "city", "address_line1", "address_line2",
    "state", "country", "number_orders", "total_amount", "date_last_order",
]
ACTIVITY_COLUMNS = PROFILE_COLUMNS + ["activity"]
HIGH_VALUE_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "addressing_title", "email_address",
    "phone", "account_number", "customer_type", "city", "address_line1", "address_no",
    "address_st", "address_line2", "state", "country", "number_orders", "total_amount",
    "date_last_order", "activity",
]

# The province table is a fixed dimension of a few hundred rows.
PROVINCE_BROADCAST_ROWS = 100_000


def latest_addresses(addresses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each customer's address row with the largest address_id, with state and country names.

    ``max`` over a struct led by ``address_id`` picks that row in one
    aggregation (partial per partition, then merged), instead of aggregating
    the ids and joining the address table back.
    """
    latest = (addresses
              .groupBy("customer_id")
              .agg(F.max(F.struct("address_id", "line1", "line2", "city", "postal_code",
                                  "state_id")).alias("a"))
              .select("customer_id", "a.*"))
    prov = provinces.select("state_id", F.col("name").alias("state"),
                            F.col("country_name").alias("country"))
    return (latest.join(bounded_broadcast(prov, PROVINCE_BROADCAST_ROWS), "state_id", "inner")
            .select("customer_id", "address_id", "line1", "line2", "city", "postal_code",
                    "state", "country"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: number of orders, exact total_due sum and latest order time."""
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("number_orders"),
        F.sum("total_due").alias("total_exact"),
        F.max("order_ts").alias("date_last_order"))


def newest_order_time(orders: DataFrame) -> DataFrame:
    """One row, one column ``newest_order_ts``: the latest order_ts of all orders."""
    return orders.agg(F.max("order_ts").alias("newest_order_ts"))


def customer_profiles(accounts: DataFrame, addresses: DataFrame, provinces: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Profile rows with the unrounded ``total_exact`` kept for ranking.

    Only individual accounts (customer_type 'I') that have an address and an
    order appear.
    """
    people = accounts.where(F.col("customer_type") == "I").select(
        "customer_id", "title", "first_name", "last_name", "email_address", "phone",
        "account_number", "customer_type")
    addr = latest_addresses(addresses, provinces)
    totals = order_totals(orders)
    joined = people.join(addr, "customer_id", "inner").join(totals, "customer_id", "inner")
    return joined.select(
        "customer_id", "first_name", "last_name",
        join_words("first_name", "last_name").alias("full_name"),
        join_words(F.coalesce(F.col("title"), F.lit("Dear")), F.col("last_name")).alias("addressing_title"),
        "email_address", "phone", "account_number", "customer_type", "city",
        F.col("line1").alias("address_line1"), F.col("line2").alias("address_line2"),
        "state", "country",
        F.col("number_orders").cast("bigint").alias("number_orders"),
        round_half_up("total_exact", 3).cast("decimal(29,3)").alias("total_amount"),
        "date_last_order", "total_exact")


def with_activity(profiles: DataFrame, orders: DataFrame, days: int = 365) -> DataFrame:
    """Label each profile 'Inactive' when its last order is strictly earlier than
    the newest order of the whole table minus ``days`` x 24 hours, else 'Active'.

    The newest order time is a one-row aggregate, broadcast to every row.
    """
    newest = F.broadcast(newest_order_time(orders))
    cutoff = days_before(F.col("newest_order_ts"), days)
    return (profiles.crossJoin(newest)
            .withColumn("activity", F.when(F.col("date_last_order") < cutoff, "Inactive")
                        .otherwise("Active"))
            .drop("newest_order_ts"))


def lapsed_top_customers(activity: DataFrame, limit: int = 200) -> DataFrame:
    """The ``limit`` largest spenders among inactive customers (exact sums, ties by id)."""
    return (activity.where(F.col("activity") == "Inactive")
            .orderBy(F.desc("total_exact"), F.asc("customer_id"))
            .limit(limit)
            .select(*PROFILE_COLUMNS))


def active_high_value_customers(activity: DataFrame, countries=("United States", "Canada"),
                                min_total: float = 2500, min_orders: int = 5) -> DataFrame:
    """Active customers in ``countries`` with a rounded total of at least
    ``min_total`` or at least ``min_orders`` orders, street number split off."""
    address_no, address_st = split_first_space("address_line1")
    return (activity
            .where((F.col("activity") == "Active")
                   & F.col("country").isin(list(countries))
                   & ((F.col("total_amount") >= F.lit(min_total))
                      | (F.col("number_orders") >= F.lit(min_orders))))
            .withColumn("address_no", address_no)
            .withColumn("address_st", address_st)
            .orderBy("country", "state", "date_last_order")
            .select(*HIGH_VALUE_COLUMNS))


def activity_by_country(activity: DataFrame) -> DataFrame:
    """Customers, orders and lifetime sales per (country, activity)."""
    return activity.groupBy("country", "activity").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("number_orders").cast("bigint").alias("orders"),
        round_half_up(F.sum("total_exact"), 2).cast("decimal(38,2)").alias("total_amount"))


def top_customers_by_revenue(accounts: DataFrame, orders: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` accounts of any type with the largest order revenue, ranked.

    Revenue is aggregated per customer first; the top-k is taken with a
    bounded per-partition sort (TakeOrderedAndProject), and only the ``limit``
    surviving rows are numbered.
    """
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_due").alias("revenue"), F.count("order_id").alias("number_orders"))
    acct = accounts.select("customer_id", "customer_type")
    top = (totals.join(acct, "customer_id", "inner")
           .orderBy(F.desc("revenue"), F.asc("customer_id"))
           .limit(limit))
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return top.select(
        "customer_id", "customer_type", F.col("number_orders").cast("bigint").alias("number_orders"),
        F.col("revenue").cast("decimal(29,4)").alias("revenue"),
        F.row_number().over(w).cast("int").alias("revenue_rank"))


def customer_type_sales(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, customers, online orders and revenue per order year and customer type.

    Orders are first reduced to one row per (customer, year), which makes the
    account join one-to-one and lets the final step count customers directly.
    """
    per_customer = orders.groupBy("customer_id", F.year("order_ts").alias("order_year")).agg(
        F.count("order_id").alias("n_orders"),
        F.count(F.when(F.col("online_order_flag"), 1)).alias("n_online"),
        F.sum("total_due").alias("total"))
    acct = accounts.select("customer_id", "customer_type")
    return (per_customer.join(acct, "customer_id", "inner")
            .groupBy("order_year", "customer_type")
            .agg(F.sum("n_orders").cast("bigint").alias("number_orders"),
                 F.count(F.lit(1)).alias("number_customers"),
                 F.sum("n_online").cast("bigint").alias("online_orders"),
                 F.sum("total").cast("decimal(29,4)").alias("total_with_tax"))
            .select(F.col("order_year").cast("int"), "customer_type", "number_orders",
                    "number_customers", "online_orders", "total_with_tax"))
