"""Probability that an active customer places no order for a year.

A model for one day learns from how customers of earlier days went on, each of
them a year or more before, so it never sees an order placed after that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import days_before, elapsed_days
from tallyho.operators import logistic

YEAR = 365
#: Days to learn from, by how long they lie before the latest one whose outcome is known.
EARLIER = (0, 91, 182, 273)
FEATURES = ["recency", "frequency"]


def _at(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def customers_at(orders: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Customers with an order in the year up to each time: their features then, and whether they lapsed.

    ``recency`` is in years, ``frequency`` the logarithm of that year's orders.
    ``lapsed`` looks a year ahead.
    """
    when = F.col("snapshot_ts")
    near = orders.select("customer_id", "order_ts", F.explode(F.array(*map(_at, times))).alias("snapshot_ts")).where(
        (F.col("order_ts") >= days_before(when, YEAR)) & (days_before("order_ts", YEAR) <= when))
    before = F.col("order_ts") <= when
    seen = near.groupBy("snapshot_ts", "customer_id").agg(
        F.max(F.when(before, F.col("order_ts"))).alias("last"), F.count(F.when(before, 1)).alias("orders"),
        F.max("order_ts").alias("latest"))
    return seen.where("last is not null").select(
        "snapshot_ts", "customer_id", (elapsed_days("last", when) / YEAR).alias("recency"), F.log("orders").alias("frequency"),
        (F.col("latest") < when).alias("lapsed"))


def lapse_risk(orders: DataFrame) -> DataFrame:
    """Active customers at the newest order and a year before, with the risk to order nothing for a year.

    ``lapsed`` tells what happened to those of the year before.  Where the
    orders don't reach back far enough to learn from, every score is one half.
    """
    newest = orders.agg(F.max("order_ts")).first()[0]
    if newest is None:
        return orders.select(F.col("order_ts").alias("snapshot_ts"), "customer_id",
                             F.lit(None).cast("boolean").alias("lapsed"), F.lit(0.5).alias("score"))
    asked = [newest, newest - dt.timedelta(days=YEAR)]
    lessons = {t: [t - dt.timedelta(days=YEAR + d) for d in EARLIER] for t in asked}
    seen = customers_at(orders, sorted({*asked, *(s for past in lessons.values() for s in past)})).checkpoint()
    score = F.lit(0.5)
    for time, past in lessons.items():
        known = seen.where(F.col("snapshot_ts").isin(*map(_at, past))).withColumn("lapsed", F.col("lapsed").cast("int"))
        if not known.isEmpty():
            model = logistic.newton_fit(known, FEATURES, "lapsed", fit_intercept=True, penalty=1.0)
            score = F.when(F.col("snapshot_ts") == _at(time), model.probability()).otherwise(score)
    return seen.where(F.col("snapshot_ts").isin(*map(_at, asked))).select(
        "snapshot_ts", "customer_id", F.when(F.col("snapshot_ts") < _at(newest), F.col("lapsed")).alias("lapsed"),
        score.alias("score"))
