"""Expected units per product and month: its smoothed share of all sales, times the latest month's sales.

Every month's share is handed to the later months that they help to forecast,
with a weight that falls with the distance.  One aggregation then adds them up,
so no product's history has to be sorted or held together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import month_end

SMOOTHING = 0.1


def monthly_units(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(product_id, month, units): units sold, ``month`` counted from year 0."""
    months = orders.select("order_id", (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("month"))
    return details.select("order_id", "product_id", "order_qty").join(months, "order_id").groupBy(
        "product_id", "month").agg(F.sum("order_qty").alias("units"))


def demand_forecast(orders: DataFrame, details: DataFrame, past: int = 12, ahead: int = 3,
                    smoothing: float = SMOOTHING) -> DataFrame:
    """Units and forecast of every product for the last ``past`` months and the ``ahead`` following.

    A month's forecast rests on earlier months alone; those after the last sale
    share one.  The product's share of all units is a mean over the months since
    its first sale, each weighing ``1 - smoothing`` times the next one; the level
    is the units of all products in the last month with sales.  Before a
    product's first sale its forecast is 0.
    """
    units = monthly_units(orders, details).checkpoint()
    # One row a month: its units, and the next month with sales, up to which they are the latest known.
    following = F.lead("month").over(Window.orderBy("month"))
    market = units.groupBy("month").agg(F.sum("units").alias("level")).withColumn("following", following)
    sold = units.join(F.broadcast(market.drop("following")), "month").withColumn(
        "share", F.coalesce(F.try_divide("units", "level"), F.lit(0.0)))
    last = F.broadcast(sold.agg(F.max("month").alias("last")))
    # Month 0 of a product's own forecasts is last - past + 1; the one after the last sale stands for all that follow.
    targets = F.explode(F.sequence(F.col("last") - (past - 1), F.col("last") + 1))
    spread = sold.crossJoin(last).withColumn("target", targets)
    age = F.col("target") - F.col("month")
    weight = F.pow(F.lit(1 - smoothing), age - 1)
    months = F.max(F.when(age > 0, age))
    total = F.sum(F.when(age > 0, weight * F.col("share")).otherwise(0.0))
    mean = total * smoothing / (1 - F.pow(F.lit(1 - smoothing), months))
    level = market.select("level", F.explode(F.sequence(
        F.col("month") + 1, F.coalesce("following", F.col("month") + 1))).alias("target"))
    made = spread.groupBy("product_id", "target", "last").agg(
        mean.alias("share"),
        F.coalesce(F.sum(F.when(age == 0, F.col("units"))), F.lit(0)).alias("units")).join(
        F.broadcast(level), "target", "left").withColumn(
        "forecast", F.greatest(F.coalesce(F.col("share") * F.col("level"), F.lit(0.0)), F.lit(0.0)))
    after = F.col("target") > F.col("last")
    month = F.explode(F.when(after, F.sequence(F.col("target"), F.col("last") + ahead)).otherwise(F.array("target")))
    return made.withColumn("month", month).select(
        month_end(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("order_month"),
        "product_id", F.when(~after, F.col("units")).alias("units"), "forecast")
