"""Regional sales reports: monthly territory sales, running totals, ranks and tax coverage.

Grain of every monthly report: one row per (order_month, country_code, region)
that has orders.  No month without orders is invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import elapsed_days, month_end, round_half_up, round_to_long
from tallyho.functions.joins import bounded_broadcast

MONTH_KEYS = ["order_month", "country_code", "region"]
MONTHLY_COLUMNS = MONTH_KEYS + ["number_orders", "number_customers", "number_sales_persons",
                                "total_with_tax"]

# Territories are a fixed dimension (tens of rows); anything beyond this is joined by shuffle.
TERRITORY_BROADCAST_ROWS = 10_000


def _orders_with_territory(orders: DataFrame, territories: DataFrame) -> DataFrame:
    terr = territories.select("territory_id", "country_code", F.col("name").alias("region"))
    return (orders
            .select(month_end("order_ts").alias("order_month"), "territory_id", "order_id",
                    "customer_id", "sales_person_id", "total_due")
            .join(bounded_broadcast(terr, TERRITORY_BROADCAST_ROWS), "territory_id", "inner"))


def monthly_sales(orders: DataFrame, territories: DataFrame, approximate: bool = False,
                  lg_config_k: int = 14) -> DataFrame:
    """Orders, customers, salespeople and revenue per month and territory.

    ``order_id`` is unique in the order table, so orders are counted without a
    distinct step.  Distinct customers and salespeople are exact by default;
    ``approximate=True`` uses mergeable HLL sketches instead (one shuffle, no
    row expansion), meant for very long order histories.
    """
    rows = _orders_with_territory(orders, territories)
    if approximate:
        distinct = [
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("number_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("number_customers"),
            F.hll_sketch_estimate(F.hll_sketch_agg("sales_person_id", lg_config_k)).alias("number_sales_persons"),
        ]
    else:
        distinct = [
            F.count("order_id").alias("number_orders"),
            F.count_distinct("customer_id").alias("number_customers"),
            F.count_distinct("sales_person_id").alias("number_sales_persons"),
        ]
    return (rows.groupBy(*MONTH_KEYS)
            .agg(*distinct, round_to_long(F.sum("total_due")).alias("total_with_tax"))
            .select(*MONTHLY_COLUMNS))


def _territory_window():
    return Window.partitionBy("country_code", "region")


def with_cumulative_sum(monthly: DataFrame) -> DataFrame:
    """Running total of the rounded monthly revenue per territory, months in order."""
    w = _territory_window().orderBy("order_month").rangeBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    return monthly.withColumn("cumulative_sum", F.sum("total_with_tax").over(w).cast("bigint"))


def with_sales_rank(monthly: DataFrame) -> DataFrame:
    """Rank of each month's revenue within its territory: ties share a rank and leave gaps."""
    w = _territory_window().orderBy(F.desc("total_with_tax"))
    return monthly.withColumn("sales_rank", F.rank().over(w).cast("int"))


def ranked_monthly_sales(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Monthly sales with sales_rank and cumulative_sum for every territory.

    Both windows share the (country_code, region) partitioning, so Spark plans a
    single exchange for them.
    """
    monthly = monthly_sales(orders, territories)
    out = with_cumulative_sum(with_sales_rank(monthly))
    return out.select(*MONTHLY_COLUMNS, "sales_rank", "cumulative_sum")


def tax_coverage(provinces: DataFrame, distinct_provinces: bool = False) -> DataFrame:
    """Mean sales-tax rate and share of provinces with a rate, per country.

    By default every element of ``tax_rates`` is an entry, so a province with
    several rates is counted several times, and a province without rates is
    one entry with no rate.  ``distinct_provinces=True`` counts each province
    once, as having a rate when any of its rates is present.
    """
    entries = provinces.select("country_code", "state_id",
                               F.explode_outer("tax_rates").alias("tax"))
    entries = entries.select("country_code", "state_id", F.col("tax.rate").alias("rate"))
    mean_rate = round_half_up(F.avg("rate"), 1).cast("double").alias("mean_tax_rate")
    if distinct_provinces:
        per_province = entries.groupBy("country_code", "state_id").agg(
            F.count("rate").alias("n_rates"), F.sum("rate").alias("sum_rate"))
        grouped = per_province.groupBy("country_code").agg(
            round_half_up(F.try_divide(F.sum("sum_rate"), F.sum("n_rates")), 1)
            .cast("double").alias("mean_tax_rate"),
            F.count_distinct("state_id").alias("total_provinces"),
            F.count(F.when(F.col("n_rates") > 0, F.col("state_id"))).alias("provinces_with_tax"))
    else:
        grouped = entries.groupBy("country_code").agg(
            mean_rate,
            F.count(F.lit(1)).alias("total_provinces"),
            F.count("rate").alias("provinces_with_tax"))
    return grouped.select(
        "country_code", "mean_tax_rate",
        F.col("total_provinces").cast("bigint").alias("total_provinces"),
        F.col("provinces_with_tax").cast("bigint").alias("provinces_with_tax"),
        round_half_up(F.col("provinces_with_tax") / F.col("total_provinces"), 2)
        .cast("double").alias("perc_provinces_w_tax"))


def monthly_sales_with_tax(orders: DataFrame, territories: DataFrame, provinces: DataFrame,
                           country_code: str | None = None, region: str | None = None) -> DataFrame:
    """Ranked, accumulated monthly sales with the country's tax figures.

    Ranks and running totals are computed over every territory's full month
    list before the optional (country_code, region) selection.  Countries
    without tax figures drop out (inner join).
    """
    ranked = ranked_monthly_sales(orders, territories)
    if country_code is not None:
        ranked = ranked.where(F.col("country_code") == country_code)
    if region is not None:
        ranked = ranked.where(F.col("region") == region)
    tax = tax_coverage(provinces).select("country_code", "mean_tax_rate", "perc_provinces_w_tax")
    # One row per country of a fixed province table.
    return ranked.join(bounded_broadcast(tax, TERRITORY_BROADCAST_ROWS), "country_code", "inner").select(
        *MONTHLY_COLUMNS, "sales_rank", "cumulative_sum", "mean_tax_rate", "perc_provinces_w_tax")


def salesperson_monthly_sales(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders, customers and revenue per salesperson and month, ranked within the month.

    Orders are aggregated to (month, salesperson) before the employee join, so
    a salesperson with a huge share of orders does not skew the join.
    """
    per_person = (orders.where(F.col("sales_person_id").isNotNull())
                  .groupBy(month_end("order_ts").alias("order_month"), "sales_person_id")
                  .agg(F.count("order_id").alias("number_orders"),
                       F.count_distinct("customer_id").alias("number_customers"),
                       round_to_long(F.sum("total_due")).alias("total_with_tax")))
    emp = employees.select(F.col("employee_id").alias("sales_person_id"), "job_title", "current_flag")
    joined = per_person.join(emp, "sales_person_id", "inner")
    w = Window.partitionBy("order_month").orderBy(F.desc("total_with_tax"))
    return joined.select("order_month", "sales_person_id", "job_title", "current_flag",
                         "number_orders", "number_customers", "total_with_tax",
                         F.rank().over(w).cast("int").alias("month_rank"))


def customer_retention(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Per territory and year: customers who ordered, how many of them ordered
    again in the same territory the next year, and that share.

    Orders are first reduced to distinct (territory, customer, year) rows, so
    the year-over-year self-join is one-to-one and cannot be skewed by a
    customer with many orders.  The latest year is left out because its next
    year is not observed yet.
    """
    active = orders.select("territory_id", "customer_id",
                           F.year("order_ts").alias("order_year")).distinct()
    following = active.select("territory_id", "customer_id",
                              (F.col("order_year") - 1).alias("order_year"),
                              F.lit(1).alias("returned"))
    # A one-row aggregate: the latest year seen.
    last_year = F.broadcast(active.agg(F.max("order_year").alias("last_year")))
    joined = (active.join(following, ["territory_id", "customer_id", "order_year"], "left")
              .crossJoin(last_year).where(F.col("order_year") < F.col("last_year")))
    per_territory = joined.groupBy("territory_id", "order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count("returned").alias("retained"))
    terr = bounded_broadcast(territories.select("territory_id", "country_code",
                                                F.col("name").alias("region")),
                             TERRITORY_BROADCAST_ROWS)
    return per_territory.join(terr, "territory_id", "inner").select(
        "country_code", "region", F.col("order_year").cast("int").alias("order_year"),
        "customers", "retained",
        (F.col("retained") / F.col("customers")).cast("double").alias("retention"))


def fulfilment_times(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Days from order to shipment per order month and territory, with the shares shipped and late.

    Days are whole 24-hour periods; an order is late if it left after its due time.
    """
    places = territories.select("territory_id", "country_code", F.col("name").alias("region"))
    rows = orders.select("territory_id", month_end("order_ts").alias("order_month"), "ship_ts", "due_ts",
                         elapsed_days("order_ts", "ship_ts").alias("days"))
    shipped = F.count("ship_ts")
    return rows.join(bounded_broadcast(places, TERRITORY_BROADCAST_ROWS), "territory_id").groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("number_orders"), shipped.alias("shipped_orders"),
        (shipped / F.count(F.lit(1))).alias("share_shipped"),
        F.avg("days").alias("mean_days"), F.max("days").alias("max_days"),
        F.try_divide(F.count_if(F.col("ship_ts") > F.col("due_ts")), shipped).alias("share_late"))
