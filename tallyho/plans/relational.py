"""Relational building blocks of the reports, each as a small query over the
warehouse, retail and cohort tables.

These are the scans, projections, filters, joins, aggregates, windows, sorts
and scalar functions that the reports are made of, written the way a report
uses them, so each can be checked on its own.  Every one reads the given
tables; none needs a wrapper beyond Spark's own DataFrame API.  The ``*_SQL``
constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import (days_before, elapsed_days, join_words, month_end,
                                       round_half_up, split_first_space)
from tallyho.functions.joins import bounded_broadcast
from tallyho.session import fresh_work_path
from tallyho.sources import Tables
from tallyho.sources.sinks import read_extract, write_extract

DIMENSION_ROWS = 100_000


# Scans and sinks

def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """The order table read with its declared schema under an alias."""
    h = Tables(spark, root).order_header.alias("h")
    return h.select("h.order_id", "h.customer_id", "h.order_ts", "h.total_due")


def export_territory_extract(spark: SparkSession, root: str) -> DataFrame:
    """Publish the territory dimension as a CSV extract partitioned by country
    and return it as read back."""
    terr = Tables(spark, root).territory.select("territory_id", "name", "country_code")
    path = fresh_work_path(spark, "extracts", "territory_csv")
    write_extract(terr, path, fmt="csv", partition_by=["country_code"])
    back = read_extract(spark, path, fmt="csv")
    return back.select(F.col("territory_id").cast("int"), F.col("name").cast("string"),
                       F.col("country_code").cast("string"))


# Projections and filters

def order_line_prices(spark: SparkSession, root: str) -> DataFrame:
    """Order lines projected and renamed: order, product, quantity and price."""
    d = Tables(spark, root).order_detail
    return d.select("order_id", "product_id", F.col("order_qty").alias("quantity"),
                    F.col("unit_price").alias("price"))


def invoice_lines_with_amount(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice-line column plus its amount (quantity x price)."""
    lines = Tables(spark, root).invoice_line
    return lines.select("*", (F.col("quantity") * F.col("unit_price")).alias("amount"))


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Customers per lifetime-spend band: per-customer totals, then bands, then counts."""
    totals = Tables(spark, root).order_header.groupBy("customer_id").agg(
        F.sum("total_due").alias("total"))
    banded = totals.select(F.when(F.col("total") >= 100_000, "100k+")
                           .when(F.col("total") >= 10_000, "10k-100k")
                           .otherwise("under 10k").alias("band"))
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("customers"))


def large_shipped_orders(spark: SparkSession, root: str, min_total: int = 10_000) -> DataFrame:
    """Shipped orders (status 5) with a total of at least ``min_total``."""
    h = Tables(spark, root).order_header
    return h.where((F.col("status") == 5) & (F.col("total_due") >= min_total)).select(
        "order_id", "status", "total_due")


def online_large_orders(spark: SparkSession, root: str) -> DataFrame:
    """Online orders that are large or carry high freight: p AND (q OR r)."""
    h = Tables(spark, root).order_header
    return h.where(F.col("online_order_flag")
                   & ((F.col("total_due") > 3000) | (F.col("freight") > 100))).select(
        "order_id", "total_due", "freight")


def accounts_in_territories(spark: SparkSession, root: str, territories=(1, 2, 3)) -> DataFrame:
    """Accounts whose territory is one of a list."""
    a = Tables(spark, root).account
    return a.where(F.col("territory_id").isin(list(territories))).select("customer_id", "territory_id")


def invoice_lines_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with a time between two inclusive timestamp bounds."""
    lines = Tables(spark, root).invoice_line
    start = F.lit(dt.datetime(2011, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(2011, 6, 30, 23, 59, 59)).cast("timestamp_ntz")
    return lines.where(F.col("invoice_ts").between(start, end)).select(
        "invoice_no", "stock_code", "invoice_ts", "quantity")


def invoice_lines_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines whose customer is known."""
    lines = Tables(spark, root).invoice_line
    return lines.where(F.col("customer_id").isNotNull()).select("invoice_no", "customer_id")


def frequent_customers(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Customers with more than ``min_orders`` orders: a filter on an aggregate."""
    h = Tables(spark, root).order_header
    return (h.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") > min_orders))


def orders_before_last_year(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Orders placed more than ``days`` days before the newest order (a scalar subquery)."""
    h = Tables(spark, root).order_header
    newest = h.agg(F.max("order_ts")).scalar()
    return h.where(F.col("order_ts") < days_before(newest, days)).select("order_id", "order_ts")


def order_recency_flags(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Each order flagged 'old' or 'recent' against the newest order (scalar subquery in a projection)."""
    h = Tables(spark, root).order_header
    newest = h.agg(F.max("order_ts")).scalar()
    return h.select("order_id", F.when(F.col("order_ts") < days_before(newest, days), "old")
                    .otherwise("recent").alias("flag"))


def order_size_labels(spark: SparkSession, root: str) -> DataFrame:
    """Orders labelled large or medium by total; others get no label (CASE without ELSE)."""
    h = Tables(spark, root).order_header
    return h.select("order_id", F.when(F.col("total_due") >= 10_000, "large")
                    .when(F.col("total_due") >= 1_000, "medium").alias("size"))


# Joins

def orders_with_territory(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to their sales territory."""
    t = Tables(spark, root)
    terr = bounded_broadcast(t.territory.select("territory_id", F.col("name").alias("region")),
                             DIMENSION_ROWS)
    return t.order_header.select("order_id", "territory_id").join(terr, "territory_id", "inner")


def address_geography(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with province, country and sales territory: a chain of joins."""
    t = Tables(spark, root)
    prov = t.province.select("state_id", F.col("name").alias("state"), "country_name", "territory_id")
    terr = t.territory.select("territory_id", F.col("name").alias("territory"))
    geo = bounded_broadcast(prov.join(terr, "territory_id", "inner"), DIMENSION_ROWS)
    return t.address.select("address_id", "state_id").join(geo, "state_id", "inner").select(
        "address_id", "state", "country_name", "territory")


def last_recorded_pay(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's pay row with the largest record_id (largest key per group, then its row)."""
    pay = Tables(spark, root).pay_history
    return (pay.groupBy("employee_id").agg(F.max(F.struct("record_id", "rate")).alias("p"))
            .select("employee_id", F.col("p.record_id").alias("record_id"), F.col("p.rate").alias("rate")))


def accounts_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its order count; accounts without orders are kept with 0."""
    t = Tables(spark, root)
    counts = t.order_header.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (t.account.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders")))


def open_department_stints(spark: SparkSession, root: str) -> DataFrame:
    """Employees joined to their stints that have no end date (extra condition in the join)."""
    t = Tables(spark, root)
    e = t.employee.select("employee_id", "job_title")
    d = t.department_history.select(F.col("employee_id").alias("d_employee"), "department_name",
                                    "end_date")
    return e.join(d, (e["employee_id"] == d["d_employee"]) & d["end_date"].isNull(), "inner").select(
        "employee_id", "job_title", "department_name")


def order_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each order's share of all revenue: a one-row aggregate attached to every row."""
    h = Tables(spark, root).order_header
    total = F.broadcast(h.agg(F.sum("total_due").alias("grand_total")))
    return h.select("order_id", "total_due").crossJoin(total).select(
        "order_id", (F.col("total_due").cast("double") / F.col("grand_total").cast("double")).alias("share"))


def territory_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Each territory month's share of its territory's revenue: two aggregates of different grain joined."""
    h = Tables(spark, root).order_header
    monthly = h.groupBy("territory_id", month_end("order_ts").alias("order_month")).agg(
        F.sum("total_due").alias("month_total"))
    overall = h.groupBy("territory_id").agg(F.sum("total_due").alias("territory_total"))
    return monthly.join(overall, "territory_id", "inner").select(
        "territory_id", "order_month",
        (F.col("month_total").cast("double") / F.col("territory_total").cast("double")).alias("share"))


# Aggregations

def orders_per_salesperson(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per salesperson; online orders (no salesperson) form the NULL group."""
    h = Tables(spark, root).order_header
    return h.groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("orders"),
                                            F.sum("total_due").alias("revenue"))


def salesperson_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per territory: orders and orders with a salesperson (COUNT of a column skips NULLs)."""
    h = Tables(spark, root).order_header
    return h.groupBy("territory_id").agg(F.count(F.lit(1)).alias("orders"),
                                         F.count("sales_person_id").alias("with_sales_person"))


def invoice_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoices, customers and products per country."""
    lines = Tables(spark, root).invoice_line
    return lines.groupBy("country").agg(F.count_distinct("invoice_no").alias("invoices"),
                                        F.count_distinct("customer_id").alias("customers"),
                                        F.count_distinct("stock_code").alias("products"))


def revenue_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Units and gross revenue (sum of quantity x price) per product."""
    d = Tables(spark, root).order_detail
    return d.groupBy("product_id").agg(F.sum("order_qty").alias("units"),
                                       F.sum(F.col("order_qty") * F.col("unit_price")).alias("revenue"))


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Largest order id and latest order time per customer, and over all orders."""
    h = Tables(spark, root).order_header
    per = h.groupBy("customer_id").agg(F.max("order_id").alias("max_order_id"),
                                       F.max("order_ts").alias("last_order_ts"))
    overall = h.agg(F.lit(None).cast("bigint").alias("customer_id"),
                    F.max("order_id").alias("max_order_id"), F.max("order_ts").alias("last_order_ts"))
    return per.unionByName(overall)


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean order total per territory, rounded to two places."""
    h = Tables(spark, root).order_header
    return h.groupBy("territory_id").agg(
        round_half_up(F.avg("total_due"), 2).cast("decimal(23,2)").alias("mean_total"))


def cancellations_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Lines and cancellation lines (invoice numbers starting with 'C') per country."""
    lines = Tables(spark, root).invoice_line
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("invoice_no").startswith("C"), F.col("invoice_no"))).alias("cancellations"))


def order_value_quantiles(spark: SparkSession, root: str, buckets: int = 4,
                          accuracy: int = 10_000) -> DataFrame:
    """``buckets + 1`` approximate boundaries of the order total, minimum to
    maximum, one row per boundary (mergeable sketch, one pass)."""
    h = Tables(spark, root).order_header
    probs = [i / buckets for i in range(buckets + 1)]
    arr = h.agg(F.percentile_approx(F.col("total_due").cast("double"), probs, accuracy).alias("q"))
    return arr.select(F.posexplode("q").alias("position", "boundary"))


# Windows

def daily_sales_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily invoice revenue per country with its running total (aggregated to days first,
    so each window partition holds at most a country's days)."""
    lines = Tables(spark, root).invoice_line
    daily = lines.groupBy("country", F.to_date("invoice_ts").alias("day")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    w = Window.partitionBy("country").orderBy("day").rangeBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by revenue within each order month; ties share a rank."""
    t = Tables(spark, root)
    lines = t.order_detail.select("order_id", "product_id",
                                  (F.col("order_qty") * F.col("unit_price")).alias("amount"))
    months = t.order_header.select("order_id", month_end("order_ts").alias("order_month"))
    monthly = lines.join(months, "order_id", "inner").groupBy("order_month", "product_id").agg(
        F.sum("amount").alias("revenue"))
    w = Window.partitionBy("order_month").orderBy(F.desc("revenue"))
    return monthly.withColumn("revenue_rank", F.rank().over(w).cast("bigint"))


def latest_department_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's newest department stint by row number (ties: larger record_id)."""
    d = Tables(spark, root).department_history
    w = Window.partitionBy("employee_id").orderBy(F.desc("start_date"), F.desc("record_id"))
    return (d.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .select("employee_id", "record_id", "department_name", "start_date"))


# Sorts and top-k

def products_by_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Products sorted by list price, highest first (the sort key is not projected)."""
    p = Tables(spark, root).product
    return p.orderBy(F.desc("list_price"), "product_id").select("product_id", "name")


def addresses_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Addresses sorted by state, city and id."""
    a = Tables(spark, root).address
    return a.orderBy("state_id", "city", "address_id").select("address_id", "state_id", "city")


def top_invoices_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` invoices with the largest value (ties: smaller invoice number)."""
    lines = Tables(spark, root).invoice_line
    values = lines.groupBy("invoice_no").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    return values.orderBy(F.desc("value"), "invoice_no").limit(k)


# Scalar functions

def account_display_names(spark: SparkSession, root: str) -> DataFrame:
    """First and last name joined by a space; NULL when either is missing."""
    a = Tables(spark, root).account
    return a.select("customer_id", join_words("first_name", "last_name").alias("display_name"))


def order_period_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of digits per order: year, quarter and status joined as text, such as '200435'."""
    h = Tables(spark, root).order_header
    return h.select("order_id", F.concat(F.year("order_ts").cast("string"),
                                         F.quarter("order_ts").cast("string"),
                                         F.col("status").cast("string")).alias("code"))


def address_second_lines(spark: SparkSession, root: str) -> DataFrame:
    """The second address line, or an empty string when there is none."""
    a = Tables(spark, root).address
    return a.select("address_id", F.coalesce("line2", F.lit("")).alias("line2"))


def address_first_space(spark: SparkSession, root: str) -> DataFrame:
    """1-based position of the first space in the first address line (0 if none)."""
    a = Tables(spark, root).address
    return a.select("address_id", F.instr("line1", " ").alias("position"))


def address_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Text before the first space of the first address line; NULL without a space."""
    a = Tables(spark, root).address
    head, _ = split_first_space("line1")
    return a.select("address_id", head.alias("number"))


def address_streets(spark: SparkSession, root: str) -> DataFrame:
    """Text after the first space of the first address line; the whole line without a space."""
    a = Tables(spark, root).address
    _, tail = split_first_space("line1")
    return a.select("address_id", tail.alias("street"))


def address_line_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length in characters of the first address line."""
    a = Tables(spark, root).address
    return a.select("address_id", F.length("line1").alias("length"))


def order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order time without its time of day."""
    h = Tables(spark, root).order_header
    return h.select("order_id", F.to_date("order_ts").alias("order_date"))


def order_month_ends(spark: SparkSession, root: str) -> DataFrame:
    """Last day of each order's month."""
    h = Tables(spark, root).order_header
    return h.select("order_id", month_end("order_ts").alias("order_month"))


def order_year_before(spark: SparkSession, root: str) -> DataFrame:
    """Each order time moved back by exactly 365 days."""
    h = Tables(spark, root).order_header
    return h.select("order_id", days_before("order_ts", 365).alias("year_before"))


def invoice_lines_from_date(spark: SparkSession, root: str, start: str = "2011-12-01") -> DataFrame:
    """Invoice lines on or after midnight of a date given as text."""
    lines = Tables(spark, root).invoice_line
    return lines.where(F.col("invoice_ts") >= F.to_timestamp_ntz(F.lit(start))).select(
        "invoice_no", "stock_code", "invoice_ts")


def order_ship_days(spark: SparkSession, root: str) -> DataFrame:
    """Whole 24-hour periods from order to shipment (NULL when unshipped)."""
    h = Tables(spark, root).order_header
    return h.select("order_id", elapsed_days("order_ts", "ship_ts").alias("ship_days"))


def product_price_rounding(spark: SparkSession, root: str) -> DataFrame:
    """List price rounded half away from zero to 0, 1, 2 and 3 places."""
    p = Tables(spark, root).product
    return p.select("product_id", *[round_half_up("list_price", n).alias(f"price_{n}")
                                    for n in range(4)])


def order_totals_whole(spark: SparkSession, root: str) -> DataFrame:
    """Order totals rounded to a whole number and held as an integer."""
    h = Tables(spark, root).order_header
    return h.select("order_id", F.round("total_due").cast("bigint").alias("total"))


def order_line_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Line amount, price after discount, quantity halved (a fraction) and
    amount per unit of discount (NULL when there is no discount)."""
    d = Tables(spark, root).order_detail
    return d.select(
        "detail_id",
        (F.col("order_qty") * F.col("unit_price")).alias("amount"),
        (F.col("unit_price") - F.col("unit_price") * F.col("unit_price_discount")).alias("net_price"),
        (F.col("order_qty") / F.lit(2)).cast("double").alias("half_quantity"),
        F.try_divide(F.col("order_qty") * F.col("unit_price"), F.col("unit_price_discount"))
        .cast("double").alias("per_discount"))


def bmi_from_log(spark: SparkSession, root: str) -> DataFrame:
    """The exponential undoes the log feature: exp(ln(1 + bmi)) - 1."""
    p = Tables(spark, root).patient
    return p.select("patient_id", (F.exp(F.log1p("bmi")) - 1).alias("bmi"))


def province_first_tax_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each province's first listed tax rate by 0-based offset; NULL without rates."""
    p = Tables(spark, root).province
    return p.select("state_id", F.get("tax_rates", 0).getField("rate").alias("first_rate"))


ORDER_HEADERS_SQL = "SELECT order_id, customer_id, order_ts, total_due FROM order_header AS h"
EXPORT_TERRITORY_EXTRACT_SQL = "SELECT territory_id, name, country_code FROM territory"
ORDER_LINE_PRICES_SQL = ("SELECT order_id, product_id, order_qty AS quantity, unit_price AS price "
                         "FROM order_detail")
INVOICE_LINES_WITH_AMOUNT_SQL = "SELECT l.*, quantity * unit_price AS amount FROM invoice_line l"
ORDER_VALUE_BANDS_SQL = """
WITH totals AS (SELECT customer_id, sum(total_due) AS total FROM order_header GROUP BY customer_id),
banded AS (SELECT CASE WHEN total >= 100000 THEN '100k+' WHEN total >= 10000 THEN '10k-100k'
                       ELSE 'under 10k' END AS band FROM totals)
SELECT band, count(*) AS customers FROM banded GROUP BY band
"""
LARGE_SHIPPED_ORDERS_SQL = ("SELECT order_id, status, total_due FROM order_header "
                            "WHERE status = 5 AND total_due >= 10000")
ONLINE_LARGE_ORDERS_SQL = ("SELECT order_id, total_due, freight FROM order_header "
                           "WHERE online_order_flag AND (total_due > 3000 OR freight > 100)")
ACCOUNTS_IN_TERRITORIES_SQL = ("SELECT customer_id, territory_id FROM account "
                               "WHERE territory_id IN (1, 2, 3)")
INVOICE_LINES_IN_WINDOW_SQL = """
SELECT invoice_no, stock_code, invoice_ts, quantity FROM invoice_line
WHERE invoice_ts BETWEEN TIMESTAMP '2011-01-01 00:00:00' AND TIMESTAMP '2011-06-30 23:59:59'
"""
INVOICE_LINES_WITH_CUSTOMER_SQL = ("SELECT invoice_no, customer_id FROM invoice_line "
                                   "WHERE customer_id IS NOT NULL")
FREQUENT_CUSTOMERS_SQL = """
SELECT * FROM (SELECT customer_id, count(*) AS orders FROM order_header GROUP BY customer_id) g
WHERE orders > 5
"""
ORDERS_BEFORE_LAST_YEAR_SQL = """
SELECT order_id, order_ts FROM order_header
WHERE order_ts < (SELECT max(order_ts) FROM order_header) - INTERVAL 365 DAY
"""
ORDER_RECENCY_FLAGS_SQL = """
SELECT order_id, CASE WHEN order_ts < (SELECT max(order_ts) FROM order_header) - INTERVAL 365 DAY
                      THEN 'old' ELSE 'recent' END AS flag
FROM order_header
"""
ORDER_SIZE_LABELS_SQL = """
SELECT order_id, CASE WHEN total_due >= 10000 THEN 'large' WHEN total_due >= 1000 THEN 'medium' END
  AS size FROM order_header
"""
ORDERS_WITH_TERRITORY_SQL = """
SELECT o.territory_id, o.order_id, t.name AS region
FROM order_header o JOIN territory t ON t.territory_id = o.territory_id
"""
ADDRESS_GEOGRAPHY_SQL = """
SELECT a.address_id, p.name AS state, p.country_name, t.name AS territory
FROM address a JOIN province p ON p.state_id = a.state_id
JOIN territory t ON t.territory_id = p.territory_id
"""
LAST_RECORDED_PAY_SQL = """
SELECT p.employee_id, p.record_id, p.rate FROM pay_history p
JOIN (SELECT employee_id, max(record_id) AS record_id FROM pay_history GROUP BY employee_id) m
  ON m.record_id = p.record_id
"""
ACCOUNTS_WITH_ORDERS_SQL = """
SELECT a.customer_id, coalesce(c.orders, 0) AS orders FROM account a
LEFT JOIN (SELECT customer_id, count(*) AS orders FROM order_header GROUP BY customer_id) c
  ON c.customer_id = a.customer_id
"""
OPEN_DEPARTMENT_STINTS_SQL = """
SELECT e.employee_id, e.job_title, d.department_name
FROM employee e JOIN department_history d ON e.employee_id = d.employee_id AND d.end_date IS NULL
"""
ORDER_SHARE_OF_TOTAL_SQL = """
SELECT order_id, CAST(total_due AS DOUBLE) / (SELECT CAST(sum(total_due) AS DOUBLE) FROM order_header)
  AS share FROM order_header
"""
TERRITORY_MONTH_SHARE_SQL = """
WITH m AS (SELECT territory_id, last_day(CAST(order_ts AS DATE)) AS order_month,
                  sum(total_due) AS month_total FROM order_header GROUP BY 1, 2),
t AS (SELECT territory_id, sum(total_due) AS territory_total FROM order_header GROUP BY 1)
SELECT m.territory_id, m.order_month, CAST(month_total AS DOUBLE) / CAST(territory_total AS DOUBLE)
  AS share FROM m JOIN t ON t.territory_id = m.territory_id
"""
ORDERS_PER_SALESPERSON_SQL = ("SELECT sales_person_id, count(*) AS orders, sum(total_due) AS revenue "
                              "FROM order_header GROUP BY sales_person_id")
SALESPERSON_COVERAGE_SQL = ("SELECT territory_id, count(*) AS orders, count(sales_person_id) "
                            "AS with_sales_person FROM order_header GROUP BY territory_id")
INVOICE_DISTINCT_COUNTS_SQL = """
SELECT country, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT stock_code) AS products FROM invoice_line GROUP BY country
"""
REVENUE_PER_PRODUCT_SQL = ("SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS units, "
                           "sum(order_qty * unit_price) AS revenue FROM order_detail GROUP BY product_id")
LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, max(order_id) AS max_order_id, max(order_ts) AS last_order_ts
FROM order_header GROUP BY customer_id
UNION ALL SELECT NULL, max(order_id), max(order_ts) FROM order_header
"""
AVERAGE_ORDER_VALUE_SQL = ("SELECT territory_id, CAST(round(avg(total_due), 2) AS DECIMAL(23,2)) "
                           "AS mean_total FROM order_header GROUP BY territory_id")
CANCELLATIONS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS lines, count(CASE WHEN invoice_no LIKE 'C%' THEN invoice_no END)
  AS cancellations FROM invoice_line GROUP BY country
"""
DAILY_SALES_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT country, CAST(invoice_ts AS DATE) AS day, sum(quantity * unit_price) AS revenue
           FROM invoice_line GROUP BY 1, 2)
SELECT country, day, revenue, sum(revenue) OVER (PARTITION BY country ORDER BY day) AS running_revenue
FROM d
"""
PRODUCT_REVENUE_RANK_SQL = """
WITH m AS (SELECT last_day(CAST(h.order_ts AS DATE)) AS order_month, d.product_id,
                  sum(d.order_qty * d.unit_price) AS revenue
           FROM order_detail d JOIN order_header h ON h.order_id = d.order_id GROUP BY 1, 2)
SELECT order_month, product_id, revenue,
       rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS revenue_rank FROM m
"""
LATEST_DEPARTMENT_ROWS_SQL = """
SELECT employee_id, record_id, department_name, start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, record_id DESC) AS rn
  FROM department_history) WHERE rn = 1
"""
PRODUCTS_BY_LIST_PRICE_SQL = "SELECT product_id, name FROM product ORDER BY list_price DESC, product_id"
ADDRESSES_BY_PLACE_SQL = ("SELECT address_id, state_id, city FROM address "
                          "ORDER BY state_id, city, address_id")
TOP_INVOICES_BY_VALUE_SQL = """
SELECT invoice_no, sum(quantity * unit_price) AS value FROM invoice_line GROUP BY invoice_no
ORDER BY value DESC, invoice_no LIMIT 10
"""
ACCOUNT_DISPLAY_NAMES_SQL = ("SELECT customer_id, first_name || ' ' || last_name AS display_name "
                             "FROM account")
ORDER_PERIOD_CODES_SQL = """
SELECT order_id, CAST(year(order_ts) AS VARCHAR) || CAST(quarter(order_ts) AS VARCHAR)
  || CAST(status AS VARCHAR) AS code FROM order_header
"""
ADDRESS_SECOND_LINES_SQL = "SELECT address_id, coalesce(line2, '') AS line2 FROM address"
ADDRESS_FIRST_SPACE_SQL = "SELECT address_id, strpos(line1, ' ') AS position FROM address"
ADDRESS_NUMBERS_SQL = """
SELECT address_id, CASE WHEN strpos(line1, ' ') > 0 THEN substr(line1, 1, strpos(line1, ' ') - 1) END
  AS number FROM address
"""
ADDRESS_STREETS_SQL = """
SELECT address_id, CASE WHEN strpos(line1, ' ') > 0 THEN substr(line1, strpos(line1, ' ') + 1)
                        ELSE line1 END AS street FROM address
"""
ADDRESS_LINE_LENGTHS_SQL = "SELECT address_id, length(line1) AS length FROM address"
ORDER_DATES_SQL = "SELECT order_id, CAST(order_ts AS DATE) AS order_date FROM order_header"
ORDER_MONTH_ENDS_SQL = ("SELECT order_id, last_day(CAST(order_ts AS DATE)) AS order_month "
                        "FROM order_header")
ORDER_YEAR_BEFORE_SQL = ("SELECT order_id, order_ts - INTERVAL 365 DAY AS year_before "
                         "FROM order_header")
INVOICE_LINES_FROM_DATE_SQL = ("SELECT invoice_no, stock_code, invoice_ts FROM invoice_line "
                               "WHERE invoice_ts >= TIMESTAMP '2011-12-01 00:00:00'")
ORDER_SHIP_DAYS_SQL = """
SELECT order_id, CAST(floor(epoch(ship_ts - order_ts) / 86400) AS BIGINT) AS ship_days
FROM order_header
"""
PRODUCT_PRICE_ROUNDING_SQL = """
SELECT product_id, round(list_price, 0) AS price_0, round(list_price, 1) AS price_1,
       round(list_price, 2) AS price_2, round(list_price, 3) AS price_3 FROM product
"""
ORDER_TOTALS_WHOLE_SQL = "SELECT order_id, CAST(round(total_due, 0) AS BIGINT) AS total FROM order_header"
ORDER_LINE_ARITHMETIC_SQL = """
SELECT detail_id, order_qty * unit_price AS amount,
       unit_price - unit_price * unit_price_discount AS net_price,
       order_qty / 2 AS half_quantity,
       CAST(order_qty * unit_price AS DOUBLE) / CAST(nullif(unit_price_discount, 0) AS DOUBLE)
         AS per_discount
FROM order_detail
"""
BMI_FROM_LOG_SQL = "SELECT patient_id, exp(ln(1 + bmi)) - 1 AS bmi FROM patient"
PROVINCE_FIRST_TAX_RATE_SQL = "SELECT state_id, tax_rates[1].rate AS first_rate FROM province"
