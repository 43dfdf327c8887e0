"""Dashboard feeds (HR, sales, RFM), their headline measures, and publishing them.

Feeds are published as Parquet folders below the session's shared folder and
replaced (never appended) on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import baskets, dashboards, demand, headcount, lapse, rfm, workforce
from tallyho.session import fresh_work_path, source_key, work_path
from tallyho.sources import Tables
from tallyho.sources.sinks import (merge_by_key, publish_extracts, read_extract, read_keyed_extract,
                                   write_extract, write_keyed_extract)

MERGE_CUTOFF = dt.datetime(2004, 1, 1, 0, 0, 0)


def sales_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact with header totals and product cost and list price; published as an extract."""
    t = Tables(spark, root)
    lines = dashboards.sales_product_lines(t.order_header, t.order_detail, t.product)
    path = work_path(spark, "extracts", source_key(root), "sales_product")
    write_extract(lines, path)
    return read_extract(spark, path)


def sales_territories(spark: SparkSession, root: str) -> DataFrame:
    """Territory dimension for filtering sales by country; published as an extract."""
    terr = dashboards.sales_territories(Tables(spark, root).territory)
    path = work_path(spark, "extracts", source_key(root), "sales_territory")
    write_extract(terr, path)
    return read_extract(spark, path)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures over all order lines, header totals once per order."""
    t = Tables(spark, root)
    return dashboards.sales_kpis(t.order_header, t.order_detail, t.product)


def sales_kpis_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures per territory country."""
    t = Tables(spark, root)
    return dashboards.sales_kpis(t.order_header, t.order_detail, t.product,
                                 by=["country_code"], territories=t.territory)


def sales_kpis_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Headline sales figures per calendar month."""
    t = Tables(spark, root)
    return dashboards.sales_kpis(t.order_header, t.order_detail, t.product, by=["order_month"])


def product_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Units, net revenue, cost and profit per product and month."""
    t = Tables(spark, root)
    return dashboards.product_sales_monthly(t.order_header, t.order_detail, t.product)


def product_category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Units, net revenue, cost, profit and margin per product category and month."""
    t = Tables(spark, root)
    return dashboards.category_margin_monthly(t.order_header, t.order_detail, t.product)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workforce.employee_snapshot(t.employee, t.department_history, t.pay_history)


def employee_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """HR feed: each employee with latest department, shift and pay; published as an extract."""
    path = work_path(spark, "extracts", source_key(root), "employee")
    write_extract(_snapshot(spark, root), path)
    return read_extract(spark, path)


def workforce_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, current headcount and mean pay and hours per department."""
    return workforce.workforce_summary(_snapshot(spark, root))


def workforce_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and mean pay per shift and gender."""
    return workforce.workforce_summary(_snapshot(spark, root), by=("shift_type", "gender"),
                                       with_hours=False)


def workforce_tenure_bands(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, current headcount and mean pay per department and band of years since hire."""
    newest = Tables(spark, root).employee.agg(F.max("modified_date").alias("as_of"))
    return workforce.tenure_bands(_snapshot(spark, root), newest)


def dashboard_extract_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish the HR, sales product, sales territory and RFM feeds; report row counts read back."""
    t = Tables(spark, root)
    metrics = rfm.rfm_metrics(t.invoice_line)
    segments = rfm.rfm_segments(rfm.rfm_scores(metrics, rfm.quartile_boundaries(metrics, exact=False)))
    extracts = {
        "employee": workforce.employee_snapshot(t.employee, t.department_history, t.pay_history),
        "sales_product": dashboards.sales_product_lines(t.order_header, t.order_detail, t.product),
        "sales_territory": dashboards.sales_territories(t.territory),
        "rfm": segments,
    }
    return publish_extracts(spark, extracts, work_path(spark, "exports", source_key(root)))


def _order_partition(orders: DataFrame, buckets: int) -> DataFrame:
    """Each order's extract partition: its order month plus a hash bucket of its id.

    Orders never change month, so the partition is a fixed function of the
    key, and a routine change set touches the recent months and the few
    partitions holding late updates rather than the whole extract.
    """
    return orders.select("order_id", F.concat(
        F.date_format("order_ts", "yyyy-MM"), F.lit("-"),
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("string")).alias("_part"))


def sales_lines_incremental_merge(spark: SparkSession, root: str,
                                  cutoff: dt.datetime = MERGE_CUTOFF,
                                  buckets_per_month: int = 1) -> DataFrame:
    """Build the sales product extract from orders modified up to ``cutoff``, then
    merge in, by order_id, the current lines of orders modified after it.

    The extract is partitioned by order month and order-id bucket, so the merge
    rewrites only partitions that hold changed orders.  ``buckets_per_month``
    splits a month's orders; choose it for partitions of about 1 GB when the
    extract is first built and keep it for every merge into it, since it
    decides where an order lies.  Rerunning the merge
    with the same changes leaves the extract unchanged, so an interrupted run
    can simply be repeated.  The result is the extract as read back.
    """
    t = Tables(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    header = t.order_header
    parts = _order_partition(header, buckets_per_month)
    target = fresh_work_path(spark, "incremental", "sales_product")
    initial = dashboards.sales_product_lines(header.where(F.col("modified_ts") <= cut),
                                             t.order_detail, t.product)
    write_keyed_extract(initial.join(parts, "order_id", "inner"), target, "order_id",
                        partition_col="_part")
    changed_orders = header.where(F.col("modified_ts") > cut)
    changes = dashboards.sales_product_lines(changed_orders, t.order_detail, t.product)
    merge_by_key(spark, target, changes.join(parts, "order_id", "inner"), "order_id",
                 changed_keys=_order_partition(changed_orders, buckets_per_month), partition_col="_part")
    return read_keyed_extract(spark, target, changes.schema)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought together in one order, and how much more often than by chance."""
    return baskets.product_affinity(Tables(spark, root).order_detail)


def department_headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-end headcount, joiners and leavers per department, from the stints in its history."""
    return headcount.department_headcount(Tables(spark, root).department_history)


def reporting_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, levels and mean pay below each manager, through all levels of the reporting line."""
    t = Tables(spark, root)
    return workforce.reporting_line_totals(t.employee, t.pay_history)


def customer_product_offers(spark: SparkSession, root: str) -> DataFrame:
    """The five products to offer each customer next, by what orders combine with the products they have."""
    t = Tables(spark, root)
    return baskets.customer_offers(t.order_header, t.order_detail, t.product)


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product to expect in the next three months, and a year of earlier forecasts beside the sales."""
    t = Tables(spark, root)
    return demand.demand_forecast(t.order_header, t.order_detail)


def customer_lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each active customer is to order nothing for a year, today and a year ago with the outcome."""
    return lapse.lapse_risk(Tables(spark, root).order_header)


def dashboard_measures(spark: SparkSession, root: str) -> DataFrame:
    """The measures shown on top of the HR, sales and RFM feeds, as (dashboard, measure, value).

    HR: headcount, current headcount, leavers, mean pay rate, mean vacation and
    sick-leave hours.  Sales: orders, lines, units, revenue, cost, profit,
    margin and order totals.  RFM: customers, spend, and customers per segment.
    """
    t = Tables(spark, root)
    snap = workforce.employee_snapshot(t.employee, t.department_history, t.pay_history)
    hr = snap.agg(
        F.count(F.lit(1)).cast("double").alias("headcount"),
        F.count(F.when(F.col("current_flag"), 1)).cast("double").alias("current_headcount"),
        F.count(F.when(~F.col("current_flag"), 1)).cast("double").alias("leavers"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"),
        F.avg(F.col("vacation_hours").cast("double")).alias("mean_vacation_hours"),
        F.avg(F.col("sick_leave_hours").cast("double")).alias("mean_sick_leave_hours"))
    kpis = dashboards.sales_kpis(t.order_header, t.order_detail, t.product)
    sales = kpis.select(*[F.col(c).cast("double").alias(c) for c in dashboards.KPI_COLUMNS])
    metrics = rfm.rfm_metrics(t.invoice_line)
    segments = rfm.rfm_segments(rfm.rfm_scores(metrics, rfm.quartile_boundaries(metrics, exact=False)))
    per_segment = segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).cast("double").alias("value"))
    totals = segments.agg(F.count(F.lit(1)).cast("double").alias("customers"),
                          F.sum("monetary").cast("double").alias("spend"))

    def long(df: DataFrame, dashboard: str) -> DataFrame:
        return df.unpivot([], df.columns, "measure", "value").select(
            F.lit(dashboard).alias("dashboard"), "measure", "value")

    seg = per_segment.select(F.lit("rfm").alias("dashboard"),
                             F.concat(F.lit("customers: "), F.col("rfm_segment")).alias("measure"),
                             "value")
    return long(hr, "hr").unionByName(long(sales, "sales")).unionByName(
        long(totals, "rfm")).unionByName(seg)


SALES_PRODUCT_LINES_SQL = """
SELECT d.order_id, h.sub_total, h.total_due, d.order_qty, d.unit_price, d.product_id,
       p.standard_cost, p.list_price
FROM order_detail d JOIN order_header h ON h.order_id = d.order_id
JOIN product p ON p.product_id = d.product_id
"""

SALES_LINES_INCREMENTAL_MERGE_SQL = SALES_PRODUCT_LINES_SQL

SALES_TERRITORIES_SQL = "SELECT territory_id, name, country_code FROM territory"

_KPI_SELECT_SQL = """
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(l.order_qty) AS BIGINT) AS units,
       CAST(sum(l.order_qty * l.unit_price) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(l.order_qty * l.standard_cost) AS DECIMAL(38,4)) AS cost,
       CAST(sum(l.order_qty * l.unit_price) - sum(l.order_qty * l.standard_cost) AS DECIMAL(38,4)) AS profit,
       CAST(sum(l.order_qty * l.unit_price) - sum(l.order_qty * l.standard_cost) AS DOUBLE)
         / nullif(CAST(sum(l.order_qty * l.unit_price) AS DOUBLE), 0) AS margin
"""

SALES_KPIS_SQL = f"""
WITH l AS ({SALES_PRODUCT_LINES_SQL}),
k AS (SELECT {_KPI_SELECT_SQL} FROM l),
o AS (
  SELECT CAST(sum(sub_total) AS DECIMAL(38,4)) AS sub_total,
         CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due
  FROM order_header WHERE order_id IN (SELECT order_id FROM l)
)
SELECT k.*, o.sub_total, o.total_due FROM k CROSS JOIN o
"""

SALES_KPIS_BY_COUNTRY_SQL = f"""
WITH l AS (
  SELECT x.*, t.country_code FROM ({SALES_PRODUCT_LINES_SQL}) x
  JOIN order_header h ON h.order_id = x.order_id JOIN territory t ON t.territory_id = h.territory_id
),
k AS (SELECT l.country_code, {_KPI_SELECT_SQL} FROM l GROUP BY l.country_code),
o AS (
  SELECT country_code, CAST(sum(sub_total) AS DECIMAL(38,4)) AS sub_total,
         CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due
  FROM (SELECT DISTINCT order_id, country_code, sub_total, total_due FROM l) GROUP BY country_code
)
SELECT k.*, o.sub_total, o.total_due FROM k JOIN o ON o.country_code = k.country_code
"""

SALES_KPIS_BY_MONTH_SQL = f"""
WITH l AS (
  SELECT x.*, last_day(CAST(h.order_ts AS DATE)) AS order_month FROM ({SALES_PRODUCT_LINES_SQL}) x
  JOIN order_header h ON h.order_id = x.order_id
),
k AS (SELECT l.order_month, {_KPI_SELECT_SQL} FROM l GROUP BY l.order_month),
o AS (
  SELECT order_month, CAST(sum(sub_total) AS DECIMAL(38,4)) AS sub_total,
         CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due
  FROM (SELECT DISTINCT order_id, order_month, sub_total, total_due FROM l) GROUP BY order_month
)
SELECT k.*, o.sub_total, o.total_due FROM k JOIN o ON o.order_month = k.order_month
"""

PRODUCT_SALES_MONTHLY_SQL = """
SELECT last_day(CAST(h.order_ts AS DATE)) AS order_month, d.product_id, p.category,
       CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(sum(d.order_qty) AS BIGINT) AS units,
       CAST(round(sum(d.order_qty * d.unit_price * (1 - d.unit_price_discount)), 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(round(sum(d.order_qty * p.standard_cost), 2) AS DECIMAL(38,2)) AS cost,
       CAST(round(sum(d.order_qty * d.unit_price * (1 - d.unit_price_discount)), 2)
          - round(sum(d.order_qty * p.standard_cost), 2) AS DECIMAL(38,2)) AS profit
FROM order_detail d JOIN order_header h ON h.order_id = d.order_id
JOIN product p ON p.product_id = d.product_id
GROUP BY 1, 2, 3
"""

EMPLOYEE_SNAPSHOT_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, record_id DESC) AS rn
    FROM department_history) WHERE rn = 1
),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY modified_date DESC, record_id DESC) AS rn
    FROM pay_history) WHERE rn = 1
)
SELECT e.employee_id, e.job_title AS position, e.birth_date, e.marital_status, e.gender,
       e.hire_date, e.current_flag, e.salaried_flag, e.vacation_hours, e.sick_leave_hours,
       e.modified_date AS employee_modified_date, p.rate, d.department_name, d.group_name,
       d.start_date AS department_start_date, d.end_date AS department_end_date,
       d.shift_name AS shift_type
FROM employee e JOIN d ON d.employee_id = e.employee_id JOIN p ON p.employee_id = e.employee_id
"""

WORKFORCE_SUMMARY_SQL = f"""
SELECT department_name, group_name, CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(*) FILTER (WHERE current_flag) AS BIGINT) AS current_headcount,
       avg(CAST(rate AS DOUBLE)) AS mean_rate, avg(vacation_hours) AS mean_vacation_hours,
       avg(sick_leave_hours) AS mean_sick_leave_hours
FROM ({EMPLOYEE_SNAPSHOT_SQL}) s GROUP BY 1, 2
"""

WORKFORCE_BY_SHIFT_SQL = f"""
SELECT shift_type, gender, CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(*) FILTER (WHERE current_flag) AS BIGINT) AS current_headcount,
       avg(CAST(rate AS DOUBLE)) AS mean_rate
FROM ({EMPLOYEE_SNAPSHOT_SQL}) s GROUP BY 1, 2
"""

PRODUCT_CATEGORY_MARGIN_SQL = """
WITH m AS (
  SELECT last_day(CAST(h.order_ts AS DATE)) AS order_month, p.category,
         CAST(sum(d.order_qty) AS BIGINT) AS units,
         CAST(round(sum(d.order_qty * d.unit_price * (1 - d.unit_price_discount)), 2) AS DECIMAL(38,2))
           AS net_revenue,
         CAST(round(sum(d.order_qty * p.standard_cost), 2) AS DECIMAL(38,2)) AS cost
  FROM order_detail d JOIN order_header h ON h.order_id = d.order_id
  JOIN product p ON p.product_id = d.product_id
  GROUP BY 1, 2
)
SELECT order_month, category, units, net_revenue, cost, net_revenue - cost AS profit,
       CAST(net_revenue - cost AS DOUBLE) / nullif(CAST(net_revenue AS DOUBLE), 0) AS margin
FROM m
"""

WORKFORCE_TENURE_BANDS_SQL = f"""
WITH s AS ({EMPLOYEE_SNAPSHOT_SQL}),
y AS (SELECT s.*, datediff('year', s.hire_date, d.as_of)
             - CASE WHEN strftime(d.as_of, '%m%d') < strftime(s.hire_date, '%m%d') THEN 1 ELSE 0 END AS years
      FROM s CROSS JOIN (SELECT max(modified_date) AS as_of FROM employee) d)
SELECT department_name, group_name,
       CASE WHEN years < 2 THEN '0-1' WHEN years < 5 THEN '2-4' WHEN years < 10 THEN '5-9' ELSE '10+' END AS tenure_band,
       count(*) AS headcount, count(*) FILTER (WHERE current_flag) AS current_headcount,
       avg(CAST(rate AS DOUBLE)) AS mean_rate
FROM y GROUP BY 1, 2, 3
"""

PRODUCT_AFFINITY_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_detail),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) / a.n AS confidence_ab, CAST(orders_together AS DOUBLE) / b.n AS confidence_ba,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
"""

DEPARTMENT_HEADCOUNT_MONTHLY_SQL = """
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(start_date)) FROM department_history),
    (SELECT date_trunc('month', max(start_date)) FROM department_history), INTERVAL 1 MONTH)) AS DATE)) AS month_end),
placed AS (
  SELECT month_end, employee_id, arg_max(department_name, {'start': start_date, 'record': record_id}) AS department_name
  FROM months JOIN department_history ON start_date <= month_end AND (end_date IS NULL OR end_date >= month_end)
  GROUP BY month_end, employee_id),
moved AS (
  SELECT n.month_end, n.department_name, 1 AS here, CAST(b.employee_id IS NULL AS INTEGER) AS joined, 0 AS gone
  FROM placed n LEFT JOIN placed b ON b.employee_id = n.employee_id AND b.department_name = n.department_name
    AND last_day(b.month_end + 1) = n.month_end
  UNION ALL
  SELECT last_day(b.month_end + 1), b.department_name, 0, 0, 1
  FROM placed b LEFT JOIN placed n ON b.employee_id = n.employee_id AND b.department_name = n.department_name
    AND last_day(b.month_end + 1) = n.month_end
  WHERE n.employee_id IS NULL AND b.month_end < (SELECT max(month_end) FROM months))
SELECT month_end, department_name, CAST(sum(here) AS BIGINT) AS headcount, CAST(sum(joined) AS BIGINT) AS joiners,
       CAST(sum(gone) AS BIGINT) AS leavers
FROM moved GROUP BY month_end, department_name
"""

REPORTING_LINE_TOTALS_SQL = """
WITH RECURSIVE up AS (
  SELECT e.employee_id, m.employee_id AS manager, 1 AS steps, [m.employee_id] AS seen
  FROM employee e JOIN employee m ON m.employee_id = e.manager_id AND m.employee_id <> e.employee_id
  UNION ALL
  SELECT up.employee_id, m.employee_id, steps + 1, list_append(seen, m.employee_id)
  FROM up JOIN employee e ON e.employee_id = up.manager JOIN employee m ON m.employee_id = e.manager_id
  WHERE m.employee_id <> up.employee_id AND NOT list_contains(seen, m.employee_id)),
pay AS (SELECT employee_id, arg_max(rate, {'day': modified_date, 'record': record_id}) AS rate FROM pay_history GROUP BY 1),
above AS (SELECT employee_id, max(steps) AS levels FROM up GROUP BY 1)
SELECT m.employee_id, m.job_title, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
       count(*) FILTER (e.current_flag) AS current_reports, coalesce(any_value(above.levels), 0) AS levels_above,
       max(steps) AS levels_below, CAST(sum(rate) AS DOUBLE) / nullif(count(rate), 0) AS mean_rate
FROM up JOIN employee m ON m.employee_id = up.manager JOIN employee e ON e.employee_id = up.employee_id
LEFT JOIN pay ON pay.employee_id = e.employee_id LEFT JOIN above ON above.employee_id = m.employee_id
GROUP BY m.employee_id, m.job_title
"""

CUSTOMER_PRODUCT_OFFERS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_detail),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
shares AS (
  SELECT a.product_id AS q, b.product_id AS p, (2000000 * count(*) + any_value(n)) // (2 * any_value(n)) AS share
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  JOIN alone ON alone.product_id = a.product_id GROUP BY 1, 2),
has AS (SELECT DISTINCT customer_id, product_id FROM order_header JOIN held USING (order_id)),
scores AS (
  SELECT customer_id, p, sum(share) AS score FROM has JOIN shares ON q = product_id
  WHERE p IN (SELECT product_id FROM product WHERE sell_end_date IS NULL
              OR sell_end_date > (SELECT CAST(max(order_ts) AS DATE) FROM order_header))
  GROUP BY 1, 2 HAVING sum(share) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, p) AS offer_rank
  FROM scores s WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.customer_id = s.customer_id AND h.product_id = s.p))
SELECT customer_id, CAST(offer_rank AS INTEGER) AS offer_rank, p AS product_id,
       CAST(CAST(score AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(20,6)) AS score
FROM ranked WHERE offer_rank <= 5
"""
