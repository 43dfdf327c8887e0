"""Regional sales queries: monthly territory sales, running totals, ranks and tax figures.

Each query takes a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in plain SQL over the tables (as views of
their names); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import sales
from tallyho.sources import Tables


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, salespeople and revenue with tax per month and territory."""
    t = Tables(spark, root)
    return sales.monthly_sales(t.order_header, t.territory)


def monthly_sales_approx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly territory sales with sketch-based distinct counts (exact revenue)."""
    t = Tables(spark, root)
    return sales.monthly_sales(t.order_header, t.territory, approximate=True)


def monthly_sales_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Monthly territory sales plus the running total of rounded monthly revenue."""
    t = Tables(spark, root)
    return sales.with_cumulative_sum(sales.monthly_sales(t.order_header, t.territory))


def monthly_sales_ranked(spark: SparkSession, root: str, region: str = "France") -> DataFrame:
    """One territory's months with revenue rank and running total, ranked over its full history."""
    t = Tables(spark, root)
    ranked = sales.ranked_monthly_sales(t.order_header, t.territory)
    return (ranked.where(F.col("region") == region)
            .orderBy("country_code", "region", "sales_rank")
            .select(*sales.MONTHLY_COLUMNS, "sales_rank", "cumulative_sum"))


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment per month and territory, with the shares shipped and shipped late."""
    t = Tables(spark, root)
    return sales.fulfilment_times(t.order_header, t.territory)


def tax_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mean tax rate and share of provinces with a rate per country (one entry per rate)."""
    return sales.tax_coverage(Tables(spark, root).province)


def tax_coverage_distinct_provinces(spark: SparkSession, root: str) -> DataFrame:
    """As tax_coverage, but each province counted once."""
    return sales.tax_coverage(Tables(spark, root).province, distinct_provinces=True)


def monthly_sales_with_tax(spark: SparkSession, root: str, country_code: str = "US",
                           region: str = "Southwest") -> DataFrame:
    """One territory's ranked, accumulated months with its country's tax figures."""
    t = Tables(spark, root)
    return (sales.monthly_sales_with_tax(t.order_header, t.territory, t.province,
                                         country_code=country_code, region=region)
            .orderBy("sales_rank"))


def regional_sales_with_tax(spark: SparkSession, root: str) -> DataFrame:
    """Every territory's ranked, accumulated months with its country's tax figures."""
    t = Tables(spark, root)
    return sales.monthly_sales_with_tax(t.order_header, t.territory, t.province)


def salesperson_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and revenue per salesperson and month, ranked within the month."""
    t = Tables(spark, root)
    return sales.salesperson_monthly_sales(t.order_header, t.employee)


def territory_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of a territory's customers of one year who order there again the next year."""
    t = Tables(spark, root)
    return sales.customer_retention(t.order_header, t.territory)


MONTHLY_SALES_SQL = """
SELECT last_day(CAST(o.order_ts AS DATE)) AS order_month,
       t.country_code, t.name AS region,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS number_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS number_customers,
       CAST(count(DISTINCT o.sales_person_id) AS BIGINT) AS number_sales_persons,
       CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_with_tax
FROM order_header o JOIN territory t ON o.territory_id = t.territory_id
GROUP BY 1, 2, 3
"""

MONTHLY_SALES_CUMULATIVE_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT m.*, CAST(sum(total_with_tax) OVER (PARTITION BY country_code, region
        ORDER BY order_month) AS BIGINT) AS cumulative_sum
FROM m
"""

RANKED_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT m.*,
       CAST(rank() OVER (PARTITION BY country_code, region ORDER BY total_with_tax DESC) AS INTEGER)
         AS sales_rank,
       CAST(sum(total_with_tax) OVER (PARTITION BY country_code, region ORDER BY order_month)
         AS BIGINT) AS cumulative_sum
FROM m
"""

MONTHLY_SALES_RANKED_SQL = f"""
SELECT * FROM ({RANKED_SQL}) r WHERE region = 'France'
"""

TAX_COVERAGE_SQL = """
WITH entries AS (
  SELECT p.country_code, p.state_id, e.rate
  FROM province p
  LEFT JOIN LATERAL (SELECT unnest(p.tax_rates).rate AS rate) e ON TRUE
)
SELECT country_code,
       CAST(round(avg(rate), 1) AS DOUBLE) AS mean_tax_rate,
       CAST(count(*) AS BIGINT) AS total_provinces,
       CAST(count(rate) AS BIGINT) AS provinces_with_tax,
       CAST(round(count(rate) / count(*), 2) AS DOUBLE) AS perc_provinces_w_tax
FROM entries GROUP BY country_code
"""

TAX_COVERAGE_DISTINCT_PROVINCES_SQL = """
WITH rates AS (
  SELECT p.country_code, p.state_id, unnest(p.tax_rates).rate AS rate FROM province p
)
SELECT p.country_code,
       (SELECT CAST(round(avg(r.rate), 1) AS DOUBLE) FROM rates r
         WHERE r.country_code = p.country_code) AS mean_tax_rate,
       CAST(count(DISTINCT p.state_id) AS BIGINT) AS total_provinces,
       CAST(count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM rates r WHERE r.state_id = p.state_id
              AND r.rate IS NOT NULL) THEN p.state_id END) AS BIGINT) AS provinces_with_tax,
       CAST(round(count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM rates r WHERE r.state_id = p.state_id
              AND r.rate IS NOT NULL) THEN p.state_id END) / count(DISTINCT p.state_id), 2) AS DOUBLE)
         AS perc_provinces_w_tax
FROM province p GROUP BY p.country_code
"""

REGIONAL_SALES_WITH_TAX_SQL = f"""
SELECT r.*, t.mean_tax_rate, t.perc_provinces_w_tax
FROM ({RANKED_SQL}) r JOIN ({TAX_COVERAGE_SQL}) t ON r.country_code = t.country_code
"""

MONTHLY_SALES_WITH_TAX_SQL = f"""
SELECT * FROM ({REGIONAL_SALES_WITH_TAX_SQL}) x WHERE country_code = 'US' AND region = 'Southwest'
"""

SALESPERSON_MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT last_day(CAST(o.order_ts AS DATE)) AS order_month, o.sales_person_id,
         e.job_title, e.current_flag,
         CAST(count(DISTINCT o.order_id) AS BIGINT) AS number_orders,
         CAST(count(DISTINCT o.customer_id) AS BIGINT) AS number_customers,
         CAST(round(sum(o.total_due), 0) AS BIGINT) AS total_with_tax
  FROM order_header o JOIN employee e ON o.sales_person_id = e.employee_id
  GROUP BY 1, 2, 3, 4
)
SELECT m.*, CAST(rank() OVER (PARTITION BY order_month ORDER BY total_with_tax DESC) AS INTEGER)
  AS month_rank
FROM m
"""

TERRITORY_CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT territory_id, customer_id, year(order_ts) AS order_year FROM order_header),
r AS (
  SELECT a.territory_id, a.order_year, count(*) AS customers, count(b.customer_id) AS retained
  FROM a LEFT JOIN a b ON b.territory_id = a.territory_id AND b.customer_id = a.customer_id
                       AND b.order_year = a.order_year + 1
  WHERE a.order_year < (SELECT max(order_year) FROM a)
  GROUP BY 1, 2
)
SELECT t.country_code, t.name AS region, CAST(r.order_year AS INTEGER) AS order_year,
       r.customers, r.retained, r.retained / r.customers AS retention
FROM r JOIN territory t ON t.territory_id = r.territory_id
"""

ORDER_FULFILMENT_TIMES_SQL = """
SELECT last_day(CAST(o.order_ts AS DATE)) AS order_month, t.country_code, t.name AS region,
       count(*) AS number_orders, count(o.ship_ts) AS shipped_orders,
       count(o.ship_ts) / count(*) AS share_shipped,
       avg(epoch_us(o.ship_ts - o.order_ts) // 86400000000) AS mean_days,
       CAST(max(epoch_us(o.ship_ts - o.order_ts) // 86400000000) AS BIGINT) AS max_days,
       count(*) FILTER (WHERE o.ship_ts > o.due_ts) / nullif(count(o.ship_ts), 0) AS share_late
FROM order_header o JOIN territory t ON o.territory_id = t.territory_id
GROUP BY 1, 2, 3
"""
