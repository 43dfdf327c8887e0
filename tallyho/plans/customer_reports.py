"""Customer report queries: profiles, activity labels and customer selections.

The ``*_SQL`` constants state each result in plain SQL over the tables (as
views of their names); the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import customers
from tallyho.sources import Tables


def _activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    profiles = customers.customer_profiles(t.account, t.address, t.province, t.order_header)
    return customers.with_activity(profiles, t.order_header)


def customer_overview(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Contact, salutation, latest address and lifetime orders and sales per individual
    customer; with ``limit``, only the largest spenders (exact sums, ties by id)."""
    t = Tables(spark, root)
    profiles = customers.customer_profiles(t.account, t.address, t.province, t.order_header)
    if limit is not None:
        profiles = profiles.orderBy(F.desc("total_exact"), "customer_id").limit(limit)
    return profiles.select(*customers.PROFILE_COLUMNS)


def customer_activity(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Customer profiles labelled Active or Inactive against the newest order, newest id
    first; with ``limit``, only that many rows in that order."""
    ordered = _activity(spark, root).orderBy("customer_id", ascending=False)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select(*customers.ACTIVITY_COLUMNS)


def lapsed_top_customers(spark: SparkSession, root: str, limit: int = 200) -> DataFrame:
    """The highest-spending inactive individual customers."""
    return customers.lapsed_top_customers(_activity(spark, root), limit=limit)


def active_high_value_customers(spark: SparkSession, root: str,
                                countries=("United States", "Canada")) -> DataFrame:
    """Active big or frequent buyers in the given countries, street number split off."""
    return customers.active_high_value_customers(_activity(spark, root), countries=countries)


def customer_activity_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Active and inactive customers, their orders and lifetime sales per country."""
    return customers.activity_by_country(_activity(spark, root))


def customer_latest_address(spark: SparkSession, root: str) -> DataFrame:
    """Each account's address row with the largest address_id, with province and country."""
    t = Tables(spark, root)
    return customers.latest_addresses(t.address, t.province)


def top_customers_by_revenue(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The accounts with the largest total order revenue, ranked."""
    t = Tables(spark, root)
    return customers.top_customers_by_revenue(t.account, t.order_header, limit=limit)


def customer_type_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, online orders and revenue per customer type and year."""
    t = Tables(spark, root)
    return customers.customer_type_sales(t.account, t.order_header)


_PROFILE_BASE_SQL = """
WITH latest AS (
  SELECT customer_id, max(address_id) AS address_id FROM address GROUP BY customer_id
),
addr AS (
  SELECT a.customer_id, a.line1, a.line2, a.city, p.name AS state, p.country_name AS country
  FROM latest l JOIN address a ON a.address_id = l.address_id
  JOIN province p ON p.state_id = a.state_id
),
tot AS (
  SELECT customer_id, count(order_id) AS number_orders, sum(total_due) AS total_exact,
         max(order_ts) AS date_last_order
  FROM order_header GROUP BY customer_id
),
newest AS (SELECT max(order_ts) AS t FROM order_header)
SELECT ac.customer_id, ac.first_name, ac.last_name,
       ac.first_name || ' ' || ac.last_name AS full_name,
       coalesce(ac.title, 'Dear') || ' ' || ac.last_name AS addressing_title,
       ac.email_address, ac.phone, ac.account_number, ac.customer_type, ad.city,
       ad.line1 AS address_line1, ad.line2 AS address_line2, ad.state, ad.country,
       CAST(tot.number_orders AS BIGINT) AS number_orders,
       CAST(round(tot.total_exact, 3) AS DECIMAL(29,3)) AS total_amount,
       tot.date_last_order,
       CASE WHEN tot.date_last_order < (SELECT t FROM newest) - INTERVAL 365 DAY
            THEN 'Inactive' ELSE 'Active' END AS activity,
       tot.total_exact
FROM account ac JOIN addr ad ON ad.customer_id = ac.customer_id
JOIN tot ON tot.customer_id = ac.customer_id
WHERE ac.customer_type = 'I'
"""

_PROFILE_COLS_SQL = ("customer_id, first_name, last_name, full_name, addressing_title, "
                     "email_address, phone, account_number, customer_type, city, address_line1, "
                     "address_line2, state, country, number_orders, total_amount, date_last_order")

CUSTOMER_OVERVIEW_SQL = f"SELECT {_PROFILE_COLS_SQL} FROM ({_PROFILE_BASE_SQL}) b"

CUSTOMER_ACTIVITY_SQL = f"SELECT {_PROFILE_COLS_SQL}, activity FROM ({_PROFILE_BASE_SQL}) b"

LAPSED_TOP_CUSTOMERS_SQL = f"""
SELECT {_PROFILE_COLS_SQL} FROM ({_PROFILE_BASE_SQL}) b
WHERE activity = 'Inactive'
ORDER BY total_exact DESC, customer_id ASC
LIMIT 200
"""

ACTIVE_HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, full_name, addressing_title, email_address, phone,
       account_number, customer_type, city, address_line1,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, 1, strpos(address_line1, ' ') - 1) END AS address_no,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, strpos(address_line1, ' ') + 1)
            ELSE address_line1 END AS address_st,
       address_line2, state, country, number_orders, total_amount, date_last_order, activity
FROM ({_PROFILE_BASE_SQL}) b
WHERE activity = 'Active' AND country IN ('United States', 'Canada')
  AND (total_amount >= 2500 OR number_orders >= 5)
"""

CUSTOMER_ACTIVITY_BY_COUNTRY_SQL = f"""
SELECT country, activity, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(number_orders) AS BIGINT) AS orders,
       CAST(round(sum(total_exact), 2) AS DECIMAL(38,2)) AS total_amount
FROM ({_PROFILE_BASE_SQL}) b GROUP BY country, activity
"""

CUSTOMER_LATEST_ADDRESS_SQL = """
WITH latest AS (
  SELECT customer_id, max(address_id) AS address_id FROM address GROUP BY customer_id
)
SELECT a.customer_id, a.address_id, a.line1, a.line2, a.city, a.postal_code,
       p.name AS state, p.country_name AS country
FROM latest l JOIN address a ON a.address_id = l.address_id
JOIN province p ON p.state_id = a.state_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH t AS (
  SELECT o.customer_id, a.customer_type, CAST(count(*) AS BIGINT) AS number_orders,
         CAST(sum(o.total_due) AS DECIMAL(29,4)) AS revenue
  FROM order_header o JOIN account a ON a.customer_id = o.customer_id
  GROUP BY o.customer_id, a.customer_type
)
SELECT customer_id, customer_type, number_orders, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER) AS revenue_rank
FROM t ORDER BY revenue DESC, customer_id ASC LIMIT 100
"""

CUSTOMER_TYPE_SALES_SQL = """
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, a.customer_type,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS number_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS number_customers,
       CAST(count(*) FILTER (WHERE o.online_order_flag) AS BIGINT) AS online_orders,
       CAST(sum(o.total_due) AS DECIMAL(29,4)) AS total_with_tax
FROM order_header o JOIN account a ON a.customer_id = o.customer_id
GROUP BY 1, 2
"""
