"""Retail RFM queries over the invoice-line feed (and one over warehouse orders).

The per-customer metrics table is reused by several steps (boundaries, scores),
so plans that need it more than once checkpoint it to the session's shared
checkpoint folder: later steps read the small materialised table instead of
re-aggregating every invoice line, and the lineage is cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import returns, rfm
from tallyho.session import fresh_work_path, shared_dir, source_key, work_path
from tallyho.sources import Tables
from tallyho.sources.sinks import read_extract, write_extract


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return rfm.rfm_metrics(Tables(spark, root).invoice_line).checkpoint(eager=True)


def _scores(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    metrics = _metrics(spark, root)
    bounds = rfm.quartile_boundaries(metrics, exact=exact)
    return rfm.rfm_scores(metrics, bounds).select(*rfm.SCORE_COLUMNS)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer and country in the analysis window."""
    return rfm.rfm_metrics(Tables(spark, root).invoice_line)


def rfm_scores_exact(spark: SparkSession, root: str) -> DataFrame:
    """Quartile scores from exact quartile boundaries."""
    return _scores(spark, root, exact=True)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quartile scores from approximate (sketch) quartile boundaries, as the dashboard feed uses."""
    return _scores(spark, root, exact=False)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard feed: scores from approximate boundaries plus one of eleven segment
    names; published as the rfm extract and returned as read back."""
    path = work_path(spark, "extracts", source_key(root), "rfm")
    write_extract(rfm.rfm_segments(_scores(spark, root, exact=False)), path)
    return read_extract(spark, path)


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, spend, mean recency and mean frequency per segment (exact boundaries)."""
    return rfm.segment_summary(rfm.rfm_segments(_scores(spark, root, exact=True)))


def rfm_segment_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customers and spend per country and segment (boundaries over all countries, exact)."""
    segments = rfm.rfm_segments(_scores(spark, root, exact=True))
    return rfm.segment_summary(segments, by=("country", "rfm_segment"), with_means=False)


def rfm_quartile_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartile boundaries with exact minimum and maximum, one row per metric."""
    metrics = _metrics(spark, root)
    return rfm.boundaries_long(rfm.quartile_boundaries(metrics, exact=False), metrics)


def invoice_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that RFM leaves out, each with its first exclusion reason.

    Writes excluded and counted lines in one pass to a table in the shared
    folder that is partitioned by ``counted``, and returns the excluded ones as
    read back.
    """
    flagged = rfm.quarantine(Tables(spark, root).invoice_line).withColumn("counted", F.col("reason").isNull())
    out = fresh_work_path(spark, "invoice_quality")
    flagged.write.partitionBy("counted").parquet(out)
    return spark.read.schema(flagged.schema).parquet(out).where("not counted").drop("counted")


def invoice_returns_matched(spark: SparkSession, root: str) -> DataFrame:
    """Every returned invoice line with the customer's latest purchase that it can undo.

    The RFM analysis drops returns; with this table they can be netted against
    the purchases they belong to.
    """
    return returns.match_returns(Tables(spark, root).invoice_line)


def order_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores and segments of warehouse accounts from their orders (exact boundaries)."""
    shared_dir(spark)
    metrics = rfm.order_customer_metrics(Tables(spark, root).order_header).checkpoint(eager=True)
    scores = rfm.rfm_scores(metrics, rfm.quartile_boundaries(metrics, exact=True))
    return rfm.rfm_segments(scores).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        "fm_score", "rfm_segment")


def purchase_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's first-time retail customers who buy again in each later month."""
    return rfm.purchase_cohorts(Tables(spark, root).invoice_line)


TRANSITION_SPLIT = dt.datetime(2011, 6, 1, 0, 0, 0)


def rfm_segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between RFM segments from the first half of the analysis
    window to the second, per (from, to) segment pair; 'Not Active' where a
    customer has no counted purchase in a half."""
    shared_dir(spark)
    lines = Tables(spark, root).invoice_line
    end = rfm.WINDOW_END + dt.timedelta(microseconds=1)
    return rfm.segment_transitions(lines, rfm.WINDOW_START, TRANSITION_SPLIT, end)


INVOICE_RETURNS_MATCHED_SQL = """
WITH returned AS (
  SELECT row_number() OVER () AS id, * FROM invoice_line WHERE invoice_no LIKE 'C%' AND quantity < 0),
matched AS (
  SELECT r.id, max({'ts': p.invoice_ts, 'number': p.invoice_no}) AS purchase
  FROM returned r JOIN invoice_line p ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code
  WHERE p.invoice_no NOT LIKE 'C%' AND p.quantity >= -r.quantity AND p.invoice_ts <= r.invoice_ts
  GROUP BY r.id)
SELECT invoice_no, stock_code, customer_id, country, invoice_ts, CAST(-quantity AS BIGINT) AS units,
       CAST(-quantity * unit_price AS DECIMAL(30,4)) AS refund,
       purchase.number AS purchase_invoice_no, purchase.ts AS purchase_ts,
       CAST(floor(epoch(invoice_ts - purchase.ts) / 86400) AS BIGINT) AS days_to_return
FROM returned LEFT JOIN matched USING (id)
"""

RFM_METRICS_SQL = """
SELECT customer_id, country,
       CAST(floor(epoch(TIMESTAMP '2011-12-02 00:00:00' - max(invoice_ts)) / 86400) AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS monetary
FROM invoice_line
WHERE quantity > 0
  AND invoice_ts BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-02 00:00:00'
GROUP BY customer_id, country
HAVING customer_id IS NOT NULL AND sum(quantity * unit_price) > 0
"""

_EXACT_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
b AS (
  SELECT quantile_disc(recency, [0.25, 0.5, 0.75]) AS r, max(recency) AS r_max,
         quantile_disc(frequency, [0.25, 0.5, 0.75]) AS f, max(frequency) AS f_max,
         quantile_disc(monetary, [0.25, 0.5, 0.75]) AS mo, max(monetary) AS m_max
  FROM m
),
s AS (
  SELECT m.*,
    CAST(5 - CASE WHEN recency <= b.r[1] THEN 1 WHEN recency <= b.r[2] THEN 2
                  WHEN recency <= b.r[3] THEN 3 ELSE 4 END AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= b.f[1] THEN 1 WHEN frequency <= b.f[2] THEN 2
              WHEN frequency <= b.f[3] THEN 3 ELSE 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN monetary <= b.mo[1] THEN 1 WHEN monetary <= b.mo[2] THEN 2
              WHEN monetary <= b.mo[3] THEN 3 ELSE 4 END AS INTEGER) AS m_score
  FROM m CROSS JOIN b
)
SELECT s.*, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS rfm_score,
       CAST(floor((f_score + m_score + 1) / 2) AS INTEGER) AS fm_score
FROM s
"""

RFM_SCORES_EXACT_SQL = _EXACT_SCORES_SQL

_SEGMENT_CASE_SQL = """
CASE
  WHEN r_score = 4 AND fm_score IN (1, 2) THEN 'New Customers'
  WHEN r_score = 4 AND fm_score IN (3, 4) THEN 'Champions'
  WHEN r_score = 3 AND fm_score = 1 THEN 'Promising'
  WHEN r_score = 3 AND fm_score = 2 THEN 'Potential Loyalists'
  WHEN r_score = 3 AND fm_score = 3 THEN 'Need Attention'
  WHEN r_score = 3 AND fm_score = 4 THEN 'Loyal Customers'
  WHEN r_score = 2 AND fm_score = 1 THEN 'Hibernating'
  WHEN r_score = 2 AND fm_score IN (2, 3) THEN 'About to Sleep'
  WHEN r_score = 2 AND fm_score = 4 THEN 'At Risk'
  WHEN r_score = 1 AND fm_score = 1 THEN 'Lost'
  WHEN r_score = 1 AND fm_score = 2 THEN 'Hibernating'
  WHEN r_score = 1 AND fm_score IN (3, 4) THEN 'Cant Lose Them'
END
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT {_SEGMENT_CASE_SQL} AS rfm_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(monetary) AS DECIMAL(38,4)) AS monetary,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency
FROM ({_EXACT_SCORES_SQL}) s GROUP BY 1
"""

RFM_SEGMENT_BY_COUNTRY_SQL = f"""
SELECT country, {_SEGMENT_CASE_SQL} AS rfm_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(monetary) AS DECIMAL(38,4)) AS monetary
FROM ({_EXACT_SCORES_SQL}) s GROUP BY 1, 2
"""

INVOICE_LINE_QUARANTINE_SQL = """
WITH spend AS (
  SELECT customer_id, country, sum(quantity * unit_price) AS g
  FROM invoice_line
  WHERE quantity > 0 AND customer_id IS NOT NULL
    AND invoice_ts BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-02 00:00:00'
  GROUP BY customer_id, country
),
r AS (
  SELECT l.*,
    CASE WHEN NOT (l.invoice_ts BETWEEN TIMESTAMP '2010-12-01 00:00:00'
                                    AND TIMESTAMP '2011-12-02 00:00:00') THEN 'out_of_range'
         WHEN l.quantity <= 0 THEN 'non_positive_quantity'
         WHEN l.customer_id IS NULL THEN 'missing_customer'
         WHEN s.g <= 0 THEN 'non_positive_monetary' END AS reason
  FROM invoice_line l LEFT JOIN spend s
    ON s.customer_id = l.customer_id AND s.country = l.country
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ORDER_CUSTOMER_RFM_SQL = """
WITH m AS (
  SELECT customer_id,
         CAST(floor(epoch((SELECT max(order_ts) FROM order_header) - max(order_ts)) / 86400)
           AS BIGINT) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(total_due) AS DECIMAL(29,4)) AS monetary
  FROM order_header GROUP BY customer_id
),
b AS (
  SELECT quantile_disc(recency, [0.25, 0.5, 0.75]) AS r, quantile_disc(frequency, [0.25, 0.5, 0.75]) AS f,
         quantile_disc(monetary, [0.25, 0.5, 0.75]) AS mo FROM m
),
s AS (
  SELECT m.*,
    CAST(5 - CASE WHEN recency <= b.r[1] THEN 1 WHEN recency <= b.r[2] THEN 2
                  WHEN recency <= b.r[3] THEN 3 ELSE 4 END AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency <= b.f[1] THEN 1 WHEN frequency <= b.f[2] THEN 2
              WHEN frequency <= b.f[3] THEN 3 ELSE 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN monetary <= b.mo[1] THEN 1 WHEN monetary <= b.mo[2] THEN 2
              WHEN monetary <= b.mo[3] THEN 3 ELSE 4 END AS INTEGER) AS m_score
  FROM m CROSS JOIN b
),
f AS (SELECT s.*, CAST(floor((f_score + m_score + 1) / 2) AS INTEGER) AS fm_score FROM s)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, fm_score,
""" + _SEGMENT_CASE_SQL + """ AS rfm_segment FROM f
"""


def _window_segments_sql(start: str, end: str) -> str:
    """Exact-boundary segments for start <= invoice_ts < end, recency to end."""
    return f"""
WITH m AS (
  SELECT customer_id, country,
         CAST(floor(epoch(TIMESTAMP '{end}' - max(invoice_ts)) / 86400) AS BIGINT) AS recency,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         sum(quantity * unit_price) AS monetary
  FROM invoice_line
  WHERE quantity > 0 AND customer_id IS NOT NULL
    AND invoice_ts >= TIMESTAMP '{start}' AND invoice_ts < TIMESTAMP '{end}'
  GROUP BY customer_id, country HAVING sum(quantity * unit_price) > 0
),
b AS (
  SELECT quantile_disc(recency, [0.25, 0.5, 0.75]) AS r, quantile_disc(frequency, [0.25, 0.5, 0.75]) AS f,
         quantile_disc(monetary, [0.25, 0.5, 0.75]) AS mo FROM m
),
s AS (
  SELECT m.customer_id, m.country,
    5 - CASE WHEN recency <= b.r[1] THEN 1 WHEN recency <= b.r[2] THEN 2
             WHEN recency <= b.r[3] THEN 3 ELSE 4 END AS r_score,
    CAST(floor((CASE WHEN frequency <= b.f[1] THEN 1 WHEN frequency <= b.f[2] THEN 2
                     WHEN frequency <= b.f[3] THEN 3 ELSE 4 END
              + CASE WHEN monetary <= b.mo[1] THEN 1 WHEN monetary <= b.mo[2] THEN 2
                     WHEN monetary <= b.mo[3] THEN 3 ELSE 4 END + 1) / 2) AS INTEGER) AS fm_score
  FROM m CROSS JOIN b
)
SELECT customer_id, country, {_SEGMENT_CASE_SQL} AS rfm_segment FROM s
"""


RFM_SEGMENT_TRANSITIONS_SQL = f"""
WITH a AS ({_window_segments_sql('2010-12-01 00:00:00', '2011-06-01 00:00:00')}),
z AS ({_window_segments_sql('2011-06-01 00:00:00', '2011-12-02 00:00:00.000001')})
SELECT coalesce(a.rfm_segment, 'Not Active') AS from_segment,
       coalesce(z.rfm_segment, 'Not Active') AS to_segment, count(*) AS customers
FROM a FULL OUTER JOIN z ON a.customer_id = z.customer_id AND a.country = z.country
GROUP BY 1, 2
"""


PURCHASE_COHORT_RETENTION_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, last_day(CAST(invoice_ts AS DATE)) AS month
  FROM invoice_line WHERE quantity > 0 AND customer_id IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS cohort_month FROM b GROUP BY customer_id),
c AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, b.month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM b JOIN f ON f.customer_id = b.customer_id GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
       c.customers / s.customers AS retention
FROM c JOIN c s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""
