"""Streaming queries: feeds kept current while their source tables arrive as streams.

Each query streams its source table from the data folder (new files are picked
up as they land), maintains its result table below the session's shared
folder with the state in a checkpoint next to it, runs until everything
available is processed, and returns the maintained table.  Restarting with the
same checkpoint resumes without re-reading committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import regional_sales, retail_rfm
from tallyho.session import fresh_work_path
from tallyho.sources import Tables, read_table_stream
from tallyho.streaming import feeds


def monthly_sales_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Monthly territory sales maintained from the order stream."""
    base = fresh_work_path(spark, "streams", "monthly_sales")
    orders = read_table_stream(spark, root, "order_header", max_files_per_trigger=1)
    updates = feeds.monthly_sales_updates(orders, Tables(spark, root).territory)
    feeds.run_feed(updates, f"{base}/table", f"{base}/checkpoint", mode="complete")
    return feeds.monthly_sales_view(feeds.read_feed(spark, f"{base}/table"))


def rfm_metrics_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and country RFM metrics maintained from the invoice-line stream."""
    base = fresh_work_path(spark, "streams", "rfm_metrics")
    lines = read_table_stream(spark, root, "invoice_line", max_files_per_trigger=1)
    feeds.run_feed(feeds.rfm_state_updates(lines), f"{base}/table", f"{base}/checkpoint",
                   mode="update")
    return feeds.rfm_metrics_view(feeds.read_feed(spark, f"{base}/table",
                                                  keys=["customer_id", "country"]))


def invoice_daily_sales_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Daily invoices, lines and revenue per country maintained from the invoice-line stream."""
    base = fresh_work_path(spark, "streams", "daily_sales")
    lines = read_table_stream(spark, root, "invoice_line", max_files_per_trigger=1)
    feeds.run_feed(feeds.daily_sales_updates(lines), f"{base}/table", f"{base}/checkpoint",
                   mode="complete")
    return feeds.read_feed(spark, f"{base}/table", ["invoice_date", "country", "invoices", "lines",
                                                    "revenue"])


INVOICE_DAILY_SALES_STREAMING_SQL = """
SELECT CAST(invoice_ts AS DATE) AS invoice_date, country,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
FROM invoice_line GROUP BY 1, 2
"""

# Once the whole table has streamed through, the feeds equal their batch queries.
MONTHLY_SALES_STREAMING_SQL = regional_sales.MONTHLY_SALES_SQL
RFM_METRICS_STREAMING_SQL = retail_rfm.RFM_METRICS_SQL
