"""Checks of the warehouse that the reports depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import integrity
from tallyho.session import fresh_work_path
from tallyho.sources import Tables


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows that reports lose because a related row is missing, and orders whose figures disagree.

    Writes every failing row's table, check and first column to a new violations
    table in the shared folder (``violations/...``) and returns one row per check
    with the rows checked and the violations.
    """
    tables = Tables(spark, root)
    path = fresh_work_path(spark, "violations")
    integrity.violations(tables).write.partitionBy("table_name", "check_name").parquet(path)
    found = spark.read.schema("row_id long, table_name string, check_name string").parquet(path)
    return integrity.check_summary(tables, found)


def _lookup_sql(table: str, other: str, key: str, other_key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{other}' AS check_name, count(*) AS rows_checked, "
            f"count(*) FILTER ({key} IS NOT NULL AND {key} NOT IN (SELECT {other_key} FROM {other})) AS violations FROM {table}")


WAREHOUSE_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    _lookup_sql(table, other, *keys) for table, (_, lookups) in integrity.LOOKUPS.items() for other, keys in lookups.items()) + """
UNION ALL
SELECT 'order_header', 'sub_total', count(*), count(*) FILTER (abs(sub_total - coalesce(lines_total, 0)) > 0.01)
FROM order_header LEFT JOIN (
  SELECT order_id, sum(CAST(order_qty * unit_price AS DECIMAL(24,4)) * CAST(1 - unit_price_discount AS DECIMAL(5,4))) AS lines_total
  FROM order_detail GROUP BY order_id) USING (order_id)
UNION ALL
SELECT 'order_header', 'total_due', count(*), count(*) FILTER (total_due <> sub_total + tax_amt + freight) FROM order_header
UNION ALL
SELECT 'order_header', 'ship_ts', count(*), count(*) FILTER (ship_ts < order_ts) FROM order_header
"""
