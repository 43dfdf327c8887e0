"""Consistency checks between the warehouse tables.

Every check of one table rides on the same pass over it: each row is looked up
in the distinct keys of the tables it refers to, and the names of the checks it
fails are collected in one list.  Keys are distinct before they are joined, so
no row is multiplied, whatever the other table repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.joins import bounded_broadcast

#: For each table: its first column and, for each check against another table, the key and its name there.
LOOKUPS = {
    "order_header": ("order_id", {"account": ("customer_id", "customer_id"), "territory": ("territory_id", "territory_id"),
                                  "employee": ("sales_person_id", "employee_id"), "order_detail": ("order_id", "order_id")}),
    "order_detail": ("detail_id", {"order_header": ("order_id", "order_id"), "product": ("product_id", "product_id")}),
    "account": ("customer_id", {"address": ("customer_id", "customer_id")}),
    "address": ("address_id", {"account": ("customer_id", "customer_id"), "province": ("state_id", "state_id")}),
    "employee": ("employee_id", {"department_history": ("employee_id", "employee_id"),
                                 "pay_history": ("employee_id", "employee_id")}),
    "department_history": ("record_id", {"employee": ("employee_id", "employee_id")}),
    "pay_history": ("record_id", {"employee": ("employee_id", "employee_id")}),
}
ORDER_CHECKS = ("sub_total", "total_due", "ship_ts")
CHECKS = [(table, check) for table, (_, lookups) in LOOKUPS.items() for check in lookups] + [
    ("order_header", check) for check in ORDER_CHECKS]


def _line_totals(details: DataFrame) -> DataFrame:
    """Exact net total of each order's lines."""
    # 10 + 19 + 5 digits and one carry: all eight decimals stay.
    net = F.col("order_qty") * F.col("unit_price") * (1 - F.col("unit_price_discount")).cast("decimal(5,4)")
    return details.groupBy("order_id").agg(F.sum(net).alias("_lines_total"))


def _failures(rows: DataFrame, table: str, failed: dict[str, Column]) -> DataFrame:
    """(table_name, check_name, row_id) for every check that a row fails."""
    names = F.array_compact(F.array(*[F.when(condition, name) for name, condition in failed.items()]))
    return rows.select(F.lit(table).alias("table_name"), F.explode(names).alias("check_name"),
                       F.col(LOOKUPS[table][0]).cast("long").alias("row_id"))


def table_violations(tables, table: str) -> DataFrame:
    """The violations of one table; ``tables.get(name)`` returns a table.

    A key that is NULL passes.
    """
    rows, failed = tables.get(table), {}
    for other, (key, other_key) in LOOKUPS[table][1].items():
        found = f"_in_{other}"
        if (table, other) == ("order_header", "order_detail"):
            # The lines' totals are needed anyway and show which orders have lines.
            keys = _line_totals(tables.get(other)).withColumn(found, F.lit(True)).withColumnRenamed("order_id", "_key")
        else:
            keys = tables.get(other).select(F.col(other_key).alias("_key")).where("_key is not null").distinct().withColumn(
                found, F.lit(True))
            if other in ("territory", "province", "product", "employee"):
                keys = bounded_broadcast(keys)
        rows = rows.join(keys, F.col(key) == F.col("_key"), "left").drop("_key")
        failed[other] = F.col(key).isNotNull() & F.col(found).isNull()
    if table == "order_header":
        apart = F.abs(F.col("sub_total") - F.coalesce("_lines_total", F.lit(0)))
        failed |= {"sub_total": apart > F.lit("0.01").cast("decimal(3,2)"),
                   "total_due": F.col("total_due") != F.col("sub_total") + F.col("tax_amt") + F.col("freight"),
                   "ship_ts": F.col("ship_ts") < F.col("order_ts")}
    return _failures(rows, table, failed)


def violations(tables) -> DataFrame:
    """(table_name, check_name, row_id): one row per check that a row of any table fails."""
    return reduce(DataFrame.unionAll, [table_violations(tables, table) for table in LOOKUPS])


def check_summary(tables, found: DataFrame) -> DataFrame:
    """Rows checked and violations of every check, also of those without any."""
    spark = found.sparkSession
    sizes = reduce(DataFrame.unionAll, [tables.get(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("rows_checked"))
                                        for t in LOOKUPS])
    checks = spark.createDataFrame(CHECKS, "table_name string, check_name string")
    failed = found.groupBy("table_name", "check_name").agg(F.count("*").alias("violations"))
    return checks.join(sizes, "table_name").join(failed, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", "rows_checked", F.coalesce("violations", F.lit(0).cast("long")).alias("violations"))
