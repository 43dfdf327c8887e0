"""HR snapshot and workforce summaries.

The latest department stint and the latest pay row of each employee are each
picked with one aggregation over a struct whose leading fields are the
ordering keys (date, then record_id as the tie-breaker).  That is a single
partial-then-final aggregation per history table, and the employee joins are
then one-to-one on ``employee_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = [
    "employee_id", "position", "birth_date", "marital_status", "gender", "hire_date",
    "current_flag", "salaried_flag", "vacation_hours", "sick_leave_hours",
    "employee_modified_date", "rate", "department_name", "group_name", "department_start_date",
    "department_end_date", "shift_type",
]


def latest_department(history: DataFrame) -> DataFrame:
    """Per employee, the stint with the largest start_date (ties: larger record_id)."""
    return (history.groupBy("employee_id")
            .agg(F.max(F.struct("start_date", "record_id", "department_name", "group_name",
                                "end_date", "shift_name")).alias("d"))
            .select("employee_id", "d.department_name", "d.group_name",
                    F.col("d.start_date").alias("department_start_date"),
                    F.col("d.end_date").alias("department_end_date"),
                    F.col("d.shift_name").alias("shift_type")))


def latest_pay(pay: DataFrame) -> DataFrame:
    """Per employee, the rate of the pay row with the largest modified_date (ties: larger record_id)."""
    return (pay.groupBy("employee_id")
            .agg(F.max(F.struct("modified_date", "record_id", "rate")).alias("p"))
            .select("employee_id", F.col("p.rate").alias("rate")))


def employee_snapshot(employees: DataFrame, departments: DataFrame, pay: DataFrame) -> DataFrame:
    """Each employee with a department and a pay row, with the latest of each; leavers stay."""
    emp = employees.select(
        "employee_id", F.col("job_title").alias("position"), "birth_date", "marital_status",
        "gender", "hire_date", "current_flag", "salaried_flag", "vacation_hours",
        "sick_leave_hours", F.col("modified_date").alias("employee_modified_date"))
    return (emp.join(latest_pay(pay), "employee_id", "inner")
            .join(latest_department(departments), "employee_id", "inner")
            .select(*SNAPSHOT_COLUMNS))


def workforce_summary(snapshot: DataFrame, by=("department_name", "group_name"),
                      with_hours: bool = True) -> DataFrame:
    """Headcount, current headcount and mean pay (and hours) per group of the snapshot."""
    aggs = [F.count(F.lit(1)).alias("headcount"),
            F.count(F.when(F.col("current_flag"), 1)).alias("current_headcount"),
            F.avg(F.col("rate").cast("double")).alias("mean_rate")]
    if with_hours:
        aggs += [F.avg(F.col("vacation_hours").cast("double")).alias("mean_vacation_hours"),
                 F.avg(F.col("sick_leave_hours").cast("double")).alias("mean_sick_leave_hours")]
    return snapshot.groupBy(*by).agg(*aggs)


def tenure_bands(snapshot: DataFrame, newest: DataFrame) -> DataFrame:
    """Headcount, current headcount and mean pay per department and band of whole years since hire.

    ``newest`` is one row with the date ``as_of`` to which everybody is measured,
    leavers too, since no leaving date is known.
    """
    before_day = F.date_format("as_of", "MMdd") < F.date_format("hire_date", "MMdd")
    years = F.year("as_of") - F.year("hire_date") - before_day.cast("int")
    band = F.when(years < 2, "0-1").when(years < 5, "2-4").when(years < 10, "5-9").otherwise("10+")
    dated = snapshot.crossJoin(F.broadcast(newest)).withColumn("tenure_band", band)
    return workforce_summary(dated, ("department_name", "group_name", "tenure_band"), with_hours=False)


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Everybody's managers from the direct one upwards: ``employees`` with a ``chain`` of ids.

    A chain ends above the last manager who is in the table, or where it comes
    back to somebody it has passed; nobody is in their own chain.  Each round
    appends the chain of the last manager, which doubles the length, so ten
    levels take four joins.
    """
    known = employees.select(F.col("employee_id").alias("manager_id")).distinct()
    above = F.when(F.col("manager_id") != F.col("employee_id"), F.array("manager_id")).otherwise(
        F.array().cast("array<bigint>"))
    with_manager = employees.join(known, "manager_id", "left_semi").withColumn("chain", above)
    without = employees.join(known, "manager_id", "left_anti").withColumn("chain", F.array().cast("array<bigint>"))
    chains, reach = with_manager.unionByName(without).checkpoint(), 1
    while not chains.where(F.size("chain") >= reach).isEmpty():
        further = chains.groupBy(F.col("employee_id").alias("top")).agg(F.max("chain").alias("further"))
        longer = F.array_remove(F.array_distinct(F.concat("chain", F.coalesce("further", F.array()))), F.col("employee_id"))
        chains = chains.join(further, F.try_element_at("chain", F.lit(-1)) == F.col("top"), "left").withColumn(
            "chain", longer).drop("top", "further").checkpoint()
        reach *= 2
    return chains


def reporting_line_totals(employees: DataFrame, pay: DataFrame) -> DataFrame:
    """Headcount, levels and mean pay of all who report to each manager, directly or not."""
    people = reporting_chains(employees.select("employee_id", "manager_id", "job_title", "current_flag"))
    reports = people.join(latest_pay(pay), "employee_id", "left").select(
        "current_flag", "rate", F.posexplode("chain").alias("below", "manager"))
    totals = reports.groupBy("manager").agg(
        F.count(F.when(F.col("below") == 0, 1)).alias("direct_reports"),
        F.count(F.lit(1)).alias("total_reports"),
        F.count(F.when(F.col("current_flag"), 1)).alias("current_reports"),
        (F.max("below") + 1).alias("levels_below"),
        F.try_divide(F.sum("rate").cast("double"), F.count("rate")).alias("mean_rate"))
    return people.join(totals, F.col("employee_id") == F.col("manager")).select(
        "employee_id", "job_title", "direct_reports", "total_reports", "current_reports",
        F.size("chain").alias("levels_above"), "levels_below", "mean_rate")
