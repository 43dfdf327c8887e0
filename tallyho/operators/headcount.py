"""Month-end headcount per department from overlapping department stints.

Stints are turned into events: an employee joins a department in one month and
leaves it in another.  Headcount is the running sum of both, so no table of
employees by month is ever built.  Months are numbered ``12 * year + month``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import month_end

_NEVER = 1 << 30


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


class _Stays:
    """Turns one employee's stays, given in time order, into joining and leaving events."""

    def __init__(self):
        self.events, self.department, self.until = [], None, None

    def add(self, department: str, start: int, end: int) -> None:
        if (department, start) != (self.department, self.until):
            self.close()
            self.events.append((start, department, 1, 0))
        self.department, self.until = department, end

    def close(self) -> None:
        if self.until is not None and self.until < _NEVER:
            self.events.append((self.until, self.department, 0, 1))
        self.department = self.until = None


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(month, department_name, joiners, leavers) from stints sorted by employee, start and record.

    The stint that started last counts while it lasts; then the one before it
    counts again if it still runs.  ``running`` holds the stints that may do so.
    """
    employee, running, at, stays = None, [], 0, _Stays()

    def go_to(month: int) -> None:
        nonlocal at
        while running and at < month:
            end, department = running[-1]
            if end <= at:
                running.pop()
                continue
            stays.add(department, at, min(end, month))
            at = min(end, month)
        at = month

    for batch in batches:
        for who, start, end, department in zip(*(c.to_pylist() for c in batch.columns)):
            if who != employee:
                go_to(_NEVER)
                stays.close()
                employee = who
                running.clear()
                at = start
            go_to(start)
            # Stints that end before this one can't count again.
            while running and running[-1][0] <= end:
                running.pop()
            running.append((end, department))
        yield _event_rows(stays)
    go_to(_NEVER)
    stays.close()
    yield _event_rows(stays)


def _event_rows(stays: _Stays) -> pa.RecordBatch:
    columns = list(zip(*stays.events)) or [[]] * 4
    stays.events = []
    types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["month", "department_name", "joiners", "leavers"])


def department_headcount(history: DataFrame) -> DataFrame:
    """Headcount, joiners and leavers per month end and department, where any is above 0.

    On a month's last day an employee belongs to the department of the running
    stint that started last (ties: larger ``record_id``).  Months run from the
    earliest start to the latest.  Someone who changes departments leaves one
    and joins the other; a stint that another of the same department follows
    without a gap is one stay.
    """
    # First month end on or after the start, and the first one after the end.
    end = F.when(F.col("end_date").isNull(), _NEVER).otherwise(
        _month("end_date") + (F.col("end_date") == F.last_day("end_date")).cast("int"))
    stints = history.repartition("employee_id").sortWithinPartitions("employee_id", "start_date", "record_id").select(
        "employee_id", _month("start_date").alias("start"), end.alias("end"), "department_name")
    changes = stints.where("end > start").mapInArrow(
        _events, "month int, department_name string, joiners long, leavers long").groupBy("month", "department_name").agg(
        F.sum("joiners").alias("joiners"), F.sum("leavers").alias("leavers"))
    span = history.agg(F.min(month_end("start_date")).alias("first"), F.max(month_end("start_date")).alias("last"))
    months = span.where("first is not null").select(F.explode(F.expr(
        "sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month)")).alias("day")).select(
        F.last_day("day").alias("month_end"), _month("day").alias("month"))
    # Departments by months: both are small and don't grow with the employees.
    grid = F.broadcast(months).crossJoin(history.select("department_name").distinct())
    so_far = Window.partitionBy("department_name").orderBy("month")
    counts = grid.join(changes, ["month", "department_name"], "left").fillna(0, ["joiners", "leavers"]).withColumn(
        "headcount", F.sum(F.col("joiners") - F.col("leavers")).over(so_far))
    return counts.where("headcount > 0 or joiners > 0 or leavers > 0").select(
        "month_end", "department_name", "headcount", "joiners", "leavers")
