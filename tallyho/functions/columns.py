"""Column expressions shared by the queries.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``; never the banker's ``bround``)."""
    return F.round(col_of(c), scale)


def round_to_long(c) -> Column:
    """Round half away from zero to a whole number and return it as bigint."""
    return F.round(col_of(c), 0).cast("bigint")


def month_end(ts) -> Column:
    """Last day of the calendar month of a timestamp's date."""
    return F.last_day(F.to_date(col_of(ts)))


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (10:00 to the next midnight is 0).

    Times are taken as written, so the session's time zone and its clock changes don't matter.
    """
    passed = col_of(end).cast("timestamp_ntz") - col_of(start).cast("timestamp_ntz")
    return F.extract(F.lit("DAY"), passed).cast("bigint")


def days_before(ts, days: int) -> Column:
    """A timestamp moved back by exactly ``days`` times 24 hours."""
    return col_of(ts) - F.expr(f"INTERVAL {int(days)} DAYS")


def join_words(*parts) -> Column:
    """Strings joined by single spaces; NULL when any part is NULL."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(col_of(p))
    return F.concat(*pieces)


def split_first_space(line) -> tuple[Column, Column]:
    """Text before and after the first space of ``line``.

    Without a space the first part is NULL and the second is the whole line.
    """
    line = col_of(line)
    pos = F.instr(line, " ")
    head = F.when(pos > 0, F.substring(line, F.lit(1), pos - 1))
    tail = F.when(pos > 0, F.substring(line, pos + 1, F.length(line))).otherwise(line)
    return head, tail


def present(c, dtype: str) -> Column:
    """1 when a value is neither NULL nor NaN (NaN only exists for float/double)."""
    c = col_of(c)
    if dtype in ("double", "float"):
        return F.when(c.isNotNull() & ~F.isnan(c), 1)
    return F.when(c.isNotNull(), 1)


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den as a double, 0 when den is 0 (classification-report convention)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
