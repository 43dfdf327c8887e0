"""Warehouse checks on small made-up tables, and the overall row of duplicate counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyho.plans.cohort_profile import invoice_duplicate_count
from tallyho.plans.warehouse_quality import warehouse_integrity_check
from tallyho.operators import integrity
from tallyho.sources.schemas import schema_of


class Few:
    """Tables with the given rows; columns that a row leaves out are NULL."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def get(self, name):
        schema = schema_of(name)
        rows = [tuple(r.get(c) for c in schema.names) for r in self.rows.get(name, [])]
        text = self.spark.createDataFrame([[None if x is None else str(x) for x in r] for r in rows],
                                          ", ".join(f"`{c}` string" for c in schema.names))
        return text.select(*[(F.col(f.name).cast(f.dataType) if f.name != "tax_rates" else F.lit(None).cast(f.dataType))
                             .alias(f.name) for f in schema])


def order(order_id, **values):
    return {"order_id": order_id, "customer_id": 1, "territory_id": 1, "order_ts": "2004-01-02 00:00:00",
            "sub_total": 10, "tax_amt": 1, "freight": 1, "total_due": 12} | values


def line(detail_id, order_id, **values):
    return {"detail_id": detail_id, "order_id": order_id, "product_id": 5, "order_qty": 2, "unit_price": 5,
            "unit_price_discount": 0} | values


def test_each_failing_row_is_listed_with_its_check(spark):
    tables = Few(
        spark,
        account=[{"customer_id": 1}, {"customer_id": 2}], address=[
            {"address_id": 31, "customer_id": 1, "state_id": 4}, {"address_id": 32, "customer_id": 9, "state_id": 8}],
        province=[{"state_id": 4}], territory=[{"territory_id": 1}], product=[{"product_id": 5}],
        employee=[{"employee_id": 70}, {"employee_id": 71}],
        department_history=[{"record_id": 1, "employee_id": 70}, {"record_id": 2, "employee_id": 70}],
        pay_history=[{"record_id": 3, "employee_id": 99}],
        order_header=[order(1), order(2, sales_person_id=70, ship_ts="2004-01-01 00:00:00"),
                      order(3, customer_id=8, territory_id=9, sales_person_id=72, sub_total=0, total_due=2),
                      order(4, sub_total="10.0101", total_due="12.0101"), order(5, sub_total="10.01", total_due=12)],
        order_detail=[line(11, 1), line(12, 2, order_qty=1), line(13, 2, order_qty=1), line(14, 4), line(15, 5),
                      line(16, 60), line(17, 61, product_id=6)])
    found = {tuple(r) for r in integrity.violations(tables).collect()}
    assert found == {
        ("account", "address", 2), ("address", "account", 32), ("address", "province", 32),
        ("employee", "department_history", 71), ("employee", "pay_history", 70), ("employee", "pay_history", 71),
        ("pay_history", "employee", 3), ("order_header", "ship_ts", 2), ("order_header", "account", 3),
        ("order_header", "territory", 3), ("order_header", "employee", 3), ("order_header", "order_detail", 3),
        ("order_header", "sub_total", 4), ("order_header", "total_due", 5), ("order_detail", "order_header", 16),
        ("order_detail", "order_header", 17), ("order_detail", "product", 17)}


def test_all_checks_are_reported_when_nothing_fails(spark):
    tables = Few(spark)
    rows = integrity.check_summary(tables, integrity.violations(tables)).collect()
    assert len({(r.table_name, r.check_name) for r in rows}) == len(rows) == 16
    assert {(r.rows_checked, r.violations) for r in rows} == {(0, 0)}


def test_summary_counts_the_written_violations(spark, sf001):
    rows = warehouse_integrity_check(spark, sf001).collect()
    assert len(rows) == 16 and any(r.violations for r in rows)


def test_duplicates_have_an_overall_row(spark, scratch):
    at = dt.datetime(2011, 5, 1)
    rows = [("1", "a", None, 1, at, None, None, "x", at + dt.timedelta(days=d)) for d in (0, 0, 0, 1)]
    for name, part in (("some", rows), ("none", [])):
        root = os.path.join(scratch, name)
        spark.createDataFrame(part, schema_of("invoice_line")).write.parquet(f"{root}/invoice_line.parquet")
        got = {r.load_date: (r.lines, r.n_duplicates) for r in invoice_duplicate_count(spark, root).collect()}
        days = {at.date(): (3, 2), (at + dt.timedelta(days=1)).date(): (1, 0)} if part else {}
        assert got == days | {None: (len(part), 2 if part else 0)}
