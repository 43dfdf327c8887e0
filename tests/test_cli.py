"""The command-line runner lists the queries and writes a result."""

import os

from tallyho.__main__ import catalogue, main


def test_catalogue_has_the_queries():
    names = catalogue()
    assert {"monthly_sales", "rfm_segments", "customer_overview", "roc_auc"} <= set(names)
    assert "load_complete_cohort" not in names


def test_run_writes_result(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "tax")
    assert main(["run", "tax_coverage", "--root", sf0001, "--out", out]) == 0
    rows = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert rows == spark.read.parquet(out).count() > 0


def test_explain_prints_the_plan(spark, sf0001, capsys):
    assert main(["run", "monthly_sales", "--root", sf0001, "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "HashAggregate" in out
