"""Each query with a ``<NAME>_SQL`` constant beside it is compared, row for row
(order ignored), with DuckDB running that SQL over the same Parquet tables."""

import importlib
import os

import duckdb
import pytest

from tallyho.sources.schemas import SCHEMAS

from frames import normalise

MODULES = ["customer_reports", "regional_sales", "dashboard_feeds", "retail_rfm",
           "cohort_profile", "risk_model", "live_feeds", "relational",
           "warehouse_quality"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tallyho.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if callable(getattr(mod, fn, None)):
                    yield pytest.param(mod, fn, getattr(mod, name), id=fn)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return con


@pytest.mark.parametrize("mod,fn,sql", list(_cases()))
def test_query_matches_sql(spark, sf001, duck, mod, fn, sql):
    got = normalise(getattr(mod, fn)(spark, sf001).collect())
    want = normalise(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
