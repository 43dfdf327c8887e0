"""Reporting lines against plain walks; the laws and the quality of forecasts and lapse risks."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyho.operators import demand, lapse, workforce
from tallyho.plans import dashboard_feeds
from tallyho.sources import Tables


def chain(manager_of, person):
    found, at = [], manager_of[person]
    while at in manager_of and at != person and at not in found:
        found.append(at)
        at = manager_of[at]
    return found


def test_reporting_lines_with_loops_and_unknown_managers(spark):
    rng = random.Random(4)
    manager_of = {i: rng.choice([None, 999, i, *range(max(1, i - 6), 81)]) for i in range(1, 81)}
    manager_of |= {i: i - 1 for i in range(101, 120)}  # a long line under an unknown manager
    people = spark.createDataFrame([(i, m, f"job {i}", i % 3 > 0) for i, m in manager_of.items()],
                                   "employee_id long, manager_id long, job_title string, current_flag boolean")
    pay = spark.createDataFrame([(i, i, i % 7, None) for i in range(1, 60)], "record_id long, employee_id long, rate int, modified_date date")
    chains = {i: chain(manager_of, i) for i in manager_of}
    expected = {}
    for boss in {m for above in chains.values() for m in above}:
        below = {i: above.index(boss) + 1 for i, above in chains.items() if boss in above}
        rates = [i % 7 for i in below if i < 60]
        expected[boss] = (f"job {boss}", sum(n == 1 for n in below.values()), len(below), sum(i % 3 > 0 for i in below),
                          len(chains[boss]), max(below.values()), pytest.approx(sum(rates) / len(rates)) if rates else None)
    got = {r[0]: tuple(r)[1:] for r in workforce.reporting_line_totals(people, pay).collect()}
    assert got == expected
    assert workforce.reporting_line_totals(people.limit(0), pay).collect() == []


def test_forecasts_beat_last_month_and_ignore_later_sales(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    made = demand.demand_forecast(t.order_header, t.order_detail).toPandas()
    months = sorted(made.order_month.unique())
    assert len(months) == 15 and made.groupby("product_id").size().eq(15).all()
    assert (made.forecast >= 0).all() and made.units.isna().sum() == 3 * made.product_id.nunique()
    units = demand.monthly_units(t.order_header, t.order_detail).toPandas().set_index(["product_id", "month"]).units.to_dict()
    past = made[made.units.notna()]
    before = [units.get((p, m.year * 12 + m.month - 2), 0) for p, m in zip(past.product_id, past.order_month)]
    assert (past.units - past.forecast).abs().sum() <= 0.9 * (past.units - before).abs().sum()

    changed = t.order_detail.join(t.order_header.where(F.last_day("order_ts") == F.lit(months[6])), "order_id", "left_semi")
    others = t.order_detail.join(changed.select("detail_id"), "detail_id", "left_anti")
    again = demand.demand_forecast(t.order_header, others.unionByName(changed.withColumn("order_qty", F.lit(50)))).toPandas()
    both = made.merge(again, on=["product_id", "order_month"])
    same = (both.forecast_x - both.forecast_y).abs() < 1e-6
    assert same[both.order_month <= months[6]].all() and not same[both.order_month > months[6]].all()


def test_lapse_risk_ranks_customers_and_never_looks_ahead(spark, data_dir):
    orders = Tables(spark, f"{data_dir}/sf0.1").order_header
    risk = lapse.lapse_risk(orders).toPandas()
    newest, then = risk.snapshot_ts.max(), risk.snapshot_ts.min()
    assert newest - then == pd.Timedelta(days=365) and not risk.duplicated(["snapshot_ts", "customer_id"]).any()
    known = risk[risk.snapshot_ts == then]
    assert risk.score.between(0, 1).all() and risk[risk.snapshot_ts == newest].lapsed.isna().all()
    gone = known.lapsed.astype(bool)
    place = known.score.rank()
    area = (place[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())
    assert area >= 0.65
    fewer = orders.where((F.col("order_ts") <= F.lit(str(then)).cast("timestamp_ntz"))
                         | (F.col("order_ts") == F.lit(str(newest)).cast("timestamp_ntz")))
    again = lapse.lapse_risk(fewer).toPandas()
    both = known.merge(again[again.snapshot_ts == then], on="customer_id")
    assert len(both) == len(known) and (both.score_x - both.score_y).abs().max() < 1e-9


def test_lapse_risk_without_history(spark, sf0001):
    orders = Tables(spark, sf0001).order_header
    assert lapse.lapse_risk(orders.limit(0)).collect() == []
    assert [r.score for r in lapse.lapse_risk(orders.limit(1)).collect()] == [0.5]


def test_offers_leave_out_what_a_customer_has(spark, sf001):
    t = Tables(spark, sf001)
    has = t.order_header.join(t.order_detail, "order_id").select("customer_id", "product_id")
    offers = dashboard_feeds.customer_product_offers(spark, sf001)
    assert offers.join(has, ["customer_id", "product_id"]).isEmpty()
