"""Physical-plan checks for the shapes that matter at scale."""

import re

import pytest

from tallyho.plans import customer_reports, regional_sales, relational, retail_rfm


def _plan(df) -> str:
    """The formatted physical plan, with full scan details."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def static_plans(spark):
    """Plans as the static planner makes them (no run-time re-planning), and
    without size-based broadcasts, as at large scale."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                          "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_rfm_filters_reach_the_scan(spark, sf001, static_plans):
    plan = _plan(retail_rfm.rfm_metrics(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThan(quantity,0)" in pushed
    assert "GreaterThanOrEqual(invoice_ts" in pushed and "LessThanOrEqual(invoice_ts" in pushed
    assert "IsNotNull(customer_id)" in pushed
    assert "description" not in schema and "loaded_ts" not in schema


def test_territory_windows_share_one_exchange(spark, sf001, static_plans):
    plan = _plan(regional_sales.monthly_sales_ranked(spark, sf001))
    tree = plan.split("\n\n")[0]
    # Both windows sit on one hash exchange by (country_code, region).
    assert tree.count("Window (") == 2
    assert len(re.findall(r"Arguments: hashpartitioning\(country_code#\d+, region#\d+", plan)) == 1


def test_customer_orders_aggregated_before_join(spark, sf001, static_plans):
    jdf = customer_reports.customer_overview(spark, sf001)._jdf
    root = jdf.queryExecution().executedPlan()
    # The order table reaches the joins only through an aggregate per customer:
    # walk down from every join and check that no order_header scan is reached
    # without passing an aggregate first.
    def reaches_orders_unaggregated(node):
        name = node.nodeName()
        if "Aggregate" in name:
            return False
        if "Scan" in name and "order_header" in node.toString():
            return True
        children = node.children()
        return any(reaches_orders_unaggregated(children.apply(i)) for i in range(children.size()))

    def joins(node):
        out = [node] if "Join" in node.nodeName() else []
        children = node.children()
        for i in range(children.size()):
            out += joins(children.apply(i))
        return out

    found = joins(root)
    assert found and not any(reaches_orders_unaggregated(j) for j in found)


def test_latest_row_window_is_limited_per_group(spark, sf001, static_plans):
    plan = _plan(relational.latest_department_rows(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_dimension_broadcast_only_behind_size_check(spark, sf001, static_plans):
    plan = _plan(regional_sales.monthly_sales(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quarantine_broadcasts_the_bad_groups(spark, sf001, static_plans):
    from tallyho.operators import rfm
    plan = _plan(rfm.quarantine(spark.read.parquet(f"{sf001}/invoice_line.parquet")))
    # No shuffle join on the customer key: lines never pile up by customer.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Both outputs come from one pass over the lines.
    assert len(re.findall(r"(?m)^\(\d+\) Scan parquet", plan)) == 1


def test_product_money_multiplied_after_unit_sums(spark, sf001, static_plans):
    from tallyho.plans import dashboard_feeds
    jdf = dashboard_feeds.product_sales_monthly(spark, sf001)._jdf
    text = jdf.queryExecution().executedPlan().toString()
    # The first aggregation over lines sums integer units per distinct price;
    # the decimal products appear only in a projection above it.
    price_agg = [line for line in text.splitlines()
                 if "HashAggregate" in line and "unit_price" in line and "unit_price_discount" in line]
    assert price_agg and all("sum(order_qty" in line for line in price_agg)
