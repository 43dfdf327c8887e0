"""Matched returns, products bought together and department headcount against plain loops over made-up rows."""

import datetime as dt
import decimal
import random
from collections import Counter
from itertools import combinations

import pytest

from tallyho.operators import baskets, headcount, returns
from tallyho.sources.schemas import schema_of

START = dt.datetime(2011, 1, 1)


def invoice_rows(rng, n, customers, products):
    """Lines with few distinct times and numbers, so that ties occur."""
    rows = []
    for _ in range(n):
        back = rng.random() < 0.4
        units = rng.choice([1, 2, 3, 5, 8, 40])
        number = ("C" if back else rng.choice(["", "A", "c"])) + str(rng.randrange(60))
        at = START + dt.timedelta(hours=rng.randrange(200))
        rows.append((number, rng.choice(products), None, -units if back else units, at, decimal.Decimal("1.25"),
                     rng.choice(customers), "here", at))
    return rows


def plain_matches(rows):
    found = []
    for number, code, _, quantity, at, price, customer, country, _ in rows:
        if not number.startswith("C") or quantity >= 0:
            continue
        able = [(r[4], r[0].encode()) for r in rows if customer is not None and r[6] == customer and r[1] == code
                and not r[0].startswith("C") and r[3] >= -quantity and r[4] <= at]
        ts, bought = max(able) if able else (None, None)
        found.append((number, code, customer, country, at, -quantity, -quantity * price, bought and bought.decode(), ts,
                      ts and (at - ts).days))
    return sorted(found, key=repr)


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_returns_match_the_latest_purchase_large_enough(spark, tasks):
    rng = random.Random(tasks)
    rows = invoice_rows(rng, 400, [1, 2, 3, None], ["x", "X", "x "])
    # One customer and product holds most lines and spreads over several tasks.
    rows += invoice_rows(rng, 900, [7], ["hot"])
    rows += rows[:50] + [("C1", "x", None, 4, START, decimal.Decimal(1), 1, "here", START),
                         ("9", "x", None, -4, START, decimal.Decimal(1), 1, "here", START)]
    lines = spark.createDataFrame(rows, schema_of("invoice_line"))
    got = sorted(map(tuple, returns.match_returns(lines, tasks).collect()), key=repr)
    assert [r[:6] + (str(r[6]),) + r[7:] for r in got] == [
        r[:6] + (f"{r[6]:.4f}",) + r[7:] for r in plain_matches(rows)]


def test_no_lines_give_no_returns(spark):
    assert returns.match_returns(spark.createDataFrame([], schema_of("invoice_line"))).collect() == []


def test_pairs_are_counted_across_slices_of_a_large_order(spark):
    rng = random.Random(2)
    orders = {i: {rng.randrange(30) for _ in range(rng.randrange(1, 6))} for i in range(80)} | {99: set(range(45))}
    lines = [(i, p) for i, held in orders.items() for p in held] * 2
    rng.shuffle(lines)
    details = spark.createDataFrame(lines, "order_id long, product_id int")
    want = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    for size in (4, 45, 256):
        got = baskets.pair_counts(baskets.order_products(details), size).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in got} == want
    row = baskets.product_affinity(details).where("product_a = 3 and product_b = 8").first()
    a, b = (sum(p in held for held in orders.values()) for p in (3, 8))
    assert (row.orders_a, row.orders_b) == (a, b) and row.orders_together == want[3, 8]
    assert row.lift == pytest.approx(want[3, 8] * len(orders) / (a * b))
    assert baskets.product_affinity(details.limit(0)).collect() == []


def month_ends(first, last):
    day = first.replace(day=1)
    while day <= last:
        day = (day + dt.timedelta(days=32)).replace(day=1)
        yield day - dt.timedelta(days=1)


def plain_headcount(stints):
    """(month end, department): headcount, joiners, leavers."""
    found, before = {}, {}
    for end in month_ends(min(s[2] for s in stints), max(s[2] for s in stints)):
        now = {}
        for record, who, start, stop, department in sorted(stints, key=lambda s: (s[2], s[0])):
            if start <= end and (stop is None or stop >= end):
                now[who] = department
        for department in {*now.values(), *before.values()}:
            here, there = ({w for w, d in x.items() if d == department} for x in (now, before))
            found[end, department] = len(here), len(here - there), len(there - here)
        before = now
    return found


@pytest.mark.parametrize("seed", range(4))
def test_headcount_follows_overlapping_stints(spark, seed):
    rng = random.Random(seed)

    def day():
        return dt.date(2003, 1, 1) + dt.timedelta(days=rng.randrange(700))

    stints = []
    for record in range(120):
        start = rng.choice([day(), dt.date(2003, 3, 31), dt.date(2003, 4, 1)])
        end = rng.choice([None, start + dt.timedelta(days=rng.randrange(-5, 300)), dt.date(2004, 2, 29)])
        stints.append((rng.randrange(10**6), rng.randrange(25), start, end, rng.choice(["Sales", "Tools", "Art"])))
    history = spark.createDataFrame(
        stints, "record_id long, employee_id long, start_date date, end_date date, department_name string")
    got = {(r.month_end, r.department_name): (r.headcount, r.joiners, r.leavers)
           for r in headcount.department_headcount(history).collect()}
    assert got == plain_headcount(stints)


def test_headcount_of_an_empty_history(spark):
    assert headcount.department_headcount(spark.createDataFrame([], schema_of("department_history"))).collect() == []
