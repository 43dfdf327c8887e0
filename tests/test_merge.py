"""The order-keyed merge: replaces whole orders, inserts new ones, and survives a stop at any point."""

import os

import pytest

from tallyho.sources import sinks
from tallyho.sources.sinks import merge_by_key, read_keyed_extract, write_keyed_extract

from frames import normalise


def rows_of(spark, target, columns="order_id long, qty int"):
    schema = spark.createDataFrame([], columns).schema
    return normalise(read_keyed_extract(spark, target, schema).collect())


def test_merge_replaces_orders_and_is_idempotent(spark, scratch):
    base = spark.createDataFrame([(1, 1), (1, 2), (2, 5), (3, 7)], "order_id long, qty int")
    target = os.path.join(scratch, "extract")
    write_keyed_extract(base, target, "order_id", buckets=4)
    changes = spark.createDataFrame([(1, 9), (4, 4)], "order_id long, qty int")
    changed = spark.createDataFrame([(1,), (3,), (4,)], "order_id long")
    for _ in range(2):
        merge_by_key(spark, target, changes, "order_id", buckets=4, changed_keys=changed)
        # Order 3 was changed and has no current lines; order 1 is replaced whole; order 4 is inserted.
        assert rows_of(spark, target) == [(1, 9), (2, 5), (4, 4)]


def test_merge_keeps_untouched_partitions(spark, scratch):
    base = spark.createDataFrame([(i, i) for i in range(40)], "order_id long, qty int")
    target = os.path.join(scratch, "wide")
    write_keyed_extract(base, target, "order_id", buckets=8)
    changes = spark.createDataFrame([(7, 700)], "order_id long, qty int")
    merge_by_key(spark, target, changes, "order_id", buckets=8)
    got = dict(rows_of(spark, target))
    assert len(got) == 40 and got[7] == 700 and got[39] == 39
    assert len(set(sinks._pointer(spark, target)[1].values())) == 2


@pytest.mark.parametrize("stopped_in", ["_write_version", "_point_to"])
@pytest.mark.parametrize("after", [False, True])
def test_merge_stopped_between_its_steps_can_be_run_again(spark, scratch, monkeypatch, stopped_in, after):
    base = spark.createDataFrame([(i, i, f"a/b={i % 3}") for i in range(30)] + [(None, 5, "a/b=0")],
                                 "order_id long, qty int, month string")
    target = os.path.join(scratch, "stopped")
    columns = "order_id long, qty int, month string"
    write_keyed_extract(base, target, "order_id", partition_col="month")
    before = rows_of(spark, target, columns)
    changes = spark.createDataFrame([(3, 300, "a/b=0"), (None, 6, "a/b=0"), (99, 1, "new")], columns)
    step = getattr(sinks, stopped_in)

    def stop(*args):
        if after:
            step(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sinks, stopped_in, stop)
        with pytest.raises(KeyboardInterrupt):
            merge_by_key(spark, target, changes, "order_id", partition_col="month")
    want = normalise([r for r in base.collect() if r.order_id not in (3, None)] + changes.collect())
    assert rows_of(spark, target, columns) == (want if after and stopped_in == "_point_to" else before)
    merge_by_key(spark, target, changes, "order_id", partition_col="month")
    assert rows_of(spark, target, columns) == want


def test_merge_that_finishes_second_is_refused(spark, scratch):
    target = os.path.join(scratch, "race")
    write_keyed_extract(spark.createDataFrame([(1, 1)], "order_id long, qty int"), target, "order_id")
    with pytest.raises(RuntimeError, match="run this one again"):
        sinks._point_to(spark, target, 1, {})
    assert rows_of(spark, target) == [(1, 1)]
