"""Distributed exact quantiles and running sums against NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyho.functions.ranking import cumulative_sums, exact_quantiles


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    r = exact_quantiles(df, "x", disc={"d": 0.25}, linear={"q": 0.75}, buckets=4).first()
    xs = np.sort(np.array(values))
    assert r["n"] == len(xs)
    assert r["d"] == xs[int(np.ceil(0.25 * len(xs))) - 1]
    assert np.isclose(r["q"], np.percentile(xs, 75))


def test_running_sums_with_ties_and_groups(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 2, 3), ("a", 5, 4), ("b", 1, 10)]
    df = spark.createDataFrame(rows, "g string, k int, w long")
    got = {(r["g"], r["k"], r["w"]): (r["cum_w"], r["total_w"])
           for r in cumulative_sums(df, "k", ["w"], ("g",), buckets=2).collect()}
    assert got[("a", 2, 2)] == (6, 10) and got[("a", 2, 3)] == (6, 10)
    assert got[("a", 5, 4)] == (10, 10) and got[("b", 1, 10)] == (10, 10)


def test_many_groups_and_a_null_group(spark):
    rows = [(None if g == 0 else g, float(v * (g + 1))) for g in range(300) for v in range(5)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"d": 0.5}, {"q": 0.6}, ("g",)).collect()}
    assert len(got) == 300
    for g in range(300):
        r = got[g or None]
        xs = np.arange(5.0) * (g + 1)
        assert r["n"] == 5 and r["d"] == xs[2]
        assert np.isclose(r["q"], np.percentile(xs, 60))


def test_no_rows(spark):
    r = exact_quantiles(spark.createDataFrame([], "x double"), "x", {"d": 0.5}).collect()
    assert [x["d"] for x in r] == [None]
