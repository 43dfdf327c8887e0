"""Hand-made cases for profiling: box-plot example, histogram bins, NaN as
missing, NULL-equal duplicates, constant-column correlations, class balance."""

import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyho.operators import profiling
from tallyho.plans import cohort_profile
from tallyho.sources.schemas import SCHEMAS


def test_boxplot_example_exact_and_approx(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "x double")
    r = profiling.boxplot_stats(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["low"], r["high"], r["n_outliers"]) == (1.0, 5.0, 1)
    a = profiling.boxplot_stats(df, ["x"], approximate=True).first()
    assert a["n_outliers"] == 1


def test_histogram_keeps_empty_bins_and_closes_last(spark):
    df = spark.createDataFrame([(0,), (0,), (10,), (None,)], "v int")
    rows = profiling.histogram(df, "v", bins=4).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0, 1]
    assert (rows[0]["low"], rows[-1]["high"]) == (0.0, 10.0)
    const = profiling.histogram(spark.createDataFrame([(3,), (3,)], "v int"), "v", 2).orderBy("bin").collect()
    assert [(r["low"], r["high"], r["n"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_column_info_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0), (3, None)], "a int, b double")
    info = {r["column"]: r for r in profiling.column_info(df).collect()}
    assert (info["a"]["dtype"], info["a"]["non_null"]) == ("int", 2)
    assert (info["b"]["dtype"], info["b"]["non_null"]) == ("double", 1)


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert profiling.duplicate_count(df).first()["n_duplicates"] == 2


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 7.9, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["a"], r["b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    both = np.array([(1.0, 2.0), (2.0, 4.1), (4.0, 7.9)])
    assert math.isclose(got[("a", "b")], np.corrcoef(both.T)[0, 1], rel_tol=1e-12)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_class_balance_and_majority(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], "y int")
    bal = {r["value"]: r for r in profiling.class_balance(df, "y").collect()}
    assert bal[0]["ratio"] == 1.0 and bal[1]["share"] == 0.2 and bal[None]["n"] == 1
    tie = spark.createDataFrame([(1,), (0,)], "y int")
    m = profiling.majority_baseline(tie, "y").first()
    assert (m["class"], m["accuracy"]) == (0, 0.5)


def test_profile_of_every_table_counts_present_values(spark, sf001):
    found = {}
    for r in cohort_profile.table_profile(spark, sf001).collect():
        found.setdefault(r.table_name, {})[r.column] = (r.dtype, r.n_rows, r.non_null)
    assert sorted(found) == sorted(SCHEMAS)
    for table, columns in found.items():
        rows = pq.read_table(f"{sf001}/{table}.parquet")
        present = {name: len(rows) - pc.sum(pc.is_null(rows[name], nan_is_null=True)).as_py() for name in rows.column_names}
        assert {c: (n, there) for c, (_, n, there) in columns.items()} == {c: (len(rows), n) for c, n in present.items()}
        assert {c: kind for c, (kind, _, _) in columns.items()} == dict(spark.createDataFrame([], SCHEMAS[table]).dtypes)
