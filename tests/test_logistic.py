"""The Newton fits against an independent NumPy solution, separation
detection, and the distribution tails used for p-values."""

import math

import numpy as np
import pytest

from tallyho.operators import cohort, logistic


def _data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 2.0, 0.5] + [0.0, 1.0, 3.0]
    p = 1 / (1 + np.exp(-(x @ [0.8, -0.5, 0.3] - 1.0)))
    y = (rng.random(n) < p).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, y int"), x, y


def _numpy_newton(z, y, penalty):
    b = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ b))
        g = z.T @ (y - p) - penalty * b
        h = (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(len(b))
        d = np.linalg.solve(h, g)
        b += d
        if np.abs(d).max() < 1e-14:
            break
    return b


def test_penalised_fit_matches_numpy(spark):
    df, x, y = _data(spark)
    scaler = cohort.fit_scaler(df, ["a", "b", "c"])
    model = logistic.fit_penalised(df, ["a", "b", "c"], "y", scaler)
    z = np.c_[(x - x.mean(0)) / x.std(0), np.ones(len(x))]
    expected = _numpy_newton(z, y, 1.0)
    got = np.array(list(model.coef) + [model.intercept])
    assert np.abs(got - expected).max() < 1e-9
    assert np.allclose(scaler.scales, x.std(0))


def test_unpenalised_inference_matches_numpy(spark):
    df, x, y = _data(spark)
    model = logistic.fit_unpenalised(df, ["a", "b", "c"], "y")
    expected = _numpy_newton(x, y, 0.0)
    assert np.abs(np.array(model.coef) - expected).max() < 1e-9
    table = {r["feature"]: r for r in logistic.inference_table(spark, model).collect()}
    p = 1 / (1 + np.exp(-x @ expected))
    cov = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
    assert math.isclose(table["b"]["std_err"], math.sqrt(cov[1, 1]), rel_tol=1e-8)
    r = table["a"]
    assert math.isclose(r["ci_high"] - r["coef"], 1.959964 * r["std_err"], rel_tol=1e-12)


def test_unpenalised_fit_in_any_unit(spark):
    df, _, _ = _data(spark)
    model = logistic.fit_unpenalised(df, ["a", "b", "c"], "y")
    small = logistic.fit_unpenalised(df.withColumn("a", df.a * 1e-6), ["a", "b", "c"], "y")
    assert np.allclose(np.array(small.coef) * [1e-6, 1, 1], model.coef, rtol=1e-9)
    z = [[r["z"] for r in logistic.inference_table(spark, m).collect()] for m in (model, small)]
    assert np.allclose(*z, rtol=1e-6)


def test_separated_data_fails(spark):
    rows = [(float(i), int(i > 5)) for i in range(12)]
    df = spark.createDataFrame(rows, "a double, y int")
    with pytest.raises(logistic.FitError):
        logistic.fit_unpenalised(df, ["a"], "y", fit_intercept=True)


def test_tails():
    assert math.isclose(logistic._normal_sf2(1.959964), 0.05, rel_tol=1e-5)
    # Chi-squared with 2 degrees of freedom has tail exp(-x / 2).
    assert math.isclose(logistic.chi2_sf(3.0, 2), math.exp(-1.5), rel_tol=1e-12)
    assert math.isclose(logistic.chi2_sf(23.685, 14), 0.05, rel_tol=1e-3)
    assert math.isclose(logistic.chi2_sf(4.0, 7), 0.7797, rel_tol=1e-3)


def test_split_is_stable_and_near_share(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "patient_id")
    a = cohort.train_test_split(df).where("split = 'test'").count()
    b = cohort.train_test_split(df.repartition(7)).where("split = 'test'").count()
    assert a == b and abs(a / 20000 - 0.2) < 0.01
