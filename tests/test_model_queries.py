"""Model and evaluation queries on the cohort tables, checked against an
independent NumPy computation and against the laws they promise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.operators import cohort
from tallyho.plans import risk_model


def _frame(spark, root, cols):
    rows = risk_model.cohort_complete_cases(spark, root).select("patient_id", *cohort.LOG_SOURCES,
                                                                 *cohort.MODEL_COLUMNS)
    pdf = cohort.with_log_features(rows).toPandas()
    return pdf, pdf[cols].to_numpy(float), pdf[cohort.LABEL].to_numpy(float)


def _newton(z, y, penalty):
    b = np.zeros(z.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ b))
        g = z.T @ (y - p) - penalty * b
        h = (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(len(b))
        d = np.linalg.solve(h, g)
        b += d
        if np.abs(d).max() < 1e-13:
            break
    return b, h


def test_penalised_model_and_scores_match_numpy(spark, sf001):
    pdf, x, y = _frame(spark, sf001, cohort.MODEL_FEATURES)
    mean, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    b, _ = _newton(np.c_[(x - mean) / sd, np.ones(len(x))], y, 1.0)
    coef = {r["term"]: r for r in risk_model.logistic_fit(spark, sf001).collect()}
    assert abs(coef["intercept"]["coef"] - b[-1]) < 1e-8
    for i, f in enumerate(cohort.MODEL_FEATURES):
        assert abs(coef[f]["coef"] - b[i]) < 1e-8
        assert math.isclose(coef[f]["scale"], sd[i], rel_tol=1e-9)
    odds = {r["feature"]: r["odds_ratio"] for r in risk_model.odds_ratios(spark, sf001).collect()}
    assert math.isclose(odds["age_log"], math.exp(coef["age_log"]["coef"]), rel_tol=1e-12)
    probs = {r["patient_id"]: r for r in risk_model.predict_class(spark, sf001).collect()}
    expected = 1 / (1 + np.exp(-(np.c_[(x - mean) / sd, np.ones(len(x))] @ b)))
    for pid, p in zip(pdf["patient_id"], expected):
        assert abs(probs[pid]["probability"] - p) < 1e-9
        assert probs[pid]["prediction"] == int(probs[pid]["probability"] > 0.5)


def test_inference_matches_numpy_where_the_optimum_exists(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    _, x, y = _frame(spark, root, cohort.INFERENCE_FEATURES)
    b, h = _newton(x, y, 0.0)
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    table = {r["feature"]: r for r in risk_model.logit_inference(spark, root).collect()}
    for i, f in enumerate(cohort.INFERENCE_FEATURES):
        assert abs(table[f]["coef"] - b[i]) < 1e-7
        assert math.isclose(table[f]["std_err"], se[i], rel_tol=1e-6)
        assert math.isclose(table[f]["p"], math.erfc(abs(b[i] / se[i]) / math.sqrt(2)), rel_tol=1e-5,
                            abs_tol=1e-300)
    summary = risk_model.logit_fit_summary(spark, root).first()
    ybar = y.mean()
    assert summary["n"] == len(y) and summary["df_model"] == 14 and summary["df_resid"] == len(y) - 15
    assert math.isclose(summary["ll_null"], len(y) * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)))
    screen = {r["feature"]: r for r in risk_model.feature_screen(spark, root).collect()}
    for f, r in screen.items():
        assert r["keep"] == (not (r["p"] > 0.05 and abs(r["r"]) < 0.05))


def test_inference_fails_without_an_optimum(spark, sf001):
    with pytest.raises(Exception):
        risk_model.logit_inference(spark, sf001).collect()


def test_standardize_laws(spark, sf001):
    df = risk_model.standardize(spark, sf001)
    train = df.where(F.col("split") == "train")
    stats = train.agg(*[F.avg(f).alias(f"m_{f}") for f in cohort.MODEL_FEATURES],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in cohort.MODEL_FEATURES]).first()
    for f in cohort.MODEL_FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert abs(stats[f"s_{f}"] - 1) < 1e-9 or abs(stats[f"s_{f}"]) < 1e-12


def test_evaluation_laws_and_bounds(spark, sf001):
    m = {r["metric"]: r["value"] for r in risk_model.risk_model_evaluation(spark, sf001).collect()}
    complete = risk_model.cohort_complete_cases(spark, sf001).count()
    assert m["tn"] + m["fp"] + m["fn"] + m["tp"] == m["n_test"]
    assert m["n_train"] + m["n_test"] == complete
    assert math.isclose(m["recall_1"], m["tp"] / (m["tp"] + m["fn"]))
    assert m["roc_auc"] >= 0.65
    assert m["test_accuracy"] >= m["majority_accuracy"] - 0.01


def test_scoring_export_laws(spark, sf001):
    rows = risk_model.risk_scoring_export(spark, sf001).collect()
    assert len(rows) == risk_model.cohort_complete_cases(spark, sf001).count()
    assert all(0 < r["probability"] < 1 for r in rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)


def test_precleaning_counts_missing_values(spark, sf001):
    pre = risk_model.cohort_precleaning(spark, sf001)
    complete = pre.where("complete").count()
    assert complete == risk_model.cohort_complete_cases(spark, sf001).count()
    assert pre.where("n_missing = 0").count() == complete
