"""Cross-validated tuning against single fits and plain counting on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.operators import cohort, logistic, tuning
from tallyho.plans.risk_model import risk_model_tuning

FEATURES = ["a", "b", "same"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 2)) * [3, 0.1] + [40, 5]
    label = rng.random(900) < 1 / (1 + np.exp(2 - (x[:, 0] - 40) / 2 - 8 * (x[:, 1] - 5)))
    return spark.createDataFrame([(i, float(a), float(b), 7.0, int(y)) for i, ((a, b), y) in enumerate(zip(x, label))],
                                 "patient_id long, a double, b double, same double, label int").repartition(3).persist()


def test_fits_equal_single_fits_without_the_fold(spark, rows):
    folded = rows.withColumn("fold", tuning.fold_of("patient_id"))
    fits = tuning.fit_candidates(folded, FEATURES, "label")
    for fold in (0, 3):
        part = folded.where(F.col("fold") != fold)
        scaler = cohort.fit_scaler(part, FEATURES)
        for which in (0, 4):
            model = logistic.fit_penalised(part, FEATURES, "label", scaler, tuning.CANDIDATES[which].c)
            assert fits.beta[fold, which] == pytest.approx([*model.coef, model.intercept], abs=1e-7)


def test_balanced_fit_is_a_stationary_point_of_its_weighted_loss(rows):
    data = np.array(rows.select("a", "b", "same", "label").collect())
    fits = tuning.fit_candidates(rows.withColumn("fold", F.lit(0)), FEATURES, "label", [tuning.Candidate(10.0, True)], folds=1)
    x, y = data[:, :3], data[:, 3]
    scaled = np.hstack([(x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1), np.ones((len(x), 1))])
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    beta = fits.beta[0, 0]
    gradient = beta + 10 * scaled.T @ (weight * (1 / (1 + np.exp(-scaled @ beta)) - y))
    assert np.abs(gradient).max() < 1e-6


def test_thresholds_and_areas_equal_plain_counting(spark):
    rng = np.random.default_rng(1)
    scored = [(c, int(y), float(s)) for c in range(3) for y, s in zip(rng.random(120) < 0.3, rng.integers(0, 25, 120) / 25)]
    scored += [(3, 0, 0.5)]
    got = {r.candidate: r[1:] for r in tuning.ranking_quality(
        spark.createDataFrame(scored, "candidate int, label int, score double"), 0.8).collect()}
    for c in range(3):
        ones, zeros = ([s for k, y, s in scored if k == c and y == label] for label in (1, 0))
        area = sum((p > q) + (p == q) / 2 for p in ones for q in zeros) / (len(ones) * len(zeros))
        cut = max(t for t in ones + zeros if sum(s >= t for s in ones) / len(ones) >= 0.8)
        hits = sum(s >= cut for s in ones)
        assert got[c] == pytest.approx((area, cut, hits / len(ones), hits / (hits + sum(s >= cut for s in zeros))))
    assert got[3] == (None, None, None, None)


def test_test_rows_do_not_influence_the_choice(rows):
    train, test = rows.where("patient_id % 5 > 0"), rows.where("patient_id % 5 = 0")
    one = tuning.tune(train, test, FEATURES, "label").collect()
    other = tuning.tune(train, test.withColumns({"label": 1 - F.col("label"), "a": F.col("a") * -9}), FEATURES, "label").collect()
    assert [r[:7] for r in one] == [r[:7] for r in other]
    assert [r.chosen for r in one].count(True) == 1
    best, changed = (next(r for r in x if r.chosen) for x in (one, other))
    assert best.test_recall != changed.test_recall and best.cv_recall >= 0.8
    assert all(r.test_recall is None and r.test_precision is None for r in one if not r.chosen)


def test_one_class_leaves_figures_undefined(rows):
    found = tuning.tune(rows.where("label = 0"), rows, FEATURES, "label").collect()
    assert len(found) == 8 and all(r[2:6] == (None,) * 4 and not r.chosen for r in found)


def test_tuned_model_ranks_patients(spark, sf001):
    found = risk_model_tuning(spark, sf001).collect()
    assert len(found) == 8 and min(r.cv_auc for r in found) > 0.55
