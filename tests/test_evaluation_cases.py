"""Evaluation: the published confusion counts reproduce the published report;
ROC area example with a tie; ROC laws."""

import pytest

from tallyho.operators import evaluation


def test_report_from_published_confusion_counts(spark):
    counts = spark.createDataFrame([(728, 2, 106, 12)], "tn long, fp long, fn long, tp long")
    rep = {r["label"]: r for r in evaluation._report_from_counts(counts).collect()}
    assert (round(rep["0"]["precision"], 2), round(rep["1"]["precision"], 2)) == (0.87, 0.86)
    assert (round(rep["0"]["recall"], 2), round(rep["1"]["recall"], 2)) == (1.00, 0.10)
    assert (round(rep["0"]["f1"], 2), round(rep["1"]["f1"], 2)) == (0.93, 0.18)
    assert round(rep["accuracy"]["f1"], 2) == 0.87 and rep["accuracy"]["support"] == 848
    assert rep["accuracy"]["precision"] is None


def test_zero_denominators_give_zero(spark):
    counts = spark.createDataFrame([(5, 0, 3, 0)], "tn long, fp long, fn long, tp long")
    rep = {r["label"]: r for r in evaluation._report_from_counts(counts).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0


def test_roc_auc_example_with_tie(spark):
    df = evaluation.with_prediction(spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double"))
    assert evaluation.roc_auc(df).first()["auc"] == 0.875
    curve = evaluation.roc_curve(df).collect()
    pts = sorted((r["fpr"], r["tpr"]) for r in curve)
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert len(curve) == 4
    one_class = evaluation.with_prediction(spark.createDataFrame([(1, 0.3)], "label int, score double"))
    assert evaluation.roc_auc(one_class).first()["auc"] is None


def test_confusion_has_all_cells(spark):
    df = evaluation.with_prediction(spark.createDataFrame([(1, 0.9), (1, 0.8)], "label int, score double"))
    cells = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_report_tells_false_alarms_from_misses(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] * 3 + [(1, 0)] + [(1, 1)] * 2
    report = evaluation.classification_report(spark.createDataFrame(rows, "label int, prediction int"))
    got = {r.label: tuple(r)[1:] for r in report.collect()}
    assert got["0"][:2] == (5 / 6, 5 / 8) and got["0"][3] == 8
    assert got["1"][:2] == (2 / 5, 2 / 3) and got["1"][3] == 3
    assert got["accuracy"] == (None, None, 7 / 11, 11)
    assert got["weighted avg"][1] == pytest.approx(7 / 11)
