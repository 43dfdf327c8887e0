"""Heart-disease risk model: cohort preparation, inference fit, penalised fit,
scoring, evaluation and the scored export.

The cohort is read with its declared schema, its binary columns are checked,
and incomplete rows are dropped (their number is logged).  Fits run as
Newton steps over Spark aggregates (see ``operators.logistic``).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import cohort, evaluation, logistic, profiling, tuning
from tallyho.session import source_key, work_path
from tallyho.sources import Tables
from tallyho.sources.sinks import read_extract, write_extract

log = logging.getLogger(__name__)

MAX_P = 0.05
MIN_ABS_R = 0.05


def load_complete_cohort(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Validated complete cases of the cohort and the number of incomplete rows dropped."""
    patients = Tables(spark, root).patient
    cohort.validate_binary(patients)
    dropped = cohort.count_incomplete(patients)
    log.warning("cohort: dropped %d incomplete rows", dropped)
    return cohort.complete_cases(patients), dropped


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    complete, _ = load_complete_cohort(spark, root)
    return cohort.with_log_features(complete)


def cohort_complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Validated patient rows whose model columns are all present, as stored."""
    return load_complete_cohort(spark, root)[0]


def cohort_precleaning(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning that turns the raw cohort into the modelling file: per patient,
    the log columns, how many model values are missing, and whether the record
    is complete (only complete records are modelled; nothing is imputed)."""
    patients = Tables(spark, root).patient
    missing = sum((F.col(c).isNull().cast("int") for c in cohort.MODEL_COLUMNS), F.lit(0))
    return patients.select("patient_id", *cohort.log_columns(),
                           missing.cast("int").alias("n_missing"),
                           (missing == 0).alias("complete"))


def log_features(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + x) copies of the skewed measures, one row per patient."""
    return Tables(spark, root).patient.select("patient_id", *cohort.log_columns())


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Education indicators with the lowest level dropped."""
    return cohort.one_hot(Tables(spark, root).patient, "education")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the complete cohort by patient id."""
    return cohort.train_test_split(cohort_complete_cases(spark, root)).select("patient_id", "split")


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    return cohort.train_test_split(_model_rows(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen model features scaled with train-only means and population deviations."""
    rows = _split_rows(spark, root)
    scaler = cohort.fit_scaler(rows.where(F.col("split") == "train"), cohort.MODEL_FEATURES)
    return rows.select("patient_id", "split", *scaler.columns())


def _inference_model(spark: SparkSession, root: str) -> logistic.LogisticModel:
    rows = _model_rows(spark, root)
    return logistic.fit_unpenalised(rows, cohort.INFERENCE_FEATURES, cohort.LABEL)


def logit_inference(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised no-intercept logit on fifteen features with Wald statistics."""
    return logistic.inference_table(spark, _inference_model(spark, root))


def logit_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, degrees of freedom, log-likelihoods and likelihood-ratio test of that fit."""
    return logistic.fit_summary(spark, _inference_model(spark, root))


def feature_screen(spark: SparkSession, root: str, max_p: float = MAX_P,
                   min_abs_r: float = MIN_ABS_R) -> DataFrame:
    """Flag features whose p-value is high and whose label correlation is weak."""
    rows = _model_rows(spark, root)
    fit = logistic.inference_table(
        spark, logistic.fit_unpenalised(rows, cohort.INFERENCE_FEATURES, cohort.LABEL))
    corr = profiling.target_correlation(rows, cohort.INFERENCE_FEATURES + [cohort.LABEL], cohort.LABEL)
    return fit.join(corr, "feature", "inner").select(
        "feature", "p", "r",
        (~((F.col("p") > F.lit(max_p)) & (F.abs(F.col("r")) < F.lit(min_abs_r)))).alias("keep"))


def _fit_full(rows: DataFrame) -> logistic.LogisticModel:
    scaler = cohort.fit_scaler(rows, cohort.MODEL_FEATURES)
    return logistic.fit_penalised(rows, cohort.MODEL_FEATURES, cohort.LABEL, scaler)


def _full_model(spark: SparkSession, root: str) -> logistic.LogisticModel:
    return _fit_full(_model_rows(spark, root))


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Penalised model on all complete rows: coefficient, mean and scale per term."""
    return logistic.coefficient_table(spark, _full_model(spark, root))


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and weights of the penalised model."""
    return logistic_fit(spark, root).select("term", "coef")


def odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    """exp(coef) per feature: the odds multiplier per standard deviation."""
    return (logistic_fit(spark, root).where(F.col("term") != "intercept")
            .select(F.col("term").alias("feature"), F.exp("coef").alias("odds_ratio")))


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Model probability of ten-year heart disease per complete record."""
    rows = _model_rows(spark, root)
    model = _fit_full(rows)
    return rows.select("patient_id", model.probability().alias("probability"))


def predict_class(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Predicted class per complete record: 1 when the probability exceeds the threshold."""
    return predict_probability(spark, root).withColumn(
        "prediction", (F.col("probability") > F.lit(threshold)).cast("int"))


def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.stand_in_scores(Tables(spark, root).patient)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct predictions of the fixed scoring rule."""
    return evaluation.accuracy(_stand_in(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All four (actual, predicted) cells for the fixed scoring rule."""
    return evaluation.confusion_matrix(_stand_in(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support for the fixed scoring rule."""
    return evaluation.classification_report(_stand_in(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct score of the fixed scoring rule, plus the origin."""
    return evaluation.roc_curve(_stand_in(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the fixed scoring rule."""
    return evaluation.roc_auc(_stand_in(spark, root))


def _trained(spark: SparkSession, root: str):
    """Split, scale on train rows only, fit the penalised model on train rows."""
    rows = _split_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    scaler = cohort.fit_scaler(train, cohort.MODEL_FEATURES)
    model = logistic.fit_penalised(train, cohort.MODEL_FEATURES, cohort.LABEL, scaler)
    scored = rows.select("patient_id", "split", F.col(cohort.LABEL).alias("label"),
                         model.probability().alias("score"))
    return model, evaluation.with_prediction(scored)


def risk_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train on the training split and report test-set quality as (metric, value) rows."""
    _, scored = _trained(spark, root)
    # Several small aggregations read the scored rows; keep them for the duration.
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test = scored.where(F.col("split") == "test")
        counts = evaluation.confusion_counts(test).first()
        per_split = evaluation.accuracy(scored, by=("split",)).collect()
        acc = {r["split"]: r["accuracy"] for r in per_split}
        n = {r["split"]: r["n"] for r in per_split}
        auc = evaluation.roc_auc(test).first()["auc"]
        report = {r["label"]: r for r in evaluation.classification_report(test).collect()}
    finally:
        scored.unpersist()
    tn, fp, fn, tp = counts["tn"], counts["fp"], counts["fn"], counts["tp"]
    n_test = tn + fp + fn + tp
    majority = max(tn + fp, fn + tp) / n_test if n_test else None
    metrics = [
        ("n_train", n.get("train", 0)), ("n_test", n.get("test", 0)),
        ("tn", tn), ("fp", fp), ("fn", fn), ("tp", tp),
        ("train_accuracy", acc.get("train")), ("test_accuracy", acc.get("test")),
        ("roc_auc", auc),
        ("precision_0", report["0"]["precision"]), ("precision_1", report["1"]["precision"]),
        ("recall_0", report["0"]["recall"]), ("recall_1", report["1"]["recall"]),
        ("f1_0", report["0"]["f1"]), ("f1_1", report["1"]["f1"]),
        ("majority_accuracy", majority),
    ]
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in metrics],
                                 "metric string, value double")


def risk_model_tuning(spark: SparkSession, root: str, min_recall: float = tuning.MIN_RECALL) -> DataFrame:
    """Penalties and class weights compared by cross-validation for a model that finds most patients at risk.

    Each candidate gets the highest threshold that finds a share of
    ``min_recall`` of them; the most precise one is tried on the test rows.
    """
    rows = _split_rows(spark, root)
    return tuning.tune(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                       cohort.MODEL_FEATURES, cohort.LABEL, min_recall=min_recall)


def risk_scoring_export(spark: SparkSession, root: str) -> DataFrame:
    """Score every complete record with the trained model and publish the scores table."""
    _, scored = _trained(spark, root)
    out = scored.select("patient_id", F.col("score").alias("probability"), "prediction")
    path = work_path(spark, "extracts", source_key(root), "risk_scores")
    write_extract(out, path)
    return read_extract(spark, path)


_COMPLETE_SQL = "SELECT * FROM patient WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in cohort.MODEL_COLUMNS)

COHORT_COMPLETE_CASES_SQL = _COMPLETE_SQL

LOG_FEATURES_SQL = "SELECT patient_id, " + ", ".join(
    f"ln(1 + CAST({c} AS DOUBLE)) AS {c}_log" for c in cohort.LOG_SOURCES) + " FROM patient"

ONE_HOT_SQL = """
SELECT patient_id,
  CAST(CASE WHEN education IS NULL THEN NULL WHEN education = 2 THEN 1 ELSE 0 END AS INTEGER) AS education_2,
  CAST(CASE WHEN education IS NULL THEN NULL WHEN education = 3 THEN 1 ELSE 0 END AS INTEGER) AS education_3,
  CAST(CASE WHEN education IS NULL THEN NULL WHEN education = 4 THEN 1 ELSE 0 END AS INTEGER) AS education_4
FROM patient
"""

_STAND_IN_SQL = """
SELECT CAST(ten_year_chd AS INTEGER) AS label,
       least(greatest(CAST(round((CAST(5 * (age - 32) AS DECIMAL(18,4))
         + (CAST(sys_bp AS DECIMAL(18,4)) - 80)) * CAST(0.0025 AS DECIMAL(5,4)), 2) AS DOUBLE), 0.0), 1.0)
         AS score
FROM patient
"""

ACCURACY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE CAST(score > 0.5 AS INTEGER) = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE CAST(score > 0.5 AS INTEGER) = label) / count(*) AS accuracy
FROM ({_STAND_IN_SQL}) s
"""

CONFUSION_MATRIX_SQL = f"""
SELECT a.actual, p.predicted,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_STAND_IN_SQL}) s
         WHERE s.label = a.actual AND CAST(s.score > 0.5 AS INTEGER) = p.predicted) AS n
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

ROC_AUC_SQL = f"""
WITH s AS ({_STAND_IN_SQL})
SELECT CASE WHEN (SELECT count(*) FROM s WHERE label = 1) > 0
             AND (SELECT count(*) FROM s WHERE label = 0) > 0 THEN
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
   FROM s p, s n WHERE p.label = 1 AND n.label = 0)
  / ((SELECT count(*) FROM s WHERE label = 1) * (SELECT count(*) FROM s WHERE label = 0)) END AS auc
"""

ROC_CURVE_SQL = f"""
WITH s AS ({_STAND_IN_SQL}),
t AS (SELECT DISTINCT score FROM s)
SELECT CAST(t.score AS DOUBLE) AS threshold,
       (SELECT count(*) FROM s WHERE label = 0 AND s.score >= t.score)
         / (SELECT count(*) FROM s WHERE label = 0) AS fpr,
       (SELECT count(*) FROM s WHERE label = 1 AND s.score >= t.score)
         / (SELECT count(*) FROM s WHERE label = 1) AS tpr
FROM t
UNION ALL SELECT NULL, 0.0, 0.0
"""
