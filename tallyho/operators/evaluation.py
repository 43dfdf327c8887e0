"""Classifier evaluation over a scored table with ``label``, ``score`` and
``prediction`` columns.

Counts are plain aggregations.  The ROC curve needs, for every distinct
score, the positives and negatives at or above it: scores are first reduced
to one row per distinct value (so a repeated score is one row, not a hot
partition), then running sums come from the distributed bucketed helper in
``functions.ranking`` rather than a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.columns import ratio_or_zero, round_half_up
from tallyho.functions.ranking import cumulative_sums


def stand_in_scores(patients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """A fixed scoring rule used to exercise the evaluation queries:
    score = round((age - 32) / 80 + (sys_bp - 80) / 400, 2) clipped to [0, 1]."""
    # (age - 32) / 80 + (sys_bp - 80) / 400 == (5 * (age - 32) + sys_bp - 80) * 0.0025,
    # evaluated in decimals so halves are rounded on the exact value.
    numerator = (F.lit(5) * (F.col("age") - 32)).cast("decimal(18,4)") + (
        F.col("sys_bp").cast("decimal(18,4)") - F.lit(80))
    raw = numerator * F.lit(0.0025).cast("decimal(5,4)")
    score = F.least(F.greatest(round_half_up(raw, 2).cast("double"), F.lit(0.0)), F.lit(1.0))
    return patients.select(F.col("ten_year_chd").cast("int").alias("label"),
                           score.alias("score")).withColumn(
        "prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def with_prediction(scored: DataFrame, threshold: float = 0.5, score: str = "score") -> DataFrame:
    """Class 1 when the score is strictly above ``threshold``."""
    return scored.withColumn("prediction", (F.col(score) > F.lit(threshold)).cast("int"))


def accuracy(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """n, correct and accuracy (optionally per group, e.g. per split)."""
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct")]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.select(*by, "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells of a binary classifier, empty cells as 0."""
    cells = scored.agg(*[
        F.count(F.when((F.col("label") == a) & (F.col("prediction") == p), 1)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    rows = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                     F.col(f"c{a}{p}").cast("bigint").alias("n")) for a in (0, 1) for p in (0, 1)]
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _report_from_counts(counts: DataFrame) -> DataFrame:
    """Classification report rows from one row with tn, fp, fn, tp columns."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f0 = ratio_or_zero(2 * p0 * r0, p0 + r0)
    f1 = ratio_or_zero(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    acc = ratio_or_zero(tn + tp, n)
    w0, w1 = ratio_or_zero(s0, n), ratio_or_zero(s1, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = [row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
            row("accuracy", F.lit(None), F.lit(None), acc, n),
            row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
            row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n)]
    return counts.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def confusion_counts(scored: DataFrame) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    lab, pred = F.col("label"), F.col("prediction")
    return scored.agg(F.count(F.when((lab == 0) & (pred == 0), 1)).alias("tn"),
                      F.count(F.when((lab == 0) & (pred == 1), 1)).alias("fp"),
                      F.count(F.when((lab == 1) & (pred == 0), 1)).alias("fn"),
                      F.count(F.when((lab == 1) & (pred == 1), 1)).alias("tp"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows."""
    return _report_from_counts(confusion_counts(scored))


def _score_counts(scored: DataFrame, score: str = "score") -> DataFrame:
    """One row per distinct score with the positives and negatives at or above it."""
    per_score = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") == 0, 1)).alias("neg"))
    cum = cumulative_sums(per_score, "s", ["pos", "neg"])
    # cum_* counts scores <= s; the counts at or above s follow from the totals.
    return cum.select(
        "s", "pos", "neg", "total_pos", "total_neg",
        (F.col("total_pos") - F.col("cum_pos") + F.col("pos")).alias("pos_ge"),
        (F.col("total_neg") - F.col("cum_neg") + F.col("neg")).alias("neg_ge"))


def roc_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the origin with a NULL threshold."""
    counts = _score_counts(scored, score)
    points = counts.select(F.col("s").cast("double").alias("threshold"),
                           F.try_divide(F.col("neg_ge").cast("double"), F.col("total_neg")).alias("fpr"),
                           F.try_divide(F.col("pos_ge").cast("double"), F.col("total_pos")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)],
                                                 "threshold double, fpr double, tpr double")
    return points.unionByName(origin)


def roc_auc(scored: DataFrame, score: str = "score") -> DataFrame:
    """Area under the ROC curve: P(positive scores above negative), ties count half.

    Equal to the trapezoid area under :func:`roc_curve`; NULL if a class is absent.
    """
    counts = _score_counts(scored, score)
    pos_above = F.col("pos_ge") - F.col("pos")
    area = counts.agg(
        F.sum(F.col("neg").cast("double") * (pos_above + F.col("pos") / F.lit(2.0))).alias("num"),
        F.max("total_pos").alias("p"), F.max("total_neg").alias("q"))
    return area.select(F.when((F.col("p") > 0) & (F.col("q") > 0),
                              F.col("num") / (F.col("p").cast("double") * F.col("q")))
                       .alias("auc"))
