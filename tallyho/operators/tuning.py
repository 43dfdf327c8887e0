"""Cross-validated choice of penalty, class weights and threshold for the logistic model.

All candidates are fitted at once: every pass over the training rows adds up
gradient and Hessian of each candidate on each set of fitted folds, so the
number of passes is that of the slowest fit, not the sum of all.  Only those
sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.moments import sums_by_index
from tallyho.functions.ranking import cumulative_sums

FOLDS = 5
STRENGTHS = (0.01, 0.1, 1.0, 10.0)
MIN_RECALL = 0.8
MOST_STEPS = 100


@dataclass(frozen=True)
class Candidate:
    """Loss weight ``c`` against a penalty of one, and whether both classes weigh the same."""

    c: float
    balanced: bool


CANDIDATES = tuple(Candidate(c, balanced) for c in STRENGTHS for balanced in (False, True))


def fold_of(row_id: str, folds: int = FOLDS, seed: int = 1) -> Column:
    """A fold from 0 to ``folds - 1`` that depends on the id and the seed alone."""
    digest = F.md5(F.concat(F.lit(f"fold {seed}:"), F.col(row_id).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(folds)).cast("int")


@dataclass
class Fits:
    """One model per held-out fold and candidate: ``beta[fold, candidate]``, intercept last, on scaled features."""

    means: np.ndarray
    scales: np.ndarray
    beta: np.ndarray


def _fitted_sets(rows: DataFrame, features: list[str], label: str, folds: int):
    """Mean, deviation, rows and positives of what is left without each fold."""
    values = [F.col(f).cast("double") for f in features]
    aggs = [g(v) for g in (F.avg, F.var_pop) for v in values]
    count, ones = np.zeros(folds), np.zeros(folds)
    mean, var = np.zeros((folds, len(features))), np.zeros((folds, len(features)))
    for fold, n, positive, *moments in rows.groupBy("fold").agg(F.count("*"), F.sum(label), *aggs).collect():
        count[fold], ones[fold] = n, positive
        mean[fold], var[fold] = np.split(np.array(moments, dtype=float), 2)
    # With a single fold nothing is held out.
    used = 1 - np.eye(folds) if folds > 1 else np.ones((1, 1))
    n = used @ count
    means = used @ (mean * count[:, None]) / np.maximum(n, 1)[:, None]
    apart = (mean[None] - means[:, None]) ** 2 + var[None]
    spread = np.einsum("ef,f,efk->ek", used, count, apart) / np.maximum(n, 1)[:, None]
    # The deviation of a constant feature is a rounding error at most.
    scales = np.where(spread > 1e-20 * np.maximum(means**2, 1), np.sqrt(spread), 1.0)
    return used, means, scales, n, used @ ones


def _newton_sums(features: list[str], label: str, used: np.ndarray, fits: Fits, weights: np.ndarray,
                 open_fits: np.ndarray) -> Callable:
    """(i, v): loss, gradient and Hessian of all open fits, one after the other."""
    k = len(features) + 1

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((*open_fits.shape, 1 + k + k * k))
        for part in batches:
            x, y, fold = part[features].to_numpy(dtype=float), part[label].to_numpy(dtype=int), part["fold"].to_numpy()
            for held in np.flatnonzero(open_fits.any(axis=1)):
                mine = used[held][fold] > 0
                scaled = np.hstack([(x[mine] - fits.means[held]) / fits.scales[held], np.ones((mine.sum(), 1))])
                for which in np.flatnonzero(open_fits[held]):
                    weight = weights[held, which][y[mine]]
                    margin = scaled @ fits.beta[held, which]
                    p = 1 / (1 + np.exp(-margin))
                    out = total[held, which]
                    out[0] += weight @ (np.logaddexp(0, margin) - y[mine] * margin)
                    out[1:1 + k] += scaled.T @ (weight * (p - y[mine]))
                    out[1 + k:] += ((scaled * (weight * p * (1 - p))[:, None]).T @ scaled).ravel()
        flat = total[open_fits].ravel()
        yield pd.DataFrame({"i": np.arange(len(flat), dtype="int32"), "v": flat})

    return rows


def fit_candidates(rows: DataFrame, features: list[str], label: str, candidates=CANDIDATES, folds: int = FOLDS) -> Fits:
    """Fit every candidate without each fold; with ``folds=1`` on all rows.

    ``rows`` needs ``fold``, the features and a 0/1 label.  Each fit minimises
    half its squared coefficients, intercept included, plus C times the
    weighted log-losses.  Features are scaled by the fitted rows alone.
    """
    k = len(features) + 1
    used, means, scales, n, ones = _fitted_sets(rows, features, label, folds)
    per_class = np.stack([n - ones, ones], axis=1)
    even = n[:, None] / np.maximum(2 * per_class, 1)
    weights = np.stack([even if c.balanced else np.ones_like(even) for c in candidates], axis=1)
    strength = np.array([c.c for c in candidates])[None, :]

    shape = (folds, len(candidates))
    fits = Fits(means, scales, np.zeros((*shape, k)))
    reached, best = np.zeros((*shape, k)), np.full(shape, np.inf)
    step, is_open = np.zeros((*shape, k)), np.ones(shape, dtype=bool)
    for _ in range(MOST_STEPS):
        sums = np.zeros((*shape, 1 + k + k * k))
        found = rows.mapInPandas(_newton_sums(features, label, used, fits, weights, is_open), "i int, v double")
        sums[is_open] = sums_by_index(found, int(is_open.sum()) * sums.shape[2]).reshape(-1, sums.shape[2])
        loss = strength * sums[..., 0] + (fits.beta**2).sum(axis=2) / 2
        for at in zip(*np.nonzero(is_open)):
            if loss[at] > best[at] + 1e-12 * abs(best[at]) and np.abs(step[at]).max() > 1e-12:
                step[at] /= 2  # the step was too long: go back half of it
            else:
                gradient = strength[0, at[1]] * sums[at][1:1 + k] + fits.beta[at]
                hessian = strength[0, at[1]] * sums[at][1 + k:].reshape(k, k) + np.eye(k)
                reached[at], best[at], step[at] = fits.beta[at], loss[at], -np.linalg.solve(hessian, gradient)
                is_open[at] = np.abs(step[at]).max() > 1e-9
            fits.beta[at] = reached[at] + step[at]
        if not is_open.any():
            return fits
    raise RuntimeError(f"no convergence after {MOST_STEPS} passes")


def score_held_out(rows: DataFrame, fits: Fits, features: list[str], label: str) -> DataFrame:
    """(candidate, label, score): each row scored by every candidate's fit without the row's fold."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            fold = part["fold"].to_numpy()
            scaled = (part[features].to_numpy(dtype=float) - fits.means[fold]) / fits.scales[fold]
            beta = fits.beta[fold]
            margin = np.einsum("rk,rck->rc", scaled, beta[:, :, :-1]) + beta[:, :, -1]
            count = margin.shape[1]
            yield pd.DataFrame({"candidate": np.tile(np.arange(count, dtype="int32"), len(part)),
                                "label": np.repeat(part[label].to_numpy(dtype="int32"), count),
                                "score": (1 / (1 + np.exp(-margin))).ravel()})

    return rows.select("fold", *features, label).mapInPandas(score, "candidate int, label int, score double")


def ranking_quality(scored: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """Per candidate the ROC area and the largest threshold that reaches the recall, with recall and precision there."""
    counts = scored.groupBy("candidate", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    cum = cumulative_sums(counts, "score", ["pos", "neg"], ("candidate",))
    caught = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    alarms = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    above = cum.select("candidate", "score", "total_pos", "total_neg",
                       (F.col("neg") * (caught - F.col("pos") / 2)).alias("ordered"),
                       F.try_divide(caught.cast("double"), F.col("total_pos")).alias("recall"),
                       F.try_divide(caught.cast("double"), caught + alarms).alias("precision"))
    reaching = F.when(F.col("recall") >= min_recall, F.struct("score", "recall", "precision"))
    return above.groupBy("candidate").agg(
        F.try_divide(F.sum("ordered"), F.max(F.col("total_pos").cast("double") * F.col("total_neg"))).alias("cv_auc"),
        F.max(reaching).alias("at")).select(
        "candidate", "cv_auc", F.col("at.score").alias("threshold"), F.col("at.recall").alias("cv_recall"),
        F.col("at.precision").alias("cv_precision"))


def tune(train: DataFrame, test: DataFrame, features: list[str], label: str, row_id: str = "patient_id",
         candidates=CANDIDATES, min_recall: float = MIN_RECALL) -> DataFrame:
    """Compare all candidates on ``train`` by cross-validation and try the best one on ``test``.

    The best has the largest precision at its threshold (ties: smaller ``c``,
    then unweighted).  It is fitted again on all training rows.  Test rows have
    no part in fits, scaling, thresholds or the choice.
    """
    columns = [F.col(f).cast("double").alias(f) for f in features] + [F.col(label).cast("int").alias(label)]
    rows = train.select(fold_of(row_id).alias("fold"), *columns).persist()
    try:
        fits = fit_candidates(rows, features, label, candidates)
        quality = {r.candidate: r for r in ranking_quality(score_held_out(rows, fits, features, label), min_recall).collect()}
        able = [i for i, r in quality.items() if r.cv_precision is not None]
        best = min(able, key=lambda i: (-quality[i].cv_precision, candidates[i].c, candidates[i].balanced), default=None)
        tested = (None, None)
        if best is not None:
            all_rows = rows.withColumn("fold", F.lit(0))
            final = fit_candidates(all_rows, features, label, candidates[best:best + 1], folds=1)
            scored = score_held_out(test.select(F.lit(0).alias("fold"), *columns), final, features, label)
            hit = F.col("score") >= quality[best].threshold
            caught = F.count_if(hit & (F.col("label") == 1)).cast("double")
            tested = tuple(scored.agg(F.try_divide(caught, F.count_if(F.col("label") == 1)),
                                      F.try_divide(caught, F.count_if(hit))).first())
    finally:
        rows.unpersist()
    figures = [(c.c, c.balanced, *(quality[i][1:] if i in quality else (None,) * 4), i == best, *(tested if i == best else (None, None)))
               for i, c in enumerate(candidates)]
    return train.sparkSession.createDataFrame(
        figures, "c double, balanced boolean, cv_auc double, threshold double, cv_recall double, cv_precision double, "
                 "chosen boolean, test_recall double, test_precision double")
