"""Logistic regression fitted with Newton's method over Spark aggregates.

Each Newton step is **one** distributed pass: every partition computes its
gradient (k sums), Hessian (k x k) and log-likelihood with NumPy over Arrow
batches, and the per-partition partials are summed.  Only those O(k^2)
numbers per partition reach the driver, where a k x k linear system is
solved.  The row data never leaves the executors,
so the fit scales with the cluster; the cost is one pass per step (typically
5 to 10 steps).  The feature table is persisted for the duration of the fit.

Two uses:

* penalised fit: minimise ``0.5 * |beta|^2 + C * sum(log-loss)`` with the
  intercept penalised like the weights;
* unpenalised fit for inference, with Wald standard errors from the inverse
  information matrix and a likelihood-ratio test against a constant model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.moments import logistic_step_moments
from tallyho.operators.cohort import Scaler

Z_975 = 1.959964
SEPARATION_STEPS = 30


class FitError(RuntimeError):
    """The optimum does not exist (separation, collinearity) or was not reached."""


@dataclass(frozen=True)
class LogisticModel:
    features: tuple[str, ...]
    coef: tuple[float, ...]
    intercept: float | None
    n: int
    log_likelihood: float
    label_mean: float
    information: tuple[tuple[float, ...], ...]
    iterations: int
    scaler: Scaler | None = None

    def margin(self) -> Column:
        """Linear predictor as a Column over the raw (unscaled) feature columns."""
        terms = []
        for i, (f, w) in enumerate(zip(self.features, self.coef)):
            x = F.col(f).cast("double")
            if self.scaler is not None:
                x = (x - F.lit(self.scaler.means[i])) / F.lit(self.scaler.scales[i])
            terms.append(F.lit(w) * x)
        m = F.lit(self.intercept if self.intercept is not None else 0.0)
        for t in terms:
            m = m + t
        return m

    def probability(self) -> Column:
        """Probability of class 1 as a Column over the raw feature columns."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def newton_fit(df: DataFrame, features: list[str], label: str, fit_intercept: bool,
               penalty: float = 0.0, c: float = 1.0, max_iter: int = 100, tol: float = 1e-10,
               scaler: Scaler | None = None) -> LogisticModel:
    """Fit by Newton's method; ``penalty`` > 0 adds ``0.5 * penalty * |beta|^2``
    (intercept included) to ``C`` times the negative log-likelihood.

    ``df`` holds the feature columns (already scaled when ``scaler`` is given,
    the scaler is only recorded in the model).  Raises :class:`FitError` when
    no finite optimum is reached.
    """
    k = len(features) + (1 if fit_intercept else 0)
    stored = df.select(*[F.col(f).cast("double").alias(f) for f in features],
                       F.col(label).cast("double").alias(label)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Without a penalty a feature's unit only scales its coefficient.  The fit runs on
        # features of size one, so that its checks mean the same in any unit.
        size = np.ones(k)
        if penalty == 0.0:
            squares = stored.agg(*[F.avg(F.col(f) * F.col(f)).alias(f) for f in features]).first()
            size[:len(features)] = [math.sqrt(s) if s else 1.0 for s in squares]
        data = stored.select(*[(F.col(f) / F.lit(float(s))).alias(f) for f, s in zip(features, size)], label)
        beta = np.zeros(k)
        pen = np.eye(k) * penalty

        def objective(ll, b):
            return -c * ll + 0.5 * float(b @ pen @ b)

        g, h, ll, n, ysum = logistic_step_moments(data, features, label, beta, fit_intercept)
        if n == 0:
            raise FitError("no rows to fit")
        f_cur = objective(ll, beta)
        converged = False
        it = 0
        # A well-posed logistic fit converges in a handful of Newton steps; an
        # unpenalised fit still moving after ``SEPARATION_STEPS`` is diverging
        # towards an infinite coefficient (separated data).
        limit = max_iter if penalty > 0 else min(max_iter, SEPARATION_STEPS)
        for it in range(1, limit + 1):
            hess = c * h + pen
            grad = c * g - pen @ beta
            try:
                delta = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError as exc:
                raise FitError("singular information matrix: collinear or separated data") from exc
            step = 1.0
            while True:
                cand = beta + step * delta
                g2, h2, ll2, _, _ = logistic_step_moments(data, features, label, cand,
                                                          fit_intercept)
                f_new = objective(ll2, cand)
                if f_new <= f_cur + 1e-12 * max(1.0, abs(f_cur)) or step < 1e-8:
                    break
                step /= 2
            beta, g, h, ll, f_prev, f_cur = cand, g2, h2, ll2, f_cur, f_new
            if np.max(np.abs(step * delta)) < tol or abs(f_prev - f_cur) < 1e-15 * max(1.0, abs(f_cur)):
                converged = True
                break
        if not converged or not np.all(np.isfinite(beta)):
            if penalty == 0.0:
                raise FitError("the maximum-likelihood optimum does not exist "
                               f"(no convergence after {limit} Newton steps: separated data)")
            raise FitError(f"no convergence after {limit} Newton steps")
        if penalty == 0.0:
            if np.linalg.cond(h) > 1e12 or np.max(np.abs(beta)) > 1e4:
                raise FitError("the maximum-likelihood optimum does not exist (separation)")
        beta, h = beta / size, h * np.outer(size, size)
        weights = tuple(float(b) for b in beta[:len(features)])
        intercept = float(beta[-1]) if fit_intercept else None
        return LogisticModel(tuple(features), weights, intercept, n, ll, ysum / n,
                             tuple(tuple(float(v) for v in r) for r in h), it, scaler)
    finally:
        stored.unpersist()


def fit_penalised(df: DataFrame, features: list[str], label: str, scaler: Scaler,
                  c: float = 1.0) -> LogisticModel:
    """L2-penalised fit on scaled features, intercept penalised too (weight 1, loss weight C)."""
    scaled = scaler.transform(df.select(*features, label), keep=[label])
    return newton_fit(scaled, features, label, fit_intercept=True, penalty=1.0, c=c,
                      scaler=scaler)


def fit_unpenalised(df: DataFrame, features: list[str], label: str,
                    fit_intercept: bool = False) -> LogisticModel:
    """Maximum-likelihood fit on unscaled features (no intercept by default), for inference."""
    return newton_fit(df, features, label, fit_intercept=fit_intercept, penalty=0.0)


def _normal_sf2(z: float) -> float:
    """Two-sided standard normal tail probability."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    cc = 1 / tiny
    d = 1 / b
    hh = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        cc = b + an / cc
        cc = tiny if abs(cc) < tiny else cc
        d = 1 / d
        delta = d * cc
        hh *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * hh


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-squared distribution."""
    return _gamma_q(dof / 2.0, x / 2.0)


def inference_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """feature, coef, std_err, z, p, ci_low, ci_high from the inverse information matrix."""
    cov = np.linalg.inv(np.array(model.information))
    rows = []
    terms = list(model.features) + (["intercept"] if model.intercept is not None else [])
    coefs = list(model.coef) + ([model.intercept] if model.intercept is not None else [])
    for i, (f, b) in enumerate(zip(terms, coefs)):
        se = math.sqrt(cov[i, i])
        z = b / se
        rows.append((f, b, se, z, _normal_sf2(z), b - Z_975 * se, b + Z_975 * se))
    return spark.createDataFrame(
        rows, "feature string, coef double, std_err double, z double, p double, "
              "ci_low double, ci_high double")


def fit_summary(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """n, degrees of freedom, log-likelihoods, pseudo R^2 and the likelihood-ratio test."""
    k = len(model.coef) + (1 if model.intercept is not None else 0)
    ybar = model.label_mean
    ll_null = 0.0
    if 0 < ybar < 1:
        ll_null = model.n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar))
    df_model = k - 1
    llr = 2 * (model.log_likelihood - ll_null)
    pseudo = 1 - model.log_likelihood / ll_null if ll_null else float("nan")
    row = (model.n, df_model, model.n - k, model.log_likelihood, ll_null, pseudo, llr,
           chi2_sf(llr, df_model))
    return spark.createDataFrame(
        [row], "n bigint, df_model int, df_resid bigint, ll double, ll_null double, "
               "pseudo_r2 double, llr double, llr_p double")


def coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """term, coef, mean, scale: the intercept (no scaling) then each feature."""
    rows = [("intercept", model.intercept, None, None)]
    for i, f in enumerate(model.features):
        m = model.scaler.means[i] if model.scaler else None
        s = model.scaler.scales[i] if model.scaler else None
        rows.append((f, model.coef[i], m, s))
    return spark.createDataFrame(rows, "term string, coef double, mean double, scale double")
