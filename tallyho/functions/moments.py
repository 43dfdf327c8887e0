"""Per-partition moment matrices combined across partitions.

Statistics over every pair of k columns (pairwise-complete correlations, the
logistic-regression Hessian) need O(k^2) sums.  Expressed as O(k^2) separate
SQL aggregates they make a very wide hash aggregation whose code generation
dominates the run time.  Here each partition computes its k x k matrices with
NumPy inside ``mapInPandas`` (Arrow batches, no per-row Python) and emits them
as (index, value) rows; Spark sums the rows per index, combining map-side, so
only the O(k^2) totals reach the driver however many partitions there are.

The per-partition functions use only NumPy and pandas, so Python workers do
not need this package installed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "i int, v double"


def sums_by_index(partials: DataFrame, size: int) -> np.ndarray:
    """Sum (index, value) rows per index into a dense vector of ``size``."""
    out = np.zeros(size)
    for row in partials.groupBy("i").agg(F.sum("v").alias("v")).collect():
        out[row["i"]] = row["v"]
    return out


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete sums for every ordered pair (a, b) of ``cols``.

    Returns k x k matrices: ``n`` (rows where both are present), ``sx`` and
    ``sxx`` (sums of a and a^2 over those rows) and ``sxy``, all of values
    centred on each column's overall mean (one small aggregate first), which
    keeps the later variance arithmetic free of cancellation.  NaN counts as
    missing.  Correlations are unchanged by the centring.
    """
    k = len(cols)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(k)]
    means_row = data.agg(*[F.avg(F.when(~F.isnan(n), F.col(n))).alias(n) for n in names]).first()
    centre = np.array([means_row[n] if means_row[n] is not None else 0.0 for n in names])

    def partial(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf[names].astype("float64").to_numpy()
            present = ~np.isnan(x)
            x0 = np.where(present, x - centre, 0.0)
            m = present.astype(np.float64)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        flat = np.concatenate([n.ravel(), sx.ravel(), sxx.ravel(), sxy.ravel()])
        nz = np.nonzero(flat)[0]
        yield pd.DataFrame({"i": nz.astype("int32"), "v": flat[nz]})

    total = sums_by_index(data.mapInPandas(partial, PARTIAL_SCHEMA), 4 * k * k)
    n, sx, sxx, sxy = (total[j * k * k:(j + 1) * k * k].reshape(k, k) for j in range(4))
    return {"n": n, "sx": sx, "sxx": sxx, "sxy": sxy}


def pearson_from_moments(m: dict[str, np.ndarray]) -> np.ndarray:
    """k x k Pearson r (NaN for fewer than two rows or zero variance)."""
    n, sx, sxx, sxy = m["n"], m["sx"], m["sxx"], m["sxy"]
    sy, syy = sx.T, sxx.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        scale_x = np.abs(sxx) + 1e-300
        scale_y = np.abs(syy) + 1e-300
        ok = (n >= 2) & (vx > 1e-12 * scale_x) & (vy > 1e-12 * scale_y)
        r = np.where(ok, cov / np.sqrt(np.where(ok, vx * vy, 1.0)), np.nan)
    return np.clip(r, -1.0, 1.0)


def logistic_step_moments(df: DataFrame, features: list[str], label: str, beta: np.ndarray,
                          fit_intercept: bool):
    """Gradient, Hessian, log-likelihood, row count and label sum at ``beta``."""
    k = len(features) + (1 if fit_intercept else 0)
    coef = np.asarray(beta, dtype=np.float64)
    size = k + k * k + 3

    def partial(batches):
        g = np.zeros(k)
        h = np.zeros((k, k))
        ll = 0.0
        n = 0
        ysum = 0.0
        for pdf in batches:
            x = pdf[features].astype("float64").to_numpy()
            if fit_intercept:
                x = np.hstack([x, np.ones((len(x), 1))])
            y = pdf[label].astype("float64").to_numpy()
            m = x @ coef
            p = 1.0 / (1.0 + np.exp(-m))
            g += x.T @ (y - p)
            h += (x * (p * (1.0 - p))[:, None]).T @ x
            ll += float(np.sum(y * m - np.logaddexp(0.0, m)))
            n += len(y)
            ysum += float(y.sum())
        flat = np.concatenate([g, h.ravel(), [ll, float(n), ysum]])
        yield pd.DataFrame({"i": np.arange(size, dtype="int32"), "v": flat})

    total = sums_by_index(df.select(*features, label).mapInPandas(partial, PARTIAL_SCHEMA), size)
    g = total[:k]
    h = total[k:k + k * k].reshape(k, k)
    ll, n, ysum = total[k + k * k:]
    return g, h, float(ll), int(round(n)), float(ysum)
