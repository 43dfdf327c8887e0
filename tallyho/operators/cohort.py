"""Patient-cohort preparation: validation, complete cases, log features,
indicators, a seeded split and standardisation.

Everything here is column arithmetic or a single aggregation; fitted
parameters (levels, means, deviations) are a few numbers per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = ["male", "age", "education", "current_smoker", "cigs_per_day", "bp_meds",
                 "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol", "sys_bp", "dia_bp",
                 "bmi", "heart_rate", "glucose", "ten_year_chd"]
BINARY_COLUMNS = ["male", "current_smoker", "bp_meds", "prevalent_stroke", "prevalent_hyp",
                  "diabetes", "ten_year_chd"]
LOG_SOURCES = ["age", "cigs_per_day", "tot_chol", "sys_bp", "dia_bp", "bmi", "heart_rate", "glucose"]
LABEL = "ten_year_chd"

# The fourteen inputs of the penalised model, in model order.
MODEL_FEATURES = ["male", "age_log", "current_smoker", "cigs_per_day_log", "bp_meds",
                  "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol_log", "sys_bp_log",
                  "dia_bp_log", "bmi_log", "heart_rate_log", "glucose_log"]
# The fifteen inputs of the inference model: the same plus education, unscaled.
INFERENCE_FEATURES = ["male", "age_log", "education", "current_smoker", "cigs_per_day_log",
                      "bp_meds", "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol_log",
                      "sys_bp_log", "dia_bp_log", "bmi_log", "heart_rate_log", "glucose_log"]


class CohortValidationError(ValueError):
    """Raised when a binary column or the label holds a value other than 0 or 1."""


def validate_binary(df: DataFrame, cols: list[str] = BINARY_COLUMNS) -> None:
    """Fail when any binary column holds a non-NULL value other than 0 or 1 (one pass)."""
    bad = df.agg(*[F.count(F.when(F.col(c).isNotNull() & ~F.col(c).isin(0, 1), 1)).alias(c)
                   for c in cols]).first()
    offenders = {c: bad[c] for c in cols if bad[c]}
    if offenders:
        raise CohortValidationError(f"non-binary values in {offenders}")


def complete_cases(df: DataFrame, cols: list[str] = MODEL_COLUMNS) -> DataFrame:
    """Rows whose model columns are all present; nothing is imputed."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def count_incomplete(df: DataFrame, cols: list[str] = MODEL_COLUMNS) -> int:
    """Number of rows that :func:`complete_cases` drops."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond).count()


def log_columns(cols: list[str] = LOG_SOURCES) -> list[Column]:
    """``<c>_log = ln(1 + c)``: 0 maps to 0 and NULL stays NULL."""
    return [F.log1p(F.col(c).cast("double")).alias(f"{c}_log") for c in cols]


def with_log_features(df: DataFrame, cols: list[str] = LOG_SOURCES) -> DataFrame:
    return df.select("*", *log_columns(cols))


def one_hot(df: DataFrame, col: str, id_col: str = "patient_id", max_levels: int | None = None) -> DataFrame:
    """Indicator columns ``<col>_<v>`` for every non-NULL level but the smallest.

    Levels are read with one distinct aggregation; all indicators are NULL
    where the value is NULL.  With ``max_levels``, a column of more levels is
    an error.
    """
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col)
    levels = [r[0] for r in (distinct if max_levels is None else distinct.limit(max_levels + 1)).collect()]
    if max_levels is not None and len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    names = [f"{col}_{v}" for v in levels[1:]]
    clash = set(names) & set(df.columns)
    if clash:
        raise ValueError(f"indicator names already used: {sorted(clash)}")
    ind = [F.when(F.col(col).isNull(), F.lit(None)).otherwise((F.col(col) == v).cast("int"))
           .cast("int").alias(n) for v, n in zip(levels[1:], names)]
    return df.select(id_col, *ind)


HASH_DIGITS = 15


def train_test_split(df: DataFrame, id_col: str = "patient_id", test_size: float = 0.2,
                     seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of the id.

    The row is test when the first 15 hex digits of md5("<seed>:<id>"), read
    as a fraction of 16^15, fall below ``test_size``.  A row's side depends
    only on its id and the seed, so reruns, row order and partitioning never
    move it, and no shuffle or sort is needed.
    """
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col).cast("string")))
    h = F.conv(F.substring(digest, 1, HASH_DIGITS), 16, 10).cast("decimal(20,0)")
    cut = F.lit(int(round(test_size * 16 ** HASH_DIGITS))).cast("decimal(20,0)")
    return df.withColumn("split", F.when(h < cut, "test").otherwise("train"))


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population deviation (1 where the deviation is 0)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self) -> list[Column]:
        return [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f)
                for f, m, s in zip(self.features, self.means, self.scales)]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or [c for c in df.columns if c not in self.features]
        return df.select(*keep, *self.columns())


def fit_scaler(df: DataFrame, features: list[str]) -> Scaler:
    """Means and population deviations of ``features`` over ``df`` in one aggregation."""
    row = df.agg(*[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
                 *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}")
                   for i, f in enumerate(features)]).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0
                  for i in range(len(features)))
    scales = tuple(float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(features)))
    return Scaler(tuple(features), means, scales)

