"""Profiling queries: the patient cohort, every domain table, and invoice duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import cohort, profiling
from tallyho.sources import Tables
from tallyho.sources.schemas import DOMAIN_TABLES


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).patient


def _measures(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "patient_id"]


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the patient cohort."""
    return profiling.table_shape(_patients(spark, root))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Type and count of present values per patient column."""
    return profiling.column_info(_patients(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and present values for every column of every domain table."""
    t = Tables(spark, root)
    parts = [profiling.column_info(t.get(name), table_name=name) for name in DOMAIN_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Patient records repeating an earlier record in every column but the id."""
    p = _patients(spark, root)
    return profiling.duplicate_count(p, _measures(p))


def invoice_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that exactly repeat an earlier line, per load day and overall (NULL day)."""
    lines = Tables(spark, root).invoice_line
    return profiling.duplicates_by(lines, F.to_date("loaded_ts"), "load_date")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of cohort measures (pairwise complete rows)."""
    p = _patients(spark, root)
    return profiling.correlation_matrix(p, _measures(p))


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Lower triangle of the correlation matrix, rounded to two places."""
    p = _patients(spark, root)
    return profiling.correlation_pairs(p, _measures(p))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Each measure's correlation with the ten-year heart-disease label, strongest first."""
    p = _patients(spark, root)
    return profiling.target_correlation(p, _measures(p), cohort.LABEL)


def boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated quartiles, whiskers and outlier counts per measure."""
    p = _patients(spark, root)
    return profiling.boxplot_stats(p, _measures(p))


def boxplot_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures from approximate quartiles, for very large cohorts."""
    p = _patients(spark, root)
    return profiling.boxplot_stats(p, _measures(p), approximate=True)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and ratio to the largest class per label value."""
    return profiling.class_balance(_patients(spark, root), cohort.LABEL)


def histogram(spark: SparkSession, root: str, column: str = cohort.LABEL, bins: int = 2) -> DataFrame:
    """Equal-width histogram of one cohort column (default: the label in two bins)."""
    return profiling.histogram(_patients(spark, root), column, bins)


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of always predicting the most common label value."""
    return profiling.majority_baseline(_patients(spark, root), cohort.LABEL)


_PATIENT_MEASURES = ["male", "age", "education", "current_smoker", "cigs_per_day", "bp_meds",
                     "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol", "sys_bp",
                     "dia_bp", "bmi", "heart_rate", "glucose", "ten_year_chd"]

TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, 17 AS n_columns FROM patient"

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_PATIENT_MEASURES)}
  FROM patient)) AS BIGINT) AS n_duplicates FROM patient
"""

INVOICE_DUPLICATE_COUNT_SQL = """
SELECT CAST(loaded_ts AS DATE) AS load_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT loaded_ts, count(*) AS n FROM invoice_line
      GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
               customer_id, country, loaded_ts)
GROUP BY GROUPING SETS ((load_date), ())
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + ("CASE WHEN var_pop(x) > 0 THEN 1.0 END" if a == b else
       "CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
       "THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END")
    + f" AS r FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM patient "
      f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    for a in _PATIENT_MEASURES for b in _PATIENT_MEASURES)

CORRELATION_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, round(CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
    f"THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END, 2) AS r "
    f"FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM patient "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    for i, a in enumerate(_PATIENT_MEASURES) for j, b in enumerate(_PATIENT_MEASURES) if i > j)

TARGET_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
    f"THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r "
    f"FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST(ten_year_chd AS DOUBLE) AS y FROM patient "
    f"WHERE {a} IS NOT NULL AND ten_year_chd IS NOT NULL)"
    for a in _PATIENT_MEASURES if a != "ten_year_chd")

BOXPLOT_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS "column", q1, median, q3,
       (SELECT min(CAST({a} AS DOUBLE)) FROM patient WHERE {a} >= q1 - 1.5 * (q3 - q1)) AS low,
       (SELECT max(CAST({a} AS DOUBLE)) FROM patient WHERE {a} <= q3 + 1.5 * (q3 - q1)) AS high,
       (SELECT CAST(count(*) AS BIGINT) FROM patient
         WHERE {a} < q1 - 1.5 * (q3 - q1) OR {a} > q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM (SELECT quantile_cont(CAST({a} AS DOUBLE), 0.25) AS q1,
                 quantile_cont(CAST({a} AS DOUBLE), 0.5) AS median,
                 quantile_cont(CAST({a} AS DOUBLE), 0.75) AS q3 FROM patient)"""
    for a in _PATIENT_MEASURES)

CLASS_BALANCE_SQL = """
SELECT ten_year_chd AS value, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER () AS share,
       count(*) / max(count(*)) OVER () AS ratio
FROM patient GROUP BY ten_year_chd
"""

HISTOGRAM_SQL = """
WITH e AS (
  SELECT CASE WHEN min(ten_year_chd) = max(ten_year_chd) THEN min(ten_year_chd) - 0.5
              ELSE min(ten_year_chd) END AS lo,
         CASE WHEN min(ten_year_chd) = max(ten_year_chd) THEN max(ten_year_chd) + 0.5
              ELSE max(ten_year_chd) END AS hi
  FROM patient WHERE ten_year_chd IS NOT NULL
),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, (hi - lo) / 2.0 AS w FROM e, range(1, 3) r(i))
SELECT bin, CAST(lo + (bin - 1) * w AS DOUBLE) AS low,
       CAST(CASE WHEN bin = 2 THEN hi ELSE lo + bin * w END AS DOUBLE) AS high,
       (SELECT CAST(count(*) AS BIGINT) FROM patient
         WHERE ten_year_chd IS NOT NULL
           AND least(floor((ten_year_chd - lo) / w) + 1, 2) = bin) AS n
FROM b
"""

MAJORITY_BASELINE_SQL = """
SELECT CAST(ten_year_chd AS INTEGER) AS class, count(*) / sum(count(*)) OVER () AS accuracy
FROM patient WHERE ten_year_chd IS NOT NULL
GROUP BY ten_year_chd ORDER BY count(*) DESC, ten_year_chd ASC LIMIT 1
"""
