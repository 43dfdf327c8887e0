"""Cohort preparation: validation, complete cases, indicators, scaling."""

import pytest

from tallyho.operators import cohort
from tallyho.sources.schemas import schema_of


# Made-up patient records for these tests.
def _patient(pid, male=1, label=0, education=2, glucose=80):
    return (pid, male, 50, education, 0, 0, 0, 0, 0, 0, 200, 120.0, 80.0, 25.0, 70, glucose, label)


def test_validation_rejects_non_binary_values(spark):
    good = spark.createDataFrame([_patient(1), _patient(2, label=1)], schema_of("patient"))
    cohort.validate_binary(good)
    bad = spark.createDataFrame([_patient(1, male=2)], schema_of("patient"))
    with pytest.raises(cohort.CohortValidationError):
        cohort.validate_binary(bad)


def test_complete_cases_keep_repeats_and_count_drops(spark):
    rows = [_patient(1), _patient(2), _patient(3, glucose=None), _patient(4, education=None)]
    df = spark.createDataFrame(rows, schema_of("patient"))
    assert cohort.complete_cases(df).count() == 2
    assert cohort.count_incomplete(df) == 2


def test_one_hot_drops_lowest_level_and_keeps_nulls(spark):
    rows = [_patient(1, education=1), _patient(2, education=3), _patient(3, education=None)]
    out = {r["patient_id"]: r for r in cohort.one_hot(spark.createDataFrame(rows, schema_of("patient")),
                                                      "education").collect()}
    assert set(out[1].asDict()) == {"patient_id", "education_3"}
    assert (out[1]["education_3"], out[2]["education_3"], out[3]["education_3"]) == (0, 1, None)


def test_scaler_uses_population_deviation_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaler = cohort.fit_scaler(df, ["a", "b"])
    assert scaler.means == (2.0, 5.0) and scaler.scales == (1.0, 1.0)
    scaled = scaler.transform(df).collect()
    assert sorted(r["a"] for r in scaled) == [-1.0, 1.0] and {r["b"] for r in scaled} == {0.0}


def test_one_hot_limits_levels_only_on_request(spark):
    rows = spark.range(1005).selectExpr("id as patient_id", "id as ward")
    assert len(cohort.one_hot(rows, "ward").columns) == 1005
    with pytest.raises(ValueError, match="more than 3 levels"):
        cohort.one_hot(rows, "ward", max_levels=3)
