"""Estimate mutually adjusted odds ratios for age and gender for each disease."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caseloom.common.scratch import materialize
from caseloom.functions.demographics import (
    GENDERS,
    MALE,
    MAX_PLAUSIBLE_AGE,
    is_plausible_age,
)
from caseloom.models.logistic import fit_logistic
from caseloom.operators.cleaning import drop_null_key

# The reference level for the base odds is a woman of this age.
BASE_AGE = 50
AGES = np.arange(MAX_PLAUSIBLE_AGE + 1)
ESTIMATE_COLUMNS = ("base_odds", "odds_ratio_decade", "odds_ratio_male")
RESULT_SCHEMA = pa.schema(
    {"diagnosis_code": pa.string(), "cases": pa.int64()}
    | dict.fromkeys(ESTIMATE_COLUMNS, pa.float64())
)


def disease_risk_factors(records: DataFrame, min_per_gender: int = 20) -> DataFrame:
    """Fit a one-vs-rest logistic regression per code on age in decades and a male indicator.

    Estimates are null when age or gender separates the code from the other records, because the
    likelihood then has no unique finite maximum. Each code is fitted on the executors from its
    counts for the 242 combinations of age and gender.
    """
    counts_df = materialize(
        drop_null_key(records)
        .where(F.col("diagnosis_code").isNotNull() & F.col("gender").isin(*GENDERS))
        .where(is_plausible_age(F.col("age")))
        .groupBy(
            "diagnosis_code", (F.col("gender") == MALE).cast("int").alias("male"), "age"
        )
        .agg(F.count("*").alias("records"))
    )
    totals = _build_count_matrix(
        counts_df.groupBy("male", "age")
        .agg(F.sum("records").alias("records"))
        .toArrow()
    )

    def fit_disease(code_counts: pa.Table) -> pa.Table:
        cases = _build_count_matrix(code_counts)
        row = {
            "diagnosis_code": code_counts["diagnosis_code"][0].as_py(),
            "cases": int(cases.sum()),
        }
        if _mle_exists(cases, totals):
            row |= zip(ESTIMATE_COLUMNS, np.exp(_fit_risk_model(cases, totals)))
        return pa.Table.from_pylist([row], RESULT_SCHEMA)

    code_window = Window.partitionBy("diagnosis_code")
    male_count = F.sum(F.col("records") * F.col("male")).over(code_window)
    return (
        counts_df.withColumn(
            "fewest",
            F.least(male_count, F.sum("records").over(code_window) - male_count),
        )
        .where(F.col("fewest") >= max(min_per_gender, 1))
        .groupBy("diagnosis_code")
        .applyInArrow(fit_disease, from_arrow_schema(RESULT_SCHEMA))
    )


def _build_count_matrix(counts: pa.Table) -> np.ndarray:
    """Pivot counts into a matrix with one row per gender (female, male) and one column per age."""
    matrix = np.zeros((2, len(AGES)))
    matrix[counts["male"].to_numpy(), counts["age"].to_numpy()] = counts[
        "records"
    ].to_numpy()
    return matrix


def _mle_exists(cases: np.ndarray, totals: np.ndarray) -> bool:
    """Check that age and gender cause no complete or quasi-complete separation of the cases."""
    has_younger_case = has_older_case = False
    for gender_cases, gender_totals in zip(cases, totals):
        case_ages = AGES[gender_cases > 0]
        control_ages = AGES[gender_totals > gender_cases]
        if not control_ages.size:
            return False
        has_younger_case |= case_ages.min() < control_ages.max()
        has_older_case |= case_ages.max() > control_ages.min()
    return has_younger_case and has_older_case


def _fit_risk_model(cases: np.ndarray, totals: np.ndarray) -> np.ndarray:
    male, age = np.nonzero(totals)
    features = np.column_stack([np.ones(len(age)), (age - BASE_AGE) / 10, male])
    initial_coefs = np.array([np.log(cases.sum() / (totals.sum() - cases.sum())), 0, 0])
    return fit_logistic(features, cases[male, age], totals[male, age], initial_coefs)
