"""Models fitted to ``diagnoses``. Predictive models are evaluated on the latest files."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.models import (
    age_imputation,
    coding,
    forecast,
    nowcast,
    return_risk,
    risk_factors,
    segments,
)
from caseloom.sources.tables import read_batches, read_codes, with_file_date


def disease_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutually adjusted odds ratios for age and gender per disease."""
    return risk_factors.disease_risk_factors(read_batches(spark, data_dir))


def learned_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the age for records that lack one, and for all records in the last week."""
    predictions = with_file_date(
        age_imputation.learned_age_imputation(read_batches(spark, data_dir))
    )
    return predictions.select(
        "patient_id", "age", "gender", "diagnosis_code", "file_date", "predicted_age"
    )


def senior_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each senior's probability of returning within four weeks, with the actual outcome."""
    return return_risk.senior_return_risk(read_batches(spark, data_dir))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily cases per known disease for the last week."""
    forecast_df = forecast.case_forecast(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )
    return forecast_df.select(
        "diagnosis_code", "case_date", "actual_cases", "baseline", "forecast"
    )


def nowcast_recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the last two weeks' daily cases per known disease, adjusting for reporting delay."""
    return nowcast.nowcast_recent_cases(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of six segments by age, care utilization and disease count."""
    return segments.patient_segments(read_batches(spark, data_dir))


def code_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a code for descriptions without a known code, and for all those in the last week."""
    return coding.code_from_description(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )
