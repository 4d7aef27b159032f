"""Fast approximate queries over ``diagnoses`` with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import estimates
from caseloom.operators.layout import cluster_summaries
from caseloom.sources.store import open_store
from caseloom.sources.tables import read_batches


def approx_patients_per_disease(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per day and disease, and estimate distinct patients from the sketches alone."""
    sketches = open_store(spark, output).table("patient_sketches")
    sketches.append(
        cluster_summaries(
            estimates.build_patient_sketches(read_batches(spark, data_dir))
        )
    )
    return estimates.estimate_monthly_patients(sketches.read())


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct patients and seniors over trailing 7- and 28-day windows."""
    return estimates.estimate_rolling_patients(read_batches(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quantiles per disease, by week and overall."""
    return estimates.weekly_age_quantiles(read_batches(spark, data_dir))


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs that account for at least 0.1% of all records."""
    return estimates.find_frequent_patients(read_batches(spark, data_dir))
