"""Patient-level queries over ``diagnoses``."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import disclosure, follow_up, linkage, patients
from caseloom.operators.cleaning import clean_records
from caseloom.sources.tables import read_batches, read_codes, with_file_date


def patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs whose records have conflicting gender or age values."""
    return patients.patient_conflicts(read_batches(spark, data_dir))


def impute_age_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages from the patient's own records, falling back to the batch median."""
    return with_file_date(
        patients.impute_age_from_history(read_batches(spark, data_dir))
    )


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient ID to the person it most likely belongs to (record linkage)."""
    return linkage.link_duplicate_patients(read_batches(spark, data_dir))


def senior_follow_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List seniors not seen for more than 30 days, with their latest diagnosis."""
    return patients.senior_follow_up_list(read_batches(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's visits for the same disease into care episodes."""
    return patients.care_episodes(read_batches(spark, data_dir))


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to a return visit for the same disease, accounting for right censoring."""
    return follow_up.time_to_return(read_batches(spark, data_dir))


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate in each later week for each weekly cohort of new patients."""
    return follow_up.patient_cohort_retention(read_batches(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's records that are identifiable by age, gender and disease alone."""
    return disclosure.reidentification_risk(
        clean_records(read_batches(spark, data_dir))
    )


def publishable_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per disease and age group, with small-cell suppression to protect patients."""
    cleaned_df = clean_records(read_batches(spark, data_dir))
    return disclosure.publishable_age_counts(cleaned_df, read_codes(spark, data_dir))
