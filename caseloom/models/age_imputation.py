"""Impute missing ages from patient history, diagnosis and gender instead of one global median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.demographics import GENDERS, MAX_PLAUSIBLE_AGE, is_plausible_age
from caseloom.models.holdout import make_holdout_split
from caseloom.operators.cleaning import weighted_median
from caseloom.operators.patients import build_patient_profiles
from caseloom.schema import BATCH_DATE

# Minimum sample size for using a disease's gender-specific median.
MIN_RECORDS_PER_GENDER = 50


def predict_ages(train_df: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``predicted_age`` to ``records``, learned from the plausible ages in ``train_df``.

    Uses the most specific estimate available: the patient's birth year, then the median age by
    disease and gender, the median by disease, and the global median. Birth years are used only if
    most returning patient IDs have consistent ages, and never for an ID with conflicting ages. The
    ages in ``records`` are ignored.
    """
    valid_age_df = train_df.filter(is_plausible_age(F.col("age")))
    gender = F.when(F.col("gender").isin(*GENDERS), F.col("gender")).alias("gender")
    age_counts = materialize(
        valid_age_df.groupBy("diagnosis_code", gender, "age").agg(
            F.count("*").alias("records")
        )
    )
    median_age = weighted_median("age")
    gender_medians = (
        age_counts.groupBy("diagnosis_code", "gender")
        .agg(median_age.alias("gender_median"), F.sum("records").alias("evidence"))
        .filter(F.col("evidence") >= MIN_RECORDS_PER_GENDER)
    )
    disease_medians = age_counts.groupBy("diagnosis_code").agg(
        median_age.alias("disease_median")
    )

    profiles = materialize(
        build_patient_profiles(valid_age_df).drop("records", "gender")
    )
    ids_are_reliable = profiles.filter("returned").agg(
        F.avg(F.col("consistent").cast("int")) > 0.5
    )
    reliable_profiles = profiles.filter(F.col("consistent") & ids_are_reliable.scalar())

    derived_age = F.year(BATCH_DATE) - F.col("birth_year")
    estimate = F.coalesce(
        F.when(derived_age < 0, 0).when(
            derived_age > MAX_PLAUSIBLE_AGE, MAX_PLAUSIBLE_AGE
        ),
        derived_age,
        "gender_median",
        "disease_median",
        age_counts.agg(median_age).scalar(),
    )
    return (
        records.join(
            reliable_profiles.select("patient_id", "birth_year"), "patient_id", "left"
        )
        .join(gender_medians, ["diagnosis_code", "gender"], "left")
        .join(disease_medians, "diagnosis_code", "left")
        .select(*records.columns, estimate.cast("double").alias("predicted_age"))
    )


def learned_age_imputation(records: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Predict missing ages and, for evaluation, all ages in the last ``holdout_days`` of batches."""
    is_holdout = F.col(BATCH_DATE) > make_holdout_split(records, holdout_days).cutoff
    return predict_ages(
        records.filter(~is_holdout), records.filter(is_holdout | F.col("age").isNull())
    )
