"""Patient-level aggregations.

Placeholder ids hold a large share of all records. To limit skew, every operator here pre-aggregates
the records to a patient's distinct days or codes before grouping by patient alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.demographics import (
    FEMALE,
    MALE,
    SENIOR_AGE,
    birth_year,
    is_plausible_age,
)
from caseloom.operators.cleaning import compute_batch_medians, drop_null_key
from caseloom.operators.grouping import count_rows, aggregate_by_keys
from caseloom.operators.layout import join_by_day
from caseloom.operators.span import get_batch_date_range
from caseloom.schema import BATCH_DATE


def filter_complete_diagnoses(records: DataFrame) -> DataFrame:
    """Keep records with a non-null patient id, diagnosis code and diagnosis date."""
    return records.filter(
        F.col("patient_id").isNotNull()
        & F.col("diagnosis_code").isNotNull()
        & F.col("diagnosis_date").isNotNull()
    )


def patient_conflicts(records: DataFrame) -> DataFrame:
    """Return ids recorded as both male and female, or with birth years more than a year apart."""
    est_birth_year = birth_year(F.col("age"), F.col(BATCH_DATE))
    patients = (
        drop_null_key(records)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("gender") == MALE).alias("male_rows"),
            F.count_if(F.col("gender") == FEMALE).alias("female_rows"),
            F.min(est_birth_year).alias("min_birth_year"),
            F.max(est_birth_year).alias("max_birth_year"),
        )
    )
    gender_conflict = (F.col("male_rows") > 0) & (F.col("female_rows") > 0)
    age_conflict = F.col("max_birth_year") - F.col("min_birth_year") > 1
    conflict_type = (
        F.when(gender_conflict & age_conflict, "both")
        .when(gender_conflict, "gender")
        .otherwise("age")
    )
    return patients.filter(gender_conflict | age_conflict).withColumn(
        "conflict", conflict_type
    )


def build_patient_profiles(records: DataFrame) -> DataFrame:
    """Build a demographic profile for each id by majority vote over its records.

    ``birth_year`` is the year best supported by the id's plausible ages. The id is ``consistent``
    if more than half of them agree with it to within a year, which rules out shared placeholders.
    ``gender`` is null on a tie. ``returned`` is true if ages came from more than one file.
    """
    age = F.col("age")
    gender = F.col("gender")
    batch_date = F.col(BATCH_DATE)
    est_birth_year = F.when(
        is_plausible_age(age), birth_year(age, batch_date).cast("int")
    )
    derived_cols = {
        "birth_year": est_birth_year,
        "records": F.lit(1),
        "male_lead": F.when(gender == MALE, 1).when(gender == FEMALE, -1).otherwise(0),
        "first_day": batch_date,
        "last_day": batch_date,
    }
    birth_year_stats = aggregate_by_keys(
        drop_null_key(records).withColumns(derived_cols),
        ["patient_id", "birth_year"],
        ["patient_id"],
        records=F.sum,
        male_lead=F.sum,
        first_day=F.min,
        last_day=F.max,
    )
    age_count = F.when(F.col("birth_year").isNotNull(), F.col("records"))
    patient_window = Window.partitionBy("patient_id")
    support = F.sum(age_count).over(
        patient_window.orderBy("birth_year").rangeBetween(-1, 1)
    )
    support_window = patient_window.orderBy(
        F.desc("agreeing"), F.desc(age_count), F.desc("birth_year")
    )
    scored_years = birth_year_stats.withColumn("agreeing", support).withColumn(
        "likeliest_year", F.first("birth_year").over(support_window)
    )
    male_margin = F.sum("male_lead")
    first_age_date, last_age_date = (
        F.when(age_count.isNotNull(), F.col(c)) for c in ("first_day", "last_day")
    )
    return scored_years.groupBy("patient_id").agg(
        F.sum("records").alias("records"),
        F.when(male_margin > 0, MALE).when(male_margin < 0, FEMALE).alias("gender"),
        F.max("likeliest_year").alias("birth_year"),
        F.coalesce(F.max("agreeing") * 2 > F.sum(age_count), F.lit(True)).alias(
            "consistent"
        ),
        F.coalesce(F.min(first_age_date) < F.max(last_age_date), F.lit(False)).alias(
            "returned"
        ),
    )


def impute_age_from_history(records: DataFrame) -> DataFrame:
    """Return ``filled_age`` and ``fill_source`` for each record with a patient id but no age.

    Forward-fill the patient's highest age from their latest file that has one, up to and including
    the record's own file. Fall back to the batch median, or leave the age null if there is none.
    """
    valid_records = drop_null_key(records)
    keys = ["patient_id", BATCH_DATE]
    daily_ages = valid_records.groupBy(*keys).agg(
        F.max("age").alias("age"), F.bool_or(F.col("age").isNull()).alias("needs_age")
    )
    history_window = (
        Window.partitionBy("patient_id")
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_known_ages = materialize(
        daily_ages.withColumn(
            "own_age", F.last("age", ignorenulls=True).over(history_window)
        )
        .filter(F.col("needs_age") & F.col("own_age").isNotNull())
        .select(*keys, "own_age")
    )
    fill_source = (
        F.when(F.col("own_age").isNotNull(), "patient")
        .when(F.col("median").isNotNull(), "median")
        .otherwise("none")
    )
    return (
        valid_records.filter(F.col("age").isNull())
        .join(last_known_ages, keys, "left")
        .transform(join_by_day, compute_batch_medians(valid_records))
        .select(
            "patient_id",
            "diagnosis_code",
            BATCH_DATE,
            F.coalesce("own_age", "median").alias("filled_age"),
            fill_source.alias("fill_source"),
        )
    )


def senior_follow_up_list(
    records: DataFrame, max_absence: int = 30, senior_age: int = SENIOR_AGE
) -> DataFrame:
    """Return seniors last seen more than ``max_absence`` days before the latest batch.

    Each row includes the diagnosis codes of the last visit. Records dated after their own batch
    do not count as visits.
    """
    _, as_of_date = get_batch_date_range(records)
    visits = drop_null_key(records).filter(F.col("diagnosis_date") <= F.col(BATCH_DATE))
    keys = ["patient_id", "diagnosis_date", "diagnosis_code"]
    visit_date = F.col("diagnosis_date")
    is_last_visit = visit_date == F.col("last_visit")
    last_codes = F.collect_list(F.when(is_last_visit, F.col("diagnosis_code")))
    window = Window.partitionBy("patient_id")
    return (
        aggregate_by_keys(visits, keys, ["patient_id"], age=F.max)
        .withColumns(
            {
                "age": F.max("age").over(window),
                "last_visit": F.max(visit_date).over(window),
            }
        )
        .withColumn("days_since", F.datediff(as_of_date, "last_visit"))
        .filter((F.col("age") >= senior_age) & (F.col("days_since") > max_absence))
        .groupBy("patient_id", "age", "last_visit", "days_since")
        .agg(
            F.count_distinct(visit_date).alias("visit_days"),
            F.array_join(F.array_sort(last_codes), ",").alias("last_codes"),
        )
    )


def care_episodes(records: DataFrame, max_gap: int = 14) -> DataFrame:
    """Sessionize visits per patient and disease into episodes, split at gaps > ``max_gap`` days."""
    keys = ["patient_id", "diagnosis_code"]
    visit_date = F.col("diagnosis_date")
    visits = count_rows(
        filter_complete_diagnoses(records), [*keys, "diagnosis_date"], keys
    )
    visit_window = Window.partitionBy(*keys).orderBy(visit_date)
    running_window = visit_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        visits.withColumn(
            "gap", F.datediff(visit_date, F.lag(visit_date).over(visit_window))
        )
        .withColumn(
            "episode_no",
            (F.count_if(F.col("gap") > max_gap).over(running_window) + 1).cast("int"),
        )
        .groupBy(*keys, "episode_no")
        .agg(
            F.min(visit_date).alias("start_date"),
            F.max(visit_date).alias("end_date"),
            F.count("*").alias("visit_days"),
            F.sum("records").alias("records"),
        )
    )
