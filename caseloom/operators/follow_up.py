"""Patient follow-up analyses: time to return and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import week_start
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.patients import filter_complete_diagnoses
from caseloom.operators.span import get_batch_date_range
from caseloom.schema import BATCH_DATE


def time_to_return(records: DataFrame) -> DataFrame:
    """Estimate the share of each code's patients who return for that code within ``days`` days.

    Recent patients have had little time to return, so a raw share would be biased low. This uses
    the Kaplan-Meier estimator, with patients right-censored (no longer ``at_risk``) after the
    latest batch date. There is one row per duration with an observed return. Visits dated before
    the first batch or after their own batch date are ignored.
    """
    first_batch_date, last_batch_date = get_batch_date_range(records)
    visit_date = F.col("diagnosis_date")
    visits = (
        filter_complete_diagnoses(records)
        .filter(visit_date.between(first_batch_date, F.col(BATCH_DATE)))
        .select("patient_id", "diagnosis_code", visit_date)
        .distinct()
    )
    visit_window = Window.partitionBy("patient_id", "diagnosis_code").orderBy(
        visit_date
    )
    duration_counts = (
        visits.withColumns(
            {
                "visit_no": F.row_number().over(visit_window),
                "back_on": F.lead(visit_date).over(visit_window),
            }
        )
        .filter(F.col("visit_no") == 1)
        .groupBy(
            "diagnosis_code",
            F.datediff(F.coalesce("back_on", last_batch_date), visit_date).alias(
                "days"
            ),
        )
        .agg(F.count("*").alias("patients"), F.count("back_on").alias("returned"))
    )
    code_window = Window.partitionBy("diagnosis_code")
    survival_prob = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        code_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("patients").over(code_window.orderBy(F.desc("days")))
        )
        .filter(F.col("returned") > 0)
        .select("diagnosis_code", "days", "at_risk", "returned")
        .withColumn("share_returned", 1 - survival_prob)
    )


def patient_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention, with patients assigned to cohorts by their first batch week."""
    week = F.col("week")
    patient_weeks = (
        drop_null_key(records)
        .select("patient_id", week_start(F.col(BATCH_DATE)).alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff(week, "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        patient_weeks.withColumn(
            "cohort_week", F.min(week).over(Window.partitionBy("patient_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("patients"))
        .withColumn(
            "cohort_size", F.max("patients").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("patients") / F.col("cohort_size"))
    )
