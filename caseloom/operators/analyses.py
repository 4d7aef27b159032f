"""Daily analyses: gender ratios, top diseases, age groups, senior flags and weekday trends.

All analyses count records, not patients. Strings are compared exactly, and null forms its own
group. Multi-batch input produces one result per batch. The optional ``weight`` argument names a
column holding the number of records that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.counting import null_if_zero, sum_where
from caseloom.functions.demographics import (
    AGE_BANDS,
    FEMALE,
    MALE,
    DEFAULT_AGE_GROUP,
    SENIOR_AGE,
    AgeBand,
    age_group,
    senior_label,
)
from caseloom.operators.ranking import (
    sort_batches,
    sort_batches_salted,
    top_k_per_group,
)
from caseloom.schema import BATCH_DATE, get_batch_keys


def _count(weight: str | None, condition: Column | None = None) -> Column:
    condition = F.lit(True) if condition is None else condition
    return sum_where(condition, weight) if weight else F.count_if(condition)


def gender_counts(
    records: DataFrame,
    male: str = MALE,
    female: str = FEMALE,
    weight: str | None = None,
) -> DataFrame:
    """Cross-tabulate record counts by diagnosis code and gender, with null for empty cells."""
    male_count, female_count = (
        _count(weight, F.col("gender") == gender) for gender in (male, female)
    )
    return records.groupBy(*get_batch_keys(records), "diagnosis_code").agg(
        null_if_zero(male_count).alias("male_rows"),
        null_if_zero(female_count).alias("female_rows"),
        null_if_zero(_count(weight) - male_count - female_count).alias("other_rows"),
    )


def gender_ratio(
    records: DataFrame,
    numerator: str = MALE,
    denominator: str = FEMALE,
    scale: int = 2,
    weight: str | None = None,
) -> DataFrame:
    """Return the male-to-female record ratio per code, or null if either count is zero."""
    ratio = F.round(F.col("male_rows") / F.col("female_rows"), scale)
    return gender_counts(records, numerator, denominator, weight).select(
        *get_batch_keys(records), "diagnosis_code", ratio.alias("ratio")
    )


def count_diseases(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the unsorted record ``count`` per diagnosis description, aliased as ``disease``."""
    disease = F.col("diagnosis_description").alias("disease")
    return records.groupBy(*get_batch_keys(records), disease).agg(
        _count(weight).alias("count")
    )


def disease_frequency(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the record count per disease, sorted by descending count."""
    return sort_batches(count_diseases(records, weight), F.desc("count"))


def top_diseases(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` diseases per batch and overall. Overall rows have a null batch date."""
    counts = count_diseases(records)
    batch_keys = get_batch_keys(records)
    if batch_keys:
        batch_and_overall = F.explode(F.array(BATCH_DATE, F.lit(None)))
        counts = (
            counts.withColumn(BATCH_DATE, batch_and_overall)
            .groupBy(BATCH_DATE, "disease")
            .agg(F.sum("count").alias("count"))
        )
    return top_k_per_group(counts, batch_keys, k).select(
        *batch_keys, "place", "disease", "count"
    )


def add_age_group(
    records: DataFrame,
    bands: Sequence[AgeBand] = AGE_BANDS,
    other: str = DEFAULT_AGE_GROUP,
) -> DataFrame:
    """Add an ``age_group`` column to ``records``."""
    return records.withColumn("age_group", age_group(F.col("age"), bands, other))


def age_distribution(
    records: DataFrame,
    bands: Sequence[AgeBand] = AGE_BANDS,
    other: str = DEFAULT_AGE_GROUP,
    weight: str | None = None,
) -> DataFrame:
    """Count records per age group and disease, sorted by age group and then descending count."""
    group_cols = [
        *get_batch_keys(records),
        "age_group",
        "diagnosis_description",
        "diagnosis_code",
    ]
    counts = (
        add_age_group(records, bands, other)
        .groupBy(*group_cols)
        .agg(_count(weight).alias("count"))
    )
    return sort_batches(counts, "age_group", F.desc("count"))


def flag_seniors(records: DataFrame, threshold: int = SENIOR_AGE) -> DataFrame:
    """Flag each record ``Y`` if the patient is a senior and ``N`` otherwise, without shuffling."""
    return records.select(
        *get_batch_keys(records),
        "patient_id",
        "age",
        "gender",
        "diagnosis_description",
        senior_label(F.col("age"), threshold).alias("senior_citizen_flag"),
    )


def sort_by_age_desc(
    flagged_records: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    return sort_batches_salted(flagged_records, F.desc("age"), tasks=num_tasks)


def senior_flag(records: DataFrame, threshold: int = SENIOR_AGE) -> DataFrame:
    """Return the output of :func:`flag_seniors`, sorted by descending age."""
    return sort_by_age_desc(flag_seniors(records, threshold))


def count_weekdays(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return the record ``count`` per description and ``dayofweek`` (1 = Sunday, 7 = Saturday)."""
    weekday = F.dayofweek("diagnosis_date").alias("dayofweek")
    return records.groupBy(*group_cols, "diagnosis_description", weekday).count()


def sort_weekday_trend(counts: DataFrame) -> DataFrame:
    return sort_batches(counts, F.desc("count"), "dayofweek")


def weekday_trend(records: DataFrame) -> DataFrame:
    """Count records per disease and weekday across all batches and weeks, most frequent first."""
    return sort_weekday_trend(count_weekdays(records))
