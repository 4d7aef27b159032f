"""Disease demographics across all batches: counts, age distributions and gender tests."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.demographics import (
    FEMALE,
    GENDERS,
    MALE,
    is_plausible_age,
    is_senior,
)
from caseloom.operators.analyses import add_age_group
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.grouping import count_rows, aggregate_by_keys
from caseloom.operators.ranking import top_k_per_group

# Cube dimensions, keyed by the letter that identifies each one in ``grouped_by``.
CUBE_DIMENSIONS = {"c": "diagnosis_code", "g": "gender", "a": "age_group"}

# Two-sided critical value of the standard normal distribution at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def disease_demographic_cube(cleaned_records: DataFrame) -> DataFrame:
    """Count records and distinct patients for every grouping set of code, gender and age group.

    ``grouped_by`` lists each row's dimensions, which distinguishes subtotals from real nulls. The
    built-in cube would shuffle eight copies of each record to count distinct patients. Instead,
    each patient's distinct combinations are co-located once and expanded within their partition.
    """
    dimensions = list(CUBE_DIMENSIONS.values())
    patient_combinations = count_rows(
        add_age_group(cleaned_records), ["patient_id", *dimensions], ["patient_id"]
    )
    grouping_sets = [
        "".join(letters) for letters in product(*((c, "") for c in CUBE_DIMENSIONS))
    ]
    grouped_by = F.col("grouped_by")
    masked_dimensions = {
        name: F.when(grouped_by.contains(letter), F.col(name))
        for letter, name in CUBE_DIMENSIONS.items()
    }
    return (
        patient_combinations.withColumn("grouped_by", F.explode(F.lit(grouping_sets)))
        .withColumns(masked_dimensions)
        .groupBy("patient_id", grouped_by, *dimensions)
        .agg(F.sum("records").alias("records"))
        .groupBy(grouped_by, *dimensions)
        .agg(F.sum("records").alias("records"), F.count("*").alias("patients"))
    )


def top_diseases_by_group(cleaned_records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` diseases per age group and gender, with their share of the group."""
    group_cols = ["age_group", "gender"]
    counts = (
        add_age_group(cleaned_records)
        .filter(F.col("gender").isin(*GENDERS))
        .groupBy(*group_cols, F.col("diagnosis_description").alias("disease"))
        .count()
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    share = (F.col("count") / F.col("total")).alias("share")
    return (
        top_k_per_group(counts, group_cols, k)
        .join(totals, group_cols)
        .select(*group_cols, "place", "disease", "count", share)
    )


def gender_prevalence_test(
    records: DataFrame, z_critical: float = Z_CRITICAL_VALUE
) -> DataFrame:
    """Test whether each code's share of records differs significantly between men and women.

    Uses a two-proportion z-test with pooled variance.
    """
    gender = F.col("gender")
    counts = (
        drop_null_key(records)
        .filter(F.col("diagnosis_code").isNotNull() & gender.isin(*GENDERS))
        .groupBy("diagnosis_code")
        .agg(
            F.count_if(gender == MALE).alias("male_rows"),
            F.count_if(gender == FEMALE).alias("female_rows"),
        )
    )
    totals = counts.agg(F.array(F.sum("male_rows"), F.sum("female_rows"))).scalar()
    male_count = F.col("male_rows")
    female_count = F.col("female_rows")
    male_total = F.col("totals")[0]
    female_total = F.col("totals")[1]
    male_rate = F.try_divide(male_count, male_total)
    female_rate = F.try_divide(female_count, female_total)
    pooled_rate = (male_count + female_count) / (male_total + female_total)
    inverse_sizes = F.try_divide(F.lit(1), male_total) + F.try_divide(
        F.lit(1), female_total
    )
    z_score = F.try_divide(
        male_rate - female_rate, F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_sizes)
    )
    dominant_gender = (
        F.when(z_score > z_critical, MALE)
        .when(z_score < -z_critical, FEMALE)
        .otherwise("none")
    )
    return counts.withColumn("totals", totals).select(
        *counts.columns,
        F.try_divide(male_rate, female_rate).alias("relative_rate"),
        z_score.alias("z_score"),
        dominant_gender.alias("leaning"),
    )


def age_statistics_by_disease(records: DataFrame) -> DataFrame:
    """Compute the exact quartiles, mean and standard deviation of plausible ages per code.

    Records are pre-aggregated to counts per age, so even a common disease has at most 121 rows.
    """
    age, frequency = F.col("age"), F.col("records")
    counts = (
        drop_null_key(records)
        .filter(is_plausible_age(age))
        .groupBy("diagnosis_code", age)
        .agg(F.count("*").alias("records"))
    )
    code_window = Window.partitionBy("diagnosis_code")
    mean = F.sum(age * frequency).over(code_window) / F.sum(frequency).over(code_window)
    quartiles = F.percentile(age, [0.25, 0.5, 0.75], frequency)
    variance = F.try_divide(
        F.sum(frequency * (age - F.col("mean")) ** 2), F.sum(frequency) - 1
    )
    return (
        counts.withColumn("mean", mean)
        .groupBy("diagnosis_code")
        .agg(
            F.sum(frequency).alias("records"),
            F.min(age).alias("min_age"),
            quartiles[0].alias("q1_age"),
            quartiles[1].alias("median_age"),
            quartiles[2].alias("q3_age"),
            F.max(age).alias("max_age"),
            F.max("mean").alias("mean_age"),
            F.sqrt(variance).alias("stddev_age"),
        )
    )


def disease_patient_counts(records: DataFrame) -> DataFrame:
    """Count distinct patients, seniors and returning patients (seen on multiple days) per code."""
    diagnosis_date = F.col("diagnosis_date")
    patient_diagnoses = aggregate_by_keys(
        drop_null_key(records).withColumns(
            {"records": F.lit(1), "first": diagnosis_date, "last": diagnosis_date}
        ),
        ["diagnosis_code", "patient_id"],
        ["patient_id"],
        records=F.sum,
        age=F.max,
        first=F.min,
        last=F.max,
    )
    # Attribute each patient to a single code so that the overall total counts them only once.
    code_rank = F.row_number().over(
        Window.partitionBy("patient_id").orderBy("diagnosis_code")
    )
    counts = materialize(
        patient_diagnoses.withColumn("code_no", code_rank)
        .groupBy("diagnosis_code")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("patients"),
            F.count_if(is_senior(F.col("age"))).alias("senior_patients"),
            F.count_if(F.col("first") < F.col("last")).alias("returning_patients"),
            F.count_if(F.col("code_no") == 1).alias("counted_here"),
        )
    )
    total_patients = counts.agg(F.sum("counted_here")).scalar()
    return counts.drop("counted_here").withColumn(
        "prevalence", F.col("patients") / total_patients
    )
