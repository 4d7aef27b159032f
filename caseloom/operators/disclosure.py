"""Statistical disclosure control: re-identification risk and small-cell suppression."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseloom.functions.counting import sum_where
from caseloom.functions.demographics import age_group
from caseloom.operators.analyses import add_age_group
from caseloom.operators.grouping import count_rows
from caseloom.schema import get_batch_keys

# Groups with fewer patients than this carry a risk of re-identification.
MIN_GROUP_SIZE = 5


def reidentification_risk(
    cleaned_records: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count the records per batch that are re-identifiable from age, gender and disease alone.

    Each batch has one row for exact ages, as used in the senior flag table, and one for age groups,
    to show the benefit of generalizing ages. ``mean_risk`` is the probability of picking the right
    patient among those with the same quasi-identifiers.
    """
    group_cols = [*get_batch_keys(cleaned_records), "age_detail"]
    age_by_granularity = F.create_map(
        F.lit("year"),
        F.col("age").cast("string"),
        F.lit("group"),
        age_group(F.col("age")),
    )
    patient_count = F.col("patients")
    quasi_identifiers = ["gender", "diagnosis_description"]
    patient_keys = [*get_batch_keys(cleaned_records), "patient_id"]
    return (
        count_rows(
            cleaned_records, [*patient_keys, "age", *quasi_identifiers], patient_keys
        )
        .select("*", F.explode(age_by_granularity).alias("age_detail", "shown_age"))
        .groupBy(*group_cols, "shown_age", *quasi_identifiers, "patient_id")
        .agg(F.sum("records").alias("records"))
        .groupBy(*group_cols, "shown_age", *quasi_identifiers)
        .agg(F.sum("records").alias("records"), F.count("patient_id").alias("patients"))
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            sum_where(patient_count == 1).alias("unique_records"),
            sum_where(patient_count < min_group_size).alias("small_group_records"),
            (F.sum(F.col("records") / patient_count) / F.sum("records")).alias(
                "mean_risk"
            ),
        )
    )


def publishable_age_counts(
    cleaned_records: DataFrame, codes: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count records per disease in ``codes`` and age group, with null for suppressed counts.

    Cells with fewer than ``min_group_size`` patients are suppressed. To prevent deriving them from
    the disease total, complementary suppression hides the next smallest cells until at least two
    are hidden and together they reach the threshold. If that is not possible, the disease total is
    suppressed too.
    """
    cells = (
        add_age_group(cleaned_records)
        .join(codes, "diagnosis_code", "left_semi")
        .groupBy("diagnosis_code", "age_group")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    code_window = Window.partitionBy("diagnosis_code")
    preceding_window = code_window.orderBy("patients", "age_group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_small_cell = F.min("patients").over(code_window) < min_group_size

    def is_suppression_sufficient(window: WindowSpec) -> Column:
        return (F.count("*").over(window) >= 2) & (
            F.sum("patients").over(window) >= min_group_size
        )

    is_publishable = (F.col("patients") >= min_group_size) & (
        ~has_small_cell | is_suppression_sufficient(preceding_window)
    )
    total = F.when(
        ~has_small_cell | is_suppression_sufficient(code_window),
        F.sum("records").over(code_window),
    )
    return cells.select(
        "diagnosis_code",
        "age_group",
        F.when(is_publishable, F.col("records")).alias("records"),
        total.alias("disease_records"),
    )
