"""Data quality checks for invalid records, distribution drift and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.counting import sum_where
from caseloom.functions.demographics import GENDERS, age_group, is_plausible_age
from caseloom.functions.parsing import parse_age, parse_date
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.grouping import count_rows
from caseloom.operators.span import build_date_spine
from caseloom.operators.validation import require_columns
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS


def with_listed_description(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``listed_description`` from the ``codes`` lookup table, or null for an unknown code.

    Spark broadcasts the lookup table as long as it is under the broadcast threshold.
    """
    lookup = codes.select(
        "diagnosis_code", F.col("diagnosis_description").alias("listed_description")
    )
    joined = records.join(lookup, "diagnosis_code", "left")
    return joined.select(*records.columns, "listed_description")


def add_rule_violations(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules that a raw record violates.

    A null violates only the patient rule, because cleaning handles the other missing values.
    """
    age = F.col("age")
    diagnosis_date = F.col("diagnosis_date")

    def violates(value: Column, rule: Column) -> Column:
        return value.isNotNull() & ~F.coalesce(rule, F.lit(False))

    violations = {
        "patient": F.coalesce(F.trim("patient_id"), F.lit("")) == "",
        "age": violates(age, is_plausible_age(parse_age(age))),
        "gender": violates(F.col("gender"), F.col("gender").isin(*GENDERS)),
        "code": violates(
            F.col("diagnosis_code"), F.col("listed_description").isNotNull()
        ),
        "date": violates(
            diagnosis_date, parse_date(diagnosis_date) <= F.col(BATCH_DATE)
        ),
    }
    reasons = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in violations.items())
    )
    return with_listed_description(require_columns(raw), codes).select(
        *raw.columns, reasons.alias("reasons")
    )


def code_description_check(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate each distinct code and description pair against ``codes`` and add a ``verdict``."""
    code = F.col("diagnosis_code")
    description = F.col("diagnosis_description")
    pairs = records.groupBy(code, description).agg(F.count("*").alias("records"))
    known_descriptions = codes.select(
        description, F.lit(True).alias("is_listed_name")
    ).distinct()
    verdict = (
        F.when(code.isNull(), "no_code")
        .when(F.col("listed_description").isNull(), "unknown_code")
        .when(description.isNull(), "no_description")
        .when(description == F.col("listed_description"), "match")
        .when(F.col("is_listed_name"), "other_disease")
        .otherwise("variant")
    )
    return (
        with_listed_description(pairs, codes)
        .join(known_descriptions, "diagnosis_description", "left")
        .select(*pairs.columns, "listed_description", verdict.alias("verdict"))
    )


def deduplicate_history(records: DataFrame) -> DataFrame:
    """Deduplicate patient records across batches, adding first file date, copy and file counts."""
    return (
        count_rows(
            drop_null_key(records), [*RECORD_COLUMNS, BATCH_DATE], RECORD_COLUMNS
        )
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min(BATCH_DATE).alias("first_file_date"),
            F.sum("records").alias("copies"),
            F.count(BATCH_DATE).alias("files"),
        )
    )


def batch_quality_drift(
    records: DataFrame, baseline_days: int = 7, max_shift: float = 0.25
) -> DataFrame:
    """Measure each calendar day's age and gender drift from the preceding ``baseline_days``.

    A shift is the total variation distance: the share of records that would have to change category
    to match the baseline. ``alert`` is set if a day has no records or a shift above ``max_shift``.
    """
    age = F.col("age")
    gender = F.col("gender")
    lag = F.col("lag")
    daily_counts = records.groupBy(
        BATCH_DATE,
        F.when(age.isNotNull(), age_group(age)).alias("age"),
        F.when(gender.isin(*GENDERS), gender).alias("gender"),
    ).agg(F.count("*").alias("records"))
    # Each day's counts contribute to that day and to the baselines of the following days. They stay
    # integral until the final division, so rounding cannot push a shift at the threshold over it.
    category_counts = (
        daily_counts.unpivot(
            [BATCH_DATE, "records"], ["age", "gender"], "trait", "class"
        )
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add(BATCH_DATE, lag).alias(BATCH_DATE), "trait", "class")
        .agg(sum_where(lag == 0).alias("own"), sum_where(lag > 0).alias("earlier"))
    )
    window = Window.partitionBy(BATCH_DATE, "trait")
    current, baseline = (
        F.col(name).cast("decimal(18,0)") for name in ("own", "earlier")
    )
    abs_diff = F.abs(
        current * F.sum("earlier").over(window) - baseline * F.sum("own").over(window)
    )

    def compute_shift(feature: str) -> Column:
        def sum_for_feature(name: str) -> Column:
            return F.sum(F.when(F.col("trait") == feature, F.col(name))).cast("double")

        return F.try_divide(
            sum_for_feature("gap"),
            2 * sum_for_feature("own") * sum_for_feature("earlier"),
        )

    largest_shift = F.coalesce(F.greatest("age_shift", "gender_shift"), F.lit(0.0))
    return (
        build_date_spine(records)
        .join(category_counts.withColumn("gap", abs_diff), BATCH_DATE, "left")
        .groupBy(BATCH_DATE)
        .agg(
            sum_where(F.col("trait") == "age", "own").alias("records"),
            compute_shift("age").alias("age_shift"),
            compute_shift("gender").alias("gender_shift"),
        )
        .withColumn("alert", (F.col("records") == 0) | (largest_shift > max_shift))
    )


def reporting_delay_profile(records: DataFrame) -> DataFrame:
    """Summarize the delay in days between diagnosis and batch, for each diagnosis date.

    ``p95_delay`` is the number of days until that date's counts are 95% complete. Records dated
    after their batch count as ``premature`` and are excluded from the mean and the percentile.
    """
    delay = F.col("delay")
    record_count = F.col("records")
    delay_counts = (
        records.filter(F.col("diagnosis_date").isNotNull())
        .groupBy(
            "diagnosis_date", F.datediff(BATCH_DATE, "diagnosis_date").alias("delay")
        )
        .agg(F.count("*").alias("records"))
    )
    valid_count = F.when(delay >= 0, record_count)
    window = Window.partitionBy("diagnosis_date")
    running_total = F.sum(valid_count).over(window.orderBy(delay))
    total = F.sum(valid_count).over(window)
    return (
        delay_counts.withColumn("reached", running_total * 100 >= total * 95)
        .groupBy("diagnosis_date")
        .agg(
            F.sum(record_count).alias("records"),
            sum_where(delay < 0).alias("premature"),
            sum_where(delay == 0).alias("same_day"),
            sum_where(delay.between(0, 3)).alias("within_3_days"),
            sum_where(delay.between(0, 7)).alias("within_7_days"),
            (F.sum(valid_count.cast("double") * delay) / F.sum(valid_count)).alias(
                "mean_delay"
            ),
            F.min(F.when(F.col("reached"), delay)).alias("p95_delay"),
        )
    )
