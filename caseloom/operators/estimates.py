"""Metrics from sketches and histograms, for histories too large to shuffle on every query."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import week_start
from caseloom.functions.demographics import is_senior
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.span import build_date_spine
from caseloom.schema import BATCH_DATE

# A HyperLogLog sketch of 2**n bytes has a standard error of 1.04 / sqrt(2**n): 1.6% and 0.6%.
DISEASE_SKETCH_BITS = 12
DAY_SKETCH_BITS = 15

# The error of a frequent-items sketch with n counters is below 3.5 / n of the total record count.
FREQUENT_ITEMS_ERROR = 3.5
SKETCH_GROUPS = 256


def _build_patient_sketch(condition: Column, precision: int) -> Column:
    # Hash the IDs first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(condition, F.xxhash64("patient_id")), precision)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _explode_with_overall_period(period: Column) -> Column:
    """Explode each row into two: one for its period, and one with a null period for the total."""
    return F.explode(F.array(period, F.lit(None)))


def build_patient_sketches(
    records: DataFrame, precision: int = DISEASE_SKETCH_BITS
) -> DataFrame:
    """Return a record count and a fixed-size HyperLogLog patient sketch per batch and code."""
    return (
        drop_null_key(records)
        .groupBy(BATCH_DATE, "diagnosis_code")
        .agg(
            F.count("*").alias("records"),
            _build_patient_sketch(F.lit(True), precision).alias("patients"),
        )
    )


def estimate_monthly_patients(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct patients per code.

    ``sketches`` is the output of :func:`build_patient_sketches`.
    """
    return (
        sketches.withColumn(
            "month_start", _explode_with_overall_period(F.trunc(BATCH_DATE, "month"))
        )
        .groupBy("diagnosis_code", "month_start")
        .agg(
            F.sum("records").alias("records"),
            _estimate_distinct_count("patients").alias("patients_estimate"),
        )
    )


def estimate_rolling_patients(
    records: DataFrame,
    window_days: Sequence[int] = (7, 28),
    precision: int = DAY_SKETCH_BITS,
) -> DataFrame:
    """Estimate distinct patients and seniors in the trailing windows ending on each calendar day.

    Records are aggregated once into daily sketches; only the sketches are replicated into windows.
    """
    daily_sketches = (
        drop_null_key(records)
        .groupBy(BATCH_DATE)
        .agg(
            F.count("*").alias("records"),
            _build_patient_sketch(F.lit(True), precision).alias("patients"),
            _build_patient_sketch(is_senior(F.col("age")), precision).alias("seniors"),
        )
    )
    window_lengths = F.explode(F.lit(list(window_days)))
    window_estimates = (
        daily_sketches.withColumn("window_days", window_lengths)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(
            "window_days", F.date_add(BATCH_DATE, F.col("lag")).alias("window_end")
        )
        .agg(
            F.sum("records").alias("records"),
            _estimate_distinct_count("patients").alias("patients_estimate"),
            _estimate_distinct_count("seniors").alias("seniors_estimate"),
        )
    )
    window_spine = build_date_spine(records).select(
        window_lengths.alias("window_days"), F.col(BATCH_DATE).alias("window_end")
    )
    return window_spine.join(
        window_estimates, ["window_days", "window_end"], "left"
    ).fillna(0)


def weekly_age_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute nearest-rank age quantiles per code, for each batch week and overall.

    Ages are integers, so an age histogram is smaller than a quantile sketch, is equally mergeable,
    and gives exact results.
    """
    group_cols = ["diagnosis_code", "week_start"]
    counts = (
        drop_null_key(records)
        .filter(F.col("age").isNotNull())
        .groupBy("diagnosis_code", week_start(F.col(BATCH_DATE)).alias("week"), "age")
        .count()
        .withColumn("week_start", _explode_with_overall_period(F.col("week")))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy("age")),
            "all": F.sum("count").over(group_window),
        }
    )
    quantiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("all") * percentile, F.col("age"))
        ).alias(f"p{percentile}_age")
        for percentile in percentiles
    ]
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("records"), *quantiles
    )


def find_frequent_patients(
    records: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find heavy hitters: patient IDs with at least ``1 / share_denominator`` of all records.

    Shared placeholder IDs are a typical example. Each task builds a frequent-items sketch, so IDs
    are scanned once and not shuffled. There are no false negatives, no ID below half the threshold
    is returned, and count errors are at most half the threshold. Sketches are merged in two stages
    so that no single task receives them all.
    """
    top_k = 2 * share_denominator
    num_counters = F.lit(ceil(top_k * FREQUENT_ITEMS_ERROR * 2))
    merged_sketch = (
        drop_null_key(records)
        .groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .agg(
            F.count("*").alias("records"),
            F.call_function(
                "approx_top_k_accumulate", "patient_id", num_counters
            ).alias("sketch"),
        )
        # Spark fails when combining zero sketches. A constant key yields no groups on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("records").alias("total_records"),
            F.call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    return merged_sketch.select(
        F.inline(top_items).alias("patient_id", "records_estimate"), "total_records"
    ).filter(F.col("records_estimate") * share_denominator >= F.col("total_records"))
