"""Profile each raw batch for duplicates and nulls, and audit the effect of cleaning."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.functions.counting import sum_where
from caseloom.functions.demographics import SENIOR_AGE
from caseloom.operators.cleaning import weighted_median
from caseloom.operators.grouping import count_rows
from caseloom.operators.validation import conform_types
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS, get_batch_keys

# Two identical records may be separate visits, so only three or more are reported as duplicates.
MIN_DUPLICATE_COUNT = 3


def count_copies(records: DataFrame, keys: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Count the ``copies`` of each distinct value of ``keys`` per batch; nulls compare equal."""
    return records.groupBy(*get_batch_keys(records), *keys).agg(
        F.count("*").alias("copies")
    )


def duplicate_groups(
    records: DataFrame,
    keys: Sequence[str] = RECORD_COLUMNS,
    min_copies: int = MIN_DUPLICATE_COUNT,
) -> DataFrame:
    """Return the records that occur at least ``min_copies`` times within a batch."""
    return count_copies(records, keys).filter(F.col("copies") >= min_copies)


def null_counts(
    records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return one row per batch with the null count of each column."""
    count_exprs = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    return records.groupBy(*get_batch_keys(records)).agg(*count_exprs)


def cleaning_report(
    raw: DataFrame, min_copies: int = MIN_DUPLICATE_COUNT, expected: Iterable[date] = ()
) -> DataFrame:
    """Return one nested row per batch with missing columns, duplicate groups and null counts.

    Metrics are computed in a single pass, after casting and before any drop or imputation.
    A batch with a missing column is rejected, so a stored ``missing_columns`` is always empty.
    Batches listed in ``expected`` get a row of zeros if they have no records.
    """
    counts = _add_duplicate_counts(count_copies(conform_types(raw)), min_copies)
    return build_report_from_counts(add_empty_batches(counts, expected))


def aggregate_record_counts(
    records: DataFrame, min_copies: int = MIN_DUPLICATE_COUNT
) -> DataFrame:
    """Pre-aggregate typed records to the grain that the daily summaries need.

    Each row holds a ``records`` count and ``duplicate_records``, the number of duplicate groups.
    ``patient_id`` is reduced to a presence flag and ``diagnosis_date`` to its weekday, so the row
    count does not grow with the number of patients or diagnosis dates. Both aggregations share one
    shuffle, because it partitions by the unchanged columns.
    """
    coarsened_cols = {
        "patient_id": F.when(F.col("patient_id").isNotNull(), True),
        "diagnosis_date": F.dayofweek("diagnosis_date"),
    }
    keys = [*get_batch_keys(records), *RECORD_COLUMNS]
    counts = count_rows(
        records, keys, [name for name in keys if name not in coarsened_cols]
    )
    return (
        _add_duplicate_counts(counts.withColumnRenamed("records", "copies"), min_copies)
        .withColumns(coarsened_cols)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("records", "duplicate_records")))
    )


def add_empty_batches(counts: DataFrame, batch_dates: Iterable[date]) -> DataFrame:
    """Append a zero-count placeholder row to ``counts`` for each of ``batch_dates``."""
    if not (placeholders := [(batch_date, 0, 0) for batch_date in batch_dates]):
        return counts
    schema = f"{BATCH_DATE} date, records long, duplicate_records long"
    empty_batches = create_local_df(counts.sparkSession, placeholders, schema)
    return counts.unionByName(empty_batches, allowMissingColumns=True)


def build_report_from_counts(counts: DataFrame) -> DataFrame:
    """Build the :func:`cleaning_report` from pre-aggregated record counts."""
    null_count_exprs = [
        sum_where(F.col(name).isNull()).alias(name) for name in RECORD_COLUMNS
    ]
    return counts.groupBy(*get_batch_keys(counts)).agg(
        F.array().cast("array<string>").alias("missing_columns"),
        sum_where(F.lit(True), "duplicate_records").alias("duplicate_records"),
        F.struct(*null_count_exprs).alias("columns_with_null_count"),
    )


def _add_duplicate_counts(counts: DataFrame, min_copies: int) -> DataFrame:
    is_duplicate = (F.col("copies") >= min_copies).cast("long")
    return counts.withColumn("duplicate_records", is_duplicate).withColumnRenamed(
        "copies", "records"
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a cleaning report for tools that cannot display nested columns."""
    null_count_struct = F.col("columns_with_null_count")
    return report.select(
        *get_batch_keys(report),
        F.array_join("missing_columns", ",").alias("missing_columns"),
        "duplicate_records",
        *(null_count_struct[name].alias(f"null_{name}") for name in RECORD_COLUMNS),
    )


def imputation_audit(raw: DataFrame, senior_age: int = SENIOR_AGE) -> DataFrame:
    """Report how many records cleaning drops and imputes per batch, and the fill values used.

    ``seniors_by_fill`` counts the records flagged as seniors only because of the imputed median.
    """
    keys = get_batch_keys(raw)
    has_id = F.col("patient_id").isNotNull()
    age_counts = (
        conform_types(raw)
        .groupBy(*keys, has_id.alias("kept"), F.when(has_id, F.col("age")).alias("age"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("diagnosis_date").isNull()).alias("undated"),
            F.max(F.when(has_id, F.col("diagnosis_date"))).alias("latest_date"),
        )
    )
    totals = age_counts.groupBy(*keys).agg(
        sum_where(F.lit(True)).alias("records"),
        sum_where(~F.col("kept")).alias("dropped"),
        weighted_median("age").alias("median_age"),
        F.max("latest_date").alias("latest_date"),
        sum_where(F.col("kept") & F.col("age").isNull()).alias("ageless"),
        sum_where(F.col("kept"), "undated").alias("undated"),
    )
    median_age = F.col("median_age")
    null_age_count = F.col("ageless")
    has_date = F.col("latest_date").isNotNull()
    return totals.withColumns(
        {
            "ages_filled": F.when(median_age.isNotNull(), null_age_count).otherwise(0),
            "dates_filled": F.when(has_date, F.col("undated")).otherwise(0),
            "seniors_by_fill": F.when(
                median_age >= senior_age, null_age_count
            ).otherwise(0),
        }
    ).drop("ageless", "undated")
