"""Drop records with a null patient ID, and impute missing ages and dates per batch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.layout import join_by_day
from caseloom.operators.validation import conform_types
from caseloom.schema import get_batch_keys


def drop_null_key(records: DataFrame, key: str = "patient_id") -> DataFrame:
    """Drop records whose ``key`` is null. Blank strings are kept."""
    return records.filter(F.col(key).isNotNull())


def weighted_median(column: str, count_col: str = "records") -> Column:
    """Return the exact median of ``column``, weighted by the frequencies in ``count_col``.

    Pre-aggregating to value counts lets each task reduce its partition of a batch to one row per
    distinct value, regardless of batch size.
    """
    return F.percentile(column, 0.5, F.col(count_col))


def compute_batch_medians(records: DataFrame, column: str = "age") -> DataFrame:
    """Compute the per-batch median of ``column``, cast to its type (truncated for integers)."""
    batch_keys = get_batch_keys(records)
    counts = records.groupBy(*batch_keys, column).agg(F.count("*").alias("records"))
    median = weighted_median(column).cast(records.schema[column].dataType)
    return counts.groupBy(*batch_keys).agg(median.alias("median"))


def impute_median(records: DataFrame, column: str = "age") -> DataFrame:
    """Fill nulls in ``column`` with the batch median. All-null batches are left unchanged."""
    return _fill_nulls(
        records, compute_batch_medians(records, column), {column: "median"}
    )


def impute_latest_date(records: DataFrame, column: str = "diagnosis_date") -> DataFrame:
    """Fill nulls in ``column`` with the batch's latest date, if it has one."""
    latest_dates = records.groupBy(*get_batch_keys(records)).agg(
        F.max(column).alias("latest")
    )
    return _fill_nulls(records, latest_dates, {column: "latest"})


def clean_records(raw_records: DataFrame) -> DataFrame:
    """Validate columns, cast types, drop null patient IDs, then impute ages and dates.

    Duplicate records are kept and count towards the median. Both fill values come from a single
    aggregation over the remaining records. Cleaning is idempotent.
    """
    records = drop_null_key(conform_types(raw_records))
    batch_keys = get_batch_keys(records)
    fill_values = (
        records.groupBy(*batch_keys, "age")
        .agg(F.count("*").alias("records"), F.max("diagnosis_date").alias("latest"))
        .groupBy(*batch_keys)
        .agg(
            weighted_median("age").cast("int").alias("median"),
            F.max("latest").alias("latest"),
        )
    )
    return _fill_nulls(
        records, fill_values, {"age": "median", "diagnosis_date": "latest"}
    )


def _fill_nulls(
    records: DataFrame, fill_values: DataFrame, fill_cols: Mapping[str, str]
) -> DataFrame:
    """Replace nulls with values from ``fill_values``, which has one row per batch."""
    batch_keys = get_batch_keys(records)
    if not batch_keys:
        return records.withColumns(
            {
                name: F.coalesce(name, fill_values.select(source).scalar())
                for name, source in fill_cols.items()
            }
        )
    imputed_cols = {
        name: F.coalesce(records[name], fill_values[source])
        for name, source in fill_cols.items()
    }
    return (
        join_by_day(records, fill_values)
        .withColumns(imputed_cols)
        .select(*records.columns)
    )
