"""Ingestion steps from raw to cleaned records, each run over all batches of ``intake_rows``."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import cleaning, profiling, validation
from caseloom.operators.layout import cluster_records
from caseloom.plans import quarantine, results
from caseloom.schema import RECORD_COLUMNS
from caseloom.sources.store import open_store
from caseloom.sources.tables import read_batches, read_codes, with_file_date


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(spark, data_dir, "intake_rows")


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.conform_types(_read_raw_records(spark, data_dir))


def archive_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the records unchanged, including extra columns."""
    store = open_store(spark, output)
    results.archive_raw(cluster_records(_read_raw_records(spark, data_dir)), store)
    return results.flatten_archive(store.table(results.RAW_ARCHIVE).read())


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that all required columns are present, and return the records unchanged."""
    return validation.require_columns(_read_raw_records(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the records to their schema types, setting unparseable values to null."""
    return with_file_date(_read_typed_records(spark, data_dir)).select(
        *RECORD_COLUMNS, "file_date"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per batch and column, after casting."""
    return profiling.null_counts(_read_typed_records(spark, data_dir))


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records with a non-null patient ID."""
    return cleaning.drop_null_key(_read_typed_records(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed records without a patient ID, and impute missing ages with the batch median."""
    return cleaning.impute_median(drop_null_key(spark, data_dir))


def impute_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed records without a patient ID, and impute missing dates with the batch's latest."""
    return cleaning.impute_latest_date(drop_null_key(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the records, and impute missing values."""
    return cleaning.clean_records(_read_raw_records(spark, data_dir))


def cleaning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each batch's nested quality report, and return it flattened."""
    table = open_store(spark, output).table(results.CLEANING_REPORT)
    table.append(profiling.cleaning_report(_read_raw_records(spark, data_dir)))
    return profiling.flatten_report(table.read())


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning drops and imputes in each batch, and the fill values used."""
    return profiling.imputation_audit(_read_raw_records(spark, data_dir))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accepted and quarantined records separately; return the latter with their reasons."""
    store = open_store(spark, output)
    raw_df = _read_raw_records(spark, data_dir)
    quarantine.quarantine_bad_records(raw_df, read_codes(spark, data_dir), store)
    return with_file_date(store.table(quarantine.QUARANTINED_TABLE).read())
