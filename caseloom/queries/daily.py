"""The daily job's analyses, each run over all batches of ``diagnoses`` at once."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import analyses, profiling
from caseloom.operators.cleaning import clean_records
from caseloom.plans import results
from caseloom.sources.store import open_store
from caseloom.sources.tables import read_batches


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_batches(spark, data_dir))


def _stored(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    store = open_store(spark, output)
    results.write_result(
        results.DAILY_ANALYSES[name](_cleaned(spark, data_dir)), store, name
    )
    return store.table(name).read()


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that appear three or more times within a batch."""
    return profiling.duplicate_groups(read_batches(spark, data_dir))


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day, diagnosis code and gender."""
    return analyses.gender_counts(_cleaned(spark, data_dir))


def gender_ratio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily ratio of male to female records per diagnosis code."""
    return _stored(spark, data_dir, output, results.GENDER_RATIO)


def disease_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily record counts per disease, most frequent first."""
    return _stored(spark, data_dir, output, results.DISEASE_COUNTS)


def top_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent diseases per day and overall."""
    return analyses.top_diseases(_cleaned(spark, data_dir))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with their age group."""
    return analyses.add_age_group(_cleaned(spark, data_dir))


def age_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily record counts per age group and disease."""
    return _stored(spark, data_dir, output, results.AGE_GROUPS)


def senior_flag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned records sorted by descending age, flagging patients aged 60 and over."""
    return _stored(spark, data_dir, output, results.SENIOR_FLAGS)


def write_result(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each day's nested quality report as JSON, for consumers that cannot read Parquet."""
    store = open_store(spark, output, "json")
    report = profiling.cleaning_report(read_batches(spark, data_dir))
    results.write_result(report, store, results.CLEANING_REPORT)
    return profiling.flatten_report(store.table(results.CLEANING_REPORT).read())
