"""Data quality checks and cleaning queries over the full history of ``diagnoses``."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.models import anomalies
from caseloom.operators import quality, sampling, spelling
from caseloom.sources.tables import read_batches, read_codes, read_table, with_file_date


def batch_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missing file, or with age or gender drift against the previous week."""
    return quality.batch_quality_drift(read_batches(spark, data_dir))


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, reporting each one's first arrival and occurrence count."""
    return quality.deduplicate_history(read_batches(spark, data_dir))


def code_description_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each observed code and description pair against the disease reference list."""
    return quality.code_description_check(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def standardize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's ID, gender, code and description to a canonical spelling."""
    records = read_table(spark, data_dir, "diagnoses")
    return spelling.standardize_records(records, read_codes(spark, data_dir))


def match_misspelled_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unlisted description to the closest disease name within edit distance 2."""
    return spelling.match_misspelled_descriptions(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the reference list and suggest the likeliest match for each."""
    return spelling.unlisted_codes(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between each diagnosis date and its records' arrival in the feed."""
    return quality.reporting_delay_profile(read_batches(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random records per diagnosis code, with weights for estimating totals."""
    return sampling.stratified_sample(read_table(spark, data_dir, "diagnoses"))


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each record's age and gender are for its disease and its patient."""
    return with_file_date(
        anomalies.score_record_anomalies(read_batches(spark, data_dir))
    )
