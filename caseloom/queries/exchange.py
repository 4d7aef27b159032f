"""Data import and export queries: corrections, CSV exports and synthetic feeds."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.scratch import create_temp_dir
from caseloom.operators import extract, resends
from caseloom.operators.cleaning import clean_records
from caseloom.operators.validation import conform_types
from caseloom.plans import results
from caseloom.plans.audit import BatchAudit
from caseloom.plans.batches import load_batches
from caseloom.plans.history import RecordHistory
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS
from caseloom.sources import export
from caseloom.sources.feed import Feed
from caseloom.sources.store import open_store
from caseloom.sources.synthetic import generate_with_matching_volumes
from caseloom.sources.tables import read_batches, read_codes

# Aliases for the seven tables in the audit summary.
SHORT_NAMES = {
    results.RAW_ARCHIVE: "archive",
    results.CLEANING_REPORT: "report",
    results.GENDER_RATIO: "ratio",
    results.DISEASE_COUNTS: "disease",
    results.AGE_GROUPS: "age",
    results.SENIOR_FLAGS: "flag",
    results.WEEKDAY_TREND: "trend",
}


def _export_and_read_feed(records: DataFrame, output: str | None) -> DataFrame:
    """Export ``records`` as a feed, and read it back the way the daily job does."""
    spark = records.sparkSession
    export_dir = output or create_temp_dir(spark, "export")
    export.write_daily_csv(records, export_dir)
    # Every exported line contains delimiters, so control-line handling is not needed.
    feed = Feed(spark, export_dir, control_lines=False)
    return conform_types(feed.read_days(feed.daily_files()))


def export_daily_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``diagnoses`` as one CSV file per diagnosis date; return the rows as read back."""
    records = _export_and_read_feed(read_batches(spark, data_dir), output)
    export_day = F.date_format(BATCH_DATE, "yyyyMMdd")
    return records.select(export_day.alias("export_day"), *RECORD_COLUMNS)


def write_daily_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export cleaned ``intake_rows`` as daily files; return each file's row count as read back."""
    records = _export_and_read_feed(
        clean_records(read_batches(spark, data_dir, "intake_rows")), output
    )
    return records.groupBy(BATCH_DATE).agg(F.count("*").alias("records"))


def deidentified_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: bytes | None = None,
) -> DataFrame:
    """Write an extract for external analysts, with single-use pseudonyms if no secret is given."""
    history = read_batches(spark, data_dir)
    codes = read_codes(spark, data_dir)
    table = open_store(spark, output).versioned("deidentified_extract")
    secret_key = secrets.token_bytes() if secret is None else secret
    table.append(extract.build_deidentified_extract(history, codes, secret_key))
    return table.snapshot()


def generate_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic records matching the daily row counts of ``diagnoses``."""
    return generate_with_matching_volumes(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def resent_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added and removed by each day's latest correction."""
    return resends.resent_day_diff(
        read_batches(spark, data_dir), read_batches(spark, data_dir, "resent_rows")
    )


def replace_resent_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ``diagnoses`` into a history table, and merge the corrected files into it."""
    history = RecordHistory(open_store(spark, output))
    history.load(read_batches(spark, data_dir))
    history.merge_resends(read_batches(spark, data_dir, "resent_rows"))
    return history.read()


def reconcile_stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seven tables, audit them against the corrected source, and repair mismatches."""
    records = read_batches(spark, data_dir).select(BATCH_DATE, *RECORD_COLUMNS)
    store = open_store(spark, output)
    load_batches(records, store)
    corrected_df = resends.apply_resends(
        records, read_batches(spark, data_dir, "resent_rows")
    )
    return (
        BatchAudit(store, corrected_df)
        .repair()
        .replace(SHORT_NAMES, subset="table_name")
    )
