"""Define the daily job's output tables and write batches to them."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.literal import is_one_of
from caseloom.common.scratch import materialize
from caseloom.operators import analyses, profiling
from caseloom.operators.cleaning import drop_null_key, weighted_median
from caseloom.operators.layout import (
    cluster_summaries,
    coalesce_if_small,
    num_partitions_for_rows,
)
from caseloom.operators.validation import conform_types
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.deliveries import register
from caseloom.sources.feed import EXTRA_CELLS, Feed, FeedFile, as_text_records
from caseloom.sources.store import Store, next_revisions

# Downstream applications depend on these seven table names.
RAW_ARCHIVE = "healthcare_raw_data"
CLEANING_REPORT = "cleaning_report"
GENDER_RATIO = "disease_gender_ratio_data"
DISEASE_COUNTS = "most_common_diseases_data"
AGE_GROUPS = "age_category_data"
SENIOR_FLAGS = "senior_citizen_flag_data"
WEEKDAY_TREND = "disease_trend_over_the_week_data"

# Tables computed from each day's cleaned records.
SUMMARIES: dict[str, Callable[..., DataFrame]] = {
    GENDER_RATIO: lambda *args, **kwargs: cluster_summaries(
        analyses.gender_ratio(*args, **kwargs)
    ),
    DISEASE_COUNTS: analyses.disease_frequency,
    AGE_GROUPS: analyses.age_distribution,
}
DAILY_ANALYSES = SUMMARIES | {SENIOR_FLAGS: analyses.senior_flag}
DERIVED_TABLES = (CLEANING_REPORT, *DAILY_ANALYSES)


class DailyResults:
    """Build the ``DERIVED_TABLES`` for the raw batches of ``days``, sharing common computation.

    A single pass pre-aggregates the records into counts, which feed the reports, each day's median
    age, the three summaries and the weekday counts. Only the senior flags rescan the records. The
    diagnosis date is not imputed because no analysis uses it.
    """

    def __init__(self, raw_df: DataFrame, days: Iterable[date]):
        self._records = conform_types(raw_df)
        record_counts = materialize(profiling.aggregate_record_counts(self._records))
        self._tallies = coalesce_if_small(
            profiling.add_empty_batches(record_counts, days)
        )

        by_day = drop_null_key(self._tallies).groupBy(BATCH_DATE)
        daily_stats = by_day.agg(
            weighted_median("age").cast("int"), F.sum("records")
        ).collect()
        self._sizes = {day: row_count for day, _, row_count in daily_stats}
        map_args = ", ".join(
            f"date '{day}', {age}" for day, age, _ in daily_stats if age is not None
        )
        median_ages = F.expr(f"map({map_args})").cast("map<date, int>")
        self._age = F.coalesce("age", F.try_element_at(median_ages, BATCH_DATE))

    def rows(self, table_name: str) -> DataFrame:
        """Return the rows of ``table_name`` for all days."""
        if table_name == CLEANING_REPORT:
            return profiling.build_report_from_counts(self._tallies)
        if table_name == SENIOR_FLAGS:
            return analyses.flag_seniors(self._cleaned(self._records))
        return SUMMARIES[table_name](self._cleaned(self._tallies), weight="records")

    def weekday_counts(self) -> DataFrame:
        """Count each day's uncleaned records, matching ``analyses.count_weekdays``."""
        weekday = F.col("diagnosis_date").alias("dayofweek")
        grouped = self._tallies.groupBy(BATCH_DATE, "diagnosis_description", weekday)
        return grouped.agg(F.sum("records").alias("count")).filter("count > 0")

    def write(
        self, store: Store, table_name: str, revisions: Mapping[date, int]
    ) -> None:
        """Write the given days to ``table_name``, skipping revisions that are already stored."""
        table = store.table(table_name)
        pending = table.missing(revisions)
        df = self.rows(table_name).filter(is_one_of(BATCH_DATE, pending))
        if table_name == SENIOR_FLAGS:
            row_count = sum(self._sizes.get(day, 0) for day in pending)
            df = analyses.sort_by_age_desc(df, num_partitions_for_rows(df, row_count))
        table.write(df, pending)

    def _cleaned(self, df: DataFrame) -> DataFrame:
        return drop_null_key(df).withColumn("age", self._age)


def write_result(
    df: DataFrame,
    store: Store,
    table_name: str,
    batch_date: date | None = None,
    mode: str = "append",
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[date]:
    """Write a result partitioned by batch date, and return the days written.

    Rows in ``df`` either carry their own batch date or all belong to ``batch_date``. Mode
    ``append`` skips days already in the table, making retries idempotent; ``replace`` supersedes
    them. Only rows that pass ``row_filter`` are written, and a day is superseded even if none do.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    table = store.table(table_name)
    if batch_date is None and mode == "append":
        return table.append(row_filter(df))

    if batch_date is None:
        days = [day for (day,) in df.select(BATCH_DATE).distinct().collect()]
    else:
        days = [batch_date]
        df = df.drop(BATCH_DATE).select(F.lit(batch_date).alias(BATCH_DATE), "*")
    stored_revisions = table.revisions()
    days_to_write = [
        day for day in days if mode == "replace" or day not in stored_revisions
    ]
    # Derived tables inherit the archive's revision numbers, and a repair may have used some there.
    derived_tables = map(
        store.table, DERIVED_TABLES if table_name == RAW_ARCHIVE else ()
    )
    return table.write(
        row_filter(df), next_revisions([table, *derived_tables], days_to_write)
    )


def archive_raw(
    raw_df: DataFrame,
    store: Store,
    batch_date: date | None = None,
    mode: str = "append",
) -> list[date]:
    """Archive records as strings regardless of their schema, excluding erased patients."""
    drop_blocked = Blocklist(store).screen
    return write_result(
        as_text_records(raw_df), store, RAW_ARCHIVE, batch_date, mode, drop_blocked
    )


def archive_files(feed: Feed, files: Iterable[FeedFile], store: Store) -> DataFrame:
    """Archive daily files as is, valid or not, and return their archived records.

    Each file is read once and archived again only if it has been redelivered. Records of erased
    patients are excluded.
    """
    files_by_day = {file.day: file for file in register(files, store)}
    revisions = {day: file.revision for day, file in files_by_day.items()}
    archive = store.table(RAW_ARCHIVE)
    pending = archive.missing(revisions)
    archive.write(
        Blocklist(store).screen(feed.read_days(files_by_day[day] for day in pending)),
        pending,
    )
    return archive.read(revisions)


def flatten_archive(archive_df: DataFrame) -> DataFrame:
    """Return archived records with their extra cells serialized as ``name=value|name=value``."""
    entries = F.array_sort(F.map_entries(EXTRA_CELLS))
    pairs = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    extras = F.when(F.size(entries) > 0, F.array_join(pairs, "|"))
    return archive_df.select(BATCH_DATE, *RECORD_COLUMNS, extras.alias(EXTRA_CELLS))
