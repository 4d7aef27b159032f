"""The daily job: archive a day's file, clean it, and write a report and five analyses."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.concurrency import run_concurrently
from caseloom.common.literal import create_local_df
from caseloom.operators.validation import MissingColumnsError
from caseloom.plans import results
from caseloom.plans.batches import store_trend
from caseloom.plans.trend import FeedTrend
from caseloom.schema import BATCH_DATE
from caseloom.sources.deliveries import register
from caseloom.sources.documents import DocumentTarget
from caseloom.sources.feed import Feed, FeedFile, MissingFileError, describe_files
from caseloom.sources.store import Store

log = logging.getLogger(__name__)

LEDGER_TABLE = "completed_days"
REJECTED_FILES_TABLE = "rejected_files"

DONE = "done"
MISSING = "missing"
REJECTED = "rejected"

# Limits how many partially loaded days a failed catch-up can leave for the next run.
MAX_DAYS_PER_LOAD = 31


class Attempt(NamedTuple):
    """The outcome of loading one day."""

    day: date
    status: str
    error: str | None = None


@dataclass(frozen=True)
class DailyJob:
    """Load daily files from ``feed`` into ``store`` and replicate each table to ``mirror``.

    A day is committed to the ledger only after all its tables are written. If the job fails before
    then, the next run retries the same day and writes only the missing tables.
    """

    feed: Feed
    store: Store
    mirror: DocumentTarget | None = None

    def cursor(self, start: date) -> date:
        """Return the next day to load: the day after the last completed, or ``start`` if later."""
        completed = self.store.table(LEDGER_TABLE).revisions()
        return max([start, *(day + timedelta(days=1) for day in completed)])

    def run(self, start: date) -> date:
        """Load the day at the cursor and return its date.

        Raises :class:`MissingFileError` if the day has no file. If the file is missing a required
        column, archives it and raises :class:`MissingColumnsError`. Errors never advance the cursor.
        """
        day, all_files = self.cursor(start), self._list()
        self._load([self.feed.daily_file(day, all_files)], all_files)
        return day

    def catch_up(
        self, start: date, days_at_once: int = MAX_DAYS_PER_LOAD
    ) -> list[Attempt]:
        """Load consecutive days until a file is missing or rejected; that day is the last attempt.

        Up to ``days_at_once`` pending days are batched into the same Spark jobs. The output matches
        running each day separately, and days are committed to the ledger in order, so a failure
        leaves no gaps. The feed is listed once, so files that arrive mid-run wait for the next run.
        """
        day, all_files, attempts = self.cursor(start), self._list(), []
        accepted_by_day = {
            file.day: file for file in all_files if (file.day or date.min) >= day
        }
        accepted_by_day = {
            file_date: file
            for file_date, file in accepted_by_day.items()
            if file.accepted
        }
        while True:
            next_days = (day + timedelta(days=offset) for offset in range(days_at_once))
            files = [
                accepted_by_day[file_date]
                for file_date in takewhile(accepted_by_day.__contains__, next_days)
            ]
            try:
                self._load(
                    files := files or [self.feed.daily_file(day, all_files)], all_files
                )
            except (MissingFileError, MissingColumnsError) as error:
                log.warning("stopped: %s", error)
                status = MISSING if isinstance(error, MissingFileError) else REJECTED
                return [*attempts, Attempt(day, status, str(error))]
            attempts += [Attempt(file.day, DONE) for file in files]
            day += timedelta(days=len(files))

    def backfill(self) -> list[Attempt]:
        """Load all delivered days in one Spark job per table, continuing past gaps and rejections.

        Completed days are skipped unless their file has been redelivered. The trend is written
        once, under the last accepted day.
        """
        all_files = self._list()
        daily_files = [file for file in all_files if file.day]
        accepted = [file for file in daily_files if file.accepted]
        rejected = [file for file in daily_files if not file.accepted]
        incomplete = self.store.table(LEDGER_TABLE).missing(_revisions_by_day(accepted))
        pending = [file for file in accepted if file.day in incomplete]

        self._archive(pending + rejected)
        rejected_df = describe_files(self.feed.spark, rejected)
        self.store.table(REJECTED_FILES_TABLE).write(
            rejected_df, _revisions_by_day(rejected)
        )
        self._analyse(
            pending, all_files, trend_days=[file.day for file in accepted[-1:]]
        )
        self._complete(pending)

        attempts = [Attempt(file.day, DONE) for file in accepted]
        for file in rejected:
            error = MissingColumnsError(file.missing_columns, file.name)
            log.warning("rejected: %s", error)
            attempts.append(Attempt(file.day, REJECTED, str(error)))
        return sorted(attempts)

    def _list(self) -> list[FeedFile]:
        return register(self.feed.csv_files(), self.store)

    def _load(self, files: Sequence[FeedFile], all_files: Sequence[FeedFile]) -> None:
        self._archive(files)
        for file in files:
            if file.missing_columns:
                raise MissingColumnsError(file.missing_columns, file.name)
        self._analyse(files, all_files, trend_days=[file.day for file in files])
        self._complete(files)

    def _archive(self, files: Sequence[FeedFile]) -> None:
        results.archive_files(self.feed, files, self.store)
        self._copy_to_mirror(results.RAW_ARCHIVE, _revisions_by_day(files))

    def _analyse(
        self,
        files: Sequence[FeedFile],
        all_files: Sequence[FeedFile],
        trend_days: Sequence[date],
    ) -> None:
        revisions = _revisions_by_day(files)
        trend = FeedTrend(self.feed, self.store)

        def compute_daily_results() -> results.DailyResults | None:
            # The first run creates the tables even if there are no days to load.
            if not files and self.store.table(LEDGER_TABLE).exists():
                return None
            raw_df = self.store.table(results.RAW_ARCHIVE).read(revisions)
            return results.DailyResults(raw_df, revisions)

        other_files = [
            file for file in all_files if trend_days and file.day not in revisions
        ]
        daily_results, _ = run_concurrently(
            self.feed.spark, [compute_daily_results, partial(trend.count, other_files)]
        )

        def write_trend() -> None:
            if files:
                trend.adopt(daily_results.weekday_counts(), files)
            version = trend.refresh(all_files)
            store_trend(self.store, trend, trend_days)
            self._copy_to_mirror(
                results.WEEKDAY_TREND, dict.fromkeys(trend_days, version)
            )

        def write_table(name: str) -> None:
            daily_results.write(self.store, name, revisions)
            self._copy_to_mirror(name, revisions)

        write_tasks = [write_trend] if trend_days else []
        write_tasks += [
            partial(write_table, name)
            for name in results.DERIVED_TABLES
            if daily_results
        ]
        run_concurrently(self.feed.spark, write_tasks)

    def _complete(self, files: Sequence[FeedFile]) -> None:
        for day in mark_days_complete(self.store, files, _revisions_by_day(files)):
            log.info("completed %s", day)

    def _copy_to_mirror(self, name: str, revisions: Mapping[date, int]) -> None:
        if self.mirror and revisions:
            self.mirror.publish(self.store.table(name).read(revisions), name, revisions)


def _revisions_by_day(files: Iterable[FeedFile]) -> dict[date, int]:
    return {file.day: file.revision for file in files}


def mark_days_complete(
    store: Store, files: Iterable[FeedFile], revisions: Mapping[date, int]
) -> list[date]:
    """Commit days to the ledger in date order and return the newly completed ones."""
    files_df = describe_files(store.spark, files).drop("missing_columns")
    ledger_df = files_df.withColumn("completed_at", F.current_timestamp())
    return store.table(LEDGER_TABLE).write(ledger_df, revisions)


def run_daily(
    spark: SparkSession,
    feed_root: str,
    target: Store | str,
    start: date,
    mirror: DocumentTarget | None = None,
) -> date:
    """Load the next day from ``feed_root`` into a store or directory, and return its date."""
    store = Store(spark, target) if isinstance(target, str) else target
    return DailyJob(Feed(spark, feed_root), store, mirror).run(start)


def read_completed(store: Store, name: str) -> DataFrame:
    """Read a table's data for days committed to the ledger, excluding rejected or partial loads."""
    completed = store.table(LEDGER_TABLE).revisions()
    table = store.table(name)
    if name != results.WEEKDAY_TREND:
        return table.read(table.revisions(up_to=completed))
    # Trend revisions track the whole feed rather than a single day's file.
    trend_revisions = table.revisions()
    return table.read(
        {day: trend_revisions[day] for day in trend_revisions if day in completed}
    )


def reconcile(store: Store, attempts: Iterable[Attempt]) -> DataFrame:
    """Return row and case counts for each attempted day, for cross-checking the tables.

    For a completed day, ``age_cases`` equals ``flag_rows``: both count records with a patient ID.
    """
    measures = {
        "raw_rows": (results.RAW_ARCHIVE, F.lit(1)),
        "report_rows": (results.CLEANING_REPORT, F.lit(1)),
        "flag_rows": (results.SENIOR_FLAGS, F.lit(1)),
        "ratio_rows": (results.GENDER_RATIO, F.lit(1)),
        "disease_rows": (results.DISEASE_COUNTS, F.lit(1)),
        "age_cases": (results.AGE_GROUPS, F.col("count")),
        "trend_cases": (results.WEEKDAY_TREND, F.col("count")),
    }
    status_by_day = {attempt.day: attempt.status for attempt in attempts}
    measure_dfs = [
        create_local_df(
            store.spark, [], f"{BATCH_DATE} date, measure string, amount long"
        )
    ]
    for measure, (table_name, amount) in measures.items():
        if (table := store.table(table_name)).exists():
            df = table.read().filter(F.col(BATCH_DATE).isin(*status_by_day))
            measure_dfs.append(
                df.select(BATCH_DATE, F.lit(measure), amount.cast("long"))
            )
    totals_df = (
        reduce(DataFrame.union, measure_dfs)
        .groupBy(BATCH_DATE)
        .agg(
            *(
                F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m)
                for m in measures
            )
        )
    )
    status_df = create_local_df(
        store.spark, status_by_day.items(), f"{BATCH_DATE} date, status string"
    )
    return status_df.join(totals_df, BATCH_DATE, "left").fillna(0, list(measures))
