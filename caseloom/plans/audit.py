"""Audit the daily job's seven tables against their source and repair any discrepancies.

Files can be lost or duplicated, and a source can be corrected outside the job. The audit therefore
does not rely on the ledger or revision numbers: it recomputes the expected output from the source
and compares contents. Each daily partition is first compared by row count and two 64-bit checksums,
which avoids shuffling rows. Only mismatched partitions are then compared row by row.

A repair writes a higher revision of only the affected days in the affected tables. As elsewhere,
old revisions are left to a retention policy. Mirrors and exports are not audited.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import replace
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from caseloom.common.concurrency import run_concurrently
from caseloom.common.literal import is_one_of, create_local_df
from caseloom.common.scratch import materialize
from caseloom.functions.checksums import row_hash, sum_of_hashes
from caseloom.operators.analyses import weekday_trend
from caseloom.operators.grouping import aggregate_by_keys
from caseloom.operators.layout import cluster_records
from caseloom.operators.validation import conform_types, require_columns
from caseloom.plans.batches import store_trend
from caseloom.plans.daily import LEDGER_TABLE, mark_days_complete
from caseloom.plans.results import (
    DERIVED_TABLES,
    RAW_ARCHIVE,
    WEEKDAY_TREND,
    DailyResults,
)
from caseloom.plans.trend import FeedTrend, RunningTrend, sum_counts
from caseloom.schema import BATCH_DATE
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.deliveries import mark_redelivered
from caseloom.sources.feed import Feed, as_text_records, daily_file_name
from caseloom.sources.store import Store, next_revisions

FINDINGS_TABLE = "audit_findings"
FINDINGS_SCHEMA = f"{BATCH_DATE} date, table_name string, stored_rows long, missing_rows long, surplus_rows long"
DAILY_TABLES = (RAW_ARCHIVE, *DERIVED_TABLES)


class Finding(NamedTuple):
    """Audit result for one table and day. ``day`` is None for the trend, which spans all history.

    Duplicate rows are counted individually, the comparison is null-safe, and a changed row counts
    as both missing and surplus.
    """

    day: date | None
    table: str
    stored_rows: int
    missing_rows: int
    surplus_rows: int

    @property
    def is_fault(self) -> bool:
        return bool(self.missing_rows or self.surplus_rows)


class Audit(ABC):
    """Compare ``store`` with its expected contents for ``archived_days`` and ``analysed_days``.

    Erased patients are excluded from the expected data. Unreadable files count as missing.
    """

    def __init__(
        self,
        store: Store,
        archive_df: DataFrame,
        daily_results: DailyResults,
        totals_df: DataFrame,
        archived_days: list[date],
        analysed_days: list[date],
    ):
        self.store = store
        self._derived = daily_results
        self._totals = totals_df
        self._expected = {name: daily_results.rows(name) for name in DERIVED_TABLES}
        self._expected |= {
            RAW_ARCHIVE: archive_df,
            WEEKDAY_TREND: _with_null_batch_date(totals_df),
        }
        self._days = dict.fromkeys(DAILY_TABLES, analysed_days) | {
            RAW_ARCHIVE: archived_days
        }
        self._days[WEEKDAY_TREND] = [None]
        self._trend_days = sorted(
            [*store.table(WEEKDAY_TREND).revisions(), *analysed_days]
        )[-1:]

    @cached_property
    def findings(self) -> list[Finding]:
        """Compare each table day by day and save the results as a version of ``FINDINGS_TABLE``."""
        lenient_store = replace(
            self.store, options={**self.store.options, "ignoreCorruptFiles": "true"}
        )
        stored_dfs = {name: self._stored(lenient_store, name) for name in self._days}
        actual = _collect_daily_metrics(_compute_checksums, stored_dfs)
        expected = _collect_daily_metrics(_compute_checksums, self._expected)

        mismatched_days = defaultdict(list)
        for name, day in actual.keys() | expected.keys():
            if actual.get((name, day)) != expected.get((name, day)):
                mismatched_days[name].append(day)
        signed_dfs = {
            name: _union_with_sign(self._expected[name], stored_dfs[name]).filter(
                _batch_date_filter(days)
            )
            for name, days in mismatched_days.items()
        }
        differences = _collect_daily_metrics(_differences, signed_dfs)

        findings = [
            Finding(
                day,
                name,
                actual.get((name, day), [0])[0],
                *differences.get((name, day), (0, 0)),
            )
            for name, days in self._days.items()
            for day in days
        ]
        findings_df = create_local_df(
            self.store.spark, findings, FINDINGS_SCHEMA
        ).coalesce(1)
        self.store.versioned(FINDINGS_TABLE).append(
            findings_df.withColumn("audited_at", F.current_timestamp())
        )
        return findings

    def repair(self) -> DataFrame:
        """Rewrite mismatched partitions and return the findings with ``final_rows`` read back.

        If the repair is interrupted, the next audit detects the remaining discrepancies.
        """
        mismatched_days = defaultdict(list)
        for finding in self.findings:
            if finding.is_fault:
                mismatched_days[finding.table].append(finding.day)
        days = {day for name in DAILY_TABLES for day in mismatched_days[name]}
        revisions = next_revisions(
            map(self.store.table, (*DAILY_TABLES, LEDGER_TABLE)), days
        )
        revisions_by_table = {
            name: {day: revisions[day] for day in mismatched_days[name]}
            for name in DAILY_TABLES
        }

        self._begin(revisions)
        write_tasks = (
            partial(self._write, name, revisions_by_table[name])
            for name in DAILY_TABLES
        )
        run_concurrently(self.store.spark, write_tasks)
        trend = self._finish()
        if mismatched_days[WEEKDAY_TREND] and self._trend_days:
            (min_revision,) = next_revisions(
                [self.store.table(WEEKDAY_TREND)], self._trend_days
            ).values()
            trend.restate(self._totals, min_revision)
            store_trend(self.store, trend, self._trend_days)

        stored_dfs = {name: self._stored(self.store, name) for name in self._days}
        final_counts = _collect_daily_metrics(
            lambda rows: rows.groupBy(BATCH_DATE).count(), stored_dfs
        )
        rows = [
            (*finding, *final_counts.get((finding.table, finding.day), [0]))
            for finding in self.findings
        ]
        return create_local_df(
            self.store.spark, rows, f"{FINDINGS_SCHEMA}, final_rows long"
        )

    def _begin(self, revisions: Mapping[date, int]) -> None:
        """Hook called before the repaired days are written with ``revisions``."""

    @abstractmethod
    def _finish(self) -> RunningTrend:
        """Sync the job's state with the repaired tables and return its trend."""

    def _write(self, table_name: str, revisions: Mapping[date, int]) -> None:
        if table_name == RAW_ARCHIVE:
            df = self._expected[table_name].filter(_batch_date_filter(revisions))
            self.store.table(table_name).write(cluster_records(df), revisions)
        else:
            self._derived.write(self.store, table_name, revisions)

    def _stored(self, store: Store, table_name: str) -> DataFrame:
        table = store.table(table_name)
        is_trend = table_name == WEEKDAY_TREND
        if not table.exists():
            return self._expected[table_name].limit(0)
        revisions = table.revisions()
        # Readers see the latest stored trend, even if the source now has later days.
        audited_days = (
            list(revisions)[-1:]
            if is_trend
            else revisions.keys() & self._days[table_name]
        )
        df = table.read({day: revisions[day] for day in audited_days})
        df = _with_null_batch_date(df.drop(BATCH_DATE)) if is_trend else df
        return df.select(*self._expected[table_name].columns)


class BatchAudit(Audit):
    """Audit a store populated by ``load_batches`` against the full history in ``records``.

    A stored day that is absent from ``records`` is expected to be empty.
    """

    def __init__(self, store: Store, records: DataFrame):
        if store.table(LEDGER_TABLE).exists():
            raise ValueError(
                f"{store.root} was loaded from a feed, which is its source"
            )
        days = {
            day
            for (day,) in require_columns(records)
            .select(BATCH_DATE)
            .distinct()
            .collect()
        }
        days = sorted(
            days.union(*(store.table(name).revisions() for name in DAILY_TABLES))
        )
        records = Blocklist(store).screen(records)
        archive_df = as_text_records(records)
        daily_results = DailyResults(archive_df, days)
        super().__init__(
            store,
            archive_df,
            daily_results,
            sum_counts(daily_results.weekday_counts()),
            days,
            days,
        )

    def _finish(self) -> RunningTrend:
        trend = RunningTrend(self.store)
        archive_revisions = self.store.table(RAW_ARCHIVE).revisions()
        trend.replace_counts(self._derived.weekday_counts(), archive_revisions)
        trend.catch_up()
        return trend


class FeedAudit(Audit):
    """Audit a store populated by the daily job against the files currently in ``feed``.

    Covers the days that the job has archived or completed and that still have a source file. For
    rejected files and incomplete days, only the archive is audited.
    """

    def __init__(self, store: Store, feed: Feed):
        completed = store.table(LEDGER_TABLE).revisions()
        apply_blocklist = Blocklist(store).screen
        ingested = completed | store.table(RAW_ARCHIVE).revisions()
        self._feed, all_files = feed, feed.csv_files()
        self._files = [file for file in all_files if file.day in ingested]
        accepted_files = [
            file for file in self._files if file.accepted and file.day in completed
        ]
        analysed_days = [file.day for file in accepted_files]

        daily_results = DailyResults(
            apply_blocklist(feed.read_days(accepted_files)), analysed_days
        )
        trend_input_df = conform_types(
            apply_blocklist(feed.read_records(all_files if completed else []))
        )
        totals_df = materialize(weekday_trend(trend_input_df))
        archive_df = apply_blocklist(feed.read_days(self._files))
        archived_days = [file.day for file in self._files]
        super().__init__(
            store,
            archive_df,
            daily_results,
            sum_counts(totals_df),
            archived_days,
            analysed_days,
        )

    def _begin(self, revisions: Mapping[date, int]) -> None:
        # A later delivery must get a higher revision than the repair, regardless of its timestamp.
        mark_redelivered(
            {daily_file_name(day): revision + 1 for day, revision in revisions.items()},
            self.store,
        )

    def _finish(self) -> RunningTrend:
        # These days now match their source files, so their latest revisions are the correct ones.
        tables = map(self.store.table, (*DAILY_TABLES, LEDGER_TABLE))
        next_revision_by_day = next_revisions(tables, self._days[DERIVED_TABLES[0]])
        mark_days_complete(
            self.store,
            self._files,
            {day: next_revision_by_day[day] - 1 for day in next_revision_by_day},
        )
        trend = FeedTrend(self._feed, self.store)
        trend.refresh()
        return trend


def _with_null_batch_date(trend_df: DataFrame) -> DataFrame:
    return trend_df.select(F.lit(None).cast("date").alias(BATCH_DATE), "*")


def _batch_date_filter(days: Collection[date | None]) -> Column:
    return F.lit(True) if None in days else is_one_of(BATCH_DATE, days)


def _comparable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns except the batch date.

    Maps are converted to sorted entry arrays so that Spark can hash and group them.
    """
    return [
        (
            F.sort_array(F.map_entries(name))
            if isinstance(data_type, MapType)
            else F.col(name)
        )
        for name, data_type in ((field.name, field.dataType) for field in rows.schema)
        if name != BATCH_DATE
    ]


def _compute_checksums(rows: DataFrame) -> DataFrame:
    hashes = {
        name: row_hash([F.lit(name), *_comparable_columns(rows)])
        for name in ("high", "low")
    }
    checksums = (sum_of_hashes(name) for name in hashes)
    return rows.withColumns(hashes).groupBy(BATCH_DATE).agg(F.count("*"), *checksums)


def _union_with_sign(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union both inputs as ``row`` structs, with ``sign`` 1 for expected and -1 for stored rows."""
    positive_df, negative_df = (
        df.select(
            BATCH_DATE,
            F.struct(*_comparable_columns(df)).alias("row"),
            F.lit(sign).alias("sign"),
        )
        for df, sign in ((expected_df, 1), (stored_df, -1))
    )
    return positive_df.union(negative_df)


def _differences(signed_df: DataFrame) -> DataFrame:
    """Count missing and surplus rows per day by summing the signs of identical rows.

    Duplicates are combined before the shuffle, so a row that dominates a day does not cause skew.
    """
    net_counts_df = aggregate_by_keys(signed_df, [BATCH_DATE, "row"], sign=F.sum)
    diff_counts = (
        F.sum(F.greatest(sign * F.col("sign"), F.lit(0))) for sign in (1, -1)
    )
    return net_counts_df.groupBy(BATCH_DATE).agg(*diff_counts)


def _collect_daily_metrics(
    metrics_fn: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> dict[tuple[str, date | None], list]:
    """Apply ``metrics_fn`` to each table and collect the results, keyed by table name and day.

    Each table runs as a separate query, because Spark re-plans a union after each of its stages.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, (metrics_fn(df).collect for df in tables.values())
    )
    return {
        (name, day): metrics
        for name, rows in zip(tables, results)
        for day, *metrics in rows
    }
