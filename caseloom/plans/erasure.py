"""Erase patients from the daily job's tables, as if their records had never been ingested.

The IDs are added to the store's blocklist first, so later loads cannot reintroduce them. Each
affected day is then rewritten from its archive, under a revision higher than any existing one.
Unaffected days are scanned (one column only) but not rewritten. A receipt marks the request as
complete; until it is written, the next call resumes the request.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.operators.validation import conform_types
from caseloom.plans import results
from caseloom.plans.batches import store_analyses, store_trend
from caseloom.plans.daily import LEDGER_TABLE
from caseloom.plans.results import DERIVED_TABLES
from caseloom.plans.trend import FeedTrend, RunningTrend
from caseloom.schema import BATCH_DATE
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.deliveries import mark_redelivered
from caseloom.sources.feed import Feed, daily_file_name
from caseloom.sources.store import FIRST_REVISION, BatchTable, Store, next_revisions

RECEIPTS_TABLE = "erasures"
RECEIPTS_SCHEMA = f"{BATCH_DATE} date, erased_rows long, restated_as long"


class ErasureResult(NamedTuple):
    """Erased row counts per day across all requests, and the folders that still need deleting."""

    erased_rows: dict[date, int]
    left_to_remove: list[str]


def erase_patients(
    store: Store, patients: DataFrame, feed: Feed | None = None
) -> ErasureResult:
    """Erase every ``patient_id`` in ``patients``, using the matching rules of ``Blocklist``.

    The archive, reports, analyses and weekday trend are restated, so the medians used to impute
    ages may change. A day that loses all its records is kept as an empty batch. Erasing the same
    IDs again writes nothing. If the store was loaded from a feed, ``feed`` is required to
    recompute the trend.

    Superseded revisions still contain the records. Those written by this ``store`` instance are
    deleted. Those from earlier runs are never deleted here: they are listed in ``left_to_remove``,
    and the erasure is complete only once their owner has deleted them. The feed's source files,
    mirrors, exports and other jobs' tables are not modified.
    """
    if feed is None and RunningTrend(store, "file_name").totals.exists():
        raise ValueError(
            f"{store.root} was loaded from a feed, which the trend needs again"
        )
    blocklist = Blocklist(store)
    receipts = store.versioned(RECEIPTS_TABLE)
    request_version = blocklist.add(patients)
    completed_version = receipts.latest()
    if request_version is None:
        return ErasureResult({}, [])

    trend = FeedTrend(feed, store) if feed else RunningTrend(store)
    tables = [*map(store.table, (results.RAW_ARCHIVE, *DERIVED_TABLES))]
    if request_version != completed_version:
        erased_counts = _count_matches(tables[0], blocklist, completed_version)
        revisions = next_revisions(
            tables if feed else [*tables, trend.counts], erased_counts
        )
        if feed:
            _mark_files_for_reprocessing(feed, store, revisions, completed_version)
        _restate_days(store, revisions)
        _restate_trend(store, trend, revisions)
        receipt_rows = [
            (day, erased_counts[day], revision) for day, revision in revisions.items()
        ]
        receipts.write(
            create_local_df(store.spark, receipt_rows, RECEIPTS_SCHEMA), request_version
        )

    receipts_by_day = receipts.increments().groupBy(BATCH_DATE)
    totals = receipts_by_day.agg(F.sum("erased_rows"), F.max("restated_as")).collect()
    restated_revisions = {day: revision for day, _, revision in totals}
    stale_folders = [
        folder for table in tables for folder in table.superseded(restated_revisions)
    ]
    # Old counts contain no IDs, but diffing them against the new ones would reveal the diseases.
    stale_folders += (
        store.table(results.WEEKDAY_TREND).superseded() + trend.superseded()
    )
    remaining_folders = [
        folder for folder in stale_folders if not store.files.withdraw(folder)
    ]
    return ErasureResult(
        {day: count for day, count, _ in sorted(totals)}, remaining_folders
    )


def _count_matches(
    archive: BatchTable, blocklist: Blocklist, after: int | None
) -> dict[date, int]:
    """Count blocklist matches per day, using the day's latest revision that has any."""
    if not archive.exists():
        return {}
    counts = (
        blocklist.matches(archive.read_all(), after)
        .groupBy(BATCH_DATE, "revision")
        .count()
    )
    return dict(counts.groupBy(BATCH_DATE).agg(F.max_by("count", "revision")).collect())


def _mark_files_for_reprocessing(
    feed: Feed, store: Store, revisions: Mapping[date, int], after: int | None
) -> None:
    """Mark matching files for recounting, and give later deliveries revisions above the erasure."""
    matches = Blocklist(store).matches(feed.read_records(feed.csv_files()), after)
    min_revisions = {
        name: FIRST_REVISION
        for (name,) in matches.select("file_name").distinct().collect()
    }
    mark_redelivered(
        min_revisions
        | {daily_file_name(day): rev + 2 for day, rev in revisions.items()},
        store,
    )


def _restate_days(store: Store, revisions: Mapping[date, int]) -> None:
    if not revisions:
        return
    archive = store.table(results.RAW_ARCHIVE)
    ledger = store.table(LEDGER_TABLE)
    drop_blocked = Blocklist(store).screen
    archived = archive.revisions()
    completed = {
        day: rev for day, rev in ledger.revisions().items() if day in revisions
    }
    source_revisions = {day: archived[day] for day in revisions} | archive.revisions(
        up_to=completed
    )

    # A rejected or partially loaded file newer than the completed one remains the latest revision.
    newer = {
        day: archived[day]
        for day in revisions
        if archived[day] != source_revisions[day]
    }
    archive.write(
        drop_blocked(archive.read(newer)), {day: revisions[day] + 1 for day in newer}
    )
    archive.write(drop_blocked(archive.read(source_revisions)), revisions)

    analysed_days = {
        day for name in DERIVED_TABLES for day in store.table(name).revisions()
    }
    store_analyses(
        store, {day: revisions[day] for day in revisions if day in analysed_days}
    )
    if completed:
        ledger.write(ledger.read(completed), {day: revisions[day] for day in completed})


def _restate_trend(
    store: Store, trend: RunningTrend, revisions: Mapping[date, int]
) -> None:
    if isinstance(trend, FeedTrend):
        trend.refresh()
    elif to_recount := {
        day: revisions[day] for day in trend.counts.revisions() if day in revisions
    }:
        trend.recount(
            conform_types(store.table(results.RAW_ARCHIVE).read(to_recount)), to_recount
        )
    if trend_revisions := store.table(results.WEEKDAY_TREND).revisions():
        store_trend(store, trend, trend_revisions)
