"""Load the daily job's seven tables from a DataFrame instead of from feed files."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.concurrency import run_concurrently
from caseloom.operators.analyses import sort_weekday_trend
from caseloom.operators.layout import cluster_records, coalesce_if_small
from caseloom.operators.validation import require_columns
from caseloom.plans import results
from caseloom.plans.trend import RunningTrend
from caseloom.schema import BATCH_DATE
from caseloom.sources.store import Store


def load_batches(records: DataFrame, store: Store, mode: str = "append") -> None:
    """Archive ``records`` by batch date, then write each day's report and analyses, and the trend.

    ``mode`` has the same meaning as in ``write_result``. Any output that an earlier failed load
    left unwritten is also written.
    """
    archive = store.table(results.RAW_ARCHIVE)
    trend = RunningTrend(store)
    # Filter out archived days here, because Spark cannot push a filter below the salted shuffle.
    to_archive_df = archive.new_rows(records) if mode == "append" else records
    results.archive_raw(
        cluster_records(require_columns(to_archive_df)), store, mode=mode
    )
    revisions = archive.revisions()
    # The trend is written last, so any day it includes already exists in all other tables.
    pending = trend.counts.missing(revisions)
    if pending or not revisions:
        trend.replace_counts(store_analyses(store, pending).weekday_counts(), pending)
    trend.catch_up()
    store_trend(store, trend, list(revisions)[-1:])


def store_analyses(store: Store, revisions: Mapping[date, int]) -> results.DailyResults:
    """Write the report and analyses for archived days, using the archive's revision numbers."""
    daily_results = results.DailyResults(
        store.table(results.RAW_ARCHIVE).read(revisions), revisions
    )
    write_tasks = (
        partial(daily_results.write, store, name, revisions)
        for name in results.DERIVED_TABLES
    )
    run_concurrently(store.spark, write_tasks)
    return daily_results


def store_trend(store: Store, trend: RunningTrend, days: Iterable[date]) -> None:
    """Write a snapshot of the current trend to the partition for each of ``days``."""
    revisions = dict.fromkeys(days, trend.totals.latest())
    batch_dates = F.array(*map(F.lit, revisions)).cast("array<date>")
    snapshot_df = coalesce_if_small(trend.read()).select(
        F.explode(batch_dates).alias(BATCH_DATE), "*"
    )
    store.table(results.WEEKDAY_TREND).write(sort_weekday_trend(snapshot_df), revisions)
