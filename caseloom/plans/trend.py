"""Maintain the weekday trend incrementally, without rescanning the history."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.analyses import (
    count_weekdays,
    sort_weekday_trend,
    weekday_trend,
)
from caseloom.operators.layout import cluster_summaries, coalesce_if_small
from caseloom.operators.resends import get_latest_resends
from caseloom.operators.validation import conform_types
from caseloom.plans.history import get_resend_revisions
from caseloom.schema import BATCH_DATE
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.deliveries import register
from caseloom.sources.feed import DAILY_PREFIX, DAILY_SUFFIX, Feed, FeedFile
from caseloom.sources.store import Batch, Store


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by disease and weekday, and return the sorted trend."""
    totals = counts.groupBy("diagnosis_description", "dayofweek").agg(
        F.sum("count").alias("count")
    )
    return sort_weekday_trend(totals.filter(F.col("count") > 0))


class RunningTrend:
    """Running record counts per disease and weekday across all batches.

    Each batch is aggregated once into a table of per-batch counts. The totals track which
    revisions they include, so an update adds new counts and subtracts superseded ones. An update
    reads only new records and is safe to retry after a failure.
    """

    def __init__(self, store: Store, key: str = BATCH_DATE):
        self.key = key
        self.counts = store.table(f"weekday_counts_by_{key}", key)
        self.totals = store.versioned(f"weekday_totals_by_{key}")

    def load(self, records: DataFrame) -> int:
        """Count new batches and return the version of the totals."""
        self.counts.append(self._count(records))
        return self.catch_up()

    def merge_resends(self, resends: DataFrame) -> int:
        """Replace each corrected day's counts with those of its latest resend."""
        return self.recount(get_latest_resends(resends), get_resend_revisions(resends))

    def recount(self, records: DataFrame, revisions: Mapping[Batch, int]) -> int:
        """Recount the batches in ``revisions``, superseding any lower revisions."""
        self.replace_counts(count_weekdays(records, self.key), revisions)
        return self.catch_up()

    def replace_counts(self, counts: DataFrame, revisions: Mapping[Batch, int]) -> None:
        """Write precomputed batch counts. The totals pick them up on their next update."""
        self.counts.write(cluster_summaries(counts, self.key), revisions)

    def catch_up(self) -> int:
        """Sync the totals with the stored counts and return their version."""
        return self._update_totals(self.counts.revisions())

    def restate(self, totals: DataFrame, min_version: int) -> None:
        """Replace the running totals with fully recomputed ones."""
        version = self.totals.latest()
        self.totals.write(
            totals, max(version + 1, min_version), self.totals.note(version)
        )

    def read(self) -> DataFrame:
        return self.totals.snapshot()

    def superseded(self) -> list[str]:
        """Return the folders of superseded counts and totals."""
        folders = [
            f"{self.totals.path}/version={version}"
            for version in self.totals.versions()[:-1]
        ]
        return self.counts.superseded() + folders

    def _count(self, records: DataFrame) -> DataFrame:
        return cluster_summaries(count_weekdays(records, self.key), self.key)

    def _update_totals(self, revisions: Mapping[Batch, int]) -> int:
        target = {str(batch): revision for batch, revision in revisions.items()}
        version = self.totals.latest()
        applied = {} if version is None else self.totals.note(version)
        if version is not None and applied == target:
            return version

        changes = self.counts.read(dict(target.items() - applied.items())).drop(
            self.key
        )
        if version is not None:
            stale_counts = self.counts.read(
                dict(applied.items() - target.items())
            ).drop(self.key)
            retractions = stale_counts.withColumn("count", -F.col("count"))
            changes = changes.unionByName(retractions).unionByName(
                self.totals.snapshot()
            )
        return self.totals.append(sum_counts(coalesce_if_small(changes)), note=target)


class FeedTrend(RunningTrend):
    """The trend over the uncleaned records of every CSV file in a feed, regardless of file date.

    Only records of erased patients are excluded.
    """

    def __init__(self, feed: Feed, store: Store):
        super().__init__(store, "file_name")
        self.feed = feed

    def adopt(self, counts: DataFrame, files: Iterable[FeedFile]) -> None:
        """Reuse counts keyed by batch date for registered daily files, to avoid rereading them."""
        date_str = F.date_format(BATCH_DATE, "yyyyMMdd")
        file_name = F.concat(F.lit(DAILY_PREFIX), date_str, F.lit(DAILY_SUFFIX)).alias(
            self.key
        )
        revisions = {file.name: file.revision for file in files}
        self.replace_counts(counts.select(file_name, "*").drop(BATCH_DATE), revisions)

    def refresh(self, listing: Iterable[FeedFile] | None = None) -> int:
        """Sync with added, modified and deleted files, and return the version of the totals.

        Pass ``listing`` to avoid listing the feed again.
        """
        listing = self.feed.files() if listing is None else listing
        files = register((file for file in listing if file.is_csv), self.counts.store)
        revisions = {file.name: file.revision for file in files}
        version = self.totals.latest()
        if version is not None and self.totals.note(version) == revisions:
            return version
        self.count(files)
        return self._update_totals(revisions)

    def count(self, files: Sequence[FeedFile]) -> None:
        """Read and count the given registered files, skipping those already counted."""
        pending = self.counts.missing({file.name: file.revision for file in files})
        if pending or not self.counts.exists():
            raw_df = self.feed.read_records(
                file for file in files if file.name in pending
            )
            raw_df = Blocklist(self.counts.store).screen(raw_df)
            self.counts.write(
                self._count(conform_types(raw_df, keep=[self.key])), pending
            )


def recompute_trend(
    feed: Feed, store: Store, table_name: str = "weekday_trend"
) -> DataFrame:
    """Recompute the trend from every CSV file in a feed, then write and return it."""
    table = store.versioned(table_name)
    raw_df = Blocklist(store).screen(feed.read_records(feed.csv_files()))
    table.append(weekday_trend(conform_types(raw_df)))
    return table.snapshot()
