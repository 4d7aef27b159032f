"""Incremental tables that can be read without scanning their full history."""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.sources.store import Store


class MergeOnReadTable:
    """Stores each load as a separate delta and merges the deltas on read.

    ``merge`` reduces deltas, which have a ``version`` column, to one row per key with the same
    schema. Once the deltas since the last snapshot are as large as that snapshot, they are
    compacted into a new one. This bounds amortized write amplification to about 3x and read
    amplification to about 2x.
    """

    # Minimum number of deltas that makes compaction worthwhile.
    MIN_CHANGES = 8

    def __init__(
        self, store: Store, name: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.changes = store.versioned(name)
        self.snapshots = store.versioned(f"{name}_snapshots")
        self.merge = merge

    def write(self, df: DataFrame, version: int, metadata: Any = None) -> bool:
        """Write ``df`` as the delta for ``version`` and return whether the version was new."""
        written = self.changes.write(df, version, metadata)
        snapshot_version, delta_versions = self._unmerged()
        if len(delta_versions) >= self.MIN_CHANGES and (
            snapshot_version is None
            or sum(map(self.changes.size, delta_versions))
            >= self.snapshots.size(snapshot_version)
        ):
            self.snapshots.write(self.read(), delta_versions[-1])
        return written

    def read(self) -> DataFrame:
        snapshot_version, delta_versions = self._unmerged()
        deltas = self.changes.read(delta_versions)
        return self.merge(
            deltas
            if snapshot_version is None
            else deltas.unionByName(self.snapshots.read([snapshot_version]))
        )

    def _unmerged(self) -> tuple[int | None, list[int]]:
        snapshot_version = self.snapshots.latest()
        versions = self.changes.versions()
        return snapshot_version, [
            version
            for version in versions
            if snapshot_version is None or version > snapshot_version
        ]


class DateIndexedTable:
    """An incremental table that indexes each version's date range for data skipping."""

    def __init__(self, store: Store, name: str, date_col: str):
        self.table = store.versioned(name)
        self.day = date_col

    def span_of(self, df: DataFrame) -> tuple[date, date] | None:
        """Return the min and max date in ``df``, or None if it has no dates."""
        min_date, max_date = df.agg(F.min(self.day), F.max(self.day)).first()
        return (min_date, max_date) if min_date else None

    def spans(self, before: int) -> dict[int, tuple[date, date]]:
        """Return date ranges of versions below ``before``. Each version stores a cumulative index."""
        latest_version = max(
            (version for version in self.table.versions() if version < before),
            default=None,
        )
        index = {} if latest_version is None else self.table.note(latest_version)
        return {
            int(version): tuple(map(date.fromisoformat, date_range))
            for version, date_range in index.items()
        }

    def write(
        self, df: DataFrame, version: int, date_range: tuple[date, date] | None
    ) -> None:
        """Write ``df``, whose dates must fall within ``date_range``, unless the version exists."""
        date_ranges = self.spans(version) | (
            {version: date_range} if date_range else {}
        )
        self.table.write(
            df,
            version,
            {v: list(map(str, bounds)) for v, bounds in date_ranges.items()},
        )

    def between(self, start_date: date, end_date: date, before: int) -> DataFrame:
        """Read an inclusive date range, scanning only the overlapping versions below ``before``."""
        date_ranges = self.spans(before).items()
        df = self.table.read(
            version
            for version, (min_date, max_date) in date_ranges
            if min_date <= end_date and start_date <= max_date
        )
        return df.filter(F.col(self.day).between(start_date, end_date)).drop("version")
