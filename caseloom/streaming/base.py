"""Shared components for streaming jobs: a file source, checkpointing and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseloom.common.files import escape_glob
from caseloom.sources.increments import MergeOnReadTable
from caseloom.sources.store import Store

# Process all available data and then stop, which suits a scheduled job. Any other arguments of
# ``DataStreamWriter.trigger`` may be passed instead, such as {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# By default Spark ignores a new file that was last modified over a week before the newest one.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def stream_deliveries(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that arrive under ``input_dir`` as a stream.

    Move a multi-file delivery into ``input_dir`` with a single directory rename, so that it is
    never split across micro-batches.
    """
    return (
        spark.readStream.schema(schema)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(escape_glob(input_dir))
    )


def start_stream(
    df: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: Mapping[str, Any],
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with the new or updated rows of each micro-batch.

    The checkpoint is kept under ``name`` in the store, and a restarted query resumes from it.
    """
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )


@dataclass
class StreamJob(ABC):
    """Base class for jobs that update tables in ``store`` from streamed records with a batch date.

    Each micro-batch is written under its batch ID. Spark replays an uncommitted micro-batch after a
    restart, and IDs that are already stored are skipped, so writes are idempotent.
    """

    store: Store
    trigger: Mapping[str, Any] = field(default_factory=AVAILABLE_NOW_TRIGGER.copy)

    @abstractmethod
    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last stored micro-batch."""

    def _store_changes(self, df: DataFrame, name: str, *keys: str) -> StreamingQuery:
        """Start a query that appends each micro-batch, or upserts it if ``keys`` are given."""
        self.store.versioned(name).declare(df.schema)
        table = self._keyed(name, *keys) if keys else self.store.versioned(name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.write(batch_df, batch_id):
                # Spark commits a micro-batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()

        return start_stream(df, self.store, name, write_batch, self.trigger)

    def _all_rows(self, name: str) -> DataFrame:
        return self.store.versioned(name).increments().drop("version")

    def _keyed(self, name: str, *keys: str) -> MergeOnReadTable:
        """Return a merge-on-read table that resolves each key to its latest row."""

        def get_latest_records(changes_df: DataFrame) -> DataFrame:
            value_columns = [
                column
                for column in changes_df.columns
                if column not in (*keys, "version")
            ]
            return changes_df.groupBy(*keys).agg(
                *(F.max_by(c, "version").alias(c) for c in value_columns)
            )

        return MergeOnReadTable(self.store, name, get_latest_records)
