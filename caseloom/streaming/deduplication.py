"""Deduplicate a stream of records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.grouping import aggregate_by_keys
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS
from caseloom.sources.increments import DateIndexedTable
from caseloom.streaming.base import StreamJob, start_stream
from caseloom.streaming.lateness import is_on_time


@dataclass(kw_only=True)
class DeduplicationStream(StreamJob):
    """Appends the first occurrence of each distinct record, with its ``first_file_date``.

    Records with no patient ID, or not dated within ``late_days`` before their file, are
    quarantined. Each micro-batch therefore covers a narrow date range and is deduplicated against
    only the stored records in that range. A watermark would evict that state and drop late files.
    """

    TABLE = "streamed_distinct_records"
    SET_ASIDE = "streamed_distinct_records_set_aside"

    late_days: int = 30

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        is_valid = F.col("patient_id").isNotNull() & is_on_time(self.late_days)
        valid_df = records_df.filter(is_valid).select(
            *RECORD_COLUMNS, F.col(BATCH_DATE).alias("first_file_date")
        )
        self.store.versioned(self.TABLE).declare(valid_df.schema)
        return [
            start_stream(valid_df, self.store, self.TABLE, self._pass_on, self.trigger),
            self._store_changes(records_df.filter(~is_valid), self.SET_ASIDE),
        ]

    def read(self) -> DataFrame:
        return self._all_rows(self.TABLE)

    def read_set_aside(self) -> DataFrame:
        return self._all_rows(self.SET_ASIDE)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        table = DateIndexedTable(self.store, self.TABLE, "diagnosis_date")
        new_df = batch_df
        if date_range := table.span_of(batch_df):
            # A single aggregation deduplicates both within the batch and against stored records.
            stored_df = table.between(*date_range, before=batch_id).withColumn(
                "is_stored", F.lit(True)
            )
            combined_df = batch_df.withColumn("is_stored", F.lit(False)).unionByName(
                stored_df
            )
            deduplicated_df = aggregate_by_keys(
                combined_df, RECORD_COLUMNS, first_file_date=F.min, is_stored=F.max
            )
            new_df = deduplicated_df.filter(~F.col("is_stored")).drop("is_stored")
        table.write(new_df, batch_id, date_range)
