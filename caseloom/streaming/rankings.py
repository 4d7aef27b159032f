"""Top-k diseases over a sliding window of days."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseloom.common.scratch import materialize
from caseloom.functions.dates import explode_date_range
from caseloom.operators.ranking import top_k_per_group
from caseloom.schema import BATCH_DATE
from caseloom.sources.increments import DateIndexedTable
from caseloom.streaming.base import StreamJob, start_stream


@dataclass(kw_only=True)
class TopDiseasesStream(StreamJob):
    """Ranks the ``k`` most frequent diseases in the ``window_days`` ending on each calendar day.

    Each micro-batch stores its counts per day and disease, then ranks only the new or affected
    windows, reading just the daily counts that they cover.
    """

    COUNTS = "streamed_disease_counts"
    TABLE = "streamed_top_diseases"
    KEYS = ("window_end", "place")
    COLUMNS = "window_end date, place int, disease string, count long"

    window_days: int = 7
    k: int = 3

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        self.store.versioned(self.TABLE).declare(StructType.fromDDL(self.COLUMNS))
        # A record with no patient ID is not counted, but its batch date still opens a window.
        cases_df = records_df.select(
            BATCH_DATE,
            F.col("diagnosis_description").alias("disease"),
            F.col("patient_id").isNotNull().alias("is_case"),
        )
        return [
            start_stream(cases_df, self.store, self.TABLE, self._update, self.trigger)
        ]

    def read(self) -> DataFrame:
        return self._keyed(self.TABLE, *self.KEYS).read()

    def _update(self, cases_df: DataFrame, batch_id: int) -> None:
        counts_table = DateIndexedTable(self.store, self.COUNTS, BATCH_DATE)
        daily_df = cases_df.groupBy(BATCH_DATE, "disease").agg(
            F.count_if("is_case").alias("count")
        )
        daily_df = materialize(daily_df)
        date_range = counts_table.span_of(daily_df)
        prior_ends = [end for _, end in counts_table.spans(batch_id).values()]
        counts_table.write(daily_df, batch_id, date_range)
        if date_range:
            # Days without a file also have windows, so fill any gap since the last ranked day.
            first_end = (
                min(date_range[0], max(prior_ends) + timedelta(days=1))
                if prior_ends
                else date_range[0]
            )
            last_end = min(
                max([date_range[1], *prior_ends]),
                date_range[1] + timedelta(self.window_days - 1),
            )
            counts_df = counts_table.between(
                first_end - timedelta(self.window_days - 1), last_end, batch_id + 1
            )
            self._keyed(self.TABLE, *self.KEYS).write(
                self._rank(counts_df, first_end, last_end), batch_id
            )

    def _rank(self, counts_df: DataFrame, first_end: date, last_end: date) -> DataFrame:
        """Rank the top ``k`` diseases in each window ending ``first_end`` through ``last_end``."""
        day = F.col(BATCH_DATE)
        offset_days = self.window_days - 1
        window_ends = explode_date_range(
            F.greatest(day, F.lit(first_end)),
            F.least(F.date_add(day, offset_days), F.lit(last_end)),
        )
        window_counts_df = (
            counts_df.filter(F.col("count") > 0)
            .withColumn("window_end", window_ends)
            .groupBy("window_end", "disease")
            .agg(F.sum("count").alias("count"))
        )
        return top_k_per_group(window_counts_df, ["window_end"], self.k).select(
            "window_end", "place", "disease", "count"
        )
