"""Running counts over a stream. Each micro-batch writes only the counts that it updated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.analyses import count_weekdays
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.quality import with_listed_description
from caseloom.operators.validation import conform_types
from caseloom.schema import BATCH_DATE
from caseloom.streaming.base import StreamJob
from caseloom.streaming.lateness import is_on_time


class WeekdayTrendStream(StreamJob):
    """Counts records per disease and weekday, including late and out-of-order data."""

    TABLE = "streamed_weekday_trend"
    KEYS = ("diagnosis_description", "dayofweek")

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        return [self._store_changes(count_weekdays(records_df), self.TABLE, *self.KEYS)]

    def read(self) -> DataFrame:
        return self._keyed(self.TABLE, *self.KEYS).read()


@dataclass(kw_only=True)
class DailyCasesStream(StreamJob):
    """Counts cases per diagnosis date and code, quarantining records outside the allowed lateness.

    The state is one row per date and code, so no watermark is needed, and a file is counted no
    matter how late it arrives.
    """

    TABLE = "streamed_daily_cases"
    SET_ASIDE = "streamed_daily_cases_set_aside"
    KEYS = ("diagnosis_date", "diagnosis_code")

    late_days: int = 7

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        identified_df = drop_null_key(records_df)
        on_time = is_on_time(self.late_days)
        counts_df = (
            identified_df.filter(on_time)
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("cases"),
                F.count_if(F.col(BATCH_DATE) > F.col("diagnosis_date")).alias(
                    "late_cases"
                ),
            )
        )
        return [
            self._store_changes(counts_df, self.TABLE, *self.KEYS),
            self._store_changes(identified_df.filter(~on_time), self.SET_ASIDE),
        ]

    def read(self) -> DataFrame:
        return self._keyed(self.TABLE, *self.KEYS).read()

    def read_set_aside(self) -> DataFrame:
        return self._all_rows(self.SET_ASIDE)


@dataclass(kw_only=True)
class QualityMonitor(StreamJob):
    """Counts missing or invalid IDs, ages, dates and codes in each batch of raw string records.

    Counts do not depend on how a batch is split across deliveries. A batch is flagged when the
    failure rate of any single check exceeds ``1 / one_in``.
    """

    TABLE = "streamed_batch_quality"

    codes: DataFrame
    one_in: int = 10

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        null_checks = {
            "no_id": "patient_id",
            "bad_age": "age",
            "bad_date": "diagnosis_date",
            "bad_code": "listed_description",
        }
        failure_counts = [
            F.count_if(F.col(column).isNull()).alias(check)
            for check, column in null_checks.items()
        ]
        counts_df = (
            with_listed_description(conform_types(records_df), self.codes)
            .groupBy(BATCH_DATE)
            .agg(F.count("*").alias("records"), *failure_counts)
            .withColumn(
                "alert", F.greatest(*null_checks) * self.one_in > F.col("records")
            )
        )
        return [self._store_changes(counts_df, self.TABLE, BATCH_DATE)]

    def read(self) -> DataFrame:
        return self._keyed(self.TABLE, BATCH_DATE).read()
