"""Persist the record history and merge corrected batches into it."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.layout import cluster_records
from caseloom.operators.resends import get_latest_resend_times, get_latest_resends
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS
from caseloom.sources.store import FIRST_REVISION, Store


def get_resend_revisions(resends: DataFrame) -> dict[date, int]:
    """Return a revision for each corrected day that increases with its latest resend time."""
    microsecond = timedelta(microseconds=1)
    return {
        day: FIRST_REVISION + 1 + (resent_at - datetime.min) // microsecond
        for day, resent_at in get_latest_resend_times(resends).collect()
    }


class RecordHistory:
    """Uncleaned records partitioned by batch date; ``resent_at`` is set only for corrections.

    Loads and corrections are idempotent and may arrive in any order. A correction rewrites only
    the days it covers.
    """

    def __init__(self, store: Store, name: str = "diagnosis_history"):
        self.table = store.table(name)

    def load(self, records: DataFrame) -> list[date]:
        """Append the days in ``records`` that are not yet in the history."""
        return self.table.append(
            self._rows(records.withColumn("resent_at", F.lit(None)))
        )

    def merge_resends(self, resends: DataFrame) -> list[date]:
        """Upsert each day for which ``resends`` has a newer file than the stored one."""
        return self.table.write(
            self._rows(get_latest_resends(resends)), get_resend_revisions(resends)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _rows(records: DataFrame) -> DataFrame:
        resent_at = F.col("resent_at").cast("timestamp_ntz")
        return cluster_records(records.select(BATCH_DATE, *RECORD_COLUMNS, resent_at))
