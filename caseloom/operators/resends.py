"""Apply resent files. Each resend, keyed by batch date and ``resent_at``, overwrites its day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.operators.layout import join_by_day
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS


def get_latest_resend_times(resends: DataFrame) -> DataFrame:
    """Return the latest ``resent_at`` for each batch date."""
    return resends.groupBy(BATCH_DATE).agg(F.max("resent_at").alias("resent_at"))


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the rows of the latest resend for each batch date."""
    keys = [BATCH_DATE, "resent_at"]
    return join_by_day(resends, get_latest_resend_times(resends), keys, "semi").select(
        *resends.columns
    )


def apply_resends(records: DataFrame, resends: DataFrame) -> DataFrame:
    """Overwrite or insert each resent batch in ``records``, using its latest resend."""
    # Materialize to avoid recomputing the latest resend times whenever the result is read.
    latest_times = materialize(get_latest_resend_times(resends))
    corrected = join_by_day(resends, latest_times, latest_times.columns, "semi").select(
        *records.columns
    )
    return join_by_day(records, latest_times, how="anti").unionByName(corrected)


def resent_day_diff(records: DataFrame, resends: DataFrame) -> DataFrame:
    """Return the records whose occurrence count changes when the resends are applied.

    An updated record appears as two rows: a deletion and an insertion.
    """
    keys = [BATCH_DATE, *RECORD_COLUMNS]
    old_records = join_by_day(records, get_latest_resend_times(resends), how="semi")
    combined = old_records.select(*keys, F.lit(False).alias("is_new")).union(
        get_latest_resends(resends).select(*keys, F.lit(True))
    )
    return (
        combined.groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )
