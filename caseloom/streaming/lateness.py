"""Allowed lateness of a record, relative to its batch date and not its file's arrival time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseloom.schema import BATCH_DATE


def is_on_time(max_delay_days: int) -> Column:
    """Check if a record is dated 0 to ``max_delay_days`` days before its batch date; never null."""
    delay_days = F.datediff(BATCH_DATE, "diagnosis_date")
    return delay_days.isNotNull() & delay_days.between(0, max_delay_days)
