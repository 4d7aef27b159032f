"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or none for an empty range."""
    epoch_days = F.when(start <= end, F.sequence(F.unix_date(start), F.unix_date(end)))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date))
