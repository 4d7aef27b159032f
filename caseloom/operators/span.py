"""Helpers for the date range covered by the batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.dates import explode_date_range
from caseloom.schema import BATCH_DATE


def get_batch_date_range(records: DataFrame) -> tuple[Column, Column]:
    """Return the first and last batch dates from a scalar subquery that Spark evaluates once."""
    bounds = records.agg(F.array(F.min(BATCH_DATE), F.max(BATCH_DATE))).scalar()
    return bounds[0], bounds[1]


def build_date_spine(records: DataFrame) -> DataFrame:
    """Return one row per day from the first batch to the last, including days without a file."""
    bounds = records.agg(
        F.min(BATCH_DATE).alias("first"), F.max(BATCH_DATE).alias("last")
    )
    return bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias(BATCH_DATE)
    )
