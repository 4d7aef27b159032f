"""Aggregate functions for pre-aggregated rows, where each row represents many records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, weight_col: str = "records") -> Column:
    """Sum ``weight_col`` over the rows that match ``condition``, or return 0 if none match."""
    return F.coalesce(
        F.sum(F.when(condition, F.col(weight_col))), F.lit(0).cast("long")
    )


def deterministic_sum(value: Column) -> Column:
    """Sum doubles to nine decimal places so the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def most_frequent(value: Column, weight_col: str = "records") -> Column:
    """Return the ``value`` with the highest ``weight_col``, breaking ties by smallest value."""
    return F.min(F.struct((-F.col(weight_col)).alias("rank"), value.alias("value")))[
        "value"
    ]


def null_if_zero(count: Column) -> Column:
    return F.when(count != 0, count)


def packed_max_by(rank: Column, value: Column) -> tuple[Column, Column]:
    """Return aggregates for the max ``rank`` with a non-null ``value`` and its max ``value``.

    Both inputs are ints. They are packed into one long because taking the max of a struct would
    force a sort aggregate instead of a hash aggregate.
    """
    offset = 2**31
    packed_max = F.max(
        F.shiftleft(rank.cast("long"), 32) + (value.cast("long") + offset)
    )
    return F.shiftright(packed_max, 32).cast("int"), (
        F.pmod(packed_max, 2**32) - offset
    ).cast("int")
