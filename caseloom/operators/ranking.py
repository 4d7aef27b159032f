"""Skew-tolerant sorting and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.operators.layout import get_shuffle_partitions, row_salt
from caseloom.schema import get_batch_keys


def top_k_per_group(counts: DataFrame, group_keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows of each group by ``count``, with their rank in ``place``.

    Ties are broken by ``disease`` in ascending order. Spark applies the limit before the shuffle,
    so each task emits at most ``k`` rows per group.
    """
    window = Window.partitionBy(*group_keys).orderBy(F.desc("count"), "disease")
    return counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def sort_batches(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort each batch by ``sort_cols``, breaking ties with the remaining columns."""
    return rows.orderBy(*get_batch_keys(rows), *sort_cols, *rows.columns)


def sort_batches_salted(
    rows: DataFrame, *sort_cols: Column | str, tasks: int | None = None
) -> DataFrame:
    """Like :func:`sort_batches`, but salted to handle any number of duplicate rows.

    A sort sends equal keys to one partition. Appending a salt to the range key splits duplicates
    evenly across ``tasks`` partitions, which defaults to the session's shuffle partition count.
    """
    sort_keys = [*get_batch_keys(rows), *sort_cols, *rows.columns]
    return (
        rows.withColumn("salt", row_salt())
        .repartitionByRange(tasks or get_shuffle_partitions(rows), *sort_keys, "salt")
        .drop("salt")
        .sortWithinPartitions(*sort_keys)
    )
