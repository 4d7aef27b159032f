"""Partition sizing, clustering by day for writes, and broadcast joins with per-day lookups."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from caseloom.common.literal import create_local_df
from caseloom.schema import BATCH_DATE

ROWS_PER_WRITER = 250_000
# Below these sizes, task startup and shuffle overhead outweigh the work itself.
MIN_ROWS_PER_TASK = 25_000
MIN_TASK_BYTES = 1 << 20
# The most a task can group or sort in memory, as a row count and as Parquet file size.
MAX_ROWS_PER_TASK = 500_000
MAX_TASK_BYTES = 4 << 20
# Spark's default size estimate for a source without statistics.
UNKNOWN_SIZE = 2**63 - 1
# Log2 of the number of consecutive rows in an input partition that share a salt.
SALT_RUN_BITS = 10


def row_salt() -> Column:
    """Return a salt shared by each short run of input rows and stable across task retries."""
    return F.shiftright(F.monotonically_increasing_id(), SALT_RUN_BITS)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents AQE coalescing.

    AQE coalesces by compressed size, and duplicate rows compress to almost nothing.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(rows: DataFrame, row_count: int) -> int:
    """Return the session's shuffle partition count, adjusted up or down to suit ``row_count``."""
    num_partitions = min(
        get_shuffle_partitions(rows), row_count // MIN_ROWS_PER_TASK + 1
    )
    return max(num_partitions, row_count // MAX_ROWS_PER_TASK + 1)


def num_partitions_for_input_size(rows: DataFrame) -> int | None:
    """Return a partition count for the input size, or None if it is unknown or fits in two tasks.

    By default, Spark coalesces partitions by compressed size and never exceeds the session's
    partition count, so partitions grow with the input. The size comes from plan statistics and
    triggers no job. A table that is scanned twice counts once.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = {
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    }
    size = sum(leaf_size for leaf_size in leaf_sizes if leaf_size < UNKNOWN_SIZE)
    if size <= 2 * MAX_TASK_BYTES:
        return None
    return max(
        size // MAX_TASK_BYTES + 1,
        min(get_shuffle_partitions(rows), size // MIN_TASK_BYTES),
    )


def coalesce_if_small(counts: DataFrame) -> DataFrame:
    """Coalesce stored aggregates to one partition if they are too small to justify a second task.

    Spark then groups, sorts and writes them in one job, with no shuffle. The size estimate is the
    one Spark uses for broadcast decisions. Larger tables are returned unchanged.
    """
    size = counts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return counts.coalesce(1) if int(str(size)) <= MIN_TASK_BYTES else counts


def join_by_day(
    records: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = (BATCH_DATE,),
    how: str = "left",
) -> DataFrame:
    """Join with ``lookup``, which must have at most one narrow row per value of the first join key.

    If that key is a date, ``lookup`` is bounded by the number of days, so it is broadcast to avoid
    shuffling the records of a large day. For other key types, Spark's broadcast threshold applies.
    """
    is_date_key = isinstance(lookup.schema[on[0]].dataType, DateType)
    return records.join(F.broadcast(lookup) if is_date_key else lookup, list(on), how)


def cluster_summaries(rows: DataFrame, key: str = BATCH_DATE) -> DataFrame:
    """Rebalance aggregated rows by ``key``, letting Spark split oversized partitions."""
    return rows.hint("rebalance", key)


def cluster_records(
    records: DataFrame, day: str = BATCH_DATE, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition records by day to keep the number of output files low.

    Spark splits partitions by compressed size, so it misses days that are large due to duplicates.
    Rows are therefore counted per day first, which scans one column, and large days are salted
    across several writers. Pass ``sized_like`` to count it instead when ``records`` is expensive
    to compute twice.
    """
    sizing_df = records if sized_like is None else sized_like
    return _repartition_for_write(records, day, sizing_df.groupBy(day).count())


def cluster_counted_records(
    records: DataFrame, day: str, sizes: Mapping[date, int]
) -> DataFrame:
    """Like :func:`cluster_records`, but use known row counts per day to skip the extra scan."""
    counts = create_local_df(
        records.sparkSession, sizes.items(), f"{day} date, count long"
    )
    return _repartition_for_write(records, day, counts)


def _repartition_for_write(
    records: DataFrame, day: str, counts: DataFrame
) -> DataFrame:
    num_writers = F.ceil(F.col("count") / ROWS_PER_WRITER)
    tasks = max(
        get_shuffle_partitions(records), num_partitions_for_input_size(records) or 0
    )
    writer_index = F.pmod("salt", F.coalesce("writers", F.lit(1))).cast("int")
    return (
        join_by_day(records, counts.select(day, num_writers.alias("writers")), [day])
        .withColumn("salt", F.xxhash64(row_salt()))
        # Assign consecutive partition ids to a day's writers to avoid collisions between them.
        .repartitionById(tasks, F.pmod(F.hash(day), 2**30) + writer_index)
        .select(*records.columns)
    )
