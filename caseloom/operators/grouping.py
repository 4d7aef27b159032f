"""Aggregation by high-cardinality keys, with bounded partition sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.layout import MAX_ROWS_PER_TASK, num_partitions_for_input_size

# A key is skewed if it holds a fifth of a task's row limit, estimated as CROWDED_HITS sampled rows.
CROWDED_ROWS = MAX_ROWS_PER_TASK // 5
CROWDED_HITS = 50
# Any key past this limit holds under 0.1% of the rows and is shuffled normally.
MAX_CROWDED_KEYS = 1_000


def aggregate_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str] | None = None,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Group by ``keys`` and aggregate each column in ``aggregations`` with its function.

    Each function must be safe to reapply to partial results, such as ``F.sum`` or ``F.max``.
    The output is partitioned by ``partition_keys``, a subset of ``keys``, so later aggregations
    and windows over these columns need no further shuffle.

    A plain ``groupBy`` first builds a hash table for each input split, which spills and saves
    little when most keys are rare. A large input is therefore shuffled without partial aggregation,
    into a partition count based on its size. Only skewed keys, such as a placeholder id, are
    pre-aggregated. The sample that detects them affects the execution plan, never the result.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]
        return df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.distinct()

    rows, tasks = rows.select(*keys, *aggregations), num_partitions_for_input_size(rows)
    if tasks is None:
        return (
            aggregate(rows).repartition(*partition_keys)
            if partition_keys
            else aggregate(rows)
        )
    partition_keys = partition_keys or keys
    key = F.xxhash64(*partition_keys)
    if hot_keys := _find_skewed_keys(rows, key):
        rows = rows.filter(~key.isin(hot_keys)).union(
            aggregate(rows.filter(key.isin(hot_keys)))
        )
    return aggregate(rows.repartition(tasks, *partition_keys))


def count_rows(
    rows: DataFrame, keys: Sequence[str], partition_keys: Sequence[str] | None = None
) -> DataFrame:
    """Count rows per ``keys`` into a ``records`` column, using :func:`aggregate_by_keys`."""
    unit_counts = rows.withColumn("records", F.lit(1).cast("long"))
    return aggregate_by_keys(unit_counts, keys, partition_keys, records=F.sum)


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, if given. The keys must not be skewed."""
    return rows.repartition(tasks, *keys) if tasks else rows


def _find_skewed_keys(rows: DataFrame, key: Column) -> list[int]:
    sample_counts = (
        rows.sample(CROWDED_HITS / CROWDED_ROWS, seed=0).groupBy(key).count()
    )
    hot_key_counts = sample_counts.filter(F.col("count") >= CROWDED_HITS).orderBy(
        F.desc("count")
    )
    return [value for value, _ in hot_key_counts.take(MAX_CROWDED_KEYS)]
