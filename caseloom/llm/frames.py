"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize

MATERIALIZE_CONF = {
    # A materialised result no longer needs its upstream shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Smaller Arrow batches reduce memory use in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Tasks pre-aggregate per block, so their output depends on row order. If a retried task sees
    # its rows in a different order, the tasks that read its original output are retried too.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory and free shuffle files eagerly."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in MATERIALIZE_CONF}
    try:
        for name, value in MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_digest() -> Column:
    """Hash ``text`` to distinguish different texts that share a ``doc_id``."""
    return F.xxhash64("text")


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a top-level column."""
    temp_name = temp_column_name()
    return _flatten_struct(rows.withColumn(temp_name, struct_col), temp_name)


def left_join_lookup(
    rows: DataFrame, table: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join ``rows`` to ``table``, adding its non-key columns (null for unmatched rows).

    Each join key maps a column name in ``table`` to an expression on ``rows``. The comparison is
    null-safe, so null matches null.
    """
    key_aliases = {key: temp_column_name() for key in join_keys}
    values_alias = temp_column_name()
    lookup_df = table.select(
        *(F.col(key).alias(alias) for key, alias in key_aliases.items()),
        F.struct(
            *(column for column in table.columns if column not in join_keys)
        ).alias(values_alias),
    )
    join_condition = reduce(
        operator.and_,
        (join_keys[key].eqNullSafe(F.col(key_aliases[key])) for key in join_keys),
    )
    return _flatten_struct(
        rows.join(lookup_df, join_condition, "left").drop(*key_aliases.values()),
        values_alias,
    )


def _flatten_struct(rows: DataFrame, struct_name: str) -> DataFrame:
    fields = rows.schema[struct_name].dataType.names
    return rows.withColumns(
        {field: F.col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC32 of its id. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
