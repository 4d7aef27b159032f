"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caseloom.common.files import FileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tables materialized in the innermost ``interim_tables`` block, each with its cleanup callback.
_intermediate_results: ContextVar[list[tuple[DataFrame, Callable[[], object]]]] = (
    ContextVar("interim")
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseloom-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet files and read it back.

    This truncates the lineage and gives Spark accurate size statistics. The result is broadcast in
    a join only if it is smaller than ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides
    are reshuffled, which is the plan shape adaptive query execution needs to split skewed keys.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, parent := shared_folder(spark))
    temp_dir = fs.temporary_folder(parent, "table")
    df.write.parquet(f"{temp_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(
        escape_glob(f"{temp_dir}/rows")
    )
    _intermediate_results.get([]).append(
        (materialized_df, lambda: fs.withdraw(temp_dir))
    )
    return materialized_df


@contextmanager
def interim_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that deletes all tables materialized so far in this block except one.

    A multi-step pipeline then needs storage for only two intermediate results at a time.
    """
    tracked_tables = []

    def keep_only(retained_df: DataFrame) -> DataFrame:
        for df, cleanup in tracked_tables:
            if df is not retained_df:
                cleanup()
        return retained_df

    token = _intermediate_results.set(tracked_tables)
    try:
        yield keep_only
    finally:
        _intermediate_results.reset(token)
