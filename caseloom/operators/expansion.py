"""Expand aggregated counts into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 50_000


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Each count is first split into chunks and repartitioned, so that billions of copies of a single
    row are generated by many tasks in parallel.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    chunk_start = F.col("chunk_start")
    total = F.col(count_col).cast("long")
    chunk_starts = F.sequence(
        F.lit(1).cast("long"), total, F.lit(rows_per_chunk).cast("long")
    )
    chunks = df.filter(total > 0).withColumn("chunk_start", F.explode(chunk_starts))
    indices = F.sequence(chunk_start, F.least(chunk_start + rows_per_chunk - 1, total))
    return (
        chunks.repartition(num_partitions)
        .withColumn(index_col, F.explode(indices))
        .drop("chunk_start")
    )
