"""Reproducible stratified sampling of records for manual audit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize

NUM_BUCKETS = 512
UNIFORM_STEPS = 2**53


def stratified_sample(
    records: DataFrame, stratum: str = "diagnosis_code", size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` records per stratum, uniformly and without replacement.

    Each duplicate is a separate candidate, and ``weight`` scales the sample back to the population
    totals. The result depends on the seed and the records, not on row order.

    Records are first hashed into buckets and counted to set each bucket's sample quota. Only the
    few buckets with a quota then have to be shuffled.
    """
    # xxhash64 skips nulls, so hash each column's null flag along with the values.
    null_flags = [F.col(name).isNull() for name in records.columns]
    hashed = records.withColumn(
        "row_hash", F.xxhash64(F.lit(seed), *records.columns, *null_flags)
    )
    bucketed = hashed.withColumn("bucket", F.pmod("row_hash", NUM_BUCKETS))

    bucket_counts = (
        bucketed.groupBy(stratum, "bucket")
        .agg(F.count("*").alias("copies"))
        .withColumn("stratum_rows", F.sum("copies").over(Window.partitionBy(stratum)))
    )
    bucket_hash = F.xxhash64(F.lit(seed), stratum, "bucket")
    quotas = materialize(
        _sample_without_replacement(bucket_counts, bucket_hash, [stratum], size)
        .groupBy(stratum, "bucket", "stratum_rows")
        .agg(F.count("*").alias("quota"))
        .toDF("drawn_stratum", "drawn_bucket", "stratum_rows", "quota")
    )

    join_condition = F.col(stratum).eqNullSafe(F.col("drawn_stratum")) & (
        F.col("bucket") == F.col("drawn_bucket")
    )
    candidates = (
        bucketed.join(quotas, join_condition)
        .groupBy(*bucketed.columns, "stratum_rows", "quota")
        .agg(F.count("*").alias("copies"))
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        _sample_without_replacement(
            candidates, F.col("row_hash"), [stratum, "bucket"], size
        )
        .filter(F.col("draw_no") <= F.col("quota"))
        .select(*records.columns, "stratum_rows", weight.alias("weight"))
    )


def _sample_without_replacement(
    counts: DataFrame, row_seed: Column, group_keys: Sequence[str], size: int
) -> DataFrame:
    """Sample up to ``size`` items per group, where each row represents ``copies`` items.

    Each item gets an exponentially distributed arrival time, and the earliest are selected. Only a
    row's first ``size`` times are generated, by accumulating inter-arrival gaps, so the cost per
    row is bounded even with a billion copies.
    """
    copies = F.col("copies")

    def append_arrival_time(acc: Column, index: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64(row_seed, index), UNIFORM_STEPS) + 1
        ) / UNIFORM_STEPS
        previous_time = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        return F.concat(acc, F.array(previous_time - F.log(uniform) / (copies - index)))

    indices = F.sequence(F.lit(0), F.least(copies, F.lit(size)).cast("int") - 1)
    arrival_times = F.aggregate(
        indices, F.array().cast("array<double>"), append_arrival_time
    )
    window = Window.partitionBy(*group_keys).orderBy("time")
    return (
        counts.withColumn("time", F.explode(arrival_times))
        .withColumn("draw_no", F.row_number().over(window))
        .filter(F.col("draw_no") <= size)
    )
