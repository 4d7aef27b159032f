"""Query plan and partitioning tests under data skew, where one key holds a third of all rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseloom.operators import analyses, layout, patients
from caseloom.operators.cleaning import clean_records
from caseloom.operators.spelling import standardize_records
from caseloom.queries import daily
from caseloom.sources.tables import read_batches, read_codes
from tests.support import day, get_final_plan, collect_sorted_rows, settings

NUM_ROWS = 90_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows duplicate one null-age record."""
    patient_number = F.when(F.col("id") % 3 > 0, F.col("id"))
    return spark.range(0, NUM_ROWS, 1, 12).select(
        F.concat(F.lit("P"), F.coalesce(patient_number, F.lit(0))).alias("patient_id"),
        F.when(patient_number % 50 > 1, patient_number % 90).cast("int").alias("age"),
        F.lit("F").alias("gender"),
        F.lit("A10").alias("diagnosis_code"),
        F.lit("Asthma").alias("diagnosis_description"),
        F.lit(day(0)).alias("diagnosis_date"),
        F.date_add(
            F.lit(day(0)), F.nvl(patient_number % 20, F.lit(5)).cast("int")
        ).alias("batch_date"),
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_cleaning_does_not_shuffle_records(spark, lopsided):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(clean_records(lopsided))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_join_by_day_does_not_broadcast_when_keys_are_not_date_bounded(spark, lopsided):
    patient_counts_df = lopsided.groupBy("patient_id").count()
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(
            layout.join_by_day(lopsided, patient_counts_df, ["patient_id"])
        )
    assert "Broadcast" not in plan


def test_gender_counts_prunes_unused_columns(spark, awkward_dir):
    plan = get_final_plan(daily.gender_counts(spark, awkward_dir))
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scan) == [
        "patient_id",
        "gender",
        "diagnosis_code",
        "file_date",
    ]


def test_large_batch_is_split_across_write_tasks(spark, lopsided, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_WRITER", 5_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert max_partition_size(layout.cluster_records(lopsided)) < NUM_ROWS / 5


def test_single_partition_batch_is_split_across_enough_write_tasks(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_WRITER", 2_000)
    single_batch_df = lopsided.withColumn("batch_date", F.lit(day(0))).coalesce(1)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        partition_sizes_df = (
            layout.cluster_records(single_batch_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.count() > 32


@pytest.mark.parametrize("inputs", [1, 12])
def test_sort_splits_duplicate_rows_across_partitions(
    spark, lopsided, tmp_path, inputs
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        analyses.senior_flag(lopsided.coalesce(inputs)).write.parquet(
            str(tmp_path / "flags")
        )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "flags"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2 * NUM_ROWS / 16


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, lopsided):
    history_df = lopsided.union(lopsided.withColumn("age", F.lit(70)))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in get_final_plan(
            patients.impute_age_from_history(history_df)
        )


def test_lookup_joins_return_same_rows_without_broadcast(spark, awkward_dir):
    history_df = read_batches(spark, awkward_dir)
    codes_df = read_codes(spark, awkward_dir)
    expected = collect_sorted_rows(standardize_records(history_df, codes_df))
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(standardize_records(history_df, codes_df)) == expected
        )


@pytest.mark.parametrize("spread", [layout.cluster_records, analyses.senior_flag])
def test_salted_rows_are_not_lost_or_duplicated_on_shuffle_retry(
    spark, lopsided, monkeypatch, spread
):
    monkeypatch.setattr(layout, "ROWS_PER_WRITER", 5_000)
    spark_env = spark.sparkContext._jsc.sc().env()
    row_counts = Counter()
    for i, row in enumerate(spread(lopsided).toLocalIterator()):
        row_counts[row.patient_id] += 1
        if i % 20_000 == 0:
            # Simulate executor loss by unregistering all shuffle outputs.
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert row_counts == Counter(lopsided.toArrow()["patient_id"].to_pylist())
