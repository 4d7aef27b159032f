from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caseloom.common import scratch
from caseloom.common.literal import create_local_df
from caseloom.operators import analyses, profiling
from caseloom.plans.results import (
    RAW_ARCHIVE,
    archive_raw,
    flatten_archive,
    write_result,
)
from caseloom.sources.store import Store
from tests.support import (
    day,
    make_record,
    records,
    collect_sorted_rows,
    settings,
    get_file_mtimes,
)


def batch(spark, *patient_ids, on=0):
    return records(
        spark, [make_record(patient_id, on=on) for patient_id in patient_ids]
    )


def read_patient_ids(table):
    return [
        patient_id for (patient_id,) in collect_sorted_rows(table.read(), "patient_id")
    ]


def test_append_skips_existing_partitions(spark, store):
    table = store.table("visits")
    assert table.append(batch(spark, "P1", "P1")) == [day(0)]
    mtimes_before = get_file_mtimes(table.path)
    assert table.append(batch(spark, "P1", "P1").union(batch(spark, "P2", on=1))) == [
        day(1)
    ]
    assert read_patient_ids(table) == ["P1", "P1", "P2"]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_reads_highest_revision_regardless_of_write_order(spark, store):
    table = store.table("visits")
    for revision in (2, 10, 9, 10):
        table.write(batch(spark, f"P{revision}"), {day(0): revision})
    assert read_patient_ids(table) == ["P10"]
    assert [Path(path).name for path in table.superseded()] == [
        "revision=2",
        "revision=9",
    ]


def test_empty_revision_replaces_partition(spark, store):
    table = store.table("visits")
    table.append(batch(spark, "P1"))
    table.write(batch(spark), {day(0): 1})
    assert table.read().count() == 0
    assert table.read().dtypes == batch(spark).dtypes


def test_failed_write_leaves_no_partial_output(spark, store):
    table = store.table("visits")
    table.append(batch(spark, "P1"))
    mtimes_before = get_file_mtimes(table.path)
    failing_df = batch(spark, "P2", "P3", on=1).repartition(2)
    failing_df = failing_df.filter(F.assert_true(F.col("patient_id") != "P3").isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert get_file_mtimes(table.path) == mtimes_before
    assert table.append(batch(spark, "P2", "P3", on=1)) == [day(1)]


def test_orphaned_staging_files_are_ignored_and_not_deleted(spark, store):
    table = store.table("visits")
    orphaned_dir = Path(table.path, "_staging-dead", "rows")
    batch(spark, "P9").write.partitionBy("batch_date").parquet(str(orphaned_dir))
    table.append(batch(spark, "P1"))
    assert read_patient_ids(table) == ["P1"]
    assert spark.read.parquet(table.path).count() == 1
    assert orphaned_dir.exists()


def test_raises_on_schema_mismatch_null_partition_key_and_missing_table(spark, store):
    table = store.table("visits")
    table.append(batch(spark, "P1"))
    with pytest.raises(ValueError, match="holds"):
        table.append(batch(spark, "P2", on=1).drop("age"))
    with pytest.raises(ValueError, match="without a batch_date"):
        table.append(
            batch(spark, "P2").withColumn("batch_date", F.lit(None).cast("date"))
        )
    with pytest.raises(FileNotFoundError):
        store.table("unheard_of").read()


def test_supports_special_characters_in_paths_and_partition_values(spark, tmp_path):
    file_names = ["a b+c%20.csv", "x=y[1]*.csv", "é{}.csv", "007"]
    table = Store(spark, str(tmp_path / "odd [place] 100%")).table("files", "file_name")
    table.append(
        create_local_df(spark, enumerate(file_names), "place int, file_name string")
    )
    assert sorted(table.revisions()) == sorted(file_names)
    assert collect_sorted_rows(table.read()) == list(enumerate(file_names))


def test_versions_are_immutable_and_retain_metadata(spark, store):
    table = store.versioned("steps")
    assert [table.append(batch(spark, f"P{n}"), note=[n]) for n in range(2)] == [0, 1]
    assert not table.write(batch(spark, "P9"), 1)
    assert collect_sorted_rows(table.snapshot(), "patient_id") == [("P1",)]
    assert collect_sorted_rows(table.increments(), "patient_id", "version") == [
        ("P0", 0),
        ("P1", 1),
    ]
    assert collect_sorted_rows(table.increments(before=1), "patient_id") == [("P0",)]
    assert table.note(1) == [1]


@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_nested_report_round_trips_in_each_format(spark, tmp_path, format):
    store = Store(spark, str(tmp_path), format)
    report_df = profiling.cleaning_report(
        batch(spark, None, None, None).drop("batch_date")
    )
    write_result(report_df, store, "report", day(3))
    assert collect_sorted_rows(store.table("report").read()) == [
        (day(3), [], 1, (3, 0, 0, 0, 0, 0))
    ]


def test_write_result_overwrites_only_in_replace_mode(spark, store):
    assert write_result(batch(spark, "P1"), store, "visits", day(0)) == [day(0)]
    assert write_result(batch(spark, "P2"), store, "visits", day(0)) == []
    assert write_result(batch(spark, "P3"), store, "visits", mode="replace") == [day(0)]
    assert read_patient_ids(store.table("visits")) == ["P3"]
    with pytest.raises(ValueError, match="mode"):
        write_result(batch(spark), store, "visits", mode="overwrite")


def test_raw_archive_accepts_any_schema(spark, store):
    schema = "patient_id string, Age int, `a.b` string, c int"
    archive_raw(create_local_df(spark, [("007", 41, "b", None)], schema), store, day(0))
    archived_df = flatten_archive(store.table(RAW_ARCHIVE).read())
    assert collect_sorted_rows(archived_df) == [
        (day(0), "007", *[None] * 5, "Age=41|a.b=b")
    ]


@pytest.mark.parametrize("days", [1, 3])
def test_write_preserves_sort_order_within_each_date_partition(spark, store, days):
    rows = [make_record(f"P{n}", age=n * 37 % 101, on=n % days) for n in range(600)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flags_df = analyses.senior_flag(records(spark, rows).repartition(5))
        write_result(flags_df, store, "flags", day(0) if days == 1 else None)
    for partition_dir in Path(store.root, "flags").glob("batch_date=*"):
        part_files = sorted(partition_dir.rglob("part-*.parquet"))
        ages = [
            age
            for path in part_files
            for age in pq.ParquetFile(path).read()["age"].to_pylist()
        ]
        assert len(ages) == 600 // days
        assert ages == sorted(ages, reverse=True)


def test_materialize_writes_to_shared_scratch_dir(spark):
    (file_path,) = scratch.materialize(batch(spark, "P1")).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file_path


def test_running_on_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
