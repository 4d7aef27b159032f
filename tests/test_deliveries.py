"""Tests that exports, corrections and unusual file names never lose or duplicate delivered rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from caseloom.common.files import FileSystem
from caseloom.common.literal import create_local_df
from caseloom.functions.checksums import sum_of_hashes
from caseloom.plans import results
from caseloom.plans.daily import DailyJob, read_completed, run_daily
from caseloom.plans.register import PatientRegistry
from caseloom.plans.trend import recompute_trend
from caseloom.schema import BATCH_DATE, RECORD_COLUMNS
from caseloom.sources.export import CUMULATIVE_MANIFEST, write_daily_csv
from caseloom.sources.feed import (
    Feed,
    daily_file_name,
    scan_csv_history,
    scan_daily_csv,
)
from caseloom.sources.increments import MergeOnReadTable
from caseloom.sources.inspection import check_feed, infer_column_types
from caseloom.sources.store import Store
from tests.support import (
    ExecutionTracker,
    day,
    write_feed_file,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
)

BATCHES = [
    [make_record("P1", on=0), make_record("P1", on=0), make_record("P2", on=None)],
    [make_record("P3", on=4), make_record("P4", name="two\nlines", on=0, filed=4)],
    [
        make_record("P1", on=0, filed=5),
        make_record("P5", name='a "b"\r\nc', on=0, filed=5),
    ],
]
EXPECTED_EXPORT_ROWS = sort_rows(
    row[:-1] for batch in BATCHES for row in batch if row[5]
)


def read_exported_rows(spark, export_dir):
    return collect_sorted_rows(
        scan_csv_history(spark, str(export_dir)), *RECORD_COLUMNS
    )


@pytest.mark.parametrize("dated", [True, False])
def test_incremental_export_with_retries_matches_single_export(spark, feed_dir, dated):
    for batch in BATCHES:
        batch_df = (
            records(spark, batch) if dated else records(spark, batch).drop(BATCH_DATE)
        )
        assert day(0) in write_daily_csv(batch_df, str(feed_dir))
        assert write_daily_csv(batch_df.repartition(2), str(feed_dir)) == []
    if dated:
        assert write_daily_csv(records(spark, sum(BATCHES, [])), str(feed_dir)) == []
    assert read_exported_rows(spark, feed_dir) == EXPECTED_EXPORT_ROWS


def test_next_export_completes_export_interrupted_while_publishing(
    spark, feed_dir, monkeypatch
):
    original_publish = FileSystem.publish

    def fail_on_last_day(fs, staging_path, path):
        if daily_file_name(day(4)) in path:
            raise OSError("the disk is gone")
        original_publish(fs, staging_path, path)

    write_daily_csv(records(spark, BATCHES[0]), str(feed_dir))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "publish", fail_on_last_day)
        write_daily_csv(records(spark, BATCHES[1]), str(feed_dir))
    write_daily_csv(records(spark, BATCHES[1] + BATCHES[2]), str(feed_dir))
    assert read_exported_rows(spark, feed_dir) == EXPECTED_EXPORT_ROWS


def test_export_raises_on_conflict_instead_of_dropping_rows(spark, feed_dir):
    write_daily_csv(records(spark, BATCHES[0]), str(feed_dir))
    with pytest.raises(ValueError, match="other rows"):
        write_daily_csv(records(spark, [*BATCHES[0], make_record("P9")]), str(feed_dir))
    write_feed_file(feed_dir, day(4), "P7,40,F,A10,Asthma,2024-01-05")
    with pytest.raises(FileExistsError):
        write_daily_csv(records(spark, BATCHES[1]), str(feed_dir))


def test_export_scans_input_twice_and_reads_only_latest_journal_entry(
    spark, feed_dir, tmp_path, monkeypatch
):
    for batch in BATCHES:
        write_daily_csv(records(spark, batch), str(feed_dir))
    records(spark, [make_record(on=7)]).write.parquet(str(tmp_path / "new"))
    new_df = spark.read.parquet(str(tmp_path / "new"))
    accessed_paths = []

    def spy_on(method):
        def wrapper(fs, path, *args):
            accessed_paths.extend(re.findall(r"_exports(?:/\d+)?", path))
            return method(fs, path, *args)

        return wrapper

    for name in ("find", "entries", "first_line"):
        monkeypatch.setattr(FileSystem, name, spy_on(getattr(FileSystem, name)))
    tracker = ExecutionTracker(spark)
    assert write_daily_csv(new_df, str(feed_dir)) == [day(7)]
    assert set(accessed_paths) == {"_exports/00000002", "_exports/00000003"}
    final_plans = (plan.split("== Initial Plan ==")[0] for plan in tracker.plans())
    assert sum(plan.count("Scan parquet") for plan in final_plans) == 2


def test_export_reads_each_journal_entry_when_cumulative_manifests_are_missing(
    spark, feed_dir
):
    for batch in BATCHES[:2]:
        write_daily_csv(records(spark, batch), str(feed_dir))
    for manifest in feed_dir.rglob(CUMULATIVE_MANIFEST):
        manifest.unlink()
    write_daily_csv(records(spark, sum(BATCHES, [])), str(feed_dir))
    assert read_exported_rows(spark, feed_dir) == EXPECTED_EXPORT_ROWS


def test_hashes_are_summed_exactly(spark):
    values = [2**63 - 1] * 5 + [-(2**63), -1, 0x0123456789ABCDEF]
    hashes_df = create_local_df(spark, zip(values), "hash long")
    assert hashes_df.agg(sum_of_hashes("hash")).first()[0] == sum(values)


def test_daily_job_preserves_multiline_values(spark, feed_dir, store):
    write_daily_csv(records(spark, sum(BATCHES, [])), str(feed_dir))
    expected = sort_rows(
        (row[0], row[4]) for row in EXPECTED_EXPORT_ROWS if row[5] == day(0)
    )
    columns = "patient_id", "diagnosis_description"
    assert (
        collect_sorted_rows(scan_daily_csv(spark, str(feed_dir), day(0)), *columns)
        == expected
    )
    run_daily(spark, str(feed_dir), store, day(0))
    assert (
        collect_sorted_rows(read_completed(store, results.SENIOR_FLAGS), *columns)
        == expected
    )
    assert [file.multiline for file in Feed(spark, str(feed_dir)).files()] == [
        True,
        False,
    ]


def test_reads_csv_files_with_dot_or_underscore_prefix(spark, feed_dir, store):
    names = [".old.csv", "_backlog.csv", "_pieces.csv", "plain.csv"]
    for name in (
        *names[:2],
        "_pieces.csv/0.csv",
        names[3],
        "_staging-1f/rows.csv",
        "_SUCCESS",
    ):
        write_feed_file(feed_dir, name, "P1,40,F,A10,Asthma,2024-01-01")
    feed = Feed(spark, str(feed_dir))
    assert collect_sorted_rows(recompute_trend(feed, store)) == [("Asthma", 2, 4)]
    assert collect_sorted_rows(check_feed(feed), "file_name", "records") == [
        (name, 1) for name in names
    ]
    age_types_df = infer_column_types(feed).filter("column_name = 'age'")
    assert collect_sorted_rows(age_types_df, "file_name", "inferred_type") == [
        (name, "int") for name in names
    ]


def test_detects_correction_with_older_file_mtime_or_unchanged_directory_mtime(
    spark, feed_dir, store, tmp_path
):
    def write_both_days(disease):
        line = f"P1,70,F,A10,{disease},2024-01-01"
        return write_feed_file(feed_dir, day(0), line), write_feed_file(
            feed_dir, f"{daily_file_name(day(1))}/0.csv", line
        )

    def backfill_and_collect(store):
        DailyJob(Feed(spark, str(feed_dir)), store).backfill()
        names = (results.RAW_ARCHIVE, results.CLEANING_REPORT, results.WEEKDAY_TREND)
        return [
            collect_sorted_rows(read_completed(store, name))
            for name in (*names, *results.DAILY_ANALYSES)
        ]

    write_both_days("Asthma")
    tables_before = backfill_and_collect(store)
    for path in write_both_days("Angina"):
        os.utime(path, (1e9, 1e9))
    assert (
        tables_before
        != backfill_and_collect(store)
        == backfill_and_collect(Store(spark, str(tmp_path / "fresh")))
    )


def test_registry_upsert_cost_does_not_grow_with_history(spark, store):
    registry = PatientRegistry(store)
    shuffle_counts = []
    for version in range(5):
        batch_df = records(
            spark, [make_record(f"P{version}-{n}", on=version) for n in range(200)]
        ).coalesce(1)
        tracker = ExecutionTracker(spark)
        registry.upsert(batch_df)
        shuffle_counts.append(tracker.total("shuffle records written"))
        assert registry.table.changes.read([version]).count() == 200
    assert shuffle_counts[-1] <= shuffle_counts[0] and registry.read().count() == 1000


def test_compacts_changes_into_snapshots_at_increasing_intervals(
    spark, store, monkeypatch
):
    monkeypatch.setattr(MergeOnReadTable, "MIN_CHANGES", 2)
    table = MergeOnReadTable(
        store, "sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for version in (*range(9), 8):
        batch_df = spark.range(5000 * version, 5000 * version + 5001, numPartitions=1)
        table.write(
            batch_df.select(
                F.xxhash64("id").alias("id"), F.lit(1).cast("long").alias("n")
            ),
            version,
        )
    assert 2 <= len(table.snapshots.versions()) <= 3
    assert tuple(table.read().agg(F.count("*"), F.sum("n")).first()) == (
        45_001,
        9 * 5001,
    )
