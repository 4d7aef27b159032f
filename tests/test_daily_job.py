import os
from datetime import date
from pathlib import Path

import pytest

from caseloom.common.files import FileSystem
from caseloom.operators import layout
from caseloom.operators.validation import MissingColumnsError
from caseloom.plans import results
from caseloom.plans.daily import (
    LEDGER_TABLE,
    REJECTED_FILES_TABLE,
    DailyJob,
    read_completed,
    reconcile,
    run_daily,
)
from caseloom.sources.documents import DocumentTarget
from caseloom.sources.feed import Feed, MissingFileError
from caseloom.sources.store import Store
from tests.support import (
    CSV_HEADER,
    ExecutionTracker,
    write_feed_file,
    collect_sorted_rows,
    get_file_mtimes,
)

TABLES = [
    results.RAW_ARCHIVE,
    results.CLEANING_REPORT,
    *results.DAILY_ANALYSES,
    results.WEEKDAY_TREND,
]
FEB_28, FEB_29, MAR_1, MAR_2, MAR_3 = (
    date(2024, month, day_of_month)
    for month, day_of_month in [(2, 28), (2, 29), (3, 1), (3, 2), (3, 3)]
)
CSV_LINES = [
    "P1,70,M,A10,Asthma,2024-02-28",
    "P2,,F,A10,Asthma,2024-02-28",
    "P3,55,F,B20,Migraine,",
    ",30,M,B20,Migraine,2024-02-27",
]


@pytest.fixture
def job(spark, feed_dir, store):
    return DailyJob(Feed(spark, str(feed_dir)), store)


def contents(store):
    return {name: collect_sorted_rows(store.table(name).read()) for name in TABLES}


def redeliver_feed_file(feed_dir, name, *lines, header=CSV_HEADER):
    path = write_feed_file(feed_dir, name, *lines, header=header)
    os.utime(path, (path.stat().st_mtime + 60,) * 2)


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_single_run_writes_seven_tables(spark, feed_dir, tmp_path, format):
    store = Store(spark, str(tmp_path / "store"), format)
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    write_feed_file(
        feed_dir,
        "later.csv",
        "Gout,2024-03-03",
        header="diagnosis_description,diagnosis_date",
    )
    assert run_daily(spark, str(feed_dir), store, FEB_28) == FEB_28

    rows_by_table = {
        name: collect_sorted_rows(store.table(name).read().drop("batch_date"))
        for name in TABLES
    }
    assert len(rows_by_table.pop(results.RAW_ARCHIVE)) == 4
    assert rows_by_table == {
        results.CLEANING_REPORT: [([], 0, (1, 1, 0, 0, 0, 1))],
        results.GENDER_RATIO: [("A10", 1.0), ("B20", None)],
        results.DISEASE_COUNTS: [("Asthma", 2), ("Migraine", 1)],
        results.AGE_GROUPS: [
            ("51-60", "Migraine", "B20", 1),
            ("61-70", "Asthma", "A10", 2),
        ],
        results.SENIOR_FLAGS: [
            ("P1", 70, "M", "Asthma", "Y"),
            ("P2", 62, "F", "Asthma", "Y"),
            ("P3", 55, "F", "Migraine", "N"),
        ],
        results.WEEKDAY_TREND: [
            ("Asthma", 4, 2),
            ("Gout", 1, 1),
            ("Migraine", 3, 1),
            ("Migraine", None, 1),
        ],
    }


def test_cursor_advances_through_leap_day_and_stops_at_missing_file(job, feed_dir):
    for batch_date in (FEB_28, MAR_1, MAR_3):
        write_feed_file(feed_dir, batch_date, *CSV_LINES)
    write_feed_file(feed_dir, FEB_29)
    attempts = job.catch_up(FEB_28)
    assert collect_sorted_rows(reconcile(job.store, attempts)) == [
        (FEB_28, "done", 4, 1, 3, 2, 2, 3, 12),
        (FEB_29, "done", 0, 1, 0, 0, 0, 0, 12),
        (MAR_1, "done", 4, 1, 3, 2, 2, 3, 12),
        (MAR_2, "missing", 0, 0, 0, 0, 0, 0, 0),
    ]
    mtimes_before = get_file_mtimes(job.store.root)
    with pytest.raises(MissingFileError):
        job.run(FEB_28)
    assert get_file_mtimes(job.store.root) == mtimes_before
    assert (job.cursor(FEB_28), job.cursor(MAR_3)) == (MAR_2, MAR_3)


def test_rejected_file_is_archived_and_can_be_redelivered(job, feed_dir):
    write_feed_file(feed_dir, FEB_28, "P1,x", header="patient_id,note")
    with pytest.raises(
        MissingColumnsError, match="health_data_20240228.csv lacks .* age, gender"
    ):
        job.run(FEB_28)
    assert job.cursor(FEB_28) == FEB_28
    assert sorted(os.listdir(job.store.root)) == ["_deliveries", results.RAW_ARCHIVE]
    assert read_completed(job.store, results.RAW_ARCHIVE).count() == 0

    redeliver_feed_file(feed_dir, FEB_28, *CSV_LINES)
    assert job.run(FEB_28) == FEB_28
    assert read_completed(job.store, results.RAW_ARCHIVE).count() == 4
    assert len(job.store.table(results.RAW_ARCHIVE).superseded()) == 1


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("unbroken")
    write_feed_file(base_dir / "feed", FEB_28, *CSV_LINES)
    run_daily(spark, str(base_dir / "feed"), str(base_dir / "store"), FEB_28)
    return contents(Store(spark, str(base_dir / "store")))


@pytest.mark.parametrize(
    "stop_at", [*TABLES, "weekday_totals_by_file_name", LEDGER_TABLE]
)
def test_restart_after_any_write_failure_matches_uninterrupted_run(
    job, feed_dir, unbroken, stop_at
):
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    original_publish = FileSystem.publish

    def fail_on_table(fs, staging_path, path):
        if f"/{stop_at}/" in path and not path.endswith(".json"):
            raise OSError("the disk is gone")
        original_publish(fs, staging_path, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(FileSystem, "publish", fail_on_table)
        job.run(FEB_28)
    assert job.cursor(FEB_28) == FEB_28

    mtimes_before = get_file_mtimes(job.store.root)
    assert job.run(FEB_28) == FEB_28
    assert contents(job.store) == unbroken
    assert mtimes_before.items() <= get_file_mtimes(job.store.root).items()


def test_trend_reflects_feed_changes_and_reads_each_file_once(job, feed_dir):
    first_file = write_feed_file(feed_dir, FEB_28, CSV_LINES[0])
    write_feed_file(feed_dir, "changed.csv", CSV_LINES[0])
    withdrawn_file = write_feed_file(feed_dir, "withdrawn.csv", CSV_LINES[3])
    job.run(FEB_28)

    # Blank the first file but preserve its size and mtime, so its count must come from the store.
    mtime_ns = first_file.stat().st_mtime_ns
    write_feed_file(feed_dir, FEB_28, " " * len(CSV_LINES[0]))
    os.utime(first_file, ns=(mtime_ns, mtime_ns))
    withdrawn_file.unlink()
    redeliver_feed_file(feed_dir, "changed.csv", CSV_LINES[2])
    write_feed_file(feed_dir, FEB_29, CSV_LINES[1])
    job.run(FEB_28)
    assert collect_sorted_rows(job.store.table(results.WEEKDAY_TREND).read()) == [
        (FEB_28, "Asthma", 4, 2),
        (FEB_28, "Migraine", 3, 1),
        (FEB_29, "Asthma", 4, 2),
        (FEB_29, "Migraine", None, 1),
    ]


def test_backfill_continues_past_missing_and_rejected_files(job, feed_dir):
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    write_feed_file(
        feed_dir, FEB_29, "P1,F,A10,Asthma", header="patient_id,gender,diagnosis_code,x"
    )
    write_feed_file(feed_dir, MAR_3, "P4,,F,A10,Asthma,2024-03-03")
    attempts = job.backfill()
    assert collect_sorted_rows(reconcile(job.store, attempts)) == [
        (FEB_28, "done", 4, 1, 3, 2, 2, 3, 0),
        (FEB_29, "rejected", 1, 0, 0, 0, 0, 0, 0),
        (MAR_3, "done", 1, 1, 1, 1, 1, 1, 6),
    ]
    assert collect_sorted_rows(
        job.store.table(REJECTED_FILES_TABLE).read(), "batch_date", "missing_columns"
    ) == [(FEB_29, ["age", "diagnosis_description", "diagnosis_date"])]
    assert (MAR_3, "minors", "Asthma", "A10", 1) in contents(job.store)[
        results.AGE_GROUPS
    ]

    mtimes_before = get_file_mtimes(job.store.root)
    assert job.backfill() == attempts
    assert get_file_mtimes(job.store.root) == mtimes_before
    assert job.cursor(FEB_28) == date(2024, 3, 4)


def test_backfill_reprocesses_redelivered_file(job, feed_dir):
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    job.backfill()
    redeliver_feed_file(feed_dir, FEB_28, CSV_LINES[0])
    assert collect_sorted_rows(reconcile(job.store, job.backfill())) == [
        (FEB_28, "done", *[1] * 7)
    ]


def test_rejected_redelivery_leaves_completed_day_unchanged(job, feed_dir):
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    job.backfill()
    expected = contents(job.store)
    redeliver_feed_file(feed_dir, FEB_28, "P1", header="patient_id")
    job.backfill()
    assert {
        name: collect_sorted_rows(read_completed(job.store, name)) for name in TABLES
    } == expected


def test_every_table_is_mirrored_as_documents(spark, feed_dir, store, tmp_path):
    mirror = DocumentTarget(str(tmp_path / "documents"))
    write_feed_file(feed_dir, FEB_28, "P1", header="patient_id")
    with pytest.raises(MissingColumnsError):
        run_daily(spark, str(feed_dir), store.root, FEB_28, mirror)
    redeliver_feed_file(feed_dir, FEB_28, *CSV_LINES)
    run_daily(spark, str(feed_dir), store.root, FEB_28, mirror)
    assert sorted(path.name for path in Path(mirror.location).iterdir()) == sorted(
        TABLES
    )
    assert {
        name: collect_sorted_rows(mirror.read(spark, name)) for name in TABLES
    } == contents(store)


def test_incremental_run_limits_spark_jobs_and_scans_csv_once(spark, job, feed_dir):
    write_feed_file(feed_dir, FEB_28, *CSV_LINES)
    job.run(FEB_28)
    write_feed_file(feed_dir, FEB_29, *CSV_LINES)
    tracker = ExecutionTracker(spark)
    job.run(FEB_28)
    assert tracker.jobs() <= 17
    assert sum("Scan csv" in plan for plan in tracker.plans()) == 1


def test_multi_day_load_matches_single_day_runs(spark, job, feed_dir, tmp_path):
    for i, batch_date in enumerate((FEB_28, FEB_29, MAR_1)):
        write_feed_file(feed_dir, batch_date, *CSV_LINES[i:], *[CSV_LINES[1]] * i)
    write_feed_file(feed_dir, MAR_2, "P1", header="patient_id")
    write_feed_file(feed_dir, MAR_3, *CSV_LINES)
    tracker = ExecutionTracker(spark)
    attempts = job.catch_up(FEB_28)
    assert tracker.jobs() <= 21

    # Also disable the fast path for small aggregates.
    single_day_job = DailyJob(job.feed, Store(spark, str(tmp_path / "single")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "MIN_TASK_BYTES", 0)
        assert single_day_job.catch_up(FEB_28, days_at_once=1) == attempts
    assert [attempt.status for attempt in attempts] == ["done"] * 3 + ["rejected"]
    assert contents(job.store) == contents(single_day_job.store)


def test_failure_between_ledger_writes_skips_no_days(job, feed_dir):
    for batch_date in (FEB_28, FEB_29, MAR_1):
        write_feed_file(feed_dir, batch_date, *CSV_LINES)
    original_publish = FileSystem.publish

    def fail_on_second_day(fs, staging_path, path):
        if f"/{LEDGER_TABLE}/batch_date={FEB_29}" in path:
            raise OSError("the disk is gone")
        original_publish(fs, staging_path, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(FileSystem, "publish", fail_on_second_day)
        job.catch_up(FEB_28)
    assert job.cursor(FEB_28) == FEB_29
    assert [attempt.day for attempt in job.catch_up(FEB_28)] == [FEB_29, MAR_1, MAR_2]
    assert read_completed(job.store, results.SENIOR_FLAGS).count() == 9
