"""Tests for auditing and repairing stored tables. They deliberately corrupt their own files."""

import shutil
from pathlib import Path

import pytest

from caseloom import cli
from caseloom.common.literal import create_local_df
from caseloom.plans import audit, results
from caseloom.plans.audit import FINDINGS_TABLE, BatchAudit
from caseloom.plans.batches import load_batches
from caseloom.plans.daily import DailyJob, read_completed
from caseloom.plans.erasure import erase_patients
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.feed import Feed
from tests.support import (
    day,
    write_feed_file,
    make_record,
    records,
    collect_sorted_rows,
    get_file_mtimes,
)

TABLES = [*audit.DAILY_TABLES, results.WEEKDAY_TREND]
ROWS = [
    make_record("P1", 70),
    make_record("P1", 70),
    make_record("P2", None, "M"),
    make_record(None, name=None),
]
ROWS += [make_record("P3", on=1), make_record("P4", 65, name="Gout", on=2)]


def contents(store):
    return {name: collect_sorted_rows(store.table(name).read()) for name in TABLES}


def get_faults(findings):
    return {
        (finding.table, finding.day): finding[2:]
        for finding in findings
        if finding.is_fault
    }


def get_part_file(store, table_name, day_offset):
    (path,) = Path(store.root, table_name, f"batch_date={day(day_offset)}").glob(
        "revision=*/part-*"
    )
    return path


def test_detects_missing_duplicate_and_corrupt_files_and_repairs_only_their_partitions(
    spark, store
):
    load_batches(records(spark, ROWS), store)
    expected = contents(store)
    get_part_file(store, results.RAW_ARCHIVE, 1).unlink()
    get_part_file(store, results.CLEANING_REPORT, 2).write_text("not Parquet")
    for part_file in get_part_file(store, results.SENIOR_FLAGS, 0), get_part_file(
        store, TABLES[-1], 2
    ):
        shutil.copy(part_file, part_file.with_name("part-copy.parquet"))

    mtimes_before = get_file_mtimes(store.root)
    first_audit = BatchAudit(store, records(spark, ROWS))
    assert get_faults(first_audit.findings) == {
        (results.RAW_ARCHIVE, day(1)): (0, 1, 0),
        (results.CLEANING_REPORT, day(2)): (0, 1, 0),
        (results.SENIOR_FLAGS, day(0)): (6, 0, 3),
        (results.WEEKDAY_TREND, None): (8, 0, 4),
    }
    assert (
        store.versioned(FINDINGS_TABLE).snapshot().count()
        == len(first_audit.findings)
        == 3 * 6 + 1
    )
    assert (
        first_audit.repair()
        .filter("final_rows != stored_rows + missing_rows - surplus_rows")
        .isEmpty()
    )
    assert contents(store) == expected

    mtimes_after = get_file_mtimes(store.root)
    written_partitions = {
        Path(path).relative_to(store.root).parts[:2]
        for path in mtimes_after.keys() - mtimes_before.keys()
    }
    repaired_partitions = {
        (name, f"batch_date={batch_date or day(2)}")
        for name, batch_date in get_faults(first_audit.findings)
    }
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and {p for p in written_partitions if p[0] in TABLES} == repaired_partitions
    )
    assert not get_faults(BatchAudit(store, records(spark, ROWS)).findings)

    # A later correction must get a higher revision than the one the repair wrote.
    load_batches(records(spark, [make_record("P9")]), store, mode="replace")
    flags_df = store.table(results.SENIOR_FLAGS).read()
    assert collect_sorted_rows(flags_df, "patient_id") == [("P3",), ("P4",), ("P9",)]


def test_next_repair_completes_interrupted_repair(spark, store, monkeypatch):
    load_batches(records(spark, ROWS), store)
    # Shift a value to the next column (counts are unchanged), remove one day and add another.
    changed_rows = [
        *ROWS[:3],
        make_record(None, code=None, name="A10"),
        ROWS[5],
        make_record("P5", on=3),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchAudit, "_finish", lambda _: 1 / 0)
        (first_audit := BatchAudit(store, records(spark, changed_rows))).repair()
    assert get_faults(first_audit.findings)[results.RAW_ARCHIVE, day(0)] == (4, 1, 1)
    assert (results.SENIOR_FLAGS, day(0)) not in get_faults(first_audit.findings)

    second_audit = BatchAudit(store, records(spark, changed_rows))
    assert list(get_faults(second_audit.findings)) == [(results.WEEKDAY_TREND, None)]
    second_audit.repair()
    load_batches(records(spark, [make_record("P6", on=4)]), store)
    assert not get_faults(
        BatchAudit(
            store, records(spark, [*changed_rows, make_record("P6", on=4)])
        ).findings
    )


def test_repair_rebuilds_missing_tables_without_restoring_erased_patients(spark, store):
    Blocklist(store).add(create_local_df(spark, [("P1",)], "patient_id string"))
    BatchAudit(store, records(spark, ROWS)).repair()
    rows_by_table = contents(store)
    assert {row[1] for row in rows_by_table[results.RAW_ARCHIVE]} == {
        None,
        "P2",
        "P3",
        "P4",
    }
    assert sum(row[-1] for row in rows_by_table[results.WEEKDAY_TREND]) == 4


def test_cli_repairs_tables_loaded_from_feed(spark, feed_dir, store, capsys):
    line = "P1,80,M,B20,Gout,2024-01-01"
    write_feed_file(feed_dir, day(0), line)
    write_feed_file(feed_dir, day(1), "P1,x,y", header="patient_id,b,a")
    write_feed_file(feed_dir, day(2), line)
    DailyJob(Feed(spark, str(feed_dir)), store).backfill()
    with pytest.raises(ValueError, match="feed"):
        BatchAudit(store, records(spark, ROWS))

    get_part_file(store, results.DISEASE_COUNTS, 0).unlink()
    write_feed_file(feed_dir, day(2), line.replace("P1", "P2"))
    write_feed_file(feed_dir, "backlog.csv", line)
    command = ["audit", "--feed", str(feed_dir), "--output", store.root]
    assert cli.main(command) == 1 and "4 of 14 differ" in capsys.readouterr().out
    assert cli.main([*command, "--repair"]) == 0 and cli.main(command) == 0
    assert read_completed(store, results.DISEASE_COUNTS).count() == 2
    assert read_completed(store, results.GENDER_RATIO).count() == 2
    assert collect_sorted_rows(
        read_completed(store, results.SENIOR_FLAGS), "patient_id"
    ) == [("P1",), ("P2",)]

    # The ledger now has a higher revision than the first day's archive, which erasure must still find.
    erased_ids_df = create_local_df(spark, [("P1",)], "patient_id string")
    erase_patients(store, erased_ids_df, Feed(spark, str(feed_dir)))
    assert collect_sorted_rows(
        read_completed(store, results.SENIOR_FLAGS), "patient_id"
    ) == [("P2",)]
