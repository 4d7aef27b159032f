from pathlib import Path

import pytest

from caseloom import cli
from caseloom.common.literal import create_local_df
from caseloom.plans import erasure, results
from caseloom.plans.batches import load_batches
from caseloom.plans.daily import DailyJob, read_completed
from caseloom.plans.erasure import DERIVED_TABLES, erase_patients
from caseloom.plans.trend import recompute_trend
from caseloom.sources.feed import Feed
from caseloom.sources.store import Store
from caseloom.streaming.ingest import FileIngestStream
from tests.support import (
    day,
    write_feed_file,
    make_record,
    records,
    collect_sorted_rows,
    get_file_mtimes,
)

TABLES = [results.RAW_ARCHIVE, *DERIVED_TABLES, results.WEEKDAY_TREND]
# Synthetic patients. Erasure lowers the first day's median age from 80 to 30 and empties the third day.
ERASED_ROWS = [
    make_record("P1", 80),
    make_record(" p1 ", 90, name="Gout"),
    make_record("  ", on=2),
    make_record("P1", on=2),
]
RETAINED_ROWS = [
    make_record("P2", 30),
    make_record("P3", None),
    make_record(None),
    make_record("P11", on=1),
]


def ids(spark, *patient_ids):
    return create_local_df(
        spark, [(patient_id,) for patient_id in patient_ids], "patient_id string"
    )


def contents(store, read_table=lambda store, name: store.table(name).read()):
    return {name: collect_sorted_rows(read_table(store, name)) for name in TABLES}


def get_patient_ids_across_revisions(store):
    tables = map(store.table, (results.RAW_ARCHIVE, results.SENIOR_FLAGS))
    return {
        patient_id
        for table in tables
        for (patient_id,) in collect_sorted_rows(table.read_all(), "patient_id")
    }


def test_erasure_matches_fresh_load_without_erased_records(spark, store, tmp_path):
    load_batches(records(spark, ERASED_ROWS + RETAINED_ROWS), store)
    load_batches(
        records(spark, ERASED_ROWS[:2] + RETAINED_ROWS[:3]), store, mode="replace"
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(store.root).items()
        if str(day(1)) in path
    }

    result = erase_patients(store, ids(spark, "p1", "P1", "", None, "P404"))
    assert result == ({day(0): 2, day(2): 2}, [])
    assert get_patient_ids_across_revisions(store) == {"P2", "P3", "P11", None}
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(store.root).items()
    )

    fresh_store = Store(spark, str(tmp_path / "fresh"))
    load_batches(records(spark, RETAINED_ROWS), fresh_store)
    expected = contents(fresh_store)
    expected[results.CLEANING_REPORT].append((day(2), [], 0, (0,) * 6))
    expected[results.WEEKDAY_TREND] = [
        (day(2), *row[1:]) for row in expected[TABLES[-1]]
    ]
    assert contents(store) == expected

    mtimes_before = get_file_mtimes(store.root)
    assert erase_patients(store, ids(spark, "P1")) == result
    load_batches(records(spark, ERASED_ROWS + RETAINED_ROWS), store)
    assert get_file_mtimes(store.root) == mtimes_before
    load_batches(records(spark, ERASED_ROWS + RETAINED_ROWS), store, mode="replace")
    assert contents(store) == expected


def test_next_erasure_completes_interrupted_erasure(spark, store, monkeypatch):
    load_batches(records(spark, ERASED_ROWS + RETAINED_ROWS), store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "store_analyses", lambda *_: 1 / 0)
        erase_patients(store, ids(spark, "P1"))
    assert erase_patients(store, ids(spark, "P2")).left_to_remove == []
    assert get_patient_ids_across_revisions(store) == {"  ", "P3", "P11", None}
    assert (
        store.table(results.WEEKDAY_TREND).read().groupBy().sum("count").first()[0] == 4
    )


def test_feed_erasure_does_not_delete_files_from_earlier_runs(
    spark, feed_dir, store, capsys
):
    erased_line = "P1,80,M,B20,Gout,2024-01-01"
    retained_line = "P2,30,F,A10,Asthma,2024-01-01"
    write_feed_file(feed_dir, day(0), erased_line, retained_line)
    write_feed_file(feed_dir, day(1), "P1", "P2", header="patient_id")
    write_feed_file(feed_dir, "backlog.csv", erased_line)
    job = DailyJob(Feed(spark, str(feed_dir)), store)
    job.backfill()
    mtimes_before = get_file_mtimes(store.root)
    reopened_store = Store(spark, store.root)
    with pytest.raises(ValueError, match="feed"):
        erase_patients(reopened_store, ids(spark, "P1"))

    (ids_file := feed_dir.parent / "requests.txt").write_text("p1\n")
    command = [
        "erase",
        "--feed",
        str(feed_dir),
        "--output",
        store.root,
        "--ids",
        str(ids_file),
    ]
    assert cli.main(command) == 1
    paths_to_remove = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(store.root)
    ]
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()
    assert {Path(path).parts[-3] for path in paths_to_remove} >= set(TABLES)

    rows_by_table = contents(reopened_store, read_completed)
    assert rows_by_table[results.SENIOR_FLAGS] == [
        (day(0), "P2", 30, "F", "Asthma", "N")
    ]
    assert rows_by_table[results.WEEKDAY_TREND] == [
        (day(0), "Asthma", 2, 1),
        (day(0), None, None, 1),
    ]
    assert (
        collect_sorted_rows(
            reopened_store.table(results.RAW_ARCHIVE).read(), "patient_id"
        )
        == [("P2",)] * 2
    )
    assert list(reopened_store.table(results.CLEANING_REPORT).revisions()) == [day(0)]

    write_feed_file(feed_dir, day(0), erased_line, retained_line, retained_line)
    job.backfill()
    assert (
        collect_sorted_rows(read_completed(store, results.SENIOR_FLAGS), "patient_id")
        == [("P2",)] * 2
    )


def test_patients_can_be_blocklisted_before_first_load(spark, feed_dir, store):
    assert erase_patients(store, ids(spark, None)) == ({}, [])
    assert erase_patients(store, ids(spark, "P1", " ")) == ({}, [])
    results.archive_raw(records(spark, ERASED_ROWS + RETAINED_ROWS), store)
    archived_df = store.table(results.RAW_ARCHIVE).read()
    assert set(collect_sorted_rows(archived_df, "patient_id")) == {
        row[:1] for row in RETAINED_ROWS
    }

    write_feed_file(
        feed_dir, day(0), "P1,80,M,B20,Gout,2024-01-01", "P2,30,F,A10,Asthma,2024-01-01"
    )
    stream = FileIngestStream(Feed(spark, str(feed_dir)), store)
    for query in stream.start():
        query.awaitTermination()
    assert collect_sorted_rows(stream.read(), "patient_id") == [("P2",)]
    assert collect_sorted_rows(recompute_trend(stream.feed, store)) == [
        ("Asthma", 2, 1)
    ]
