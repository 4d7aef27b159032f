"""Test that incrementally maintained tables match a full recomputation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.operators.analyses import weekday_trend
from caseloom.plans.history import RecordHistory
from caseloom.plans.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINED_TABLE,
    quarantine_bad_records,
)
from caseloom.plans.register import PatientRegistry
from caseloom.plans.trend import RunningTrend
from caseloom.sources.store import Store
from caseloom.sources.tables import read_batches, read_codes
from tests.support import (
    RECORD_SCHEMA,
    day,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
    get_file_mtimes,
)

ORIGINAL_ROWS = [
    make_record("P1", on=0),
    make_record("P2", name="Gout", on=1),
    make_record(None, name=None, on=None),
]
EARLY_CORRECTION_ROWS = [(*make_record("P3", name="Flu", on=1), datetime(2024, 2, 1))]
LATE_CORRECTION_ROWS = [
    (*make_record("P4", on=1), datetime(2024, 2, 1, 0, 0, 0, 1))
] * 2
NEW_DAY_ROWS = [(*make_record("P5", on=2), datetime(2024, 1, 20))]


def make_resends_df(spark, rows):
    return create_local_df(spark, rows, f"{RECORD_SCHEMA}, resent_at timestamp_ntz")


@pytest.mark.parametrize("kind", [RecordHistory, RunningTrend])
@pytest.mark.parametrize(
    "steps",
    [
        [ORIGINAL_ROWS, EARLY_CORRECTION_ROWS + LATE_CORRECTION_ROWS + NEW_DAY_ROWS],
        [
            ORIGINAL_ROWS,
            EARLY_CORRECTION_ROWS,
            NEW_DAY_ROWS,
            LATE_CORRECTION_ROWS,
            LATE_CORRECTION_ROWS,
            ORIGINAL_ROWS,
        ],
        [LATE_CORRECTION_ROWS, NEW_DAY_ROWS, EARLY_CORRECTION_ROWS, ORIGINAL_ROWS],
    ],
)
def test_latest_correction_applies_regardless_of_load_order(spark, store, kind, steps):
    table = kind(store)
    for rows in steps:
        if rows is ORIGINAL_ROWS:
            table.load(records(spark, rows))
        else:
            table.merge_resends(make_resends_df(spark, rows))
    latest_df = make_resends_df(
        spark,
        [
            (*ORIGINAL_ROWS[0], None),
            (*ORIGINAL_ROWS[2], None),
            *LATE_CORRECTION_ROWS,
            *NEW_DAY_ROWS,
        ],
    )
    expected_df = latest_df if kind is RecordHistory else weekday_trend(latest_df)
    assert collect_sorted_rows(
        table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_correction_leaves_other_partitions_unchanged(spark, store):
    history = RecordHistory(store)
    history.load(records(spark, ORIGINAL_ROWS))
    mtimes_before = get_file_mtimes(store.root)
    assert history.merge_resends(make_resends_df(spark, LATE_CORRECTION_ROWS)) == [
        day(1)
    ]
    new_files = get_file_mtimes(store.root).items() - mtimes_before.items()
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()
    assert all(f"batch_date={day(1)}" in path for path, _ in new_files)


def test_trend_recovers_from_failure_between_writes(spark, store, monkeypatch):
    trend = RunningTrend(store)
    trend.load(records(spark, ORIGINAL_ROWS[:1]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(trend.totals, "append", lambda *_, **__: 1 / 0)
        trend.load(records(spark, ORIGINAL_ROWS[1:2]))
    assert collect_sorted_rows(trend.read()) == [("Asthma", 2, 1)]
    RunningTrend(store).load(records(spark, []))
    assert collect_sorted_rows(trend.read()) == [("Asthma", 2, 1), ("Gout", 3, 1)]


def test_registry_upsert_keeps_latest_valid_values(spark, store):
    registry = PatientRegistry(store)
    batches = [
        [
            make_record("P1", 70, "F", on=0),
            make_record("P2", None, "U", on=0),
            make_record(None, on=0),
        ],
        [
            make_record("P1", -5, "M", on=1),
            make_record("P1", 59, "M", on=1),
            make_record("P3", 60, "M", on=1),
        ],
        [
            make_record("P1", None, "f", on=2),
            *(make_record("P3", None, gender, on=2) for gender in "MF"),
        ],
    ]
    for batch in batches:
        registry.upsert(records(spark, batch))
    assert registry.upsert(records(spark, batches[1])) == []
    assert collect_sorted_rows(registry.read()) == [
        ("P1", day(0), day(2), 4, 59, "M", "N"),
        ("P2", day(0), day(0), 1, None, None, "N"),
        ("P3", day(1), day(2), 3, 60, "F", "Y"),
    ]


def test_incremental_registry_upserts_match_full_load(spark, awkward_dir, tmp_path):
    history_df = read_batches(spark, awkward_dir)
    full_registry, incremental_registry = (
        PatientRegistry(Store(spark, str(tmp_path / name))) for name in "ab"
    )
    full_registry.upsert(history_df)
    for weekdays in ([7, 1], [1, 2, 3], [3, 4, 5, 6]):
        incremental_registry.upsert(
            history_df.filter(F.dayofweek("batch_date").isin(weekdays))
        )
    assert collect_sorted_rows(incremental_registry.read()) == collect_sorted_rows(
        full_registry.read()
    )


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, store):
    raw_df = read_batches(spark, awkward_dir, "intake_rows")
    for _ in range(2):
        quarantine_bad_records(raw_df, read_codes(spark, awkward_dir), store)
    accepted = collect_sorted_rows(store.table(ACCEPTED_TABLE).read(), *raw_df.columns)
    quarantined = collect_sorted_rows(
        store.table(QUARANTINED_TABLE).read(), *raw_df.columns
    )
    assert accepted and quarantined and not set(accepted) & set(quarantined)
    assert sort_rows(accepted + quarantined) == collect_sorted_rows(raw_df)
