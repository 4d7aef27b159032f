"""Tests for the streaming jobs. Each job is stopped and restarted between deliveries."""

import os
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseloom.operators.analyses import weekday_trend
from caseloom.sources.feed import Feed
from caseloom.streaming.alerts import SeniorAlertStream
from caseloom.streaming.base import stream_deliveries
from caseloom.streaming.counts import (
    DailyCasesStream,
    QualityMonitor,
    WeekdayTrendStream,
)
from caseloom.streaming.deduplication import DeduplicationStream
from caseloom.streaming.ingest import FileIngestStream
from caseloom.streaming.rankings import TopDiseasesStream
from tests.support import (
    ExecutionTracker,
    make_code_lookup_df,
    day,
    write_feed_file,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
)


def await_queries(queries):
    for query in queries:
        query.awaitTermination()
    return queries


def delete_last_commit(store):
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    for commits_dir in Path(store.root).glob("_progress/*/commits"):
        last_batch_id = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
        for path in (
            commits_dir / last_batch_id,
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def run(spark, tmp_path):
    def process_deliveries(job, *deliveries):
        input_dir = str(tmp_path / "inbox")
        for index, delivery in enumerate(deliveries):
            df = records(spark, delivery) if isinstance(delivery, list) else delivery
            df.write.parquet(f"{input_dir}/delivery-{index}")
            if index == 2:
                delete_last_commit(job.store)
            queries = await_queries(
                job.start(stream_deliveries(spark, input_dir, df.schema))
            )
        return queries

    return process_deliveries


def test_weekday_trend_handles_out_of_order_deliveries(spark, store, run):
    deliveries = [
        [make_record(on=500), make_record(None, name=None, on=None)],
        [make_record(on=3), make_record(on=3), make_record(name="Gout")],
        [make_record(on=-900), make_record(None, name=None, on=None)],
    ]
    job = WeekdayTrendStream(store)
    run(job, *deliveries)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        weekday_trend(records(spark, sum(deliveries, [])))
    )


def test_daily_cases_accepts_rows_up_to_seven_days_late_and_quarantines_the_rest(
    store, run
):
    invalid_rows = [
        make_record(on=9000, filed=0),
        make_record(on=None, filed=7),
        make_record(on=0, filed=8),
    ]
    job = DailyCasesStream(store)
    run(
        job,
        [
            make_record(on=0),
            make_record(None, on=0),
            invalid_rows[0],
            make_record(code=None, on=6),
        ],
        [make_record(on=0, filed=7), make_record(on=7), invalid_rows[1]],
        [make_record(on=1, filed=8), invalid_rows[2]],
    )
    assert collect_sorted_rows(job.read()) == [
        (day(0), "A10", 2, 1),
        (day(1), "A10", 1, 1),
        (day(6), None, 1, 0),
        (day(7), "A10", 1, 0),
    ]
    assert collect_sorted_rows(job.read_set_aside()) == sort_rows(invalid_rows)


def test_deduplication_keeps_record_from_earliest_file(store, run):
    null_fields = {"age": None, "gender": None, "code": None, "name": None}
    invalid_rows = [
        make_record(None),
        make_record("P2", on=1, filed=0),
        make_record("P3", on=0, filed=31),
    ]
    job = DeduplicationStream(store)
    run(
        job,
        [
            make_record(filed=2),
            make_record(filed=1),
            make_record(filed=1),
            make_record(**null_fields),
            *invalid_rows[:2],
        ],
        [
            make_record("P2", on=1, filed=29),
            make_record("P4", on=29),
            make_record(**null_fields, filed=29),
        ],
        [
            make_record(filed=30),
            make_record("P2", on=1, filed=31),
            make_record("P4", on=29, filed=30),
            invalid_rows[2],
        ],
    )
    assert collect_sorted_rows(job.read()) == sort_rows(
        [
            make_record(filed=1),
            make_record(**null_fields),
            make_record("P2", on=1, filed=29),
            make_record("P4", on=29),
        ]
    )
    assert collect_sorted_rows(job.read_set_aside()) == sort_rows(invalid_rows)


@pytest.mark.parametrize("job_type", [DailyCasesStream, DeduplicationStream])
def test_no_rows_are_lost_when_file_arrives_sixty_days_late(store, run, job_type):
    late_rows = [
        make_record("P2", on=0),
        make_record("P3", on=0, filed=7),
        make_record("P4", on=-50, filed=0),
    ]
    job = job_type(store)
    run(
        job, [make_record(on=60)], [make_record(on=61)], [make_record(on=62)], late_rows
    )
    result_df = job.read()
    accepted_count = (
        result_df.agg(F.sum("cases")).first()[0]
        if "cases" in result_df.columns
        else result_df.count()
    )
    assert (accepted_count, collect_sorted_rows(job.read_set_aside())) == (
        5,
        late_rows[2:],
    )


def test_late_redelivery_does_not_emit_duplicates(store, run):
    job = DeduplicationStream(store)
    run(
        job,
        [make_record(on=0)],
        [make_record(on=100)],
        [make_record(on=200)],
        [make_record(on=0, filed=1)],
    )
    assert collect_sorted_rows(job.read()) == [
        make_record(on=offset) for offset in (0, 100, 200)
    ]


@pytest.mark.parametrize(
    "job_type", [SeniorAlertStream, TopDiseasesStream, DeduplicationStream]
)
def test_cost_per_delivery_does_not_grow_with_history(spark, store, tmp_path, job_type):
    input_dir = str(tmp_path / "inbox")
    job = job_type(store)
    metrics = []
    for index in range(6):
        rows = [
            make_record(f"P{index}-{n}", 70, name=f"D{n}", on=40 * index)
            for n in range(40)
        ]
        delivery_df = records(spark, rows).coalesce(1)
        delivery_df.write.parquet(f"{input_dir}/delivery-{index}")
        tracker = ExecutionTracker(spark)
        query, *_ = await_queries(
            job.start(stream_deliveries(spark, input_dir, delivery_df.schema))
        )
        state_rows_updated = sum(
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        )
        rows_written = tracker.total("shuffle records written") + state_rows_updated
        metrics.append((rows_written, tracker.total("number of files read")))
    assert min(metrics[1]) > 0 and all(
        latest <= 1.2 * baseline for latest, baseline in zip(metrics[-1], metrics[1])
    )


def test_only_emitted_alerts_reset_the_cooldown(store, run):
    def make_visits(*offsets, patient="P1", age=60):
        return [make_record(patient, age, on=offset) for offset in offsets]

    job = SeniorAlertStream(store)
    run(
        job,
        make_visits(0, 0, 20)
        + make_visits(0, age=61)
        + make_visits(0, patient=None)
        + make_visits(0, patient="P2", age=None),
        make_visits(29, 30, 59, 60, 61) + make_visits(40, patient="P2", age=59),
        make_visits(89, 95) + make_visits(89, patient="P2", age=99),
    )
    assert collect_sorted_rows(job.read()) == sort_rows(
        [
            ("P1", day(0), 1, 61),
            ("P1", day(30), 2, 60),
            ("P1", day(60), 3, 60),
            ("P1", day(95), 4, 60),
            ("P2", day(89), 1, 99),
        ]
    )


@pytest.mark.parametrize("quiet_days", [0, 7])
def test_alerts_match_sequential_reference_implementation(store, run, quiet_days):
    rng = random.Random(quiet_days)
    visits = [
        (offset, f"P{rng.randrange(9)}", rng.randint(55, 70))
        for offset in [*range(60)] * 4
    ]
    last_alerts, expected = {}, []
    for offset, patient, age in sorted(visits, key=lambda visit: (visit[0], -visit[2])):
        last_offset, alert_count = last_alerts.get(patient, (-99, 0))
        if age >= 60 and offset > last_offset and offset - last_offset >= quiet_days:
            last_alerts[patient] = offset, alert_count + 1
            expected.append((patient, day(offset), alert_count + 1, age))

    job = SeniorAlertStream(store, quiet_days=quiet_days)
    run(
        job,
        *(
            [
                make_record(p, age, on=offset)
                for offset, p, age in visits
                if offset // 15 == n
            ]
            for n in range(4)
        ),
    )
    assert collect_sorted_rows(job.read()) == sort_rows(expected)


def test_alerts_use_no_state_store_and_do_not_read_older_alerts(spark, store, tmp_path):
    job = SeniorAlertStream(store)
    input_dir = str(tmp_path / "inbox")

    def process_visit(offset):
        df = records(spark, [make_record("P1", 70, on=offset)])
        df.write.parquet(f"{input_dir}/delivery-{offset}")
        return await_queries(job.start(stream_deliveries(spark, input_dir, df.schema)))

    process_visit(0)
    original_files = {
        path: path.read_bytes() for path in Path(store.root).rglob("*.parquet")
    }
    # Temporarily corrupt the first alert's files so that any attempt to read them fails.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    (query,) = process_visit(30)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and not query.lastProgress["stateOperators"]
    assert collect_sorted_rows(job.read()) == [
        ("P1", day(0), 1, 70),
        ("P1", day(30), 2, 70),
    ]


def test_quality_alert_aggregates_all_deliveries_of_a_batch(spark, store, run):
    def make_raw_df(*rows):
        df = records(spark, rows)
        return df.withColumns(
            {c: F.col(c).cast("string") for c in ("age", "diagnosis_date")}
        )

    job = QualityMonitor(store, codes=make_code_lookup_df(spark, {"A10": "Asthma"}))
    run(
        job,
        make_raw_df(make_record(None, None, code="a10", on=None)),
        make_raw_df(*[make_record()] * 9, make_record(on=1)),
        make_raw_df(make_record(code=None, on=1)),
    )
    assert collect_sorted_rows(job.read()) == [
        (day(0), 10, 1, 1, 1, 1, False),
        (day(1), 2, 0, 0, 0, 1, True),
    ]


def test_ranks_top_three_diseases_for_every_calendar_day(store, run):
    diseases_by_day = {
        0: ["a", "a", "b", None, "c"],
        2: ["c", "c"],
        5: ["d"],
        15: ["b"],
    }
    rows = [
        make_record(name=name, on=offset)
        for offset in diseases_by_day
        for name in diseases_by_day[offset]
    ]
    job = TopDiseasesStream(store)
    run(job, rows[:6], rows[6:8], [*rows[8:], make_record(None, on=17)])

    expected = []
    for window_end in map(day, range(18)):
        counts = Counter(
            row[4] for row in rows if window_end - timedelta(6) <= row[-1] <= window_end
        )
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0] or ""))
        expected += [
            (window_end, rank, *item) for rank, item in enumerate(ranked[:3], 1)
        ]
    assert collect_sorted_rows(job.read()) == sort_rows(expected)


def test_job_without_deliveries_returns_empty_result(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_deliveries(
        spark, str(tmp_path / "inbox"), records(spark, []).schema
    )
    for job in (
        WeekdayTrendStream(store),
        SeniorAlertStream(store),
        TopDiseasesStream(store),
    ):
        await_queries(job.start(stream_df))
        assert job.read().count() == 0


def test_files_are_ingested_exactly_once_regardless_of_arrival_time(
    spark, feed_dir, store
):
    job = FileIngestStream(Feed(spark, str(feed_dir)), store)
    for part_index, line in enumerate(
        ["P1,50,F,A10,Asthma,", "P2,75,M,A10,Asthma,", "P3,,F,B20,Flu,"]
    ):
        write_feed_file(feed_dir, f"health_data_20240105.csv/{part_index}.csv", line)
    write_feed_file(feed_dir, "upload.tmp", "P9,50,F,A10,Asthma,")
    await_queries(job.start())

    reordered_header = (
        "age,diagnosis_date,gender,diagnosis_code,diagnosis_description,patient_id"
    )
    late_file = write_feed_file(
        feed_dir,
        day(0),
        "old,,F,A10,Asthma,P4",
        "30,,F,A10,Asthma,",
        header=reordered_header,
    )
    os.utime(
        late_file, (late_file.stat().st_mtime - timedelta(days=30).total_seconds(),) * 2
    )
    write_feed_file(feed_dir, day(1), "P5", header="patient_id")
    write_feed_file(feed_dir, day(2), header=None)
    await_queries(job.start())
    delete_last_commit(store)
    await_queries(job.start())

    assert collect_sorted_rows(job.summary()) == [
        (day(0), 1, None, 0),
        (day(4), 3, 187, 2),
    ]
    quarantined_df = job.read_set_aside().select("file_name", F.size("missing_columns"))
    assert collect_sorted_rows(quarantined_df) == [
        ("health_data_20240102.csv", 5),
        ("health_data_20240103.csv", 6),
        ("upload.tmp", 0),
    ]
