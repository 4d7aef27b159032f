"""Test that task count, rather than task size, scales with the input and results stay the same."""

import re
from itertools import product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from caseloom.operators import grouping, layout, linkage, profiling
from caseloom.plans import audit
from caseloom.queries import epidemiology, patients, predictions, quality
from caseloom.queries.expected import load_expected_sql
from caseloom.schema import RECORD_COLUMNS
from caseloom.sources import blocklist
from caseloom.sources.documents import DocumentTarget
from caseloom.sources.tables import read_batches
from caseloom.streaming.base import stream_deliveries
from caseloom.streaming.deduplication import DeduplicationStream
from caseloom.streaming.lateness import is_on_time
from tests.support import (
    ExecutionTracker,
    assert_matches_sql,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

MIN_SHUFFLE_PARTITIONS = 13


@pytest.fixture
def as_if_large(spark, awkward_dir, monkeypatch):
    """Lower the size and skew thresholds to simulate a large input.

    The edge-case dataset then needs more partitions than the session default and has hot keys.
    """
    file_size = (
        read_batches(spark, awkward_dir).select("_metadata.file_size").first()[0]
    )
    monkeypatch.setattr(
        layout, "MAX_TASK_BYTES", file_size // MIN_SHUFFLE_PARTITIONS + 1
    )
    monkeypatch.setattr(grouping, "CROWDED_ROWS", 3)
    monkeypatch.setattr(grouping, "CROWDED_HITS", 3)


def max_requested_partitions(tracker):
    """Return the largest partition count explicitly requested for a shuffle, or 0 if none."""
    partition_counts = re.findall(
        r", (\d+)\), REPARTITION_BY_NUM", "".join(tracker.plans())
    )
    return max(map(int, partition_counts), default=0)


def assert_scales(spark, query, data_dir):
    tracker = ExecutionTracker(spark)
    assert_matches_sql(
        query(spark, data_dir), load_expected_sql(query.__name__), data_dir
    )
    assert max_requested_partitions(tracker) >= MIN_SHUFFLE_PARTITIONS


def test_hot_key_is_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_BYTES", 200_000)
    skewed_df = spark.range(0, 300_000, 1, 4).select(
        F.when(F.col("id") < 500, F.col("id")).alias("key")
    )
    tracker = ExecutionTracker(spark)
    counts = dict(collect_sorted_rows(grouping.count_rows(skewed_df, ["key"])))
    assert counts == dict.fromkeys(range(500), 1) | {None: 299_500}
    assert tracker.total("shuffle records written") < 1_000


def test_disease_demographic_cube_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, epidemiology.disease_demographic_cube, awkward_dir)


def test_write_and_sort_partitions_exceed_session_default(
    spark, awkward_dir, as_if_large
):
    history_df = read_batches(spark, awkward_dir)
    assert (
        layout.cluster_records(history_df).rdd.getNumPartitions()
        >= MIN_SHUFFLE_PARTITIONS
    )
    assert (
        layout.num_partitions_for_rows(history_df, 100 * layout.MAX_ROWS_PER_TASK) > 100
    )


def test_aggregate_record_counts_uses_single_shuffle(
    spark, awkward_dir, request, monkeypatch
):
    history_df = read_batches(spark, awkward_dir)
    expected = collect_sorted_rows(profiling.aggregate_record_counts(history_df))
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(profiling.aggregate_record_counts(history_df)) == expected
    )
    monkeypatch.setattr(grouping, "MAX_CROWDED_KEYS", 0)
    assert (
        get_final_plan(profiling.aggregate_record_counts(history_df)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("word_digits, most_shuffled", [(5, 14_000), (1, 50_000)])
def test_large_blocklist_shuffles_only_candidate_matches(
    spark, store, monkeypatch, word_digits, most_shuffled
):
    monkeypatch.setattr(blocklist, "WORD_DIGITS", word_digits)
    patient_blocklist = blocklist.Blocklist(store)
    patient_blocklist.add(
        spark.range(6_000).select(F.concat(F.lit(" p"), "id").alias("patient_id"))
    )
    patient_id = F.when(F.col("id") < 39_990, F.concat(F.lit("P"), "id"))
    history_df = spark.range(5_900, 40_000).select("id", patient_id.alias("patient_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tracker = ExecutionTracker(spark)
        allowed_ids = patient_blocklist.screen(history_df).toArrow()["id"].to_pylist()
        assert tracker.total("shuffle records written") < most_shuffled
        assert sorted(allowed_ids) == list(range(6_000, 40_000))
        assert collect_sorted_rows(patient_blocklist.matches(history_df), "id") == [
            (n,) for n in range(5_900, 6_000)
        ]


def assert_scales_with_same_results(spark, query, data_dir, request):
    expected = collect_sorted_rows(query(spark, data_dir))
    request.getfixturevalue("as_if_large")
    tracker = ExecutionTracker(spark)
    assert expected and collect_sorted_rows(query(spark, data_dir)) == expected
    assert max_requested_partitions(tracker) >= MIN_SHUFFLE_PARTITIONS


def test_senior_return_risk_scales(spark, awkward_dir, request):
    assert_scales_with_same_results(
        spark, predictions.senior_return_risk, awkward_dir, request
    )


def test_link_duplicate_patients_scales(spark, awkward_dir, request):
    assert_scales_with_same_results(
        spark, patients.link_duplicate_patients, awkward_dir, request
    )


def test_neighbours_are_counted_once_in_dense_id_space(spark):
    ids = [
        "P" + "".join(digits)
        for length in range(1, 6)
        for digits in product("123", repeat=length)
    ]
    returned_by_id = {pid: crc32(pid.encode()) % 3 > 0 for pid in ids}
    patients_df = spark.createDataFrame(
        [
            (pid, pid, "F", 1970, has_returned)
            for pid, has_returned in returned_by_id.items()
        ],
        "canonical string, patient_id string, gender string, birth_year int, returned boolean",
    )
    deletion_variants = {
        pid: {pid[:i] + pid[i + 1 :] for i in range(1, len(pid) + 1)} for pid in ids
    }
    expected = {
        pid: sum(
            returned_by_id[other]
            and bool(deletion_variants[pid] & deletion_variants[other])
            for other in ids
        )
        for pid in ids
        if not returned_by_id[pid]
    }
    assert (
        dict(
            collect_sorted_rows(
                linkage._find_candidate_pairs(patients_df, 3), "canonical", "neighbours"
            )
        )
        == expected
    )


def test_audit_row_comparison_scales(spark, awkward_dir, as_if_large):
    history_df = read_batches(spark, awkward_dir)
    expected_df = history_df.filter("age > 30")
    stored_df = history_df.filter("age < 60")
    tracker = ExecutionTracker(spark)
    _, missing_counts, extra_counts = zip(
        *audit._differences(audit._union_with_sign(expected_df, stored_df)).collect()
    )
    assert max_requested_partitions(tracker) >= MIN_SHUFFLE_PARTITIONS
    assert sum(missing_counts) == history_df.filter("age >= 60").count()
    assert sum(extra_counts) == history_df.filter("age <= 30").count()


def test_care_episodes_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, patients.care_episodes, awkward_dir)


@pytest.mark.parametrize(
    "options, ending", [({}, ".gz"), ({"compression": "none"}, ".json")]
)
def test_large_collections_are_compressed_by_default(
    spark, awkward_dir, tmp_path, as_if_large, options, ending
):
    history_df = read_batches(spark, awkward_dir)
    target = DocumentTarget(str(tmp_path), options=options)
    target.publish(history_df, "visits")
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {ending}
    assert collect_sorted_rows(target.read(spark, "visits")) == collect_sorted_rows(
        history_df
    )


def test_reidentification_risk_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, patients.reidentification_risk, awkward_dir)


def test_senior_follow_up_list_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, patients.senior_follow_up_list, awkward_dir)


def test_deduplicate_history_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, quality.deduplicate_history, awkward_dir)


def test_disease_patient_counts_scales(spark, awkward_dir, as_if_large):
    assert_scales(spark, epidemiology.disease_patient_counts, awkward_dir)


def test_streaming_deduplication_scales(
    spark, awkward_dir, store, tmp_path, as_if_large
):
    history_df = read_batches(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    job = DeduplicationStream(store)
    tracker = ExecutionTracker(spark)
    for delivery_index in range(2):
        history_df.coalesce(1).write.parquet(f"{input_dir}/delivery-{delivery_index}")
        for query in job.start(stream_deliveries(spark, input_dir, history_df.schema)):
            query.awaitTermination()
    assert max_requested_partitions(tracker) > layout.get_shuffle_partitions(history_df)
    on_time_df = history_df.filter("patient_id is not null").filter(is_on_time(30))
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        on_time_df.groupBy(*RECORD_COLUMNS).agg(F.min("batch_date"))
    )
