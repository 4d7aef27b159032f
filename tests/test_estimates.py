"""Test approximate queries against exact results and samples against expected distributions."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caseloom.operators.estimates import find_frequent_patients
from caseloom.operators.sampling import stratified_sample
from caseloom.queries import estimates, quality
from caseloom.queries.expected import load_expected_sql
from tests.support import make_record, records, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def is_close(estimate, exact, rel_tol=0.05, abs_tol=2):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_patients_per_disease_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_sql(load_expected_sql("_monthly_patients"), data_dir).fetchall()
    )
    approx = index_by_key(
        estimates.approx_patients_per_disease(spark, data_dir).collect()
    )
    assert {key: approx[key][0] for key in approx} == {
        key: exact[key][0] for key in exact
    }
    assert sum(is_close(approx[key][1], exact[key][1]) for key in exact) >= 0.95 * len(
        exact
    )
    assert all(is_close(approx[key][1], exact[key][1], 0.15, 5) for key in exact)


def test_approx_rolling_patients_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_sql(load_expected_sql("_rolling_patients"), data_dir).fetchall()
    )
    approx = index_by_key(estimates.approx_rolling_patients(spark, data_dir).collect())
    assert approx.keys() == exact.keys()
    for key, (total, *distinct_counts) in exact.items():
        assert approx[key][0] == total
        for estimate, count in zip(approx[key][1:], distinct_counts):
            assert is_close(estimate, count) and (count or not estimate)


def assert_heavy_hitters_found(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {row.patient_id: row.records_estimate for row in heavy_hitters}
    assert len(approx_counts) == len(heavy_hitters) and {
        row.total_records for row in heavy_hitters
    } == {total}
    assert {
        patient_id
        for patient_id, count in exact_counts.items()
        if count * 1000 >= total
    } <= approx_counts.keys()
    for patient_id, estimate in approx_counts.items():
        assert exact_counts[patient_id] * 2000 >= total
        assert abs(estimate - exact_counts[patient_id]) * 2000 <= total


def test_approx_frequent_patients_finds_heavy_hitters(spark, data_dir):
    id_rows = run_sql(
        "SELECT patient_id FROM diagnoses WHERE patient_id NOTNULL", data_dir
    ).fetchall()
    heavy_hitters = estimates.approx_frequent_patients(spark, data_dir).collect()
    assert_heavy_hitters_found(
        heavy_hitters, Counter(patient_id for (patient_id,) in id_rows)
    )


@pytest.mark.parametrize("partitions", [1, 300])
@pytest.mark.parametrize("frequent", ["id < 120000", "id >= 280000", "id % 10 < 3"])
def test_finds_frequent_patients_when_sketch_overflows(spark, partitions, frequent):
    # 300 IDs each account for exactly 0.1% of the rows; every other ID appears once.
    patient_id = F.expr(
        f"if({frequent}, 'P' || (id div 10 % 100 * 3 + id % 10 % 3), 'Q' || id)"
    )
    df = spark.range(0, 400_000, 1, partitions).select(patient_id.alias("patient_id"))
    exact_counts = Counter(df.toArrow()["patient_id"].to_pylist())
    assert_heavy_hitters_found(find_frequent_patients(df).collect(), exact_counts)


def test_audit_sample_has_expected_sizes_rows_and_distribution(spark, data_dir):
    population = Counter(run_sql("FROM diagnoses", data_dir).fetchall())
    stratum_sizes = Counter(row[3] for row in population.elements())
    sample = collect_sorted_rows(quality.stratified_audit_sample(spark, data_dir))
    assert Counter(row[3] for row in sample) == {
        code: min(n, 20) for code, n in stratum_sizes.items()
    }
    assert Counter(row[:7] for row in sample) <= population
    assert all(
        row[7:] == (stratum_sizes[row[3]], max(stratum_sizes[row[3]] / 20, 1))
        for row in sample
    )

    for col_index in (2, 6):
        expected = Counter()
        for row in population.elements():
            expected[row[col_index]] += min(20 / stratum_sizes[row[3]], 1)
        observed = Counter(row[col_index] for row in sample)
        assert all(
            abs(observed[v] - mean) <= 5 * mean**0.5 + 3 for v, mean in expected.items()
        )


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [make_record(f"P{n % 70}", code="AB"[n % 2], on=n % 3) for n in range(400)]
    sample = collect_sorted_rows(stratified_sample(records(spark, rows)))
    assert sample == collect_sorted_rows(
        stratified_sample(records(spark, rows[::-1]).repartition(5))
    )
    assert sample != collect_sorted_rows(
        stratified_sample(records(spark, rows), seed=1)
    )


def test_sampling_is_uniform_over_subsets_with_duplicate_rows(spark):
    num_strata, values = 6000, "aaabbc"
    df = spark.range(num_strata).select(
        "id", F.explode(F.lit(list(values))).alias("ball")
    )
    samples_df = (
        stratified_sample(df, "id", size=2).groupBy("id").agg(F.collect_list("ball"))
    )
    observed = Counter(
        tuple(sorted(sampled_values)) for _, sampled_values in samples_df.collect()
    )
    combination_counts = Counter(combinations(values, 2))
    assert observed.keys() == combination_counts.keys()
    for pair, count in combination_counts.items():
        mean = num_strata * count / combination_counts.total()
        assert abs(observed[pair] - mean) < 4 * mean**0.5
