"""Holdout tests for the models: they must match or beat a naive baseline without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseloom.models.age_imputation import learned_age_imputation
from caseloom.models.anomalies import score_record_anomalies
from caseloom.models.coding import code_from_description
from caseloom.models.forecast import case_forecast
from caseloom.models.nowcast import nowcast_recent_cases
from caseloom.models.return_risk import senior_return_risk
from caseloom.models.risk_factors import disease_risk_factors
from caseloom.models.segments import patient_segments
from caseloom.sources.tables import read_batches, read_codes
from tests.support import (
    make_code_lookup_df,
    day,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
)


class ModelTestData:
    """A test dataset, loaded as DataFrames and as collected rows for computing expected results."""

    def __init__(self, spark, data_dir):
        self.records = read_batches(spark, data_dir)
        self.codes = read_codes(spark, data_dir)
        self.rows = self.records.collect()
        self.listed = {row.diagnosis_code for row in self.codes.collect()}

    def cutoff(self, days):
        return max(row.batch_date for row in self.rows) - timedelta(days)

    def changed_after(self, cutoff, **overrides):
        is_holdout = F.col("batch_date") > cutoff
        updates = {
            c: F.when(is_holdout, value).otherwise(F.col(c))
            for c, value in overrides.items()
        }
        return self.records.withColumns(updates).repartition(3)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def tables(spark, request):
    return ModelTestData(spark, request.getfixturevalue(request.param))


def is_plausible_age(age):
    return age is not None and 0 <= age <= 120


def test_risk_factors_have_zero_log_likelihood_gradient(tables):
    valid_rows = [
        row
        for row in tables.rows
        if None not in (row.patient_id, row.diagnosis_code)
        and is_plausible_age(row.age)
        and row.gender in ("M", "F")
    ]
    case_counts = Counter((row.diagnosis_code, row.gender) for row in valid_rows)
    estimates = disease_risk_factors(tables.records).collect()
    assert {row.diagnosis_code: row.cases for row in estimates} == {
        code: case_counts[code, "M"] + case_counts[code, "F"]
        for code, _ in case_counts
        if min(case_counts[code, "M"], case_counts[code, "F"]) >= 20
    }
    features = np.array(
        [(1, (row.age - 50) / 10, row.gender == "M") for row in valid_rows]
    )
    codes = np.array([row.diagnosis_code for row in valid_rows], object)
    for code, _, *odds_ratios in estimates:
        odds = np.exp(features @ np.log(odds_ratios))
        assert np.abs(features.T @ ((codes == code) - odds / (1 + odds))).max() < 1e-6


@pytest.mark.parametrize(
    "cases, others, is_finite",
    [
        ("F70 M70", "F30 M30", False),
        ("F50 F70 M20", "F30 F50 M10 M20", False),
        ("F40 M60", "F40 M60", False),
        ("F30 F70 M30", "F50", False),
        ("F70 M30", "F30 M70", True),
        ("F50 F70 M50", "F30 F51 M30 M50", True),
    ],
)
def test_risk_factors_are_null_under_separation(spark, cases, others, is_finite):
    rows = [
        make_record(age=int(stratum[1:]), gender=stratum[0], code=code)
        for code, strata in (("A10", cases), ("B20", others))
        for stratum in strata.split() * 20
    ]
    estimate = (
        disease_risk_factors(records(spark, rows))
        .where("diagnosis_code = 'A10'")
        .first()
    )
    assert [value is not None for value in estimate[2:]] == [is_finite] * 3


def compute_age_errors(rows, predictions, cutoff):
    """Return the total absolute error of the model and of a per-code median age baseline."""
    train_ages = defaultdict(list)
    for row in rows:
        if is_plausible_age(row.age) and row.batch_date <= cutoff:
            train_ages[row.diagnosis_code].append(row.age)
    global_median = median(age for ages in train_ages.values() for age in ages)
    code_medians = {
        code: median(ages) for code, ages in train_ages.items() if code is not None
    }
    test_rows = [row for row in predictions if is_plausible_age(row.age)]
    return (
        sum(abs(row.predicted_age - row.age) for row in test_rows),
        sum(
            abs(code_medians.get(row.diagnosis_code, global_median) - row.age)
            for row in test_rows
        ),
    )


def test_age_imputation_beats_per_disease_median_baseline(tables):
    cutoff = tables.cutoff(7)
    predictions = learned_age_imputation(tables.records).collect()
    expected_rows = [
        row for row in tables.rows if row.age is None or row.batch_date > cutoff
    ]
    assert sort_rows(row[:-1] for row in predictions) == sort_rows(expected_rows)
    assert all(is_plausible_age(row.predicted_age) for row in predictions)
    model_error, baseline_error = compute_age_errors(tables.rows, predictions, cutoff)
    assert model_error < 0.8 * baseline_error

    perturbed_df = learned_age_imputation(tables.changed_after(cutoff, age=5)).drop(
        "age"
    )
    assert collect_sorted_rows(perturbed_df) == sort_rows(
        row[:1] + row[2:] for row in predictions
    )


def test_age_imputation_does_not_overfit_uninformative_patient_ids(spark):
    rng = random.Random(0)
    df = records(
        spark,
        [
            make_record(
                f"P{rng.randrange(1500)}", rng.choice(ages), code=code, on=n % 21
            )
            for n in range(1500)
            for code, ages in (("A10", range(20, 41)), ("B20", range(60, 81)))
        ],
    )
    model_error, baseline_error = compute_age_errors(
        df.collect(), learned_age_imputation(df).collect(), day(13)
    )
    assert model_error <= 1.02 * baseline_error


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_return_risk_auc_matches_visit_count_baseline(tables):
    cutoff, visit_dates, senior_ids, returned_ids = (
        tables.cutoff(28),
        defaultdict(set),
        set(),
        set(),
    )
    for row in tables.rows:
        if row.batch_date > cutoff:
            returned_ids.add(row.patient_id)
        elif row.patient_id is not None:
            visit_dates[row.patient_id].add(row.batch_date)
            senior_ids |= {row.patient_id} if (row.age or 0) >= 60 else set()
    scored_rows = senior_return_risk(tables.records).collect()
    assert sort_rows(row[:3] for row in scored_rows) == sort_rows(
        (patient_id, len(visit_dates[patient_id]), patient_id in returned_ids)
        for patient_id in senior_ids
    )
    _, visit_counts, labels, risks = zip(*scored_rows)
    assert all(0 <= risk <= 1 for risk in risks)
    assert (
        compute_roc_auc(risks, labels) >= compute_roc_auc(visit_counts, labels) - 0.02
    )

    perturbed_df = senior_return_risk(
        tables.changed_after(cutoff, patient_id="P0", age=99)
    )
    assert collect_sorted_rows(perturbed_df, "patient_id", "risk") == sort_rows(
        row[::3] for row in scored_rows
    )


def test_forecast_beats_four_week_mean_baseline(tables):
    cutoff = tables.cutoff(7)
    cases = [row for row in tables.rows if row.patient_id is not None]
    actual_counts = Counter((row.diagnosis_code, row.diagnosis_date) for row in cases)
    train_rows = [row for row in cases if row.batch_date <= cutoff]
    train_counts = Counter(
        (row.diagnosis_code, row.diagnosis_date) for row in train_rows
    )

    def compute_baseline(code, case_date):
        return (
            sum(
                train_counts[code, case_date - timedelta(weeks=weeks)]
                for weeks in (1, 2, 3, 4)
            )
            / 4
        )

    forecasts = case_forecast(tables.records, tables.codes).collect()
    assert sort_rows(row[:4] for row in forecasts) == sort_rows(
        (
            code,
            case_date,
            actual_counts[code, case_date],
            compute_baseline(code, case_date),
        )
        for code in tables.listed
        for case_date in (cutoff + timedelta(horizon) for horizon in range(1, 8))
    )
    assert all(row.forecast >= 0 for row in forecasts)
    model_error = sum(abs(row.forecast - row.actual_cases) for row in forecasts)
    assert model_error <= sum(abs(row.baseline - row.actual_cases) for row in forecasts)

    perturbed_df = case_forecast(
        tables.changed_after(cutoff, diagnosis_date=cutoff), tables.codes
    )
    assert collect_sorted_rows(perturbed_df.drop("actual_cases")) == sort_rows(
        row[:2] + row[3:] for row in forecasts
    )


def make_delayed_reports(num_days, code="A10", growth=1.0):
    """Generate 100 cases per day (20 on Sundays), half of which are reported three days late."""
    return [
        make_record(code=code, on=offset, filed=offset + delay)
        for offset in range(num_days)
        for delay in (0, 3)
        for _ in range(round((10 if offset % 7 == 6 else 50) * growth ** (offset / 7)))
        if offset + delay < num_days
    ]


def test_forecast_tracks_growth_despite_missing_batch_and_spike(spark):
    rows = make_delayed_reports(63) + make_delayed_reports(63, "B20", growth=1.1)
    rows = [row for row in rows if row[-1] != day(44)] + [make_record(on=37)] * 20_000
    codes_df = make_code_lookup_df(spark, {"A10": "Asthma", "B20": "Flu"})
    for row in case_forecast(records(spark, rows), codes_df).collect():
        assert row.forecast == pytest.approx(row.actual_cases, rel=0.1)


def test_forecast_without_holdout_predicts_next_week(spark):
    history_df = records(spark, make_delayed_reports(21))
    codes_df = make_code_lookup_df(spark, {"A10": "Asthma"})
    forecasts = case_forecast(history_df, codes_df, holdout_days=0).collect()
    assert {row.case_date: row.forecast for row in forecasts} == {
        day(21 + offset): cases
        for offset, cases in enumerate([100, 100, 100, 100, 50, 50, 10])
    }


def test_nowcast_corrects_for_reporting_delay(spark):
    history_df = records(spark, make_delayed_reports(26))
    codes_df = make_code_lookup_df(spark, {"A10": "Asthma"})
    nowcast_df = nowcast_recent_cases(history_df, codes_df, days=4).drop(
        "diagnosis_code"
    )
    assert collect_sorted_rows(nowcast_df) == [
        (day(22), 100, 1.0, 100.0),
        *((day(offset), 50, 0.5, 100.0) for offset in (23, 24, 25)),
    ]


def test_nowcast_handles_long_delays_and_days_without_reports(spark):
    rows = [make_record(on=offset) for offset in range(100)] + [
        make_record(on=offset, filed=offset + 60) for offset in range(40)
    ]
    rows += [
        make_record(code="B20", on=offset, filed=offset + delay)
        for offset in range(30)
        for delay in (0, 60)
    ]
    codes_df = make_code_lookup_df(
        spark, {"A10": "Asthma", "B20": "Migraine", "C30": "Gout"}
    )
    nowcasts = nowcast_recent_cases(records(spark, rows), codes_df, days=3).collect()
    assert len(nowcasts) == 9 and all(
        row.completeness == pytest.approx(0.5) for row in nowcasts
    )
    assert {row.diagnosis_code for row in nowcasts if row.expected > row.reported} == {
        "A10",
        "B20",
    }


def test_nowcast_beats_raw_counts_in_backtest(spark, sample_dir):
    history_df = read_batches(spark, sample_dir)
    codes_df = read_codes(spark, sample_dir)
    as_of_date = history_df.agg(F.date_sub(F.max("batch_date"), 28)).first()[0]
    nowcast_df = nowcast_recent_cases(
        history_df.where(F.col("batch_date") <= as_of_date), codes_df
    )
    assert nowcast_df.count() == 14 * codes_df.count()
    final_counts_df = (
        history_df.where("patient_id is not null")
        .groupBy("diagnosis_code", F.col("diagnosis_date").alias("case_date"))
        .count()
    )
    joined_df = nowcast_df.join(
        final_counts_df, ["diagnosis_code", "case_date"], "left"
    ).fillna(0, "count")
    squared_errors = (
        F.sum((F.col(column) - F.col("count")) ** 2)
        for column in ("expected", "reported")
    )
    nowcast_error, raw_error = joined_df.agg(*squared_errors).first()
    assert nowcast_error < 0.7 * raw_error


def test_segments_are_compact_and_deterministic(tables):
    rows_by_patient = defaultdict(list)
    for row in tables.rows:
        if row.patient_id is not None and is_plausible_age(row.age):
            rows_by_patient[row.patient_id].append(row)
    segmented_rows = collect_sorted_rows(patient_segments(tables.records))
    assert [row[:4] for row in segmented_rows] == sort_rows(
        (
            patient_id,
            max(row.age for row in rows),
            len({row.batch_date for row in rows}),
            len({row.diagnosis_code for row in rows} - {None}),
        )
        for patient_id, rows in rows_by_patient.items()
    )
    features = np.array(
        [(a / 20, math.log(v), math.log1p(d)) for _, a, v, d, _ in segmented_rows]
    )
    segments = np.array([row[4] for row in segmented_rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 0.3 * features.var(axis=0).sum() * len(
        features
    )
    assert (
        collect_sorted_rows(patient_segments(tables.records.repartition(7)))
        == segmented_rows
    )


@pytest.mark.parametrize(
    "ages, expected", [([40, 40, 80], [0, 0, 1]), ([1, 2, 3, 4, 5, 99], range(6))]
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, ages, expected
):
    df = records(spark, [make_record(f"P{n}", age) for n, age in enumerate(ages)])
    assert collect_sorted_rows(patient_segments(df), "age", "segment") == list(
        zip(ages, expected)
    )


def test_predicts_codes_from_descriptions(tables):
    cutoff = tables.cutoff(7)
    train_counts = defaultdict(Counter)
    test_counts = Counter()
    for row in tables.rows:
        if row.diagnosis_description is None:
            continue
        if row.diagnosis_code in tables.listed and row.batch_date <= cutoff:
            train_counts[row.diagnosis_description][row.diagnosis_code] += 1
        else:
            test_counts[row.diagnosis_description, row.diagnosis_code] += 1
    train_codes = {code for counts in train_counts.values() for code in counts}
    predictions = code_from_description(tables.records, tables.codes).collect()
    assert {row[:2]: row.records for row in predictions} == test_counts and len(
        predictions
    ) == len(test_counts)

    unseen_outcomes = Counter()
    for description, code, count, predicted_code in predictions:
        assert predicted_code in train_codes
        if description in train_counts:
            assert predicted_code == min(
                train_counts[description],
                key=lambda code: (-train_counts[description][code], code),
            )
        elif code in train_codes:
            unseen_outcomes[predicted_code == code] += count
    assert unseen_outcomes[True] >= 0.9 * unseen_outcomes.total()


def test_code_prediction_tolerates_typos_and_long_descriptions(spark):
    # The misspellings and free-text notes are synthetic.
    names = {"A10": "Gastritis", "B20": "Chronic Gastritis", "C30": "Fièvre jaune"}
    expected_codes = {
        "gastrtis": "A10",
        "CHRONC  gastritis": "B20",
        "Fièvre jaune": "C30",
        "seen again today, " * 500 + "chronic gastritis": "B20",
        "??": "C30",
    }
    rows = [make_record(code=code, name=names[code]) for code in [*names, "C30"]]
    rows += [
        make_record(code=None, name=description, on=7) for description in expected_codes
    ]
    predictions_df = code_from_description(
        records(spark, rows), make_code_lookup_df(spark, names)
    )
    assert (
        dict(predictions_df.select("diagnosis_description", "predicted_code").collect())
        == expected_codes
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng, rows = random.Random(0), []
    diseases = [("CHILD", range(10)), ("WOMEN", range(20, 70)), ("ANY", range(90))]
    for n, (code, ages) in enumerate(diseases * 200):
        age, gender = rng.choice(ages), "F" if code == "WOMEN" else rng.choice("MF")
        rows += [
            make_record(f"P{n}", age + offset // 3, gender, code, on=offset)
            for offset in range(4)
        ]
    rows += [make_record("P0x", n % 90, "MF"[n % 2], "ANY") for n in range(1200)]
    rows += [make_record("R", 40, "M", "ANY", on=offset) for offset in range(5)]
    rows += [make_record(None, None, None, None), make_record("Q", None, "U", "WOMEN")]
    anomalies = {
        make_record("N1", 85, "F", "CHILD"): "age_for_disease",
        make_record(None, 2**31 - 1, "F", "ANY"): "age_for_disease",
        make_record("N2", 40, "M", "WOMEN"): "gender_for_disease",
        make_record("R", 14, "M", "ANY"): "age_for_patient",
        make_record("R", 40, "F", "ANY"): "gender_for_patient",
    }
    scored_rows = score_record_anomalies(records(spark, [*rows, *anomalies])).collect()
    assert sort_rows(row[:7] for row in scored_rows) == sort_rows([*rows, *anomalies])
    top_rows = sorted(scored_rows, key=lambda row: -row.score)[: len(anomalies)]
    assert {row[:7]: row.reason for row in top_rows} == anomalies
    assert sum(row.reason is not None for row in scored_rows) < 0.01 * len(scored_rows)
