from caseloom.operators import disclosure, follow_up, patients
from tests.support import (
    assert_same_rows,
    make_code_lookup_df,
    day,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
)


def test_fourteen_day_gap_continues_episode(spark):
    visits_df = records(
        spark, [make_record(on=offset, filed=40) for offset in (29, 0, 14, 14, None)]
    )
    assert collect_sorted_rows(
        patients.care_episodes(visits_df).drop("patient_id", "diagnosis_code")
    ) == [
        (1, day(0), day(14), 2, 3),
        (2, day(29), day(29), 1, 1),
    ]


def test_age_imputation_ignores_later_batches(spark):
    rows = [make_record(age=None, on=offset) for offset in (0, 1, 3)] + [
        make_record(age=a, on=2) for a in (50, 51)
    ]
    rows += [
        make_record("P2", 30, on=1),
        make_record(None, 99, on=0),
        make_record(age=52, on=4),
    ]
    imputed_df = patients.impute_age_from_history(records(spark, rows))
    assert collect_sorted_rows(
        imputed_df, "batch_date", "filled_age", "fill_source"
    ) == [
        (day(0), None, "none"),
        (day(1), 30, "median"),
        (day(3), 51, "patient"),
    ]


def test_follow_up_list_ignores_visits_dated_after_batch_date(spark):
    rows = [
        make_record("P1", 60, code=code, on=0) for code in ("B20", "A10", "A10", None)
    ]
    rows += [
        make_record("P1", 20, on=99, filed=1),
        make_record("P2", 60, on=1),
        make_record(None, on=31),
    ]
    assert collect_sorted_rows(
        patients.senior_follow_up_list(records(spark, rows))
    ) == [("P1", 60, day(0), 31, 1, "A10,B20")]


def test_time_to_return_censors_recent_patients(spark):
    visits = {"P1": [0, 2, 3], "P2": [0, 6], "P3": [0], "P4": [7], "P5": [10]}
    rows = [
        make_record(patient_id, on=offset)
        for patient_id in visits
        for offset in visits[patient_id]
    ]
    assert_same_rows(
        follow_up.time_to_return(records(spark, rows)).collect(),
        [("A10", 2, 4, 1, 1 / 4), ("A10", 6, 2, 1, 1 - 3 / 4 * 1 / 2)],
    )


def test_cohort_is_week_of_first_batch(spark):
    visits = {"P1": [0, 6, 15], "P2": [6], "P3": [7]}
    rows = [
        make_record(patient_id, on=None, filed=offset)
        for patient_id in visits
        for offset in visits[patient_id]
    ]
    assert collect_sorted_rows(
        follow_up.patient_cohort_retention(records(spark, rows))
    ) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 2, 1, 2, 0.5),
        (day(7), 0, 1, 1, 1.0),
    ]


def test_age_groups_have_lower_reidentification_risk_than_exact_ages(spark):
    rows = [make_record(f"P{age}", age) for age in (31, 31, 32, 33, 34, 35)]
    risk_df = disclosure.reidentification_risk(records(spark, rows).drop("batch_date"))
    assert_same_rows(
        risk_df.collect(), [("group", 6, 0, 0, 0.2), ("year", 6, 6, 6, 1.0)]
    )


def test_suppressed_cell_cannot_be_derived_from_total(spark):
    cell_sizes = {
        "OPEN": [5, 6],
        "ONE": [1, 9, 8],
        "TWO": [2, 3, 7],
        "FEW": [1, 1, 6, 7],
        "ALL": [2, 2],
    }
    rows = [
        make_record(f"P{group_index}-{n}", 35 + 10 * group_index, code=code)
        for code in cell_sizes
        for group_index, size in enumerate(cell_sizes[code])
        for n in range(size)
    ]
    rows += [make_record("P0", code="SAME")] * 9 + [
        make_record(f"P{n}", code="UNLISTED") for n in range(9)
    ]
    codes_df = make_code_lookup_df(
        spark, dict.fromkeys([*cell_sizes, "SAME"], "Asthma")
    )
    expected = {
        "OPEN": ([5, 6], 11),
        "ONE": ([None, 9, None], 18),
        "TWO": ([None, None, 7], 12),
        "FEW": ([None, None, None, 7], 15),
        "ALL": ([None, None], None),
        "SAME": ([None], None),
    }
    assert collect_sorted_rows(
        disclosure.publishable_age_counts(records(spark, rows), codes_df)
    ) == sort_rows(
        (code, age_group, count, total)
        for code, (counts, total) in expected.items()
        for age_group, count in zip(("30-40", "41-50", "51-60", "61-70"), counts)
    )
