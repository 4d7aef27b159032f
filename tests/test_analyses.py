import pytest

from caseloom.functions.demographics import AgeBand
from caseloom.operators import analyses
from caseloom.operators.quality import batch_quality_drift
from tests.support import day, make_record, records, collect_sorted_rows

# One day of data for a small clinic: code, male count, female count, and counts per age group (30 to 70).
EXPECTED_CLINIC_DAILY_STATS = {
    "High Blood Pressure": ("H234", 23, 16, [11, 13, 9, 6]),
    "Diabetes": ("D123", 14, 21, [9, 11, 6, 9]),
    "Cancer": ("C345", 14, 12, [8, 7, 6, 5]),
}
# Daily record counts for the same clinic, Tuesday to Saturday.
EXPECTED_CLINIC_WEEKDAY_COUNTS = {
    "Cancer": [26, 35, 36, 46, 29],
    "Diabetes": [35, 29, 37, 28, 42],
    "High Blood Pressure": [39, 36, 27, 26, 29],
}


@pytest.fixture(scope="module")
def clinic(spark):
    rows = []
    for name, (
        code,
        male_count,
        female_count,
        age_group_counts,
    ) in EXPECTED_CLINIC_DAILY_STATS.items():
        ages = [
            age
            for age, count in zip((30, 50, 60, 70), age_group_counts)
            for _ in range(count)
        ]
        for age, gender in zip(
            ages, "M" * male_count + "F" * female_count, strict=True
        ):
            rows.append(make_record(f"P{len(rows)}", age, gender, code, name))
    return records(spark, rows).drop("batch_date")


def ordered(df):
    return [tuple(row) for row in df.collect()]


def test_gender_ratio(clinic):
    ratios = dict(analyses.gender_ratio(clinic).collect())
    assert ratios == {"C345": 1.17, "D123": 0.67, "H234": 1.44}


def test_gender_ratio_rounds_half_up_and_is_null_without_both_genders(spark):
    rows = [make_record(gender="M")] * 23 + [make_record(gender="F")] * 40
    rows += [make_record(code="B20", gender="F"), make_record(code=None, gender="m")]
    batch_df = records(spark, rows).drop("batch_date")
    assert dict(analyses.gender_ratio(batch_df).collect()) == {
        "A10": 0.58,
        "B20": None,
        None: None,
    }
    assert ("B20", None, 1, None) in collect_sorted_rows(
        analyses.gender_counts(batch_df)
    )


def test_diseases_are_ordered_by_descending_frequency(clinic):
    expected = [("High Blood Pressure", 39), ("Diabetes", 35), ("Cancer", 26)]
    assert ordered(analyses.disease_frequency(clinic)) == expected
    assert collect_sorted_rows(
        analyses.top_diseases(clinic, k=2), "disease", "count"
    ) == sorted(expected[:2])


def test_top_diseases_breaks_ties_by_code_point_with_nulls_first(spark):
    batch_df = records(
        spark, [make_record(name=name) for name in ["😀", "�", "a", None]]
    )
    top_df = analyses.top_diseases(batch_df.drop("batch_date"))
    assert collect_sorted_rows(top_df, "place", "disease") == [
        (1, None),
        (2, "a"),
        (3, "�"),
    ]


def test_age_distribution_is_ordered_by_group_and_count(clinic):
    distribution = ordered(analyses.age_distribution(clinic))
    assert len(distribution) == 12
    assert distribution[:5] == [
        ("30-40", "High Blood Pressure", "H234", 11),
        ("30-40", "Diabetes", "D123", 9),
        ("30-40", "Cancer", "C345", 8),
        ("41-50", "High Blood Pressure", "H234", 13),
        ("41-50", "Diabetes", "D123", 11),
    ]


def test_age_bands_and_senior_age_are_configurable(clinic):
    banded_df = analyses.add_age_group(clinic, [AgeBand("old", 61)], other="young")
    assert collect_sorted_rows(banded_df.groupBy("age_group").count()) == [
        ("old", 20),
        ("young", 80),
    ]
    assert (
        analyses.senior_flag(clinic, 61).filter("senior_citizen_flag = 'Y'").count()
        == 20
    )


def test_senior_flag_orders_by_descending_age_with_nulls_last(spark):
    batch_df = records(
        spark, [make_record(age=age) for age in (59, None, 60, 99, 60)]
    ).repartition(3)
    flags = [
        (row.age, row.senior_citizen_flag)
        for row in analyses.senior_flag(batch_df).collect()
    ]
    assert flags == [(99, "Y"), (60, "Y"), (60, "Y"), (59, "N"), (None, "N")]


def test_weekday_trend_aggregates_across_batches(spark):
    rows = [
        make_record(name=name, on=day_offset + 7 * (i % 2))
        for name, counts in EXPECTED_CLINIC_WEEKDAY_COUNTS.items()
        for day_offset, count in enumerate(counts, 1)
        for i in range(count)
    ]
    trend = ordered(analyses.weekday_trend(records(spark, rows)))
    assert len(trend) == 15
    assert trend[:5] == [
        ("Cancer", 6, 46),
        ("Diabetes", 7, 42),
        ("High Blood Pressure", 3, 39),
        ("Diabetes", 5, 37),
        ("High Blood Pressure", 4, 36),
    ]


def test_results_do_not_depend_on_partitioning(clinic):
    for analysis in (
        analyses.gender_ratio,
        analyses.age_distribution,
        analyses.senior_flag,
    ):
        assert collect_sorted_rows(analysis(clinic.coalesce(1))) == collect_sorted_rows(
            analysis(clinic.repartition(7))
        )


def test_drift_equal_to_threshold_does_not_alert(spark):
    genders_by_day = {0: "M" * 11 + "F" * 9, 1: "M" * 16 + "F" * 4, 3: "m"}
    history_df = records(
        spark,
        [
            make_record(gender=g, on=n)
            for n in genders_by_day
            for g in genders_by_day[n]
        ],
    )
    assert collect_sorted_rows(
        batch_quality_drift(history_df), "batch_date", "gender_shift", "alert"
    ) == [
        (day(0), None, False),
        (day(1), 0.25, False),
        (day(2), None, True),
        (day(3), 1.0, True),
    ]
