import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.functions.parsing import parse_age, parse_date
from caseloom.operators import analyses, cleaning, profiling
from caseloom.operators.validation import (
    MissingColumnsError,
    conform_types,
    require_columns,
)
from caseloom.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tests.support import (
    CSV_HEADER,
    day,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
    settings,
)

# Synthetic batch with one example of each data quality issue.
DIRTY_BATCH = """\
X01,29,M,A10,Asthma,2024-02-26,below the first band
X02,30,F,A10,Asthma,2024-02-26,
X03,40,F,A10,Asthma,2024-02-27,
X04,41.7,M,A10,Asthma,2024-02-27,fractional age
X05,50,F,A10,Asthma,2024-02-25,pair
X05,50,F,A10,Asthma,2024-02-25,pair
X06,51,M,B20,Migraine,2024-02-28,triple
X06,51,M,B20,Migraine,2024-02-28,triple
X06,51,M,B20,Migraine,2024-02-28,differs only in this column
X07,60,M,B20,Migraine,,no date
X08,61,,B20,Migraine,2024-02-30,bad date and no gender
X09,70,F,C30,Anemia,2024-02-29,
X10,71,U,C30,Anemia,2024-02-29,other gender
X11,,M,D40,Eczema,2024-02-26,no age
X12,abc,F,D40,Eczema,2024-02-26,bad age
X13,18,m,A10,Asthma,2024-02-26,lower-case gender
X14,59,M,B20,Migraine,2024-02-27,
X15,-1,F,A10,Asthma,2024-02-27,negative age
,99,M,C30,Anemia,2024-03-05,no id so it must not affect the fills
"""


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        [cell or None for cell in row] for row in csv.reader(DIRTY_BATCH.splitlines())
    ]
    return create_local_df(
        spark,
        rows,
        ", ".join(f"{name} string" for name in [*CSV_HEADER.split(","), "note"]),
    )


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean_records(raw)


def values(df, column):
    return dict(df.select("patient_id", column).collect())


def parse_texts(spark, parser, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_age_accepts_only_plain_numbers(spark, ansi):
    valid = {
        "41.7": 41,
        "041": 41,
        " +41 ": 41,
        "-0.5": 0,
        "-3": -3,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        "41y",
        "NaN",
        "４２",
        "2147483648",
        "41.",
        ".5",
        "1e2",
        "41\n",
        "\t41",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        ages = parse_texts(spark, parse_age, [*valid, *invalid])
    assert ages == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "9999-12-31": date.max}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-29 10:00",
        "0000-01-01",
        "today",
    ]
    dates = parse_texts(spark, parse_date, [*valid, *invalid])
    assert dates == valid | dict.fromkeys(invalid)


def test_error_lists_all_missing_columns(raw):
    incomplete_df = raw.drop("gender").withColumnRenamed("age", "Age")
    for step in (
        require_columns,
        conform_types,
        cleaning.clean_records,
        profiling.cleaning_report,
    ):
        with pytest.raises(MissingColumnsError, match="age, gender") as exc_info:
            step(incomplete_df)
        assert exc_info.value.columns == ["age", "gender"]


def test_conform_types_ignores_column_order_and_extra_columns(raw):
    typed_df = conform_types(raw.select(*reversed(raw.columns)))
    assert typed_df.schema == RECORD_SCHEMA
    assert typed_df.count() == 19
    assert (values(typed_df, "age")["X04"], values(typed_df, "age")["X12"]) == (
        41,
        None,
    )
    assert values(typed_df, "diagnosis_date")["X08"] is None


def test_conform_types_casts_inferred_types(spark):
    inferred_df = spark.sql(
        "SELECT 7 AS patient_id, 41.7D AS age, 'F' AS gender, 10 AS diagnosis_code,"
        " NULL AS diagnosis_description, TIMESTAMP_NTZ'2024-01-01 23:00' AS diagnosis_date"
    )
    assert collect_sorted_rows(conform_types(inferred_df)) == [
        ("7", 41, "F", "10", None, day(0))
    ]


def test_duplicate_groups_require_three_copies_by_default(raw):
    typed_df = conform_types(raw)
    assert collect_sorted_rows(
        profiling.duplicate_groups(typed_df), "patient_id", "copies"
    ) == [("X06", 3)]
    assert profiling.duplicate_groups(typed_df, min_copies=2).count() == 2


def test_report_is_computed_before_filtering_and_imputation(raw):
    expected_null_counts = dict(zip(RECORD_COLUMNS, [1, 2, 1, 0, 0, 2]))
    assert (
        profiling.null_counts(conform_types(raw)).first().asDict()
        == expected_null_counts
    )
    assert profiling.cleaning_report(raw).first().asDict(recursive=True) == {
        "missing_columns": [],
        "duplicate_records": 1,
        "columns_with_null_count": expected_null_counts,
    }


def test_imputed_values_exclude_dropped_records(cleaned):
    ages = values(cleaned, "age")
    dates = values(cleaned, "diagnosis_date")
    assert cleaned.count() == 18
    assert ages["X11"] == ages["X12"] == 50
    assert dates["X07"] == dates["X08"] == date(2024, 2, 29)


def test_clean_records_matches_individual_steps_and_is_idempotent(raw, cleaned):
    stepwise_df = (
        conform_types(raw)
        .transform(cleaning.drop_null_key)
        .transform(cleaning.impute_median)
        .transform(cleaning.impute_latest_date)
    )
    assert (
        collect_sorted_rows(stepwise_df)
        == collect_sorted_rows(cleaned)
        == collect_sorted_rows(cleaning.clean_records(cleaned))
    )


def test_imputes_each_batch_independently(spark):
    ages = {0: [-4, -1, None], 1: [10, 10, 90, None], 2: [None]}
    batches_df = records(
        spark, [make_record(age=age, on=n) for n in ages for age in ages[n]]
    )
    imputed_ages = {0: [-4, -1, -2], 1: [10, 10, 90, 10], 2: [None]}
    assert collect_sorted_rows(
        cleaning.clean_records(batches_df), "batch_date", "age"
    ) == sort_rows((day(n), age) for n in imputed_ages for age in imputed_ages[n])


def test_batch_without_valid_values_keeps_nulls(raw):
    invalid_df = raw.withColumns(
        {"age": F.lit("unknown"), "diagnosis_date": F.lit("pending")}
    )
    assert set(
        collect_sorted_rows(cleaning.clean_records(invalid_df), "age", "diagnosis_date")
    ) == {(None, None)}


def test_empty_batch_reports_zero_counts(raw):
    empty_df = raw.limit(0)
    assert cleaning.clean_records(empty_df).count() == 0
    assert collect_sorted_rows(
        profiling.flatten_report(profiling.cleaning_report(empty_df))
    ) == [("", *[0] * 7)]


def test_imputation_audit_reports_imputed_values(raw):
    assert collect_sorted_rows(profiling.imputation_audit(raw)) == [
        (19, 1, 50.5, date(2024, 2, 29), 2, 2, 0)
    ]


def test_analyses_on_dirty_batch(raw, cleaned):
    expected_ratios = {"A10": 0.4, "B20": None, "C30": None, "D40": 1.0}
    assert dict(analyses.gender_ratio(cleaned).collect()) == expected_ratios
    assert collect_sorted_rows(analyses.top_diseases(cleaned)) == [
        (1, "Asthma", 8),
        (2, "Migraine", 6),
        (3, "Anemia", 2),
    ]
    age_group_counts = {
        "30-40": 2,
        "41-50": 5,
        "51-60": 5,
        "61-70": 2,
        "70+": 1,
        "minors": 3,
    }
    assert (
        dict(analyses.add_age_group(cleaned).groupBy("age_group").count().collect())
        == age_group_counts
    )
    flags = values(analyses.senior_flag(cleaned), "senior_citizen_flag")
    assert {patient_id for patient_id in flags if flags[patient_id] == "Y"} == {
        "X07",
        "X08",
        "X09",
        "X10",
    }

    trend = collect_sorted_rows(analyses.weekday_trend(conform_types(raw)))
    assert sum(count for *_, count in trend) == 19
    assert {("Asthma", 1, 2), ("Migraine", None, 2)} <= set(trend)
