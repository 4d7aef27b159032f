"""Tests for reading, inspecting and writing CSV files. All malformed lines are synthetic."""

import os
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from caseloom.common.scratch import shared_folder
from caseloom.operators.validation import (
    MissingColumnsError,
    conform_types,
    require_columns,
)
from caseloom.sources.export import write_daily_csv
from caseloom.sources.feed import (
    Feed,
    MissingFileError,
    parse_file_date,
    scan_csv_history,
    scan_daily_csv,
)
from caseloom.sources.inspection import check_feed, infer_column_types
from caseloom.sources.synthetic import (
    generate_diagnoses,
    generate_with_matching_volumes,
)
from tests.support import (
    CSV_HEADER,
    make_code_lookup_df,
    day,
    write_feed_file,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
    get_file_mtimes,
)

CSV_LINE = "P1,41,F,A10,Asthma,2024-01-01"


def read_all(spark, directory, *columns):
    feed = Feed(spark, str(directory))
    return collect_sorted_rows(feed.read_records(feed.files()), *columns)


def test_parse_file_date_requires_exact_pattern_and_valid_date():
    assert parse_file_date("health_data_20240229.csv") == date(2024, 2, 29)
    assert parse_file_date("Health_data_20240229.csv") is None
    for suffix in ("20230229.csv", "20240229.csv.tmp", "2024229.csv", "20240229.csv\n"):
        assert parse_file_date(f"health_data_{suffix}") is None


def test_scan_daily_csv_uses_columns_from_file_header(spark, feed_dir):
    write_feed_file(feed_dir, day(0), "007,41,x", header="patient_id,age,note")
    raw_df = scan_daily_csv(spark, str(feed_dir), day(0))
    assert raw_df.first().asDict() == {"patient_id": "007", "age": "41", "note": "x"}
    assert collect_sorted_rows(
        scan_daily_csv(spark, str(feed_dir), day(0), infer=True)
    ) == [(7, 41, "x")]
    with pytest.raises(MissingColumnsError):
        require_columns(raw_df)
    with pytest.raises(MissingFileError, match="health_data_20240102.csv"):
        scan_daily_csv(spark, str(feed_dir), day(1))


def test_columns_are_mapped_by_each_file_header(spark, feed_dir):
    write_feed_file(feed_dir, day(0), CSV_LINE)
    write_feed_file(
        feed_dir, day(1), "F,P2,ward 3,52", header="gender,patient_id,ward,age"
    )
    write_feed_file(feed_dir, day(2), "P3,P4", header="Patient_ID,patient_id")
    write_feed_file(feed_dir, day(3), "P5,x", header='\ufeff"patient_id",')
    assert read_all(spark, feed_dir, "patient_id", "age", "gender", "extra_cells") == [
        ("P1", "41", "F", None),
        ("P2", "52", "F", {"ward": "ward 3"}),
        ("P4", None, None, {"Patient_ID": "P3"}),
        ("P5", None, None, {"": "x"}),
    ]


def test_field_values_are_unquoted_and_otherwise_preserved(spark, feed_dir):
    expected_by_line = {
        '"a,b","say ""hi""",c\\': ("a,b", 'say "hi"', "c\\"),
        ' a ,NULL,"\\"': (" a ", "NULL", "\\"),
        '"",,""""': (None, None, '"'),
        "#short": ("#short", None, None),
        "1,2,3,surplus": ("1", "2", "3"),
        "patient_id,age,gender": ("patient_id", "age", "gender"),
        ",": (None, None, None),
    }
    write_feed_file(
        feed_dir, day(0), "", *expected_by_line, "   ", header="patient_id,age,gender"
    )
    assert read_all(spark, feed_dir, "patient_id", "age", "gender") == sort_rows(
        expected_by_line.values()
    )


@pytest.mark.parametrize(
    "name", ["health_data_20240101.csv", "health_data_20240101.csv/piece"]
)
def test_all_readers_treat_tab_and_control_character_lines_as_records(
    spark, feed_dir, name
):
    control_char_lines = ["\t", "\t", " \t\t ", "\x01", "\0\0"]
    write_feed_file(feed_dir, name, *control_char_lines, "", "  ", "\tP1,41")
    feed = Feed(spark, str(feed_dir))
    expected = sort_rows(zip([*control_char_lines, "\tP1"]))
    assert (
        collect_sorted_rows(scan_csv_history(spark, feed.root), "patient_id")
        == expected
    )
    for infer in (False, True):
        assert (
            collect_sorted_rows(
                scan_daily_csv(spark, feed.root, day(0), infer), "patient_id"
            )
            == expected
        )
    assert collect_sorted_rows(check_feed(feed), "records", "short_records") == [(6, 6)]
    assert collect_sorted_rows(
        infer_column_types(feed).filter("column_no = 1"), "filled_cells"
    ) == [(6,)]

    feed_without_control_lines = Feed(spark, feed.root, control_lines=False)
    assert (
        feed_without_control_lines.read_records(
            feed_without_control_lines.files()
        ).count()
        == 1
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_tab_only_line_maps_to_first_column_even_if_header_is_tab(
    spark, feed_dir, multiline
):
    write_feed_file(feed_dir, "noted.csv", "\t", "x,P1", header="note,patient_id")
    for part in "ab":
        write_feed_file(feed_dir, f"tabs.csv/{part}", part, "\t", header="\t")
    feed = Feed(spark, str(feed_dir), multiline)
    expected_extras = [
        {"note": "\t"},
        {"note": "x"},
        *({"\t": value} for value in "ab\t\t"),
    ]
    assert collect_sorted_rows(
        feed.read_records(feed.files()), "extra_cells"
    ) == sort_rows(zip(expected_extras))


def test_files_without_header_have_no_records(spark, feed_dir):
    write_feed_file(feed_dir, day(0), header=None)
    write_feed_file(feed_dir, day(1), CSV_HEADER, CSV_LINE, header="  ")
    write_feed_file(feed_dir, day(2))
    assert read_all(spark, feed_dir) == []
    assert [file.accepted for file in Feed(spark, str(feed_dir)).files()] == [
        False,
        False,
        True,
    ]
    assert scan_daily_csv(spark, str(feed_dir), day(0)).columns == []


def test_directory_of_part_files_is_read_as_one_file(spark, feed_dir):
    for part in ("a.csv", "b.csv"):
        write_feed_file(feed_dir, f"health_data_20240101.csv/{part}", CSV_LINE)
    write_feed_file(feed_dir, "health_data_20240101.csv/_SUCCESS", header=None)
    write_feed_file(feed_dir, day(1), CSV_LINE)
    history_df = scan_csv_history(spark, str(feed_dir))
    assert collect_sorted_rows(history_df, "batch_date") == [
        (day(0),),
        (day(0),),
        (day(1),),
    ]


def test_part_file_header_mismatch_raises_instead_of_swapping_values(spark, feed_dir):
    write_feed_file(feed_dir, "large.csv/a.csv", "P1,41", header="patient_id,age")
    write_feed_file(feed_dir, "large.csv/b.csv", "41,P1", header="age,patient_id")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_all(spark, feed_dir)


def test_special_characters_in_file_names_are_preserved(spark, tmp_path):
    directory = tmp_path / "in box [1]"
    names = ["a b+c%20.csv", "star*[x].csv", "é.csv"]
    for name in names:
        write_feed_file(directory, name, CSV_LINE)
    assert read_all(spark, directory, "file_name") == [(name,) for name in names]


def test_scan_csv_history_casts_types_and_stops_at_end_date(spark, feed_dir):
    write_feed_file(feed_dir, day(0), "007,41.7,F,A10,Asthma,2024-02-30")
    write_feed_file(feed_dir, day(1), CSV_LINE)
    write_feed_file(feed_dir, "health_data_backlog.csv", CSV_LINE)
    history_df = scan_csv_history(spark, str(feed_dir), through=day(0))
    assert collect_sorted_rows(history_df) == [
        (day(0), "007", 41, "F", "A10", "Asthma", None)
    ]
    assert len(history_df.inputFiles()) == 1
    assert scan_csv_history(spark, str(feed_dir), through=day(-1)).count() == 0


def test_hidden_file_is_read_in_splits_without_copying(spark, feed_dir):
    ids = [f"P{n}" for n in range(40_000)]
    write_feed_file(
        feed_dir,
        "_backlog.csv",
        *(f"{patient_id},41,F,A10,Asthma,2024-01-01" for patient_id in ids),
    )
    feed = Feed(spark, str(feed_dir))
    shared_dir = shared_folder(spark).removeprefix("file:")
    files_before = set(os.listdir(shared_dir))
    df = feed.read_records(feed.files())
    assert collect_sorted_rows(df, "file_name", "patient_id") == sort_rows(
        ("_backlog.csv", n) for n in ids
    )
    assert df.rdd.getNumPartitions() > 1
    assert set(os.listdir(shared_dir)) <= files_before


def test_hidden_files_preserve_names_types_and_quoted_newlines(spark, feed_dir):
    names = [".Late.csv", "_a b+%20,[é]{1}*.csv"]
    for name in names:
        write_feed_file(feed_dir, name, 'P1,41,F,A10,"two\nlines",2024-01-01')
    write_feed_file(feed_dir, "parts.csv/a", 'P1,41,F,A10,"two\nlines",2024-01-01')
    feed = Feed(spark, str(feed_dir), multiline=True)
    rows = collect_sorted_rows(
        feed.read_records(feed.files()), "file_name", "diagnosis_description"
    )
    assert rows == sort_rows((name, "two\nlines") for name in [*names, "parts.csv"])
    lines = collect_sorted_rows(feed.read_lines(feed.files()), "file_name")
    assert lines == sort_rows([(name,) for name in [*names, "parts.csv"]] * 3)
    assert (
        dict(feed.read_as_delivered(feed.files()[0], infer=True).dtypes)["age"] == "int"
    )


def test_check_feed_counts_malformed_lines_and_days_late(spark, feed_dir):
    lines = [
        CSV_LINE,
        "",
        "P2,41",
        CSV_LINE + ",",
        'P3,41,F,A10,"a, ""b"", c",',
        CSV_HEADER,
    ]
    late_file = write_feed_file(feed_dir, day(0), *lines)
    arrival_ts = datetime(2024, 1, 4, 23, 30, tzinfo=timezone.utc).timestamp()
    os.utime(late_file, (arrival_ts, arrival_ts))
    for part in "ab":
        write_feed_file(feed_dir, f"notes.txt/{part}", "x,1,y", header="z,age,Gender")
    write_feed_file(feed_dir, "empty.csv", header=None)
    missing_columns = (
        "patient_id,gender,diagnosis_code,diagnosis_description,diagnosis_date"
    )
    assert collect_sorted_rows(check_feed(Feed(spark, str(feed_dir)))) == [
        ("empty.csv", None, CSV_HEADER, "", False, 0, 0, 0, None),
        (late_file.name, day(0), "", "", True, 5, 1, 1, 3),
        ("notes.txt", None, missing_columns, "z,Gender", False, 2, 0, 0, None),
    ]


def test_check_feed_and_readers_agree_on_multiline_records(spark, feed_dir):
    lines = [
        'P1,41,F,A10,"two,\n\nlines",',
        "",
        "  ",
        '"  "',
        "\t",
        'P2,"a\nb"',
        CSV_LINE + ",x",
    ]
    write_feed_file(feed_dir, day(0), *lines)
    feed = Feed(spark, str(feed_dir), multiline=True)
    patient_ids = collect_sorted_rows(feed.read_records(feed.files()), "patient_id")
    assert patient_ids == sort_rows(zip(["P1", "  ", "\t", "P2", "P1"]))
    assert collect_sorted_rows(
        check_feed(feed), "records", "short_records", "long_records"
    ) == [(5, 3, 1)]


def test_single_nonconforming_value_widens_inferred_type(spark, feed_dir):
    columns = {
        "int": ["007", "-2147483648"],
        "bigint": ["1", "+2147483648"],
        "double": ["9223372036854775808", "1"],
        "date": ["2024-02-29", ""],
        "padded": ["1", " 1"],
        "mixed": ["2024-02-29", "1"],
        "blank": ["", '""'],
    }
    lines = [",".join(values) for values in zip(*columns.values())]
    write_feed_file(feed_dir, "types.csv", *lines, header=",".join(columns))
    write_feed_file(feed_dir, "types.tmp", CSV_LINE)
    inferred_df = infer_column_types(Feed(spark, str(feed_dir)))
    assert collect_sorted_rows(
        inferred_df, "column_no", "filled_cells", "inferred_type"
    ) == [
        (1, 2, "int"),
        (2, 2, "bigint"),
        (3, 2, "double"),
        (4, 1, "date"),
        (5, 2, "string"),
        (6, 2, "string"),
        (7, 0, "string"),
    ]


TEXT_STRATEGY = st.none() | st.text(' ,"\\#\n\r\t\0a0é😀\ufeff', max_size=6)


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY),
        min_size=40,
        max_size=60,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("export"))
    rows = [
        make_record(a, None, b, c, d, on=n % 2) for n, (a, b, c, d) in enumerate(texts)
    ]
    write_daily_csv(records(spark, rows), export_dir)
    feed = Feed(spark, export_dir)
    round_trip_df = conform_types(feed.read_days(feed.daily_files()))
    expected = [(row[-1], *(value or None for value in row[:-1])) for row in rows]
    assert collect_sorted_rows(round_trip_df) == sort_rows(expected)


def test_repeated_export_writes_only_missing_dates(spark, feed_dir):
    rows = [
        make_record(on=0),
        make_record(on=0),
        make_record(on=None),
        make_record(on=1),
    ]
    assert write_daily_csv(records(spark, rows[:3]), str(feed_dir)) == [day(0)]
    mtimes_before = get_file_mtimes(feed_dir)
    assert write_daily_csv(records(spark, rows), str(feed_dir)) == [day(1)]
    assert mtimes_before.items() <= get_file_mtimes(feed_dir).items()
    assert scan_csv_history(spark, str(feed_dir)).count() == 3
    (part_file,) = (feed_dir / "health_data_20240102.csv").glob("part-*")
    assert part_file.read_text() == f"{CSV_HEADER}\nP1,40,F,A10,Asthma,2024-01-02\n"


def test_synthetic_patient_ids_are_sequential_across_days(spark):
    synthetic_df = generate_diagnoses(spark, day(0), days=3, per_day=4)
    expected = [(f"P{n + 1}", day(n // 4)) for n in range(12)]
    assert collect_sorted_rows(
        synthetic_df, "patient_id", "diagnosis_date"
    ) == sort_rows(expected)
    assert collect_sorted_rows(synthetic_df) == collect_sorted_rows(
        generate_diagnoses(spark, day(0), days=3, per_day=4)
    )
    assert collect_sorted_rows(synthetic_df) != collect_sorted_rows(
        generate_diagnoses(spark, day(0), days=3, per_day=4, seed=1)
    )


def test_synthetic_values_are_uniform_and_independent(spark):
    columns = (
        generate_diagnoses(spark, day(0), days=2, per_day=61_500).toArrow().to_pydict()
    )
    assert len(set(columns["patient_id"])) == 123_000
    assert set(columns["age"]) == set(range(30, 71))
    joint_counts = Counter(zip(*(columns[name] for name in CSV_HEADER.split(",")[1:5])))
    assert len(joint_counts) == 41 * 2 * 3
    assert all(abs(count - 500) < 5 * 500**0.5 for count in joint_counts.values())


def test_synthetic_feed_matches_source_volumes_regardless_of_partitioning(spark):
    source_df = records(
        spark, [make_record(None, on=None, filed=n) for n in (5, 0, 5, 5)]
    )
    codes_df = make_code_lookup_df(spark, {"A10": "Asthma", "B20": "Migraine"})
    synthetic_rows = collect_sorted_rows(
        generate_with_matching_volumes(source_df, codes_df)
    )
    date_by_patient = {row[0]: row[-1] for row in synthetic_rows}
    assert (
        date_by_patient == {"P1": day(0), "P2": day(5), "P3": day(5), "P4": day(5)}
        and len(synthetic_rows) == 4
    )
    assert synthetic_rows == collect_sorted_rows(
        generate_with_matching_volumes(
            source_df.repartition(3), codes_df.orderBy(codes_df[0].desc())
        )
    )
