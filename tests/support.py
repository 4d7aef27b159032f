"""Helpers for building test inputs and comparing results. All patient and disease data is synthetic."""

import math
import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from caseloom.common.literal import create_local_df
from caseloom.sources.feed import daily_file_name

CSV_HEADER = "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date"
RECORD_SCHEMA = (
    "patient_id string, age int, gender string, diagnosis_code string,"
    " diagnosis_description string, diagnosis_date date, batch_date date"
)
MONDAY = date(2024, 1, 1)


def day(number: int) -> date:
    return MONDAY + timedelta(number)


def make_record(
    patient="P1", age=40, gender="F", code="A10", name="Asthma", on=0, filed=None
) -> tuple:
    """Build a row matching ``RECORD_SCHEMA``.

    ``on`` and ``filed`` are the diagnosis and batch dates as day offsets from ``MONDAY``.
    The batch date defaults to the diagnosis date, or to ``MONDAY`` if that is null.
    """
    diagnosis_date = None if on is None else day(on)
    return (
        patient,
        age,
        gender,
        code,
        name,
        diagnosis_date,
        day((on or 0) if filed is None else filed),
    )


def records(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, RECORD_SCHEMA)


def make_code_lookup_df(
    spark: SparkSession, descriptions_by_code: dict[str, str]
) -> DataFrame:
    return create_local_df(
        spark,
        descriptions_by_code.items(),
        "diagnosis_code string, diagnosis_description string",
    )


def write_feed_file(
    directory: Path, name: date | str, *lines: str, header: str | None = CSV_HEADER
) -> Path:
    """Write a feed file, using the daily file name if ``name`` is a date."""
    path = directory / (daily_file_name(name) if isinstance(name, date) else name)
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "" if header is None else "".join(f"{line}\n" for line in (header, *lines))
    path.write_bytes(text.encode())
    return path


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and floating-point rounding errors."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ExecutionTracker:
    """Track Spark SQL executions started after construction, including materializations and micro-batches."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._last = -1
        self._last = max(
            (execution.executionId() for execution in self._new(limit=1)), default=-1
        )

    def _new(self, limit: int | None = None) -> list:
        self._context.listenerBus().waitUntilEmpty()
        executions = self._store.executionsList()
        new_executions = []
        for index in range(executions.size())[::-1][:limit]:
            if (execution := executions.apply(index)).executionId() <= self._last:
                break
            new_executions.append(execution)
        return new_executions

    def plans(self) -> list[str]:
        return [execution.physicalPlanDescription() for execution in self._new()]

    def jobs(self) -> int:
        return sum(execution.jobs().size() for execution in self._new())

    def total(self, metric: str) -> int:
        """The sum of a counter, such as "shuffle records written", over all plans."""
        values = {}
        for execution in self._new():
            metrics_text = self._store.executionMetrics(
                execution.executionId()
            ).mkString("\n")
            counts_by_id = dict(
                re.findall(r"^(\d+) -> ([\d,]+)$", metrics_text, re.MULTILINE)
            )
            metric_ids = re.findall(
                rf"\({metric},(\d+),", execution.metrics().mkString()
            )
            values |= {
                metric_id: int(counts_by_id.get(metric_id, "0").replace(",", ""))
                for metric_id in metric_ids
            }
        return sum(values.values())


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
