"""Adjust recent daily case counts for late-arriving reports."""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.counting import sum_where
from caseloom.models.holdout import make_holdout_split
from caseloom.operators.patients import filter_complete_diagnoses
from caseloom.schema import BATCH_DATE

DAYS_PER_WEEK = 7
# Half-life of the exponential recency weights used to estimate a disease's baseline rate.
HALF_LIFE_DAYS = 14


class ReportingTriangle(NamedTuple):
    """Sparse counts of ``cases`` across all codes, by days ago (``old``) and reporting ``delay``."""

    old: np.ndarray
    delay: np.ndarray
    cases: np.ndarray

    def by_day(self, num_days: int) -> np.ndarray:
        """Return the reported cases for each of the last ``num_days`` days, oldest first."""
        return np.bincount(self.old, self.cases, num_days)[::-1]

    def completeness(self, num_days: int) -> np.ndarray:
        """Estimate the fraction of each day's cases reported so far, by the chain-ladder method."""
        cases_by_delay = np.bincount(self.delay, self.cases, num_days)
        # For each delay: the cases with a shorter delay, over the days old enough to observe it.
        earlier_cases = np.append(
            0, np.cumsum(cases_by_delay - self.by_day(num_days)[::-1])[:-1]
        )
        development_factors = 1 + np.divide(
            cases_by_delay,
            earlier_cases,
            out=np.zeros(num_days),
            where=earlier_cases > 1e-6,
        )
        cumulative_factors = development_factors.cumprod()
        return (cumulative_factors / cumulative_factors[-1])[::-1]


def count_reports(
    records: DataFrame,
    codes: DataFrame,
    as_of: date,
    num_days: int,
    days_ahead: int = 0,
) -> DataFrame:
    """Count the cases of listed codes over ``num_days`` days, as ``records`` by ``day`` and ``delay``.

    ``day`` is the offset from ``as_of``. Cases that arrive in a later batch have a null delay.
    """
    day = F.col("day")
    delay = F.greatest(F.datediff(BATCH_DATE, "diagnosis_date"), F.lit(0))
    return materialize(
        filter_complete_diagnoses(records)
        .join(codes, "diagnosis_code", "left_semi")
        .withColumn("day", F.datediff("diagnosis_date", F.lit(as_of)))
        .filter(day.between(1 - num_days, days_ahead))
        .groupBy(
            "diagnosis_code",
            day,
            F.when(F.col(BATCH_DATE) <= as_of, delay).alias("delay"),
        )
        .agg(F.count("*").alias("records"))
    )


def build_reporting_triangle(reports: DataFrame) -> ReportingTriangle:
    rows = reports.groupBy(-F.col("day"), "delay").agg(F.sum("records")).collect()
    return ReportingTriangle(*np.array(rows, np.int64).reshape(-1, 3).T)


def nowcast_recent_cases(
    records: DataFrame, codes: DataFrame, days: int = 14
) -> DataFrame:
    """Return ``reported`` and ``expected`` daily cases per listed code for the last ``days`` days.

    Without this correction, reporting lag makes every disease appear to be declining. Each day's
    ``completeness`` is estimated from how earlier days' counts developed across all batches. The
    unreported fraction is applied to the code's baseline for that weekday, so a day with no reports
    yet can still have expected cases. Days before the first batch are excluded.
    """
    first_day, as_of = make_holdout_split(records, 0)
    num_days = (as_of - first_day).days + 1
    day = F.col("day")
    reports = count_reports(records, codes, as_of, num_days)
    triangle = build_reporting_triangle(reports)
    completeness = triangle.completeness(num_days)
    reported = triangle.by_day(num_days)

    weekdays = np.arange(num_days) % DAYS_PER_WEEK
    recency_weights = 0.5 ** (np.arange(num_days)[::-1] / HALF_LIFE_DAYS)
    weekday_baseline = np.bincount(weekdays, recency_weights * reported) / np.bincount(
        weekdays, recency_weights * completeness
    )
    # Each day's unreported cases, per unit of a code's recency-weighted report count.
    unreported_rate = (
        weekday_baseline[weekdays]
        * (1 - completeness)
        / max(recency_weights @ reported, 1e-300)
    )

    output_days = min(days, num_days) if not records.isEmpty() else 0
    day_offsets = list(range(1 - output_days, 1))
    daily_factors = F.arrays_zip(
        F.lit(day_offsets).cast("array<int>").alias("day"),
        F.lit(completeness[num_days - output_days :].tolist())
        .cast("array<double>")
        .alias("completeness"),
        F.lit(unreported_rate[num_days - output_days :].tolist())
        .cast("array<double>")
        .alias("outstanding"),
    )
    code_weights = reports.groupBy("diagnosis_code").agg(
        F.sum(F.col("records") * F.pow(0.5, -day / HALF_LIFE_DAYS)).alias("weight")
    )
    unreported_cases = F.col("outstanding") * F.coalesce("weight", F.lit(0.0))
    return (
        codes.select("diagnosis_code")
        .join(code_weights, "diagnosis_code", "left")
        .select("diagnosis_code", "weight", F.inline(daily_factors))
        .join(reports, ["diagnosis_code", "day"], "left")
        .groupBy(
            "diagnosis_code", "day", "completeness", unreported_cases.alias("to_come")
        )
        .agg(sum_where(F.lit(True)).alias("reported"))
        .select(
            "diagnosis_code",
            F.date_add(F.lit(as_of), day).alias("case_date"),
            "reported",
            "completeness",
            # Round because the last digits of a floating-point sum depend on row order.
            F.round(F.col("reported") + F.col("to_come"), 12).alias("expected"),
        )
    )
