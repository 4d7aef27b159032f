"""Forecast daily case counts per disease one week ahead."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.counting import sum_where
from caseloom.models import nowcast
from caseloom.models.holdout import make_holdout_split
from caseloom.models.nowcast import HALF_LIFE_DAYS, DAYS_PER_WEEK

BASELINE_WEEKS = 4

# Each time series holds the historical days followed by the forecast week.
PAST = slice(None, -DAYS_PER_WEEK)
FUTURE = slice(-DAYS_PER_WEEK, None)

# Prior standard deviations, on a log scale, for how a disease deviates from the aggregate: its
# level, its weekly trend and each day-of-week effect.
PRIOR_SCALES = np.array([10.0, 0.04, *[0.12] * DAYS_PER_WEEK])
# Overdispersion: the relative error of a typical day beyond Poisson noise. A day whose residual is
# OUTLIER_THRESHOLD standard deviations gets half weight, and the weight decays quickly beyond that.
DAILY_NOISE = 0.1
OUTLIER_THRESHOLD = 3.0
FIT_ITERATIONS = 20


def case_forecast(
    records: DataFrame, codes: DataFrame, holdout_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast one week of cases for each listed code, alongside the observed ``actual_cases``.

    The forecast week starts ``holdout_days`` before the end of the data, and later batches are
    excluded from training. The default backtests on the last week; 0 forecasts the upcoming week.

    Weekly seasonality, trend and reporting delays are estimated from all cases combined. Each
    disease's deviation from them is then fitted on the executors from its daily counts.
    ``expected_cases`` is the mean count reported by the end of the week, and ``forecast`` is the
    median, which minimizes absolute error. ``baseline``, included for comparison, is the simple
    mean of the same weekday over the previous four weeks.
    """
    first_day, cutoff = make_holdout_split(records, holdout_days)
    # The history covers all training batches, padded to whole weeks. Day 0 is the cutoff.
    history_days = DAYS_PER_WEEK * max(
        (cutoff - first_day).days // DAYS_PER_WEEK + 1, BASELINE_WEEKS
    )
    day_offsets = np.arange(1 - history_days, DAYS_PER_WEEK + 1)
    reports = nowcast.count_reports(
        records, codes, cutoff, history_days, days_ahead=DAYS_PER_WEEK
    )
    is_reported = F.col("delay").isNotNull()
    has_data = day_offsets >= (first_day - cutoff).days
    train_df = reports.filter(
        is_reported & F.col("day").between((first_day - cutoff).days, 0)
    )
    volumes = _estimate_baseline_volumes(
        nowcast.build_reporting_triangle(train_df), day_offsets, has_data
    )

    def forecast_disease(daily_counts: pa.Table) -> pa.Table:
        reported, actual = np.zeros((2, len(day_offsets)), np.int64)
        indices = daily_counts["day"].to_numpy() - day_offsets[0]
        reported[indices], actual[indices] = (
            daily_counts["known"].to_numpy(),
            daily_counts["actual"].to_numpy(),
        )
        return pa.table(
            {
                "diagnosis_code": pa.repeat(
                    daily_counts["diagnosis_code"][0], DAYS_PER_WEEK
                ),
                "case_date": np.datetime64(cutoff) + day_offsets[FUTURE],
                "actual_cases": actual[FUTURE],
                "baseline": reported[PAST]
                .reshape(-1, DAYS_PER_WEEK)[-BASELINE_WEEKS:]
                .mean(axis=0),
                "expected_cases": _predict_expected_cases(
                    reported[PAST], day_offsets, volumes
                ),
            }
        )

    return (
        codes.select("diagnosis_code")
        .join(reports, "diagnosis_code", "left")
        .groupBy("diagnosis_code", F.coalesce("day", F.lit(0)).alias("day"))
        .agg(
            sum_where(is_reported).alias("known"),
            sum_where(F.lit(True)).alias("actual"),
        )
        .groupBy("diagnosis_code")
        .applyInArrow(
            forecast_disease,
            "diagnosis_code string, case_date date, actual_cases long, baseline double,"
            " expected_cases double",
        )
        .withColumn("forecast", _poisson_median(F.col("expected_cases")))
    )


def _poisson_median(mean: Column) -> Column:
    return F.when(mean < np.log(2), 0).otherwise(F.floor(mean + 1 / 3)).cast("double")


def _estimate_baseline_volumes(
    triangle: nowcast.ReportingTriangle, day_offsets: np.ndarray, has_data: np.ndarray
) -> np.ndarray:
    """Estimate the typical reported case count across all codes for each of ``day_offsets``.

    Medians and capped weights make the estimate robust to missing batches and volume spikes.
    """
    history_days = len(day_offsets[PAST])
    reported = triangle.by_day(history_days)
    if not reported.any():
        return np.zeros(len(day_offsets))
    cap = 2 * np.median(reported[reported > 0])
    weights = (cap / np.maximum(reported, cap))[history_days - 1 - triangle.old]
    completeness = triangle._replace(cases=triangle.cases * weights).completeness(
        history_days
    )
    cases_by_week = np.ma.array(reported / completeness, mask=~has_data[PAST]).reshape(
        -1, DAYS_PER_WEEK
    )

    weekly_ratios = np.ma.masked_equal(cases_by_week[1:] / cases_by_week[:-1], 0)[
        -BASELINE_WEEKS:
    ].compressed()
    trend = (np.median(weekly_ratios) if weekly_ratios.size else 1.0) ** (
        day_offsets / DAYS_PER_WEEK
    )
    seasonality = np.ma.median(
        cases_by_week / trend[PAST].reshape(-1, DAYS_PER_WEEK), axis=0
    )
    # Keep every weekday's volume above zero so that a disease can still be fitted on that weekday.
    seasonality = np.maximum(seasonality.filled(seasonality.mean()), cap / 100)
    return (
        np.resize(seasonality, len(day_offsets))
        * trend
        * np.append(completeness, completeness[-DAYS_PER_WEEK:])
        * has_data
    )


def _predict_expected_cases(
    cases: np.ndarray, day_offsets: np.ndarray, volumes: np.ndarray
) -> np.ndarray:
    """Forecast one disease by Poisson regression on time and weekday, with volume as exposure."""
    has_volume = volumes[PAST] > 0
    if not cases[has_volume].any():
        return np.zeros(DAYS_PER_WEEK)
    features = np.column_stack(
        [
            np.ones(len(day_offsets)),
            day_offsets / DAYS_PER_WEEK,
            np.eye(DAYS_PER_WEEK)[day_offsets % DAYS_PER_WEEK],
        ]
    )
    train_features = features[PAST][has_volume]
    cases = cases[has_volume]
    exposure = volumes[PAST][has_volume]
    recency_weights = 0.5 ** (-day_offsets[PAST][has_volume] / HALF_LIFE_DAYS)

    prior_mean = np.zeros(len(PRIOR_SCALES))
    prior_mean[0] = np.log(
        np.median(((cases + 0.1) / exposure)[-BASELINE_WEEKS * DAYS_PER_WEEK :])
    )
    coefficients = prior_mean.copy()
    for _ in range(FIT_ITERATIONS):
        mean = exposure * np.exp(train_features @ coefficients)
        squared_residuals = (cases - mean) ** 2 / (1 + mean + (DAILY_NOISE * mean) ** 2)
        weights = (
            recency_weights
            / (1 + squared_residuals / OUTLIER_THRESHOLD**2)
            / (1 + DAILY_NOISE**2 * mean)
        )
        gradient = (
            train_features.T @ (weights * (cases - mean))
            - (coefficients - prior_mean) / PRIOR_SCALES**2
        )
        hessian = (train_features.T * weights * mean) @ train_features + np.diag(
            PRIOR_SCALES**-2
        )
        coefficients += np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return volumes[FUTURE] * np.exp(features[FUTURE] @ coefficients)
