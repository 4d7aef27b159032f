"""Predict the probability of a return visit for senior patients."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.demographics import MAX_PLAUSIBLE_AGE, SENIOR_AGE, is_senior
from caseloom.models.holdout import make_holdout_split
from caseloom.models.logistic import fit_logistic
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.grouping import aggregate_by_keys
from caseloom.schema import BATCH_DATE

# Gaussian prior (mean, precision) for each coefficient. The priors assume that the odds of a return
# scale with the visit rate, and that days since the last visit ("absence") and age matter little.
COEFFICIENT_PRIORS = {
    "base": (0.0, 0.01),
    "rate": (1.0, 10.0),
    "absence": (0.0, 50.0),
    "age": (0.0, 200.0),
}


def senior_return_risk(records: DataFrame, horizon: int = 28) -> DataFrame:
    """Score each senior's ``risk`` of returning within ``horizon`` days of the holdout cutoff.

    The last ``horizon`` days are held out. The model trains on visit rate, recency and age as of
    one ``horizon`` before the cutoff, labeled with the returns that followed, and then scores
    patients as of the cutoff. ``came_back`` is the holdout label and does not leak into the risk.
    """
    first_day, cutoff = make_holdout_split(records, horizon)
    train_as_of = cutoff - timedelta(horizon)
    visit_days = aggregate_by_keys(
        drop_null_key(records), ["patient_id", BATCH_DATE], ["patient_id"], age=F.max
    )
    snapshots = materialize(
        visit_days.groupBy("patient_id")
        .agg(
            _patient_snapshot(train_as_of, horizon).alias("then"),
            _patient_snapshot(cutoff, horizon).alias("now"),
        )
        .filter("now.is_senior")
    )

    def build_features(as_of: date) -> list[Column]:
        observed_days = max((as_of - first_day).days + 1, 1)
        return [
            F.lit(1.0),
            F.log(F.col("history_days") * (horizon / observed_days)),
            F.col("absence") / horizon,
            (F.col("decade") * 10 - SENIOR_AGE) / 10,
        ]

    # Safe to collect: visit days are bounded by the date range, absence by the horizon and decade
    # by the maximum plausible age.
    train_rows = (
        snapshots.select("then.*")
        .filter("is_senior")
        .groupBy("history_days", "absence", "decade")
        .agg(F.count_if("came_back").alias("returns"), F.count("*").alias("patients"))
        .select(*build_features(train_as_of), "returns", "patients")
        .collect()
    )
    train_data = np.array(sorted(train_rows), float).reshape(
        -1, len(COEFFICIENT_PRIORS) + 2
    )
    prior_means, prior_precisions = np.array(list(COEFFICIENT_PRIORS.values())).T
    coefficients = fit_logistic(
        train_data[:, :-2],
        train_data[:, -2],
        train_data[:, -1],
        prior_means,
        prior_precisions,
    )

    log_odds = sum(
        feature * float(coef)
        for feature, coef in zip(build_features(cutoff), coefficients)
    )
    return snapshots.select("patient_id", "now.*").select(
        "patient_id",
        "history_days",
        "came_back",
        (1 / (1 + F.exp(-log_odds))).alias("risk"),
    )


def _patient_snapshot(as_of: date, horizon: int) -> Column:
    """Aggregate a patient's features at ``as_of`` and whether they returned within ``horizon``."""
    batch_date = F.col(BATCH_DATE)
    is_history = batch_date <= as_of
    age = F.max(F.when(is_history, F.col("age")))
    days_since_last_visit = F.datediff(
        F.lit(as_of), F.max(F.when(is_history, batch_date))
    )
    return F.struct(
        is_senior(age).alias("is_senior"),
        F.count_if(is_history).alias("history_days"),
        F.least(days_since_last_visit, F.lit(horizon)).alias("absence"),
        F.floor(F.least(age, F.lit(MAX_PLAUSIBLE_AGE)) / 10).alias("decade"),
        F.bool_or(~is_history & (batch_date <= as_of + timedelta(horizon))).alias(
            "came_back"
        ),
    )
