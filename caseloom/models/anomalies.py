"""Detect data entry errors that pass format validation."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.concurrency import run_concurrently
from caseloom.common.scratch import materialize
from caseloom.functions.demographics import GENDERS, MALE, MAX_PLAUSIBLE_AGE, birth_year
from caseloom.schema import BATCH_DATE


class PeerGroup(NamedTuple):
    """Settings for comparing a record with the other records that share its ``key``.

    Values of ``age_trait`` match if they are within ``age_tolerance``. ``doubt`` is the pseudocount
    for additive smoothing. A group is scored only if at least a ``min_majority`` fraction of the
    peers agree.
    """

    name: str
    key: str
    age_trait: str
    age_tolerance: int
    doubt: float
    min_majority: float


# A disease's records cover many different people, while a patient's records should be consistent.
PEER_GROUPS = (
    PeerGroup(
        "disease",
        "diagnosis_code",
        "decade",
        age_tolerance=0,
        doubt=1.0,
        min_majority=0.0,
    ),
    PeerGroup(
        "patient", "patient_id", "born", age_tolerance=1, doubt=0.05, min_majority=0.6
    ),
)

# Minimum score, in bits, for reporting a reason: 16 times less likely than a typical record.
ANOMALY_THRESHOLD = 4.0

# Replaces missing feature values so that the joins need no null-safe comparison.
UNKNOWN_SENTINEL = -1_000_000


def score_record_anomalies(records: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` in bits, its four components, and a ``reason`` for high scores.

    Each component measures how much rarer the record's age or gender is than the mode among the
    other records of the same disease or patient. A typical record scores about 0, and each bit
    halves the odds. Missing values score 0. So do patient components when the patient's other
    records have no clear majority, which avoids flagging people who share a placeholder ID.
    """
    age, gender = F.col("age"), F.col("gender")
    # Collapse out-of-range ages to one value at each end to keep per-group cardinality low.
    age = F.when(age < 0, -10).when(age > MAX_PLAUSIBLE_AGE, 130).otherwise(age)
    features_df = records.withColumns(
        {
            "sex": F.when(gender.isin(*GENDERS), (gender == MALE).cast("int")),
            "decade": F.floor(age / 10),
            "born": birth_year(age, F.col(BATCH_DATE)),
        }
    ).fillna(UNKNOWN_SENTINEL, ["sex", "decade", "born"])

    surprisal_dfs = run_concurrently(
        records.sparkSession,
        [partial(_compute_surprisal, features_df, g) for g in PEER_GROUPS],
    )
    scored_df = features_df
    for group, surprisal_df in zip(PEER_GROUPS, surprisal_dfs):
        scored_df = scored_df.join(
            surprisal_df, [group.key, group.age_trait, "sex"], "left"
        )

    score_cols = [
        f"{feature}_for_{group.name}"
        for group in PEER_GROUPS
        for feature in ("age", "gender")
    ]
    score = sum(F.col(name) for name in score_cols)
    top_component = F.greatest(
        *(F.struct(F.col(c).alias("bits"), F.lit(c).alias("name")) for c in score_cols)
    )
    return (
        scored_df.select(*records.columns, *score_cols)
        .fillna(0.0, score_cols)
        .withColumns(
            {
                "score": score,
                "reason": F.when(score >= ANOMALY_THRESHOLD, top_component["name"]),
            }
        )
    )


def _compute_surprisal(features_df: DataFrame, group: PeerGroup) -> DataFrame:
    """Score the combinations whose age or gender is rarer than the mode of their peer group."""
    keys = [group.key, group.age_trait, "sex"]
    counts = features_df.filter(F.col(group.key).isNotNull()).groupBy(*keys).count()
    group_window = Window.partitionBy(group.key)

    def count_support(feature: str, tolerance: int) -> Column:
        range_window = group_window.orderBy(feature).rangeBetween(-tolerance, tolerance)
        return F.when(
            F.col(feature) != UNKNOWN_SENTINEL, F.sum("count").over(range_window)
        )

    def surprisal_bits(support: Column) -> Column:
        # Leave-one-out: a record is excluded from its own peer count and support.
        peer_count = (
            F.sum(F.when(support.isNotNull(), F.col("count"))).over(group_window) - 1
        )
        max_support = F.max(support).over(group_window)
        is_minority = (support < max_support) & (
            max_support >= peer_count * group.min_majority
        )
        return F.when(
            is_minority,
            F.log2((max_support + group.doubt) / (support - 1 + group.doubt)),
        )

    surprisal_df = counts.withColumns(
        {
            "in_age": count_support(group.age_trait, group.age_tolerance),
            "in_sex": count_support("sex", 0),
        }
    ).select(
        *keys,
        surprisal_bits(F.col("in_age")).alias(f"age_for_{group.name}"),
        surprisal_bits(F.col("in_sex")).alias(f"gender_for_{group.name}"),
    )
    return materialize(
        surprisal_df.dropna("all", subset=surprisal_df.columns[len(keys) :])
    )
