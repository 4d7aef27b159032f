"""Cluster patients by age, healthcare utilization and number of diseases."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.counting import deterministic_sum
from caseloom.functions.demographics import is_plausible_age
from caseloom.operators.cleaning import drop_null_key
from caseloom.schema import BATCH_DATE

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("age", "visit_days", "diseases")
# Feature scaling: 20 years of age is the same distance as a factor of e in visit days.
AGE_SCALE_YEARS = 20

# Bin width of the histogram used to initialize the centroids. Two of the three features are
# log-scaled, so there are only a few thousand bins regardless of the number of patients.
HISTOGRAM_BIN_WIDTH = 0.2
NUM_RESTARTS = 8
MAX_ITERATIONS = 100
# K-means has converged once no centroid moves more than this in an iteration.
CONVERGENCE_TOLERANCE = 0.01


def patient_segments(records: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each patient's max plausible age, visit days, disease count and k-means ``segment``.

    Segments are numbered by ascending centroid age. Patients with identical features are collapsed
    into one weighted point. Centroids are initialized from the best of several runs on a coarse
    histogram, then refined by Lloyd iterations over all points. MLlib's k-means is not used because
    it does not accept initial centroids and its result depends on the input partitioning.
    """
    features_df = materialize(_build_patient_features(records))
    points_df = materialize(
        features_df.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("patients"))
    )
    if not (segments := min(segments, points_df.count())):
        return features_df.withColumn("segment", F.lit(0))

    centroids = _init_centroids(
        *_build_histogram(points_df, min_cells=segments), segments, seed
    )
    for _ in range(MAX_ITERATIONS):
        new_centroids = centroids.copy()
        for segment, _, *mean in _compute_group_means(
            points_df, _nearest_centroid_index(centroids)
        ):
            new_centroids[segment] = mean
        if np.abs(new_centroids - centroids).max() <= CONVERGENCE_TOLERANCE:
            break
        centroids = new_centroids
    else:
        log.warning("the segments had not settled after %d passes", MAX_ITERATIONS)
    return features_df.withColumn(
        "segment", _nearest_centroid_index(np.array(sorted(centroids.tolist())))
    )


def _build_patient_features(records: DataFrame) -> DataFrame:
    """Aggregate each patient's maximum age, distinct visit days and distinct codes.

    Days and codes are deduplicated separately to avoid one row per (day, code) pair.
    """
    valid_df = drop_null_key(records).filter(is_plausible_age(F.col("age")))
    is_day = F.col("is_day")
    return (
        valid_df.withColumn("is_day", F.explode(F.lit([True, False])))
        .groupBy(
            "patient_id",
            F.when(is_day, F.col(BATCH_DATE)).alias("day"),
            F.when(~is_day, F.col("diagnosis_code")).alias("code"),
        )
        .agg(F.max("age").alias("age"))
        .groupBy("patient_id")
        .agg(
            F.max("age").alias("age"),
            F.count("day").alias("visit_days"),
            F.count("code").alias("diseases"),
        )
    )


def _scale_features() -> list[Column]:
    return [F.col("age") / AGE_SCALE_YEARS, F.log("visit_days"), F.log1p("diseases")]


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    features = _scale_features()

    def squared_distance(centroid: np.ndarray) -> Column:
        diffs = [feature - value for feature, value in zip(features, centroid.tolist())]
        return sum(diff * diff for diff in diffs)

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_group_means(points_df: DataFrame, group_key: Column) -> list[Row]:
    """Collect each group's key, patient count and weighted mean of the scaled features."""
    weight = F.col("patients")
    means = [
        deterministic_sum(feature * weight) / F.sum(weight)
        for feature in _scale_features()
    ]
    return sorted(points_df.groupBy(group_key).agg(F.sum(weight), *means).collect())


def _build_histogram(
    points_df: DataFrame, min_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and weight of each non-empty bin.

    The bin width is halved until at least ``min_cells`` bins are non-empty.
    """
    bin_width, bins = HISTOGRAM_BIN_WIDTH, []
    while len(bins) < min_cells:
        bins = _compute_group_means(
            points_df,
            F.array(*(F.floor(feature / bin_width) for feature in _scale_features())),
        )
        bin_width /= 2
    bin_stats = np.array([row[1:] for row in bins], float)
    return bin_stats[:, 1:], bin_stats[:, 0]


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on the histogram bins."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (feature[:, None] - value) ** 2
            for feature, value in zip(points.T, centroids.T)
        )

    def assign_clusters(centroids: np.ndarray) -> np.ndarray:
        return (
            squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
        ) * weights

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < k:
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        assignments = assign_clusters(centroids)
        for _ in range(MAX_ITERATIONS):
            new_centroids = assignments @ points / assignments.sum(axis=1)[:, None]
            assignments = assign_clusters(new_centroids)
            if (
                np.array_equal(new_centroids, centroids)
                or not assignments.any(axis=1).all()
            ):
                break
            centroids = new_centroids
        return centroids

    candidates = [run_kmeans() for _ in range(NUM_RESTARTS)]
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
