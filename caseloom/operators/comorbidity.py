"""Comorbidity analyses of diseases that co-occur in the same patients. All counts are exact."""

from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.cooccurrence import BlockingConfig, DiseaseMatrix
from caseloom.operators.graph import connected_components
from caseloom.operators.patients import filter_complete_diagnoses

# Minimum patient count for a result to be reported.
MIN_PATIENTS = 5


class _PatientDiseases:
    """Materialized onset dates per patient and disease, and patient counts per disease."""

    def __init__(self, records: DataFrame, blocking: BlockingConfig):
        self.blocking = blocking
        self.onsets = materialize(
            drop_null_key(records)
            .filter(F.col("diagnosis_code").isNotNull())
            .groupBy("patient_id", "diagnosis_code")
            .agg(F.unix_date(F.min("diagnosis_date")).alias("onset"))
        )
        self.sizes = materialize(
            self.onsets.groupBy("diagnosis_code").agg(F.count("*").alias("patients"))
        )

    def everyone(self) -> DataFrame:
        return self.onsets.agg(F.count_distinct("patient_id"))

    def matrix(self, min_patients: int) -> DiseaseMatrix:
        """Build the matrix of codes with at least ``min_patients`` patients.

        Rarer codes can be pruned because no combination containing one can reach the threshold.
        """
        frequent_codes = self.sizes.filter(F.col("patients") >= min_patients)
        cell_count, code_count = frequent_codes.agg(
            F.sum("patients"), F.count("*")
        ).first()
        cells = self.onsets.join(frequent_codes, "diagnosis_code", "left_semi")
        return DiseaseMatrix(cells, cell_count or 0, code_count, self.blocking)

    def pairs(self, min_patients: int) -> DataFrame:
        pair_counts = (
            self.matrix(min_patients)
            .count_pairs()
            .filter(F.col("patients") >= min_patients)
        )
        return (
            pair_counts.select("first_code", "second_code", "patients")
            .toDF("code_a", "code_b", "shared_patients")
            .join(self.sizes.toDF("code_a", "patients_a"), "code_a")
            .join(self.sizes.toDF("code_b", "patients_b"), "code_b")
            .select("code_a", "code_b", "shared_patients", "patients_a", "patients_b")
        )


def comorbidity_pairs(
    records: DataFrame,
    min_patients: int = MIN_PATIENTS,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return co-occurring code pairs with their ``lift``, which is 1 for independent codes."""
    diseases = _PatientDiseases(records, blocking)
    observed = F.col("shared_patients").cast("double") * diseases.everyone().scalar()
    expected = F.col("patients_a").cast("double") * F.col("patients_b")
    return diseases.pairs(min_patients).withColumn("lift", observed / expected)


def disease_progression(
    records: DataFrame,
    max_gap_days: int = 30,
    min_patients: int = MIN_PATIENTS,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return code pairs where the second onset follows the first by 1 to ``max_gap_days`` days.

    ``share`` is the fraction of the first code's patients who progress to the second.
    """
    diseases = _PatientDiseases(filter_complete_diagnoses(records), blocking)
    patient_count = F.col("patients")
    return (
        diseases.matrix(min_patients)
        .count_pairs(max_gap_days)
        .filter(patient_count >= min_patients)
        .join(diseases.sizes.toDF("first_code", "at_risk"), "first_code")
        .select(
            F.col("first_code").alias("from_code"),
            F.col("second_code").alias("to_code"),
            patient_count,
            (F.col("days") / patient_count).alias("mean_days"),
            (patient_count / F.col("at_risk")).alias("share"),
        )
    )


def comorbidity_clusters(
    records: DataFrame,
    min_jaccard: Fraction = Fraction(1, 10),
    min_patients: int = MIN_PATIENTS,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster codes by connected component, labelling each cluster with its smallest code.

    Two codes share an edge if the Jaccard similarity of their patients is at least ``min_jaccard``.
    """
    diseases = _PatientDiseases(records, blocking)
    intersection_size = F.col("shared_patients")
    union_size = F.col("patients_a") + F.col("patients_b") - intersection_size
    edges = materialize(
        diseases.pairs(min_patients)
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("code_a", "code_b")
    )
    degrees = (
        edges.select(F.explode(F.array("code_a", "code_b")).alias("diagnosis_code"))
        .groupBy("diagnosis_code")
        .agg(F.count("*").alias("links"))
    )
    components = connected_components(edges).toDF("diagnosis_code", "component")
    members = materialize(
        diseases.sizes.join(components, "diagnosis_code", "left")
        .join(degrees, "diagnosis_code", "left")
        .select(
            "diagnosis_code",
            F.coalesce("component", "diagnosis_code").alias("component"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("diagnosis_code").alias("cluster_code"),
        F.count("*").alias("cluster_size"),
    )
    return members.join(clusters, "component").select(
        "diagnosis_code", "cluster_code", "cluster_size", "links"
    )


def frequent_disease_sets(
    records: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 1000),
    min_patients: int = MIN_PATIENTS,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Mine frequent itemsets of 2 to ``max_size`` diagnosis codes.

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one code at a time, and a candidate is
    counted only if all its subsets are frequent. Spark's FP-growth has no itemset size limit, and
    would enumerate every subset of the hundreds of codes shared by a few placeholder IDs.
    """
    diseases = _PatientDiseases(records, blocking)
    (total_patients,) = diseases.everyone().first()
    min_support_count = max(min_patients, ceil(total_patients * min_support))
    is_frequent = F.col("patients") >= min_support_count
    matrix = diseases.matrix(min_support_count)
    code_cols = [f"code_{position}" for position in range(1, max_size + 1)]

    pairs = (
        matrix.count_pairs()
        .filter(is_frequent)
        .drop("days")
        .toDF(*code_cols[:2], "patients")
    )
    levels = [materialize(pairs)]
    for size in range(3, max_size + 1):
        candidates = materialize(
            _generate_candidate_itemsets(levels[-1], levels[0], code_cols[:size])
        )
        if not (candidate_count := candidates.count()):
            break
        support_counts = matrix.count_sets(candidates, candidate_count)
        levels.append(materialize(support_counts.filter(is_frequent)))

    def pad_code_columns(level: DataFrame) -> DataFrame:
        null_code = F.lit(None).cast("string")
        padded_cols = [
            name if name in level.columns else null_code.alias(name)
            for name in code_cols
        ]
        return level.select(
            *padded_cols, F.lit(len(level.columns) - 1).alias("set_size"), "patients"
        )

    itemsets = reduce(DataFrame.union, map(pad_code_columns, levels))
    return itemsets.withColumn("support", F.col("patients") / total_patients)


def _generate_candidate_itemsets(
    itemsets: DataFrame, pairs: DataFrame, code_cols: list[str]
) -> DataFrame:
    """Extend ``itemsets`` by one code, pruning candidates that have an infrequent subset."""
    itemsets = itemsets.drop("patients")
    pairs = pairs.drop("patients")
    candidates = itemsets.join(pairs.toDF(*code_cols[-2:]), code_cols[-2])
    for subset in combinations(code_cols, len(code_cols) - 1):
        if code_cols[-1] in subset:
            candidates = candidates.join(
                itemsets.toDF(*subset), list(subset), "left_semi"
            )
    return candidates.select(*code_cols)
