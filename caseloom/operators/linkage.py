"""Record linkage: find patient ids that probably belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.text import trim_upper
from caseloom.operators.grouping import aggregate_by_keys, spread
from caseloom.operators.layout import num_partitions_for_input_size
from caseloom.operators.patients import build_patient_profiles
from caseloom.operators.spelling import standardize_gender
from caseloom.schema import BATCH_DATE

# An id is "P" followed by a number. Senders may omit the prefix or zero-pad the number.
NUMERIC_ID_PATTERN = r"\AP?0*([0-9]+)\z"
# Matches the longest prefix made of two distinct alternating characters.
ALTERNATING_CHARS_PATTERN = r"\A(.)(?!\1)(.)(?:\1\2)*+\1?"


def canonicalize_id(patient_id: Column) -> Column:
    """Normalize an id to canonical form: `` p12``, ``P012`` and ``00012`` all become ``P12``."""
    return F.regexp_replace(trim_upper(patient_id), NUMERIC_ID_PATTERN, "P$1")


def link_duplicate_patients(
    records: DataFrame, max_chance: float = 0.002, review_chance: float = 0.1
) -> DataFrame:
    """Return one row per id, with its resolved ``person_id`` and the ``link`` type.

    ``own``: the id resolves to itself. ``spelling``: it is a formatting variant of the person's id,
    with no conflict in gender or birth year. ``typo``: it is one edit away from the person's id,
    and the probability of a coincidental match is at most ``max_chance``.
    ``shared``: its records belong to different people, so it is not linked. The rules favor
    precision over recall, because a false merge is worse than a missed link.

    Uncertain matches are left for manual review. For an unlinked id, ``candidates`` lists the ids
    it may be a typo of, best match first, with a coincidence probability up to ``review_chance``.
    """
    cleaned = records.withColumn("gender", standardize_gender(F.col("gender")))
    profiles = materialize(
        build_patient_profiles(cleaned).withColumn(
            "canonical", canonicalize_id(F.col("patient_id"))
        )
    )
    tasks = num_partitions_for_input_size(profiles)
    profiles = spread(profiles, tasks, "canonical")
    primary_profiles = materialize(_select_primary_profiles(profiles))
    typos = _find_id_typos(records, primary_profiles, max_chance, review_chance)

    primary = F.col("main")
    has_conflict = (F.col("gender") != primary["gender"]) | (
        F.abs(F.col("birth_year") - primary["birth_year"]) > 1
    )
    can_link = (
        F.col("consistent")
        & primary["consistent"]
        & ~F.coalesce(has_conflict, F.lit(False))
    )
    person_id = F.coalesce(
        F.when(can_link, F.coalesce("meant_id", primary["patient_id"])), "patient_id"
    )
    link_type = (
        F.when(~F.col("consistent"), "shared")
        .when(person_id == F.col("patient_id"), "own")
        .when(F.col("meant_id").isNotNull(), "typo")
        .otherwise("spelling")
    )
    return (
        profiles.join(spread(primary_profiles, tasks, "canonical"), "canonical", "left")
        .join(typos, "canonical", "left")
        .select(
            "patient_id",
            person_id.alias("person_id"),
            link_type.alias("link"),
            "records",
            F.when(F.col("consistent"), F.col("gender")).alias("gender"),
            F.when(F.col("consistent"), F.col("birth_year")).alias("birth_year"),
            F.coalesce(F.when(can_link, F.col("candidates")), F.array()).alias(
                "candidates"
            ),
        )
    )


def _select_primary_profiles(profiles: DataFrame) -> DataFrame:
    """Select one profile per canonical id: the canonical spelling, or else the most frequent."""
    priority = F.struct(
        (F.col("patient_id") == F.col("canonical")).alias("is_proper"),
        *("records", "patient_id", "gender", "birth_year", "consistent", "returned"),
    )
    return (
        profiles.filter(F.col("canonical").isNotNull())
        .groupBy("canonical")
        .agg(F.max(priority).alias("main"))
    )


def _find_id_typos(
    records: DataFrame,
    primary_profiles: DataFrame,
    max_chance: float,
    review_chance: float,
) -> DataFrame:
    """Return the ``canonical`` ids that may be typos, with their ``meant_id`` or ``candidates``.

    A suspected typo is a non-returning id one edit away from a returning patient of the same gender
    and age. In a dense id range most ids have such a neighbor, so each pair is scored by the
    probability of a coincidental match. This is the product of the neighbor count, the share of
    patients of that gender and age, and, for each shared disease, its prevalence and the share of
    days on which the visits would be at least as close. A common disease is therefore weaker
    evidence than a rare one, but still counts. An id is linked only if exactly one neighbor scores
    at most ``max_chance``.
    """
    canonical_id = F.col("canonical")
    num_patients = max(primary_profiles.count(), 1)
    num_days = max(records.select(BATCH_DATE).distinct().count(), 1)
    tasks = num_partitions_for_input_size(records)
    keys = ["canonical", "diagnosis_code"]
    visits = records.withColumn(
        "canonical", canonicalize_id(F.col("patient_id"))
    ).dropna(subset=keys)
    diagnoses = materialize(
        aggregate_by_keys(visits, [*keys, "diagnosis_date"], keys)
        .groupBy(*keys)
        .agg(F.collect_list("diagnosis_date").alias("dates"))
    )
    prevalence = materialize(
        diagnoses.groupBy("diagnosis_code").agg(
            F.log(F.count("*") / num_patients).alias("log_share")
        )
    )
    eligible_profiles = primary_profiles.filter(
        F.col("main.consistent") & canonical_id.rlike(NUMERIC_ID_PATTERN)
    ).select(
        canonical_id,
        "main.patient_id",
        "main.gender",
        "main.birth_year",
        "main.returned",
    )
    birth_year_range = F.sequence(F.col("birth_year") - 1, F.col("birth_year") + 1)
    cohort_shares = materialize(
        eligible_profiles.select(
            "gender", F.explode(birth_year_range).alias("birth_year")
        )
        .groupBy("gender", "birth_year")
        .agg((F.count("*") / num_patients).alias("peer_share"))
    )
    pairs = materialize(
        _find_candidate_pairs(eligible_profiles, tasks)
        .join(cohort_shares, ["gender", "birth_year"])
        .select(
            canonical_id,
            "meant",
            "meant_id",
            (F.col("neighbours") * F.col("peer_share")).alias("by_chance"),
        )
    )
    source_diagnoses = spread(pairs, tasks, "canonical").join(
        spread(diagnoses, tasks, "canonical"), "canonical"
    )
    target_diagnoses = diagnoses.toDF("meant", "diagnosis_code", "meant_dates")
    join_keys = ["meant", "diagnosis_code"]
    date_match_prob = F.least(
        _count_days_within_nearest_gap("dates", "meant_dates") / num_days, F.lit(1.0)
    )
    shared_diagnoses = (
        spread(source_diagnoses, tasks, *join_keys)
        .join(spread(target_diagnoses, tasks, *join_keys), join_keys)
        .join(prevalence, "diagnosis_code")
        .select(
            *pairs.columns,
            (F.col("log_share") + F.log(date_match_prob)).alias("log_share"),
        )
    )
    coincidence_prob = F.col("by_chance") * F.exp(
        F.coalesce(F.sum("log_share"), F.lit(0.0))
    )
    is_unique_match = F.col("unlikely") == 1
    ranked_ids = F.col("ranked.meant_id")
    return (
        shared_diagnoses.unionByName(pairs, allowMissingColumns=True)
        .groupBy(*pairs.columns)
        .agg(coincidence_prob.alias("chance"))
        .filter(F.col("chance") <= max(max_chance, review_chance))
        .groupBy("canonical")
        .agg(
            F.count_if(F.col("chance") <= max_chance).alias("unlikely"),
            F.sort_array(F.collect_list(F.struct("chance", "meant_id"))).alias(
                "ranked"
            ),
        )
        .select(
            "canonical",
            F.when(is_unique_match, ranked_ids[0]).alias("meant_id"),
            F.when(~is_unique_match, ranked_ids).alias("candidates"),
        )
    )


def _find_candidate_pairs(profiles: DataFrame, tasks: int | None) -> DataFrame:
    """Pair non-returning ids with returning ``meant`` ids one edit away, matching gender and age.

    The blocking keys are an id's single-character deletions, so a block holds only a few ids per
    character of id length. All ``neighbours`` are counted within the block, but only demographic
    matches are shuffled further, so dense ids cause no larger shuffle than sparse ones. The count
    is corrected for neighbors that match on two blocking keys.
    """
    canonical_id = F.col("canonical")
    target = F.col("meant")
    demographic_cols = ["gender", "birth_year"]
    blocking_keys = F.transform(
        F.sequence(F.lit(2), F.length(canonical_id) + 1),
        lambda pos: F.overlay(canonical_id, F.lit(""), pos, F.lit(1)),
    )

    def explode_blocking_keys(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "remainder", F.explode(F.array_distinct(blocking_keys))
        )
        return spread(exploded, tasks, "remainder")

    def matches_demographics(other: Column) -> Column:
        is_similar_age = F.abs(other["birth_year"] - F.col("birth_year")) <= 1
        return is_similar_age & (other["gender"] == F.col("gender"))

    returning_patients = profiles.filter("returned").select(
        canonical_id,
        *demographic_cols,
        F.nullif("patient_id", canonical_id).alias("spelling"),
    )
    blocks = explode_blocking_keys(returning_patients).groupBy("remainder")
    block_matches = (
        explode_blocking_keys(
            profiles.filter(~F.col("returned")).select(canonical_id, *demographic_cols)
        )
        .join(
            blocks.agg(
                F.collect_list(F.struct(*returning_patients.columns)).alias("near")
            ),
            "remainder",
        )
        .select(
            canonical_id,
            *demographic_cols,
            F.size("near").alias("met"),
            F.filter("near", matches_demographics).alias("near"),
        )
    )
    pairs = materialize(
        spread(block_matches, tasks, "canonical")
        .groupBy(canonical_id, *demographic_cols)
        .agg(
            F.sum("met").alias("met"),
            F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"),
        )
        .select(
            canonical_id, *demographic_cols, "met", F.explode("near").alias("meant")
        )
        .filter(_is_one_edit_apart(canonical_id, target["canonical"]))
    )
    double_counted = (
        pairs.select(canonical_id)
        .distinct()
        .select(
            canonical_id,
            F.explode(_ids_sharing_two_blocking_keys(canonical_id)).alias("twin"),
        )
        .join(
            returning_patients.select(canonical_id.alias("twin")), "twin", "left_semi"
        )
        .groupBy(canonical_id)
        .agg(F.count("*").alias("met_twice"))
    )
    return pairs.join(double_counted, "canonical", "left").select(
        canonical_id,
        *demographic_cols,
        target["canonical"].alias("meant"),
        F.coalesce(target["spelling"], target["canonical"]).alias("meant_id"),
        (F.col("met") - F.coalesce("met_twice", F.lit(0))).alias("neighbours"),
    )


def _ids_sharing_two_blocking_keys(text: Column) -> Column:
    """Return the ids that share two blocking keys with ``text``, the most that any id can share.

    They differ by swapping the two digits throughout an alternating run, as in P3212 and P3121.
    """

    def build_variants_at(pos: Column) -> Column:
        run = F.regexp_extract(F.substr(text, pos), ALTERNATING_CHARS_PATTERN, 0)

        def swap_run(length: Column) -> Column:
            swapped = F.concat(
                F.substring(run, 2, length - 1), F.substring(run, length - 1, 1)
            )
            return F.overlay(text, swapped, pos, length)

        variants = F.transform(F.sequence(F.lit(2), F.length(run)), swap_run)
        return F.when(run != "", variants).otherwise(F.array())

    return F.flatten(
        F.transform(F.sequence(F.lit(2), F.length(text)), build_variants_at)
    )


def _count_days_within_nearest_gap(dates_col: str, other_col: str) -> Column:
    """Return an upper bound on the number of days within the minimum gap of an ``other_col`` date.

    The minimum gap is the smallest distance between any dates of the two array columns.
    """
    gaps = F.transform(
        dates_col, lambda x: F.transform(other_col, lambda y: F.datediff(x, y))
    )
    min_gap = F.array_min(
        F.transform(F.flatten(gaps), lambda gap: F.abs(gap).cast("long"))
    )
    return (2 * min_gap + 1) * F.size(other_col)


def _is_one_edit_apart(text: Column, other: Column) -> Column:
    """Check for a single substitution, deletion, insertion or adjacent transposition."""

    def is_transposed_at(pos: Column) -> Column:
        return (
            F.overlay(text, F.reverse(F.substring(text, pos, 2)), pos, F.lit(2))
            == other
        )

    is_transposition = F.exists(
        F.sequence(F.lit(1), F.length(text) - 1), is_transposed_at
    )
    return (F.levenshtein(text, other) == 1) | is_transposition
