"""Standardize inconsistent spellings that would split one value into several groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.counting import most_frequent
from caseloom.functions.demographics import FEMALE, MALE
from caseloom.functions.text import trim_lower, trim_upper
from caseloom.operators.quality import with_listed_description
from caseloom.schema import BATCH_DATE

# Accepted spellings of each gender, after trimming and uppercasing.
GENDER_SPELLINGS = {MALE: ("M", "MALE"), FEMALE: ("F", "FEMALE")}


def standardize_gender(gender: Column) -> Column:
    """Map known gender spellings to ``M`` or ``F``, and anything else to null."""
    normalized = trim_upper(gender)
    return F.coalesce(
        *(
            F.when(normalized.isin(*spellings), g)
            for g, spellings in GENDER_SPELLINGS.items()
        )
    )


def standardize_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Normalize patient IDs, genders and codes, and apply the reference descriptions in ``codes``.

    A null code is filled in if the record's description matches exactly one reference code.
    """
    code = F.col("diagnosis_code")
    normalized_df = records.withColumns(
        {
            "patient_id": trim_upper(F.col("patient_id")),
            "gender": standardize_gender(F.col("gender")),
            "diagnosis_code": trim_upper(code),
        }
    )
    coded_df = (
        normalized_df.withColumn(
            "name", F.when(code.isNull(), trim_upper(F.col("diagnosis_description")))
        )
        .join(_build_code_lookup(codes), "name", "left")
        .withColumn("diagnosis_code", F.coalesce(code, "named_code"))
    )
    description = F.coalesce("listed_description", "diagnosis_description")
    return (
        with_listed_description(coded_df, codes)
        .withColumn("diagnosis_description", description)
        .select(*records.columns)
    )


def unlisted_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the codes in ``records`` that the reference table lacks, for its maintainer to review.

    ``suggested_code`` is the reference code that matches after normalization, falling back to a
    unique match on the most frequent description. A code without a suggestion may be a new disease.
    """
    code = F.col("diagnosis_code")
    description = F.col("diagnosis_description")
    usage_df = (
        records.filter(code.isNotNull())
        .join(codes, "diagnosis_code", "left_anti")
        .groupBy(code, description)
        .agg(
            F.count("*").alias("records"),
            F.count(description).alias("described"),
            F.min(BATCH_DATE).alias("first_file_date"),
            F.max(BATCH_DATE).alias("last_file_date"),
        )
        .groupBy(code)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_file_date").alias("first_file_date"),
            F.max("last_file_date").alias("last_file_date"),
            most_frequent(description, "described").alias("usual_description"),
        )
    )
    reference_df = codes.select(code.alias("spelled_code"))
    return (
        usage_df.join(reference_df, trim_upper(code) == F.col("spelled_code"), "left")
        .join(
            _build_code_lookup(codes),
            trim_upper(F.col("usual_description")) == F.col("name"),
            "left",
        )
        .select(
            *usage_df.columns,
            F.coalesce("spelled_code", "named_code").alias("suggested_code")
        )
    )


def _build_code_lookup(codes: DataFrame) -> DataFrame:
    """Map each unambiguous normalized description (``name``) to its code (``named_code``)."""
    return (
        codes.groupBy(trim_upper(F.col("diagnosis_description")).alias("name"))
        .agg(
            F.count("*").alias("namesakes"), F.min("diagnosis_code").alias("named_code")
        )
        .filter(F.col("namesakes") == 1)
    )


def match_misspelled_descriptions(
    records: DataFrame, codes: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unlisted description to the closest reference one within ``max_distance``.

    Uses Levenshtein distance, ignoring case and surrounding spaces. To avoid a cross join, each
    reference description is split into ``max_distance + 1`` segments. At least one segment must
    appear unchanged near its original position, so an equi-join on segments finds every match
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    description = F.col("diagnosis_description")
    reference_df = codes.select(description).distinct()
    unlisted_df = materialize(
        records.filter(description.isNotNull())
        .groupBy(description)
        .agg(F.count("*").alias("records"))
        .join(reference_df, "diagnosis_description", "left_anti")
    )
    num_segments = max_distance + 1
    join_keys = ["name_length", "segment_no", "segment"]

    def build_segment_keys(
        col_name: str, length: Column, shift: Column
    ) -> list[Column]:
        start = F.floor(length * F.col("segment_no") / num_segments).cast("int")
        end = F.floor(length * (F.col("segment_no") + 1) / num_segments).cast("int")
        segment = F.substring(col_name, start + shift + 1, end - start)
        return [
            length.alias("name_length"),
            F.col("segment_no"),
            segment.alias("segment"),
        ]

    index_df = (
        reference_df.select(
            description.alias("matched_description"),
            trim_lower(description).alias("name"),
        )
        .withColumn("segment_no", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .select(
            "matched_description",
            "name",
            *build_segment_keys("name", F.length("name"), F.lit(0))
        )
    )
    max_name_length = reference_df.agg(F.max(F.length(description))).scalar()
    name_length = F.length("text") - F.col("growth")
    probes_df = (
        unlisted_df.filter(
            F.length(F.trim(description)) - max_distance <= max_name_length
        )
        .withColumn("text", trim_lower(description))
        .select(description, "text", F.inline(_segment_alignments(max_distance)))
        .select(
            description,
            "text",
            *build_segment_keys("text", name_length, F.col("shift"))
        )
    )
    best_matches_df = (
        probes_df.join(index_df, join_keys)
        .withColumn("distance", F.levenshtein("text", "name"))
        .filter(F.col("distance") <= max_distance)
        .groupBy(description)
        .agg(F.min(F.struct("distance", "matched_description")).alias("best"))
    )
    return unlisted_df.join(best_matches_df, "diagnosis_description", "left").select(
        description, "records", "best.matched_description", "best.distance"
    )


def _segment_alignments(max_distance: int) -> Column:
    """Enumerate the possible shifts of an unedited segment for each length difference (``growth``).

    At least one unedited segment has no more edits than segments on either side of it, which
    bounds its shift.
    """
    return F.array(
        *(
            F.struct(
                F.lit(length_diff).alias("growth"),
                F.lit(segment_no).alias("segment_no"),
                F.lit(shift).alias("shift"),
            )
            for length_diff in range(-max_distance, max_distance + 1)
            for segment_no in range(max_distance + 1)
            for shift in range(-segment_no, segment_no + 1)
            if abs(length_diff - shift) <= max_distance - segment_no
        )
    )
