"""Synthetic diagnosis records for load tests and demos without real patient data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.functions.demographics import GENDERS
from caseloom.operators.expansion import repeat_rows
from caseloom.schema import BATCH_DATE

# Age range and default diseases for synthetic patients.
YOUNGEST, OLDEST = 30, 70
DEFAULT_DISEASES = (
    ("D123", "Diabetes"),
    ("H234", "High Blood Pressure"),
    ("C345", "Cancer"),
)


def generate_diagnoses(
    spark: SparkSession,
    start_date: date,
    days: int = 5,
    per_day: int = 100,
    seed: int = 0,
    codes_df: DataFrame | None = None,
) -> DataFrame:
    """Generate ``per_day`` synthetic records for each of ``days`` days from ``start_date``."""
    if codes_df is None:
        schema = "diagnosis_code string, diagnosis_description string"
        codes_df = create_local_df(spark, DEFAULT_DISEASES, schema)
    return _generate_records(
        {start_date + timedelta(offset): per_day for offset in range(days)},
        codes_df,
        seed,
    )


def generate_with_matching_volumes(
    records_df: DataFrame, codes_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate synthetic records matching the row count of each daily batch in ``records_df``."""
    return _generate_records(
        dict(records_df.groupBy(BATCH_DATE).count().collect()), codes_df, seed
    )


def _generate_records(
    daily_volumes: dict[date, int], codes_df: DataFrame, seed: int
) -> DataFrame:
    """Generate records with sequential patient IDs across days and uniformly sampled attributes.

    Each value is sampled by hashing the seed, field name and patient number, so the output is
    deterministic regardless of partitioning or task retries.
    """
    plan_rows, id_offset = [], 0
    for day, volume in sorted(daily_volumes.items()):
        plan_rows.append((day, volume, id_offset))
        id_offset += volume
    if id_offset and codes_df.isEmpty():
        raise ValueError("mock records need at least one disease to draw from")
    # The disease list does not grow with the record count, so it is safe to send to every task.
    disease_list = F.collect_list(F.struct("diagnosis_code", "diagnosis_description"))
    diseases = codes_df.agg(F.sort_array(disease_list)).scalar()

    plan_df = create_local_df(
        codes_df.sparkSession,
        plan_rows,
        "diagnosis_date date, volume long, earlier long",
    )
    patient_number = F.col("earlier") + F.col("place")

    def sample_field(field_name: str, choices: Column) -> Column:
        index = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(field_name), patient_number), F.size(choices)
        )
        return F.get(choices, index.cast("int")).alias(field_name)

    return (
        repeat_rows(plan_df, "volume", "place")
        .select(
            F.concat(F.lit("P"), patient_number.cast("string")).alias("patient_id"),
            sample_field("age", F.sequence(F.lit(YOUNGEST), F.lit(OLDEST))),
            sample_field("gender", F.lit(list(GENDERS))),
            sample_field("disease", diseases),
            "diagnosis_date",
        )
        .select("patient_id", "age", "gender", "disease.*", "diagnosis_date")
    )
