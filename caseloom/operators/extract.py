"""De-identified record-level extract for external analysts."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.dates import week_start
from caseloom.functions.demographics import GENDERS, age_group
from caseloom.operators.cleaning import drop_null_key, impute_median
from caseloom.operators.disclosure import MIN_GROUP_SIZE

# SHA-256 block size, and the HMAC inner and outer pad bytes (RFC 2104).
HMAC_BLOCK_BYTES = 64
INNER_PAD, OUTER_PAD = 0x36, 0x5C
QUASI_IDENTIFIERS = ("age_group", "gender", "diagnosis_code", "week_start")


def pseudonymize_id(patient_id: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a patient ID.

    The padded secret appears in query plans, so restrict access to any logs that contain them.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = hashlib.sha256(secret).digest() if len(secret) > HMAC_BLOCK_BYTES else secret

    def keyed_hash(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(HMAC_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return keyed_hash(
        OUTER_PAD, F.unhex(keyed_hash(INNER_PAD, patient_id.cast("binary")))
    )


def build_deidentified_extract(
    records: DataFrame,
    codes: DataFrame,
    secret: bytes,
    min_patients: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Pseudonymize patient IDs, and generalize ages to age groups and dates to weeks.

    Descriptions come from ``codes``, so no free text is released. Missing ages are imputed with the
    batch median before records without a date or a listed code are dropped. Records without a
    patient ID are also dropped, and genders other than M or F become null. For k-anonymity, a
    record is released only if at least ``min_patients`` distinct IDs share its age group, gender,
    code and week. Duplicates are kept.
    """
    eligible_records = materialize(
        impute_median(drop_null_key(records))
        .filter(F.col("diagnosis_date").isNotNull())
        .select(
            "patient_id",
            age_group(F.col("age")).alias("age_group"),
            F.when(F.col("gender").isin(*GENDERS), F.col("gender")).alias("gender"),
            "diagnosis_code",
            week_start(F.col("diagnosis_date")).alias("week_start"),
        )
    )
    releasable_groups = materialize(
        eligible_records.groupBy(*QUASI_IDENTIFIERS)
        .agg(F.count_distinct("patient_id").alias("patients"))
        .filter(F.col("patients") >= min_patients)
        .join(codes, "diagnosis_code")
    )
    join_conditions = [
        eligible_records[name].eqNullSafe(releasable_groups[name])
        for name in QUASI_IDENTIFIERS
    ]
    return eligible_records.join(releasable_groups, join_conditions).select(
        pseudonymize_id(F.col("patient_id"), secret).alias("pseudonym"),
        *(releasable_groups[name] for name in QUASI_IDENTIFIERS[:3]),
        "diagnosis_description",
        releasable_groups["week_start"],
    )
