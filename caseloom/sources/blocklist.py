"""Blocklist of patients whose records must not be ingested into a store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.text import trim_upper
from caseloom.sources.store import Store

DIGEST_COLUMN = "patient_digest"
# Blocklists up to SMALL_BLOCKLIST_BYTES are joined directly. Larger ones use a bitmap prefilter,
# whose words are indexed by the first WORD_DIGITS hex digits of a digest.
SMALL_BLOCKLIST_BYTES = 1 << 18
WORD_DIGITS = 5


def _digest() -> Column:
    patient_id = F.col("patient_id").cast("string")
    return F.when(
        patient_id.isNotNull(),
        F.sha2(F.coalesce(trim_upper(patient_id), F.lit("")), 256),
    )


def _bitmap_position(digest: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a digest."""
    word_index = F.conv(F.substring(digest, 1, WORD_DIGITS), 16, 10).cast("long")
    bit_index = F.conv(F.substring(digest, WORD_DIGITS + 1, 2), 16, 10).cast("int") % 64
    return word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


class Blocklist:
    """Blocked patient IDs, added in versioned requests and stored as SHA-256 digests.

    IDs are matched after trimming spaces and uppercasing a-z. Blank and placeholder IDs match like
    any other value; null never matches. Hashing only obscures an ID: anyone who can guess it can
    confirm it against the digest.

    The blocklist is a stored table, so Spark broadcasts it only while its actual size allows. For
    a large blocklist, a bitmap of at most 2**20 words is broadcast instead. It rules out most
    records without a shuffle, and only the remaining candidates are shuffled for the exact join.
    """

    def __init__(self, store: Store):
        self.requests = store.versioned("erased_patients")

    def add(self, patients: DataFrame) -> int | None:
        """Add each new ``patient_id`` and return the latest request version, if any."""
        new_patients = self.screen(patients.filter("patient_id is not null"))
        digests = materialize(
            new_patients.select(_digest().alias(DIGEST_COLUMN)).distinct()
        )
        return (
            self.requests.latest()
            if digests.isEmpty()
            else self.requests.append(digests)
        )

    def screen(self, records: DataFrame) -> DataFrame:
        """Filter out the records of blocked patients."""
        versions = self.requests.versions()
        return self._join(records, versions, "left_anti") if versions else records

    def matches(self, records: DataFrame, after: int | None = None) -> DataFrame:
        """Return records of blocked patients, optionally only those added ``after`` a version."""
        versions = [v for v in self.requests.versions() if after is None or v > after]
        return (
            self._join(records, versions, "left_semi") if versions else records.limit(0)
        )

    def _join(self, records: DataFrame, versions: list[int], how: str) -> DataFrame:
        blocked = self.requests.read(versions).select(DIGEST_COLUMN)
        is_blocked = _digest() == blocked[DIGEST_COLUMN]
        if sum(map(self.requests.size, versions)) <= SMALL_BLOCKLIST_BYTES:
            return records.join(blocked, is_blocked, how)

        word_index, mask = _bitmap_position(F.col(DIGEST_COLUMN))
        bitmap = F.broadcast(
            blocked.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        word_index, mask = _bitmap_position(_digest())
        in_bitmap = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) != 0
        )
        # Use a hash join: sorting would compute two digests for each comparison of equal IDs.
        candidates = records.join(bitmap, in_bitmap, "left_semi")
        verified = candidates.join(blocked.hint("shuffle_hash"), is_blocked, how)
        return (
            verified
            if how == "left_semi"
            else records.join(bitmap, in_bitmap, how).union(verified)
        )
