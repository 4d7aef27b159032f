"""Bounded-size sampling for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, size: int, *keys: str, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows whose ``keys`` have the smallest hashes, ordered by hash.

    The input is prefiltered to about twice that many rows, so the final top-k task does not
    receive a full set of candidates from every partition.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(
        1 << 53
    )
    return (
        df.filter(normalized_hash * df.count() < 2 * size + 20)
        .orderBy(normalized_hash)
        .limit(size)
    )
