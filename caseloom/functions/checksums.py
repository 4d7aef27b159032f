"""Checksums over sets of rows, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_BITS = 16


def row_hash(columns: Sequence[Column]) -> Column:
    """Return a 64-bit row hash. Null flags distinguish the same value in different columns."""
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def sum_of_hashes(hashes: Column | str) -> Column:
    """Return the exact sum of 64-bit values as a decimal.

    The values are split into small limbs and summed as longs, which is much faster than summing
    decimals. No limb can overflow in a group of fewer than a hundred trillion rows.
    """
    total = F.sum(F.shiftright(hashes, 64 - LIMB_BITS)).cast("decimal(19, 0)")
    for shift in reversed(range(0, 64 - LIMB_BITS, LIMB_BITS)):
        limbs = F.shiftright(hashes, shift).bitwiseAND((1 << LIMB_BITS) - 1)
        total = total * (1 << LIMB_BITS) + F.sum(limbs)
    return total
