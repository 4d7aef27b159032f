"""Size-bounded Bloom filters for pruning non-matching rows before a join.

A filter has no false negatives and the downstream join removes false positives, so filter size
affects only performance. All bits for a key fall in one 64-bit word (a blocked Bloom filter), so
the filter can be built with a single aggregation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.blocks import broadcast_model
from caseloom.llm.words import GOLDEN_RATIO, mix64

# These values give a false positive rate of about 1.5%.
KEYS_PER_WORD = 6
BITS_PER_KEY = 5
# 32 MB, enough for 25 million keys. Beyond that, the false positive rate increases.
MAX_WORDS = 1 << 22


class BloomFilter(NamedTuple):
    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _bit_locations(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def build_bloom_filter(keys_df: DataFrame, expected_count: int) -> BloomFilter:
    """Build a Bloom filter from a single column of about ``expected_count`` non-null longs."""
    num_words = min(expected_count // KEYS_PER_WORD + 1, MAX_WORDS)

    def compute_bit_locations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bit_locations(batch[0].to_numpy(), num_words)),
                names=["place", "mask"],
            )

    locations_df = keys_df.mapInArrow(compute_bit_locations, "place long, mask long")
    word_indices, masks = (
        locations_df.groupBy("place").agg(F.bit_or("mask")).toArrow().columns
    )
    words = np.zeros(num_words, np.int64)
    words[word_indices.to_numpy()] = masks.to_numpy()
    return BloomFilter(words)


def might_contain(
    spark: SparkSession, bloom_filter: BloomFilter, key: Column
) -> Column:
    """Check whether the filter might contain ``key``, which must be a non-null long."""
    filter_broadcast = broadcast_model(spark, bloom_filter)

    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(filter_broadcast.value.may_hold(keys.to_numpy()))

    return F.arrow_udf(probe_filter, "boolean")(key)


def _bit_locations(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key."""
    hashes = mix64(keys.astype(np.uint64))
    word_indices = hashes % size
    bit_hashes = mix64(hashes + GOLDEN_RATIO)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_KEY):
        masks |= np.uint64(1) << (bit_hashes >> 6 * i & 63)
    return word_indices.view(np.int64), masks.view(np.int64)
