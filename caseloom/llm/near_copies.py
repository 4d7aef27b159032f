"""Select one row per near-duplicate cluster so that duplicated text does not bias model training.

This only weights the training data and removes no documents. Each text gets a few MinHash LSH bands
over its five-word shingles, and is a representative only if no higher-ranked text shares any band.
No candidate pairs are generated. A text that shares 90% of its shingles with a higher-ranked text
is excluded in 99.8% of cases, one that shares 80% in 91%, and one that shares 30% in under 1%.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import changes, make_text_udf
from caseloom.llm.frames import text_digest
from caseloom.llm.words import GOLDEN_RATIO, TokenizedTexts, mix64

SHINGLE_SIZE = 5
NUM_BANDS = 8
ROWS_PER_BAND = 6


def with_dedup_signatures(documents: DataFrame) -> DataFrame:
    """Add each text's ``digest`` and LSH ``bands``. Null texts are treated as empty."""
    bands = make_text_udf(_compute_lsh_bands, "array<long>")("text")
    return documents.withColumns({"digest": text_digest(), "bands": bands})


def select_representatives(signatures: DataFrame, *order_by: Column) -> DataFrame:
    """Return the ``order_by`` columns, ``digest`` and ``doc_id`` of each cluster representative.

    Rows are ranked by those columns in ascending order, and each cluster keeps its first row.
    Regardless of cluster size, each task shuffles only one row per band.
    """
    sort_key = F.struct(*order_by, "digest", "doc_id").alias("place")
    return (
        signatures.select(sort_key, F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("place").alias("place"))
        .groupBy("place")
        .count()
        .filter(F.col("count") == NUM_BANDS)
        .select("place.*")
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts(texts, lower=True)
    shingle_starts, shingles = words.windows(SHINGLE_SIZE)
    doc_starts = np.flatnonzero(changes(words.owner[shingle_starts]))
    factors = (
        mix64(
            np.arange(1, NUM_BANDS * ROWS_PER_BAND + 1, dtype=np.uint64) * GOLDEN_RATIO
        )
        | 1
    )

    # Texts shorter than one shingle fall back to a hash of all their words.
    fallback_hashes = np.zeros(len(texts), np.uint64)
    if len(short_idx := np.flatnonzero(words.counts[words.owner] < SHINGLE_SIZE)):
        positional_hashes = words.hashes()[short_idx] + words.position(
            short_idx
        ).astype(np.uint64)
        np.add.at(fallback_hashes, words.owner[short_idx], mix64(positional_hashes))
    bands = fallback_hashes[:, None] + factors[:NUM_BANDS]
    doc_idx = words.owner[shingle_starts[doc_starts]]
    for i, factor in enumerate(factors):
        min_hashes = np.minimum.reduceat(shingles * factor, doc_starts)
        bands[doc_idx, i % NUM_BANDS] = mix64(
            bands[doc_idx, i % NUM_BANDS] ^ min_hashes
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * NUM_BANDS
    return pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())
