"""SimHash near-duplicate detection, with pivot distance tables to prune comparisons.

Each distinct fingerprint gets a table row of its Hamming distances to a set of reference
fingerprints, the pivots. By the triangle inequality, the difference between two rows in any
coordinate is a lower bound on the distance between their fingerprints. A pair is pruned if its
largest difference exceeds the limit, and only the remaining candidates are verified exactly.

A single table over the corpus would still require an all-pairs comparison, so fingerprints are
partitioned into cells. By the pigeonhole principle, k differing bits leave at least one of k + 1
bit blocks unchanged, so near duplicates always share a cell keyed by block value. Oversized cells
are split recursively on their remaining bits. No cell is ever truncated, and each emits a spanning
forest instead of all its matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.blocks import slice_by_size, make_text_udf
from caseloom.llm.frames import temp_column_name, store, text_digest
from caseloom.llm.words import GOLDEN_RATIO, TokenizedTexts, mix64
from caseloom.operators.graph import connected_components

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
# Number of cell members that a task processes at a time.
TABLE_ROWS = 1 << 15


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes of its shingles, including repeats. A text shorter than
    ``shingle`` words is a single shingle. A null text, or one without words, returns zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle), "long")(text)


def near_duplicate_classes(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    cell_limit: int = 1024,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the cluster) for
    every row. ``pivots`` and ``cell_limit`` only affect performance.

    Null and empty texts have fingerprint zero and are clustered normally. Duplicate rows are
    preserved, and different texts with the same id are handled separately. A row with a null id is
    not clustered and has a null ``component_id``. Empty input returns an empty DataFrame.
    """
    fingerprints_df, representatives_df = _cluster_fingerprints(
        documents, shingle, max_distance, pivots, cell_limit
    )
    return fingerprints_df.join(representatives_df, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("leader.doc_id")).alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    cell_limit: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``near_duplicate_classes``.

    Identical rows are deduplicated to one row, as are all texts without words. Ties between texts
    with the same id are broken by the smaller hash. Rows with a null id are always kept.
    """
    _, representatives_df = _cluster_fingerprints(
        documents, shingle, max_distance, pivots, cell_limit
    )
    digest_col = temp_column_name()
    row_number_col = temp_column_name()
    retained_keys_df = representatives_df.filter(
        "fingerprint = leader.fingerprint"
    ).select("leader.doc_id", F.col("leader.digest").alias(digest_col))
    dedup_window = Window.partitionBy("doc_id", digest_col).orderBy(digest_col)
    return (
        documents.withColumn(digest_col, text_digest())
        .join(retained_keys_df, ["doc_id", digest_col], "left_semi")
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(digest_col, row_number_col)
        .unionByName(documents.filter("doc_id is null"))
        .select(*(f"`{name.replace('`', '``')}`" for name in documents.columns))
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle: int, max_distance: int, pivots: int, cell_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's cluster representative."""
    if shingle < 1 or pivots < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle and pivots must be positive, and max_distance under {FINGERPRINT_BITS}"
        )
    fingerprints_df = store(
        documents.select(
            "doc_id",
            text_digest().alias("digest"),
            simhash("text", shingle).alias("fingerprint"),
        )
    )
    distinct_df = store(
        fingerprints_df.filter("doc_id is not null")
        .groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "digest", "fingerprint")).alias("first"))
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, pivots, cell_limit
    )
    components_df = store(
        connected_components(edges_df).toDF("fingerprint", "component")
    )
    component_min_df = store(
        distinct_df.join(components_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    clustered_df = store(components_df.join(component_min_df, "component"))
    representatives_df = distinct_df.join(clustered_df, "fingerprint", "left")
    return fingerprints_df, store(
        representatives_df.select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, pivots: int = 32, cell_limit: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``."""
    num_blocks = max(max_distance + 1, 2)
    free_bits = FINGERPRINT_BITS
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), F.col("fingerprint").alias("free")
    )
    pivot_fingerprints = mix64(np.arange(1, pivots + 1, dtype=np.uint64) * GOLDEN_RATIO)
    edge_dfs = []
    while True:
        members_df = pending_df.select(
            "fingerprint", F.inline(_split_into_cells(free_bits, num_blocks))
        )
        free_bits -= free_bits // num_blocks
        cell_sizes_df = members_df.groupBy("cell").count()
        oversized_df = store(
            cell_sizes_df.filter(F.col("count") > cell_limit).select("cell")
        )
        # A cell with too few bits left to split can only hold a few fingerprints anyway.
        is_last_level = free_bits < num_blocks or oversized_df.isEmpty()
        ready_df = (
            members_df
            if is_last_level
            else store(members_df.join(oversized_df, "cell", "left_anti"))
        )
        cells_df = ready_df.groupBy("cell").agg(
            F.collect_list("fingerprint").alias("members")
        )
        edge_dfs.append(
            cells_df.filter(F.size("members") > 1)
            .select("members")
            .mapInArrow(
                partial(_link_cells, pivot_fingerprints, max_distance),
                "fingerprint long, root long",
            )
        )
        if is_last_level:
            return store(reduce(DataFrame.union, edge_dfs).distinct())
        pending_df = store(members_df.join(oversized_df, "cell", "left_semi"))


def _split_into_cells(free_bits: int, num_blocks: int) -> Column:
    """Return the cell key and the remaining bits for each block of the ``free`` bits."""
    free_col = F.col("free")
    width = free_bits // num_blocks

    def make_cell(offset: int) -> Column:
        block_value = F.shiftrightunsigned(free_col, offset).bitwiseAND(
            (1 << width) - 1
        )
        remaining_bits = free_col.bitwiseAND((1 << offset) - 1)
        if offset + width < free_bits:
            remaining_bits = remaining_bits.bitwiseOR(
                F.shiftleft(F.shiftrightunsigned(free_col, offset + width), offset)
            )
        return F.struct(
            F.xxhash64("cell", F.lit(offset), block_value).alias("cell"),
            remaining_bits.alias("free"),
        )

    return F.array(*(make_cell(block * width) for block in range(num_blocks)))


def _link_cells(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(cell_sizes, TABLE_ROWS):
            members = batch["members"][chunk].flatten().to_numpy().view(np.uint64)
            cell_ids = np.repeat(np.arange(len(cell_sizes[chunk])), cell_sizes[chunk])
            distinct, nodes = np.unique(members, return_inverse=True)
            roots = np.arange(len(distinct))
            for left, right in near_pairs(members, cell_ids, pivots, max_distance):
                roots = _union_components(roots, nodes[left], nodes[right])
            has_parent = roots != np.arange(len(roots))
            signed = distinct.view(np.int64)
            yield pa.record_batch(
                {"fingerprint": signed[has_parent], "root": signed[roots[has_parent]]}
            )


def near_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices for all pairs in the same cell within ``max_distance``.

    Rows are sorted by cell and distance to the first pivot, so only nearby rows are compared.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_key = cell_ids * 2 * FINGERPRINT_BITS + pivot_distances[:, 0]
    order = np.argsort(sort_key)
    pivot_distances = pivot_distances[order]
    sort_key = sort_key[order]
    fingerprints = fingerprints[order]
    window_sizes = np.searchsorted(
        sort_key, sort_key + max_distance, "right"
    ) - np.arange(len(sort_key))
    rows = np.arange(len(sort_key))
    for offset in count(1):
        if not len(rows := rows[window_sizes[rows] > offset]):
            return
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        yield order[matches], order[matches + offset]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of each pair of nodes under the smaller root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    remaining = words.remaining()
    is_shingle_start = remaining >= shingle
    is_shingle_start[words.first[:-1][words.counts > 0]] = True
    shingle_starts = np.flatnonzero(is_shingle_start)
    shingles = words.phrases(
        shingle_starts, np.minimum(remaining[shingle_starts], shingle)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    # A per-text histogram of each byte's values is cheaper than counting all 64 bits of every hash.
    text_indices = words.owner[shingle_starts]
    num_texts = len(texts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    histograms = (
        np.bincount(
            text_indices * 256 + byte_values, minlength=num_texts * 256
        ).reshape(num_texts, 256)
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram @ byte_to_bits.astype(float) for histogram in histograms]
    )
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=num_texts)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
