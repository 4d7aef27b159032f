import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caseloom.common.literal import create_local_df
from caseloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_near_duplicate_edges,
    near_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def make_clustered_hashes(seed, n_random_centres, cluster_size, flips):
    rng = random.Random(seed)
    centres = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(n_random_centres))]
    flip_masks = [
        sum(1 << b for b in rng.sample(range(64), rng.randrange(flips)))
        for _ in range(cluster_size)
    ]
    return sorted({centre ^ mask for centre in centres for mask in flip_masks})


def test_near_duplicate_classes_match_all_pairs_comparison(spark):
    texts = [*EDGE_CASE_TEXTS, "TWO  words"]
    for seed in range(15):
        words = generate_text(seed, 300).split()
        for edit in range(8):
            words[edit * 30] = f"edit{edit}"
            texts.append(" ".join(words))
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = reference_connected_components(fingerprints, edges)
    assert 15 < len(set(expected.values())) < len(rows) - 30

    actual = near_duplicate_classes(documents(spark, rows)).collect()
    assert {row.doc_id: row.fingerprint & UINT64_MASK for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected


@pytest.mark.parametrize("max_distance, cell_limit", [(3, 40), (1, 3), (0, 1000)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, max_distance, cell_limit
):
    fingerprints = [
        value - (value >> 63 << 64)
        for value in make_clustered_hashes(1, 3, 150, flips=6)
    ]
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    actual_edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_limit=cell_limit
    ).collect()
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize("pivots", [1, 32])
def test_pivot_filtering_keeps_all_pairs_within_max_distance(pivots):
    fingerprints = make_clustered_hashes(2, 2, 60, flips=5)
    pivot_hashes = np.random.default_rng(0).integers(0, UINT64_MASK, pivots, np.uint64)
    batches = near_pairs(
        np.array(fingerprints, np.uint64),
        np.zeros(len(fingerprints), int),
        pivot_hashes,
        3,
    )
    pairs = sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )
    all_pairs = combinations(range(len(fingerprints)), 2)
    assert pairs == [
        (a, b)
        for a, b in all_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]


def test_deduplicates_with_duplicate_ids_null_ids_and_conflicting_columns(spark):
    first_text = generate_text(1, 80)
    second_text = generate_text(2, 80)
    long_text = generate_text(3, 600_000)
    rows = [
        (3, first_text),
        (3, first_text),
        (4, first_text.upper()),
        (3, second_text),
        (None, first_text),
    ]
    rows += [(7, None), (8, ""), (9, long_text), (10, long_text + " more")]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 3, 4, 5, 7)
    )
    classes = collect_sorted_rows(
        near_duplicate_classes(input_df), "doc_id", "component_id"
    )
    assert classes == sort_rows(
        zip((row[0] for row in rows), (3, 3, 3, 3, None, 7, 7, 9, 9))
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
