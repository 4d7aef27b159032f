"""Compare block-wise counts with brute force, using blocks small enough to cross every boundary."""

import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from caseloom.common.literal import create_local_df
from caseloom.operators import comorbidity
from caseloom.operators.cooccurrence import BlockingConfig
from caseloom.operators.graph import connected_components
from tests.support import assert_same_rows, make_record, records, collect_sorted_rows

CODES = [*"ABCDEFGHIJ", "", " A", "é", "😀", "�"]
SMALL_BLOCKING_CONFIG = BlockingConfig(rows=40, codes=4, candidates=30)


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(3)
    rows = [
        make_record(
            f"P{patient}", code=code, on=rng.choice([None, *range(0, 62, 2), 31])
        )
        for patient in range(150)
        for code in rng.choices([*CODES, None], range(16, 0, -1), k=rng.randrange(1, 8))
    ]
    for placeholder_id in ("P0", "", None):
        rows += [
            make_record(placeholder_id, code=code, on=day_offset)
            for day_offset, code in enumerate(CODES)
        ] * 3
    return rows


def onsets(visits, dated=False):
    onset_dates = defaultdict(dict)
    for patient_id, _, _, code, _, diagnosis_date, _ in visits:
        if (
            patient_id is not None
            and code is not None
            and (diagnosis_date or not dated)
        ):
            onset_dates[patient_id][code] = min(
                diagnosis_date or date.max, onset_dates[patient_id].get(code, date.max)
            )
    return list(onset_dates.values())


def count_sets(baskets, size):
    return Counter(
        codes for basket in baskets for codes in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("blocking", [BlockingConfig(), SMALL_BLOCKING_CONFIG])
def test_comorbidity_pairs_match_brute_force(spark, visits, blocking):
    baskets = onsets(visits)
    code_counts = Counter(code for basket in baskets for code in basket)
    assert_same_rows(
        comorbidity.comorbidity_pairs(
            records(spark, visits), blocking=blocking
        ).collect(),
        [
            (
                a,
                b,
                pair_count,
                code_counts[a],
                code_counts[b],
                pair_count * len(baskets) / (code_counts[a] * code_counts[b]),
            )
            for (a, b), pair_count in count_sets(baskets, 2).items()
            if pair_count >= 5
        ],
    )


@pytest.mark.parametrize("blocking", [BlockingConfig(), SMALL_BLOCKING_CONFIG])
def test_disease_progression_matches_brute_force(spark, visits, blocking):
    baskets = onsets(visits, dated=True)
    gaps_by_pair = defaultdict(list)
    for basket in baskets:
        for first, second in permutations(basket, 2):
            if 1 <= (gap_days := (basket[second] - basket[first]).days) <= 30:
                gaps_by_pair[first, second].append(gap_days)
    at_risk_counts = Counter(code for basket in baskets for code in basket)
    assert_same_rows(
        comorbidity.disease_progression(
            records(spark, visits), blocking=blocking
        ).collect(),
        [
            (
                *pair,
                len(gaps),
                sum(gaps) / len(gaps),
                len(gaps) / at_risk_counts[pair[0]],
            )
            for pair, gaps in gaps_by_pair.items()
            if len(gaps) >= 5
        ],
    )


@pytest.mark.parametrize("blocking", [BlockingConfig(), SMALL_BLOCKING_CONFIG])
@pytest.mark.parametrize(
    "share, enough", [(Fraction(1, 1000), 3), (Fraction(1, 30), 6)]
)
def test_frequent_itemsets_match_brute_force(spark, visits, blocking, share, enough):
    baskets = onsets(visits)
    expected = [
        (
            *codes,
            *[None] * (4 - size),
            size,
            patient_count,
            patient_count / len(baskets),
        )
        for size in (2, 3, 4)
        for codes, patient_count in count_sets(baskets, size).items()
        if patient_count >= enough
    ]
    assert any(row[4] == 4 for row in expected)
    itemsets_df = comorbidity.frequent_disease_sets(
        records(spark, visits), 4, share, 3, blocking
    )
    assert_same_rows(itemsets_df.collect(), expected)


def test_edges_require_ten_percent_overlap_and_clusters_are_transitive(spark):
    patient_counts = {"AB": 5, "A": 40, "BC": 5, "DE": 5, "D": 46, "FG": 4}
    rows = [
        make_record(f"{codes}{n}", code=code)
        for codes, patient_count in patient_counts.items()
        for n in range(patient_count)
        for code in codes
    ]
    assert collect_sorted_rows(
        comorbidity.comorbidity_clusters(records(spark, rows))
    ) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        *((code, code, 1, 0) for code in "DEFG"),
    ]


def test_long_chains_and_stars_are_single_components(spark):
    chain = [(n, n + 1) for n in range(700)]
    star = [(1000, n) for n in range(1001, 1300)]
    cycles = [(2001, 2000), (2000, 2001), (3000, 3000)]
    edges_df = create_local_df(spark, chain + star + cycles, "a int, b int")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    expected = [set(range(701)), set(range(1000, 1300)), {2000, 2001}, {3000}]
    assert sorted(nodes_by_component.values(), key=min) == expected
