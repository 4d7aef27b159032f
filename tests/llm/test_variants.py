import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.llm import variants
from caseloom.llm.variants import SortedWords, group_variants, build_latin_vocabulary
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_variants(counts):
    neighbours = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    top_neighbours = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, n, len(neighbours[word]), counts.get(
            parents.get(word)
        )


def make_vocabulary_df(spark, rows):
    return create_local_df(spark, rows, "word string, n long").repartition(3)


@settings(deadline=None, max_examples=200)
@given(st.data(), st.integers(0, 5))
def test_near_pairs_match_brute_force_edit_distance(data, word_length):
    word_set_strategy = st.sets(
        st.text("ab😀", min_size=word_length, max_size=word_length + 1),
        min_size=1,
        max_size=25,
    )
    word_lists = [
        sorted(words)
        for words in data.draw(st.lists(word_set_strategy, min_size=1, max_size=3))
    ]
    entries = [
        (list_id, word) for list_id, words in enumerate(word_lists) for word in words
    ]
    sorted_words = SortedWords(
        pa.array(sum(word_lists, [])), np.array(list(map(len, word_lists))), word_length
    )
    actual = [
        (entries[i], entries[j])
        for pairs in sorted_words.near_pairs()
        for i, j in zip(*pairs)
    ]
    assert sorted(actual) == [
        (left, right)
        for left, right in product(entries, entries)
        if left[0] == right[0]
        and len(left[1]) == word_length
        and edit_distance(left[1], right[1]) == 1
    ]


def test_near_pairs_reuses_edit_matrix_rows_and_prunes_ranges(monkeypatch):
    monkeypatch.setattr(variants, "RANGES_AT_ONCE", 500)
    words = ["".join(letters) for letters in product("abcd", repeat=6)]
    sorted_words = SortedWords(pa.array(words), np.array([len(words)]), 6)
    assert (
        sum(len(matches) for _, matches in sorted_words.near_pairs())
        == len(words) * 6 * 3
    )
    assert sorted_words.rows_computed / len(words) < 6 * len(words) / 50


@pytest.mark.parametrize("list_words", [1 << 14, 3])
def test_variant_groups_match_all_pairs_comparison(spark, list_words):
    rng = random.Random(2)
    words = {"".join(rng.choices("aaaabé😀", k=rng.randrange(10))) for _ in range(450)}
    counts = {word: int(2 ** (rng.random() * 7)) for word in sorted(words)}
    expected = sort_rows(reference_variants(counts))
    actual_df = group_variants(
        make_vocabulary_df(spark, counts.items()), list_words=list_words
    )
    assert collect_sorted_rows(actual_df) == expected
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)


def test_handles_long_words_nulls_duplicates_ties_and_conflicting_columns(spark):
    long_word = generate_text(1, 150).replace(" ", "")
    typo = long_word[:100] + long_word[101:]
    rows = [
        (long_word, 4),
        (long_word, 4),
        (typo, 4),
        ("z" * 100_000, 1),
        (None, 9),
        ("cat", None),
    ]
    rows += [("bat", 2), ("hat", 4), ("rat", 4), ("mat", 0)]
    input_df = with_conflicting_columns(
        make_vocabulary_df(spark, rows).toDF("own", "n")
    )
    input_df = input_df.withColumns(
        {"word": F.col("own"), "rank": F.lit(1), "root": F.lit("extra")}
    )
    assert collect_sorted_rows(group_variants(input_df)) == sort_rows(
        [
            (long_word, None, long_word, 8, 1, None),
            (typo, long_word, long_word, 4, 1, 8),
            ("z" * 100_000, None, "z" * 100_000, 1, 0, None),
            ("bat", "hat", "hat", 2, 2, 4),
            ("hat", None, "hat", 4, 2, None),
            ("rat", None, "rat", 4, 2, None),
        ]
    )


def test_candidate_lists_respect_size_limit_when_words_share_a_prefix(spark):
    words_df = spark.range(5000).select(
        F.col("id").alias("rank"),
        F.concat(F.lit("common"), F.col("id") + 10_000).alias("word"),
    )
    assert (
        variants._build_candidate_lists(words_df, 200)
        .agg(F.max(F.size("members")))
        .first()[0]
        <= 200
    )


def test_vocabulary_matches_reference_word_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Éléphant ÉLÉPHANT straße×2 éééé Āfterwards漢字",
        generate_text(1, 600_000),
    ] * 3
    words_per_text = (
        re.findall("[a-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    )
    counts = Counter(
        word for words in words_per_text for word in words if len(word) >= 5
    )
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*texts, "seldom"]])
    )
    assert collect_sorted_rows(build_latin_vocabulary(input_df)) == sort_rows(
        counts.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(build_latin_vocabulary(documents(spark, []))).count() == 0
