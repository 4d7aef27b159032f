import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm import substrings
from caseloom.llm.substrings import (
    CANDIDATE_LAYOUT,
    ShuffleRoute,
    remove_repeated_substrings,
    compute_repeat_levels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_substring_dedup(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(result)


def collect_cleaned_rows(cleaned_df):
    rows = cleaned_df.collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


@pytest.mark.parametrize(
    "window, seed_length, fan_out", [(20, 5, 512), (7, 1, 512), (3, 5, 512), (8, 4, 3)]
)
def test_removed_words_match_exhaustive_window_search(
    spark, monkeypatch, window, seed_length, fan_out
):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 500)
    monkeypatch.setattr(substrings, "MAX_TASKS", 5)
    monkeypatch.setattr(substrings, "FAN_OUT", fan_out)
    rng = random.Random(1)
    passage = generate_text(99, 60).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed in range(60):
        start = rng.randrange(45)
        excerpt = passage[start : start + rng.randrange(15, 30)]
        texts.append(
            f"{generate_text(seed, 30, vocabulary=4)}\n{rng.choice(' \t').join(excerpt)} tail{seed}"
        )
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    cleaned_df = remove_repeated_substrings(documents(spark, rows), window, seed_length)
    assert collect_cleaned_rows(cleaned_df) == reference_substring_dedup(rows, window)


def test_shuffle_route_keeps_rows_packed_and_reaches_target_buckets_at_100_tb():
    route = ShuffleRoute(10**14 // substrings.BUCKET_BYTES)
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 300_000, np.uint64)
    target_buckets = ((hashes >> 32) % route.buckets).astype(np.int32)
    packed_rows = route.depart({"position": target_buckets}, hashes, sender=12345)
    assert len(hashes) / len(packed_rows) > 1000
    for hop in range(1, len(route.spans)):
        assert len(packed_rows) <= substrings.FAN_OUT
        packed_rows = route.pass_on(
            CANDIDATE_LAYOUT.gather(pa.table(packed_rows[-1:])),
            packed_rows[0][-1].as_py(),
            hop,
        )
    for i in range(len(packed_rows)):
        received_targets = CANDIDATE_LAYOUT.gather(pa.table(packed_rows[i : i + 1]))[
            "position"
        ]
        assert set(received_targets) == {packed_rows[0][i].as_py()}


def test_handles_long_text_and_passage_shared_by_most_documents(spark):
    passage = generate_text(1, 55)
    rows = [(0, generate_text(2, 700_000) + " " + generate_text(2, 300))]
    rows += [(n, f"own{n} {passage} end{n}") for n in range(1, 2000)]
    assert collect_cleaned_rows(
        remove_repeated_substrings(documents(spark, rows))
    ) == reference_substring_dedup(rows, 20)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny "), (3, None), (4, "a b c\n")]
    cleaned_df = remove_repeated_substrings(
        documents(spark, rows), window=3, seed_length=1
    ).orderBy("doc_id")
    assert [
        (row.text, list(map(tuple, row.removed_spans))) for row in cleaned_df.collect()
    ] == [
        ("a b c", []),
        (" x\n\ny ", [(1, 4)]),
        (None, []),
        ("", [(0, 3)]),
    ]


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "p q r"), (5, "p q r")]
    rows += [(2, "a b c z"), (2, "k l m n o")]
    cleaned_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), 3, 1
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        [*rows[:5], (2, "z"), rows[6]]
    )
    assert collect_sorted_rows(
        cleaned_df.select("digest", "start", "`a.b`").distinct()
    ) == [("extra",) * 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
    assert compute_repeat_levels(documents(spark, [])).count() == 0


def test_repeat_length_doubles_until_no_candidates_remain(spark):
    passage = " ".join(f"w{n}" for n in range(45))
    rows = [
        (1, f"a b {passage}"),
        (2, f"{passage} c"),
        (3, "w0 w1 w2 w3 w4 w5 d"),
        (4, "alone"),
    ]
    levels = compute_repeat_levels(documents(spark, rows)).collect()
    assert Counter(row.length for row in levels) == {5: 3, 10: 2, 20: 2, 40: 2}
    longest_repeats = {
        (row.doc_id, row.start, row.text) for row in levels if row.length == 40
    }
    assert longest_repeats == {(1, 2, passage), (2, 0, passage)}
