import re
from collections import Counter

import numpy as np
import pytest

from caseloom.llm import quality
from caseloom.llm.frames import store
from caseloom.llm.quality import (
    fit_isolation_forest,
    classify_quality,
    compute_rule_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_rule_statistics_match_brute_force(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a#b *$% <&|>\nx\nx\nx ",
        generate_text(1, 600_000),
    ]
    texts += [generate_text(seed, 45 + seed, vocabulary=6 + seed) for seed in range(30)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:25]) for size in (74, 75)
    ]
    stats_df = compute_rule_statistics(
        with_conflicting_columns(documents(spark, ((None, t) for t in texts)))
    )
    assert collect_sorted_rows(stats_df, *BASE_COLUMNS) == sort_rows(
        map(brute_force, texts)
    )


def test_isolation_forest_detects_outlier_and_scores_identical_rows_one_half():
    samples = np.vstack([np.random.default_rng(0).normal(size=(255, 2)), [[9, -9]]])
    scores = fit_isolation_forest(samples, 100, 256, seed=0).scores(samples)
    assert scores.argmax() == 255 and scores[255] > 0.75 and np.median(scores) < 0.5
    assert fit_isolation_forest(np.ones((9, 2)), 5, 256, seed=0).scores(
        samples[:1]
    ) == pytest.approx([0.5])


def test_anomaly_scores_match_recursive_tree_traversal():
    samples = np.random.default_rng(1).integers(0, 6, size=(32, 3)) ** 2.0
    forest = fit_isolation_forest(samples, 10, 32, seed=0)

    def average_path_length(size):
        return 2 * sum(1 / n for n in range(1, size)) - 2 * (size - 1) / size

    def path_length(sample, tree, node, node_samples):
        if node >= 32 or (node_samples == node_samples[0]).all():
            return average_path_length(len(node_samples))
        feature = forest.features[tree, node]
        split = forest.splits[tree, node]
        goes_right = sample[feature] > split
        same_side = (node_samples[:, feature] > split) == goes_right
        return 1 + path_length(
            sample, tree, 2 * node + goes_right, node_samples[same_side]
        )

    lengths = [
        np.mean([path_length(sample, tree, 1, samples) for tree in range(10)])
        for sample in samples
    ]
    assert forest.scores(samples) == pytest.approx(
        2 ** -(np.array(lengths) / average_path_length(32))
    )


def test_selected_threshold_minimizes_classification_errors():
    rng = np.random.default_rng(2)
    histogram = [
        (n, rng.integers(1000 - n), rng.integers(n)) for n in range(300, 800, 7)
    ]

    def count_errors(threshold):
        return sum(
            n_bad if score_bin < threshold else n_good
            for score_bin, n_good, n_bad in histogram
        )

    assert count_errors(quality._select_threshold_bin(histogram)) == min(
        map(count_errors, range(1002))
    )


def test_rejects_heavily_duplicated_low_quality_text(spark):
    # Deliberately corrupted text, with 2,500 exact and 2,500 near duplicates that are unlabelled.
    def make_corrupted_text(seed):
        return generate_text(seed, 200).replace(" ", "#$ ")

    rows = [
        (n, make_corrupted_text(n) if n % 20 == 0 else generate_text(n, 100 + n))
        for n in range(400)
    ]
    rows += [(n, f"{make_corrupted_text(0)} {n * (n % 2)}") for n in range(1000, 6000)]
    labels_df = make_labels_df(
        spark, "quality", [(n, int(n % 20 != 0)) for n in range(400)]
    )
    kept_df = classify_quality(
        store(compute_rule_statistics(documents(spark, rows))), labels_df
    ).filter("kept")
    kept_ids = [doc_id for (doc_id,) in kept_df.select("doc_id").collect()]
    assert max(kept_ids) < 400 and len(kept_ids) > 370


def test_rejects_unlabelled_low_quality_text_that_passes_rules(spark):
    # Every tenth document is deliberately corrupted in one of three ways.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "#$ "),
    ]
    texts = [generate_text(n, 100 + n % 300) for n in range(900)]
    rows = [
        (n, corruptions[n % 3](text) if n % 10 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 != 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (10**9, 0),
    ]
    stats_df = store(compute_rule_statistics(documents(spark, [*rows, (901, None)])))
    classified_df = classify_quality(stats_df, make_labels_df(spark, "quality", labels))
    assert (
        classified_df.filter(
            "doc_id between 400 and 900 and kept = (doc_id % 10 = 0)"
        ).count()
        <= 10
    )
    assert collect_sorted_rows(
        classified_df.filter("doc_id = 901"), "anomaly_score", "kept"
    ) == [(None, False)]


def test_tolerates_one_duplicate_line_but_rejects_many(spark):
    rows = [(n, generate_text(n, 200)) for n in range(200)]
    rows += [
        (200, f"bad\n{generate_text(0, 200)}\nbad"),
        (201, generate_text(0, 200) + "\nbad" * 20),
    ]
    stats_df = store(compute_rule_statistics(documents(spark, rows)))
    classified_df = classify_quality(
        stats_df, make_labels_df(spark, "quality", [])
    ).filter("doc_id >= 200")
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == [
        (200, True),
        (201, False),
    ]


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_keeps_all_rows_passing_rules_without_labels_or_variance(spark, copies):
    rows = [(None, generate_text(1, 80))] * copies + [(2, "short")] * copies
    stats_df = compute_rule_statistics(with_conflicting_columns(documents(spark, rows)))
    classified_df = classify_quality(stats_df, make_labels_df(spark, "quality", []))
    assert collect_sorted_rows(classified_df, "doc_id", "kept") == sort_rows(
        [(None, True), (2, False)] * copies
    )
