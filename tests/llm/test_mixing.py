from collections import Counter

import numpy as np
import pytest
import xxhash

from caseloom.common.literal import create_local_df
from caseloom.llm.mixing import fit_mixing_rates, resample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, collect_sorted_rows

ALPHABET_BY_SOURCE = {"first": "abcdefgh", "second": "ijklmnop", "third": "qrstuvwx"}


def text_in(domain, seed, size=30):
    return generate_text(seed, size, ALPHABET_BY_SOURCE[domain], vocabulary=60)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (text_in(domain, seed), domain)
        for domain in ALPHABET_BY_SOURCE
        for seed in range(20)
    ]
    return create_local_df(
        spark, [*rows, (None, "first"), ("a", None)], "text string, domain string"
    )


def expected_tokens(rows):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row.rate * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    return totals


def test_expected_and_sampled_token_counts_match_targets(spark, labelled):
    domains = ["first"] * 7 + ["second"] * 2 + ["third"]
    rows = [(n, text_in(domains[n % 10], n)) for n in range(2000)]
    rows += [
        (2000 + n, f"{text_in('first', n, 2)} {text_in('second', n, 2)}")
        for n in range(200)
    ]
    corpus_df = documents(spark, rows)
    rates_df = fit_mixing_rates(
        corpus_df, labelled, {"first": 1, "second": 2, "third": 1}
    )
    result = rates_df.collect()
    total = 2000 * 30 + 200 * 4
    targets = {"first": total / 4, "second": total / 2, "third": total / 4}
    assert expected_tokens(result) == pytest.approx(targets, abs=1e-3 * total)
    assert all(
        row.posteriors[domains[row.doc_id % 10]] > 0.99
        for row in result
        if row.doc_id < 2000
    )
    assert sum(0.1 < row.posteriors["first"] < 0.9 for row in result) > 50

    sampled = (
        resample(corpus_df, rates_df)
        .where("doc_id < 2000")
        .select("doc_id", "copy")
        .collect()
    )
    token_counts = Counter(
        domains[row.doc_id % 10] for row in sampled for _ in range(30)
    )
    assert len(set(sampled)) == len(sampled) and token_counts == pytest.approx(
        targets, rel=0.08
    )
    assert not any(
        keyword in get_final_plan(rates_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_posteriors_and_rates_match_naive_bayes_and_projected_gradient_descent(
    spark, labelled
):
    def hash_to_buckets(text):
        return [
            xxhash.xxh64_intdigest(word.encode(), 42) % 65536
            for word in split_words(text)
        ]

    counts = np.zeros((3, 65536))
    for text, domain in labelled.dropna().collect():
        np.add.at(
            counts[list(ALPHABET_BY_SOURCE).index(domain)], hash_to_buckets(text), 1
        )
    domain_totals = counts.sum(axis=1)
    log_probs = np.log((counts + 0.1) / (domain_totals[:, None] + 6553.6))
    word_counts = np.random.default_rng(0).integers([1, 0, 0], 5, size=(60, 3))
    texts = [
        " ".join(map(text_in, ALPHABET_BY_SOURCE, [n] * 3, sizes))
        for n, sizes in enumerate(word_counts)
    ]
    n_tokens = word_counts.sum(axis=1)
    log_likelihoods = np.array(
        [log_probs[:, hash_to_buckets(text)].sum(axis=1) for text in texts]
    )
    scores = domain_totals * np.exp(log_likelihoods / np.sqrt(n_tokens)[:, None])
    posteriors = scores / scores.sum(axis=1, keepdims=True)
    rates = np.ones(60)
    for _ in range(10):
        errors = rates * n_tokens @ posteriors - n_tokens.sum() * np.array(
            [0.02, 0.49, 0.49]
        )
        rates = np.maximum(rates - posteriors @ (errors / (n_tokens @ posteriors)), 0)

    corpus_df = documents(spark, enumerate(texts))
    targets = dict(zip(ALPHABET_BY_SOURCE, [2, 49, 49]))
    actual = sorted(
        fit_mixing_rates(
            corpus_df, labelled, targets, tolerance=0, max_steps=10
        ).collect()
    )
    actual_posteriors = np.array(
        [[row.posteriors[domain] for domain in ALPHABET_BY_SOURCE] for row in actual]
    )
    assert actual_posteriors == pytest.approx(posteriors)
    assert [row.rate for row in actual] == pytest.approx(rates) and rates.min() == 0


def test_rates_are_clipped_at_zero_for_domains_without_a_target(spark, labelled):
    rows = [
        (n, text_in(domain, n)) for n, domain in enumerate([*ALPHABET_BY_SOURCE] * 5)
    ]
    rows.append((99, f"{text_in('first', 1, 1)} {text_in('third', 1, 1)}"))
    result = fit_mixing_rates(
        documents(spark, rows), labelled, {"first": 1, "unseen": 5}, 300
    ).collect()
    assert min(row.rate for row in result) >= 0
    assert expected_tokens(result) == pytest.approx({"first": 300, "(other)": 0}, abs=1)


def test_logs_unreachable_target(spark, labelled, caplog):
    corpus_df = documents(spark, [(1, text_in("first", 1, 5000))])
    rates_df = fit_mixing_rates(corpus_df, labelled, {"first": 1, "second": 1})
    assert (
        rates_df.first().rate == pytest.approx(0.5) and "misses a target" in caplog.text
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, labelled):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (None, "i j"),
        (20, text_in("second", 1, 400_000)),
    ]
    rows += [(21, text_in("first", 1))] * 3 + [(21, text_in("second", 1))]
    input_df = with_conflicting_columns(documents(spark, rows))
    rates_df = fit_mixing_rates(
        input_df, labelled, {"first": 1, "second": 999}, total_tokens=1e6
    )
    sampled = resample(input_df, rates_df).where("copy = 1").collect()
    assert len(sampled) == len(rows) and all(
        row.digest == row["a.b"] == "extra" for row in sampled
    )
    assert all(row.n_tokens == len(split_words(row.text)) for row in sampled)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in sampled)
    assert {row.rate for row in sampled if not row.n_tokens} == {1.0}


def test_handles_empty_corpus_and_empty_labels(spark, labelled):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    assert (
        resample(empty_df, fit_mixing_rates(empty_df, labelled, {"first": 1})).count()
        == 0
    )
    sampled_df = resample(
        single_doc_df, fit_mixing_rates(single_doc_df, labelled.limit(0), {"first": 1})
    )
    assert collect_sorted_rows(
        sampled_df, "n_tokens", "posteriors", "rate", "copy"
    ) == [(2, {}, 1.0, 1)]
