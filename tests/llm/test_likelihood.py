import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm import lattice, likelihood
from caseloom.llm.lattice import Lattice, read_piece_scores
from caseloom.llm.likelihood import train_language_model, score_likelihood
from caseloom.llm.queries import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOKEN_WEIGHTS = {bytes([code]): 1 for code in range(256)} | {
    b" a": 30,
    b"ab": 20,
    b" abab": 9,
    b"bcd": 5,
}
TOKEN_LOG_PROBS = {
    piece: math.log(weight / sum(TOKEN_WEIGHTS.values()))
    for piece, weight in TOKEN_WEIGHTS.items()
}
WORDS = [b"a", b"abab", b"ababcd", b"bababcdab", "é😀ab".encode(), b"z"]


def enumerate_segmentations(data):
    if not data:
        yield [], 1.0
    for size in range(1, len(data) + 1):
        if (piece := data[:size]) in TOKEN_LOG_PROBS:
            for rest, probability in enumerate_segmentations(data[size:]):
                yield [piece, *rest], math.exp(TOKEN_LOG_PROBS[piece]) * probability


def marginal_probability(word):
    return sum(probability for _, probability in enumerate_segmentations(b" " + word))


def test_forward_algorithm_sums_over_all_segmentations():
    actual = Lattice(TOKEN_LOG_PROBS).log_probabilities(pa.array(WORDS))
    assert actual == pytest.approx(
        [math.log(marginal_probability(word)) for word in WORDS], rel=1e-12
    )


def test_low_probability_word_does_not_underflow():
    (log_prob,) = Lattice(TOKEN_LOG_PROBS).log_probabilities(pa.array([b"z" * 5000]))
    assert log_prob == pytest.approx(5001 * TOKEN_LOG_PROBS[b"z"])


def test_expected_counts_match_brute_force_reference():
    expected = Counter()
    counts = np.arange(1, len(WORDS) + 1)
    for word, count in zip(WORDS, counts):
        for pieces, probability in enumerate_segmentations(b" " + word):
            for piece in pieces:
                expected[piece] += count * probability / marginal_probability(word)
    actual = Lattice(TOKEN_LOG_PROBS).expected_uses(pa.array(WORDS), counts)
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


@pytest.mark.parametrize("chunk_bytes", [3, 700, 1 << 17])
def test_chunked_long_words_match_unchunked_results(monkeypatch, chunk_bytes):
    random_word = "".join(
        np.random.default_rng(0).choice(["ab", "bcd", "b", "é"], 2500)
    ).encode()
    words = pa.array([random_word, b"ab" * 2500, *WORDS])
    model = Lattice(TOKEN_LOG_PROBS | {b"ba": -3.0})
    counts, results = np.arange(1, len(words) + 1), []
    for long_bytes in (10**9, 0):
        monkeypatch.setattr(lattice, "LONG_BYTES", long_bytes)
        log_probs = model.log_probabilities(words)
        piece_counts = model.expected_uses(words, counts)
        results.append(np.append(log_probs, piece_counts))
        monkeypatch.setattr(lattice, "CHUNK_BYTES", chunk_bytes)
    assert results[1] == pytest.approx(results[0], rel=1e-8)


def test_vocabulary_scores_are_normalized_and_cover_all_bytes():
    scores = read_piece_scores(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert all(bytes([code]) in scores for code in range(256))
    assert scores[b" the"] > scores[b" theory"] and b" The" not in scores


@pytest.mark.parametrize("frequent_words", [10, 10**6])
def test_likelihood_scores_match_reference(spark, monkeypatch, frequent_words):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent_words)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "y" * 40,
        *(generate_text(seed, 50).upper() for seed in range(20)),
    ]
    rows = [
        *enumerate(train_texts),
        (None, generate_text(77, 50)),
        (0, "unseen abab"),
        (0, "unseen abab"),
    ]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), TOKEN_LOG_PROBS, passes=0
    )

    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )
    total_tokens = counts.total()
    end_prob = model.end_probability
    expected = []
    continuation_lattice = Lattice(
        {
            piece: score + math.log1p(-end_prob)
            for piece, score in TOKEN_LOG_PROBS.items()
        }
    )
    for doc_id, text in rows:
        tokens = [*split_words(text, lower=True), None]
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        score = continuation_lattice.log_probabilities(pa.array(tokens[:-1] or ["a"]))[
            : len(tokens) - 1
        ].sum()
        num_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                num_in_vocab,
                total_tokens,
                baseline_score,
                float(score + math.log(end_prob)) / math.log(10),
            )
        )
    scored_df = score_likelihood(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_same_rows(scored_df.drop("perplexity").collect(), expected)


def test_training_lowers_in_domain_and_raises_out_of_domain_perplexity(spark):
    train_df = documents(spark, [(0, generate_text(0, 600_000)), (1, "x" * 5000)])
    held_out_df = documents(
        spark,
        [(1, generate_text(1, 200)), (2, generate_text(1, 200, letters="ijklmnop"))],
    )
    initial_perplexity, trained_perplexity = (
        dict(
            collect_sorted_rows(
                score_likelihood(held_out_df, model), "doc_id", "perplexity"
            )
        )
        for model in (
            train_language_model(train_df, TOKEN_LOG_PROBS, passes) for passes in (0, 2)
        )
    )
    assert (
        trained_perplexity[1] < initial_perplexity[1] / 10
        and trained_perplexity[2] > initial_perplexity[2]
    )


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []), TOKEN_LOG_PROBS)
    assert score_likelihood(documents(spark, []), model).count() == 0
    (row,) = score_likelihood(documents(spark, [(1, None)]), model).collect()
    assert row[1:6] == (1, 0, 0, 0.0, pytest.approx(math.log10(0.5)))
