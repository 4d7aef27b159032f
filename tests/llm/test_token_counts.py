import math

import pytest
import tiktoken

from caseloom.llm.queries import resolve_tokenizer_path
from caseloom.llm.token_counts import (
    LONG_WHITESPACE_CHARS,
    SPLIT_PATTERN,
    TokenCounter,
    length_histogram,
    length_quantiles,
    read_merge_ranks,
    truncation_report,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ranks():
    return read_merge_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


def test_histogram_statistics_match_raw_token_lengths(spark, ranks, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 600_000),
        *(generate_text(n % 40, n % 40) for n in range(89)),
    ]
    lengths = sorted(len(encode(text or "")) for text in texts)
    histogram_df = length_histogram(
        with_conflicting_columns(documents(spark, ((None, t) for t in texts))), ranks
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length):
        tail_lengths = [x for x in lengths if x >= length]
        cdf = sum(x <= length for x in lengths) / len(lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            count_retained_tokens(length),
            cdf,
        )

    totals = len(lengths), sum(lengths)
    assert_same_rows(
        histogram_df.collect(),
        [build_expected_row(length) + totals for length in set(lengths)],
    )
    limits = [0, 1, 7, 33, 2048, 10**10]
    assert_same_rows(
        truncation_report(histogram_df, limits).collect(),
        [
            (
                n,
                sum(x > n for x in lengths),
                count_retained_tokens(n),
                sum(lengths) - count_retained_tokens(n),
            )
            for n in limits
        ],
    )
    assert_same_rows(
        length_quantiles(histogram_df, [0, 0.07, 0.5, 0.99, 1]).collect(),
        [
            (p / 100, lengths[max(math.ceil(p * len(lengths) / 100) - 1, 0)])
            for p in (0, 7, 50, 99, 100)
        ],
    )


def test_long_whitespace_counts_match_tokenizer_without_overflow(ranks, encode):
    counter = TokenCounter(ranks)
    for whitespace in (
        " " * (LONG_WHITESPACE_CHARS + 9),
        "\n" * (LONG_WHITESPACE_CHARS + 1),
        "\n  " * LONG_WHITESPACE_CHARS,
    ):
        for text in (f"a{whitespace}b", whitespace, f"{whitespace}\x1c{whitespace}'s"):
            assert counter.count(text) == len(encode(text))
    assert counter.count("a" + " " * 1_200_000 + "b") == 1_200_001


def test_handles_empty_input(spark, ranks):
    histogram_df = length_histogram(documents(spark, []), ranks)
    assert histogram_df.count() == 0
    assert tuple(truncation_report(histogram_df, [8]).first()) == (8, 0, 0, 0)
    assert length_quantiles(histogram_df, [0.5]).first().length is None
