"""Exact corpus token statistics, computed from a histogram of document token counts.

The corpus is tokenized once. Since k distinct lengths require at least k * (k - 1) / 2 tokens, the
histogram has at most about sqrt(2 * total_tokens) rows. Totals, quantiles and truncation statistics
are all derived from its suffix sums, without rescanning the text.
"""

import base64
import re
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.blocks import broadcast_model, iter_text_blocks

# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead overflows the regex engine's stack on whitespace runs far beyond this.
LONG_WHITESPACE_CHARS = 1 << 16
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{LONG_WHITESPACE_CHARS},}}(?![\S\x1c-\x1f]))"
)


def read_merge_ranks(rank_file: str) -> dict[bytes, int]:
    """Read the BPE merge ranks from a ``.tiktoken`` vocabulary file."""
    pairs = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def length_histogram(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return one row per distinct document ``length``, in tokens, with these columns:

    ``n_docs``
        Number of documents of exactly this length.
    ``docs_at_least``, ``tokens_at_least``
        Document and token counts for documents of at least this length.
    ``truncated_tokens``
        Corpus token count if every document is truncated to this length.
    ``quantile``
        Fraction of documents of at most this length.
    ``total_docs``, ``total_tokens``
        Document and token counts for the whole corpus.

    Only ``text`` is read. No special tokens are added, and any that appear in a text are encoded as
    ordinary text. Null and empty texts have length 0, duplicate rows are all counted, and empty
    input returns no rows.
    """
    broadcast_ranks = broadcast_model(documents.sparkSession, dict(ranks))

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for block in iter_text_blocks(batches):
            counter = counter or TokenCounter(broadcast_ranks.value)
            lengths = [counter.count(text or "") for text in block["text"].to_pylist()]
            yield pa.record_batch(
                list(np.unique(lengths, return_counts=True)), ["length", "n"]
            )

    partial_counts = documents.select("text").mapInArrow(
        count_lengths, "length long, n long"
    )
    length, n_docs = F.col("length"), F.col("n_docs")
    suffix_window = Window.orderBy(length.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    docs_at_least, tokens_at_least = (
        F.sum(x).over(suffix_window) for x in (n_docs, n_docs * length)
    )
    total_docs, total_tokens = (
        F.sum(x).over(full_window) for x in (n_docs, n_docs * length)
    )
    return (
        partial_counts.groupBy("length")
        .agg(F.sum("n").alias("n_docs"))
        .select(
            "length",
            "n_docs",
            docs_at_least.alias("docs_at_least"),
            tokens_at_least.alias("tokens_at_least"),
            (total_tokens - tokens_at_least + length * docs_at_least).alias(
                "truncated_tokens"
            ),
            ((total_docs - docs_at_least + n_docs) / total_docs).alias("quantile"),
            total_docs.alias("total_docs"),
            total_tokens.alias("total_tokens"),
        )
    )


def truncation_report(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` for each context ``limit``.

    Each row is computed from the suffix sums at the smallest length above the limit. An empty
    histogram yields zeros.
    """

    def build_limit_stats(limit: int) -> Column:
        long_docs, long_doc_tokens = (
            F.coalesce(F.max(F.when(F.col("length") > limit, F.col(name))), F.lit(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        lost_tokens = long_doc_tokens - limit * long_docs
        return F.struct(
            F.lit(limit).cast("long").alias("limit"),
            long_docs.alias("truncated_docs"),
            (F.coalesce(F.max("total_tokens"), F.lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(F.array(*map(build_limit_stats, limits)).alias("all")).select(
        F.inline("all")
    )


def length_quantiles(histogram: DataFrame, probabilities: Iterable[float]) -> DataFrame:
    """Return the exact ``length`` quantile for each probability, reported in the ``share`` column.

    The quantile is the smallest length that covers at least that fraction of the documents. It is
    null if the histogram is empty.
    """

    def build_quantile(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(10**6)
        cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
        reaches_quantile = (
            cumulative_docs * fraction.denominator
            >= F.col("total_docs") * fraction.numerator
        )
        length = F.min(F.when(reaches_quantile, F.col("length")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("length")
        )

    return histogram.agg(
        F.array(*map(build_quantile, probabilities)).alias("all")
    ).select(F.inline("all"))


class TokenCounter:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._gaps = ranks, None
        self._words = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        if len(text) < LONG_WHITESPACE_CHARS:
            return len(self._words.encode_ordinary(text))
        # Split out long whitespace runs exactly as SPLIT_PATTERN would; encode each as one piece.
        parts = LONG_WHITESPACE_PATTERN.split(text)
        if len(parts) > 1 and not self._gaps:
            self._gaps = self._encoding(r"\s+")
        whitespace_tokens = sum(
            len(self._gaps.encode_ordinary(part)) for part in parts[1::2]
        )
        return whitespace_tokens + sum(
            len(self._words.encode_ordinary(part)) for part in parts[::2]
        )
