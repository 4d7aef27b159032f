"""Score documents with a unigram language model over an existing subword vocabulary.

The model generates a text as independent pieces followed by an end-of-text token. A text's
probability is summed over all its segmentations rather than taken from the best one. Pieces never
cross a word boundary, so the sum factorizes into one small lattice per word. The vocabulary and
its scores are inputs; the scores can be adapted to the training texts by expectation maximisation
(EM), but no piece is added or removed.

The baseline is a word model with add-one smoothing, trained on the same texts. Frequent words are
broadcast and the long tail is joined, so neither a large vocabulary nor a skewed join key
overloads a single task.
"""

import copy
import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    changes,
    to_list_array,
    broadcast_model,
    to_struct_array,
    iter_text_blocks,
    make_text_udf,
)
from caseloom.llm.frames import store
from caseloom.llm.lattice import Lattice
from caseloom.llm.vocabulary import count_words
from caseloom.llm.words import TokenizedTexts

# A frequent word makes up at least 1 / FREQUENT_WORDS of all tokens, which caps their number.
FREQUENT_WORDS = 1 << 21
FREQUENT_WORD_BYTES = 32
# Weight of the initial piece scores as a prior, in pseudo-counts of training pieces.
PRIOR_PIECES = 10_000


class LanguageModel(NamedTuple):
    """Subword lattice plus the training texts' ``word_counts`` (``word``, ``n``) and totals."""

    lattice: Lattice
    end_probability: float
    word_counts: DataFrame
    n_words: int
    n_distinct: int
    n_texts: int


class FrequentWords(NamedTuple):
    words: pa.Array
    counts: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    documents: DataFrame, piece_scores: Mapping[bytes, float], passes: int = 1
) -> LanguageModel:
    """Count the words in ``documents`` and adapt ``piece_scores`` over ``passes`` EM iterations.

    ``piece_scores`` are natural log-probabilities covering every byte, as returned by
    ``read_piece_scores``. With zero passes or no text, they are used as is. Null texts are treated
    as empty, and duplicate rows are each counted.
    """
    counts = store(
        count_words(documents, lambda texts: TokenizedTexts(texts, lower=True).take())
    )
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    n_texts = documents.count()
    lattice = Lattice(piece_scores)

    prior = PRIOR_PIECES * np.exp(lattice.weights)
    n_pieces = n_words
    for _ in range(passes):
        piece_counts = _expected_piece_counts(counts, lattice)
        lattice = copy.copy(lattice)
        with np.errstate(divide="ignore"):
            lattice.weights = np.log(
                (piece_counts + prior) / (piece_counts + prior).sum()
            )
        n_pieces = piece_counts.sum()
    # Reserve probability mass for the end-of-text token so that all text probabilities sum to one.
    end_probability = (n_texts + 1) / (n_pieces + n_texts + 2)
    lattice.weights = lattice.weights + math.log1p(-end_probability)
    return LanguageModel(lattice, end_probability, counts, n_words, n_distinct, n_texts)


def score_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text after lowercasing A-Z and splitting on ASCII whitespace.

    Returns one row per input row, with ``doc_id`` and:

    ``n_tokens``, ``n_known``
        The number of words plus one end-of-text token, and how many of those occur in training.
    ``train_tokens``
        The total number of training tokens, N.
    ``base_score``
        The sum of log10((c + 1) / (N + V + 1)) over the text's tokens, where c is the token's
        training count and V is the number of distinct training tokens.
    ``score``, ``perplexity``
        The log10 of the text's marginal probability, and the per-token perplexity.

    Rows are scored independently, regardless of id. A null or empty text consists of only the
    end-of-text token. Empty input returns no rows.
    """
    threshold = max(math.ceil(model.n_words / FREQUENT_WORDS), 1)
    is_frequent = (F.col("n") >= threshold) & (F.length("word") <= FREQUENT_WORD_BYTES)
    table = model.word_counts.filter(is_frequent).toArrow()
    words = table["word"].combine_chunks()
    frequent = FrequentWords(
        words, table["n"].to_numpy(), model.lattice.log_probabilities(words)
    )
    model_broadcast = broadcast_model(documents.sparkSession, (model.lattice, frequent))

    score_udf = make_text_udf(
        partial(_score_texts, model_broadcast),
        "n_words long, n_known long, log_counts double, log_probability double,"
        " rare array<struct<word: binary, times: int>>",
        LARGE_BLOCK_BYTES,
    )
    scored_df = store(
        documents.select("doc_id", score_udf("text").alias("found")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    rare_stats_df = (
        scored_df.select("row", F.inline("rare"))
        .join(model.word_counts.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log_counts"),
        )
    )

    end_known = int(model.n_texts > 0)
    train_tokens = model.n_words + model.n_texts
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_counts += math.log10(model.n_texts + 1)
    log_total = math.log10(train_tokens + model.n_distinct + end_known + 1)
    score = F.col("log_probability") / math.log(10) + math.log10(model.end_probability)
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + end_known).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _expected_piece_counts(counts: DataFrame, lattice: Lattice) -> np.ndarray:
    lattice_bc = broadcast_model(counts.sparkSession, lattice)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(lattice_bc.value.weights))
        for block in iter_text_blocks(batches, "word", LARGE_BLOCK_BYTES):
            expected += lattice_bc.value.expected_uses(
                block["word"], block["n"].to_numpy()
            )
        yield pa.record_batch(
            {"node": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    sums = (
        counts.mapInArrow(e_step, "node long, uses double")
        .groupBy("node")
        .sum("uses")
        .toArrow()
    )
    lattice_bc.unpersist()
    piece_counts = np.zeros(len(lattice.weights))
    piece_counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return piece_counts


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Return each text's lattice score, frequent-word baseline totals and rare-word counts."""
    (lattice, frequent), words = shared.value, TokenizedTexts(texts, lower=True)
    encoded = words.take().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    frequent_idx = pc.index_in(distinct, frequent.words).fill_null(-1).to_numpy()
    is_rare = frequent_idx < 0

    counts, log_probabilities = np.zeros((2, len(distinct)))
    counts[~is_rare] = frequent.counts[frequent_idx[~is_rare]]
    log_probabilities[~is_rare] = frequent.log_probabilities[frequent_idx[~is_rare]]
    log_probabilities[is_rare] = lattice.log_probabilities(distinct.filter(is_rare))

    pairs = np.sort((words.owner << 32 | codes)[is_rare[codes]])
    run_starts = np.flatnonzero(changes(pairs))
    run_lengths = np.diff(run_starts, append=len(pairs))
    rare = to_struct_array(
        word=distinct.take(pairs[run_starts] & 0xFFFFFFFF), times=run_lengths
    )
    return to_struct_array(
        n_words=words.counts,
        n_known=words.per_text(~is_rare[codes]).astype(np.int64),
        log_counts=words.per_text(np.log10(counts + 1)[codes]),
        log_probability=words.per_text(log_probabilities[codes]),
        rare=to_list_array(rare, pairs[run_starts] >> 32, len(texts)),
    )
