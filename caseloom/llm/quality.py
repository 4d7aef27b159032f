"""Quality filtering: heuristic rules first, then an isolation forest on the rule statistics.

Random splits isolate an outlier in few steps and a typical document in many, so the mean path
length over a forest ranks documents without a rule for each kind of low-quality text (Liu, Ting
and Zhou, "Isolation forest", 2008). Labelled rows are only used to tune the score threshold.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import (
    changes,
    run_end_mask,
    broadcast_model,
    to_struct_array,
    make_text_udf,
)
from caseloom.llm.frames import store, with_struct_fields
from caseloom.llm.near_copies import select_representatives, with_dedup_signatures
from caseloom.llm.sampling import hash_sample
from caseloom.llm.words import (
    TokenizedTexts,
    byte_mask,
    coverage_mask,
    mix64,
    split_at_offsets,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
UPPERCASE_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
PUNCTUATION = bytes(code for code in range(0x21, 0x7F) if not chr(code).isalnum())
# Every other UTF-8 byte starts a code point.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_punctuation",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Number of score bins between 0 and 1 used for the threshold search.
SCORE_BINS = 1000
# Conventional anomaly score cutoff, used when the labels cannot determine a threshold.
DEFAULT_ANOMALY_THRESHOLD = 0.6


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts used by the rules and the forest, ``base_failed``, and dedup signatures.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters in ``#*$%&|<>``, ``n_capitals`` A-Z and ``n_punctuation`` all
    ASCII punctuation. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in any three-word window that occurs
    more than once in the text. A text fails if it has under 50 words or over half are repeated.

    Rows are processed independently. A null or empty text has all counts zero and fails. Empty
    input returns an empty DataFrame.
    """
    statistics_udf = make_text_udf(
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_COLUMNS),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return with_struct_fields(
        with_dedup_signatures(documents), statistics_udf("text")
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)


def classify_quality(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``anomaly_score`` (0 to 1) and ``kept`` to the output of ``compute_rule_statistics``.

    A row is kept if it passes the heuristic rules and scores below the threshold. Each tree is
    fitted on ``rows_per_tree`` passing rows, sampled by hash. The threshold minimizes
    misclassifications over all passing rows that ``labels`` (``doc_id``, ``quality``) marks as
    good (1) or bad (0). In both steps, a cluster of exact or near duplicates counts once, so heavily
    duplicated spam does not look typical. ``statistics`` is read more than once, so materialize it
    first.

    The score is null for rows that fail the rules. Null and unmatched labels are ignored, and
    conflicting labels resolve to bad. Unless both classes are present, the threshold is 0.6.
    Rows with equal statistics get equal scores; if all are equal, the score is 0.5. Empty input
    returns an empty DataFrame.
    """
    is_good = F.min(F.col("quality").cast("int") == 1)
    passing_df = (
        statistics.filter("not base_failed")
        .select("doc_id", "digest", "bands", _ratio_features().alias("shares"))
        .join(labels.groupBy("doc_id").agg(is_good.alias("good")), "doc_id", "left")
    )
    representatives_df = select_representatives(
        passing_df, F.col("good").isNull().alias("unlabelled"), F.col("good")
    )
    features_df = passing_df.select("digest", "shares").distinct()
    deduplicated_df = store(
        features_df.join(representatives_df, "digest").select(
            "digest", "shares", "good"
        )
    )
    sample = hash_sample(
        deduplicated_df, num_trees * rows_per_tree, "digest", seed=seed
    ).toArrow()
    forest = fit_isolation_forest(
        _to_matrix(sample["shares"].combine_chunks()), num_trees, rows_per_tree, seed
    )

    broadcast_forest = broadcast_model(statistics.sparkSession, forest)
    score_udf = F.arrow_udf(
        lambda rows: pa.array(broadcast_forest.value.scores(_to_matrix(rows))), "double"
    )
    scored_df = statistics.withColumn(
        "anomaly_score", F.when(~F.col("base_failed"), score_udf(_ratio_features()))
    )

    histogram_df = (
        deduplicated_df.filter("good is not null")
        .groupBy(F.floor(score_udf("shares") * SCORE_BINS))
        .agg(F.count_if("good"), F.count_if(~F.col("good")))
    )
    score_bin = F.floor(F.col("anomaly_score") * SCORE_BINS)
    return scored_df.withColumn(
        "kept",
        F.coalesce(
            score_bin < _select_threshold_bin(histogram_df.collect()), F.lit(False)
        ),
    )


class IsolationForest(NamedTuple):
    """Full binary trees as arrays indexed by tree and node; node n has children 2n and 2n + 1.

    Below a leaf, all rows go left. ``lengths`` holds the path length of each last-level node,
    normalized by the expected path length in a random tree.
    """

    features: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total_length = np.zeros(len(rows))
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for features, splits, lengths in zip(*self):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(len(lengths).bit_length() - 1):
                nodes = 2 * nodes + (
                    rows.take(row_offsets + features[nodes]) > splits[nodes]
                )
            total_length += lengths[nodes - len(lengths)]
        return 2 ** -(total_length / len(self.lengths))


def fit_isolation_forest(
    sample: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree with random splits on non-constant features, up to the height limit."""
    rng = np.random.default_rng(seed)
    subsample_size = min(rows_per_tree, len(sample))
    height = math.ceil(math.log2(max(subsample_size, 1)))
    shape = (num_trees, 1 << height)
    forest = IsolationForest(
        np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape)
    )
    if subsample_size < 2:
        return forest
    for features, splits, lengths in zip(*forest):
        stack = [(1, 0, sample[rng.choice(len(sample), subsample_size, replace=False)])]
        while stack:
            node, depth, rows = stack.pop()
            mins, maxs = rows.min(axis=0), rows.max(axis=0)
            if depth == height or not len(splittable := np.flatnonzero(mins < maxs)):
                leaf = (node << (height - depth)) - len(lengths)
                lengths[leaf] = (
                    depth + _average_path_length(len(rows))
                ) / _average_path_length(subsample_size)
                continue
            feature = features[node] = splittable[rng.integers(len(splittable))]
            low, high = mins[feature], maxs[feature]
            splits[node] = min(rng.uniform(low, high), np.nextafter(high, low))
            is_right = rows[:, feature] > splits[node]
            stack += [
                (2 * node, depth + 1, rows[~is_right]),
                (2 * node + 1, depth + 1, rows[is_right]),
            ]
    return forest


def _average_path_length(num_rows: int) -> float:
    """Return the mean path length to a leaf in a random binary tree of ``num_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, num_rows + 1))


def _ratio_features() -> Column:
    """Build the feature vector, using only ratios so that length alone is not anomalous.

    The forest treats anything rare as an anomaly, and duplicate lines are rare but harmless. Their
    ratio is therefore floored at the repeat ratio that the heuristic rule allows for words.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return F.array(
        ratio("word_chars", "n_words"),
        ratio("n_symbols", "word_chars"),
        ratio("n_capitals", "word_chars"),
        ratio("n_punctuation", "word_chars"),
        F.greatest(ratio("n_dup_lines", "n_lines"), F.lit(MAX_REPEAT_PERCENT / 100)),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 1)


def _select_threshold_bin(histogram: list[tuple[int, int, int]]) -> int:
    """Return the lowest score bin to reject: the median of the cutoffs with the fewest errors."""
    good_counts, bad_counts = np.zeros((2, SCORE_BINS + 2), np.int64)
    for score_bin, n_good, n_bad in histogram:
        good_counts[score_bin + 1], bad_counts[score_bin + 1] = n_good, n_bad
    if not good_counts.any() or not bad_counts.any():
        return round(DEFAULT_ANOMALY_THRESHOLD * SCORE_BINS)
    relative_errors = np.cumsum(bad_counts) - np.cumsum(good_counts)
    best_bins = np.flatnonzero(relative_errors == relative_errors.min())
    return int(best_bins[len(best_bins) // 2])


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        positions = np.flatnonzero(byte_mask(words.data, byte_values))
        return np.diff(np.searchsorted(positions, words.bounds))

    line_offsets = np.append(0, np.flatnonzero(byte_mask(words.data, b"\n")) + 1)
    first_words = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(first_words))
    line_ids = (
        split_at_offsets(words.data, line_offsets)
        .take(nonblank_lines)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_indices = words.owner[first_words[nonblank_lines]]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct_lines = np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )

    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes ^= mix64(np.arange(len(texts), dtype=np.uint64))[words.owner[window_starts]]
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    repeat_starts = window_starts[order[~(is_run_start & run_end_mask(is_run_start))]]
    is_repeated = coverage_mask(
        len(words), repeat_starts, repeat_starts + REPEAT_WINDOW
    )

    return to_struct_array(
        n_words=words.counts,
        word_chars=words.per_text(words.sizes).astype(np.int64)
        - count_bytes(CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_capitals=count_bytes(UPPERCASE_LETTERS),
        n_punctuation=count_bytes(PUNCTUATION),
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=words.per_text(is_repeated).astype(np.int64),
    )
