"""Detect spelling variants: words at edit distance 1 from a much more frequent word.

Neighbours are found by scanning a sorted word list. Adjacent words share a prefix, and each row of
the edit-distance matrix depends only on the prefix, so it is computed once per range of words with
that prefix. The ranges come from the longest common prefix (LCP) array. Only a three-cell band
around the diagonal can stay within one edit, and a range is pruned once every cell exceeds that.

Each candidate list holds words of two consecutive lengths. A single edit leaves either the first or
the second half of a word unchanged, so a list that is too large for one task can be partitioned by
first half and by second half without losing any pairs. Oversized lists are split recursively.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import concat_ranges, slice_by_size
from caseloom.llm.frames import store
from caseloom.llm.vocabulary import count_words
from caseloom.llm.words import TokenizedTexts, byte_mask, concat_texts, split_at_offsets

ASCII_LETTERS = bytes(code for code in range(128) if chr(code).isalpha())
# UTF-8 lead byte of exactly the characters U+00C0 to U+00FF.
LATIN_1_LEAD_BYTE = 0xC3
LIST_WORDS = 1 << 14
# Lists of longer words are also split, which bounds their size in bytes and the matrix row count.
LIST_WIDTH = 64
# Number of prefix ranges per batch when computing the next matrix row.
RANGES_AT_ONCE = 1 << 16
# Distances greater than one edit are clamped to this value.
EDIT_DISTANCE_CAP = 2


def build_latin_vocabulary(
    documents: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and count ``n >= min_count``.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF, with A-Z lowercased. Every ``text`` is read in
    full, and duplicate rows are all counted. Null texts and empty input yield no words.
    """

    def extract_long_words(texts: pa.Array) -> pa.Array:
        data, offsets = concat_texts(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_lead_byte = byte_values == LATIN_1_LEAD_BYTE
        is_letter = (
            byte_mask(data, ASCII_LETTERS) | is_lead_byte | np.roll(is_lead_byte, 1)
        )
        words = TokenizedTexts(
            split_at_offsets(
                np.where(is_letter, byte_values, np.uint8(ord(" "))), offsets
            ),
            lower=True,
        )
        return words.take(np.flatnonzero(words.sizes >= min_length))

    counts = count_words(documents, extract_long_words).withColumn(
        "word", F.col("word").cast("string")
    )
    return counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_length))


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 2, list_words: int = LIST_WORDS
) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its canonical spelling.

    Two words are neighbours if they differ by exactly one code point insertion, deletion or
    substitution. A word's ``form`` is its most frequent neighbour, with ties broken by code-point
    order, provided that neighbour is at least ``min_ratio`` times as frequent; otherwise it is
    null. Its ``root`` is the last word in the chain of forms. Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` (the neighbour count) and ``form_n``. ``list_words`` affects only performance.

    Words may have any length and alphabet. Counts of duplicate words are summed. Null words and
    words without a positive count are dropped, and other columns are ignored. An empty vocabulary
    returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    word_counts = (
        vocabulary.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    )
    # The lowest rank is the preferred form, so candidate lists need no other word metadata.
    ordered = store(word_counts.filter("n > 0")).orderBy(F.desc("n"), "word")
    words = store(ordered.withColumn("rank", F.monotonically_increasing_id()))

    neighbour_stats = _build_candidate_lists(words, list_words).mapInArrow(
        _scan, "rank long, n_near long, best long"
    )
    neighbour_stats = neighbour_stats.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    rank_lookup = words.select("rank", "word", "n").toDF("best", "best_word", "best_n")
    has_form = F.col("best_n") >= F.col("n").cast("decimal(20, 0)") * min_ratio
    forms = (
        words.join(neighbour_stats, "rank", "left")
        .withColumn("best", F.coalesce("best", "rank"))
        .join(rank_lookup, "best")
        .select(
            "word",
            F.when(has_form, F.col("best_word")).alias("form"),
            F.when(~has_form, F.col("word")).alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        )
    )
    return _propagate_roots(store(forms))


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one tree level per iteration.

    Counts grow geometrically along a chain of forms, so the trees are shallow. The join key is
    ``form``, which only that word's direct neighbours can share, so skew stays bounded however many
    words have the same root.
    """
    current = forms
    levels = [forms.filter("root is not null")]
    while not (unresolved := current.filter("root is null").drop("root")).isEmpty():
        parent_roots = levels[-1].select(F.col("word").alias("form"), "root")
        current = store(
            unresolved.join(parent_roots, "form", "left").select(*forms.columns)
        )
        levels.append(current.filter("root is not null"))
    return reduce(DataFrame.union, levels)


def _build_candidate_lists(words: DataFrame, list_words: int) -> DataFrame:
    """Build lists of sorted ``members`` such that each neighbour pair belongs to exactly one list.

    A member's ``rest`` is the substring left after removing the prefix and suffix shared by the
    whole list, and has ``width`` or ``width + 1`` code points. A pair belongs to the list whose
    substrings contain its first mismatch. That mismatch may lie just past the end of the shorter
    substring only if the list is ``open_ended``.
    """
    length = F.length("word")
    members = words.select(
        "rank",
        F.col("word").alias("rest"),
        F.explode(F.array(length, length - 1)).alias("width"),
    ).withColumns({"list": F.col("width").cast("string"), "open_ended": F.lit(True)})
    group_keys = ["list", "width", "open_ended"]
    is_short = F.length("rest") == F.col("width")
    has_pairs = (F.count("*") > 1) & F.bool_or(is_short)
    # At width 1, the list size is bounded by the alphabet size plus its square.
    is_oversized = (F.count("*") > list_words) & (F.col("width") > 1) | (
        F.col("width") > LIST_WIDTH
    )

    within_limit = []
    while True:
        list_stats = members.groupBy(*group_keys).agg(
            is_oversized.alias("large"), has_pairs.alias("has_pairs")
        )
        oversized = store(list_stats.filter("large").select("list", "has_pairs"))
        if oversized.isEmpty():
            break
        flagged = store(members.join(oversized, "list", "left"))
        within_limit.append(flagged.filter("has_pairs is null").drop("has_pairs"))
        members = flagged.filter("has_pairs").select(
            "rank", F.inline(_split_member_halves())
        )
    sorted_members = F.sort_array(F.collect_list(F.struct("rest", "rank")))
    return (
        reduce(DataFrame.unionByName, within_limit, members)
        .groupBy(*group_keys)
        .agg(sorted_members.alias("members"), has_pairs.alias("has_pairs"))
        .filter("has_pairs")
        .select("width", "open_ended", "members")
    )


def _split_member_halves() -> Column:
    """Return a member's two sublist entries, keyed by the first and second half of its ``rest``."""
    rest = F.col("rest")
    prefix_width = F.shiftright("width", 1)
    suffix_width = F.col("width") - prefix_width

    def build_entry(side: str, shared_affix: Column, **fields: Column) -> Column:
        fields["list"] = F.concat("list", F.lit(side), shared_affix)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    without_suffix = F.left(rest, F.length(rest) - suffix_width)
    without_prefix = F.substr(rest, prefix_width + 1)
    return F.array(
        build_entry(
            "<",
            F.left(rest, prefix_width),
            rest=without_prefix,
            width=suffix_width,
            open_ended=F.col("open_ended"),
        ),
        build_entry(
            ">",
            F.right(rest, suffix_width),
            rest=without_suffix,
            width=prefix_width,
            open_ended=F.lit(False),
        ),
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour rank of members with neighbours in the list."""
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths).tolist():
            same_width = batch.filter(widths == width)
            for chunk in slice_by_size(
                same_width["members"].value_lengths().to_numpy(), LIST_WORDS
            ):
                yield _count_neighbours(same_width[chunk], width)


def _count_neighbours(candidate_lists: pa.RecordBatch, width: int) -> pa.RecordBatch:
    members = candidate_lists["members"].flatten()
    list_sizes = candidate_lists["members"].value_lengths().to_numpy()
    words = SortedWords(members.field("rest"), list_sizes, width)
    ranks = members.field("rank").to_numpy()
    open_ended = np.repeat(
        candidate_lists["open_ended"].to_numpy(zero_copy_only=False), list_sizes
    )
    n_near = np.zeros(len(ranks), np.int64)
    best_ranks = np.full(len(ranks), np.iinfo(np.int64).max)
    for queries, matches in words.near_pairs():
        has_mismatch = (
            words.letters[queries, :width] != words.letters[matches, :width]
        ).any(axis=1)
        # Equal-length pairs are found in both directions, so count only one of them.
        keep = (has_mismatch | open_ended[queries]) & (
            words.is_long[matches] | (queries < matches)
        )
        for src, dst in (
            (queries[keep], matches[keep]),
            (matches[keep], queries[keep]),
        ):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_ranks, src, ranks[dst])
    return pa.record_batch(
        {"rank": ranks, "n_near": n_near, "best": best_ranks}
    ).filter(n_near > 0)


class SortedWords:
    """Concatenated sorted lists of distinct words with ``width`` or ``width + 1`` code points.

    ``letters`` has one row of code points per word, padded with -1. ``lcp`` holds the length of
    each word's longest common prefix with the previous word. ``rows_computed`` counts the
    edit-distance matrix rows computed so far.
    """

    def __init__(self, words: pa.Array, list_sizes: np.ndarray, width: int):
        texts = words.to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.width = width
        self.is_long = lengths > width
        self.rows_computed = 0
        self.letters = np.full((len(texts), width + 2), -1, np.int32)
        char_mask = np.arange(width + 2) < lengths[:, None]
        self.letters[char_mask] = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.int32
        )

        list_starts = np.cumsum(list_sizes) - list_sizes
        self.lcp = np.append(0, (self.letters[1:] != self.letters[:-1]).argmax(axis=1))
        self.lcp[list_starts] = -1
        self._list_of = np.repeat(np.arange(len(list_starts)), list_sizes)
        # For each depth, store the start index of every range sharing a prefix of that length, and
        # the offsets of its child ranges at the next depth.
        self._begins = [np.flatnonzero(self.lcp < depth) for depth in range(width + 2)]
        self._parts = [
            np.searchsorted(child_starts, np.append(parent_starts, len(texts)))
            for parent_starts, child_starts in zip(self._begins, self._begins[1:])
        ]

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs matching each shorter word to its neighbours in its list.

        The scan is vectorised across queries. A band holds the edit distances between a range's
        prefix and the query's prefixes of length ``depth - 1``, ``depth`` and ``depth + 1``.
        """
        queries = np.flatnonzero(~self.is_long)
        bands = np.repeat(
            np.array([[EDIT_DISTANCE_CAP], [0], [1]], np.int8), len(queries), axis=1
        )
        stack = [(0, queries, self._list_of[queries], bands)]
        while stack:
            depth, queries, range_ids, bands = stack.pop()
            if depth >= self.width:
                candidates = self._begins[depth][range_ids]
                is_word_end = self.is_long[candidates] == (depth > self.width)
                is_match = is_word_end & (bands[self.width + 1 - depth] == 1)
                yield queries[is_match], candidates[is_match]
                if depth > self.width:
                    continue
            child_offsets = self._parts[depth][range_ids]
            child_counts = self._parts[depth][range_ids + 1] - child_offsets
            for chunk in slice_by_size(child_counts, RANGES_AT_ONCE):
                child_queries = np.repeat(queries[chunk], child_counts[chunk])
                child_ranges = concat_ranges(child_offsets[chunk], child_counts[chunk])
                letters = self.letters[self._begins[depth + 1][child_ranges], depth]
                prev_bands = np.repeat(bands[:, chunk], child_counts[chunk], axis=1)
                next_bands = self._next_band(prev_bands, child_queries, letters, depth)
                active = np.flatnonzero(
                    (next_bands.min(axis=0) < EDIT_DISTANCE_CAP) & (letters >= 0)
                )
                stack.append(
                    (
                        depth + 1,
                        child_queries[active],
                        child_ranges[active],
                        next_bands[:, active],
                    )
                )

    def _next_band(
        self,
        prev_bands: np.ndarray,
        queries: np.ndarray,
        letters: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Compute the edit-distance bands after extending each range's prefix by one letter."""
        self.rows_computed += len(queries)
        # At depth 0 the first cell wraps around to the row's trailing padding, which never matches.
        substitution_costs = [
            self.letters[queries, depth + cell - 1] != letters for cell in range(3)
        ]
        next_bands = prev_bands + np.stack(substitution_costs)
        next_bands[:2] = np.minimum(next_bands[:2], prev_bands[1:] + 1)
        for cell in (1, 2):
            next_bands[cell] = np.minimum(next_bands[cell], next_bands[cell - 1] + 1)
        return np.minimum(next_bands, EDIT_DISTANCE_CAP)
