"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document span that meets the containment threshold must contain one of the first few shingles (the
prefix), so only those are indexed and joined with the document shingles. Each match determines a
candidate position for the window. Candidates are pruned if the document is too short or the window
would be out of bounds; the rest are verified by computing exact containment on the words.

One pass over the corpus counts the shingles of the whole benchmark, prefiltered by a Bloom filter.
The benchmark is split into size-bounded shards, and the first is broadcast and joined with the
documents without a shuffle. If there are more shards, one extra pass extracts the words around each
of their prefix matches, and those shards are joined with these excerpts instead of the full corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import (
    SPANS_TYPE,
    changes,
    flatten_spans,
    to_list_array,
    lookup_sorted,
    concat_ranges,
    broadcast_model,
    slice_by_size,
    to_struct_array,
    iter_text_blocks,
    make_text_udf,
)
from caseloom.llm.frames import (
    temp_column_name,
    store,
    text_digest,
    with_struct_fields,
    left_join_lookup,
)
from caseloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts, coverage_mask, mix64

SHARD_BYTES = 8 << 20
# Once a filter hits this cap its false positive rate rises, which affects runtime but not results.
MAX_FILTER_BYTES = 64 << 20
BLOOM_FILTER_PROBES = 3
# Number of candidates a task verifies per batch.
CANDIDATE_BATCH_SIZE = 1 << 16
CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a window of a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window`` consecutive words of an item,
    or the whole item if it is shorter. A window matches where at least a ``containment`` fraction
    of its shingles appear in the document at the same offsets; 1 requires an exact match.

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``hit_spans`` (their word offsets),
    ``item_ids`` (distinct, sorted as strings) and ``contaminated``.

    Rows are evaluated independently, regardless of id. A null or empty document has no words and is
    clean, and a null or empty item matches nothing. An item with a null id still flags documents
    but is omitted from ``item_ids``. Duplicate items count once. An empty benchmark leaves all
    documents clean, and empty input produces empty output.
    """
    if window < 1 or shingle < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be positive, and containment in (0, 1]"
        )
    spark, texts_df, shingle = (
        documents.sparkSession,
        documents.select("text"),
        min(shingle, window),
    )
    shards, total_bytes = _shard_benchmark(benchmark, shard_bytes)

    def build_window_index(shard_df: DataFrame) -> BenchmarkWindowIndex:
        return BenchmarkWindowIndex(shard_df.toArrow(), window, shingle)

    def build_prefix_index(shard_df: DataFrame) -> PrefixIndex:
        windows = build_window_index(shard_df)
        return PrefixIndex(
            windows, _get_shingle_frequencies(counts_df, windows.shingles), containment
        )

    counts_df = _count_shingles(
        texts_df,
        ShingleBloomFilter(
            (build_window_index(s).shingles for s in shards), total_bytes
        ),
    )
    annotated_df = documents.withColumns(
        {
            "hit_spans": F.lit(None).cast(SPANS_TYPE),
            "item_ids": F.lit(None).cast("array<string>"),
        }
    )
    if extra_shards := shards[1:]:
        # Build each index twice so that the driver only holds one in memory at a time.
        prefix_filter = ShingleBloomFilter(
            (build_prefix_index(shard).prefixes for shard in extra_shards), total_bytes
        )
        hits_df = _find_hits_in_excerpts(
            _extract_excerpts(texts_df, prefix_filter, window),
            map(build_prefix_index, extra_shards),
        )
        annotated_df = left_join_lookup(documents, hits_df, digest=_wide_text_digest())

    probe_udf = make_text_udf(
        partial(_probe_index, broadcast_model(spark, build_prefix_index(shards[0]))),
        CONTAMINATION_SCHEMA,
    )
    prior_ids_col = temp_column_name()
    return (
        with_struct_fields(
            annotated_df.withColumnRenamed("item_ids", prior_ids_col),
            probe_udf("text", "hit_spans"),
        )
        .withColumn(
            "item_ids", F.array_union(F.coalesce(prior_ids_col, "item_ids"), "item_ids")
        )
        .withColumns(
            {"item_ids": F.array_sort("item_ids"), "contaminated": F.col("n_hit") > 0}
        )
        .drop(prior_ids_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with their original columns."""
    row_col = temp_column_name()
    packed_df = documents.select(F.struct("*").alias(row_col), "text")
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter("not contaminated").select(f"{row_col}.*")


def _shard_benchmark(
    benchmark: DataFrame, shard_bytes: int
) -> tuple[list[DataFrame], int]:
    """Deduplicate and hash-partition the items, returning the shards and their total bytes.

    A shard can exceed ``shard_bytes`` only if it contains a single item.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text is not null"
    )
    size_bytes = F.sum(
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 8
    )
    items_df, num_shards = store(items_df.distinct()), 1
    while True:
        shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)).alias(
            "shard"
        )
        shard_stats = (
            items_df.groupBy(shard_key)
            .agg(size_bytes.alias("bytes"), F.count("*").alias("n"))
            .collect()
        )
        if all(row.bytes <= shard_bytes or row.n == 1 for row in shard_stats):
            break
        num_shards *= 2
    shard_ids = sorted(row.shard for row in shard_stats) or [0]
    return [items_df.filter(shard_key == shard_id) for shard_id in shard_ids], sum(
        row.bytes for row in shard_stats
    )


def _wide_text_digest() -> Column:
    return F.array(text_digest(), F.xxhash64(F.lit(1), "text"))


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)


class ShingleSet:
    """Sorted shingle hashes, with a bitmap of their leading bits to reject most misses early."""

    def __init__(self, hashes: np.ndarray, lengths: list[int]):
        self.hashes, self.lengths = hashes, lengths
        self._shift = np.uint64(60 - len(hashes).bit_length())
        self._seen = np.zeros(1 << (64 - int(self._shift)), bool)
        self._seen[hashes >> self._shift] = True

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and shingle id of every match."""
        matches = [np.empty((2, 0), np.int64)]
        for length in self.lengths:
            starts, hashes = words.windows(length)
            candidates = np.flatnonzero(
                self._seen[(hashes >> self._shift).view(np.int64)]
            )
            found, shingle_ids = lookup_sorted(self.hashes, hashes[candidates])
            matches.append(np.stack([starts[candidates[found]], shingle_ids]))
        return tuple(np.hstack(matches))


class ShingleBloomFilter:
    """A Bloom filter of about ``size`` bytes over the union of the given shingle sets."""

    def __init__(self, shingle_sets: Iterable[ShingleSet], size: int):
        log2_size = min(max(size, 8), MAX_FILTER_BYTES).bit_length() - 1
        self._bits = np.zeros(1 << log2_size, np.uint8)
        self._shift = np.uint64(61 - log2_size)
        self.lengths = set()
        for shingle_set in shingle_sets:
            self.lengths.update(shingle_set.lengths)
            hashes = shingle_set.hashes
            for _ in range(BLOOM_FILTER_PROBES):
                np.bitwise_or.at(self._bits, *self._places(hashes))
                hashes = mix64(hashes)

    def find(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start word indices and hashes of shingles that pass, per shingle length."""
        for length in self.lengths:
            starts, hashes = words.windows(length)
            probes = hashes
            for _ in range(BLOOM_FILTER_PROBES):
                byte_indices, masks = self._places(probes)
                passing = np.flatnonzero(self._bits[byte_indices] & masks)
                starts = starts[passing]
                hashes = hashes[passing]
                probes = mix64(probes[passing])
            yield starts, hashes

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices.astype(np.uint8) & 7)


class BenchmarkWindowIndex:
    """The distinct windows of benchmark items, each with its shingles and source item ids."""

    def __init__(self, items: pa.Table, window: int, shingle: int):
        words = _words(items["text"].combine_chunks())
        remaining = words.remaining()
        is_window_start = remaining >= window
        is_window_start[words.first[:-1][words.counts > 0]] = True
        window_starts = np.flatnonzero(is_window_start)
        lengths = np.minimum(remaining[window_starts], window)
        codes = (
            pa.array(words.phrases(window_starts, lengths), pa.binary())
            .dictionary_encode()
            .indices
        )
        order = np.argsort(codes.to_numpy(), kind="stable")
        is_group_start = changes(codes.to_numpy()[order])
        item_ids = (
            items["item_id"].combine_chunks().take(words.owner[window_starts[order]])
        )

        self.window = window
        self.shingle = shingle
        self.words = words.take()
        self.item_ids = to_list_array(
            item_ids, np.cumsum(is_group_start) - 1, is_group_start.sum()
        )
        self.firsts = window_starts[order[is_group_start]]
        self.lengths = lengths[order[is_group_start]]
        self.shingle_counts = np.maximum(self.lengths - shingle + 1, 1)

        # A window shorter than a shingle spans a whole item and is treated as a single shingle.
        shingle_lengths = np.unique(np.minimum(self.lengths, shingle)).tolist()
        hash_by_position = np.zeros(len(words), np.uint64)
        for length in shingle_lengths:
            starts, hashes = words.windows(length)
            hash_by_position[starts] = hashes
        self.shingles = ShingleSet(np.unique(hash_by_position), shingle_lengths)
        self.shingle_at = np.searchsorted(
            self.shingles.hashes, hash_by_position
        ).astype(np.int32)


def _count_shingles(texts_df: DataFrame, bloom_filter: ShingleBloomFilter) -> DataFrame:
    """Count the corpus occurrences of each ``shingle`` that passes the Bloom filter."""
    filter_broadcast = broadcast_model(texts_df.sparkSession, bloom_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for _, hashes in filter_broadcast.value.find(_words(block["text"])):
                hash_counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(list(hash_counts), names=["shingle", "n"])

    partial_counts_df = texts_df.mapInArrow(count_partition, "shingle long, n long")
    counts_df = store(partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n")))
    filter_broadcast.unpersist()
    return counts_df


def _get_shingle_frequencies(counts_df: DataFrame, shingles: ShingleSet) -> np.ndarray:
    """Return the corpus frequency of each shingle in one shard."""
    hashes = pa.table({"shingle": shingles.hashes.view(np.int64)})
    shingles_df = F.broadcast(
        counts_df.sparkSession.createDataFrame(hashes, "shingle long")
    )
    matched_hashes, counts = (
        counts_df.join(shingles_df, "shingle", "left_semi").toArrow().columns
    )
    shingle_ids = np.searchsorted(
        shingles.hashes, matched_hashes.to_numpy().view(np.uint64)
    )
    return np.bincount(shingle_ids, counts.to_numpy(), len(shingles.hashes)).astype(
        np.int64
    )


def _extract_excerpts(
    texts_df: DataFrame, prefix_filter: ShingleBloomFilter, window: int
) -> DataFrame:
    """Return the ``start`` and ``text`` of each span a window could cover around a prefix match."""
    filter_broadcast = broadcast_model(texts_df.sparkSession, prefix_filter)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = _words(block["text"])
            excerpt_mask = np.zeros(len(words), bool)
            for match_starts, _ in filter_broadcast.value.find(words):
                positions = words.position(match_starts)
                doc_indices = words.owner[match_starts]
                excerpt_mask |= words.covered_by(
                    np.maximum(positions - window + 1, 0),
                    positions + window,
                    doc_indices,
                )
            starts, ends, doc_indices = flatten_spans(words.spans_of(excerpt_mask))
            phrases = words.phrases(words.first[doc_indices] + starts, ends - starts)
            digests = block["digest"].take(doc_indices)
            excerpts = pa.array(phrases, pa.string())
            yield pa.record_batch(
                {"digest": digests, "start": starts, "text": excerpts}
            )

    keyed_df = texts_df.select(_wide_text_digest().alias("digest"), "text")
    return store(
        keyed_df.mapInArrow(
            extract_partition, "digest array<long>, start int, text string"
        ).distinct()
    )


def _find_hits_in_excerpts(
    excerpts_df: DataFrame, indexes: Iterable["PrefixIndex"]
) -> DataFrame:
    """Return the ``hit_spans`` and ``item_ids`` of each text whose excerpts match a window."""

    def to_document_span(span: Column) -> Column:
        return F.struct(
            *((span[field] + F.col("start")).alias(field) for field in ("begin", "end"))
        )

    hit_dfs = []
    for index in indexes:
        index_broadcast = broadcast_model(excerpts_df.sparkSession, index)
        probe_result = make_text_udf(
            partial(_probe_index, index_broadcast), CONTAMINATION_SCHEMA
        )("text", F.lit(None).cast(SPANS_TYPE))
        matched_df = with_struct_fields(excerpts_df, probe_result).filter("n_hit > 0")
        spans = F.transform("hit_spans", to_document_span).alias("hit_spans")
        hit_dfs.append(store(matched_df.select("digest", spans, "item_ids")))
        index_broadcast.destroy()
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    )
    return store(reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs))


class PrefixIndex:
    """An inverted index from each prefix shingle to its (window, offset) postings."""

    def __init__(
        self, windows: BenchmarkWindowIndex, frequencies: np.ndarray, containment: float
    ):
        self.windows = windows
        shingle_counts = windows.shingle_counts
        self.needed = np.maximum(
            np.ceil(containment * shingle_counts - 1e-9), 1
        ).astype(np.int64)
        offsets = np.arange(windows.window - windows.shingle + 1)
        postings = [np.empty((3, 0), np.int64)]
        for batch in slice_by_size(
            np.ones(len(shingle_counts), np.int64), CANDIDATE_BATCH_SIZE
        ):
            is_valid = offsets < shingle_counts[batch, None]
            shingle_ids = windows.shingle_at[
                windows.firsts[batch, None] + offsets * is_valid
            ]
            sort_keys = np.where(
                is_valid, frequencies[shingle_ids], np.iinfo(np.int64).max
            )
            rarest_first = np.argsort(sort_keys, axis=1, kind="stable")
            rows, ranks = np.nonzero(
                offsets <= (shingle_counts - self.needed)[batch, None]
            )
            prefix_offsets = rarest_first[rows, ranks]
            postings.append(
                np.stack(
                    [
                        shingle_ids[rows, prefix_offsets],
                        batch.start + rows,
                        prefix_offsets,
                    ]
                )
            )
        postings = np.hstack(postings)
        shingle_ids, self.window_of, self.offset_of = postings[
            :, np.argsort(postings[0])
        ]
        is_group_start = changes(shingle_ids)
        self.prefixes = ShingleSet(
            windows.shingles.hashes[shingle_ids[is_group_start]],
            windows.shingles.lengths,
        )
        self.bounds = np.append(np.flatnonzero(is_group_start), len(shingle_ids))

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start word index and window id of every verified match, in bounded batches."""
        match_starts, prefix_ids = self.prefixes.find(words)
        posting_counts = self.bounds[prefix_ids + 1] - self.bounds[prefix_ids]
        for batch in slice_by_size(posting_counts, CANDIDATE_BATCH_SIZE):
            postings = concat_ranges(
                self.bounds[prefix_ids[batch]], posting_counts[batch]
            )
            shingle_starts = np.repeat(match_starts[batch], posting_counts[batch])
            window_ids = self.window_of[postings]
            offsets = self.offset_of[postings]
            max_position = (
                words.counts[words.owner[shingle_starts]]
                - self.windows.lengths[window_ids]
            )
            position = words.position(shingle_starts) - offsets
            in_bounds = (
                (max_position >= 0) & (position >= 0) & (position <= max_position)
            )
            starts = (shingle_starts - offsets)[in_bounds]
            window_ids = window_ids[in_bounds]
            is_contained = (
                self._overlap(words, starts, window_ids) >= self.needed[window_ids]
            )
            yield starts[is_contained], window_ids[is_contained]

    def _overlap(
        self, words: TokenizedTexts, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Count the shingles of each window that match the document at the same offset."""
        windows = self.windows
        rows, offsets = np.nonzero(
            np.arange(windows.window) < windows.lengths[window_ids, None]
        )
        expected_words = windows.words.take(windows.firsts[window_ids][rows] + offsets)
        word_matches = np.ones((len(window_ids), windows.window), bool)
        word_matches[rows, offsets] = pc.equal(
            words.take(starts[rows] + offsets), expected_words
        ).to_numpy(False)
        shingle_matches = np.lib.stride_tricks.sliding_window_view(
            word_matches, windows.shingle, axis=1
        ).all(axis=2)
        is_valid = (
            np.arange(shingle_matches.shape[1])
            < windows.shingle_counts[window_ids, None]
        )
        return (shingle_matches & is_valid).sum(axis=1)


def _probe_index(
    shared: Broadcast, texts: pa.Array, prior_spans: pa.ListArray
) -> pa.StructArray:
    index, words = shared.value, _words(texts)
    windows = index.windows
    hit_mask = words.covered_by(*flatten_spans(prior_spans))
    doc_window_pairs = [np.empty((2, 0), np.int64)]
    for starts, window_ids in index.occurrences(words):
        hit_mask |= coverage_mask(
            len(words), starts, starts + windows.lengths[window_ids]
        )
        doc_window_pairs.append(
            np.unique(np.stack([words.owner[starts], window_ids]), axis=1)
        )
    doc_indices, window_ids = np.unique(np.hstack(doc_window_pairs), axis=1)

    item_id_lists = windows.item_ids.take(window_ids)
    matches = pa.table(
        {
            "row": doc_indices[pc.list_parent_indices(item_id_lists)],
            "item_id": item_id_lists.flatten(),
        }
    )
    matches = (
        matches.drop_null()
        .group_by(["row", "item_id"], use_threads=False)
        .aggregate([])
    )
    matches = matches.sort_by("row")
    return to_struct_array(
        n_words=words.counts,
        n_hit=words.per_text(hit_mask).astype(np.int64),
        hit_spans=words.spans_of(hit_mask),
        item_ids=to_list_array(
            matches["item_id"].combine_chunks(), matches["row"].to_numpy(), len(texts)
        ),
    )
