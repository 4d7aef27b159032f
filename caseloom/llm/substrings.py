"""Substring deduplication by iteratively doubling the length of repeated windows.

A window of words can repeat only if both its halves do. All short windows are therefore counted
first, and only the text segments in which they repeat are counted again at twice the length. After
the first level, the cost is proportional to the amount of repeated text, not to the corpus size.

At each level, windows are hash-partitioned into buckets and shuffled in packed form, one row per
sender and destination. Large bucket counts use a multi-hop shuffle. Every input block and every
intermediate bucket forwards each distinct window only once, so even a passage shared by a third of
the corpus causes no skew. The candidate levels compare short hashes: a collision there can add a
false positive but never a false negative. The final level compares 128-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from caseloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    SPANS_TYPE,
    changes,
    flatten_spans,
    run_end_mask,
    concat_ranges,
    to_span_lists,
    to_struct_array,
    iter_text_blocks,
    make_text_udf,
)
from caseloom.llm.frames import store, text_digest, with_struct_fields, left_join_lookup
from caseloom.llm.words import TokenizedTexts, mix64, split_at_offsets

# Bytes of input text per bucket. A task holds all windows of a bucket in memory.
BUCKET_BYTES = 1 << 23
BUCKETS_PER_TASK = 2
MAX_TASKS = 1 << 18
# Maximum destinations per sender in one hop, which keeps the packed rows large.
FAN_OUT = 512

ColumnArrays = dict[str, np.ndarray]
# Returns the 64-bit hashes and the columns of all windows in a block of segments.
WindowReader = Callable[[pa.RecordBatch], tuple[np.ndarray, ColumnArrays]]


def remove_repeated_substrings(
    documents: DataFrame, window: int = 20, seed_length: int = 5
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are separated by
    ASCII whitespace and compared exactly, and all windows are evaluated on the original input. The
    search starts at ``seed_length`` words and doubles up to ``window``. Longer repeats consist of
    windows of that length, so they are removed in full without being counted separately.

    The removed words and their trailing whitespace are deleted from ``text``, which is otherwise
    unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word indices).

    A null or empty text is unchanged and has no words. A row with a null id cannot be ordered, so
    it is unchanged and does not affect other rows. Identical rows count as one document and get the
    same result. Different texts with the same id are ordered by hash. Empty input returns an empty
    DataFrame.
    """
    if not 1 <= seed_length or window < 1:
        raise ValueError("window and seed_length must be positive")
    segments_df = _initial_segments(documents)
    length = seed_length
    while length < window and not segments_df.isEmpty():
        segments_df = _narrow_candidates(segments_df, length, at_least=window)
        length = 2 * length

    spans_df = _find_repeated_spans(
        segments_df, partial(_exact_windows, window), EXACT_LAYOUT, window, window
    )
    joined_df = left_join_lookup(
        documents,
        store(spans_df.withColumnRenamed("spans", "removed_spans")),
        doc_id=F.col("doc_id"),
        digest=text_digest(),
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    return with_struct_fields(joined_df, remove_spans_udf("text", "removed_spans"))


def compute_repeat_levels(documents: DataFrame, seed_length: int = 5) -> DataFrame:
    """Return the text segments that repeat at ``seed_length`` words, twice that, and so on.

    Doubling continues until no candidates remain, which shows how long the repeats in a corpus
    are. Each row has ``doc_id``, the window ``length``, and the ``start`` and ``text`` of a segment
    in which every such window occurs at least twice, including first occurrences. Short hashes
    are compared, so about one window in 4,000 is a false positive. Rows with a null id or text are
    excluded, and identical rows count as repeats of each other.
    """
    segments_df = _initial_segments(documents)
    length = seed_length
    levels_df = segments_df.limit(0).withColumn("length", F.lit(length))
    while not (
        segments_df := _narrow_candidates(segments_df, length, at_least=length)
    ).isEmpty():
        levels_df = levels_df.unionByName(
            segments_df.withColumn("length", F.lit(length))
        )
        length *= 2
    return levels_df.select("doc_id", "length", "start", "text")


class WindowLayout:
    """Column names and types used to shuffle the windows of one level.

    ``names`` are the key columns, which match for equal windows. ``owners`` and ``position`` locate
    a window. If ``ordered``, only later occurrences of a repeated window are flagged; otherwise all
    occurrences are.
    """

    def __init__(self, names: dict[str, type], owners: list[str], ordered: bool):
        self.names = list(names)
        self.owners = owners
        self.ordered = ordered
        self.places = [*owners, "position"]
        self.types = names | dict.fromkeys(owners, np.int64) | {"position": np.int32}
        self.run_schema = ", ".join(
            [*(f"{name} long" for name in owners), f"spans {SPANS_TYPE}"]
        )

    def gather(self, bucket: pa.Table) -> ColumnArrays:
        """Unpack one bucket's rows from ``_pack_by_bucket`` into column arrays."""
        dtypes = self.types | {"onward": np.int32}
        return {
            name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtypes[name])
            for name in bucket.column_names[1:]
        }


CANDIDATE_LAYOUT = WindowLayout({"check": np.int32}, ["stretch"], ordered=False)
EXACT_LAYOUT = WindowLayout(
    {"high": np.int64, "low": np.int64}, ["doc_id", "digest"], ordered=True
)


def _initial_segments(documents: DataFrame) -> DataFrame:
    return documents.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("stretch"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest().alias("digest"),
        F.lit(0).alias("start"),
        "text",
    )


def _narrow_candidates(segments_df: DataFrame, length: int, at_least: int) -> DataFrame:
    """Return the subsegments of ``at_least`` words or more in which every window repeats."""
    spans_df = _find_repeated_spans(
        segments_df,
        partial(_hashed_windows, length),
        CANDIDATE_LAYOUT,
        length,
        at_least,
    )
    candidates_df = segments_df.join(store(spans_df), "stretch").mapInArrow(
        _extract_spans, "doc_id long, digest long, start int, text string"
    )
    return store(
        candidates_df.select(F.monotonically_increasing_id().alias("stretch"), "*")
    )


def _hashed_windows(
    length: int, block: pa.RecordBatch
) -> tuple[np.ndarray, ColumnArrays]:
    words = TokenizedTexts(block["text"])
    window_starts, hashes = words.windows(length)
    return hashes, {
        "check": hashes.astype(np.int32),
        "stretch": block["stretch"].to_numpy()[words.owner[window_starts]],
        "position": words.position(window_starts).astype(np.int32),
    }


def _exact_windows(
    length: int, block: pa.RecordBatch
) -> tuple[np.ndarray, ColumnArrays]:
    words = TokenizedTexts(block["text"])
    window_starts = np.flatnonzero(words.remaining() >= length)
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, words.phrases(window_starts, length)), "V16"
    )
    high, low = digests.view(np.int64).reshape(-1, 2).T.copy()
    text_indices = words.owner[window_starts]
    return high.view(np.uint64), {
        "high": high,
        "low": low,
        "doc_id": block["doc_id"].to_numpy()[text_indices],
        "digest": block["digest"].to_numpy()[text_indices],
        "position": (
            block["start"].to_numpy()[text_indices] + words.position(window_starts)
        ).astype(np.int32),
    }


class ShuffleRoute:
    """Routing for a multi-hop shuffle into at least ``min_buckets`` buckets, with bounded fan-out.

    Each hop sets one digit of the bucket id and keeps the sender's lower digits. Every intermediate
    bucket therefore holds about as many windows as a final one, and emits at most ``FAN_OUT`` rows.
    """

    def __init__(self, min_buckets: int):
        num_hops = next(
            num_hops for num_hops in count(1) if FAN_OUT**num_hops >= min_buckets
        )
        base = next(base for base in count(1) if base**num_hops >= min_buckets)
        self.buckets = base**num_hops
        self.spans = [base**hop for hop in reversed(range(num_hops))]

    def depart(
        self, columns: ColumnArrays, hashes: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Assign rows to target buckets by hash and pack them for the first hop."""
        return self._hop(
            columns, ((hashes >> 32) % self.buckets).astype(np.int64), sender, 0
        )

    def pass_on(
        self, columns: ColumnArrays, bucket_id: int, hop: int
    ) -> pa.RecordBatch:
        targets = (
            bucket_id
            - bucket_id % self.spans[hop - 1]
            + columns["onward"].astype(np.int64)
        )
        return self._hop(columns, targets, bucket_id, hop)

    def gathered(self, rows: DataFrame) -> GroupedData:
        num_partitions = min(math.ceil(self.buckets / BUCKETS_PER_TASK), MAX_TASKS)
        return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def _hop(
        self, columns: ColumnArrays, targets: np.ndarray, sender: int, hop: int
    ) -> pa.RecordBatch:
        columns, stride = {
            name: columns[name] for name in columns if name != "onward"
        }, self.spans[hop]
        if stride == 1:
            return _pack_by_bucket(columns, targets)
        remainders = (targets % stride).astype(np.int32)
        return _pack_by_bucket(
            columns | {"onward": remainders}, targets - remainders + sender % stride
        )


def _find_repeated_spans(
    segments_df: DataFrame,
    read_windows: WindowReader,
    layout: WindowLayout,
    length: int,
    at_least: int,
) -> DataFrame:
    """Find ``spans`` of ``at_least`` words or more whose windows are all flagged as repeats.

    Returns one row per ``layout.owners`` key that has such a span.
    """
    total_bytes = segments_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = segments_df.sparkSession.sparkContext.defaultParallelism
    route = ShuffleRoute(
        max(math.ceil(total_bytes / BUCKET_BYTES), BUCKETS_PER_TASK * parallelism)
    )
    window_cols = [*layout.types, "onward"]
    location_cols = [*layout.places, "onward"]

    def route_by_owner(
        windows: ColumnArrays, is_repeat: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        locations = _rows({name: windows[name] for name in layout.places}, is_repeat)
        return route.depart(
            locations, mix64(locations[layout.owners[0]].view(np.uint64)), sender
        )

    def defer_repeats(
        windows: ColumnArrays, is_repeat: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Pack repeats found before the last hop under negative bucket ids, to be routed later."""
        packed = _align_columns(route_by_owner(windows, is_repeat, sender), window_cols)
        return packed.set_column(0, "bucket", pc.bit_wise_not(packed[0]))

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=LARGE_BLOCK_BYTES):
            hashes, windows = read_windows(block)
            is_repeat, is_first = _flag_repeats(windows, layout, hashes)
            sender = xxhash.xxh32_intdigest(block["stretch"].to_numpy().tobytes())
            distinct = route.depart(_rows(windows, is_first), hashes[is_first], sender)
            yield from (
                _align_columns(distinct, window_cols),
                defer_repeats(windows, is_repeat, sender),
            )

    def make_combiner(hop: int) -> Callable[[pa.Table], pa.Table]:
        def combine_bucket(rows: pa.Table) -> pa.Table:
            if (bucket_id := rows["bucket"][0].as_py()) < 0:
                return rows
            windows = layout.gather(rows)
            is_repeat, is_first = _flag_repeats(
                windows, layout, windows[layout.names[0]]
            )
            distinct = _align_columns(
                route.pass_on(_rows(windows, is_first), bucket_id, hop), window_cols
            )
            return pa.Table.from_batches(
                [distinct, defer_repeats(windows, is_repeat, bucket_id)]
            )

        return combine_bucket

    def emit_repeats(rows: pa.Table) -> pa.Table:
        windows = layout.gather(rows)
        bucket_id = rows["bucket"][0].as_py()
        is_repeat = np.ones(len(windows["position"]), bool)
        if bucket_id >= 0:
            is_repeat, _ = _flag_repeats(windows, layout, windows[layout.names[0]])
        return pa.table(
            _align_columns(route_by_owner(windows, is_repeat, bucket_id), location_cols)
        )

    def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward_bucket(rows: pa.Table) -> pa.Table:
            packed = route.pass_on(layout.gather(rows), rows["bucket"][0].as_py(), hop)
            return pa.table(_align_columns(packed, location_cols))

        return forward_bucket

    def build_spans(rows: pa.Table) -> pa.Table:
        return _flags_to_spans(
            layout.gather(rows.drop_columns("onward")), layout, length, at_least
        )

    packed_df = segments_df.mapInArrow(emit_windows, _packed_schema(window_cols))
    remaining_hops = range(1, len(route.spans))
    for step in map(make_combiner, remaining_hops):
        packed_df = route.gathered(packed_df).applyInArrow(
            step, _packed_schema(window_cols)
        )
    for step in (emit_repeats, *map(make_forwarder, remaining_hops)):
        packed_df = route.gathered(packed_df).applyInArrow(
            step, _packed_schema(location_cols)
        )
    return route.gathered(packed_df).applyInArrow(build_spans, layout.run_schema)


def _flag_repeats(
    windows: ColumnArrays, layout: WindowLayout, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the repeated windows and of one representative per distinct window."""
    is_repeat = np.zeros(len(hashes), bool)
    is_first = np.ones(len(hashes), bool)
    order = np.argsort(hashes)
    is_run_start = changes(hashes[order])
    if not layout.ordered:
        is_repeat[order], is_first[order] = (
            ~(is_run_start & run_end_mask(is_run_start)),
            is_run_start,
        )
        return is_repeat, is_first
    # Only windows that share their hash need the slower sort by all columns.
    order = order[~(is_run_start & run_end_mask(is_run_start))]
    order = order[np.lexsort([windows[name][order] for name in reversed(layout.types)])]
    is_run_start = changes(*(windows[name][order] for name in layout.names))
    # Duplicate input rows yield the same window at the same location, which is not a later occurrence.
    location_ids = np.cumsum(changes(*(windows[name][order] for name in layout.places)))
    is_repeat[order], is_first[order] = (
        location_ids > location_ids[is_run_start][np.cumsum(is_run_start) - 1],
        is_run_start,
    )
    return is_repeat, is_first


def _flags_to_spans(
    locations: ColumnArrays, layout: WindowLayout, length: int, at_least: int
) -> pa.Table:
    locations = _rows(
        locations, np.lexsort([locations[name] for name in reversed(layout.places)])
    )
    positions = locations["position"]
    is_run_start = changes(*(locations[name] for name in layout.owners))
    is_run_start[1:] |= np.diff(positions) > 1
    starts = positions[is_run_start]
    ends = positions[run_end_mask(is_run_start)] + length
    is_long_enough = ends - starts >= at_least
    owner_keys = {
        name: locations[name][is_run_start][is_long_enough] for name in layout.owners
    }
    is_new_owner = changes(*owner_keys.values())
    spans = to_span_lists(
        starts[is_long_enough],
        ends[is_long_enough],
        np.cumsum(is_new_owner) - 1,
        is_new_owner.sum(),
    )
    return pa.table(_rows(owner_keys, is_new_owner) | {"spans": spans})


def _rows(columns: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    return {name: values[indexer] for name, values in columns.items()}


def _packed_schema(names: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _align_columns(packed: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """Select ``bucket`` and ``names`` from packed rows, filling missing columns with empty bytes."""
    columns = dict(zip(packed.column_names, packed.columns))
    empty = pa.repeat(b"", len(packed))
    return pa.record_batch(
        {name: columns.get(name, empty) for name in ["bucket", *names]}
    )


def _pack_by_bucket(columns: ColumnArrays, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row per bucket, as binary values that Spark can copy in bulk."""
    min_bucket_id = bucket_ids.min(initial=0)
    sort_key = (bucket_ids - min_bucket_id).astype(
        np.min_scalar_type(bucket_ids.max(initial=0) - min_bucket_id)
    )
    order = np.argsort(sort_key, kind="stable")
    bucket_starts = np.flatnonzero(changes(sort_key[order]))
    offsets = np.append(bucket_starts, len(order))
    packed = {
        name: split_at_offsets(values[order], offsets * values.itemsize)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32), **packed}
    )


def _extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"])
        starts, ends, text_indices = flatten_spans(block["spans"])
        # Texts with the same id share candidate spans, which may extend past the end of shorter texts.
        ends = np.minimum(ends, words.counts[text_indices])
        starts, ends, text_indices = (
            values[starts < ends] for values in (starts, ends, text_indices)
        )
        first_words = words.first[text_indices]
        byte_ranges = zip(
            words.starts[first_words + starts].tolist(),
            words.ends[first_words + ends - 1].tolist(),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(text_indices),
                "digest": block["digest"].take(text_indices),
                "start": block["start"].to_numpy()[text_indices] + starts,
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.string()
                ),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    is_removed = words.covered_by(*flatten_spans(spans))
    text_ends = words.bounds[1:] - 1
    removed_words = np.flatnonzero(is_removed)
    next_starts = np.append(words.starts, len(words.data))[removed_words + 1]
    removal_ends = np.minimum(next_starts, text_ends[words.owner[removed_words]])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(
            words.starts[removed_words], removal_ends - words.starts[removed_words]
        )
    ] = keep_mask[text_ends] = False
    bytes_removed = np.bincount(
        words.owner[removed_words],
        removal_ends - words.starts[removed_words],
        len(texts),
    ).astype(np.int64)
    offsets = np.append(0, np.cumsum(np.diff(words.bounds) - 1 - bytes_removed))
    cleaned_texts = split_at_offsets(
        np.frombuffer(words.data, np.uint8)[keep_mask], offsets
    ).view(pa.string())
    return to_struct_array(
        text=cleaned_texts.take(
            pa.array(np.arange(len(texts)), mask=texts.is_null().to_numpy(False))
        ),
        n_words=words.counts,
        n_removed=np.bincount(words.owner[removed_words], minlength=len(texts)),
        removed_spans=words.spans_of(is_removed),
    )
