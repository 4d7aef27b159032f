"""Helpers for running numpy kernels on Arrow columns in blocks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough that the allocator reuses a kernel's buffers instead of mapping new memory per block.
BLOCK_BYTES = 1 << 19
# For kernels that benefit from content shared between the texts in a block.
LARGE_BLOCK_BYTES = 1 << 21
# Fixed per-row overhead, which caps the row count of a block even when its texts are very short.
ROW_BYTES = 64
# Word spans in a text, as zero-based word indices: ``begin`` is inclusive, ``end`` is exclusive.
SPANS_TYPE = "array<struct<begin: int, end: int>>"


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that each total less than ``limit``, excluding their last item."""
    if len(sizes):
        block_ids = (np.cumsum(sizes) - sizes) // limit
        boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(sizes)]
        yield from (slice(*pair) for pair in pairwise(boundaries))


def iter_text_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``size`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, size
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks based on the byte size of ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch[column], size)
        )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_ddl: str, size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to blocks of texts and any extra columns."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        blocks = (
            [col[row_slice] for col in columns]
            for row_slice in iter_text_slices(columns[0], size)
        )
        results = [kernel(*block).cast(arrow_type) for block in blocks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not inline the UDF in a filter and run it twice.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its classes, which executors may not have."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_span_lists(
    begins: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    spans = to_struct_array(begin=begins.astype(np.int32), end=ends.astype(np.int32))
    return to_list_array(spans, row_indices, num_rows)


def flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the begin, end and row index of every span. Null lists are treated as empty."""
    spans = span_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return spans.field("begin").to_numpy(), spans.field("end").to_numpy(), row_indices


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_end_mask(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the last row of each run, given a mask of the first rows."""
    return np.roll(run_start_mask, -1)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in it."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    match_indices = np.flatnonzero(sorted_keys[positions] == values)
    return match_indices, positions[match_indices]
