"""Corpus word counts, pre-aggregated within each partition before the shuffle."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import LARGE_BLOCK_BYTES, iter_text_blocks

# Number of per-block word counts a task buffers in memory before flushing them.
COUNT_BUFFER_WORDS = 1 << 19

# Tokenizer that returns all words in a block of texts as bytes.
WordReader = Callable[[pa.Array], pa.Array]


def count_words(documents: DataFrame, tokenize: WordReader) -> DataFrame:
    """Return each distinct ``word`` in the documents, as bytes, with its occurrence count ``n``."""
    partial_counts = documents.select("text").mapInArrow(
        partial(_count_partition_words, tokenize), "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _count_partition_words(
    tokenize: WordReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns(["word", "n"])
            .to_batches(1 << 16)
        )

    buffered_counts = []
    for block in iter_text_blocks(batches, size=LARGE_BLOCK_BYTES):
        block_counts = pc.value_counts(tokenize(block["text"]))
        buffered_counts.append(pa.table(block_counts.flatten(), names=["word", "n"]))
        if sum(map(len, buffered_counts)) > COUNT_BUFFER_WORDS:
            yield from merge_counts(buffered_counts)
            buffered_counts.clear()
    if buffered_counts:
        yield from merge_counts(buffered_counts)
        buffered_counts.clear()
    # The Python worker is reused, and Arrow's pool would otherwise retain the buffers' memory.
    pa.default_memory_pool().release_unused()
