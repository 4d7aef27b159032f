"""Count disease co-occurrences without materializing a row per patient and code pair.

A placeholder ID has nearly every code, so a self-join of the records would explode. The counts are
computed as products of the patient-by-code matrix instead. Spark partitions the matrix into blocks
of bounded size, each task multiplies one block with NumPy, and Spark sums the partial counts. A
task returns at most one count per pair of its codes, regardless of how many patients it holds.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

WORDS_PER_STEP = 2_000_000


@dataclass(frozen=True)
class BlockingConfig:
    """Target input sizes per task. These affect speed and memory use, never the counts."""

    rows: int = 1_000_000
    codes: int = 1_500
    candidates: int = 500_000


@dataclass(frozen=True)
class DiseaseMatrix:
    """Sparse patient-by-code matrix.

    ``cells`` has one row per ``patient_id`` and ``diagnosis_code``, with the ``onset`` day.
    """

    cells: DataFrame
    cell_count: int
    code_count: int
    blocking: BlockingConfig = BlockingConfig()

    @property
    def shards(self) -> int:
        parallelism = self.cells.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, ceil(self.cell_count / self.blocking.rows))

    def count_pairs(self, max_gap_days: int | None = None) -> DataFrame:
        """Count ``patients`` and sum onset gaps in ``days`` per ``first_code`` and ``second_code``.

        Without ``max_gap_days``, pairs are unordered and their codes are sorted lexicographically.
        With it, a patient counts if the second onset follows the first by 1 to that many days.
        """
        num_blocks = max(1, ceil(self.code_count / self.blocking.codes))
        low = F.least("block", "other_block")
        high = F.greatest("block", "other_block")
        tile_id = F.shiftright(high * (high + 1), 1) + low
        tiles = (
            self.cells.withColumn("block", _hash_bucket(num_blocks, "diagnosis_code"))
            .withColumn("other_block", _explode_bucket_ids(num_blocks))
            .withColumn(
                "task", tile_id * self.shards + _hash_bucket(self.shards, "patient_id")
            )
        )
        partial_counts = _group_by_task(
            tiles, self.shards * num_blocks * (num_blocks + 1) // 2
        ).applyInArrow(
            lambda tile: _count_tile_pairs(tile, max_gap_days),
            "first_code string, second_code string, patients long, days long",
        )
        return partial_counts.groupBy("first_code", "second_code").agg(
            F.sum("patients").alias("patients"), F.sum("days").alias("days")
        )

    def count_sets(self, candidates: DataFrame, candidate_count: int) -> DataFrame:
        """Count the ``patients`` with every code of each candidate itemset, omitting zero counts.

        Candidates are broadcast if they fit in one task, and split into task-sized chunks if not.
        """
        code_cols = candidates.columns
        schema = ", ".join([*(f"{name} string" for name in code_cols), "patients long"])
        num_chunks = max(1, ceil(candidate_count / self.blocking.candidates))
        task_id = (F.col("chunk") * self.shards + F.col("shard")).alias("task")
        grouped_cells = _group_by_task(
            self.cells.withColumn("shard", _hash_bucket(self.shards, "patient_id"))
            .withColumn("chunk", _explode_bucket_ids(num_chunks))
            .select(task_id, "patient_id", "diagnosis_code"),
            self.shards * num_chunks,
        )
        if num_chunks == 1:
            broadcast_candidates = candidates.sparkSession.sparkContext.broadcast(
                candidates.toArrow()
            )
            partial_counts = grouped_cells.applyInArrow(
                lambda shard: _count_itemset_support(shard, broadcast_candidates.value),
                schema,
            )
        else:
            task_candidates = (
                candidates.repartition(min(self.shards, candidate_count))
                .withColumn("chunk", _hash_bucket(num_chunks, *code_cols))
                .withColumn("shard", _explode_bucket_ids(self.shards))
                .select(task_id, *code_cols)
            )
            partial_counts = grouped_cells.cogroup(
                _group_by_task(task_candidates, self.shards * num_chunks)
            ).applyInArrow(
                lambda shard, itemsets: _count_itemset_support(
                    shard, itemsets.select(code_cols)
                ),
                schema,
            )
        return partial_counts.groupBy(*code_cols).agg(
            F.sum("patients").alias("patients")
        )


def _hash_bucket(num_buckets: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("int")


def _explode_bucket_ids(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _group_by_task(df: DataFrame, num_tasks: int) -> GroupedData:
    """Group by task ID, with one group per partition.

    Hash partitioning would leave some partitions empty and assign several groups to others.
    """
    return df.repartitionById(num_tasks, "task").groupBy("task")


def _encode_patients_and_codes(
    cells: pa.Table,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return zero-based patient and code indices, and the lexicographically sorted unique codes."""
    patient_idx = cells["patient_id"].combine_chunks().dictionary_encode().indices
    codes = pc.unique(cells["diagnosis_code"]).sort()
    code_idx = pc.index_in(cells["diagnosis_code"], codes)
    return (
        patient_idx.to_numpy().astype(np.int64),
        code_idx.to_numpy().astype(np.int64),
        codes,
    )


def _count_tile_pairs(tile: pa.Table, max_gap_days: int | None) -> pa.Table:
    """Return the non-zero pair counts between two code blocks for one patient shard."""
    patient_idx, code_idx, codes = _encode_patients_and_codes(tile)
    block = tile["block"].to_numpy()
    onset = tile["onset"].fill_null(0).to_numpy().astype(np.int64)
    order = np.lexsort((code_idx if max_gap_days is None else onset, patient_idx))
    patient_idx = patient_idx[order]
    code_idx = code_idx[order]
    block = block[order]
    onset = onset[order]
    is_diagonal = tile["block"][0] == tile["other_block"][0]

    # Sparse matrix product: each iteration pairs every row with the row `offset` positions ahead,
    # and drops the rows whose patient has no more codes.
    patient_counts = np.zeros(len(codes) ** 2, np.int64)
    total_days = np.zeros_like(patient_counts)
    row_idx, offset = np.arange(len(patient_idx)), 1
    while (row_idx := row_idx[row_idx + offset < len(patient_idx)]).size:
        row_idx = row_idx[patient_idx[row_idx] == patient_idx[row_idx + offset]]
        gap = onset[row_idx + offset] - onset[row_idx]
        if max_gap_days is not None:
            row_idx = row_idx[gap <= max_gap_days]
            gap = gap[gap <= max_gap_days]
        pair_mask = is_diagonal | (block[row_idx] != block[row_idx + offset])
        if max_gap_days is not None:
            pair_mask &= gap > 0
        pair_idx = (code_idx[row_idx] * len(codes) + code_idx[row_idx + offset])[
            pair_mask
        ]
        np.add.at(patient_counts, pair_idx, 1)
        np.add.at(total_days, pair_idx, gap[pair_mask])
        offset += 1

    nonzero_idx = np.flatnonzero(patient_counts)
    return pa.table(
        {
            "first_code": codes.take(nonzero_idx // len(codes)),
            "second_code": codes.take(nonzero_idx % len(codes)),
            "patients": patient_counts[nonzero_idx],
            "days": total_days[nonzero_idx],
        }
    )


def _count_itemset_support(shard: pa.Table, itemsets: pa.Table) -> pa.Table:
    """Count each itemset's patients in one shard by intersecting per-code patient bitmaps."""
    if not shard.num_rows or not itemsets.num_rows:
        return itemsets.slice(0, 0).append_column("patients", pa.array([], pa.int64()))
    patient_idx, code_idx, codes = _encode_patients_and_codes(shard)
    num_words = patient_idx.max() // 64 + 1
    # The last bitmap is an all-zero sentinel for codes that do not occur in this shard.
    bitmaps = np.zeros((len(codes) + 1, num_words), np.uint64)
    bit_mask = np.uint64(1) << (patient_idx % 64).astype(np.uint64)
    np.bitwise_or.at(bitmaps, (code_idx, patient_idx // 64), bit_mask)
    item_indices = [
        pc.index_in(column, codes).fill_null(len(codes)).to_numpy()
        for column in itemsets.columns
    ]

    patient_counts = np.zeros(itemsets.num_rows, np.int64)
    itemsets_per_step = max(1, WORDS_PER_STEP // num_words)
    for start in range(0, itemsets.num_rows, itemsets_per_step):
        row_slice = slice(start, start + itemsets_per_step)
        intersection = bitmaps[item_indices[0][row_slice]]
        for item_idx in item_indices[1:]:
            intersection &= bitmaps[item_idx[row_slice]]
        patient_counts[row_slice] = np.bitwise_count(intersection).sum(axis=1)
    return itemsets.append_column("patients", pa.array(patient_counts)).filter(
        patient_counts > 0
    )
