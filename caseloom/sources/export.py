"""Export records as daily CSV files in the feed's format."""

import json
from bisect import bisect_left
from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.files import FileSystem
from caseloom.functions.checksums import row_hash, sum_of_hashes
from caseloom.operators.layout import cluster_counted_records
from caseloom.operators.validation import conform_types
from caseloom.schema import RECORD_COLUMNS, get_batch_keys
from caseloom.sources.feed import CSV_DIALECT, MULTILINE_MARKER, Feed, daily_file_name

# Multiline CSV files are not splittable on read, so keep part files small.
RECORDS_PER_PART_FILE = 2_000_000
# Journal of exported loads, in directories numbered consecutively from 0. Each holds a manifest of
# its own batches, a cumulative manifest of all batches so far, and any unpublished part files.
JOURNAL_DIR = "_exports"
LOAD_MANIFEST = "_load.json"
CUMULATIVE_MANIFEST = "_loads.json"
MAX_LOADS = 10**8


class BatchDaySummary(NamedTuple):
    """Summary of one batch's records for one diagnosis date."""

    batch: str | None
    day: date
    checksum: int
    records: int
    multiline: bool


def write_daily_csv(records: DataFrame, root: str) -> list[date]:
    """Export dated records to one CSV with a header per diagnosis date; return the dates written.

    Each CSV is a directory of part files. Late-arriving records are appended to an existing date as
    new part files, so incremental exports are equivalent to one full export. A batch that was
    already exported is skipped, or raises an error if its rows differ. Records without a batch
    date form a single batch, identified by its checksum.

    A load is committed with a single rename and then moved into place. After a failure, the next
    export completes the move, so no rows are lost or duplicated. The input is scanned twice: once
    for checksums and row counts per date, and once to write. Only the latest prior load is read.
    """
    spark = records.sparkSession
    day = F.col("diagnosis_date")
    fs = FileSystem(spark, root)
    journal_dir = f"{root}/{JOURNAL_DIR}"
    num_loads = bisect_left(
        range(MAX_LOADS), True, key=lambda n: not fs.exists(_load(journal_dir, n))
    )
    exported_checksums = _read_exported_checksums(fs, journal_dir, num_loads)
    # Every export completes the previous one, so only the latest load can be incomplete.
    recovered_days = (
        _publish_staged_files(fs, _load(journal_dir, num_loads - 1), root)
        if num_loads
        else set()
    )

    batch_keys = get_batch_keys(records)
    batch = (F.col(*batch_keys) if batch_keys else F.lit(None)).cast("string")
    dated_df = conform_types(records).filter(day.isNotNull())
    dated_df = dated_df.select(*RECORD_COLUMNS, day.alias("day"), batch.alias("batch"))
    summaries = _summarize_batch_days(dated_df)
    new_batches = _find_new_batches(summaries, exported_checksums)
    if not (
        summaries := [summary for summary in summaries if summary.batch in new_batches]
    ):
        return sorted(recovered_days)
    single_file_days = {
        file.day for file in Feed(spark, root).daily_files() if not file.in_pieces
    }
    if conflicts := single_file_days & {summary.day for summary in summaries}:
        raise FileExistsError(
            f"{daily_file_name(min(conflicts))} is not a folder that can take pieces"
        )

    is_new = F.col("batch").isin(*(new_batches.keys() - {None})) | (
        F.col("batch").isNull() & (None in new_batches)
    )
    row_counts = Counter()
    for summary in summaries:
        row_counts[summary.day] += summary.records
    clustered_df = cluster_counted_records(
        dated_df.filter(is_new).drop("batch"), "day", row_counts
    )
    with fs.staging(root) as staging:
        writer = clustered_df.write.partitionBy("day").options(
            **CSV_DIALECT, lineSep="\n"
        )
        writer.option("maxRecordsPerFile", RECORDS_PER_PART_FILE).csv(f"{staging}/load")
        for multiline_day in {
            summary.day for summary in summaries if summary.multiline
        }:
            fs.write_text(f"{staging}/load/day={multiline_day}/{MULTILINE_MARKER}", "")
        fs.write_text(
            f"{staging}/load/{LOAD_MANIFEST}", json.dumps(dict(new_batches.values()))
        )
        fs.write_text(
            f"{staging}/load/{CUMULATIVE_MANIFEST}",
            json.dumps(exported_checksums | dict(new_batches.values())),
        )
        fs.publish(f"{staging}/load", _load(journal_dir, num_loads))
    return sorted(
        recovered_days | _publish_staged_files(fs, _load(journal_dir, num_loads), root)
    )


def _load(journal_dir: str, load_id: int) -> str:
    return f"{journal_dir}/{load_id:08}"


def _read_exported_checksums(
    fs: FileSystem, journal_dir: str, num_loads: int
) -> dict[str, int]:
    """Return each exported batch's checksum, reading back to the latest cumulative manifest."""
    checksums = {}
    for load_dir in (
        _load(journal_dir, load_id) for load_id in reversed(range(num_loads))
    ):
        if fs.exists(f"{load_dir}/{CUMULATIVE_MANIFEST}"):
            return checksums | json.loads(
                fs.first_line(f"{load_dir}/{CUMULATIVE_MANIFEST}")
            )
        checksums |= json.loads(fs.first_line(f"{load_dir}/{LOAD_MANIFEST}"))
    return checksums


def _summarize_batch_days(dated_df: DataFrame) -> list[BatchDaySummary]:
    """Collect one summary per batch and day. The result size is bounded by the date range."""
    text = F.concat_ws(
        "", *(name for name, dtype in dated_df.dtypes if dtype == "string")
    )
    has_line_break = text.contains("\n") | text.contains("\r")
    hashed_df = dated_df.withColumn(
        "hash", row_hash([F.col(name) for name in RECORD_COLUMNS])
    )
    summary_df = hashed_df.groupBy("batch", "day").agg(
        sum_of_hashes("hash"), F.count("*"), F.max(has_line_break)
    )
    return [
        BatchDaySummary(batch, day, int(checksum), *rest)
        for batch, day, checksum, *rest in summary_df.collect()
    ]


def _find_new_batches(
    summaries: list[BatchDaySummary], exported_checksums: dict[str, int]
) -> dict[str | None, tuple[str, int]]:
    """Map each batch that is not yet in the journal to its manifest key and checksum."""
    checksums, new_batches = {}, {}
    for summary in summaries:
        checksums[summary.batch] = checksums.get(summary.batch, 0) + summary.checksum
    for batch, checksum in checksums.items():
        manifest_key = batch or f"undated {checksum}"
        if manifest_key not in exported_checksums:
            new_batches[batch] = manifest_key, checksum
        elif exported_checksums[manifest_key] != checksum:
            raise ValueError(f"the batch of {batch} has been exported with other rows")
    return new_batches


def _publish_staged_files(fs: FileSystem, load_dir: str, root: str) -> set[date]:
    """Move a committed load's remaining files into place. New dates are published atomically."""
    published_days = set()
    for partition_dir in fs.find(load_dir, "day=*"):
        day = date.fromisoformat(partition_dir.removeprefix("day="))
        source = f"{load_dir}/{partition_dir}"
        target = f"{root}/{daily_file_name(day)}"
        if not fs.exists(target):
            fs.publish(source, target)
            published_days.add(day)
            continue
        # The multiline marker sorts first, so it is published before the part files that need it.
        for entry in sorted(fs.entries(source)):
            if entry.name != MULTILINE_MARKER or not fs.exists(
                f"{target}/{MULTILINE_MARKER}"
            ):
                fs.publish(f"{source}/{entry.name}", f"{target}/{entry.name}")
                published_days.add(day)
    return published_days
