"""Ingest daily files as they arrive."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.common.concurrency import run_concurrently
from caseloom.common.files import is_hidden, escape_glob
from caseloom.functions.demographics import is_senior
from caseloom.operators.cleaning import clean_records
from caseloom.schema import BATCH_DATE
from caseloom.sources.blocklist import Blocklist
from caseloom.sources.deliveries import register
from caseloom.sources.feed import Feed, FeedFile, describe_files
from caseloom.sources.store import Store
from caseloom.streaming.base import (
    FILE_SOURCE_OPTIONS,
    AVAILABLE_NOW_TRIGGER,
    start_stream,
)

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class FileIngestStream:
    """Cleans and stores each accepted daily file exactly once, and records rejected files.

    A CSV stream would apply one header to all files and could split a file across micro-batches,
    although computing its median requires the whole file. The stream therefore carries only the
    paths of new files, and each micro-batch reads those files in full using their own headers.
    Files must be delivered by atomic rename. Records of patients who were erased before a file
    arrives are filtered out.
    """

    CLEANED = "cleaned_records"
    SET_ASIDE = "files_set_aside"

    def __init__(
        self,
        feed: Feed,
        store: Store,
        trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
    ):
        self.feed = feed
        self.store = store
        self.trigger = trigger

    def start(self) -> list[StreamingQuery]:
        """Start or resume the job."""
        self._store([])
        files_df = (
            self.feed.spark.readStream.format("binaryFile")
            .schema(FILE_SCHEMA)
            .options(**FILE_SOURCE_OPTIONS)
            .load(escape_glob(self.feed.root))
        )
        relative_path = F.substr("path", F.lit(len(self.feed.root) + 2))
        file_names_df = files_df.select(
            F.substring_index(relative_path, "/", 1).alias("file_name")
        )
        return [
            start_stream(
                file_names_df, self.store, self.CLEANED, self._load, self.trigger
            )
        ]

    def read(self) -> DataFrame:
        return self.store.table(self.CLEANED).read()

    def read_set_aside(self) -> DataFrame:
        return self.store.table(self.SET_ASIDE, "file_name").read()

    def summary(self) -> DataFrame:
        """Return the record count, sum of ages and senior count for each stored batch date."""
        return (
            self.read()
            .groupBy(BATCH_DATE)
            .agg(
                F.count("*").alias("cleaned_rows"),
                F.sum("age").alias("age_sum"),
                F.count_if(is_senior(F.col("age"))).alias("senior_rows"),
            )
        )

    def _load(self, file_names_df: DataFrame, _batch_id: int) -> None:
        discovered_names = {name for (name,) in file_names_df.distinct().collect()}
        # Spark's file source skips hidden and empty files, so include them explicitly.
        files = (
            file
            for file in self.feed.files()
            if file.name in discovered_names or file.is_empty or is_hidden(file.name)
        )
        self._store(register(files, self.store, self.CLEANED))

    def _store(self, files: list[FeedFile]) -> None:
        accepted_files = [file for file in files if file.accepted]
        rejected_files = [file for file in files if not file.accepted]
        write_cleaned = partial(
            self.store.table(self.CLEANED).write,
            clean_records(
                Blocklist(self.store).screen(self.feed.read_days(accepted_files))
            ),
            {file.day: file.revision for file in accepted_files},
        )
        write_rejected = partial(
            self.store.table(self.SET_ASIDE, "file_name").write,
            describe_files(self.feed.spark, rejected_files),
            {file.name: file.revision for file in rejected_files},
        )
        run_concurrently(self.feed.spark, [write_cleaned, write_rejected])
