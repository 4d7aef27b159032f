"""File-based tables with idempotent writes, so a failed job can retry without duplicating rows.

Spark writes to a hidden staging directory, and each completed partition is then renamed into place.
Existing partitions are skipped, and published data is immutable. This requires a single writer per
table and a file system with atomic directory renames.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from caseloom.common.files import FileSystem, escape_glob
from caseloom.common.literal import is_one_of, create_local_df
from caseloom.common.scratch import create_temp_dir
from caseloom.schema import BATCH_DATE

Batch = date | str

FIRST_REVISION = 0
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Store:
    """A directory of tables in one file format; ``options`` apply to Spark's writer and reader."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def table(self, name: str, key: str = BATCH_DATE) -> "BatchTable":
        return BatchTable(self, name, key)

    def versioned(self, name: str) -> "VersionedTable":
        return VersionedTable(self, name)


def open_store(
    spark: SparkSession, root: str | None = None, format: str = "parquet"
) -> Store:
    """Open the store at ``root``, or create a temporary one for the application's lifetime."""
    return Store(spark, root or create_temp_dir(spark, "store"), format)


class _Table:
    """A table directory. The schema is stored with the data to avoid schema inference on read."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.files = store.files
        self.path = f"{store.root.rstrip('/')}/{name}"
        self._schema_file = f"{self.path}/_schema.json"

    def exists(self) -> bool:
        return self.files.exists(self._schema_file)

    @cached_property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return StructType.fromJson(json.loads(self.files.first_line(self._schema_file)))

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or validate the schema of an existing one. Runs on every write."""
        if not self.exists():
            self.files.write_text(self._schema_file, schema.toNullable().json())
        elif {c.simpleString() for c in schema} != {
            c.simpleString() for c in self.schema
        }:
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.store.format).options(**self.store.options)

    def _load(self, partition_dirs: Iterable[str], schema: StructType) -> DataFrame:
        paths = [
            escape_glob(f"{self.path}/{partition_dir}")
            for partition_dir in partition_dirs
        ]
        if not paths:
            return create_local_df(self.store.spark, [], schema)
        reader = self.store.spark.read.format(self.store.format).schema(schema)
        return reader.options(basePath=self.path, **self.store.options).load(paths)


class BatchTable(_Table):
    """A table written in whole batches and partitioned as ``<key>=<batch>/revision=<number>``.

    A corrected batch is stored under a higher revision, and readers see only the highest. The
    result is therefore independent of the order in which revisions are written.
    """

    def __init__(self, store: Store, name: str, key: str):
        super().__init__(store, name)
        self.key = key

    def revisions(self, up_to: Mapping[Batch, int] | None = None) -> dict[Batch, int]:
        """Return the latest revision of each stored batch.

        If ``up_to`` is given, consider only its batches, each up to its given revision (inclusive).
        """
        return {
            batch: revision
            for batch, revision in sorted(self._stored())
            if up_to is None or revision <= up_to.get(batch, FIRST_REVISION - 1)
        }

    def missing(self, revisions: Mapping[Batch, int]) -> dict[Batch, int]:
        """Return the entries of ``revisions`` that have not been stored."""
        return {
            batch: revision
            for batch, revision in sorted(revisions.items())
            if not self.files.exists(f"{self.path}/{self._folder(batch, revision)}")
        }

    def superseded(self, revisions: Mapping[Batch, int] | None = None) -> list[str]:
        """List partition paths older than the current or given revisions, for retention cleanup."""
        revisions = self.revisions() if revisions is None else revisions
        return [
            f"{self.path}/{self._folder(batch, revision)}"
            for batch, revision in sorted(self._stored())
            if revision < revisions.get(batch, revision)
        ]

    def lacks_any(self, df: DataFrame) -> bool:
        """Check if the table is empty or ``df`` has a new batch; cheaper than a no-op write."""
        stored_revisions = self.revisions()
        return (
            not stored_revisions
            or not df.filter(self._is_new(stored_revisions)).isEmpty()
        )

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the batches that are not stored yet."""
        stored_revisions = self.revisions()
        return df.filter(self._is_new(stored_revisions)) if stored_revisions else df

    def append(self, df: DataFrame) -> list[Batch]:
        """Append the batches of ``df`` that are not stored yet, and return their keys."""
        self.declare(df.schema)
        with self.files.staging(self.path) as staging_dir:
            staged_paths = self._stage(self.new_rows(df), staging_dir)
            for batch, staged_path in staged_paths.items():
                self.files.publish(
                    staged_path, f"{self.path}/{self._folder(batch, FIRST_REVISION)}"
                )
        return sorted(staged_paths)

    def write(self, df: DataFrame, revisions: Mapping[Batch, int]) -> list[Batch]:
        """Write the given batch revisions from ``df``, and return the newly written batch keys.

        A listed batch with no rows gets an empty partition, so it still supersedes older revisions.
        """
        self.declare(df.schema)
        if not (pending := self.missing(revisions)):
            return []
        with self.files.staging(self.path) as staging_dir:
            staged_paths = self._stage(
                df.filter(is_one_of(self.key, pending)), staging_dir
            )
            for batch, revision in pending.items():
                target_path = f"{self.path}/{self._folder(batch, revision)}"
                if batch not in staged_paths:
                    self.files.make_folder(f"{staging_dir}/empty")
                self.files.publish(
                    staged_paths.get(batch, f"{staging_dir}/empty"), target_path
                )
        return list(pending)

    def read(self, revisions: Mapping[Batch, int] | None = None) -> DataFrame:
        """Read the latest revision of every batch, or only the given revisions."""
        selected = self.revisions() if revisions is None else revisions
        partition_dirs = (
            self._folder(batch, revision) for batch, revision in selected.items()
        )
        return self._load(partition_dirs, self.schema).select(*self.schema.fieldNames())

    def read_all(self) -> DataFrame:
        """Read every stored revision, including superseded ones, with a ``revision`` column."""
        schema = StructType(self.schema.fields[:]).add("revision", "long")
        return self._load(
            (self._folder(*partition) for partition in sorted(self._stored())), schema
        )

    def _is_new(self, stored_batches: Collection[Batch]) -> Column:
        return F.col(self.key).isNull() | ~is_one_of(self.key, stored_batches)

    def _stage(self, df: DataFrame, staging_dir: str) -> dict[Batch, str]:
        self._writer(df).partitionBy(self.key).save(f"{staging_dir}/rows")
        dir_names = self.files.find(f"{staging_dir}/rows", f"{self.key}=*")
        return {
            self._batch(dir_name): f"{staging_dir}/rows/{dir_name}"
            for dir_name in dir_names
        }

    def _stored(self) -> set[tuple[Batch, int]]:
        partitions = (
            path.split("/")
            for path in self.files.find(self.path, f"{self.key}=*/revision=*")
        )
        return {
            (self._batch(batch_dir), int(revision_dir.partition("=")[2]))
            for batch_dir, revision_dir in partitions
        }

    def _folder(self, batch: Batch, revision: int) -> str:
        # Spark decodes partition values byte by byte, so only ASCII characters may be escaped.
        value = "".join(
            quote(char, safe="") if char.isascii() else char for char in str(batch)
        )
        return f"{self.key}={value}/revision={revision}"

    def _batch(self, partition_dir: str) -> Batch:
        value = unquote(partition_dir.partition("=")[2])
        if value == NULL_PARTITION:
            raise ValueError(
                f"rows without a {self.key} cannot be stored in {self.path}"
            )
        is_date_key = isinstance(self.schema[self.key].dataType, DateType)
        return date.fromisoformat(value) if is_date_key else value


def next_revisions(
    tables: Iterable[BatchTable], batches: Iterable[Batch]
) -> dict[Batch, int]:
    """Return each batch's next revision: one above its highest revision across ``tables``."""
    table_revisions = [table.revisions() for table in tables]
    return {
        batch: max(
            revisions.get(batch, FIRST_REVISION - 1) for revisions in table_revisions
        )
        + 1
        for batch in batches
    }


class VersionedTable(_Table):
    """A table written in numbered versions and partitioned as ``version=<number>``.

    Versions are either snapshots, of which only the latest is read, or increments, which are read
    together. Optional JSON metadata (``note``) is committed in the same atomic rename as the data.
    """

    def versions(self) -> list[int]:
        version_dirs = self.files.find(self.path, "version=*")
        return sorted(
            int(version_dir.partition("=")[2]) for version_dir in version_dirs
        )

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def write(self, df: DataFrame, version: int, note: Any = None) -> bool:
        """Write ``df`` as ``version`` unless that version exists; return whether it was written."""
        self.declare(df.schema)
        target_path = f"{self.path}/version={version}"
        if self.files.exists(target_path):
            return False
        with self.files.staging(self.path) as staging_dir:
            self._writer(df).save(f"{staging_dir}/rows")
            if note is not None:
                self.files.write_text(
                    f"{staging_dir}/rows/_note.json", json.dumps(note)
                )
            self.files.publish(f"{staging_dir}/rows", target_path)
        return True

    def append(self, df: DataFrame, note: Any = None) -> int:
        """Write ``df`` as the next version, and return the version number."""
        version = max(self.versions(), default=-1) + 1
        self.write(df, version, note)
        return version

    def note(self, version: int) -> Any:
        return json.loads(
            self.files.first_line(f"{self.path}/version={version}/_note.json")
        )

    def snapshot(self) -> DataFrame:
        """Read the latest version."""
        return self.read(self.versions()[-1:]).drop("version")

    def increments(self, before: int | None = None) -> DataFrame:
        """Read all versions, or only those below ``before``, with a ``version`` column."""
        return self.read(v for v in self.versions() if before is None or v < before)

    def size(self, version: int) -> int:
        """Return the size of a version in bytes."""
        return self.files.size(f"{self.path}/version={version}")

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions, with a ``version`` column."""
        schema = StructType(self.schema.fields[:]).add("version", "long")
        return self._load((f"version={version}" for version in versions), schema)
