"""Publish results to named document collections for downstream applications."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.operators.expansion import repeat_rows
from caseloom.operators.layout import (
    cluster_records,
    join_by_day,
    num_partitions_for_input_size,
)
from caseloom.schema import BATCH_DATE
from caseloom.sources.store import FIRST_REVISION, BatchTable, Store

FILE_FORMATS = ("json", "parquet", "orc")

# In a database, each document carries its batch revision, and a manifest collection with this
# suffix lists the committed revisions.
BATCH_MANIFEST = "_batches"
REVISION_COLUMN = "_revision"
BATCH_MANIFEST_SCHEMA = f"{BATCH_DATE} date, {REVISION_COLUMN} long"


@dataclass(frozen=True)
class DocumentTarget:
    """A file or database sink for document collections.

    With a file ``format``, ``location`` is a directory, and JSON is written one document per line.
    Any other format names a Spark connector, such as ``mongodb``, and ``location`` is its database.
    ``options`` are passed to both the writer and the reader.

    JSON repeats every field name on every line and is about 20 times the size of Parquet, so large
    inputs are written as ``.json.gz`` unless ``options`` set ``compression`` to a codec or ``none``.
    """

    location: str
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self,
        df: DataFrame,
        collection: str,
        revisions: Mapping[date, int] | None = None,
    ) -> None:
        """Append complete batches to a collection, tagging each document with its batch date.

        An existing batch is skipped unless ``revisions`` specifies a newer revision, which replaces
        it. Retries are therefore idempotent, and readers only see complete batches.
        """
        if self.format in FILE_FORMATS:
            # Spark omits partition columns from data files, so partition by a copy of the column.
            tagged = df.withColumn("batch", F.col(BATCH_DATE))
            table = self._folder(df.sparkSession, collection, self._compression(df))
            table.declare(tagged.schema)
            if revisions is not None:
                table.write(cluster_records(tagged, "batch"), revisions)
            elif table.lacks_any(tagged):
                table.append(cluster_records(tagged, "batch"))
        else:
            self._send(df, collection, revisions)

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read the documents of each batch's latest committed revision."""
        if self.format in FILE_FORMATS:
            return self._folder(spark, collection).read().drop("batch")
        revisions = self._published(spark, collection)
        manifest = create_local_df(
            spark, revisions.items(), f"_batch date, {REVISION_COLUMN} long"
        )
        reader = spark.read.format(self.format).options(
            **self._connector_options(collection)
        )
        documents = reader.load().withColumn("_batch", F.col(BATCH_DATE).cast("date"))
        return join_by_day(documents, manifest, manifest.columns, "semi").drop(
            "_id", *manifest.columns
        )

    def _send(
        self, df: DataFrame, collection: str, revisions: Mapping[date, int] | None
    ) -> None:
        """Write the documents, then commit their batches to the manifest.

        A database has no atomic rename to expose many documents at once, so the manifest acts as
        the commit marker. A retry resends the same ``_id`` values, so it is idempotent with a
        connector that upserts, such as MongoDB's.
        """
        spark = df.sparkSession
        published = self._published(df.sparkSession, collection)
        if revisions is None:
            batch_dates = df.select(BATCH_DATE).distinct().collect()
            revisions = {day: FIRST_REVISION for (day,) in batch_dates}
        if None in revisions:
            raise ValueError(
                f"rows without a {BATCH_DATE} cannot be published in {collection}"
            )
        pending = [
            item for item in revisions.items() if item[1] > published.get(item[0], -1)
        ]
        if not pending:
            return
        batches = create_local_df(spark, pending, BATCH_MANIFEST_SCHEMA)
        documents = join_by_day(df, batches, how="inner")
        for name, output_df in (
            (collection, documents),
            (collection + BATCH_MANIFEST, batches),
        ):
            writer = (
                with_document_ids(output_df).write.format(self.format).mode("append")
            )
            writer.options(**self._connector_options(name)).save()

    def _published(self, spark: SparkSession, collection: str) -> dict[date, int]:
        reader = spark.read.format(self.format).schema(BATCH_MANIFEST_SCHEMA)
        manifest = reader.options(
            **self._connector_options(collection + BATCH_MANIFEST)
        ).load()
        return dict(manifest.groupBy(BATCH_DATE).max(REVISION_COLUMN).collect())

    def _compression(self, df: DataFrame) -> dict[str, str]:
        is_configured = "compression" in map(str.lower, self.options)
        use_gzip = (
            self.format == "json"
            and not is_configured
            and num_partitions_for_input_size(df)
        )
        return {"compression": "gzip"} if use_gzip else {}

    def _folder(
        self,
        spark: SparkSession,
        collection: str,
        options: Mapping[str, str] | None = None,
    ) -> BatchTable:
        store = Store(
            spark, self.location, self.format, {**self.options, **(options or {})}
        )
        return store.table(collection, "batch")

    def _connector_options(self, collection: str) -> dict[str, str]:
        return {**self.options, "database": self.location, "collection": collection}


def with_document_ids(df: DataFrame) -> DataFrame:
    """Add a deterministic ``_id`` built from each row's hash and its index among duplicates."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    digest = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    return repeat_rows(
        row_counts.withColumn("_digest", digest), "_copies", "_copy"
    ).select(F.concat_ws("-", "_digest", "_copy").alias("_id"), *df.columns)
