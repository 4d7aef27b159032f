import json
import pickle
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from caseloom.common.literal import create_local_df
from caseloom.operators.expansion import repeat_rows
from caseloom.sources.documents import DocumentTarget, with_document_ids
from tests.support import (
    RECORD_SCHEMA,
    day,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
    get_file_mtimes,
)

ROWS = [
    make_record(),
    make_record(),
    make_record("", None, None, " a ", 'say "é😀"\n'),
    make_record(on=1),
]


def test_publish_is_idempotent(spark, tmp_path):
    target = DocumentTarget(str(tmp_path))
    target.publish(records(spark, ROWS[:3]), "visits")
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        target.publish(records(spark, ROWS[3:]), "visits")
    assert collect_sorted_rows(target.read(spark, "visits")) == sort_rows(ROWS)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_each_json_line_is_a_complete_document(spark, tmp_path):
    DocumentTarget(str(tmp_path)).publish(records(spark, ROWS[3:]), "visits")
    (part_file,) = tmp_path.rglob("part-*.json")
    assert json.loads(part_file.read_text()) == {
        "patient_id": "P1",
        "age": 40,
        "gender": "F",
        "diagnosis_code": "A10",
        "diagnosis_description": "Asthma",
        "diagnosis_date": "2024-01-02",
        "batch_date": day(1).isoformat(),
    }


@pytest.fixture
def database(spark, tmp_path):
    # Fake document database that stores each document in a file named after its ID.
    def get_collection_dir(options):
        return Path(options["uri"], options["database"], options["collection"])

    class UpsertWriter(DataSourceWriter):
        def __init__(self, options):
            self.folder = get_collection_dir(options)

        def write(self, rows):
            self.folder.mkdir(parents=True, exist_ok=True)
            for row in rows:
                (self.folder / row["_id"]).write_bytes(pickle.dumps(row.asDict()))
            return WriterCommitMessage()

    class CollectionReader(DataSourceReader):
        def __init__(self, options, schema):
            self.folder = get_collection_dir(options)
            self.names = schema.fieldNames()

        def read(self, partition):
            for path in self.folder.glob("*"):
                yield tuple(map(pickle.loads(path.read_bytes()).get, self.names))

    class Database(DataSource):
        def schema(self):
            return f"_id string, _revision long, {RECORD_SCHEMA}"

        def reader(self, schema):
            return CollectionReader(self.options, schema)

        def writer(self, schema, overwrite):
            assert not overwrite
            return UpsertWriter(self.options)

    spark.dataSource.register(Database)
    return DocumentTarget("clinic", "Database", {"uri": str(tmp_path)})


def test_connector_reuses_ids_on_retry_and_reads_only_committed_batches(
    spark, database, tmp_path, monkeypatch
):
    def fail_on_commit(df):
        return with_document_ids(df) if "patient_id" in df.columns else 1 / 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("caseloom.sources.documents.with_document_ids", fail_on_commit)
        database.publish(records(spark, ROWS).repartition(1), "visits")
    assert database.read(spark, "visits").count() == 0

    database.publish(records(spark, ROWS).repartition(3), "visits")
    documents = (
        pickle.loads(path.read_bytes())
        for path in (tmp_path / "clinic" / "visits").iterdir()
    )
    assert sorted(document["patient_id"] for document in documents) == [
        "",
        "P1",
        "P1",
        "P1",
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    database.publish(records(spark, ROWS), "visits")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_corrected_batch_supersedes_earlier_revisions(spark, database):
    database.publish(records(spark, ROWS), "visits")
    database.publish(
        corrected_df := records(spark, [make_record("P2")]), "visits", {day(0): 7}
    )
    database.publish(records(spark, ROWS), "visits", {day(0): 3})
    actual = collect_sorted_rows(database.read(spark, "visits"), *corrected_df.columns)
    assert actual == sort_rows([make_record("P2"), ROWS[3]])


def test_document_ids_are_unique_for_rows_with_nulls_and_maps(spark):
    rows = [
        ("x", None, None),
        (None, "x", None),
        (None, "x", {"a": "1"}),
        (None, "x", {"a": "1"}),
    ]
    documents_df = with_document_ids(
        create_local_df(spark, rows, "a string, b string, c map<string,string>")
    )
    assert documents_df.select("_id").distinct().count() == 4


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = create_local_df(
        spark, [("a", 1001), ("b", 0), ("c", 1)], "name string, copies long"
    )
    repeated_df = repeat_rows(counts_df, "copies", "copy", rows_per_chunk=100)
    expected = [("c", 1), *(("a", copy_number) for copy_number in range(1, 1002))]
    assert collect_sorted_rows(repeated_df, "name", "copy") == sort_rows(expected)
    assert (
        repeated_df.filter("name = 'a'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
