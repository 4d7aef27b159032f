"""Tests for the built-in corpus queries and the pipeline, using sample and synthetic tables."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseloom.common.literal import create_local_df
from caseloom.llm import queries
from caseloom.llm.frames import store
from caseloom.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows

SQL_FOLDER = Path(queries.__file__).with_name("sql")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "name", [path.stem for path in sorted(SQL_FOLDER.glob("*.sql"))]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    sql = (SQL_FOLDER / f"{name}.sql").read_text()
    assert_matches_sql(getattr(queries, name)(spark, sample_dir), sql, sample_dir)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect()
    ) == sort_rows(scores)


def test_quality_predictions_match_labels(spark, sample_dir):
    predictions_df = queries.quality_verdicts(spark, sample_dir).filter(
        "not base_failed"
    )
    labelled_df = predictions_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert (
        labelled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.95
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a corpus with injected duplicates and benchmark contamination.

    Documents 0 to 599 are clean, except that every tenth contains a synthetic toxic term.
    """
    data_dir = tmp_path_factory.mktemp("planted")
    shared_passage = generate_text(-1, 60)
    benchmark_text = generate_text(2000, 15)
    languages = {
        n: ("de", "ijklmnop") if n % 4 == 1 else ("en", "abcdefgh") for n in range(600)
    }
    texts = {
        n: generate_text(n + 2, 120, letters) for n, (_, letters) in languages.items()
    }
    texts |= {n: f"{texts[n]} zorpling" for n in range(0, 600, 10)}
    texts |= {
        700: texts[3],
        701: texts[3].upper(),
        702: f"{generate_text(702, 80)} {benchmark_text}",
    }
    texts |= {
        n: f"{generate_text(n, 150)} own{n} {shared_passage}" for n in (703, 704)
    } | {705: shared_passage}
    rows = [
        (n, text, languages.get(n, ["en"])[0], "web", len(text))
        for n, text in texts.items()
    ]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (
            [(n, 1, int(n % 10 == 0)) for n in range(300)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        create_local_df(spark, *rows_and_schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_cases(
    spark, planted_dir, monkeypatch, tmp_path
):
    docs_df = read_table(spark, planted_dir, "documents")
    schema, removed_ids = docs_df.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, planted_dir))
        assert docs_df.schema == schema
        removed_ids[name] = {
            row.doc_id
            for row in input_df.join(docs_df, "doc_id", "left_anti").collect()
        }
    assert list(removed_ids.values()) == [
        set(range(0, 600, 10)),
        {700, 701},
        {705},
        {702},
    ]
    assert docs_df.filter("doc_id = 704").first().text.endswith("own704 ")
    assert docs_df.filter("n_chars != length(text)").count() == 0

    monkeypatch.setattr(
        "caseloom.common.scratch.shared_folder", lambda _: str(tmp_path)
    )
    (tmp_path / "other").mkdir()
    mixed_df = corpus_pipeline.run(spark, planted_dir)
    assert sorted(path.name[:5] for path in tmp_path.iterdir()) == ["other", "table"]
    assert mixed_df.join(docs_df, ["doc_id", "text"], "left_anti").count() == 0
    tokens_by_lang = dict(mixed_df.groupBy("lang").sum("n_tokens").collect())
    assert tokens_by_lang["de"] / tokens_by_lang["en"] == pytest.approx(
        0.2 / 0.5, rel=0.1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_edge_cases_and_conflicting_columns(
    spark, planted_dir, name, stage
):
    assert (
        stage(spark, create_local_df(spark, [], DOCUMENTS_SCHEMA), planted_dir).count()
        == 0
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, generate_text(5000, 30)),
        (2, generate_text(5000, 30)),
        (3, "x" * 99_999),
    ]
    input_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = stage(spark, input_df, planted_dir)
    if name == "mixing":
        # The zero-token document keeps a sampling rate of 1; the others share the token budget.
        sampled_rows = collect_sorted_rows(result_df, "doc_id", "text")
        assert (
            set(sampled_rows) <= set(rows)
            and sampled_rows.count((1, None)) == 1
            and len(sampled_rows) > 1
        )
    else:
        assert result_df.columns == input_df.columns
        assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
            set(rows) if "simhash" in name else rows
        )
