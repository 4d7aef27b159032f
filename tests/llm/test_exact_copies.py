import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseloom.llm import exact_copies
from caseloom.llm.exact_copies import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    lower_ascii,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import ExecutionTracker, sort_rows, collect_sorted_rows, settings


def reference_exact_duplicates(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWERCASE_TABLE)].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), content


def make_shuffled_rows():
    rng = random.Random(5)
    prefix = generate_text(0, 40)
    texts = [*EDGE_CASE_TEXTS, "É", "é", "İ", "i", "K", "k", "a", "a\0", "a\0\0"]
    texts += [f"{prefix} {n}" for n in range(150)] + [
        generate_text(n, 5) for n in range(150)
    ]
    sampled_texts = [rng.choice(texts) for _ in range(900)] + [prefix] * 450
    mixed_case_texts = [
        text.upper() if text and rng.random() < 0.3 else text for text in sampled_texts
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-5000, 5000), len(mixed_case_texts) - 2),
    ]
    return rng.sample(list(zip(reversed(ids), mixed_case_texts)), len(mixed_case_texts))


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("range_bytes", [1 << 25, 5000])
def test_duplicate_groups_match_reference(spark, keep, best, range_bytes):
    rows = make_shuffled_rows()
    result_df = exact_duplicate_groups(
        documents(spark, rows), "content", keep=keep, range_bytes=range_bytes
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_exact_duplicates(rows, best)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    xxhash64, rows = F.xxhash64, make_shuffled_rows()
    monkeypatch.setattr(F, "xxhash64", lambda value: xxhash64(value) % 2)
    result_df = exact_duplicate_groups(
        documents(spark, rows), "content", range_bytes=20_000
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_exact_duplicates(rows, min)
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(1, 600_000)
    rows = [(1, "a")] * 300 + [(None, "A"), (2, "a"), (1, "b"), *[(None, "c")] * 300]
    rows += [
        (3, None),
        (4, ""),
        (5, f"{long_text} x"),
        (6, f"{long_text} y"),
        (7, f"{long_text} X"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(
            ["content", "range", "run", "head", "keep_id", "carried"], F.lit("extra")
        )
    )
    assert collect_sorted_rows(
        exact_duplicate_groups(input_df, "content")
    ) == sort_rows(reference_exact_duplicates(rows, min))
    short_groups_df = exact_duplicate_groups(
        input_df.where("length(text) = 1"), "content", range_bytes=999
    )
    assert collect_sorted_rows(short_groups_df) == sort_rows(
        reference_exact_duplicates(rows[:603], min)
    )

    deduped_df = drop_exact_duplicates(input_df)
    assert (
        deduped_df.columns == input_df.columns
        and deduped_df.where("content != 'extra'").count() == 0
    )
    expected = [(1, "a"), (1, "b"), (None, "c"), (3, None), *rows[-3:-1]]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_supports_custom_normalization(spark):
    docs_df = documents(spark, [(1, " a"), (2, "a "), (3, "A")])
    assert collect_sorted_rows(drop_exact_duplicates(docs_df, normalize=F.trim)) == [
        (1, " a"),
        (3, "A"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).count() == 0


def test_duplicates_and_shared_prefixes_do_not_skew_range_partitions(spark):
    id_str = F.col("id").cast("string")
    text_variants = F.array(
        F.lit("copy " * 8), F.concat(F.lit("same " * 7), id_str), F.sha1(id_str)
    )
    texts_df = spark.range(0, 30_000, 1, 4).select(
        text_variants[F.col("id") % 3].alias("text")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        splitters = exact_copies._sample_splitters(texts_df, lower_ascii, 1 << 25)
    partitioned_df = exact_copies._partition_by_range(
        texts_df.toDF("content"), splitters
    )
    partition_sizes = Counter(
        partitioned_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert max(partition_sizes.values()) < 2 * 30_000 / 30


def test_shuffles_once_and_uses_no_python_udfs(spark):
    docs_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    tracker = ExecutionTracker(spark)
    exact_duplicate_groups(docs_df).collect()
    assert not any(re.search("Python|Arrow|Pandas", plan) for plan in tracker.plans())
    assert tracker.total("shuffle records written") < 1.2 * 5000
