import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from caseloom.common.literal import create_local_df
from caseloom.llm.decontamination import (
    BenchmarkWindowIndex,
    PrefixIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import ExecutionTracker, sort_rows, collect_sorted_rows, settings


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_contamination(text, items, containment):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            offsets, shingle_size = range(max(len(window) - 2, 1)), min(len(window), 3)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + o : start + o + shingle_size]
                    == window[o : o + shingle_size]
                    for o in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    "containment, shard_bytes", [(1, 10**6), (1, 400), (0.5, 10**6), (0.5, 400)]
)
def test_hits_match_brute_force_reference(spark, containment, shard_bytes):
    rng = random.Random(3)
    items = [
        (n, generate_text(n, num_words, vocabulary=40))
        for n, num_words in enumerate([25, 25, 10, 9, 4, 12], 6)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "no id"),
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "É ß"),
    ]
    texts = [*EDGE_CASE_TEXTS, "has no-id", "é ß"]
    for seed in range(40):
        words = rng.choice(items[:6])[1].split()[rng.choice([0, 0, 1, 5]) :]
        if words and seed % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            f"{generate_text(seed, seed % 4)} {rng.choice([' ', ', ', '_']).join(words).title()}"
        )
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        containment=containment,
        shard_bytes=shard_bytes,
    )
    expected = [
        (n, *reference_contamination(text, items, containment))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)
    assert 15 < result_df.filter("contaminated").count() < len(texts) - 5


def test_sharded_benchmark_scans_corpus_three_times(spark, tmp_path):
    items = [
        (n, " ".join(f"item{n}word{position}" for position in range(12)))
        for n in range(4)
    ]
    rows = [
        (n, f"{generate_text(n, 50)} {items[n][1] if n < 4 else ''}")
        for n in range(1000)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "corpus"))
    corpus_df = spark.read.parquet(str(tmp_path / "corpus"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        tracker = ExecutionTracker(spark)
        result_df = find_contamination(
            corpus_df, make_benchmark_df(spark, items), shard_bytes=200
        )
        hits = collect_sorted_rows(
            result_df.filter("contaminated"), "doc_id", "hit_spans", "item_ids"
        )
    assert hits == [(n, [(50, 62)], [str(n)]) for n in range(4)]
    assert sum(f"{tmp_path}/corpus]" in plan for plan in tracker.plans()) == 3


def test_indexes_only_rarest_shingle_per_window():
    window_index = BenchmarkWindowIndex(
        pa.table({"item_id": ["1"], "text": ["a b c d e f g h i j"]}), 10, 3
    )
    frequencies = np.full(len(window_index.shingles.hashes), 9)
    frequencies[window_index.shingle_at[5]] = 1
    assert PrefixIndex(window_index, frequencies, 1).offset_of.tolist() == [5]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_local_df(
        spark, [(1, "a b c d e"), (2, "f g h i j")], "doc_id long, text string"
    )
    result_df = find_contamination(
        docs_df.coalesce(1), make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    )
    assert result_df.filter("contaminated").count() == 0


def test_preserves_clean_rows_regardless_of_ids_and_columns(spark):
    benchmark_text = "q r s t u v w x y z"
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, benchmark_text),
        (None, None),
        (None, benchmark_text),
        (2, generate_text(1, 600_000)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*rows, (3, f"{rows[-1][1]} {benchmark_text}")])
    )
    clean_df = drop_contaminated(
        input_df, make_benchmark_df(spark, [(1, benchmark_text)])
    )
    assert clean_df.columns == input_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        rows[i] for i in (0, 1, 3, 5)
    )
    contaminated_row = (
        find_contamination(input_df, make_benchmark_df(spark, [(1, benchmark_text)]))
        .filter("doc_id = 3")
        .first()
    )
    assert list(map(tuple, contaminated_row.hit_spans)) == [(600_000, 600_010)]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
