import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, settings


def make_embeddings_df(spark, vectors):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    return df.repartition(3)


def make_correlated_vectors(count, dim=6):
    rng = np.random.default_rng(dim)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def whitened(df, model):
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy_svd(spark, count_copies):
    # With an offset this large, squaring before centring would cause catastrophic cancellation.
    distinct_vectors = make_correlated_vectors(200) + 1e9
    vectors = np.repeat(distinct_vectors, [100, 7, *[1] * 198], axis=0)
    train_vectors = vectors if count_copies else distinct_vectors
    _, stddevs, axes = np.linalg.svd(
        (train_vectors - train_vectors.mean(axis=0)) / math.sqrt(len(train_vectors))
    )
    axes *= np.sign(axes[np.arange(6), np.abs(axes).argmax(axis=1)])[:, None]

    df = make_embeddings_df(spark, vectors.tolist())
    model = fit_whitening(df, components=4, count_copies=count_copies)
    expected = (vectors - train_vectors.mean(axis=0)) @ axes[:4].T / stddevs[:4]
    assert np.array(whitened(df, model)) == pytest.approx(expected, abs=1e-4)
    assert model.explained == pytest.approx(stddevs[:4] ** 2 / (stddevs**2).sum())
    assert (model.rows, model.weight, model.vectors.count()) == (
        305,
        len(train_vectors),
        200,
    )
    assert model.identity_error < 1e-9


def test_invalid_vectors_yield_null_and_are_excluded_from_fit(spark):
    valid_vectors = [*make_correlated_vectors(20, 3).tolist(), [0.0, 1.0, 2.0]]
    invalid_vectors = [None, [], [1.0, 2.0], [None, *valid_vectors[-1]]]
    invalid_vectors += [[value, 1.0, 2.0] for value in (None, math.nan, math.inf)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid_vectors, [-0.0, 1.0, 2.0], *invalid_vectors])
    )
    df = df.withColumns(dict.fromkeys(["vector", "weight", "whitened"], F.lit("extra")))
    model = fit_whitening(df)
    actual = whitened(df, model)
    assert actual[22:] == [None] * len(invalid_vectors) and actual[20] == actual[21]
    assert model.sums == pytest.approx(np.sum(valid_vectors, axis=0))

    duplicated_df = df.union(df).withColumn("vec_id", F.lit(None).cast("long"))
    result_df = whiten(duplicated_df, model)
    assert result_df.columns == df.columns and result_df.count() == 2 * len(actual)
    assert collect_sorted_rows(
        result_df.select("digest", "copies", "`a.b`").distinct()
    ) == [("extra",) * 3]


def test_drops_zero_variance_components_and_keeps_tied_components(spark):
    coplanar_vectors = [
        [x, y, x + y, 5.0] for x, y in [(1.0, -1.0), (0.0, 1.0), (-1.0, 0.0)]
    ]
    low_rank_model = fit_whitening(make_embeddings_df(spark, coplanar_vectors))
    assert len(low_rank_model.variances) == 2 and low_rank_model.identity_error < 1e-9
    tied_model = fit_whitening(
        make_embeddings_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    )
    assert (
        tied_model.explained == pytest.approx([0.5, 0.5])
        and tied_model.identity_error < 1e-9
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_empty_input_or_single_distinct_vector_has_no_components(spark, copies):
    df = make_embeddings_df(spark, [[0.1, 0.7]] * copies)
    assert whitened(df, fit_whitening(df, count_copies=True)) == [[]] * copies


@pytest.mark.parametrize("common", [[1.0, 1.0], None])
def test_frequent_vector_does_not_cause_partition_skew(spark, common):
    unique_vector = F.when(F.col("id") % 3 > 0, F.array(F.sin("id"), F.cos("id")))
    vector = F.coalesce(unique_vector, F.lit(common).cast("array<double>"))
    df = spark.range(0, 9000, 1, 4).withColumn("embedding", vector)
    model = fit_whitening(df)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, shuffle_join_conf):
        partition_counts_df = (
            whiten(df, model)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.count("whitened"))
        )
        assert max(row.rows for row in partition_counts_df.collect()) < 9000 / 10
