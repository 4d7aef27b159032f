import numpy as np
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df
from caseloom.llm import key_filter
from caseloom.llm.key_filter import build_bloom_filter, might_contain


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom_filter = build_bloom_filter(spark.range(-30_000, 30_000, 2), 30_000)
    matched_df = spark.range(-30_000, 30_000).filter(
        might_contain(spark, bloom_filter, F.col("id"))
    )
    assert matched_df.filter("id % 2 = 0").count() == 30_000
    assert matched_df.filter("id % 2 != 0").count() < 0.02 * 30_000


def test_matches_boundary_and_duplicate_keys(spark):
    keys = [-(2**63), 2**63 - 1, 0, 0, -1]
    bloom_filter = build_bloom_filter(
        create_local_df(spark, [(key,) for key in keys], "key long"), 1000
    )
    assert bloom_filter.may_hold(np.array(keys)).all()


def test_over_capacity_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 100)
    bloom_filter = build_bloom_filter(spark.range(3000), 3000)
    assert (
        len(bloom_filter.words) == 100 and bloom_filter.may_hold(np.arange(3000)).all()
    )


def test_empty_filter_matches_nothing(spark):
    assert not build_bloom_filter(spark.range(0), 0).may_hold(np.arange(100)).any()
