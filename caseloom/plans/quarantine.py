"""Quarantine records that violate a format rule."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.common.concurrency import run_concurrently
from caseloom.operators.layout import cluster_records
from caseloom.operators.quality import add_rule_violations
from caseloom.sources.store import Store

ACCEPTED_TABLE = "accepted_records"
QUARANTINED_TABLE = "quarantined_records"


def quarantine_bad_records(raw_df: DataFrame, codes: DataFrame, store: Store) -> None:
    """Write each record unchanged to the accepted table or, with its reasons, to quarantine."""
    checked_df = add_rule_violations(raw_df, codes)
    is_valid = F.col("reasons") == ""
    accepted_df = cluster_records(
        checked_df.filter(is_valid).drop("reasons"), sized_like=raw_df
    )
    quarantined_df = cluster_records(checked_df.filter(~is_valid), sized_like=raw_df)
    run_concurrently(
        store.spark,
        [
            partial(store.table(ACCEPTED_TABLE).append, accepted_df),
            partial(store.table(QUARANTINED_TABLE).append, quarantined_df),
        ],
    )
