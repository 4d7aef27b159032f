"""Time-based train/test split on the batch date."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.schema import BATCH_DATE


class HoldoutSplit(NamedTuple):
    """Batches from ``first_day`` through ``cutoff`` are for training; later ones are held out."""

    first_day: date
    cutoff: date


def make_holdout_split(records: DataFrame, holdout_days: int) -> HoldoutSplit:
    """Hold out the last ``holdout_days`` of batches. Empty input gets an arbitrary split."""
    min_date, max_date = records.agg(F.min(BATCH_DATE), F.max(BATCH_DATE)).first()
    if max_date is None:
        min_date = max_date = date(1970, 1, 1)
    return HoldoutSplit(min_date, max_date - timedelta(holdout_days))
