"""A persistent registry with one current row per patient."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.counting import packed_max_by
from caseloom.functions.demographics import FEMALE, GENDERS, MALE, senior_label
from caseloom.operators.cleaning import drop_null_key
from caseloom.schema import BATCH_DATE
from caseloom.sources.increments import MergeOnReadTable
from caseloom.sources.store import Store


class PatientRegistry:
    """Each patient's first and last batch dates, record count, and latest known age and gender.

    Each load writes a delta covering only its own patients, and deltas are merged on read. The
    registry tracks which days have been applied, so reloading a day is idempotent. It also stores
    the as-of dates for age and gender, so days may arrive out of order.
    """

    def __init__(self, store: Store, name: str = "patient_register"):
        self.table = MergeOnReadTable(store, name, _merge_entries)

    def upsert(self, records: DataFrame) -> list[date]:
        """Upsert complete batches and return the newly applied days."""
        version = self.table.changes.latest()
        applied_days = [] if version is None else self.table.changes.note(version)
        days = [day for (day,) in records.select(BATCH_DATE).distinct().collect()]
        new_days = sorted(day for day in days if day.isoformat() not in applied_days)
        if version is not None and not new_days:
            return []

        entries = _to_registry_entries(
            drop_null_key(records).filter(F.col(BATCH_DATE).isin(new_days))
        )
        all_days = sorted([*applied_days, *map(date.isoformat, new_days)])
        self.table.write(
            _merge_entries(entries), 0 if version is None else version + 1, all_days
        )
        return new_days

    def read(self) -> DataFrame:
        return self.table.read().drop("age_as_of", "gender_as_of")


def _to_registry_entries(records: DataFrame) -> DataFrame:
    """Map each record to an unaggregated registry row."""
    batch_date = F.col(BATCH_DATE)
    return records.select(
        "patient_id",
        batch_date.alias("first_file_date"),
        batch_date.alias("last_file_date"),
        F.lit(1).cast("long").alias("records"),
        "age",
        batch_date.alias("age_as_of"),
        F.when(F.col("gender").isin(*GENDERS), F.col("gender")).alias("gender"),
        batch_date.alias("gender_as_of"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per patient. Ties on the latest day prefer the highest age and F over M."""
    age_day, age = packed_max_by(F.unix_date("age_as_of"), F.col("age"))
    gender_day, is_female = packed_max_by(
        F.unix_date("gender_as_of"), F.col("gender") == FEMALE
    )
    return entries.groupBy("patient_id").agg(
        F.min("first_file_date").alias("first_file_date"),
        F.max("last_file_date").alias("last_file_date"),
        F.sum("records").alias("records"),
        age.alias("age"),
        F.date_from_unix_date(age_day).alias("age_as_of"),
        F.when(is_female == 1, FEMALE).when(is_female == 0, MALE).alias("gender"),
        F.date_from_unix_date(gender_day).alias("gender_as_of"),
        senior_label(age).alias("senior_citizen_flag"),
    )
