"""Follow-up alerts for seniors."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.functions.demographics import is_senior
from caseloom.operators.cleaning import drop_null_key
from caseloom.schema import BATCH_DATE
from caseloom.sources.increments import DateIndexedTable
from caseloom.streaming.base import StreamJob, start_stream


@dataclass(kw_only=True)
class SeniorAlertStream(StreamJob):
    """Alerts on visits by seniors, with a per-patient cooldown of ``quiet_days``.

    Daily batches must arrive in date order. Only alerts within the cooldown can suppress a new one,
    so each micro-batch is compared with just those stored alerts, and the job keeps no unbounded
    state.
    """

    TABLE = "streamed_senior_alerts"

    quiet_days: int = 30

    def start(self, records_df: DataFrame) -> list[StreamingQuery]:
        visits_df = (
            drop_null_key(records_df)
            .filter(is_senior(F.col("age")))
            .select("patient_id", F.col(BATCH_DATE).alias("alert_date"), "age")
        )
        self.store.versioned(self.TABLE).declare(visits_df.schema)
        return [
            start_stream(
                visits_df, self.store, self.TABLE, self._raise_alerts, self.trigger
            )
        ]

    def read(self) -> DataFrame:
        """Read the stored alerts, numbered from 1 per patient in ``alert_no``."""
        alert_no = F.row_number().over(
            Window.partitionBy("patient_id").orderBy("alert_date")
        )
        alerts_df = self._all_rows(self.TABLE)
        return alerts_df.select(
            "patient_id", "alert_date", alert_no.alias("alert_no"), "age"
        )

    def _raise_alerts(self, visits_df: DataFrame, batch_id: int) -> None:
        table = DateIndexedTable(self.store, self.TABLE, "alert_date")
        cooldown_days = max(self.quiet_days, 1)
        # Pre-aggregate to one row per patient and day so placeholder IDs cannot skew collect_list.
        daily_df = visits_df.groupBy("patient_id", "alert_date").agg(
            F.max("age").alias("age")
        )
        if date_range := table.span_of(visits_df):
            lookback_start = date.fromordinal(
                max(date_range[0].toordinal() - cooldown_days + 1, 1)
            )
            daily_df = _filter_after_cooldown(
                daily_df,
                table.between(lookback_start, date.max, before=batch_id),
                cooldown_days,
            )
        sorted_visits = F.sort_array(
            F.collect_list(F.struct("alert_date", "age"))
        ).alias("visits")
        patients_df = daily_df.groupBy("patient_id").agg(sorted_visits)
        alerts_df = patients_df.select(
            "patient_id", F.inline(_select_alert_visits(F.col("visits"), cooldown_days))
        )
        table.write(alerts_df, batch_id, date_range)


def _filter_after_cooldown(
    visits_df: DataFrame, alerts_df: DataFrame, cooldown_days: int
) -> DataFrame:
    """Keep visits at least ``cooldown_days`` after the patient's latest alert, if there is one."""
    latest_alerts_df = alerts_df.groupBy("patient_id").agg(
        F.max("alert_date").alias("last_alert")
    )
    is_due = F.col("last_alert").isNull() | (
        F.datediff("alert_date", "last_alert") >= cooldown_days
    )
    return (
        visits_df.join(latest_alerts_df, "patient_id", "left")
        .filter(is_due)
        .drop("last_alert")
    )


def _select_alert_visits(sorted_visits: Column, cooldown_days: int) -> Column:
    """Select the first visit, then each one at least ``cooldown_days`` after the last selected."""

    def append_if_due(acc: Column, visit: Column) -> Column:
        elapsed_days = F.datediff(
            visit["alert_date"], F.element_at(acc, -1)["alert_date"]
        )
        return F.when(
            elapsed_days >= cooldown_days, F.concat(acc, F.array(visit))
        ).otherwise(acc)

    return F.aggregate(sorted_visits, F.slice(sorted_visits, 1, 1), append_if_due)
