"""Disease surveillance time series, keyed by diagnosis date rather than batch date."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.dates import explode_date_range, week_start
from caseloom.operators.cleaning import drop_null_key
from caseloom.operators.patients import filter_complete_diagnoses
from caseloom.operators.span import get_batch_date_range

WEEKDAYS = range(1, 8)

# Chi-square critical value at the 5% significance level with six degrees of freedom.
CHI_SQUARE_CRITICAL_VALUE = 12.592


def count_daily_cases(records: DataFrame) -> DataFrame:
    """Count ``cases`` per diagnosis code and diagnosis date."""
    return (
        filter_complete_diagnoses(records)
        .groupBy("diagnosis_code", "diagnosis_date")
        .agg(F.count("*").alias("cases"))
    )


def weekday_effect_test(
    records: DataFrame, critical_value: float = CHI_SQUARE_CRITICAL_VALUE
) -> DataFrame:
    """Test whether each code's weekday distribution differs from the overall distribution.

    Uses a chi-square goodness-of-fit test. The peak is the weekday with the highest ratio of
    observed to expected cases.
    """
    weekday = F.dayofweek("diagnosis_date")
    counts_df = (
        records.filter(
            F.col("diagnosis_code").isNotNull() & F.col("diagnosis_date").isNotNull()
        )
        .groupBy("diagnosis_code")
        .agg(*(F.count_if(weekday == day).alias(f"on_{day}") for day in WEEKDAYS))
    )
    totals = counts_df.agg(F.array(*(F.sum(f"on_{day}") for day in WEEKDAYS))).scalar()
    observed_counts = [F.col(f"on_{day}") for day in WEEKDAYS]
    overall_counts = [F.col("totals")[day - 1] for day in WEEKDAYS]
    case_share = F.col("cases") / F.col("all_cases")
    terms, peak_candidates = [], []
    for day, observed, total in zip(WEEKDAYS, observed_counts, overall_counts):
        expected = case_share * total
        terms.append(
            F.when(total > 0, (observed - expected) ** 2 / expected).otherwise(0.0)
        )
        # Divide the integer counts once, so floating-point error cannot break ties between weekdays.
        peak_candidates.append(
            F.struct(
                F.try_divide(observed, total).alias("share"), F.lit(-day).alias("day")
            )
        )
    return (
        counts_df.withColumn("totals", totals)
        .withColumns(
            {
                "cases": reduce(add, observed_counts),
                "all_cases": reduce(add, overall_counts),
            }
        )
        .withColumns(
            {"chi_square": reduce(add, terms), "peak": F.greatest(*peak_candidates)}
        )
        .select(
            "diagnosis_code",
            "cases",
            "chi_square",
            (-F.col("peak.day")).alias("peak_dayofweek"),
            (F.col("peak.share") / case_share).alias("peak_ratio"),
            (F.col("chi_square") > critical_value).alias("differs"),
        )
    )


def weekly_rank_changes(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` diseases, ties included, with their rank in the previous week.

    Free-text descriptions have unbounded cardinality, so a week may be too large to rank in one
    task. A rank depends only on how many diseases have more cases, so it is computed over the
    distinct case counts, of which there are at most sqrt(2n) for n records.
    """
    counts_df = materialize(
        drop_null_key(records)
        .filter(
            F.col("diagnosis_description").isNotNull()
            & F.col("diagnosis_date").isNotNull()
        )
        .groupBy(
            week_start(F.col("diagnosis_date")).alias("week_start"),
            F.col("diagnosis_description").alias("disease"),
        )
        .agg(F.count("*").alias("cases"))
    )
    higher_counts_window = (
        Window.partitionBy("week_start")
        .orderBy(F.desc("cases"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1
    ranks_df = (
        counts_df.groupBy("week_start", "cases")
        .count()
        .select("week_start", "cases", rank.cast("int").alias("place"))
    )
    top_diseases_df = counts_df.join(
        ranks_df.filter(F.col("place") <= top_n), ["week_start", "cases"]
    )

    next_week = F.date_add("week_start", 7).alias("week_start")
    previous_cases = F.col("cases").alias("previous_cases")
    previous_counts_df = counts_df.select(next_week, "disease", previous_cases)
    previous_ranks_df = ranks_df.select(
        next_week, previous_cases, F.col("place").alias("previous_place")
    )
    return (
        top_diseases_df.join(previous_counts_df, ["week_start", "disease"], "left")
        .join(previous_ranks_df, ["week_start", "previous_cases"], "left")
        .select(
            "week_start",
            "disease",
            "cases",
            "place",
            "previous_cases",
            "previous_place",
        )
        .fillna(0, ["previous_cases"])
    )


def daily_case_trend(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Build a zero-filled daily time series for each reference code over the batch date range.

    The seven-day moving average and its growth include cases diagnosed before the first batch
    date; the running total starts on that date.
    """
    first_date, last_date = get_batch_date_range(records)
    date_spine_df = (
        codes.select(
            "diagnosis_code", first_date.alias("first"), last_date.alias("last")
        )
        .withColumn(
            "case_date", explode_date_range(F.date_sub("first", 13), F.col("last"))
        )
        .withColumn("is_shown", F.col("case_date") >= F.col("first"))
    )
    cases_df = count_daily_cases(records).withColumnRenamed(
        "diagnosis_date", "case_date"
    )
    series_df = date_spine_df.join(
        cases_df, ["diagnosis_code", "case_date"], "left"
    ).fillna(0, ["cases"])
    code_window = Window.partitionBy("diagnosis_code").orderBy("case_date")
    current_week_cases = F.sum("cases").over(code_window.rowsBetween(-6, 0))
    previous_week_cases = F.sum("cases").over(code_window.rowsBetween(-13, -7))
    running_total = F.sum(F.when(F.col("is_shown"), F.col("cases"))).over(code_window)
    return (
        series_df.withColumns(
            {
                "average_7d": current_week_cases / 7,
                "growth": F.try_divide(current_week_cases, previous_week_cases),
                "running_cases": running_total,
            }
        )
        .filter("is_shown")
        .select(
            "diagnosis_code",
            "case_date",
            "cases",
            "average_7d",
            "growth",
            "running_cases",
        )
    )


def case_spike_alerts(
    records: DataFrame, weeks: int = 4, min_score: float = 4.0
) -> DataFrame:
    """Return the days when a code's cases spike above its same-weekday mean of the prior ``weeks``.

    The score is a Poisson z-score, with one added to the variance to stabilize low counts. Only
    days with at least ``weeks`` weeks of batch history are tested.
    """
    first_date, last_date = get_batch_date_range(records)
    diagnosis_date = F.col("diagnosis_date")
    baseline_window = (
        Window.partitionBy("diagnosis_code", F.dayofweek(diagnosis_date))
        .orderBy(F.unix_date(diagnosis_date))
        .rangeBetween(-7 * weeks, -7)
    )
    baseline = F.col("baseline")
    return (
        count_daily_cases(records)
        .withColumn(
            "baseline",
            F.coalesce(F.sum("cases").over(baseline_window), F.lit(0)) / weeks,
        )
        .withColumn("score", (F.col("cases") - baseline) / F.sqrt(baseline + 1))
        .filter(
            diagnosis_date.between(F.date_add(first_date, 7 * weeks), last_date)
            & (F.col("score") > min_score)
        )
    )


def first_diagnosis_incidence(records: DataFrame) -> DataFrame:
    """Count distinct patients per week and code: all, new to the code, and new to the dataset."""
    week = F.col("week_start")
    patient_weeks_df = (
        filter_complete_diagnoses(records)
        .withColumn("week_start", week_start(F.col("diagnosis_date")))
        .select("patient_id", "diagnosis_code", week)
        .distinct()
    )
    first_seen_df = patient_weeks_df.withColumn(
        "first_week", F.min(week).over(Window.partitionBy("patient_id"))
    ).withColumn(
        "onset_week",
        F.min(week).over(Window.partitionBy("patient_id", "diagnosis_code")),
    )
    return first_seen_df.groupBy(week, "diagnosis_code").agg(
        F.count("*").alias("patients"),
        F.count_if(week == F.col("onset_week")).alias("new_cases"),
        F.count_if(week == F.col("first_week")).alias("new_patients"),
    )
