"""Disease-level queries over ``diagnoses``: demographics, time trends and comorbidity."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import comorbidity, demography, surveillance
from caseloom.operators.cleaning import clean_records
from caseloom.sources.tables import read_batches, read_codes


def disease_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct patients by disease, gender and age group, with all subtotals."""
    return demography.disease_demographic_cube(
        clean_records(read_batches(spark, data_dir))
    )


def top_diseases_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent diseases per age group and gender."""
    return demography.top_diseases_by_group(
        clean_records(read_batches(spark, data_dir))
    )


def gender_prevalence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each disease for a statistically significant gender imbalance."""
    return demography.gender_prevalence_test(read_batches(spark, data_dir))


def age_statistics_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, mean and dispersion of age per disease."""
    return demography.age_statistics_by_disease(read_batches(spark, data_dir))


def disease_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients, seniors and returning patients per disease."""
    return demography.disease_patient_counts(read_batches(spark, data_dir))


def weekday_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each disease for a disease-specific day-of-week effect."""
    return surveillance.weekday_effect_test(read_batches(spark, data_dir))


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent diseases per week, with their rank in the previous week."""
    return surveillance.weekly_rank_changes(read_batches(spark, data_dir))


def daily_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases per known disease, with a seven-day moving average and its growth."""
    return surveillance.daily_case_trend(
        read_batches(spark, data_dir), read_codes(spark, data_dir)
    )


def case_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a disease's case count is far above its weekday baseline."""
    return surveillance.case_spike_alerts(read_batches(spark, data_dir))


def first_diagnosis_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly and previously diagnosed patients per week and disease."""
    return surveillance.first_diagnosis_incidence(read_batches(spark, data_dir))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disease pairs that co-occur in patients, with their lift over chance."""
    return comorbidity.comorbidity_pairs(read_batches(spark, data_dir))


def disease_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diseases first diagnosed within 30 days after another disease."""
    return comorbidity.disease_progression(read_batches(spark, data_dir))


def comorbidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of diseases connected by shared patients."""
    return comorbidity.comorbidity_clusters(read_batches(spark, data_dir))


def frequent_disease_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four diseases across patients."""
    return comorbidity.frequent_disease_sets(read_batches(spark, data_dir))
