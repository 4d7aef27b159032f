"""Readers for the Parquet tables in a data directory, used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.schema import BATCH_DATE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_batches(
    spark: SparkSession, data_dir: str, name: str = "diagnoses"
) -> DataFrame:
    """Read a table of records, renaming ``file_date`` to the batch date column."""
    return read_table(spark, data_dir, name).withColumnRenamed("file_date", BATCH_DATE)


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of unique ``diagnosis_code`` values and canonical descriptions."""
    return read_table(spark, data_dir, "diagnosis_codes")


def with_file_date(df: DataFrame) -> DataFrame:
    """Rename the batch date column back to ``file_date``, its name in the source tables."""
    return df.withColumnRenamed(BATCH_DATE, "file_date")
