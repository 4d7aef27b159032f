"""Schema and batch keys for diagnosis records."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

# The six required record columns, in output order.
RECORD_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("diagnosis_code", StringType()),
        StructField("diagnosis_description", StringType()),
        StructField("diagnosis_date", DateType()),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.fieldNames())

# The date of the record's source file. Never null.
BATCH_DATE = "batch_date"


def get_batch_keys(records: DataFrame) -> list[str]:
    """Return the columns that identify a batch in ``records``.

    A DataFrame with a ``batch_date`` column holds multiple batches, which the daily operators
    process independently in one pass. Without that column it is a single batch.
    """
    return [BATCH_DATE] if BATCH_DATE in records.columns else []
