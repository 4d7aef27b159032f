"""Build small DataFrames and predicates from Python values, such as a file listing."""

from collections.abc import Collection, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Return ``rows`` as a local relation, which Spark can size and scan without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_one_of(column: str, values: Collection) -> Column:
    """Like ``isin``, but pass dates to the JVM in one Py4J call instead of several per date."""
    if values and all(type(value) is date for value in values):
        return F.expr(
            f"{column} in ({', '.join(f'date {str(day)!r}' for day in values)})"
        )
    return F.col(column).isin(*values)
