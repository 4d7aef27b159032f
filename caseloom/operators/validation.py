"""The checks and casts that every batch goes through first."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from caseloom.functions.parsing import parse_age, parse_date
from caseloom.schema import RECORD_COLUMNS, RECORD_SCHEMA, get_batch_keys


class MissingColumnsError(ValueError):
    """A batch lacks mandatory columns; ``columns`` names all of them."""

    def __init__(self, columns: Sequence[str], source: str = "the batch"):
        super().__init__(f"{source} lacks the mandatory columns {', '.join(columns)}")
        self.columns = list(columns)


def missing_columns(
    present: Iterable[str], required: Sequence[str] = RECORD_COLUMNS
) -> list[str]:
    """The required names that are not present. Case and spaces matter; order does not."""
    names = set(present)
    return [name for name in required if name not in names]


def require_columns(
    records: DataFrame, required: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Pass ``records`` on unchanged, or raise :class:`MissingColumnsError`. No job runs."""
    if missing := missing_columns(records.columns, required):
        raise MissingColumnsError(missing)
    return records


def conform_types(
    records: DataFrame, schema: StructType = RECORD_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast to the columns of ``schema``, dropping all others but the batch date and ``keep``.

    A value that cannot be read becomes null, whether or not the session runs in ANSI mode.
    """
    require_columns(records, schema.fieldNames())
    casts = [
        _cast(F.col(column.name), records.schema[column.name].dataType, column.dataType)
        for column in schema
    ]
    named = [cast.alias(name) for cast, name in zip(casts, schema.fieldNames())]
    return records.select(*get_batch_keys(records), *keep, *named)


def _cast(value: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return value
    if isinstance(target, IntegerType) and not isinstance(source, NumericType):
        return parse_age(value.cast("string"))
    if isinstance(target, DateType) and isinstance(source, StringType | NumericType):
        return parse_date(value.cast("string"))
    return value.try_cast(target)
