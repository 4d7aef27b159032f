"""Strict parsers for numbers and dates in string columns.

Spark's casts are too permissive (``1e2``, ``2024-3``, ``2024-03-05 anything``), and in ANSI mode
they fail the job on invalid input. These parsers return null for values not in the feed's format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats used by the feed. Anchored with \z because $ would accept a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_age(text: Column) -> Column:
    """Parse ``41``, `` +041`` or ``41.7`` as whole years; null if invalid or outside int range."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(DECIMAL_PATTERN),
        F.substring_index(trimmed, ".", 1).try_cast("int"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it exactly matches ``yyyy-MM-dd``."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Like :func:`parse_iso_date`, but allow leading and trailing spaces."""
    return parse_iso_date(F.trim(text))
