"""String normalization that only affects spaces and ASCII letters.

``upper`` and ``lower`` also convert accented and non-Latin letters, sometimes changing the string
length, which can collapse distinct values into one.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def trim_upper(text: Column) -> Column:
    """Trim ``text`` and uppercase its ASCII letters. Return null if the result is empty."""
    trimmed = F.trim(text)
    uppercased = F.when(_is_ascii(trimmed), F.upper(trimmed)).otherwise(
        F.translate(trimmed, ascii_lowercase, ascii_uppercase)
    )
    return F.when(trimmed != "", uppercased)


def trim_lower(text: Column) -> Column:
    """Trim ``text`` and lowercase its ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
