"""Small test corpora. All documents, toxic terms, pages and chat turns are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.literal import create_local_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "É ß İ 漢字 😀 no break \x00 ▁mark",
    "x" * 5000,
    "same " * 70,
    "a line\n\na line\n \na line\r\nlast",
]


def generate_text(
    seed: int, num_words: int, letters: str = "abcdefgh", vocabulary: int = 3000
) -> str:
    """Generate ``num_words`` random words from a seed-independent vocabulary built from ``letters``."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(letters[int(digit, 8)] for digit in f"{n:o}") for n in word_ids
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWERCASE_TABLE) if lower else text
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_local_df(spark, rows, f"doc_id long, {label_col} int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one with a dotted name."""
    column_names = (
        "row digest start stretch spans removed_spans hit_spans item_ids n_words n_hit fingerprint"
        " leader cell score predicted rate copies copy bucket word domain count kept part block a.b"
    )
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})
