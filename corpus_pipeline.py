"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory described in
``caseloom.llm.queries``. All stages except the last preserve their input columns. See each stage's
operator for how it handles nulls, empty texts and duplicate rows. Every stage returns empty output
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.common.scratch import interim_tables
from caseloom.llm.decontamination import drop_contaminated
from caseloom.llm.frames import store
from caseloom.llm.mixing import fit_mixing_rates, resample
from caseloom.llm.queries import LANGUAGE_WEIGHTS, load_language_labels
from caseloom.llm.simhash import drop_near_duplicates
from caseloom.llm.substrings import remove_repeated_substrings
from caseloom.llm.toxicity import drop_toxic, train_toxicity_model
from caseloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Keep all if no label is toxic."""
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs_df, train_toxicity_model(training_df, labels_df), threshold=0.3
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs_df, shingle=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Texts that had no words to begin with are kept.
    """
    nested_df = docs_df.select(F.struct("*").alias("row"), "doc_id", "text")
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        updated_row = updated_row.withField(
            "n_chars", n_chars.cast(docs_df.schema["n_chars"].dataType)
        )
    cleaned_df = remove_repeated_substrings(nested_df, window=20).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def remove_contaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs_df, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_languages(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target language weights, preserving total size.

    Adds ``n_tokens``, ``posteriors``, ``rate``, ``copies`` and each row's ``copy`` number.
    """
    return resample(
        docs_df,
        fit_mixing_rates(
            docs_df, load_language_labels(spark, sf_dir), LANGUAGE_WEIGHTS
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory.

    Once a result is written, the previous result and the stage's intermediate tables are deleted.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    with interim_tables() as keep_only:
        for _, stage in STAGES:
            docs_df = keep_only(store(stage(spark, docs_df, sf_dir)))
    return docs_df
