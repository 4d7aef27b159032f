"""Predefined queries over a directory of Parquet tables, each a thin wrapper around one operator.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``labels``
    ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents.
``benchmark``
    ``item_id`` and ``text`` of the evaluation items that must not appear in training text.
``pages``
    ``page_id``, ``url`` and raw ``html``.
``conversations``
    ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.chat import format_chats
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.exact_copies import exact_duplicate_groups
from caseloom.llm.extraction import extract_main_text
from caseloom.llm.frames import in_fold, store
from caseloom.llm.lattice import read_piece_scores
from caseloom.llm.likelihood import train_language_model, score_likelihood
from caseloom.llm.mixing import fit_mixing_rates, with_copy_counts
from caseloom.llm.quality import classify_quality, compute_rule_statistics
from caseloom.llm.sampling import hash_sample
from caseloom.llm.simhash import near_duplicate_classes
from caseloom.llm.substrings import remove_repeated_substrings
from caseloom.llm.token_counts import length_histogram, read_merge_ranks
from caseloom.llm.toxicity import train_toxicity_model, score_toxicity
from caseloom.sources.tables import read_table

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def load_language_labels(
    spark: SparkSession, data_dir: str, max_rows: int = 10_000
) -> DataFrame:
    """Load the ``text`` of documents labelled as good, with their language as ``domain``.

    At most ``max_rows`` are sampled by hash, which is enough for language identification.
    """
    good_ids_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    sampled_ids_df = F.broadcast(hash_sample(good_ids_df, max_rows, "doc_id"))
    documents = read_table(spark, data_dir, "documents").join(
        sampled_ids_df, "doc_id", "left_semi"
    )
    return documents.select("text", F.col("lang").alias("domain"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of them held out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity_model(
        documents.filter(~is_held_out), labels.filter(~is_held_out)
    )
    scored_df = score_toxicity(documents, model, threshold=0.3)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's likelihood under a subword model, with a seventh held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    piece_scores = read_piece_scores(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    model = train_language_model(documents.filter(~is_held_out), piece_scores)
    scored_df = score_likelihood(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document covered by a 10-gram from a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-document sampling rates so that the languages reach their target weights."""
    documents = read_table(spark, data_dir, "documents")
    rates_df = fit_mixing_rates(
        documents, load_language_labels(spark, data_dir), LANGUAGE_WEIGHTS
    )
    return with_copy_counts(rates_df).select(
        "doc_id", "n_tokens", "posteriors", "rate", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of each 20-word window and return a hash of the remaining text."""
    cleaned_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they pass the heuristic rules and the isolation forest filter."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    statistics = store(
        compute_rule_statistics(documents.select("doc_id", "text")).drop("text")
    )
    return classify_quality(statistics, labels).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "anomaly_score"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of three."""
    documents = read_table(spark, data_dir, "documents")
    clusters_df = near_duplicate_classes(documents, shingle=3, max_distance=3)
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with the totals for that length as the context limit."""
    ranks = read_merge_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return length_histogram(read_table(spark, data_dir, "documents"), ranks)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, excluding those that are partial snapshots of longer ones."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the latest document in each group."""
    digest = F.sha2("content", 256).alias("text_sha256")
    return exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), digest, keep="largest"
    )
