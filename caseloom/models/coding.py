"""Predict diagnosis codes from descriptions that may contain typos or extra notes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.common.scratch import materialize
from caseloom.functions.counting import most_frequent
from caseloom.models.holdout import make_holdout_split
from caseloom.schema import BATCH_DATE

NGRAM_SIZE = 3


def predict_codes(train_df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return a ``predicted_code`` for each of the distinct ``descriptions``.

    ``train_df`` holds ``records`` counts by description and listed code. A description seen in
    training gets its most frequent code. An unseen one is fuzzy-matched by character trigrams
    against each code's canonical (most frequent) description and gets the code it covers best,
    with rare trigrams weighted higher. If nothing matches, it gets the most frequent code overall.
    """
    description = F.col("diagnosis_description")
    code = F.col("diagnosis_code")
    majority_codes = train_df.groupBy(description).agg(
        most_frequent(code).alias("voted_code")
    )
    canonical_names = materialize(
        train_df.groupBy(code).agg(
            most_frequent(description).alias("name"), F.sum("records").alias("records")
        )
    )
    fallback_code = canonical_names.agg(most_frequent(code)).scalar()

    lookup_df = descriptions.select(description).join(
        majority_codes, "diagnosis_description", "left"
    )
    unseen_df = lookup_df.filter(F.col("voted_code").isNull()).select(description)
    # Key on a hash because descriptions can be long. Each n-gram joins to at most one row per
    # listed code, and most join to very few.
    hash_key = F.md5(description).alias("key")
    coverage_df = (
        unseen_df.select(hash_key, F.explode(_char_ngrams(description)).alias("gram"))
        .join(materialize(_compute_ngram_weights(canonical_names)), "gram")
        .groupBy("key", code, "total", "records")
        .agg(F.sum("weight").alias("matched"))
    )
    # A name's unmatched n-grams are penalized, so a long name outranks a shorter name it contains
    # only if the description matches most of the extra n-grams.
    sort_key = F.struct(
        (F.col("total") - 2 * F.col("matched")).alias("cost"), -F.col("records"), code
    )
    best_matches = coverage_df.groupBy("key").agg(
        F.min(sort_key)["diagnosis_code"].alias("closest_code")
    )
    return (
        lookup_df.select("*", hash_key)
        .join(best_matches, "key", "left")
        .select(
            description,
            F.coalesce("voted_code", "closest_code", fallback_code).alias(
                "predicted_code"
            ),
        )
    )


def _char_ngrams(text: Column) -> Column:
    """Return the distinct character n-grams of the text, ignoring case and combining accents."""
    normalized = F.regexp_replace(F.lower(text), r"\p{M}", "")
    padded = F.concat(
        F.lit(" "), F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "), F.lit(" ")
    )
    # A lookahead extracts overlapping n-grams in one pass; substring calls would rescan the text.
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{NGRAM_SIZE}}}))"), 1)
    )


def _compute_ngram_weights(canonical_names: DataFrame) -> DataFrame:
    """Return the n-grams of each code's canonical name with IDF weights, in thousandths."""
    num_names = canonical_names.agg(F.count("*")).scalar()
    doc_frequency = F.count("*").over(Window.partitionBy("gram"))
    return (
        canonical_names.select(
            "diagnosis_code",
            "records",
            F.explode(_char_ngrams(F.col("name"))).alias("gram"),
        )
        .withColumn("holders", doc_frequency)
        .withColumn("weight", F.ceil(1000 * F.log1p(num_names / F.col("holders"))))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("diagnosis_code")))
        .drop("holders")
    )


def code_from_description(
    records: DataFrame, codes: DataFrame, holdout_days: int = 7
) -> DataFrame:
    """Predict codes for records without a listed code and, for evaluation, the holdout batches.

    The model trains on the remaining records. Returns one row per description and recorded code.
    """
    in_train_period = (
        F.col(BATCH_DATE) <= make_holdout_split(records, holdout_days).cutoff
    )
    group_cols = ["diagnosis_description", "diagnosis_code"]
    listed_codes = codes.select("diagnosis_code", F.lit(True).alias("is_listed"))
    counts = materialize(
        records.filter(F.col("diagnosis_description").isNotNull())
        .join(listed_codes, "diagnosis_code", "left")
        .groupBy(
            *group_cols,
            (in_train_period & F.col("is_listed").isNotNull()).alias("teaches"),
        )
        .agg(F.count("*").alias("records"))
    )
    inference_df = counts.filter(~F.col("teaches")).drop("teaches")
    descriptions = inference_df.select("diagnosis_description").distinct()
    predictions = predict_codes(counts.filter("teaches"), descriptions)
    return inference_df.join(predictions, "diagnosis_description")
