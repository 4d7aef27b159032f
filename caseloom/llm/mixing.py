"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Sampling document i at rate r_i then contributes, in expectation, the sum of
r_i * tokens_i * posterior_ik tokens to domain k. The rates are fitted to the targets by
non-negative least squares. Everything runs as DataFrame expressions, with no Python UDFs.
"""

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import store, text_digest, left_join_lookup

log = logging.getLogger(__name__)

# Catch-all for labelled texts whose domain is not among the targets. Its target weight is zero.
OTHER = "(other)"
# Words are hashed into this many buckets, which bounds the size of the broadcast classifier.
WORD_BUCKETS = 1 << 16
SMOOTHING = 0.1
# Materialize the rates at this step interval to keep the query plan small.
STEPS_PER_TABLE = 8


def fit_mixing_rates(
    documents: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Return each document's ``n_tokens``, ``posteriors`` (a map by domain) and fitted ``rate``.

    The result omits the text; rows are keyed by ``doc_id`` and the text's ``digest``.

    ``labelled`` has ``text`` and ``domain`` columns, where a domain is e.g. a source or language.
    ``targets`` maps domains to weights, which need not be normalized. The weights split the
    ``total_tokens`` budget, which defaults to the corpus size. Tokens are delimited by ASCII
    whitespace.

    Fitting stops once every domain is within ``tolerance`` of its target, as a fraction of the
    total. If the targets are infeasible, the closest mixture is returned and a warning is logged.

    Labelled rows with no domain or no words are ignored. Targets with no labelled text are dropped
    and the rest are renormalized; if none remain, every rate is 1. A null or empty text has zero
    tokens, the prior as its posteriors, and rate 1. Duplicate rows each count towards the totals
    but produce a single output row. Ids may be null or non-unique. Empty input returns no rows.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("target weights cannot be negative")
    domains, posteriors = _classify_domains(documents, labelled, list(targets))
    weights = [targets.get(domain, 0.0) for domain in domains]
    rates = _fit_rates(posteriors, weights, total_tokens, tolerance, max_steps)
    by_domain = F.map_from_arrays(F.lit(domains).cast("array<string>"), "posterior")
    return rates.select(
        "doc_id", "digest", "n_tokens", by_domain.alias("posteriors"), "rate"
    )


def with_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by hash-based stochastic rounding, so its expected value equals ``rate``."""
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "digest"), 11
    ) / float(1 << 53)
    return rates.withColumn("copies", F.floor(F.col("rate") + uniform))


def resample(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Join each row to its rate and repeat it ``copies`` times, numbered in the ``copy`` column."""
    keys = {"doc_id": F.col("doc_id"), "digest": text_digest()}
    sampled = left_join_lookup(documents, with_copy_counts(rates, seed), **keys).filter(
        "copies > 0"
    )
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, F.lit(0.0))


def _split_words(text_col: str) -> Column:
    """Split text into words. The array may contain empty strings but is never empty.

    Whitespace is replaced with spaces first because splitting on a single space is fastest.
    """
    return F.split(
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[\t-\r]", " "), " "
    )


def _hash_bucket(word_col: str) -> Column:
    return F.xxhash64(word_col).bitwiseAND(WORD_BUCKETS - 1)


def _classify_domains(
    documents: DataFrame, labelled: DataFrame, targets: list[str]
) -> tuple[list[str], DataFrame]:
    """Return the domains and each distinct row's ``repeats``, ``n_tokens`` and ``posterior``."""
    label = F.col("domain").cast("string")
    counts = store(
        labelled.filter(label.isNotNull())
        .select(
            F.when(label.isin(targets), label).otherwise(OTHER).alias("domain"),
            F.explode(_split_words("text")).alias("word"),
        )
        .filter("word != ''")
        .groupBy("domain", _hash_bucket("word").alias("bucket"))
        .count()
    )
    domain_sizes = dict(counts.groupBy("domain").sum("count").collect())
    domains = sorted(domain_sizes)

    def log_likelihood(domain: str) -> Column:
        count = F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
        return F.log(
            (count + SMOOTHING) / (domain_sizes[domain] + SMOOTHING * WORD_BUCKETS)
        )

    columns = [f"domain{i}" for i in range(len(domains))]
    log_likelihoods = (
        log_likelihood(domain).alias(name) for domain, name in zip(domains, columns)
    )
    model = counts.groupBy("bucket").agg(
        F.count("*").alias("domains"), *log_likelihoods
    )
    words = (
        documents.select(
            "doc_id", text_digest().alias("digest"), _split_words("text").alias("words")
        )
        .select("doc_id", "digest", F.posexplode("words").alias("position", "word"))
        .select(
            "doc_id",
            "digest",
            (F.col("position") == 0).alias("opens"),
            F.when(F.col("word") != "", _hash_bucket("word")).alias("bucket"),
        )
    )
    doc_totals = (
        words.join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.count_if("opens").alias("repeats"),
            F.count("bucket").alias("tokens"),
            *(F.sum(F.coalesce(name, F.lit(0.0))).alias(name) for name in columns),
        )
    )
    # Words are far from independent, so temper the log-likelihood to grow only with the square
    # root of the length. Otherwise a bilingual text would be assigned entirely to one language.
    n_tokens = (F.col("tokens") / F.col("repeats")).cast("long")
    temperature = F.col("repeats") * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    logits = F.array(
        *(
            F.col(name) / temperature + F.log(F.lit(domain_sizes[d]))
            for d, name in zip(domains, columns)
        )
    ).cast("array<double>")
    return domains, store(
        doc_totals.withColumns({"n_tokens": n_tokens, "logits": logits})
        .withColumn(
            "odds", F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
        )
        .withColumn("all", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn("posterior", F.transform("odds", lambda x: x / F.col("all")))
        .select("doc_id", "digest", "repeats", "n_tokens", "posterior")
    )


def _fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit the rates by projected gradient descent, starting at 1, with one aggregation per step.

    Each domain's squared error is divided by its available tokens, and each document's step by its
    own token count. With this scaling the gradient's Lipschitz constant is 1, so a full step never
    overshoots, and documents with equal posteriors keep equal rates regardless of length.
    """
    probs = [F.col("posterior")[i] for i in range(len(weights))]

    def expected_tokens(df: DataFrame) -> list[float]:
        tokens = F.col("rate") * F.col("repeats") * F.col("n_tokens")
        return [
            value or 0.0
            for value in df.agg(*(F.sum(tokens * p) for p in probs)).first()
        ]

    rates = posteriors.withColumn("rate", F.lit(1.0))
    if not sum(weights) or not sum(available := expected_tokens(rates)):
        return rates
    total = sum(available) if total_tokens is None else total_tokens
    targets = [total * weight / sum(weights) for weight in weights]

    current, abs_tol = available, tolerance * total
    for step in range(1, max_steps + 1):
        errors = [actual - target for actual, target in zip(current, targets)]
        if max(map(abs, errors)) <= abs_tol:
            return rates
        # Clamp each domain's available token count to at least one.
        gradient = _sum_columns(
            p * (error / max(size, 1.0))
            for p, error, size in zip(probs, errors, available)
        )
        updated_rate = F.greatest(
            F.col("rate") - gradient * F.signum("n_tokens"), F.lit(0.0)
        )
        rates = rates.withColumn("rate", updated_rate)
        if step % STEPS_PER_TABLE == 0:
            rates = store(rates)
        previous, current = current, expected_tokens(rates)
        if max(abs(new - old) for new, old in zip(current, previous)) <= abs_tol / 100:
            break
    if (
        max_error := max(
            abs(actual - target) for actual, target in zip(current, targets)
        )
    ) > abs_tol:
        log.warning(
            "the mixture misses a target by %.0f of %.0f tokens", max_error, total
        )
    return rates
