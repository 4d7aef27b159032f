"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation usually produces toxic labels but few clean ones. Unlabelled text is a mixture of both
classes with a known class prior, so the loss on clean text can be estimated as the loss on
unlabelled text minus the prior-weighted loss on toxic text. A flexible model can overfit and drive
that estimate negative, so a non-negative correction is applied (Kiryo, Niu, du Plessis and
Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).

Features are binary indicators of whether a word or word prefix occurs at least once, and at least
twice: a single harmless word may share a prefix with an insult, but two such matches are rare.
Features are not normalised by text length, so one insult in a long document keeps its full weight.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    changes,
    to_list_array,
    lookup_sorted,
    broadcast_model,
    iter_text_blocks,
    make_text_udf,
)
from caseloom.llm.frames import store, text_digest
from caseloom.llm.key_filter import build_bloom_filter, might_contain
from caseloom.llm.near_copies import select_representatives, with_dedup_signatures
from caseloom.llm.optimize import minimize
from caseloom.llm.sampling import hash_sample
from caseloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts

# Label values, in priority order for choosing the representative of a duplicate cluster.
TOXIC, CLEAN, UNLABELLED = range(3)
# Prefix lengths in bytes, used as approximate stems to match inflected forms.
STEM_BYTES = (4, 5, 6)
# Keys pack a feature hash into the high bits and the row index within the block into the low bits.
ROW_BITS = 16
# Flipping this bit turns a feature into its "occurs at least twice" counterpart.
REPEAT_FLAG = 1 << ROW_BITS
# Minimum ratio of a selected feature's frequency in toxic texts to its frequency in all texts.
MIN_LIFT = 2.0
# Minimum Poisson log-likelihood ratio of a selected feature, to exclude lift that is due to chance.
MIN_EVIDENCE = 7.0
# Features come from the bounded toxic sample, and their weights are sent to every task.
MAX_FEATURES = 1 << 19
# Training stops when the risk decreases by less than this fraction of the prior.
TOLERANCE = 1e-3
# Smoothing width for the kink in the risk correction, as a fraction of the prior.
ROUNDING = 0.01
# Terms are quantized to multiples of this so that their sum is exact and order-independent.
QUANTIZATION_STEP = 2.0**-50


class ToxicityModel(NamedTuple):
    """A linear model over sorted feature hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, row_indices = _extract_features(texts)
        found, feature_indices = lookup_sorted(self.features, features)
        return _sigmoid(
            self.bias
            + np.bincount(row_indices[found], self.weights[feature_indices], len(texts))
        )


class RiskEstimates(NamedTuple):
    """Mean losses, with one row per parameter vector holding the loss followed by its gradient."""

    all_as_clean: np.ndarray
    toxic_as_clean: np.ndarray
    toxic_as_toxic: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 20_000,
) -> ToxicityModel:
    """Train a model using the documents marked toxic in ``labels`` (``doc_id``, ``toxic``).

    All ``documents`` are used as unlabelled data. Each cluster of exact or near duplicates counts
    once, represented by a toxic member if it has one. Rows labelled 0 are only used to estimate
    ``prior``, the fraction of clusters that are toxic; pass it explicitly if the labels are not a
    representative sample.

    At most ``max_toxic`` texts are sampled by hash as positive examples. Features that occur in at
    least two of them are compared against the whole corpus, and any that is significantly
    overrepresented may receive a weight. The unlabelled loss is summed over all texts.

    Null labels and labels with no matching document are ignored, and a text with conflicting labels
    is treated as toxic. With no toxic examples, as with empty input, the model scores every text 0.
    """
    is_toxic = F.max(F.col("toxic").cast("int") == 1)
    doc_labels = labels.groupBy("doc_id").agg(is_toxic.alias("toxic"))
    signatures = store(
        with_dedup_signatures(documents.select("doc_id", "text")).drop("text")
    )
    label = (
        F.when(F.col("toxic"), TOXIC).when(~F.col("toxic"), CLEAN).otherwise(UNLABELLED)
    )
    representatives = store(
        select_representatives(
            signatures.join(doc_labels, "doc_id", "left"), label.alias("label")
        )
    )
    label_counts = Counter(dict(representatives.groupBy("label").count().collect()))
    if not label_counts[TOXIC]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
    prior = (
        label_counts[TOXIC] / (label_counts[TOXIC] + label_counts[CLEAN])
        if prior is None
        else prior
    )
    if not 0 < prior <= 1:
        raise ValueError("prior must be in (0, 1]")

    corpus = documents.select("doc_id", text_digest().alias("digest"), "text")
    toxic_sample = hash_sample(
        representatives.filter(F.col("label") == TOXIC), max_toxic, "digest"
    )
    toxic_docs = store(_select_documents(corpus, F.broadcast(toxic_sample)))
    n_toxic = min(label_counts[TOXIC], max_toxic)
    deduplicated = _deduplicate_corpus(
        corpus, signatures, representatives, signatures.count() - label_counts.total()
    )
    features, frequencies = _select_features(
        toxic_docs, deduplicated, n_toxic, label_counts.total()
    )

    featurize = make_text_udf(
        partial(_to_feature_indices, broadcast_model(corpus.sparkSession, features)),
        "array<int>",
    )
    unlabelled = _select_documents(
        corpus.select("doc_id", "digest", featurize("text").alias("columns")),
        representatives,
    )
    examples = _build_training_examples(
        toxic_docs.select(featurize("text")), unlabelled, n_toxic, label_counts.total()
    )
    params = fit_non_negative_risk(
        partial(sum_risks, examples), prior, frequencies, penalty=0.1 * prior / n_toxic
    )
    is_active = params[:-1] > 0
    return ToxicityModel(features[is_active], params[:-1][is_active], float(params[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Each score is computed from the row's full text alone. Null and empty texts get the same score
    as a text with no model features. Empty input returns no rows.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(model_broadcast.value.scores(texts)), "double"
    )
    scored = documents.withColumn("score", score_udf("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    nested = documents.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(nested, model, threshold).filter("predicted = 0").select("row.*")
    )


def fit_non_negative_risk(
    risk_fn: Callable[[np.ndarray], RiskEstimates],
    prior: float,
    frequencies: np.ndarray,
    penalty: float,
    max_passes: int = 100,
) -> np.ndarray:
    """Minimise the corrected risk and return the non-negative weights followed by the bias.

    ``frequencies`` holds the fraction of all texts containing each feature. ``risk_fn`` is called
    once per pass. ``penalty`` is the L1 regularisation strength, which keeps most weights at zero.
    """
    weights = np.zeros(len(frequencies))
    return minimize(
        lambda param_sets: corrected_risk(
            risk_fn(param_sets), param_sets, prior, penalty
        ),
        start=np.append(weights, math.log(prior / (1 - prior + 1e-9))),
        lowest=np.append(weights, -np.inf),
        scales=np.append(1 / (frequencies + 0.1 * prior), 1 / prior),
        tolerance=TOLERANCE * prior,
        max_passes=max_passes,
    )


def corrected_risk(
    risks: RiskEstimates, param_sets: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularised risk and its gradient for each row of ``param_sets``.

    The estimated loss on clean text enters as a smoothed absolute value, so a descent step
    increases it whenever it is negative.
    """
    clean_risk = risks.all_as_clean - prior * risks.toxic_as_clean
    toxic_risk = prior * risks.toxic_as_toxic
    abs_clean_loss = np.hypot(clean_risk[:, :1], ROUNDING * prior)
    l1_penalties = np.append(np.full(param_sets.shape[1] - 1, penalty), 0)
    gradients = (
        toxic_risk[:, 1:]
        + clean_risk[:, :1] / abs_clean_loss * clean_risk[:, 1:]
        + l1_penalties
    )
    return (
        toxic_risk[:, 0] + abs_clean_loss[:, 0] + param_sets @ l1_penalties,
        gradients,
    )


def sum_risks(examples: DataFrame, param_sets: np.ndarray) -> RiskEstimates:
    """Compute the risks for each row of ``param_sets`` in a single pass over the examples.

    Each example is a set of feature indices (``columns``), weighted by the fractions of ``all``
    texts and of ``toxic`` texts with that set. The loss is the squared error of the predicted
    probability. It is bounded, so a few outliers cannot dominate, and it is minimised by the true
    probabilities.
    """
    shape = (len(RiskEstimates._fields), len(param_sets), param_sets.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_compute_batch_risks(batch, param_sets) for batch in batches),
            np.zeros(shape),
        ).ravel()
        yield pa.record_batch({"place": np.flatnonzero(sums), "x": sums[sums != 0]})

    partial_sums = examples.mapInArrow(sum_partition, "place long, x double")
    indices, values = partial_sums.groupBy("place").sum("x").toArrow().columns
    sums = np.bincount(indices.to_numpy(), values.to_numpy(), math.prod(shape))
    return RiskEstimates(*sums.reshape(shape))


def _compute_batch_risks(batch: pa.RecordBatch, param_sets: np.ndarray) -> np.ndarray:
    feature_indices = batch["columns"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["columns"].value_lengths().to_numpy()
    )
    sums = np.zeros(
        (len(RiskEstimates._fields), len(param_sets), param_sets.shape[1] + 1)
    )
    for set_index, params in enumerate(param_sets):
        scores = _sigmoid(
            params[-1] + np.bincount(row_indices, params[feature_indices], len(batch))
        )
        for risk_index, (weight_col, label) in enumerate(
            [("all", 0), ("toxic", 0), ("toxic", 1)]
        ):
            terms = (scores - label) * np.stack(
                [scores - label, 2 * scores * (1 - scores)]
            )
            losses, logit_grads = (
                np.rint(terms * batch[weight_col].to_numpy() / QUANTIZATION_STEP)
                * QUANTIZATION_STEP
            )
            weight_grads = np.bincount(
                feature_indices, logit_grads[row_indices], len(params) - 1
            )
            sums[risk_index, set_index] = np.concatenate(
                [[losses.sum()], weight_grads, [logit_grads.sum()]]
            )
    return sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and their row indices, sorted by feature."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
    keys = [words.hashes().view(np.int64) << ROW_BITS | words.owner]
    for stem_bytes in STEM_BYTES:
        # Invert the hash so a prefix does not collide with a whole word of the same spelling.
        stems = ~words.hashes(stem_bytes).view(np.int64)
        keys.append((stems << ROW_BITS | words.owner)[words.sizes >= stem_bytes])
    keys = np.sort(np.concatenate(keys))
    is_first = changes(keys)
    repeated_keys = keys[1:][is_first[:-1] & ~is_first[1:]]
    keys = np.sort(
        np.concatenate([keys[is_first], repeated_keys ^ REPEAT_FLAG]), kind="stable"
    )
    return keys >> ROW_BITS, keys & ((1 << ROW_BITS) - 1)


def _batch_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    features, _ = _extract_features(texts)
    run_starts = np.flatnonzero(changes(features))
    return features[run_starts], np.diff(run_starts, append=len(features))


def _count_document_frequencies(
    documents: DataFrame, count_col: str, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Count the documents containing each ``feature``, prefiltered by ``bloom_filter`` if given."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, size=LARGE_BLOCK_BYTES):
            features, doc_counts = _batch_document_frequencies(block["text"])
            counts = pa.record_batch({"feature": features, "n": doc_counts})
            yield (
                counts
                if bloom_filter is None
                else counts.filter(bloom_filter.value.may_hold(features))
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    return partial_counts.groupBy("feature").agg(F.sum("n").alias(count_col))


def _document_key() -> Column:
    # Hash both columns into one join key, because a null-safe join would cost an extra shuffle.
    return F.xxhash64("doc_id", "digest").alias("key")


def _select_documents(df: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``selected`` on ``doc_id`` and ``digest``, keeping one row per key."""
    matched = df.select(_document_key(), "*").join(
        selected.select(_document_key()), "key", "semi"
    )
    return matched.dropDuplicates(["key"]).drop("key")


def _deduplicate_corpus(
    corpus: DataFrame,
    signatures: DataFrame,
    representatives: DataFrame,
    n_duplicates: int,
) -> DataFrame:
    """Return the same rows as ``_select_documents(corpus, representatives)`` with less shuffling.

    ``signatures`` must list every row of the corpus. Only rows that a Bloom filter flags as
    possible duplicates are joined, so the other texts are not shuffled.
    """
    count_deltas = signatures.select(_document_key(), F.lit(1).alias("n")).union(
        representatives.select(_document_key(), F.lit(-1))
    )
    duplicate_keys = (
        count_deltas.groupBy("key").agg(F.sum("n").alias("n")).filter("n > 0")
    )
    bloom_filter = build_bloom_filter(duplicate_keys.select("key"), n_duplicates)
    maybe_duplicate = might_contain(corpus.sparkSession, bloom_filter, _document_key())
    return corpus.filter(~maybe_duplicate).unionByName(
        _select_documents(corpus.filter(maybe_duplicate), representatives)
    )


def _select_features(
    toxic_docs: DataFrame, corpus: DataFrame, n_toxic: int, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted overrepresented features and the fraction of all texts containing each."""
    # Features seen in only one text do not generalise. The toxic texts are a subset of the corpus,
    # so the inner join drops none of their features.
    candidates = store(
        _count_document_frequencies(toxic_docs, "in_toxic").filter("in_toxic > 1")
    )
    bloom_filter = build_bloom_filter(candidates.select("feature"), candidates.count())
    corpus_counts = _count_document_frequencies(
        corpus, "in_corpus", broadcast_model(corpus.sparkSession, bloom_filter)
    )
    counts = candidates.hint("merge").join(corpus_counts, "feature")
    observed = F.col("in_toxic")
    expected = F.col("in_corpus") * n_toxic / n_docs
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    selected = counts.filter(
        (observed >= MIN_LIFT * expected) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    table = store(selected).limit(MAX_FEATURES + 1).toArrow().sort_by("feature")
    if len(table) > MAX_FEATURES:
        raise ValueError(
            f"the model would have over {MAX_FEATURES} features; lower max_toxic"
        )
    return table["feature"].to_numpy(), table["in_corpus"].to_numpy() / n_docs


def _to_feature_indices(broadcast_features: Broadcast, texts: pa.Array) -> pa.ListArray:
    text_features, row_indices = _extract_features(texts)
    found, feature_indices = lookup_sorted(broadcast_features.value, text_features)
    order = np.argsort(row_indices[found], kind="stable")
    return to_list_array(feature_indices[order], row_indices[found][order], len(texts))


def _build_training_examples(
    toxic: DataFrame, unlabelled: DataFrame, n_toxic: int, n_docs: int
) -> DataFrame:
    """Aggregate toxic and unlabelled texts by feature set into the input for ``sum_risks``."""
    combined = unlabelled.select("columns", F.lit(False).alias("is_toxic"))
    combined = combined.union(toxic.withColumn("is_toxic", F.lit(True)))
    corpus_fraction = F.count_if(~F.col("is_toxic")) / n_docs
    toxic_fraction = F.count_if("is_toxic") / n_toxic
    return store(
        combined.groupBy("columns").agg(
            corpus_fraction.alias("all"), toxic_fraction.alias("toxic")
        )
    )
