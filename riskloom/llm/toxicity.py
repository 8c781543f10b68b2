"""A toxicity classifier trained without labelled negatives, following Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017).

Unlabelled text is a mixture in which a fraction `prior` is toxic. The loss on clean text is therefore estimated as the
loss on unlabelled text minus `prior` times the loss on labelled toxic text. The true value cannot be negative, so a
negative estimate indicates overfitting, and training takes a gradient ascent step on that term.

The model is linear in the rates of selected features (*cues*): hashed words and word prefixes whose document frequency
is higher in labelled toxic documents than in the whole corpus. Weights are non-negative, so benign words cannot
offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns
from riskloom.llm.tables import sample_ids, with_sample_flag
from riskloom.llm.tasks import TEXT_SQL, bucket_counts, with_arrow_columns
from riskloom.llm.texts import (
    ALPHANUMERIC_CLASSES,
    RaggedArray,
    distinct,
    sliding_uint64,
    normalize_texts,
    hash_spans,
    mix64,
    word_spans,
)
from riskloom.settings import SEED
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize

BUCKET_BITS = 21
STEM_BYTES = (5, 7)
# Minimum ratio of a feature's frequency in toxic documents to that in all documents. Relaxed for large priors.
MIN_ENRICHMENT = 3.0
# Minimum log-likelihood ratio, to exclude features that are enriched by chance.
MIN_SIGNIFICANCE = 4.0
# Rates are counts per 100 words. Adding this to the word count stops a single word from dominating a short text.
PADDING_WORDS = 50

N_STEPS = 400
LEARNING_RATE = 0.1
SPARSITY_PENALTY = 3e-4


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every word and word prefix, and the word count of each text."""
    normalized = normalize_texts(texts)
    starts, lengths = word_spans(normalized, ALPHANUMERIC_CLASSES)
    rows = [starts.rows]
    hashes = [hash_spans(normalized.values, starts.values, lengths)]
    prefixes = sliding_uint64(normalized.values)[starts.values]
    for prefix_len in STEM_BYTES:
        longer_words = np.flatnonzero(lengths > prefix_len)
        rows.append(rows[0][longer_words])
        hashes.append(mix64(prefixes[longer_words] << 64 - 8 * prefix_len))
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> 64 - BUCKET_BITS).view(np.int64),
        starts.lengths,
    )


def _distinct_buckets_per_text(texts: pa.Array) -> np.ndarray:
    rows, buckets, _ = _hash_features(texts)
    return distinct(rows << BUCKET_BITS | buckets)[0] & (1 << BUCKET_BITS) - 1


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FeatureRateMatrix:
    """A sparse matrix with one row per text, stored as feature indices (`cues`) and their `rates`."""

    cues: RaggedArray
    rates: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_to_cue: np.ndarray) -> FeatureRateMatrix:
        rows, buckets, n_words = _hash_features(texts)
        cue_ids = bucket_to_cue[buckets]
        keys, counts = distinct(rows[cue_ids >= 0] << 16 | cue_ids[cue_ids >= 0])
        offsets = np.searchsorted(keys >> 16, np.arange(len(texts) + 1))
        return cls(
            RaggedArray(keys & 0xFFFF, offsets),
            100 * counts / (n_words[keys >> 16] + PADDING_WORDS),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each row. The last weight is the intercept."""
        return (
            np.bincount(
                self.cues.rows, self.rates * weights[self.cues.values], len(self.cues)
            )
            + weights[-1]
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss for the clean label, and its gradient. The toxic label's loss is 1 minus it."""
        scores = _sigmoid(self.margins(weights))
        margin_grad = scores * (1 - scores) / len(scores)
        weight_grad = np.bincount(
            self.cues.values, self.rates * margin_grad[self.cues.rows], len(weights) - 1
        )
        return scores.mean(), np.append(weight_grad, margin_grad.sum())


def minimise_pu_risk(
    toxic: FeatureRateMatrix, unlabelled: FeatureRateMatrix, prior: float, n_cues: int
) -> np.ndarray:
    """Fit the weights and intercept with Adam, minimising the non-negative PU risk under the sigmoid loss."""
    weights = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    momentum, second_moment = np.zeros((2, n_cues + 1))
    for step in range(1, N_STEPS + 1):
        toxic_score, toxic_grad = toxic.mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
        clean_risk = unlabelled_score - prior * toxic_score
        clean_grad = unlabelled_grad - prior * toxic_grad
        gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-1] += SPARSITY_PENALTY * prior
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    cue_of_bucket: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            FeatureRateMatrix.of(texts, self.cue_of_bucket).margins(self.weights)
        )


def _select_features(flagged_df: DataFrame, prior: float, max_cues: int) -> np.ndarray:
    """Map each bucket to its feature index, or -1 if not selected. Document frequencies cover the whole corpus."""
    n_docs, n_toxic = flagged_df.selectExpr(
        "greatest(count(*), 1)", "count_if(is_toxic)"
    ).first()
    counts_df = bucket_counts(
        flagged_df, "is_toxic", _distinct_buckets_per_text, 1 << BUCKET_BITS
    )
    counts_df = with_columns(counts_df, expected=f"n_all * {n_toxic / n_docs}D")
    enriched_df = counts_df.where(
        f"n_marked > 1 AND n_marked >= {min(MIN_ENRICHMENT, prior**-0.5)} * expected"
    )
    llr = F.expr("n_marked * ln(n_marked / expected) - n_marked + expected")
    ranked_df = enriched_df.where(llr >= MIN_SIGNIFICANCE).orderBy(llr.desc(), "bucket")
    buckets = [row.bucket for row in ranked_df.limit(max_cues).collect()]
    bucket_to_cue = np.full(1 << BUCKET_BITS, -1, np.int16)
    bucket_to_cue[buckets] = np.arange(len(buckets))
    return bucket_to_cue


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 20_000,
    max_unlabelled: int = 60_000,
    max_cues: int = 2_000,
    seed: int = SEED,
) -> ToxicityModel:
    """Fit a model with the documents in `toxic_ids` as positives and all documents as unlabelled data.

    `prior` is the fraction of toxic documents in the corpus. The weights are fitted on seeded samples of at most
    `max_toxic` and `max_unlabelled` documents, each represented by the rates of at most `max_cues` features.

    Null texts are treated as empty, rows with a null `doc_id` are not sampled, and examples are deduplicated by
    `doc_id`. Other columns are ignored. With no toxic examples or no documents, the model always predicts the prior.
    """
    if not 0 < prior < 1 or not 0 < max_cues < 2**15:
        raise ValueError("Give a prior in (0, 1) and 1 to 32,767 cues.")
    sampled_toxic_ids = materialize(sample_ids(toxic_ids, max_toxic, seed))
    flagged_df = with_sample_flag(
        docs.select("doc_id", "text"), sampled_toxic_ids, "is_toxic"
    )
    cue_lookup_bc = broadcast_fitted(_select_features(flagged_df, prior, max_cues))

    def featurise(texts: pa.Array) -> Sequence:
        matrix = FeatureRateMatrix.of(texts, cue_lookup_bc.value)
        return (
            matrix.cues.to_arrow(),
            RaggedArray(matrix.rates, matrix.cues.bounds).to_arrow(),
        )

    examples_df = with_sample_flag(
        flagged_df, sample_ids(docs, max_unlabelled, seed + 1), "is_unlabelled"
    )
    examples_df = examples_df.where("is_toxic OR is_unlabelled")
    examples_df = with_arrow_columns(
        examples_df, [TEXT_SQL], featurise, "cues array<smallint>, rates array<float>"
    )
    examples_df = aggregate(
        examples_df, ["doc_id", "is_toxic", "is_unlabelled"], found="max((cues, rates))"
    )
    table = examples_df.select("*", "found.*").drop("found").toArrow().sort_by("doc_id")

    def build_rate_matrix(flag_col: str) -> FeatureRateMatrix:
        cue_ids, rates = (
            table[name].filter(table[flag_col]).combine_chunks()
            for name in ("cues", "rates")
        )
        return FeatureRateMatrix(
            RaggedArray.from_arrow(cue_ids), RaggedArray.from_arrow(rates).values
        )

    toxic = build_rate_matrix("is_toxic")
    unlabelled = build_rate_matrix("is_unlabelled")
    if not len(toxic.rates):
        return ToxicityModel(
            cue_lookup_bc.value,
            np.append(np.zeros(max_cues), np.log(prior / (1 - prior))),
        )
    return ToxicityModel(
        cue_lookup_bc.value, minimise_pu_risk(toxic, unlabelled, prior, max_cues)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column in [0, 1]. Null and empty texts get the model's lowest score."""
    model_bc = broadcast_fitted(model)
    return with_arrow_columns(
        docs, [TEXT_SQL], lambda texts: [model_bc.value.scores(texts)], "score double"
    )
