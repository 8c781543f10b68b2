"""Select text that resembles a target corpus, based on Xie et al., "Data Selection via Importance Resampling" (2023).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
the likelihood ratio of the target model to the raw model. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, project
from riskloom.llm.tables import sample_ids, with_sample_flag
from riskloom.llm.tasks import TEXT_SQL, bucket_counts, with_arrow_columns
from riskloom.llm.texts import (
    WORD_AND_PUNCTUATION_CLASSES,
    RaggedArray,
    lengths_to_offsets,
    hash_words,
    hash_ngrams,
    concat_ranges,
    to_utf8_bytes,
)
from riskloom.operators.ranking import nth_smallest, rank_values_near_quantile
from riskloom.settings import SEED
from riskloom.shipping import broadcast_fitted
from riskloom.workspace import materialize_and_count

# Log ratios are quantised to multiples of this value, so that sums do not depend on how texts are batched.
RESOLUTION = 2.0**-20
# Standard errors added to the estimated fraction of high-quality documents, to err on the side of keeping documents.
SHARE_MARGIN = 3.0


def ngram_buckets(texts: pa.Array, n_buckets: int) -> list[RaggedArray]:
    """Hash each text's unigrams and bigrams into buckets. Case is preserved, and runs of punctuation count as words.

    All bigrams of two identical words share one bucket, so that repetition is detected regardless of the word.
    """
    words = hash_words(to_utf8_bytes(texts), WORD_AND_PUNCTUATION_CLASSES)
    bigrams = hash_ngrams(words, 2)
    bigram_starts = concat_ranges(words.bounds[:-1], bigrams.lengths)
    bigrams.values[words.values[bigram_starts] == words.values[bigram_starts + 1]] = 0
    return [
        RaggedArray(
            ((ngrams.values >> 32) * np.uint64(n_buckets) >> 32).view(np.int64),
            ngrams.bounds,
        )
        for ngrams in (words, bigrams)
    ]


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios, log P(n-gram | target) - log P(n-gram | raw), in units of `RESOLUTION`."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        bucket_ids = ngram_buckets(texts, len(self.log_ratios))
        return RESOLUTION * sum(
            np.diff(lengths_to_offsets(self.log_ratios[ids.values])[ids.bounds])
            for ids in bucket_ids
        )


def fit_importance_model(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 10_000,
    max_target: int = 100_000,
    seed: int = SEED,
) -> ImportanceModel:
    """Fit the raw model on all documents, and the target model on up to `max_target` of those in `target_ids`.

    The target model is smoothed towards the raw model, so without any target text all weights are 1. Null texts have
    no n-grams, duplicate rows are each counted, and other columns are ignored.
    """

    def hash_to_buckets(texts: pa.Array) -> np.ndarray:
        return np.concatenate([ids.values for ids in ngram_buckets(texts, n_buckets)])

    flagged_docs = with_sample_flag(
        docs.select("doc_id", "text"),
        sample_ids(target_ids, max_target, seed),
        "is_target",
    )
    counts = bucket_counts(
        flagged_docs, "is_target", hash_to_buckets, n_buckets
    ).toArrow()
    raw = np.ones(n_buckets)
    target = np.zeros(n_buckets)
    raw[counts["bucket"].to_numpy()] += counts["n_all"].to_numpy()
    target[counts["bucket"].to_numpy()] += counts["n_marked"].to_numpy()
    raw /= raw.sum()
    target += n_buckets * raw
    return ImportanceModel(
        np.round(np.log(target / target.sum() / raw) / RESOLUTION).astype(np.int64)
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    share: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample `k` rows, or the fraction `share` of all rows, using Gumbel top-k.

    Returns every row with `log_weight`, `sampling_key` and `selected` added or replaced. The k-th key is computed
    exactly, without shuffling any text. The noise is derived from the seed, `doc_id` and text, so results are
    deterministic and duplicate rows tie. All rows tied with the k-th are selected. Null and empty texts have a log
    weight of 0. Empty input produces empty output.
    """
    if (k is None) == (share is None):
        raise ValueError("Give either k or share.")
    broadcast_model = broadcast_fitted(model)

    def compute_log_weights(texts: pa.Array) -> Sequence:
        return [broadcast_model.value.log_weights(texts)]

    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}"
    )
    weighted = with_arrow_columns(
        docs, [TEXT_SQL], compute_log_weights, "log_weight double"
    )
    keyed = with_columns(weighted, sampling_key=f"log_weight - ln(-ln({uniform}))")
    keys, n_rows = materialize_and_count(project(keyed, "sampling_key", corpus="0"))
    k = math.ceil(share * n_rows) if k is None else k
    if not 0 < k < n_rows:
        return with_columns(keyed, selected=str(k > 0))
    ranked = rank_values_near_quantile(keys, ["corpus"], "sampling_key", 1 - k / n_rows)
    (cutoff,) = aggregate(ranked, [], cutoff=nth_smallest(str(n_rows - k + 1))).first()
    return keyed.withColumn("selected", keyed.sampling_key >= cutoff)


def select_by_quality(
    docs: DataFrame, labels: DataFrame, max_target: int = 100_000, seed: int = SEED
) -> DataFrame:
    """Run `resample` with the documents labelled quality 1 as the target, selecting the estimated high-quality fraction.

    That fraction is the upper bound of a Wilson interval for the proportion among labelled documents. A document with
    conflicting labels counts as low quality, and null labels are ignored. With no labels, all documents are selected.
    """
    doc_labels = aggregate(
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)"),
        ["doc_id"],
        good="min(quality) = 1",
    )
    n_labelled, n_good = doc_labels.selectExpr("count(*)", "count_if(good)").first()
    margin = SHARE_MARGIN * math.sqrt(
        n_good * (1 - n_good / max(n_labelled, 1)) + SHARE_MARGIN**2 / 4
    )
    fraction = (n_good + SHARE_MARGIN**2 / 2 + margin) / (n_labelled + SHARE_MARGIN**2)
    model = fit_importance_model(
        docs, doc_labels.where("good"), max_target=max_target, seed=seed
    )
    return resample(docs, model, share=fraction, seed=seed)
