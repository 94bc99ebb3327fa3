"""Select documents similar to a target corpus using importance resampling on hashed n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log

from pricemill.llm.batches import (
    Words,
    slice_by_bytes,
    split_batches,
    sum_arrays_over_rows,
)
from pricemill.llm.expressions import uniform
from pricemill.operators.joins import semi_join_on_column
from pricemill.operators.ranking import rank_descending
from pricemill.session import materialize


def importance_resample(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    k: int,
    num_buckets: int = 2**14,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents from ``raw_docs`` without replacement, in proportion to their importance weights.

    A text's weight is its likelihood ratio under two hashed unigram and bigram models, fitted on all of
    ``target_docs`` and all of ``raw_docs`` respectively. Sampling uses the Gumbel top-k trick: add Gumbel
    noise to the log weights and keep the ``k`` largest.

    Returns one row per row of ``raw_docs``: ``doc_id``, ``log_weight``, ``gumbel_key``, a 1-based ``rank`` and
    ``kept``. The noise is a hash of seed, ID and text, so results are deterministic and null IDs are safe.
    Rows with the same ID and text share a rank and are kept together, even if that exceeds ``k``. Null and
    empty texts have log weight 0. If ``target_docs`` is empty, all log weights are 0 and sampling is uniform.
    Long texts are not truncated. An empty ``raw_docs`` returns no rows.
    """
    log_ratio = fit_log_ratio(raw_docs, target_docs, num_buckets)

    @arrow_udf("double")
    def compute_log_weight(texts: pa.Array) -> pa.Array:
        log_weights = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts):
            for ngrams, bucket_ids in _hash_ngram_features(
                texts[row_slice], num_buckets
            ):
                log_weights[row_slice] += np.bincount(
                    ngrams.owners, log_ratio[bucket_ids], len(ngrams.counts)
                )
        return pa.array(log_weights)

    gumbel_noise = -log(-log(uniform(lit(seed), "doc_id", "text")))
    scored = raw_docs.select(
        "doc_id",
        compute_log_weight("text").alias("log_weight"),
        gumbel_noise.alias("noise"),
    )
    perturbed = materialize(
        scored.selectExpr("doc_id", "log_weight", "log_weight + noise AS gumbel_key")
    )
    return rank_descending(perturbed, "gumbel_key", "rank").withColumn(
        "kept", col("rank") <= k
    )


def fit_log_ratio(
    raw_docs: DataFrame, target_docs: DataFrame, num_buckets: int
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``target_docs`` to that in ``raw_docs``.

    The target model is smoothed towards the raw model, so a bucket without evidence is treated as neutral.
    """
    raw_counts = count_ngrams(raw_docs, num_buckets)
    target_counts = count_ngrams(target_docs, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents."""

    def accumulate_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in split_batches([batch]):
            for _, bucket_ids in _hash_ngram_features(sub_batch["text"], num_buckets):
                counts += np.bincount(bucket_ids, minlength=num_buckets)

    return sum_arrays_over_rows(docs.select("text"), accumulate_batch, num_buckets)


def sample_labelled_target(
    docs: DataFrame, positive_ids: DataFrame, sample_size: int = 100_000
) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``positive_ids``, downsampled by hash to about ``sample_size`` if needed."""
    ids = positive_ids.select("doc_id")
    fraction = sample_size / max(ids.count(), 1)
    return semi_join_on_column(docs, ids.filter(uniform("doc_id") < fraction), "doc_id")


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[Words, np.ndarray]]:
    words = Words.of(texts)
    for ngrams in (words, words.ngrams(2)):
        yield ngrams, ngrams.buckets(num_buckets)
