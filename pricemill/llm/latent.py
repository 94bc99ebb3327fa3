"""Latent semantic analysis of passages using TF-IDF weights and a randomised SVD, both computed on Spark.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricemill.llm.batches import (
    Words,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    sum_arrays_over_rows,
)

PASSAGE_WORDS = 16
FREQUENCY_BUCKETS = 2**18
OVERSAMPLING = 8
# Pseudo-count of empty passages, which keeps IDF weights positive for very small corpora.
PRIOR_PASSAGES = 100
# Sentinel for padding, out-of-vocabulary words and duplicates. As an index it selects the last row of a table.
PAD_TERM = -1
# Limits the number of vectors a task holds in memory during fitting, regardless of text length.
_PASSAGES_PER_STEP = 8192
# Small enough for the running sums to stay in the CPU cache.
_SUMS_PER_STEP = 256


def split_into_passages(
    terms: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into deduplicated rows of ``PASSAGE_WORDS`` terms. Return the rows and each text's row offset."""
    passages, offsets = _to_padded_rows(terms, words.counts)
    return deduplicate_terms(passages), offsets


def _to_padded_rows(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive segments of lengths ``counts`` into rows padded with ``PAD_TERM``. Return rows and row offsets."""
    offsets = counts_to_offsets(-(-counts // PASSAGE_WORDS))
    rows = np.full((offsets[-1], PASSAGE_WORDS), PAD_TERM, np.int32)
    rows.ravel()[concat_ranges(offsets[:-1] * PASSAGE_WORDS, counts)] = values
    return rows, offsets


def deduplicate_terms(passages: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicate terms with ``PAD_TERM``, so a repeated word cannot dominate the passage."""
    passages = np.sort(passages, axis=1)
    passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = PAD_TERM
    return passages


@dataclass(frozen=True)
class PassageFrequencies:
    """The total passage count of a corpus and, per hash bucket, the number of passages containing a word in it."""

    passages: float
    holders: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame) -> "PassageFrequencies":
        """Compute passage frequencies over all documents."""

        def accumulate_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for sub_batch in split_batches([batch]):
                words = Words.of(sub_batch["text"], drop_punctuation=True)
                passages, _ = split_into_passages(
                    words.buckets(FREQUENCY_BUCKETS), words
                )
                np.add.at(counts, passages[passages != PAD_TERM], 1.0)
                counts[-1] += len(passages)

        counts = sum_arrays_over_rows(
            docs.select("text"), accumulate_batch, FREQUENCY_BUCKETS + 1
        )
        return cls(counts[-1], counts[:-1])

    def idf(self, hashes: np.ndarray) -> np.ndarray:
        """Return the smoothed IDF of each word hash, treating each passage as a document."""
        bucket_ids = Words(hashes, np.array([0, len(hashes)])).buckets(
            FREQUENCY_BUCKETS
        )
        return np.log((self.passages + PRIOR_PASSAGES) / (self.holders[bucket_ids] + 1))


@dataclass(frozen=True)
class LatentSpaceSpec:
    """Inputs for fitting a latent space: the vocabulary hashes, their IDF weights and the number of dimensions."""

    vocabulary: np.ndarray
    idf: np.ndarray
    rank: int

    @property
    def shape(self) -> tuple[int, int]:
        """Shape (vocabulary size, oversampled rank) of the subspace used to approximate the singular vectors."""
        return len(self.vocabulary), min(self.rank + OVERSAMPLING, len(self.vocabulary))


@dataclass(frozen=True)
class LatentSpace:
    """Vocabulary hashes and their embeddings. Each embedding is the term's IDF times its row of the scaled singular vectors."""

    vocabulary: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
    ) -> "LatentSpace":
        """Build the space spanned by the columns of ``basis``, appending a zero row for ``PAD_TERM``."""
        return cls(
            vocabulary,
            np.vstack([idf[:, None] * basis, np.zeros(basis.shape[1])]).astype(
                np.float32
            ),
        )

    @classmethod
    def fit(
        cls, texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int
    ) -> "LatentSpace":
        """Approximate the leading right singular vectors of the TF-IDF passage matrix A.

        ``texts`` has the columns ``text`` and ``weight``, the sample weight of the text's passages. The first
        pass applies A'A to random vectors to find the subspace. The second computes the small Gram matrix whose
        eigenvectors rotate it. A is never materialized, and tasks return only vocabulary-sized arrays.
        """
        return cls.fit_together(
            texts.select("text", "weight"), [LatentSpaceSpec(vocabulary, idf, rank)]
        )[0]

    @classmethod
    def fit_together(
        cls, texts: DataFrame, specs: Sequence[LatentSpaceSpec]
    ) -> list["LatentSpace"]:
        """Fit multiple spaces in the same two passes. ``texts`` has a ``text`` column and one weight column per spec."""

        def build_spaces(bases: Sequence[np.ndarray]) -> list["LatentSpace"]:
            return [
                cls.of(spec.vocabulary, spec.idf, basis)
                for spec, basis in zip(specs, bases)
            ]

        shapes = [spec.shape for spec in specs]
        random_spaces = build_spaces(
            [np.random.default_rng(0).standard_normal(shape) for shape in shapes]
        )
        sketches = _sum_over_passages(
            texts, random_spaces, _accumulate_term_vectors, shapes
        )
        subspaces = [
            np.linalg.qr(spec.idf[:, None] * sketch).Q
            for spec, sketch in zip(specs, sketches)
        ]
        gram_matrices = _sum_over_passages(
            texts,
            build_spaces(subspaces),
            _accumulate_outer_products,
            [(dim, dim) for _, dim in shapes],
        )
        return build_spaces(
            list(
                map(
                    _scaled_directions,
                    subspaces,
                    gram_matrices,
                    (spec.rank for spec in specs),
                )
            )
        )

    def terms(self, words: Words) -> np.ndarray:
        """Return the vocabulary index of each word, or ``PAD_TERM`` if it is out of vocabulary."""
        return (
            pc.index_in(words.hashes, pa.array(self.vocabulary))
            .fill_null(PAD_TERM)
            .to_numpy()
        )

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Embed each passage as the sum of its term vectors."""
        return _gather_and_sum(self.term_vectors, passages)


def _scaled_directions(subspace: np.ndarray, gram: np.ndarray, rank: int) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # Whiten by dividing by the singular values, so that components of common words do not dominate.
    # The eigenvalue floor avoids amplifying components with almost no signal.
    eigenvalue_floor = max(np.median(eigenvalues[-rank:]), 1e-3 * eigenvalues[-1])
    return (
        subspace @ eigenvectors / np.sqrt(np.maximum(eigenvalues, eigenvalue_floor))
    )[:, -rank:]


def _sum_over_passages(
    texts: DataFrame,
    spaces: Sequence[LatentSpace],
    accumulate: Callable[..., None],
    shapes: Sequence[tuple[int, int]],
) -> list[np.ndarray]:
    """Aggregate all texts with ``accumulate(total, passages, vectors, weights)`` into one array per space and shape."""
    space_offsets = counts_to_offsets(np.array([math.prod(shape) for shape in shapes]))

    def split_by_space(totals: np.ndarray) -> list[np.ndarray]:
        return [
            total.reshape(shape)
            for total, shape in zip(np.split(totals, space_offsets[1:-1]), shapes)
        ]

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in split_batches([batch]):
            words = Words.of(sub_batch["text"], drop_punctuation=True)
            for space, total, weight_col in zip(
                spaces,
                split_by_space(totals),
                sub_batch.drop_columns("text").columns,
                strict=True,
            ):
                passages, offsets = split_into_passages(space.terms(words), words)
                weights = np.repeat(
                    weight_col.to_numpy().astype(np.float32), np.diff(offsets)
                )
                for chunk_start in range(0, len(passages), _PASSAGES_PER_STEP):
                    chunk = slice(chunk_start, chunk_start + _PASSAGES_PER_STEP)
                    accumulate(
                        total,
                        passages[chunk],
                        space.embed(passages[chunk]),
                        weights[chunk, None],
                    )

    return split_by_space(
        sum_arrays_over_rows(texts, accumulate_batch, space_offsets[-1])
    )


def _accumulate_term_vectors(
    totals: np.ndarray, passages: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> None:
    """Add each passage's weighted vector to the total of every term it contains.

    Builds an inverted index from terms to passages in the same padded row layout, so the sums are vectorised.
    """
    valid_positions = np.flatnonzero(passages != PAD_TERM)
    term_passage_keys = np.sort(
        passages.ravel()[valid_positions].astype(np.int64) << 32
        | valid_positions // PASSAGE_WORDS
    )
    term_counts = np.bincount(term_passage_keys >> 32)
    terms = np.flatnonzero(term_counts)
    postings, offsets = _to_padded_rows(
        term_passage_keys & 0xFFFFFFFF, term_counts[terms]
    )
    weighted_vectors = np.zeros((len(vectors) + 1, vectors.shape[1]), np.float32)
    np.multiply(vectors, weights, out=weighted_vectors[:-1])
    totals[terms] += np.add.reduceat(
        _gather_and_sum(weighted_vectors, postings), offsets[:-1]
    )


def _accumulate_outer_products(
    total: np.ndarray, _passages: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> None:
    """Add the weighted outer product of each passage's vector with itself to ``total``."""
    scaled = vectors * np.sqrt(weights)
    total += scaled.T @ scaled


def _gather_and_sum(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, sum the rows of ``table`` at those indices."""
    sums = table.take(indices[:, 0], axis=0)
    for chunk_start in range(0, len(indices), _SUMS_PER_STEP):
        chunk_sums = sums[chunk_start : chunk_start + _SUMS_PER_STEP]
        for column in indices[chunk_start : chunk_start + _SUMS_PER_STEP].T[1:]:
            chunk_sums += table.take(column, axis=0)
    return sums
