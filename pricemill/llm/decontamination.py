"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each passage of a benchmark item is a query. Each pair of consecutive document passages forms a sliding
window, so a copied passage is fully contained in one window regardless of its offset. Windows similar to a
query in the latent space become candidates, which are verified by comparing the surrounding words with the item.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricemill.llm.batches import Words, concat_ranges, split_batches
from pricemill.llm.latent import (
    PAD_TERM,
    PASSAGE_WORDS,
    LatentSpace,
    LatentSpaceSpec,
    PassageFrequencies,
    split_into_passages,
    deduplicate_terms,
)
from pricemill.llm.selection import row_key, anti_join_keys
from pricemill.operators.joins import broadcast_if_small
from pricemill.session import materialize, create_empty_df

# Number of trailing words used as the answer when an item has no separate one, as in a cloze item.
ITEM_SUFFIX_WORDS = 3
# Maximum length of a paraphrase relative to the original item.
WINDOW_LENGTH_RATIO = 1.5
# Total weight of the corpus passages in the SVD, relative to that of the benchmark passages.
CORPUS_WEIGHT = 0.5
_WINDOWS_PER_STEP = 512
# Matches up to 384 words, or up to 512 for the final section.
_SECTION_PATTERN = r"(?:\S++\s*+){1,384}+(?:(?:\S++\s*+){1,128}+\z)?"
_MATCH_COLUMN_TYPES = {
    "overlap": "double",
    "answer_found": "boolean",
    "cosine": "double",
}


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    The benchmark is indexed in blocks of about ``block_bytes``. Each block gets a latent space of ``rank``
    dimensions, fitted on all block and corpus passages. Word frequencies and the search also cover all documents.
    Each corpus scan, for fitting or searching, handles as many blocks as fit in ``pass_bytes`` (at least one),
    which bounds broadcast size and task memory.
    """

    rank: int = 128
    min_cosine: float = 0.4
    block_bytes: int = 2**17
    pass_bytes: int = 2**26


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a candidate as a leak. Case and punctuation are ignored.

    The longest common subsequence must have at least ``min_words`` words and cover an ``overlap`` fraction of the
    item, or ``overlap_with_answer`` if the answer appears nearby. An exact match of ``quoted_words`` consecutive
    words, or of an entire shorter item, also counts. Items shorter than ``min_item_words`` never match, since
    they could occur in any text.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    quoted_words: int = 13
    min_words: int = 8
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``overlap``, ``answer_found``, ``cosine``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Texts are never truncated; items over 512
    words are split into sections, and the best-matching section is reported. Null or empty texts on either side
    produce no matches, nor does an empty DataFrame. Duplicate rows count once; IDs may be null.
    """
    grouped_leaks = _find_leaks_by_key(docs, benchmark, retrieval, evidence).groupBy(
        "key", "item_id"
    )
    return grouped_leaks.agg(F.max(struct(*_MATCH_COLUMN_TYPES)).alias("best")).select(
        "key.doc_id", "item_id", "best.*"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the maximum ``overlap`` for each row of ``docs``.

    Clean documents have empty ``item_ids`` and a null ``overlap``. See ``find_leaks`` for edge cases.
    """
    grouped_leaks = _find_leaks_by_key(docs, benchmark, retrieval, evidence).groupBy(
        "key"
    )
    leaks_per_doc = materialize(
        grouped_leaks.agg(
            collect_set("item_id").alias("items"), F.max("overlap").alias("overlap")
        )
    )
    return (
        docs.select(row_key("text"))
        .join(broadcast_if_small(leaks_per_doc), "key", "left")
        .selectExpr(
            "key.doc_id",
            "overlap IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` match, preserving all columns."""
    return anti_join_keys(
        docs, row_key("text"), _find_leaks_by_key(docs, benchmark, retrieval, evidence)
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence (LCS) length, storing each dynamic programming row as a bit vector."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(position_masks.get, right)):
        matched_bits = row & match_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return len(left) - row.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for a block of benchmark items, storing each passage's item index, start offset and embedding."""

    space: LatentSpace
    item_ids: pa.Array
    items: Words
    answers: Words
    owners: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, space: LatentSpace, item_ids: pa.Array, items: Words, answers: Words
    ) -> "BenchmarkIndex":
        """Build the index. Each item's last passage is aligned to the item's end to avoid a short trailing query."""
        passage_counts = -(-items.counts // PASSAGE_WORDS)
        item_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        item_lengths = items.counts[item_indices]
        starts = np.clip(
            item_lengths - PASSAGE_WORDS,
            0,
            concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * PASSAGE_WORDS,
        )
        positions = starts[:, None] + np.arange(PASSAGE_WORDS)
        terms = space.terms(items).take(
            items.offsets[item_indices, None] + positions, mode="clip"
        )
        passages = deduplicate_terms(
            np.where(positions < item_lengths[:, None], terms, PAD_TERM)
        )
        return cls(
            space, item_ids, items, answers, item_indices, starts, space.embed(passages)
        )

    @property
    def nbytes(self) -> int:
        """Memory footprint of the index in bytes."""
        arrays = (
            self.space.vocabulary,
            self.space.term_vectors,
            self.item_ids,
            self.owners,
            self.starts,
            self.vectors,
        )
        return sum(array.nbytes for array in (*arrays, *self.items, *self.answers))

    def search(
        self, keys: pa.Array, words: Words, min_cosine: float, evidence: LeakCriteria
    ) -> Iterator[pa.RecordBatch]:
        """Yield the best match for each pair of text and leaked item. ``keys`` identifies the texts."""
        best_matches = {}
        for text_idx, window_start, query_idx, cosine in self.candidates(
            words, min_cosine
        ):
            if leak := self.check(
                words.of_text(text_idx), window_start, query_idx, evidence
            ):
                pair = text_idx, self.owners[query_idx]
                best_matches[pair] = max(best_matches.get(pair, ()), (*leak, cosine))
        if best_matches:
            text_indices, item_indices = np.transpose(list(best_matches))
            columns = [
                keys.take(text_indices),
                self.item_ids.take(item_indices),
                *map(pa.array, zip(*best_matches.values())),
            ]
            yield pa.record_batch(columns, ["key", "item_id", *_MATCH_COLUMN_TYPES])

    def candidates(
        self, words: Words, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, window start, query index, cosine) for each window and query that reach ``min_cosine``.

        The window norm is clamped to at least the query norm. Otherwise a window whose only in-vocabulary
        word is a rare word shared with the query would have a cosine similarity near 1.
        """
        passages, offsets = split_into_passages(self.space.terms(words), words)
        text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        has_next_passage = np.append(text_indices[1:] == text_indices[:-1], False)
        query_norms = np.maximum(np.linalg.norm(self.vectors, axis=1), 1e-6)
        scaled_queries = self.vectors.T / query_norms**2
        for chunk_start in range(0, len(passages), _WINDOWS_PER_STEP):
            vectors = self.space.embed(
                passages[chunk_start : chunk_start + _WINDOWS_PER_STEP + 1]
            )
            vectors[:-1] += (
                vectors[1:]
                * has_next_passage[chunk_start : chunk_start + len(vectors) - 1, None]
            )
            projections = vectors[:_WINDOWS_PER_STEP] @ scaled_queries
            candidate_rows = np.flatnonzero(projections.max(axis=1) >= min_cosine)
            window_norms = np.linalg.norm(
                vectors[candidate_rows], axis=1, keepdims=True
            )
            cosines = projections[candidate_rows] * np.minimum(
                1, query_norms / window_norms
            )
            hit_rows, query_indices = np.nonzero(cosines >= min_cosine)
            window_indices = chunk_start + candidate_rows[hit_rows]
            starts = (
                window_indices - offsets[text_indices[window_indices]]
            ) * PASSAGE_WORDS
            yield from zip(
                *(
                    x.tolist()
                    for x in (
                        text_indices[window_indices],
                        starts,
                        query_indices,
                        cosines[hit_rows, query_indices],
                    )
                )
            )

    def check(
        self,
        text: np.ndarray,
        window_start: int,
        query_idx: int,
        evidence: LeakCriteria,
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if the words around the window leak the query's item, otherwise None."""
        item = self.items.of_text(self.owners[query_idx]).tolist()
        answer = (
            self.answers.of_text(self.owners[query_idx]).tolist()
            or item[-ITEM_SUFFIX_WORDS:]
        )
        start = max(
            0,
            window_start
            - int(WINDOW_LENGTH_RATIO * self.starts[query_idx])
            - PASSAGE_WORDS // 2,
        )
        end = (
            window_start
            + PASSAGE_WORDS
            + int(
                WINDOW_LENGTH_RATIO
                * max(len(item) - self.starts[query_idx], PASSAGE_WORDS)
            )
        )
        region = text[start:end].tolist()
        lcs_length = common_subsequence_length(item, region)
        ngram_size = max(min(evidence.quoted_words, len(item)), evidence.min_item_words)
        is_quoted = lcs_length >= ngram_size and _has_common_ngram(
            item, region, ngram_size
        )
        if lcs_length < evidence.min_words and not is_quoted:
            return None
        answer_found = _has_common_ngram(
            answer,
            text[start : end + len(answer) + PASSAGE_WORDS].tolist(),
            len(answer),
        )
        min_overlap = evidence.overlap_with_answer if answer_found else evidence.overlap
        return (
            (lcs_length / len(item), answer_found)
            if lcs_length / len(item) >= min_overlap or is_quoted
            else None
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, with the spec and per-passage corpus weight needed to fit its latent space."""

    number: int
    item_ids: pa.Array
    items: Words
    answers: Words
    outline: LatentSpaceSpec
    corpus_weight: float

    @property
    def nbytes(self) -> int:
        """Size in bytes of the partial sums each task holds while fitting the space."""
        return math.prod(self.outline.shape) * np.dtype(float).itemsize


_Measured = TypeVar("_Measured", BenchmarkIndex, _BenchmarkBlock)


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(words[offset:] for offset in range(n))) for words in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)


def _find_leaks_by_key(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig,
    evidence: LeakCriteria,
) -> DataFrame:
    texts = docs.select(row_key("text"), "text")
    schema = StructType([texts.schema["key"], benchmark.schema["item_id"]])
    for name, data_type in _MATCH_COLUMN_TYPES.items():
        schema.add(name, data_type)
    leaks = create_empty_df(docs.sparkSession, schema)
    for indexes in group_by_size(
        benchmark_indexes(docs, benchmark, retrieval), retrieval.pass_bytes
    ):
        search_partition = partial(
            _search_indexes, indexes, retrieval.min_cosine, evidence
        )
        leaks = leaks.union(materialize(texts.mapInArrow(search_partition, schema)))
    return leaks


def _search_indexes(
    indexes: Sequence[BenchmarkIndex],
    min_cosine: float,
    evidence: LeakCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"], drop_punctuation=True)
        for index in indexes:
            yield from index.search(batch["key"], words, min_cosine, evidence)


def group_by_size(
    indexes: Iterable[_Measured], max_bytes: int
) -> Iterator[list[_Measured]]:
    """Yield consecutive indexes or blocks in groups of at most ``max_bytes``. An oversized one gets its own group."""
    group, group_bytes = [], 0
    for index in indexes:
        if group and group_bytes + index.nbytes > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(index)
        group_bytes += index.nbytes
    if group:
        yield group


def benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, retrieval: RetrievalConfig
) -> Iterator[BenchmarkIndex]:
    """Yield an index per benchmark block, using all of ``docs`` to fit the IDF weights and the latent space."""
    frequencies = PassageFrequencies.count(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    sections = explode(regexp_extract_all("text", lit(_SECTION_PATTERN), 0)).alias(
        "text"
    )
    items = materialize(
        benchmark.select(
            "item_id", sections, answer.cast("string").alias("answer")
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / retrieval.block_bytes)
    items = items.withColumn("block", pmod(xxhash64("*"), lit(num_blocks)))
    for blocks in group_by_size(
        _blocks(items, num_blocks, frequencies, retrieval.rank), retrieval.pass_bytes
    ):
        item_texts = items.select(
            "text", *((col("block") == block.number).cast("double") for block in blocks)
        )
        corpus_texts = docs.select(
            "text", *(lit(block.corpus_weight) for block in blocks)
        )
        weighted_texts = item_texts.union(corpus_texts).toDF(
            "text", *(f"weight_{block.number}" for block in blocks)
        )
        for block, space in zip(
            blocks,
            LatentSpace.fit_together(
                weighted_texts, [block.outline for block in blocks]
            ),
        ):
            yield BenchmarkIndex.of(space, block.item_ids, block.items, block.answers)


def _blocks(
    items: DataFrame, count: int, frequencies: PassageFrequencies, rank: int
) -> Iterator[_BenchmarkBlock]:
    for block_id in range(count):
        table = items.filter(col("block") == block_id).drop("block").toArrow()
        item_ids, texts, answers = (column.combine_chunks() for column in table.columns)
        words = Words.of(texts, drop_punctuation=True)
        if num_passages := math.ceil(len(words.hashes) / PASSAGE_WORDS):
            corpus_weight = float(
                CORPUS_WEIGHT * num_passages / max(frequencies.passages, num_passages)
            )
            vocabulary = np.unique(words.hashes)
            spec = LatentSpaceSpec(
                vocabulary, frequencies.idf(vocabulary), min(rank, num_passages)
            )
            yield _BenchmarkBlock(
                block_id,
                item_ids,
                words,
                Words.of(answers, drop_punctuation=True),
                spec,
                corpus_weight,
            )
