"""Helpers for processing Arrow batches on executors: word hashing and distributed array summation."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Slices of this size keep each step's intermediate arrays in the CPU cache.
SLICE_BYTES = 2**19
SUM_CHUNKS = 256

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` of text each. Individual texts are never split."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


class Words(NamedTuple):
    """64-bit word or word n-gram hashes for a batch of texts. Text i starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, drop_punctuation: bool = False) -> "Words":
        """Lowercase, tokenize on ASCII whitespace (and optionally punctuation) and hash. Null texts have no words."""
        lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
        bounds = np.frombuffer(lowered.buffers()[1], np.int64, len(lowered) + 1)
        # Prefix each text with a space to separate it from the previous one, and pad the end to allow 8-byte reads.
        data = np.insert(
            np.frombuffer(lowered.buffers()[2], np.uint8, bounds[-1]),
            [*bounds, *[bounds[-1]] * 8],
            32,
        )
        is_word_byte = (
            ~_is_punctuation(data)
            if drop_punctuation
            else (data != 32) & (data - np.uint8(9) > 4)
        )
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        return cls(
            _hash_spans(data, starts, ends - starts),
            np.searchsorted(starts, bounds + np.arange(len(bounds))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Map the hashes uniformly to bucket indices in ``[0, num_buckets)``."""
        return (
            (self.hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)

    def of_text(self, index: int) -> np.ndarray:
        """Return the hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def ngrams(self, n: int, keep_short: bool = False) -> "Words":
        """Hash all word n-grams. With ``keep_short``, a text under ``n`` words, even if empty, yields one n-gram."""
        counts = np.maximum(self.counts - n + 1, int(keep_short))
        starts = concat_ranges(self.offsets[:-1], counts)
        word_counts = np.repeat(self.counts, counts)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(n):
            hashes *= GOLDEN_GAMMA
            hashes += padded[position:][starts] * (position < word_counts)
        return Words(mix64(hashes), counts_to_offsets(counts))


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes of ASCII non-alphanumerics, Latin-1 symbols and general punctuation."""
    mask = (
        (data < 128)
        & (data - np.uint8(ord("a")) > 25)
        & (data - np.uint8(ord("0")) > 9)
    )
    latin1_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    mask[latin1_starts[:, None] + np.arange(2)] = True
    mask[e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)] = True
    return mask


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in the first block."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_block_counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        remaining_bytes = (
            np.repeat(lengths[long_spans], extra_block_counts) - block_offsets
        )
        blocks = (
            uint64_view[
                np.repeat(starts[long_spans], extra_block_counts) + block_offsets
            ]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(extra_block_counts)[:-1],
        )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def sum_arrays_over_rows(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Aggregate ``df`` into one array by calling ``accumulate(total, batch)`` on every batch.

    Each task computes a partial sum for its partition. The partial sums are then shuffled and merged
    by chunk, so the driver collects only one array of ``shape`` regardless of the number of tasks.
    """
    schema = "chunk int, total binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        yield _chunks_to_record_batch(
            dict(enumerate(np.array_split(total.ravel(), SUM_CHUNKS)))
        )

    summed_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("chunk")
        .mapInArrow(_merge_chunks, schema)
    )
    result = np.zeros(shape)
    chunks = np.array_split(result.ravel(), SUM_CHUNKS)
    for chunk_id, total in summed_df.collect():
        chunks[chunk_id] += np.frombuffer(total)
    return result


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for chunk_id, total in zip(
            batch["chunk"].to_pylist(), batch["total"].to_pylist()
        ):
            totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(total)
    yield _chunks_to_record_batch(totals)


def _chunks_to_record_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_chunks = {
        chunk_id: total.tobytes() for chunk_id, total in totals.items() if total.any()
    }
    return pa.record_batch(
        [
            pa.array(nonzero_chunks, pa.int32()),
            pa.array(nonzero_chunks.values(), pa.binary()),
        ],
        ["chunk", "total"],
    )
