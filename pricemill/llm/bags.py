"""Word shingle bags (multisets): BagMinHash signatures and exact Jaccard similarity for small groups.

BagMinHash is from Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricemill.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slice_by_bytes,
)

# Shingle hashes are truncated to 48 bits. The upper 16 bits hold the text index while a slice is sorted.
_SHINGLE_BITS = np.uint64(48)
_HALF_WIDTH_BITS = np.uint64(32)
_MAX_MATRIX_CELLS = 2**22


class Bags(NamedTuple):
    """Distinct shingles of ``count`` texts, each with its text index (``owners``) and frequency (``weights``)."""

    count: int
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build the bags for one slice of texts. A text with fewer than ``shingle_size`` words yields one shingle."""
        ngrams = Words.of(texts).ngrams(shingle_size, keep_short=True)
        packed = np.sort(
            ngrams.owners.astype(np.uint64) << _SHINGLE_BITS
            | ngrams.hashes >> (64 - _SHINGLE_BITS)
        )
        run_starts = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]]))
        distinct = packed[run_starts]
        text_indices = (distinct >> _SHINGLE_BITS).view(np.int64)
        return cls(
            len(texts),
            text_indices,
            distinct & (2**_SHINGLE_BITS - 1),
            np.diff(run_starts, append=len(packed)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute a BagMinHash signature of ``num_slots`` values for each bag.

        Two bags match in a slot with probability equal to their weighted Jaccard similarity. Each
        shingle has a rate-1 Poisson process per integer weight level. Each point is assigned to a random
        slot, and a slot keeps the earliest point across all levels covered by the bag's weights.

        The levels form a binary tree. Each subtree (0, 1], (1, 2], (2, 4], ... is simulated as one
        process whose points are assigned a level by random bits, so a weight w needs log w processes.
        A process stops once its time exceeds that of every slot in its bag; in a long text, most stop
        after one point.
        """
        depths = np.frexp(self.weights - 1)[1] + 1
        subtrees = concat_ranges(np.zeros(len(depths), np.int64), depths)
        lower_bounds = (1 << subtrees) >> 1
        widths = np.maximum(lower_bounds, 1)
        covered_levels = np.repeat(self.weights, depths) - lower_bounds
        bag_indices = np.repeat(self.owners, depths)
        seeds = mix64(
            np.repeat(self.shingles, depths) | subtrees.view(np.uint64) << _SHINGLE_BITS
        )
        last_times = np.zeros(len(seeds), np.float32)

        # Each point packs its time into the upper 32 bits, so it sorts by time, and its ID into the lower 32.
        sentinel = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_WIDTH_BITS
        min_points = np.full((self.count, num_slots), sentinel)
        num_drawn = 0
        while len(seeds):
            steps = np.arange(
                num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64
            )[:, None]
            num_drawn += len(steps)
            random_bits = mix64(seeds + (steps + 1) * GOLDEN_GAMMA)
            level_bits = mix64(random_bits)
            intervals = (
                -np.log(((random_bits >> _HALF_WIDTH_BITS) + 0.5) / 2**32) / widths
            )
            times = (last_times + np.cumsum(intervals, axis=0)).astype(np.float32)
            points = (
                times.view(np.uint32).astype(np.uint64) << _HALF_WIDTH_BITS
                | level_bits >> _HALF_WIDTH_BITS
            )
            points[level_bits.view(np.int64) & (widths - 1) >= covered_levels] = (
                sentinel
            )
            slot_indices = (random_bits.view(np.int64) & 0xFFFFFFFF) * num_slots >> 32
            np.minimum.at(
                min_points.ravel(),
                (bag_indices * num_slots + slot_indices).ravel(),
                points.ravel(),
            )

            max_times = (
                (min_points.max(axis=1) >> _HALF_WIDTH_BITS)
                .astype(np.uint32)
                .view(np.float32)
            )
            active = np.flatnonzero(times[-1] <= max_times[bag_indices])
            seeds, last_times, widths, covered_levels, bag_indices = (
                x[active]
                for x in (seeds, times[-1], widths, covered_levels, bag_indices)
            )
        return min_points.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded by band index so keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64) << _HALF_WIDTH_BITS
    for values in signatures.reshape(len(signatures), -1, num_bands).transpose(1, 0, 2):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def build_shingle_multisets(texts: pa.Array, shingle_size: int) -> Words:
    """Encode each bag as a set with one hash per shingle occurrence, so set intersection equals multiset overlap."""
    hashes = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for row_slice in slice_by_bytes(texts):
        bags = Bags.of(texts[row_slice], shingle_size)
        occurrence_indices = concat_ranges(
            np.zeros_like(bags.weights), bags.weights
        ).view(np.uint64)
        hashes.append(
            np.repeat(bags.shingles, bags.weights) + occurrence_indices * GOLDEN_GAMMA
        )
        sizes.append(bags.sizes)
    return Words(np.concatenate(hashes), counts_to_offsets(np.concatenate(sizes)))


def find_similar_pairs(
    sets: Words, group_ids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of sets from different groups whose exact Jaccard similarity is at least ``threshold``."""
    threshold -= 1e-12
    set_indices, sizes = sets.owners, sets.counts
    _, first_indices, columns = np.unique(
        sets.hashes, return_index=True, return_inverse=True
    )
    # Only hashes shared across groups can contribute to a match, so prune sets that have too few of them.
    is_shared = np.zeros(len(first_indices), bool)
    is_shared[
        columns[
            group_ids[set_indices] != group_ids[set_indices[first_indices]][columns]
        ]
    ] = True
    is_candidate = (
        np.bincount(set_indices, is_shared[columns], len(sizes)) >= threshold * sizes
    )
    keep_mask = is_shared[columns] & is_candidate[set_indices]
    candidates = np.flatnonzero(is_candidate)
    rows = np.searchsorted(candidates, set_indices[keep_mask])
    distinct, columns = np.unique(columns[keep_mask], return_inverse=True)

    intersection = np.zeros((len(candidates), len(candidates)))
    block_size = _MAX_MATRIX_CELLS // max(len(candidates), 1)
    for start in range(0, len(distinct), block_size):
        in_block = (start <= columns) & (columns < start + block_size)
        matrix = np.zeros(
            (len(candidates), min(block_size, len(distinct) - start)), np.float32
        )
        matrix[rows[in_block], columns[in_block] - start] = 1
        intersection += matrix @ matrix.T
    union = np.add.outer(sizes[candidates], sizes[candidates]) - intersection
    left, right = np.nonzero(
        (intersection >= threshold * union)
        & np.less.outer(group_ids[candidates], group_ids[candidates])
    )
    return candidates[left], candidates[right]
