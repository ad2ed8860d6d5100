"""Parity sketches of shingle sets.

A set's sketch is a very wide bit vector in which each shingle flips the bit indexed by its hash.
Shingles that two sets share cancel out, so the Hamming distance of their sketches never exceeds the
size of their symmetric difference. This bound still holds when the sketch is XOR-folded, which is
done in two ways:

- Each *block* of a band is folded into one blocking key. Sets that differ in ``d`` shingles differ
  in at most ``d`` blocks, so by the pigeonhole principle any ``d + 1`` keys of one include a key of
  the other. Empty blocks produce no key, because every small set has them.
- The whole sketch is folded into a few bits per shingle, to prune candidate pairs before the exact
  comparison.

Size band ``b`` covers pairs whose smaller set has more than ``2 ** (b - 1)`` and at most ``2 ** b``
shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)
from landfall.llm.texts import TextBlock

_BLOCKS_PER_DIFFERENCE = 1.5
_MIN_BLOCKS = 32
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's set of shingles of ``shingle_size`` consecutive words.

        A shorter text produces a single shingle, and an empty text produces none.
        """
        words = TextBlock.of(texts).lower().words()
        word_counts = words.per_text()
        offsets = lengths_to_offsets(word_counts + shingle_size - 1)
        padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        rolling_hashes = padded_hashes
        for shift in range(1, shingle_size):
            rolling_hashes = (
                rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded_hashes[shift:]
            )

        n_shingles = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes = mix64(rolling_hashes[concat_ranges(offsets[:-1], n_shingles)])
        text_indices = parent_indices(n_shingles)
        for start, end in pairwise(lengths_to_offsets(n_shingles).tolist()):
            hashes[start:end].sort()
        is_first = is_run_start(hashes, text_indices)
        return cls(
            hashes[is_first],
            np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1)),
        )

    @classmethod
    def of_lists(cls, hash_lists: pa.ListArray) -> "ShingleSets":
        """Load sets that were stored as arrays of longs."""
        hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        return cls(hashes, lengths_to_offsets(hash_lists.value_lengths().to_numpy()))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class BlockingKeys:
    """Blocking keys with their set and band. Similar sets share at least ``needed`` keys in a band."""

    keys: np.ndarray
    sets: np.ndarray
    bands: np.ndarray
    needed: np.ndarray


def compute_blocking_keys(sets: ShingleSets, threshold_pct: int) -> BlockingKeys:
    """Compute each set's keys for its size band, and for the band below if a match could be there."""
    sizes = sets.sizes()
    own_bands = _size_band(sizes)
    min_bands = _size_band(-(-sizes * threshold_pct // 100))
    nonempty_sets = np.flatnonzero(sizes)
    cross_band_sets = np.flatnonzero(min_bands < own_bands)
    set_indices = np.append(nonempty_sets, cross_band_sets)
    bands = np.append(own_bands[nonempty_sets], min_bands[cross_band_sets])
    sizes = sizes[set_indices]
    max_differences = (
        np.minimum(sizes, 1 << bands) * (100 - threshold_pct) // threshold_pct
    )
    n_blocks = (
        _MIN_BLOCKS
        + _BLOCKS_PER_DIFFERENCE * (1 << bands) * (100 - threshold_pct) / threshold_pct
    )

    hashes = sets.hashes[concat_ranges(sets.bounds[set_indices], sizes)]
    entry_indices = parent_indices(sizes)
    starts, _ = find_runs(
        (hashes >> 32) * np.repeat(n_blocks.astype(np.uint64), sizes) >> 32,
        entry_indices,
    )
    block_hashes = np.bitwise_xor.reduceat(hashes, starts)
    entry_indices = entry_indices[starts]
    min_shared_keys = (
        np.bincount(entry_indices, minlength=len(set_indices)) - max_differences
    )

    # Sets that happen to fill too few blocks for the pigeonhole bound share a per-band fallback key.
    fallback_entries = np.flatnonzero(min_shared_keys < 1)
    block_hashes = np.append(block_hashes, np.zeros(len(fallback_entries), np.uint64))
    entry_indices = np.append(entry_indices, fallback_entries)
    keys = (block_hashes + mix64(bands)[entry_indices]).view(np.int64)
    return BlockingKeys(
        keys,
        set_indices[entry_indices],
        bands[entry_indices],
        min_shared_keys.clip(1)[entry_indices],
    )


def find_verified_edges(
    sets: ShingleSets,
    sides: np.ndarray,
    threshold_pct: int,
    initial_components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield pairs from different ``sides`` that meet the threshold, with their Jaccard similarity.

    If ``initial_components`` labels the known connected components, only edges that merge two
    components are yielded.
    """
    sizes = sets.sizes()
    sketches = build_bit_sketches(sets)
    components = (
        np.arange(len(sizes))
        if initial_components is None
        else initial_components.copy()
    )
    for i in range(1, len(sizes)):
        candidates = np.flatnonzero(
            (components[:i] != components[i]) & (sides[:i] != sides[i])
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        max_differences = (
            (sizes[candidates] + sizes[i])
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        for j in candidates[distances <= max_differences].tolist():
            if components[j] == components[i]:
                continue
            intersection_size = len(
                np.intersect1d(sets[i], sets[j], assume_unique=True)
            )
            union_size = sizes[i] + sizes[j] - intersection_size
            if 100 * intersection_size >= threshold_pct * union_size:
                if initial_components is not None:
                    components[components == components[j]] = components[i]
                yield j, i, intersection_size / union_size


def build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Build each set's parity sketch as a row of 64-bit words, sized for the largest set."""
    sizes = sets.sizes()
    n_words = 1 + _BITS_PER_SHINGLE * int(sizes.max()) // 64
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    word_indices = parent_indices(sizes) * n_words + (
        (sets.hashes >> 32) * n_words >> 32
    ).view(np.int64)
    starts, _ = find_runs(word_indices)
    sketches[word_indices[starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (sets.hashes & 63), starts
    )
    return sketches.reshape(len(sizes), n_words)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(32), sizes)
