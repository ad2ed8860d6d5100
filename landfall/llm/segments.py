"""Minimizer-based text segmentation: identical windows get the same key at any position.

A window's key is its minimizer: the minimum hash of the shorter *anchors* (k-mers) it contains
(Roberts et al., 2004). Adjacent windows usually share a minimizer, and a *segment* is the byte
range covered by a run of such windows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    lengths_to_offsets,
    sliding_uint64,
)

_BLOCK_BYTES = 2**16

# A chunk of a row's text: (row index, byte offset in the text, bytes).
TextChunk = tuple[int, int, bytes]


@dataclass(frozen=True)
class Segments:
    """A batch of segments, with offsets into the row's text (``starts``) and ``data`` (``places``)."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    data: bytes

    def contents(self) -> list[bytes]:
        """Return the bytes of each segment."""
        byte_ranges = zip(self.places.tolist(), (self.places + self.lengths).tolist())
        return [self.data[start:end] for start, end in byte_ranges]


def split_into_segments(
    chunks: Iterable[TextChunk], window_size: int, anchor_size: int
) -> Iterator[Segments]:
    """Yield segments that cover every window of the chunks once, in blocks of bounded size.

    Two identical windows are either in segments that share a key, or in a single segment whose key
    also occurs elsewhere. If a key occurs only once, all windows in its segment are therefore unique.
    """
    buffer, n_bytes = [], 0
    for row, start, data in chunks:
        for offset in range(0, len(data) - window_size + 1, _BLOCK_BYTES):
            buffer.append(
                (
                    row,
                    start + offset,
                    data[offset : offset + _BLOCK_BYTES + window_size - 1],
                )
            )
            n_bytes += len(buffer[-1][2])
            if n_bytes >= _BLOCK_BYTES:
                yield _segment_block(buffer, window_size, anchor_size)
                buffer, n_bytes = [], 0
    if buffer:
        yield _segment_block(buffer, window_size, anchor_size)


def _segment_block(
    chunks: list[TextChunk], window_size: int, anchor_size: int
) -> Segments:
    rows, starts, parts = zip(*chunks)
    data = b"".join(parts)
    chunk_offsets = lengths_to_offsets([len(part) for part in parts])
    hashes = _hash_anchors(data, anchor_size)
    minimizers = hashes
    for shift in _doubling_shifts(1, window_size - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

    is_boundary = np.append(is_run_start(minimizers), True)
    is_boundary[chunk_offsets[:-1]] = is_boundary[
        chunk_offsets[1:] - window_size + 1
    ] = True
    # If the minimizer leaves the window but the key is unchanged, the text repeats within the run.
    # Splitting the run once is enough to expose this as a duplicate key.
    repeats = 1 + np.flatnonzero(
        (hashes[: len(minimizers)] == minimizers) & ~is_boundary[1:]
    )
    is_boundary[
        repeats[is_run_start(np.searchsorted(np.flatnonzero(is_boundary), repeats))]
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(chunk_offsets, boundaries[:-1], "right") - 1
    has_full_window = boundaries[:-1] + window_size <= chunk_offsets[chunk_indices + 1]
    segment_offsets = boundaries[:-1][has_full_window]
    chunk_indices = chunk_indices[has_full_window]
    return Segments(
        keys=minimizers[segment_offsets].view(np.int64),
        rows=np.array(rows)[chunk_indices],
        starts=np.array(starts)[chunk_indices]
        + segment_offsets
        - chunk_offsets[chunk_indices],
        lengths=np.diff(boundaries)[has_full_window] + window_size - 1,
        places=segment_offsets,
        data=data,
    )


def _hash_anchors(data: bytes, anchor_size: int) -> np.ndarray:
    prefix_size = min(anchor_size, 8)
    hashes = _mix_hashes(
        sliding_uint64(data)[: len(data) - prefix_size + 1] << 8 * (8 - prefix_size)
    )
    for shift in _doubling_shifts(prefix_size, anchor_size):
        hashes = _mix_hashes(hashes[:-shift] * GOLDEN_RATIO_64 + hashes[shift:])
    return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> 32
    hashes *= GOLDEN_RATIO_64
    return hashes


def _doubling_shifts(length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a range to ``target_length`` by merging it with shifted copies."""
    while length < target_length:
        yield min(length, target_length - length)
        length *= 2
