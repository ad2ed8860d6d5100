"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003), to a fixed depth."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from landfall.llm.arrays import sliding_uint64, concat_ranges, find_runs


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix positions of non-empty ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the
    L-type suffixes is then induced from their successors in one scan over the first-byte buckets.
    """
    text = np.frombuffer(data, np.uint8)
    run_starts, run_lengths = find_runs(text)
    is_s_type_run = np.append(text[run_starts[1:]] > text[run_starts[:-1]], False)
    s_suffixes = _sort_by_prefix(
        data, np.flatnonzero(np.repeat(is_s_type_run, run_lengths)), depth
    )
    return _induced_sort(text, s_suffixes, concat_ranges(1, run_lengths))


def build_lcp_array(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to ``depth``."""
    prefixes = _extract_prefixes(data, suffixes, depth)
    is_mismatch = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :depth])
    return is_mismatch.argmax(axis=1)


def _extract_prefixes(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.frombuffer(data + bytes(depth), np.uint8), depth)[
        suffixes
    ]


def _sort_by_prefix(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    # A fast integer presort on the first 8 bytes gives the string sort nearly sorted input.
    suffixes = suffixes[np.argsort(sliding_uint64(data)[suffixes].byteswap())]
    prefixes = _extract_prefixes(data, suffixes, depth).view(f"S{depth}").ravel()
    return suffixes[np.argsort(prefixes, kind="stable")]


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_prefix_lengths: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, queueing L-type predecessors into later buckets."""
    s_offsets = np.searchsorted(text[s_suffixes], np.arange(257))
    queues = [[s_suffixes[:0]] for _ in range(256)]
    queues[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text)).tolist():
        # Each queued position ends a run of this byte. The other positions in those runs follow,
        # ordered by distance from the end of the run.
        run_ends = np.concatenate(queues[byte])
        distances = concat_ranges(0, run_prefix_lengths[run_ends])
        l_suffixes = np.repeat(run_ends, run_prefix_lengths[run_ends]) - distances
        l_suffixes = l_suffixes[np.argsort(distances, kind="stable")]
        buckets.append(
            np.concatenate(
                [l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
            )
        )

        predecessors = buckets[-1] - 1
        predecessors = predecessors[(text[predecessors] > byte) & (predecessors >= 0)]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        starts, lengths = find_runs(text[predecessors])
        for start, length in zip(starts.tolist(), lengths.tolist()):
            queues[text[predecessors[start]]].append(
                predecessors[start : start + length]
            )
    return np.concatenate(buckets)
