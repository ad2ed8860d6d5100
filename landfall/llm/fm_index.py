"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Left-padding value for phrases shorter than the others in a batch.
NO_SYMBOL = -1

_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little").tobytes()
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, stored as one bit vector per level.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A
    single traversal therefore returns the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaves(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf index for the given symbol (default: the stored symbol)."""
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(goes_right, bits.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """Finds phrases in a text of positive symbols without storing the text or full suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array & (_SAMPLE_INTERVAL - 1) == 0
        self._n_rows = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's phrase index and position. Phrases must use the text's symbols."""
        phrase_ids, (starts, ends) = self._search(phrases)
        return np.repeat(phrase_ids, ends - starts), self._locate(
            concat_ranges(starts, ends - starts)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search and return matched phrase indices and their suffix array ranges."""
        phrase_ids = np.arange(len(phrases))
        ranges = np.repeat([[0], [self._n_rows]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[phrase_ids]
            ranges = np.where(
                symbols == NO_SYMBOL, ranges, self._preceding.leaves(ranges, symbols)
            )
            has_match = ranges[0] < ranges[1]
            phrase_ids = phrase_ids[has_match]
            ranges = ranges[:, has_match]
        return phrase_ids, ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for n_steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            rows = self._preceding.leaves(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting only the tied suffixes in each pass.

    ``text`` must end with a zero sentinel and contain no other zeros.
    """
    bits_per_symbol = max(1, int(text.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.append(text, np.zeros(prefix_length, np.int64))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + len(text)]

    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[sort_order]]
        starts, lengths = find_runs(keys[sort_order])
        ranks[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = (
            ranks[suffix_array[tied]] * len(text)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
