"""Vectorized processing of text batches stored in one contiguous byte buffer."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    parent_indices,
    concat_ranges,
    batch_slices,
)

# Terminates each text in a block. This byte never occurs in valid UTF-8.
END = b"\xff"
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def readable(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    along_with: Sequence[Column | str] = (),
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of texts sanitized by :func:`readable`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_block_slices(columns[0], block_bytes):
                yield func(*(column[row_slice] for column in columns))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        readable(text), *along_with
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``block_bytes``, without splitting a text."""
    return batch_slices(pc.binary_length(texts).to_numpy() + len(END), block_bytes)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine the named columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` contains words ``bounds[i] : bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(self.per_text())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across blocks and machines."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[(lengths[word_indices] - offsets).clip(max=8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks ^ mix64(offsets)), lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))


@dataclass(frozen=True)
class TextBlock:
    """Concatenated texts, each terminated by ``END``. Text ``i`` starts at offset ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from ``texts``, which must not contain nulls."""
        binary_texts = texts.cast(pa.large_binary())
        lengths = pc.binary_length(binary_texts).to_numpy() + len(END)
        return cls(
            END.join([*binary_texts.to_pylist(), b""]), lengths_to_offsets(lengths)
        )

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBlock(self.data.lower(), self.bounds)

    def is_any_of(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        return np.frombuffer(
            self.data.translate(bytes(b in values for b in range(256))), bool
        )

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Tokenize the texts into maximal runs of bytes not in ``separators``."""
        boundaries = np.flatnonzero(
            np.diff(self.is_any_of(separators + END), prepend=True)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def n_chars(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each byte range."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return (
            ends
            - starts
            - (
                np.searchsorted(continuation_offsets, ends)
                - np.searchsorted(continuation_offsets, starts)
            )
        )
