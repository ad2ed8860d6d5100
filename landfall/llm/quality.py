"""Quality filters for texts that are too short, symbol-heavy or repetitive.

Repetition is measured as coverage: the fraction of a text's characters inside a line or word n-gram
that occurred earlier in the same text (following Rae et al., 2021). A rolling hash extends each
n-gram one word at a time. Only a repeated n-gram can extend to a longer repeated one, so lengths
beyond bigrams add very little cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    count_occurrences,
)
from landfall.llm.texts import TextBlock, Words, map_texts, to_struct_array

# Characters typical of markup, menus and shell output.
SYMBOLS = b"#*$%&|<>"

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    ``max_ngram_shares`` maps an n-gram length to the maximum fraction of word characters allowed in
    duplicate n-grams of that length; ``max_line_share`` is the same limit for duplicate lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_line_share: float = 0.30
    max_ngram_shares: dict[int, float] = field(
        default_factory=lambda: {2: 0.60, 3: 0.45, 4: 0.40, 5: 0.35, 7: 0.32, 10: 0.30}
    )

    def __post_init__(self) -> None:
        if min(self.max_ngram_shares, default=2) < 2:
            raise ValueError("an n-gram has at least two words")

    def fails_outright(self, metrics: Column) -> Column:
        """Return whether a text is too short or has too many of its words in repeated trigrams."""
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def keeps(self, metrics: Column) -> Column:
        """Return whether the metrics from :func:`compute_quality_metrics` meet every threshold."""
        conditions = [
            ~self.fails_outright(metrics),
            metrics["n_symbols"] <= self.max_symbols_per_word * metrics["n_words"],
            metrics["dup_line_share"] <= self.max_line_share,
            *(
                metrics[_ngram_share_field(n)] <= max_share
                for n, max_share in self.max_ngram_shares.items()
            ),
        ]
        return reduce(and_, conditions)


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows whose text passes the rules, preserving all columns.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    Null and empty texts have no words and are dropped.
    """
    metrics_df = documents.select(
        F.struct("*").alias("row"),
        compute_quality_metrics(text, rules).alias("measures"),
    )
    return metrics_df.where(rules.keeps(F.col("measures"))).select("row.*")


def compute_quality_metrics(
    text: Column | str, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct of the metrics the rules check. All fields are zero for null or empty text.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a repeated trigram, including its first occurrence
    - ``dup_line_share`` and a ``dup_<n>gram_share`` for each length in the rules: the fraction of
      ``word_chars`` inside a line or n-gram that duplicates an earlier one
    """
    lengths = sorted(rules.max_ngram_shares)
    fields = [f"{name} long" for name in _COUNT_FIELDS]
    fields += [
        f"{name} double"
        for name in ("dup_line_share", *map(_ngram_share_field, lengths))
    ]
    return map_texts(text, partial(_compute_block_metrics, lengths), ", ".join(fields))


def _ngram_share_field(length: int) -> str:
    return f"dup_{length}gram_share"


def _compute_block_metrics(lengths: list[int], texts: pa.Array) -> pa.StructArray:
    block = TextBlock.of(texts)
    words = block.words()
    text_indices = words.owners()
    char_offsets = lengths_to_offsets(block.n_chars(words.starts, words.ends))
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_coverage(
        starts: np.ndarray, ends: np.ndarray, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Return how much of each text the word ranges cover. Starts and ends must be ascending."""
        clipped_starts = np.maximum(starts, np.append(0, ends[:-1]))
        range_sizes = prefix_sums[ends] - prefix_sums[clipped_starts]
        return np.bincount(text_indices[starts], range_sizes, len(texts)).astype(
            np.int64
        )

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return compute_coverage(starts, ends, char_offsets) / word_chars.clip(1)

    ngram_shares = {}
    for n, starts, is_first in _find_repeated_ngrams(
        words, max([_WINDOW_WORDS, *lengths])
    ):
        if n == _WINDOW_WORDS:
            n_repeat_words = compute_coverage(
                starts, starts + n, np.arange(len(char_offsets))
            )
        if n in lengths:
            ngram_shares[_ngram_share_field(n)] = compute_char_share(
                starts[~is_first], starts[~is_first] + n
            )
    line_starts, line_ends = _find_duplicate_lines(block, words)
    return to_struct_array(
        n_words=words.per_text(),
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(block.is_any_of(SYMBOLS)), block.bounds)
        ),
        n_dup_lines=np.bincount(text_indices[line_starts], minlength=len(texts)),
        n_repeat_words=n_repeat_words,
        dup_line_share=compute_char_share(line_starts, line_ends),
        **ngram_shares,
    )


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start indices, first-occurrence mask) of n-grams repeated within a text, n >= 2."""
    hashes = words.hashes()
    text_indices = words.owners()
    starts = np.arange(len(hashes))
    remaining_words = words.bounds[text_indices + 1] - starts
    rolling_hashes = mix64(text_indices) + hashes
    for n in range(2, max_length + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_RATIO_64 + hashes[starts + n - 1]
        )
        counts, is_first = count_occurrences(rolling_hashes)
        is_repeated = counts > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts, is_first[is_repeated]


def _find_duplicate_lines(
    block: TextBlock, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each non-blank line that duplicates an earlier line of its text."""
    lines = block.words(b"\n")
    _, is_first = count_occurrences(mix64(lines.owners()) + lines.hashes())
    starts = np.searchsorted(words.starts, lines.starts[~is_first])
    ends = np.searchsorted(words.starts, lines.ends[~is_first])
    return starts[ends > starts], ends[ends > starts]
