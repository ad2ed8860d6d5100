"""Detect and remove benchmark contamination in training texts.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every
benchmark window (word n-gram) is matched by backward search, its occurrences are located using a
sampled suffix array, and overlapping matches are merged into removal spans. Words must match
exactly. The search does not shuffle documents. If a benchmark needs multiple passes, only their
hits are checkpointed, and these are joined back to the documents once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    parent_indices,
    concat_ranges,
)
from landfall.llm.fm_index import NO_SYMBOL, FmIndex
from landfall.llm.spans import Span, replace_spans
from landfall.llm.staging import text_digest, join_results
from landfall.llm.texts import (
    NOT_ALPHANUMERIC,
    TextBlock,
    Words,
    to_list_array,
    map_texts,
    readable,
    to_struct_array,
)
from landfall.runtime.workspace import checkpoint

# Symbol ids for the separator after each text (never part of a window) and for the first word.
_SEPARATOR, _FIRST_WORD = 1, 2

_HIT_FIELDS = (
    "items: array<string>, "
    "spans: array<struct<start: long, end: long, first_word: long, n_words: long>>"
)
_CONTAMINATION_SCHEMA = (
    f"struct<n_words: long, n_hit: long, {_HIT_FIELDS}, cleaned: string>"
)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 2**21,
    block_chars: int = 2**22,
    text: str = "text",
) -> DataFrame:
    """Add a ``contamination`` struct column, replacing any existing column of that name.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Text is split into words on
    non-alphanumeric ASCII characters, and A-Z is lowercased. A window is ``window`` consecutive
    words of an item, or the whole item if shorter. A document word counts as a hit if it falls
    within a matched window.

    The struct has ``n_words``, ``n_hit``, the sorted ids of the matched ``items`` (as strings),
    the merged ``spans`` in code points and in words, and the ``cleaned`` text with each span
    replaced by ``[REMOVED]``. ``cleaned`` is null if there are no hits.

    Null and empty texts have no words. Documents are checked independently, so duplicate rows get
    identical results. Duplicate items count once. Items with a null id match but are not listed.

    The benchmark is sent to tasks in blocks of ``block_chars`` characters, plus at most one item.
    Each additional block costs another scan of the documents. Neither ``block_chars`` nor
    ``shard_bytes`` affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def search_block(df: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
        search_fn = partial(_search_shard, _Windows.of(items, window))
        contamination = map_texts(
            F.col("row")[text],
            search_fn,
            _CONTAMINATION_SCHEMA,
            shard_bytes,
            along_with=["found"],
        )
        return df.withColumn("found", contamination)

    no_hits = F.lit(None).cast(f"struct<{_HIT_FIELDS}>")
    df = documents_df.select(F.struct("*").alias("row"), no_hits.alias("found"))
    blocks = _iter_benchmark_blocks(benchmark_df, block_chars)
    hit_dfs = []
    items = next(blocks)
    for next_items in blocks:
        hit_dfs.append(checkpoint(_select_hits(search_block(df, items), text)))
        items = next_items
    df = search_block(
        join_results(documents_df, text, _aggregate_hits(hit_dfs)) if hit_dfs else df,
        items,
    )
    annotated_row = F.col("row").withField("contamination", F.col("found"))
    return df.select(annotated_row.alias("row")).select("row.*")


def remove_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
) -> DataFrame:
    """Redact the spans detected by :func:`find_contamination`, preserving all columns.

    The placeholder prevents the words on either side of a span from forming a new window. Fully
    contaminated documents are dropped, and documents without hits are unchanged.
    """
    df = documents_df.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    contamination = F.col("contamination")
    row = F.col("row")
    return (
        find_contamination(df, benchmark_df, window=window)
        .where(
            (contamination["n_hit"] == 0)
            | (contamination["n_hit"] < contamination["n_words"])
        )
        .select(
            row.withField(text, F.coalesce(contamination["cleaned"], row[text])).alias(
                "row"
            )
        )
        .select("row.*")
    )


def _select_hits(results_df: DataFrame, text: str) -> DataFrame:
    """Select the matched items and spans from one pass, deduplicated by text digest."""
    matched_df = results_df.where("found.n_hit > 0")
    hits_df = matched_df.select(
        text_digest(F.col("row")[text]), "found.items", "found.spans"
    )
    return hits_df.dropDuplicates(["digest"])


def _aggregate_hits(hit_dfs: list[DataFrame]) -> DataFrame:
    """Merge all passes into one ``found`` struct per text. A pass has at most one row per text."""
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("items", "spans")
    )
    return (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("digest")
        .agg(F.struct(*agg_exprs).alias("found"))
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield blocks of (id, text). An empty benchmark yields one, so words are still counted."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), readable("text"))
    block, n_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += 1 + len(text)
    yield block


@dataclass(frozen=True)
class _Windows:
    """Distinct windows as rows of ``vocabulary`` indices, with the ``items`` containing each."""

    vocabulary: pa.Array
    phrases: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window: int) -> "_Windows":
        item_ids, texts = (
            pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
        )
        words = TextBlock.of(texts).lower().words(NOT_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        word_counts = words.per_text()
        n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = parent_indices(n_windows)
        positions = concat_ranges(words.bounds[1:] - n_windows, n_windows)[
            :, None
        ] + np.arange(1 - window, 1)
        in_bounds = positions >= words.bounds[item_indices, None]
        phrases = np.where(
            in_bounds, encoded.indices.to_numpy()[positions.clip(0)], NO_SYMBOL
        )
        phrases, phrase_ids = np.unique(phrases, axis=0, return_inverse=True)
        items_by_phrase = item_ids.take(item_indices[np.argsort(phrase_ids)])
        return cls(
            encoded.dictionary,
            phrases,
            to_list_array(items_by_phrase, lengths_to_offsets(np.bincount(phrase_ids))),
        )

    def occurrences(
        self, words: Words, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Index a shard with texts at ``text_offsets``; return each hit's window and position."""
        encoded = words.strings().dictionary_encode()
        symbols = np.full(text_offsets[-1], _SEPARATOR, np.int32)
        symbols[concat_ranges(text_offsets[:-1], words.per_text())] = (
            encoded.indices.to_numpy() + _FIRST_WORD
        )

        # Words missing from the shard map to zero. The last entry maps ``NO_SYMBOL`` to itself.
        vocab_to_symbol = np.zeros(len(self.vocabulary) + 1, np.int32)
        vocab_indices = (
            pc.index_in(encoded.dictionary, self.vocabulary)
            .fill_null(NO_SYMBOL)
            .to_numpy()
        )
        vocab_to_symbol[vocab_indices] = np.arange(len(vocab_indices)) + _FIRST_WORD
        vocab_to_symbol[NO_SYMBOL] = NO_SYMBOL
        phrases = vocab_to_symbol[self.phrases]
        candidate_ids = np.flatnonzero(phrases.all(axis=1))
        match_indices, positions = FmIndex(symbols).occurrences(phrases[candidate_ids])
        return candidate_ids[match_indices], positions


def _search_shard(
    windows: _Windows, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Search a shard for one benchmark block and merge in the hits from earlier blocks."""
    block = TextBlock.of(texts).lower()
    words = block.words(NOT_ALPHANUMERIC)
    text_offsets = lengths_to_offsets(words.per_text() + 1)
    phrase_ids, positions = windows.occurrences(words, text_offsets)
    rows = np.searchsorted(text_offsets, positions, "right") - 1

    matched_items = [
        set(ids or ()) for ids in pc.struct_field(earlier, "items").to_pylist()
    ]
    hit_rows, hit_windows = np.unique([rows, phrase_ids], axis=1)
    for row, ids in zip(hit_rows, windows.items.take(hit_windows).to_pylist()):
        matched_items[row].update(ids)

    prev_spans = pc.struct_field(earlier, "spans")
    prev_rows = pc.list_parent_indices(prev_spans).to_numpy()
    _, _, prev_starts, prev_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    starts = np.append(positions, text_offsets[prev_rows] + prev_starts)
    lengths = np.append(
        (windows.phrases[phrase_ids] != NO_SYMBOL).sum(axis=1), prev_lengths
    )
    spans = _build_removal_spans(
        block, words, text_offsets, *merge_spans(starts, starts + lengths)
    )

    n_hit = np.diff(
        lengths_to_offsets(spans.values.field("n_words").to_numpy())[
            spans.offsets.to_numpy()
        ]
    )
    cleaned = [None] * len(texts)
    for row in np.flatnonzero(n_hit):
        removal_spans = [
            Span("removed", span["start"], span["end"]) for span in spans[row].as_py()
        ]
        cleaned[row] = replace_spans(texts[row].as_py(), removal_spans)
    return to_struct_array(
        n_words=words.per_text(),
        n_hit=n_hit,
        items=pa.array(
            [sorted(ids - {None}) for ids in matched_items], pa.list_(pa.string())
        ),
        spans=spans,
        cleaned=pa.array(cleaned, pa.string()),
    )


def _build_removal_spans(
    block: TextBlock,
    words: Words,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.ListArray:
    """Convert ranges of indexed symbols into a list of spans per text."""
    rows = np.searchsorted(text_offsets, starts, "right") - 1
    spans = to_struct_array(
        start=block.n_chars(block.bounds[rows], words.starts[starts - rows]),
        end=block.n_chars(block.bounds[rows], words.ends[ends - rows - 1]),
        first_word=starts - text_offsets[rows],
        n_words=ends - starts,
    )
    return to_list_array(spans, np.searchsorted(starts, text_offsets))
