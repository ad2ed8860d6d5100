"""Exact substring deduplication across a corpus, using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus does not fit on one machine, and one per partition would miss
duplicates across partitions. The text is therefore sharded by content to co-locate equal windows:

1. Texts are split into keyed segments. Only the keys are shuffled, and segments with a unique key
   (the majority) need no further processing.
2. The remaining segments are sharded by key. Duplicate segments within a task are sent only once.
3. A shard skewed by a very common phrase is split again, this time keyed by whole windows.
4. A two-stage suffix array is built for each shard. Adjacent suffixes whose common prefix spans a
   whole window are duplicates, and all but the earliest are removed.

Hashes only select candidates for comparison. Nothing is removed unless the bytes are equal.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
)
from landfall.llm.screening import find_duplicate_candidates
from landfall.llm.segments import TextChunk, split_into_segments
from landfall.llm.staging import (
    IDENTITY_COLUMNS,
    SaveFn,
    identity,
    saved_steps,
    get_shuffle_partitions,
    total_text_bytes,
)
from landfall.llm.suffix_array import build_lcp_array, build_suffix_array
from landfall.llm.texts import iter_block_slices, to_list_array, to_struct_array
from landfall.operators.joins import lookup
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint

_REMOVAL_BLOCK_BYTES = 2**22
_SKEW_FACTOR = 4
_OFFSET_BITS = 32

_SPAN_SCHEMA = "doc long, version long, start long, end long"
_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def find_repeats(
    documents: DataFrame,
    *,
    window: int = 100,
    shard_bytes: int = 2**17,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace a ``repeats`` struct describing duplicate text, preserving all other columns.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also
    starts earlier: in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input and never cross documents. ``spans`` lists the
    maximal removed byte ranges, and ``kept`` holds the remaining bytes, which may include partial
    characters.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document and get the same result; a null id sorts last. ``shard_bytes`` does not affect the
    result.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    content = F.coalesce(F.col("row")[text].cast("binary"), F.lit(b""))
    rows = documents.select(*identity(doc_id, text), F.struct("*").alias("row"))
    full_texts = rows.select(
        *IDENTITY_COLUMNS, F.lit(0).cast("long").alias("start"), content.alias("data")
    )
    with saved_steps(documents.sparkSession) as save:
        segment_dfs = _build_sharded_segments(full_texts, window, shard_bytes, save)
        spans = reduce(
            DataFrame.union, (_find_repeated_spans(df, window) for df in segment_dfs)
        )
        spans_by_doc = checkpoint(
            _aggregate_spans(spans, IDENTITY_COLUMNS, "start", "end")
        )

    repeats = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()(
        content, "starts", "ends"
    )
    return (
        rows.join(spans_by_doc.hint("shuffle_hash"), IDENTITY_COLUMNS, "left")
        .select("row", repeats.alias("repeats"))
        .select(F.col("row").withField("repeats", F.col("repeats")).alias("row"))
        .select("row.*")
    )


def strip_repeats(
    documents: DataFrame,
    *,
    window: int = 100,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving all columns.

    A partially removed character is dropped entirely, so leftover bytes never combine into a new
    character. Documents with no remaining text are dropped; those with no duplicate spans are
    returned unchanged, even if their text is null or empty.
    """
    row_without_text = F.struct("*").withField(text, F.lit(""))
    rows = documents.select(row_without_text, doc_id, text).toDF(
        "row", "doc_id", "text"
    )
    has_repeats = F.size("repeats.spans") > 0
    deduplicated_text = F.arrow_udf(_decode_kept_text, "string")(
        F.when(has_repeats, F.col("repeats"))
    )
    return (
        find_repeats(rows, window=window)
        .where(~has_repeats | (F.length("repeats.kept") > 0))
        .select(
            F.col("row")
            .withField(text, F.coalesce(deduplicated_text, "text"))
            .alias("row")
        )
        .select("row.*")
    )


def _build_sharded_segments(
    texts: DataFrame, window: int, shard_bytes: int, save: SaveFn
) -> list[DataFrame]:
    """Return segment DataFrames, with equal windows in the same DataFrame and ``shard``."""
    segments = _assign_shards(
        save(_find_candidate_segments(texts, window, 1 + window // 3)), shard_bytes
    )
    shard_sizes = segments.groupBy("shard").agg(
        F.sum(F.octet_length("data")).alias("shard_size")
    )
    skewed_shards = measured_checkpoint(
        shard_sizes.where(F.col("shard_size") > _SKEW_FACTOR * shard_bytes)
    )
    if not skewed_shards.n_rows:
        return [segments]
    joined_df = lookup(segments, skewed_shards, ["shard"], spread_by=["doc", "start"])
    skip_reshard = F.col("shard_size").isNull() | F.col("data").isNull()
    skewed_segments = save(joined_df.where(~skip_reshard).select(*texts.columns))
    window_segments = save(
        _find_candidate_segments(skewed_segments, window, anchor=window)
    )
    return [
        joined_df.where(skip_reshard).drop("shard_size"),
        _assign_shards(window_segments, shard_bytes),
    ]


def _assign_shards(segments: DataFrame, shard_bytes: int) -> DataFrame:
    n_shards = max(
        4 * get_shuffle_partitions(segments.sparkSession),
        total_text_bytes(segments, "data") // shard_bytes,
    )
    return segments.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_shards))
    ).drop("key")


def _find_candidate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return segments with a duplicate key. ``data`` is null for known copies of an earlier one."""
    windows_per_segment = (window - anchor + 2) // 2
    candidates = find_duplicate_candidates(
        texts.select("doc", "start", "data"),
        partial(_generate_keyed_ranges, window, anchor),
        ["doc", "start", "offset", "n_windows"],
        total_text_bytes(texts, "data") // windows_per_segment,
    )
    candidate_spans = _aggregate_spans(
        candidates, ["doc", "start"], "offset", "offset + n_windows"
    )
    return texts.join(
        candidate_spans.hint("shuffle_hash"), ["doc", "start"]
    ).mapInArrow(
        partial(_extract_candidate_segments, window, anchor),
        f"{_SPAN_SCHEMA}, key long, data binary",
    )


def _find_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    shards = segments.where("data IS NOT NULL").drop("end").groupBy("shard")
    spans = shards.applyInArrow(
        lambda shard: _find_duplicate_windows(shard, window), _SPAN_SCHEMA
    )
    return spans.union(segments.where("data IS NULL").select(*spans.columns))


def _aggregate_spans(
    spans: DataFrame, group_cols: list[str], start_expr: str, end_expr: str
) -> DataFrame:
    """Collect each text's span ``starts`` and ``ends``. Merging does not need them to be paired."""
    return spans.groupBy(*group_cols).agg(
        F.expr(f"collect_list(int({start_expr})) AS starts"),
        F.expr(f"collect_list(int({end_expr})) AS ends"),
    )


def _generate_keyed_ranges(
    window: int, anchor: int, batch: pa.RecordBatch
) -> Iterator[list[np.ndarray]]:
    docs = batch["doc"].to_numpy()
    starts = batch["start"].to_numpy()
    chunks = ((row, 0, data.as_py()) for row, data in enumerate(batch["data"]))
    for segments in split_into_segments(chunks, window, anchor):
        yield [
            segments.keys,
            docs[segments.rows],
            starts[segments.rows],
            segments.starts,
            segments.lengths - window + 1,
        ]


def _extract_candidate_segments(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_bytes = max(1, _REMOVAL_BLOCK_BYTES * (window - anchor + 1) // window)
    for block in (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["data"], block_bytes)
    ):
        docs, versions, starts = (
            block[name].to_numpy() for name in (*IDENTITY_COLUMNS, "start")
        )
        tables = [
            pa.table(
                {
                    "doc": docs[segments.rows],
                    "version": versions[segments.rows],
                    "start": starts[segments.rows] + segments.starts,
                    "end": starts[segments.rows] + segments.starts + segments.lengths,
                    "key": segments.keys,
                    "data": pa.array(segments.contents(), pa.binary()),
                }
            )
            for segments in split_into_segments(
                _iter_candidate_chunks(block, window), window, anchor
            )
        ]
        if tables:
            yield from _nullify_duplicate_data(pa.concat_tables(tables)).to_batches()


def _iter_candidate_chunks(block: pa.RecordBatch, window: int) -> Iterator[TextChunk]:
    for row, (data, *bounds) in enumerate(
        zip(block["data"], block["starts"], block["ends"])
    ):
        content = data.as_py()
        for start, end in zip(
            *merge_spans(*(bound.values.to_numpy() for bound in bounds))
        ):
            yield row, int(start), content[start : end + window - 1]


def _nullify_duplicate_data(segments: pa.Table) -> pa.Table:
    segments, positions = _sort_in_corpus_order(segments)
    data = segments["data"].combine_chunks()
    codes = data.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        positions > positions[is_run_start(np.maximum.accumulate(codes))][codes]
    )
    return segments.drop_columns("data").append_column(
        "data", pc.if_else(is_duplicate, None, data)
    )


def _sort_in_corpus_order(segments: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted segments and their bit-packed (document's first row, start) positions."""
    segments = segments.sort_by(
        [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
    )
    is_document_start = is_run_start(
        *(segments[name].to_numpy() for name in IDENTITY_COLUMNS)
    )
    first_rows = np.maximum.accumulate(is_document_start * np.arange(len(segments)))
    return segments, (first_rows << _OFFSET_BITS) + segments["start"].to_numpy()


def _find_duplicate_windows(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in the shard."""
    shard, positions = _sort_in_corpus_order(shard)
    data = b"".join(shard["data"].to_pylist())
    lengths = pc.binary_length(shard["data"]).to_numpy()
    n_windows = lengths - window + 1
    position_by_offset = np.full(len(data), -1)
    position_by_offset[concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)] = (
        concat_ranges(positions, n_windows)
    )

    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[position_by_offset[suffixes] >= 0]
    is_group_start = build_lcp_array(data, suffixes, window) < window
    positions = position_by_offset[suffixes]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    duplicate_positions = positions[
        positions > first_positions[np.cumsum(is_group_start) - 1]
    ]

    starts, ends = merge_spans(duplicate_positions, duplicate_positions + window)
    rows, offsets = np.divmod(starts, 2**_OFFSET_BITS)
    doc_keys = {name: shard[name].take(rows) for name in IDENTITY_COLUMNS}
    return pa.table({**doc_keys, "start": offsets, "end": offsets + ends - starts})


def _remove_spans(
    contents: pa.Array, all_starts: pa.Array, all_ends: pa.Array
) -> pa.Array:
    kept_bytes = contents.to_pylist()
    spans = [np.empty((0, 2), np.int64)] * len(contents)
    for row in np.flatnonzero(all_starts.is_valid()):
        merged = merge_spans(
            all_starts[row].values.to_numpy(), all_ends[row].values.to_numpy()
        )
        spans[row] = np.column_stack(merged)
        bounds = [0, *spans[row].ravel().tolist(), len(kept_bytes[row])]
        kept_bytes[row] = b"".join(
            kept_bytes[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    starts, ends = np.concatenate(spans, dtype=np.int64).T.copy()
    span_lists = to_list_array(
        to_struct_array(start=starts, end=ends),
        lengths_to_offsets(list(map(len, spans))),
    )
    return to_struct_array(spans=span_lists, kept=pa.array(kept_bytes, pa.binary()))


def _decode_kept_text(repeats: pa.Array) -> pa.Array:
    def decode_row(spans: list[dict], kept: bytes) -> str:
        cumulative_removed = np.cumsum([span["end"] - span["start"] for span in spans])
        bounds = [0, *([span["end"] for span in spans] - cumulative_removed), len(kept)]
        return "".join(
            kept[start:end].decode(errors="ignore") for start, end in pairwise(bounds)
        )

    return pa.array(
        [row and decode_row(**row) for row in repeats.to_pylist()], pa.string()
    )
