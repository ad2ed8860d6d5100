"""Split a large delimited file on record boundaries, processing each chunk independently.

The only context a chunk needs from the preceding bytes is one of four parser states and a record
count.
"""

import codecs
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa

from landfall.functions.delimited import record_pattern

# Parser states: between records; a quote would open or reopen a quoted field; a quote would be
# literal; inside a quoted field.
_STATES = _BETWEEN, _MAY_OPEN, _PLAIN, _QUOTED = range(4)


def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's end state and number of record starts for every possible start state."""
    for chunk in _iter_rows(batches):
        body = _strip_bom(chunk)
        delimiter = chunk["delimiter"]
        # Most states converge after one byte, so cache the scan of the remaining bytes.
        scan_rest = cache(partial(_scan, body[1:], delimiter))
        end_states, record_counts = [], []
        for start_state in _STATES:
            state, n_first = _scan(body[:1], delimiter, start_state)
            state, n_rest = scan_rest(state)
            end_states.append(state)
            record_counts.append(n_first + n_rest)
        yield pa.RecordBatch.from_pylist(
            [_with_chunk_metadata(chunk, end_states=end_states, n_begun=record_counts)]
        )


def settle_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each chunk's actual start state and the number of records that start before it.

    The scan results must be grouped by file and sorted by chunk number.
    """
    for _, scans in groupby(_iter_rows(batches), itemgetter("object_key")):
        state, n_before = _BETWEEN, 0
        for scan in scans:
            yield pa.RecordBatch.from_pylist(
                [_with_chunk_metadata(scan, state=state, n_before=n_before)]
            )
            state, n_before = (
                scan["end_states"][state],
                n_before + scan["n_begun"][state],
            )


def cut_chunks(
    n_records: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk into fragments of the file's blocks of ``n_records`` records.

    Start states must already be resolved. Only a chunk's first and last fragments, flagged
    ``at_edge``, can be partial blocks.
    """
    for chunk in _iter_rows(batches):
        content, n_before = chunk["content"], chunk["n_before"]
        prefix = _prefix_for_state(chunk["delimiter"], chunk["state"])
        text = prefix + _strip_bom(chunk)
        records = islice(
            _compile_record_pattern(chunk["delimiter"]).finditer(text),
            bool(prefix),
            None,
        )
        first_block = max(n_before - 1, 0) // n_records
        block_starts = islice(
            records, (first_block + 1) * n_records - n_before, None, n_records
        )
        offsets = [match.start() + len(content) - len(text) for match in block_starts]
        file_metadata = {
            name: chunk[name] for name in ("object_key", "modified_at", "delimiter")
        }
        fragments = [
            file_metadata
            | {"block_no": first_block + index, "content": content[start:end]}
            | {"chunk_no": chunk["chunk_no"], "at_edge": index in (0, len(offsets))}
            for index, (start, end) in enumerate(pairwise([0, *offsets, len(content)]))
        ]
        yield pa.RecordBatch.from_pylist(fragments)


def _scan(body: bytes, delimiter: str, state: int) -> tuple[int, int]:
    """Return the parser state after ``body`` and the number of records that start in it."""
    pattern = _compile_record_pattern(delimiter)
    prefix = _prefix_for_state(delimiter, state)
    record_count, last_match = -bool(prefix), None
    for match in pattern.finditer(prefix + body):
        record_count, last_match = record_count + 1, match
    if last_match is None or last_match.end() < len(prefix) + len(body):
        return _BETWEEN, record_count
    # A record only continues past a line break inside a quoted field.
    if pattern.fullmatch(last_match[0] + b"\n"):
        return _QUOTED, record_count
    return (
        _MAY_OPEN if pattern.fullmatch(last_match[0] + b'"\n') else _PLAIN
    ), record_count


def _prefix_for_state(delimiter: str, state: int) -> bytes:
    """Return the shortest record prefix that leaves the parser in ``state``."""
    return (b"", delimiter.encode(), b"x", b'"')[state]


def _compile_record_pattern(delimiter: str) -> re.Pattern[bytes]:
    return re.compile(record_pattern(delimiter).encode())


def _strip_bom(chunk: dict) -> bytes:
    return chunk["content"].removeprefix(b"" if chunk["chunk_no"] else codecs.BOM_UTF8)


def _with_chunk_metadata(chunk: dict, **fields: int | list[int]) -> dict:
    return {
        name: chunk[name] for name in ("object_key", "chunk_no", "delimiter")
    } | fields


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
