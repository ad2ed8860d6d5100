"""Duplicate detection over very large sets of hashed keys, shuffling only a few bytes per key.

A corpus has several keys per word and most are unique, so one row per key would make the shuffle
many times larger than the text. Instead, each task partitions its entries into buckets by key and
sends one compressed payload to each bucket.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import mix64, find_runs, count_occurrences
from landfall.llm.staging import get_shuffle_partitions

# Yields blocks of entries: an array of 64-bit keys, followed by one integer array per field.
EntryGenerator = Callable[[pa.RecordBatch], Iterator[Sequence[np.ndarray]]]

ENTRIES_PER_BUCKET = 2**19
MAX_FAN_OUT = 2**12

_PACK_SCHEMA = "bucket long, n_entries long, pack binary"
# Row indices of an entry matrix. A stored key is the bucket id followed by 32 bits of the hash.
_KEY, _IS_KNOWN_REPEAT, _FIRST_FIELD = range(3)
_KEY_BITS = 32


def find_duplicate_candidates(
    rows: DataFrame,
    generate_entries: EntryGenerator,
    fields: Sequence[str],
    n_entries: int,
) -> DataFrame:
    """Return the ``fields`` of every entry with a duplicate key (false positive rate: 1 in 8,000).

    ``n_entries`` is the estimated number of entries generated from ``rows``. The first field should
    be the first column of ``rows``, by which each partition is sorted: it then compresses well, and
    a retried task partitions its entries deterministically.

    A key repeated within a task's block is already a known duplicate, so all but one of its entries
    are salted to avoid hot keys. With more than ``MAX_FAN_OUT`` buckets, entries are routed in
    several shuffle rounds to keep payloads large, each round resolving one digit of the bucket id.
    """
    n_buckets = max(
        2 * get_shuffle_partitions(rows.sparkSession), n_entries // ENTRIES_PER_BUCKET
    )
    n_rounds = ceil(log(n_buckets, MAX_FAN_OUT))
    fan_out = ceil(n_buckets ** (1 / n_rounds))
    entry_width = _FIRST_FIELD + len(fields)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _coalesce_blocks(
            block for batch in batches for block in generate_entries(batch)
        ):
            matrix = _build_entry_matrix(columns, fan_out**n_rounds)
            origin = (
                int(mix64(matrix[_FIRST_FIELD] + matrix[_KEY]).sum())
                % fan_out**n_rounds
            )
            yield from _partition_into_buckets(matrix, origin, 1, fan_out).to_batches()

    def repartition_bucket(stride: int, payloads: pa.Table) -> pa.Table:
        return _partition_into_buckets(
            _decompress_matrix(payloads, entry_width),
            payloads["bucket"][0].as_py(),
            stride,
            fan_out,
        )

    def select_duplicates(payloads: pa.Table) -> pa.Table:
        matrix = _decompress_matrix(payloads, entry_width)
        is_duplicate = count_occurrences(matrix[_KEY])[0] + matrix[_IS_KNOWN_REPEAT] > 1
        return pa.table(
            [field[is_duplicate] for field in matrix[_FIRST_FIELD:]], list(fields)
        )

    payloads = rows.sortWithinPartitions(*rows.columns).mapInArrow(
        partition_entries, _PACK_SCHEMA
    )
    for round_index in range(1, n_rounds):
        payloads = _apply_per_bucket(
            payloads, partial(repartition_bucket, fan_out**round_index), _PACK_SCHEMA
        )
    return _apply_per_bucket(
        payloads, select_duplicates, ", ".join(f"{name} long" for name in fields)
    )


def _apply_per_bucket(
    payloads: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return payloads.groupBy("bucket").applyInArrow(lambda table: func(table), schema)


def _coalesce_blocks(
    blocks: Iterator[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small blocks into blocks of about ``ENTRIES_PER_BUCKET`` entries."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block[0])
        if n_buffered >= ENTRIES_PER_BUCKET:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _build_entry_matrix(columns: list[np.ndarray], n_buckets: int) -> np.ndarray:
    keys, *fields = columns
    counts, is_first = count_occurrences(keys)
    keys = mix64(keys)
    keys[~is_first] += mix64(np.flatnonzero(~is_first))
    buckets = (keys >> _KEY_BITS) * np.uint64(n_buckets) >> _KEY_BITS
    bucketed_keys = (buckets << _KEY_BITS | keys & (2**_KEY_BITS - 1)).view(np.int64)
    return np.stack([bucketed_keys, counts > 1, *fields])


def _partition_into_buckets(
    matrix: np.ndarray, origin: int, stride: int, fan_out: int
) -> pa.Table:
    """Partition the entries into one compressed payload per target bucket.

    Target bucket ids differ from ``origin`` only in the digit with place value ``stride``.
    """
    digits = ((matrix[_KEY] >> _KEY_BITS).astype(np.uint32) // stride % fan_out).astype(
        np.uint16
    )
    order = np.argsort(digits, kind="stable")
    starts, lengths = find_runs(digits[order])
    digit_deltas = digits[order[starts]].astype(np.int64) - origin // stride % fan_out
    payloads = [
        _compress_matrix(matrix.take(indices, axis=1))
        for indices in np.split(order, starts[1:])
    ]
    return pa.table(
        {
            "bucket": origin + digit_deltas * stride,
            "n_entries": lengths,
            "pack": payloads,
        }
    )


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Delta-encode the first field in place, then byte-shuffle and compress the matrix.

    Grouping bytes of equal significance creates long runs of zeros, which compress well.
    """
    matrix[_FIRST_FIELD, 1:] -= matrix[_FIRST_FIELD, :-1].copy()
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.copy().data, "zstd", asbytes=True)


def _decompress_matrix(payloads: pa.Table, entry_width: int) -> np.ndarray:
    matrices = []
    for n, payload in zip(
        payloads["n_entries"].to_pylist(), payloads["pack"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(payload, entry_width * 8 * n, "zstd"), np.uint8
        )
        matrix = np.stack(
            byte_planes.reshape(entry_width, 8, n).swapaxes(0, 1), axis=2
        ).view(np.int64)[..., 0]
        np.cumsum(matrix[_FIRST_FIELD], out=matrix[_FIRST_FIELD])
        matrices.append(matrix)
    return np.concatenate(matrices, axis=1)
