"""Apply a row-level flat map to Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.runtime.batches import BATCH_BYTES

_BATCH_ROWS = 10_000


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[Column | str],
    output_schema: StructType,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and return one row per named tuple it yields.

    The result contains the input row's ``keep_cols`` and the tuple fields in ``output_schema``.
    An output batch is flushed as soon as its total ``content`` size reaches ``BATCH_BYTES``.
    """
    input_exprs = [F.col(col) if isinstance(col, str) else col for col in input_cols]
    selected_df = df.select(
        *keep_cols, *[col.alias(f"_{n}") for n, col in enumerate(input_exprs)]
    )
    result_schema = StructType(
        [*selected_df.schema.fields[: len(keep_cols)], *output_schema.fields]
    )
    arrow_fields = list(to_arrow_schema(output_schema))

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(source_indices, pa.int32())
        passthrough_arrays = [
            column.take(indices) for column in batch.columns[: len(keep_cols)]
        ]
        output_arrays = [
            pa.array([getattr(row, f.name) for row in rows], f.type)
            for f in arrow_fields
        ]
        # Arrow's memory pool would retain freed buffers, and the worker is reused in later stages.
        pa.default_memory_pool().release_unused()
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *output_arrays], result_schema.names
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for index, values in enumerate(zip(*batch.columns[len(keep_cols) :])):
                for row in func(*[value.as_py() for value in values]):
                    source_indices.append(index)
                    rows.append(row)
                    buffered_bytes += len(getattr(row, "content", None) or b"")
                    if buffered_bytes >= BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    return selected_df.mapInArrow(map_batches, result_schema)
