"""Measured size statistics for intermediate results.

The optimizer's estimates for filtered, grouped or compressed data can be off by orders of
magnitude, so jobs add a broadcast hint only after measuring the data.
"""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from landfall.runtime.workspace import checkpoint

# Fixed memory cost per value and per row or nested value, excluding string and binary payloads.
SLOT_BYTES = 8
ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with upper bounds on its row count and in-memory size.

    ``least`` and ``greatest`` are the min and max of the ``range_of`` column. ``total`` and ``most``
    are the sum and max of the ``total_of`` column. Each is None if it was not requested or the
    column has no non-null values.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int
    least: Any = None
    greatest: Any = None
    total: int | None = None
    most: int | None = None

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of the columns. The existing bounds remain valid."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Measured":
        """Filter the rows. The existing bounds remain valid."""
        return replace(self, rows=self.rows.where(condition))


def measured_checkpoint(
    rows: DataFrame | Measured, range_of: str | None = None, total_of: str | None = None
) -> Measured:
    """Checkpoint and measure the rows in a single pass. A ``Measured`` input is returned as is."""
    if isinstance(rows, Measured):
        return rows
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *_stats_columns(rows, range_of, total_of))
    )
    return Measured(checkpointed, **observation.get)


def measure(stored: DataFrame, range_of: str | None = None) -> Measured:
    """Measure an already materialized DataFrame in a single scan."""
    return Measured(
        stored, **stored.agg(*_stats_columns(stored, range_of)).first().asDict()
    )


def _stats_columns(
    rows: DataFrame, range_of: str | None, total_of: str | None = None
) -> list[Column]:
    metrics = {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum({_row_bytes_sql('', rows.schema)}), 0)",
    }
    if range_of:
        metrics |= {"least": f"min({range_of})", "greatest": f"max({range_of})"}
    if total_of:
        metrics |= {"total": f"sum({total_of})", "most": f"max({total_of})"}
    return [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]


def _row_bytes_sql(prefix: str, fields: StructType) -> str:
    sizes = [
        _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType) for field in fields
    ]
    return " + ".join([f"{ROW_OVERHEAD_BYTES + SLOT_BYTES * len(fields)}L", *sizes])


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes, excluding its fixed-width slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes_sql(f"{value}.", data_type)
    if isinstance(data_type, ArrayType):
        merge_expr = f"(n, item) -> n + {SLOT_BYTES} + {_value_bytes_sql('item', data_type.elementType)}"
        return f"coalesce(aggregate({value}, {ROW_OVERHEAD_BYTES}L, {merge_expr}), 0)"
    return "0"
