"""Separate valid and rejected rows by their ``reason`` column, which is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accepted(rows: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the ``reason`` column."""
    return rows.where(F.col("reason").isNull()).drop("reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return rows.where(F.col("reason").isNotNull())


def with_reason(rows: DataFrame, reason: str) -> DataFrame:
    """Mark every row as rejected with the given reason."""
    return rows.withColumn("reason", F.lit(reason))


class RejectedInputError(ValueError):
    """Raised when a row is rejected in strict mode."""


def raise_on_reject(rows: DataFrame) -> None:
    """Raise :class:`RejectedInputError` with an example row if any row is rejected."""
    example = filter_rejected(rows).first()
    if example is not None:
        raise RejectedInputError(f"{example['reason']}: {example.asDict()}")
