"""Ordered deduplication and top-N selection per key.

Each task reduces its own rows before the shuffle, so these operators tolerate any key skew.
Nulls sort before all other values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any per-key aggregates in ``totals``."""
    return _deduplicate_by_key(rows, keys, order, F.min, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any per-key aggregates in ``totals``."""
    return _deduplicate_by_key(rows, keys, order, F.max, totals)


def first_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For a small ``n`` Spark applies the limit in every task before the shuffle.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_no).where(F.col(rank_col) <= n)


def preview(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows with all columns, numbered from 1 in ``row_no``."""
    row_no = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_no.alias("row_no"), "*")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    totals: Sequence[Column],
) -> DataFrame:
    # The remaining columns break ties, so the result is deterministic regardless of partitioning.
    columns = rows.columns
    tie_breakers = [name for name in columns if name not in keys and name not in order]
    deduped = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *tie_breakers)).alias("_row"), *totals
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in columns]
    return deduped.select(*output_cols, *deduped.columns[len(keys) + 1 :])
