"""Detect changes between consecutive editions (versions) of a page or an archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordered import Previous, with_window_measures
from landfall.runtime.workspace import checkpoint


def diff_editions(
    editions: DataFrame,
    items: DataFrame,
    series_col: str,
    order_by: Sequence[str],
    item_col: str,
) -> DataFrame:
    """Diff each edition of a series, except the first, against the previous edition.

    ``editions`` has ``series_col`` and the ``order_by`` columns, the last of which is a unique ID.
    ``items`` has one row per edition and item, with that ID, ``item_col`` and a non-null ``value``.
    Returns one row per newer edition and changed item, with ``previous_id`` and the ``old`` and
    ``new`` values. ``old`` is null for added items and ``new`` is null for removed items.
    """
    id_col = order_by[-1]
    with_previous = with_window_measures(
        editions, [series_col], order_by, previous_id=Previous(F.col(id_col))
    )
    pairs = checkpoint(with_previous.select(series_col, id_col, "previous_id").dropna())
    new = pairs.join(items.withColumnRenamed("value", "new"), id_col)
    old = pairs.join(
        items.withColumnsRenamed({id_col: "previous_id", "value": "old"}), "previous_id"
    )
    joined = new.join(old, [*pairs.columns, item_col], "full")
    return joined.where(~F.col("old").eqNullSafe(F.col("new")))


def change_type(modified_label: str) -> Column:
    """Label a change ``added``, ``removed``, or ``modified_label`` if both editions have the item."""
    return (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise(modified_label)
    )
