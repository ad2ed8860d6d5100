"""Upsert records into a table by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup, prefilter_by_keys
from landfall.operators.keyed import last_per_key
from landfall.runtime.sizes import measured_checkpoint


def deduplicate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest update for each key, ordered by ``update_id``.

    Updates with a null in their key never match one another, so they are all kept and only
    redeliveries of the same update are removed.
    """
    grouped = updates.withColumn("_alone", F.when(_any_null(keys), F.col("update_id")))
    return last_per_key(grouped, [*keys, "_alone"], ["update_id"]).drop("_alone")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Upsert a source with one row per key, like SQL MERGE with "update all" and "insert all".

    Every matching target row takes the source row's values, so duplicate target keys are preserved.
    Null keys never match. A small source is broadcast to avoid shuffling the target; otherwise the
    join is salted on ``spread_by``, which defaults to all target columns.
    Only the target's key columns are read to identify the rows to insert.
    """
    columns = target.columns
    values = F.struct(*[name for name in columns if name not in keys])
    staged = measured_checkpoint(source.select(*keys, values.alias("_new")))
    joined = lookup(target, staged, keys, spread_by=spread_by or columns)
    updated = joined.select(*keys, F.coalesce("_new", values).alias("_new"))
    existing_keys = prefilter_by_keys(target.select(*keys), staged, keys).distinct()
    merged = updated.union(_salted_anti_join(staged.rows, existing_keys, keys))
    return merged.select([name if name in keys else f"_new.{name}" for name in columns])


def merge_unique(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like :func:`merge_upsert` with a single join. The target's keys must be unique."""
    unmatched = _salted_anti_join(target, source.select(*keys), keys)
    return unmatched.unionByName(source.select(target.columns))


def _salted_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left anti join, salting null keys because they may be heavily skewed."""
    salt = F.when(_any_null(keys), F.hash("*")).otherwise(F.hash(*keys))
    return (
        left.withColumn("_scatter", salt)
        .join(
            right.withColumn("_scatter", F.hash(*keys)),
            [*keys, "_scatter"],
            "left_anti",
        )
        .select(left.columns)
    )


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(operator.or_, [F.col(key).isNull() for key in keys])
