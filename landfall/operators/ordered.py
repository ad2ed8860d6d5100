"""Window functions over groups that may be too large for one task.

A plain window sends a whole group to one task. Here the rows are first range-partitioned evenly by
(key, order). The window runs within each partition, and the values carried across partitions are
computed from one summary row per partition and group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value``, including the current row. Summing 1 gives row numbers."""

    value: Column

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def carried(
        self, value: Column, window: WindowSpec, order: Sequence[str]
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(window, order))

    def result(self, local_value: Column, carry_value: Column) -> Column:
        return self.value + F.zeroifnull(local_value) + F.zeroifnull(carry_value)


@dataclass(frozen=True)
class Previous:
    """The nearest non-null ``value`` before the current row."""

    value: Column

    def summary(self, order: Sequence[str]) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def carried(
        self, value: Column, window: WindowSpec, order: Sequence[str]
    ) -> Column:
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(window, order)
        )

    def result(self, local_value: Column, carry_value: Column) -> Column:
        return F.coalesce(local_value, carry_value)


class Next(Previous):
    """The nearest non-null ``value`` after the current row."""

    def summary(self, order: Sequence[str]) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def carried(
        self, value: Column, window: WindowSpec, order: Sequence[str]
    ) -> Column:
        descending = [F.desc(name) for name in order]
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(window, descending)
        )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningSum | Previous,
) -> DataFrame:
    """Add a column for each measure, computed over each key's rows in ascending ``order``."""
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    staged = measured_checkpoint(partitioned, range_of="_slice")
    group = F.struct(*keys).alias("_group")

    # Use one task per range partition. Hashing would colocate several partitions of a hot key.
    local_window = Window.partitionBy("_slice", *keys)
    local_results = staged.rows.repartitionById(
        (staged.greatest or 0) + 1, "_slice"
    ).select(
        "*",
        group,
        *[
            m.carried(m.value, local_window, order).alias(n)
            for n, m in measures.items()
        ],
    )

    summaries = staged.rows.groupBy("_slice", group).agg(
        *[measure.summary(order).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy("_group")
    carry_cols = {
        f"_carried_{name}": measure.carried(F.col(name), group_window, ["_slice"])
        for name, measure in measures.items()
    }
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    carries = (
        summaries.withColumns(carry_cols)
        .drop(*measures)
        .dropna("all", subset=list(carry_cols))
    )

    result_cols = [
        measure.result(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    joined = local_results.join(F.broadcast(carries), ["_slice", "_group"], "left")
    return joined.select(*rows.columns, *result_cols)


def asof_join_forward(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    order: Sequence[str],
    into: str,
) -> DataFrame:
    """As-of join each row to the earliest event with the same key at or after ``start_col``.

    ``order`` lists the event time column, then any tie-breakers. The event, without its key, is
    returned in the struct column ``into``, which is null if none matches. Rows and events are
    unioned into one timeline to avoid a cross product per key.
    """
    other_cols = [name for name in events.columns if name != key and name not in order]
    timeline = rows.withColumn("_time", F.col(start_col)).unionByName(
        events.select(
            key,
            F.col(order[0]).alias("_time"),
            F.struct(*order, *other_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    # Left-side rows have a null event, so they sort before events with the same timestamp. The
    # tie-breakers only allow many rows with the same key and time to be split across partitions.
    tie_breakers = [name for name in rows.columns if name not in (key, start_col)]
    matched = with_window_measures(
        timeline,
        [key],
        ["_time", "_event", *tie_breakers],
        **{into: Next(F.col("_event"))},
    )
    return matched.where(F.col("_event").isNull()).select(*rows.columns, into)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Compute the exact median of each key's non-null values without collecting them."""
    counts = checkpoint(
        rows.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_total"))
    ranked = with_window_measures(
        counts, keys, [value_col], _through=RunningSum(F.col("count"))
    )
    cum_count = F.col("_through")
    n_before = F.col("_through") - F.col("count")
    total = F.col("_total")
    return (
        lookup(ranked, totals, keys, spread_by=[value_col])
        .where((2 * n_before <= total) & (2 * cum_count >= total))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(into))
    )


def _preceding_rows_window(
    window: WindowSpec, order: Sequence[Column | str]
) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
