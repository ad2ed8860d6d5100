"""Tests for the operators that replace standard windows and joins on potentially skewed keys."""

import random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators.graphs import connected_components, follow
from landfall.operators.joins import (
    BROADCAST_LIMIT_KEY,
    fits_broadcast,
    join_by_id,
    lookup,
    prefilter_by_keys,
    filter_by_ids,
)
from landfall.operators.keyed import first_n_per_key, first_per_key, last_per_key
from landfall.operators.ordered import (
    Next,
    Previous,
    RunningSum,
    exact_median,
    asof_join_forward,
    with_window_measures,
)
from landfall.runtime.sizes import measure, measured_checkpoint
from tests.brute_force.common import group_by
from tests.support import get_physical_plan, settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 4000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about 50% of rows on one key, 10% null keys and mostly null values."""
    rng = random.Random(5)
    keys = ["hot"] * 50 + [None] * 10 + [f"k{n}" for n in range(40)]
    rows = [
        (rng.choice(keys), n, rng.randrange(20) if n % 1500 < 300 else None)
        for n in range(N_ROWS)
    ]
    return spark.createDataFrame(rows, "key string, id long, value long")


def get_max_partition_share(df):
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0]


def test_selects_ranked_rows_per_key_with_partial_aggregation(skewed):
    groups = group_by(map(tuple, skewed.collect()), lambda row: row[0]).values()
    results_by_index = {
        0: first_per_key(skewed, ["key"], ["id"]),
        1: first_n_per_key(skewed, ["key"], ["id"], 2, "rank")
        .where("rank = 2")
        .drop("rank"),
        -1: last_per_key(skewed, ["key"], ["id"]),
    }
    for index, actual in results_by_index.items():
        assert set(values(actual)) == {rows[index] for rows in groups}
        assert "partial" in get_physical_plan(actual).lower()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), (None, 3), ("x", 4)], "key string, n int"
    )
    joined = lookup(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert values(joined) == values(skewed.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    assert get_max_partition_share(skewed.join(lookup_df, "key")) == 1
    assert (
        get_max_partition_share(
            lookup(skewed, lookup_df, ["key"], spread_by=["id"], how="inner")
        )
        < 0.2
    )


def test_broadcast_requires_measured_size_within_threshold(spark):
    def make_nested_df(text):
        return spark.range(10).select(
            F.struct(F.array(F.lit(text), F.lit(None))).alias("nested")
        )

    with settings(spark, {BROADCAST_LIMIT_KEY: "2000"}):
        for measure_fn in (measure, measured_checkpoint):
            assert fits_broadcast(measure_fn(make_nested_df("short")))
            assert not fits_broadcast(measure_fn(make_nested_df("long" * 50)))


@pytest.mark.parametrize(
    ("ids", "in_plan", "not_in_plan"),
    [
        (range(5, 10, 2), "Broadcast", "_bits"),
        (range(-201, 300, 2), "_bits", "hashpartitioning"),
        (range(-900, 9000, 70), "hashpartitioning", "Broadcast"),
        (range(-900, 9000), "hashpartitioning", "Broadcast"),
    ],
    ids=["short list", "small bitmap", "sparse ids", "too many ids"],
)
def test_filter_by_ids_broadcasts_only_if_list_or_bitmap_fits(
    spark, ids, in_plan, not_in_plan
):
    with settings(spark, {BROADCAST_LIMIT_KEY: "2000"}):
        filtered = filter_by_ids(
            spark.range(-999, 9999), spark.range(ids.start, ids.stop, ids.step)
        )
    assert in_plan in get_physical_plan(
        filtered
    ) and not_in_plan not in get_physical_plan(filtered)
    assert sorted(row["id"] for row in filtered.collect()) == list(ids)


@pytest.mark.parametrize(
    "limit", ["1000000", "2000", "-1"], ids=["rows", "bitmap", "nothing"]
)
def test_join_by_id_matches_standard_join_at_any_broadcast_threshold(spark, limit):
    left_df = spark.range(999)
    right_df = spark.range(5, 600, 3).withColumn("copy", F.explode(F.lit(["a", "b"])))
    with settings(spark, {BROADCAST_LIMIT_KEY: limit}):
        joined = join_by_id(left_df, measured_checkpoint(right_df, "id"), "id")
    assert ("_bits" in get_physical_plan(joined)) == (limit == "2000")
    assert values(joined) == values(left_df.join(right_df, "id"))


def test_prefilter_applies_only_when_batch_can_be_broadcast(spark, skewed):
    batch = measured_checkpoint(
        spark.createDataFrame([("k1",), ("k1",), (None,)], "key string")
    )
    assert prefilter_by_keys(skewed, batch, ["key"]) is skewed
    with settings(spark, {BROADCAST_LIMIT_KEY: "2000"}):
        filtered = prefilter_by_keys(skewed, batch, ["key"])
    assert values(filtered) == values(skewed.where("key = 'k1' OR key IS NULL"))


def test_window_measures_match_standard_window_functions(skewed):
    value = F.col("value")
    actual = with_window_measures(
        skewed,
        ["key"],
        ["id"],
        total=RunningSum(F.col("id")),
        before=Previous(value),
        after=Next(value),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "*",
        F.sum("id").over(window),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert values(actual) == values(expected)
    assert get_max_partition_share(actual.where("key = 'hot' AND total >= 0")) < 0.35


def test_forward_asof_join_finds_earliest_event_at_or_after_start(skewed):
    non_null_df = skewed.dropna()
    left_df = non_null_df.where("id < 300").withColumnRenamed("value", "start")
    events = non_null_df.where("id >= 300")
    joined = asof_join_forward(
        left_df, events, "key", "start", ["value", "id"], into="event"
    )
    events_by_key = group_by(events.collect(), lambda event: event["key"])
    assert joined.count() == left_df.count()
    for key, _, start, event in joined.collect():
        candidates = [
            (e["value"], e["id"]) for e in events_by_key[key] if e["value"] >= start
        ]
        assert event == min(candidates, default=None)


def test_median_is_exact(skewed):
    groups = group_by(skewed.dropna().collect(), lambda row: row["key"])
    actual = exact_median(skewed.dropna(subset="key"), ["key"], "value", into="median")
    expected = {
        key: median(row["value"] for row in rows) for key, rows in groups.items()
    }
    assert dict(values(actual)) == expected


def test_follow_returns_paths_up_to_max_hops(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("d", None), ("e", "d"), ("f", "end")]
    paths = follow(spark.createDataFrame(edges, "node string, next string"), 3)
    assert dict(values(paths)) == {
        "a": ["b", "c", "b"],
        "b": ["c", "b", "c"],
        "c": ["b", "c", "b"],
        "d": [None],
        "e": ["d", None],
        "f": ["end"],
    }


def test_finds_connected_components_spanning_many_batches(spark):
    chain = [
        (f"chain{n * 7919 % 601}", f"chain{(n + 1) * 7919 % 601}") for n in range(600)
    ]
    star = [(f"star{n}", "star") for n in range(600)]
    edges = spark.createDataFrame(
        [*chain, *star, ("self", "self")], "a string, b string"
    )
    components = group_by(
        connected_components(edges).collect(), lambda row: row["root"]
    ).values()
    actual = [
        ({row["node"][:4] for row in component}, len(component))
        for component in components
    ]
    assert sorted(actual, key=repr) == [({"chai"}, 601), ({"self"}, 1), ({"star"}, 601)]
