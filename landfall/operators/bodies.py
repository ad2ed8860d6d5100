"""Select the response bodies a run needs and partition them across the tasks that open them.

Inline bodies are expensive to move and are shuffled at most once. Bodies referenced by path are
cheap to shuffle and are repartitioned freely.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import (
    fits_broadcast,
    join_by_id,
    filter_by_ids,
    salts_per_key,
)
from landfall.runtime.sizes import (
    ROW_OVERHEAD_BYTES,
    SLOT_BYTES,
    Measured,
    measured_checkpoint,
)
from landfall.schemas import STRING

# Links averaging this much output fill a Parquet file each, regardless of partitioning.
TARGET_FILE_BYTES = 32 * 2**20

# Minimum number of small bodies that justifies a separate task and output file.
BODIES_PER_SPLIT = 4000

# Approximate per-task targets: path-referenced bodies to verify, and bytes to unpack.
_PATHS_PER_TASK = 1000
TASK_BYTES = 512 * 2**20

# A route row holds a response ID and the partition key for its body.
_ROUTE_BYTES = ROW_OVERHEAD_BYTES + 2 * SLOT_BYTES

_DELIVERED_BYTES_SQL = "aggregate(files.n_bytes, 0L, (total, n) -> total + n)"


def get_bodies_to_verify(responses: DataFrame, ids: Measured) -> DataFrame:
    """Return the ``url``, ``status`` and ``content`` of the responses with the given IDs."""
    bodies = filter_by_ids(responses, ids).select("url", "status", "content")
    return (
        repartition_paths(bodies, ids.n_rows) if _content_is_path(responses) else bodies
    )


def repartition_paths(bodies: DataFrame, n_bodies: int) -> DataFrame:
    """Repartition path-referenced bodies, since Spark underestimates the work in such small rows."""
    return bodies.repartition(_num_partitions(bodies, n_bodies // _PATHS_PER_TASK))


def get_bodies_to_unpack(
    responses: DataFrame, deliveries: Measured, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Join each delivery to its body, partitioning the result to avoid small output files.

    ``deliveries`` has a ``response_id``, a ``datasource`` and the ``files`` to extract, and its
    ``total`` is their combined size. Partitioning depends on each delivery's size: large ones are
    not repartitioned.
    """
    bodies = responses.select("response_id", "content")
    if _content_is_path(responses):
        parts = _split_large_deliveries(
            join_by_id(bodies, deliveries, "response_id"), task_bytes
        )
        n_tasks = _num_partitions(parts, deliveries.total // task_bytes)
        salt = F.hash("response_id", "part")
        return parts.repartitionByRange(n_tasks, "datasource", salt).drop("part")
    if deliveries.most < TARGET_FILE_BYTES:
        return _repartition_by_datasource(bodies, deliveries, deliveries.total)

    is_large = F.expr(_DELIVERED_BYTES_SQL) >= TARGET_FILE_BYTES
    large, small = (
        measured_checkpoint(
            deliveries.rows.where(condition),
            "response_id",
            total_of=_DELIVERED_BYTES_SQL,
        )
        for condition in (is_large, ~is_large)
    )
    large_bodies = join_by_id(bodies, large, "response_id")
    return (
        large_bodies.unionByName(_repartition_by_datasource(bodies, small, small.total))
        if small.n_rows
        else large_bodies
    )


def _repartition_by_datasource(
    responses: DataFrame, deliveries: Measured, n_bytes: int
) -> DataFrame:
    """Repartition small bodies by datasource before unpacking, to avoid many tiny files per task.

    Skewed datasources are salted. If the deliveries are too large to broadcast, only their routes
    are broadcast, and deliveries are merged with their bodies after the shuffle. If the routes are
    also too large, the join must be the only shuffle, and each task writes to every datasource.
    """
    if not fits_broadcast(
        routes := replace(deliveries, n_bytes=deliveries.n_rows * _ROUTE_BYTES)
    ):
        return join_by_id(responses, deliveries, "response_id")

    n_cores = responses.sparkSession.sparkContext.defaultParallelism
    n_splits = max(
        min(deliveries.n_rows // BODIES_PER_SPLIT, 4 * n_cores), n_bytes // TASK_BYTES
    )
    salt = F.pmod(
        F.hash("response_id"), salts_per_key(deliveries.rows, ["datasource"], n_splits)
    )
    route = F.xxhash64("datasource", salt).alias("route")
    if fits_broadcast(deliveries):
        bodies = join_by_id(responses, deliveries, "response_id")
        return bodies.select("*", route).hint("rebalance", "route").drop("route")

    routed_deliveries = deliveries.rows.select(
        "response_id", route, F.struct("*").alias("delivery")
    )
    return (
        join_by_id(responses, routes.select("response_id", route), "response_id")
        .unionByName(routed_deliveries, allowMissingColumns=True)
        .repartition("route")
        .groupBy("route", "response_id")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("content", "delivery")
            )
        )
        .select("content", "delivery.*")
    )


def _split_large_deliveries(deliveries: DataFrame, task_bytes: int) -> DataFrame:
    """Split the ``files`` of a large archive across multiple rows."""
    n_parts = F.least(
        F.floor(F.expr(_DELIVERED_BYTES_SQL) / task_bytes) + 1, F.array_size("files")
    )
    return (
        deliveries.withColumn("n_parts", n_parts)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .withColumn(
            "files",
            F.filter("files", lambda _, i: i % F.col("n_parts") == F.col("part")),
        )
        .drop("n_parts")
    )


def _content_is_path(responses: DataFrame) -> bool:
    return responses.schema["content"].dataType == STRING


def _num_partitions(df: DataFrame, min_partitions: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, min_partitions)
