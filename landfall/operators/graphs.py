"""Path traversal and connected components for graphs of linked addresses.

Both operators need a number of iterations logarithmic in the chain length, and checkpoint after
each iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint
from landfall.tasks.local_groups import local_roots

# Target number of unresolved nodes per task after the first iteration.
_NODES_PER_TASK = 100_000


def follow(edges: DataFrame, max_length: int) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` and return the visited path as ``trail``.

    A path ends at a null, at a node with no outgoing edge, or after ``max_length`` nodes. Uses
    pointer doubling: each iteration extends an unfinished path with the path of its last node.
    Iteration stops as soon as no path grows.
    """
    paths = measured_checkpoint(edges.select("node", F.array("next").alias("trail")))
    depth = 1
    while depth < max_length:
        with_end = paths.rows.withColumn("end", F.get("trail", depth - 1))
        continuations = paths.select(
            F.col("node").alias("end"), F.col("trail").alias("rest")
        )
        joined = lookup(with_end, continuations, ["end"], spread_by=["node"])
        extended = F.slice(
            F.concat("trail", F.coalesce("rest", F.array())), 1, max_length
        )
        previous = paths
        paths = measured_checkpoint(joined.select("node", extended.alias("trail")))
        if paths.n_bytes == previous.n_bytes:
            break
        depth *= 2
    return paths.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the ``root`` of its component.

    In each iteration, every task finds the components of its local edges. A node assigned different
    roots by different tasks creates edges between those roots. These form a much smaller contracted
    graph for the next iteration, which needs fewer tasks. Choosing roots by a new hash each time
    shrinks even a long chain by a constant factor (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    levels = []
    n_tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for iteration in count():
        assignments = checkpoint(_find_local_roots(edges, iteration, n_tasks))
        is_split = F.min("root") != F.max("root")
        level = measured_checkpoint(
            assignments.groupBy("node").agg(
                F.min("root").alias("root"), is_split.alias("is_split")
            ),
            total_of="int(is_split)",
        )
        levels.append(level.rows.drop("is_split"))
        if not level.total:
            break
        n_tasks = 1 + level.total // _NODES_PER_TASK
        split_nodes = level.where("is_split").select("node", F.col("root").alias("a"))
        candidate_roots = assignments.withColumnRenamed("root", "b")
        root_edges = lookup(
            candidate_roots, split_nodes, ["node"], spread_by=["b"], how="inner"
        )
        edges = root_edges.where(F.col("a") != F.col("b"))

    components = levels.pop()
    for level in reversed(levels):
        parent_roots = components.select(
            F.col("node").alias("root"), F.col("root").alias("top")
        )
        components = lookup(level, parent_roots, ["root"], spread_by=["node"]).select(
            "node", F.coalesce("top", "root").alias("root")
        )
    return components


def _find_local_roots(edges: DataFrame, iteration: int, n_tasks: int) -> DataFrame:
    """Return a local ``root`` for each ``node`` from every batch that contains one of its edges."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    node_type = edges.schema["a"].dataType.simpleString()
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(iteration), endpoint)
        for endpoint in ("a", "b")
    }
    return (
        edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))
        .distinct()
        # Range partitioning co-locates a node's edges but splits high-degree nodes across tasks.
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .coalesce(n_tasks)
        .withColumns(ranks)
        .mapInArrow(local_roots, f"node {node_type}, root {node_type}")
    )
