"""Exact Jaccard similarity join and near-duplicate grouping on word shingles, using parity sketches.

Unlike MinHash, there are no false negatives: the sketches give a lower bound on the difference
between two sets, and every edge is verified against the full sets. See ``sketches`` for the bounds.

1. Screen documents by blocking key. Most share too few keys with the rest of the corpus to have a
   match, and their shingle sets are never stored.
2. Deduplicate identical sets into a single *node*.
3. Index each node under only its rarest keys, as many as the pigeonhole principle requires (prefix
   filtering). Boilerplate therefore creates no candidate pairs unless it dominates the documents.
4. Compare each node with one central *leader*. This connects a near-duplicate group of any size
   with one comparison per node, and resolves every bucket whose members are then all connected.
5. Partition the members of unresolved buckets into cells of bounded size. Within each cell pair,
   prune nearly all candidates by Hamming distance and verify the rest. A cell pair emits fewer
   edges than it has members.

:func:`find_similar_pairs` needs every edge, not just enough to connect each group, so it skips
step 4.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import lengths_to_offsets, mix64, batch_slices
from landfall.llm.screening import find_duplicate_candidates
from landfall.llm.sketches import (
    ShingleSets,
    compute_blocking_keys,
    find_verified_edges,
)
from landfall.llm.staging import (
    IDENTITY_COLUMNS,
    SaveFn,
    identity,
    saved_steps,
    total_text_bytes,
)
from landfall.llm.texts import iter_block_slices, to_list_array, readable
from landfall.operators.graphs import connected_components
from landfall.operators.joins import lookup
from landfall.runtime.workspace import checkpoint

CELL_MEMBERS = 2**10
SHINGLES_PER_CELL = 2**19

_BYTES_PER_KEY = 10
_BLOCK_SHINGLES = 2**17

_PROFILE_SCHEMA = (
    "doc long, version long, doc_id long, n_shared long, "
    "n_shingles long, fingerprint binary, shingles array<long>"
)
_KEY_SCHEMA = "key long, node long, band long, needed long, centrality long"
_EDGE_SCHEMA = "a long, b long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``n_words``) and minimum Jaccard similarity (``percent``) for a match."""

    n_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        # Below 70 percent, a set may differ from a match in more blocks than it occupies.
        if not 70 <= self.percent <= 100 or self.n_words < 1:
            raise ValueError(
                "shingles need a word or more, and a similarity of 70 to 100 percent"
            )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with too few
    words forms one shingle; a null or empty text has none and never matches. Duplicate rows are
    preserved, null ids sort last, and other columns are ignored.
    """
    groups = _assign_groups(documents, similarity, doc_id, text)
    return groups.select(
        "doc_id", "n_shingles", F.col("first.doc").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row with the smallest id per group from :func:`find_near_duplicate_groups`."""
    groups = _assign_groups(documents, similarity, doc_id, text)
    representatives = groups.where(
        F.col("first") == F.struct(*IDENTITY_COLUMNS)
    ).select(*IDENTITY_COLUMNS)
    rows = documents.select(*identity(doc_id, text), F.struct("*").alias("row"))
    distinct_rows = rows.dropDuplicates(IDENTITY_COLUMNS)
    return distinct_rows.join(
        representatives.distinct(), IDENTITY_COLUMNS, "left_semi"
    ).select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each similar pair once as ``doc_id``, ``other_id`` and ``jaccard``, smaller id first.

    Documents with identical shingle sets are paired only with the first of them, which represents
    them in all other pairs. Texts are tokenized as in :func:`find_near_duplicate_groups`. Prefer
    that function if you only need groups, since the pair count is quadratic in the group size.
    """
    with saved_steps(documents.sparkSession) as save:
        profiles = save(_profile_documents(documents, similarity, doc_id, text))
        nodes = save(_deduplicate_shingle_sets(profiles))
        bucket_entry = F.struct("key", F.lit(False).alias("in_majority"))
        members = (
            _build_postings(nodes, similarity.percent, save)
            .groupBy("node", "band", "leader", F.col("node").alias("party"))
            .agg(F.collect_list(bucket_entry).alias("buckets"))
        )
        assignments = _assign_cell_pairs(save(members), save).drop("party")
        edges = _compare_cell_pairs(assignments, nodes, similarity.percent).distinct()
        for endpoint in ("a", "b"):
            ids = nodes.select("node", "first.doc").toDF(endpoint, f"{endpoint}_id")
            edges = edges.join(ids, endpoint)

        duplicates = profiles.join(nodes.select("fingerprint", "first"), "fingerprint")
        duplicates = duplicates.where(F.col("first") != F.struct(*IDENTITY_COLUMNS))
        pairs = edges.select(*_sort_pair("a_id", "b_id"), "jaccard").union(
            duplicates.select(*_sort_pair("first.doc", "doc"), F.lit(1.0)).distinct()
        )
        return checkpoint(pairs.toDF("doc_id", "other_id", "jaccard"))


def _assign_groups(
    documents: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's identity, shingle count and group representative (``first``)."""
    with saved_steps(documents.sparkSession) as save:
        profiles = save(_profile_documents(documents, similarity, doc_id, text))
        nodes = save(_deduplicate_shingle_sets(profiles))
        components = connected_components(_find_edges(nodes, similarity.percent, save))

        root = F.coalesce("root", "node").alias("root")
        node_roots = save(
            nodes.join(components, "node", "left").select("fingerprint", "first", root)
        )
        representatives = save(
            node_roots.groupBy("root").agg(F.min("first").alias("first"))
        )
        grouped = profiles.join(
            node_roots.drop("first").join(representatives, "root"), "fingerprint"
        )
        singletons = profiles.where("fingerprint IS NULL").withColumn(
            "first", F.struct(*IDENTITY_COLUMNS)
        )
        columns = [*IDENTITY_COLUMNS, "doc_id", "n_shingles", "first"]
        return checkpoint(grouped.select(*columns).union(singletons.select(*columns)))


def _profile_documents(
    documents: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Count each row's shingles, storing the set and its fingerprint only for candidates."""
    texts = documents.select(
        *identity(doc_id, text),
        F.col(doc_id).cast("long").alias("doc_id"),
        readable(text).alias("text"),
    )
    candidates = _find_candidates(
        texts, similarity, total_text_bytes(documents, text) // _BYTES_PER_KEY
    )
    flagged = texts.join(candidates.hint("shuffle_hash"), "doc", "left")
    return flagged.mapInArrow(partial(_profile_batches, similarity), _PROFILE_SCHEMA)


def _find_candidates(
    texts: DataFrame, similarity: SimilarityConfig, n_keys: int
) -> DataFrame:
    """Return each ``doc`` that shares enough keys for a possible match, with its shared key count."""
    generate_keys = partial(_generate_document_keys, similarity)
    shared_keys = find_duplicate_candidates(
        texts.select("doc", "text"), generate_keys, ["doc", "needed"], n_keys
    )
    return (
        shared_keys.groupBy("doc", "needed")
        .count()
        .groupBy("doc")
        .agg(
            F.sum("count").alias("n_shared"),
            F.expr("bool_or(count >= needed) AS is_suspect"),
        )
        .where("is_suspect")
        .drop("is_suspect")
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
            F.max("n_shared").alias("n_shared"),
            F.any_value("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_edges(nodes: DataFrame, percent: int, save: SaveFn) -> DataFrame:
    """Return enough edges (``a``, ``b``) to span each component of the similarity graph."""
    shingle_sets = nodes.select("node", "shingles")
    postings = save(_build_postings(nodes, percent, save))
    followers = save(_verify_followers(postings, shingle_sets, percent))
    members = save(_find_unresolved_members(postings, followers, save))
    cell_edges = _compare_cell_pairs(_assign_cell_pairs(members, save), nodes, percent)
    return save(cell_edges.select("a", "b").union(followers))


def _build_postings(nodes: DataFrame, percent: int, save: SaveFn) -> DataFrame:
    """Return the bucket keys for each node and band, with the most frequent leader among its keys.

    All nodes rank keys in the same order, by node frequency. Two nodes that share ``needed`` keys
    therefore still share one after each drops its ``needed - 1`` most frequent keys.
    """
    shingle_sets = nodes.select("node", "n_shared", "shingles")
    keys = shingle_sets.mapInArrow(partial(_generate_node_keys, percent), _KEY_SCHEMA)
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.max_by("node", "centrality").alias("leader")
    )
    rank_window = Window.partitionBy("node", "band").orderBy(F.desc("n_holders"), "key")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        keys.join(save(key_stats.where("n_holders > 1")), "key")
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "leader": F.mode("leader").over(full_window),
            }
        )
        .where("rank >= needed")
        .select("node", "band", "key", "leader")
    )


def _verify_followers(
    postings: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each ``node`` that matches one of its leaders, with the smallest such ``leader``."""
    pairs = postings.select("node", "leader").where("node != leader").distinct()
    pairs_with_sets = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("leader", "other"), "leader"
    )
    intersection_size = F.size(F.array_intersect("shingles", "other")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other")
    matches = pairs_with_sets.where(
        (100 + percent) * intersection_size >= percent * total_size
    )
    return matches.groupBy("node").agg(F.min("leader").alias("leader"))


def _find_unresolved_members(
    postings: DataFrame, followers: DataFrame, save: SaveFn
) -> DataFrame:
    """Return each node and band with its unresolved ``buckets``: those with more than one ``party``.

    A node's ``party`` is its verified leader, or the node itself if it has none.
    """
    entries = postings.join(followers.toDF("node", "party"), "node", "left")
    entries = entries.withColumn("party", F.coalesce("party", "node"))
    bucket_stats = (
        entries.groupBy("key", "party")
        .count()
        .groupBy("key")
        .agg(
            F.count("*").alias("n_parties"),
            F.max_by("party", "count").alias("majority"),
        )
    )
    bucket_entry = F.struct(
        "key", (F.col("party") == F.col("majority")).alias("in_majority")
    )
    return (
        entries.join(save(bucket_stats.where("n_parties > 1")), "key")
        .groupBy("node", "band", "leader", "party")
        .agg(F.collect_list(bucket_entry).alias("buckets"))
    )


def _assign_cell_pairs(members: DataFrame, save: SaveFn) -> DataFrame:
    """Assign nodes to the cell pairs (``low``, ``high``) in which they must be compared.

    A node is replicated for each cell that has a member in one of its buckets, unless both are in
    that bucket's majority and thus already connected. Nodes with the same leader share most of
    their buckets, so they are co-located. Those that do not match the leader get separate cells,
    which avoids comparing the cells of a large connected group with each other.
    """
    group_columns = ["leader", "band", "is_alone"]
    members = members.withColumn("is_alone", F.col("party") == F.col("node"))
    cell_capacity = F.least(
        F.lit(CELL_MEMBERS), F.ceil(SHINGLES_PER_CELL / F.pow(F.lit(2), "band"))
    )
    cell_counts = members.groupBy(*group_columns).agg(
        F.ceil(F.count("*") / cell_capacity).alias("n_cells")
    )
    cell = F.xxhash64(*group_columns, F.pmod(F.xxhash64("node"), "n_cells")).alias(
        "cell"
    )
    cell_members = lookup(
        members, cell_counts, group_columns, spread_by=["node"]
    ).select("node", "party", cell, F.inline("buckets"))

    bucket_cells = (
        cell_members.select("key", "in_majority", "cell")
        .distinct()
        .toDF("key", "sought", "host")
    )
    target_in_majority = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("in_majority")))
    )
    return (
        cell_members.withColumn("sought", target_in_majority)
        .join(save(bucket_cells), ["key", "sought"])
        .select("node", "party", "cell", *_sort_pair("cell", "host"))
        .distinct()
    )


def _compare_cell_pairs(
    assignments: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return all edges in each cell pair, or only spanning edges if there is a ``party`` column."""
    cell_pairs = assignments.join(nodes.select("node", "shingles"), "node").groupBy(
        "low", "high"
    )
    return cell_pairs.applyInArrow(
        lambda members: _find_cell_pair_edges(members, percent), _EDGE_SCHEMA
    )


def _sort_pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("low"), F.greatest(left, right).alias("high")]


def _generate_document_keys(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[list[np.ndarray]]:
    for block in (batch[rows] for rows in iter_block_slices(batch["text"])):
        shingle_sets = ShingleSets.of_texts(block["text"], similarity.n_words)
        blocking_keys = compute_blocking_keys(shingle_sets, similarity.percent)
        yield [
            blocking_keys.keys,
            block["doc"].to_numpy()[blocking_keys.sets],
            blocking_keys.needed,
        ]


def _profile_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        shingle_sets = ShingleSets.of_texts(block["text"], similarity.n_words)
        sizes = shingle_sets.sizes()
        is_candidate = np.array(block["n_shared"].is_valid()) & (sizes > 0)
        fingerprints = [
            (
                hashlib.blake2b(shingle_sets[index], digest_size=16).digest()
                if needs_fingerprint
                else None
            )
            for index, needs_fingerprint in enumerate(is_candidate)
        ]
        candidate_hashes = shingle_sets.hashes[np.repeat(is_candidate, sizes)].view(
            np.int64
        )
        yield pa.record_batch(
            {
                **{
                    name: block[name]
                    for name in (*IDENTITY_COLUMNS, "doc_id", "n_shared")
                },
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": to_list_array(
                    candidate_hashes, lengths_to_offsets(sizes * is_candidate)
                ),
            }
        )


def _generate_node_keys(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's blocking keys and centrality: its shared key ratio, with a hash tiebreaker."""
    for batch in batches:
        for rows in batch_slices(
            batch["shingles"].value_lengths().to_numpy(), _BLOCK_SHINGLES
        ):
            block = batch[rows]
            blocking_keys = compute_blocking_keys(
                ShingleSets.of_lists(block["shingles"]), percent
            )
            nodes = block["node"].to_numpy()
            shared_per_mille = (
                1000 * block["n_shared"].to_numpy() // np.bincount(blocking_keys.sets)
            )
            centrality = shared_per_mille.clip(max=1000) << 20 | (
                mix64(nodes) >> 44
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "key": blocking_keys.keys,
                    "node": nodes[blocking_keys.sets],
                    "band": blocking_keys.bands,
                    "needed": blocking_keys.needed,
                    "centrality": centrality[blocking_keys.sets],
                }
            )


def _find_cell_pair_edges(members: pa.Table, percent: int) -> pa.Table:
    """Return the edges between two cells, or within a cell that is paired with itself."""
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    shingle_sets = ShingleSets.of_lists(members["shingles"].combine_chunks())
    sides = (
        nodes if members["low"][0] == members["high"][0] else members["cell"].to_numpy()
    )
    group_ids = members["party"].to_numpy() if "party" in members.column_names else None
    edges = np.fromiter(
        find_verified_edges(shingle_sets, sides, percent, group_ids), "i8, i8, f8"
    )
    return pa.table(
        {"a": nodes[edges["f0"]], "b": nodes[edges["f1"]], "jaccard": edges["f2"]}
    )
