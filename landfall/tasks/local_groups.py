"""Contract the edges within each Arrow batch, as the map-side step of connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within the batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)

        roots = np.arange(len(ranks))
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.RecordBatch.from_arrays([nodes, nodes.take(roots)], ["node", "root"])
