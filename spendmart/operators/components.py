"""Connected components: group ids that are transitively linked by shared keys."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.frames import join_aggregate
from spendmart.storage.scratch import materialize, release

# Number of Arrow batches a task processes at a time: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def edges_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that link each node to the lowest node with the same key, avoiding all-pairs edges."""
    min_nodes = (
        df.groupBy(key_col)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("highest"))
        .filter("a < highest")
    )
    return join_aggregate(df, min_nodes, key_col).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another. The component id is one of its node ids.

    Each iteration merges every node into the lowest-hash node reachable from it within any one task. This removes a
    constant fraction of the nodes for any graph shape (randomised contraction; Bögeholz, Brand and Todor, 2020). The
    iteration count is therefore logarithmic even for long chains, and high-degree nodes only go through aggregations
    and joins.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        prev_edges = edges
        edges = materialize(_normalize_edges(_contract_edges(edges, mappings[-1])))
        release(prev_edges)

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labels = components.withColumnRenamed("node", "merged")
        components = mapping.join(labels, "merged", "left").selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    return components


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node reachable over the task-local edges ``(src, dst)``."""
    # Vectorized union-find: attach each edge's higher root to its lower root, then apply path compression.
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return mapped_edges.selectExpr("new_a AS a", "new_b AS b")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            nodes, endpoint_indices = np.unique(
                np.concatenate([chunk["a"], chunk["b"]]), return_inverse=True
            )
            hashes = np.empty_like(nodes)
            hashes[endpoint_indices] = np.concatenate(
                [chunk["hash_a"], chunk["hash_b"]]
            )
            hash_order = np.argsort(hashes, kind="stable")
            nodes, (src, dst) = nodes[hash_order], np.argsort(hash_order)[
                endpoint_indices
            ].reshape(2, -1)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "merged": nodes[label_local_components(src, dst, len(nodes))],
                }
            )

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    local_roots = hashed_edges.mapInArrow(
        find_local_roots, "node bigint, merged bigint"
    )
    return local_roots.groupBy("node").agg(
        F.expr(f"min_by(merged, xxhash64({seed}, merged)) AS merged")
    )
