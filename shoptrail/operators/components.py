"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, release


def connected_components(edges: DataFrame, edges_in_memory: int = 500_000) -> DataFrame:
    """Return each ``node`` of the undirected ``(a, b)`` edges with its ``component`` and component ``size``.

    A component is identified by its smallest node. Use a self-loop to include an isolated
    node in the result.
    """
    labels = find_component_roots(edges, edges_in_memory)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    node_components = lookup_join(
        labels, materialize(components, "components"), ["leader"], "inner"
    )
    return node_components.select("node", "component", "size")


def find_component_roots(edges: DataFrame, edges_in_memory: int = 500_000) -> DataFrame:
    """Return a scratch table mapping each ``node`` to its component's arbitrary root (``leader``).

    Each pass draws a new pseudo-random ranking and merges every node into the minimum-rank node
    reachable within a chunk of edges, shrinking the graph by a constant factor whatever its diameter.
    No task holds much more than ``edges_in_memory`` edges, even for high-degree nodes.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings: list[DataFrame] = []
    while edges.count() > edges_in_memory:
        seed = len(mappings)
        partial_roots = _find_partial_roots(
            edges.hint("rebalance", "a"), seed, edges_in_memory
        )
        roots = partial_roots.groupBy("node").agg(
            expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        )
        mappings.append(materialize(roots, "leaders"))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")
        release(previous_edges)
    mappings.append(
        materialize(
            _find_partial_roots(edges.coalesce(1), len(mappings), edges_in_memory),
            "leaders",
        )
    )
    release(edges)
    return reduce(_compose_root_mappings, reversed(mappings))


def find_min_reachable(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. num_nodes - 1`` over in-memory edges."""
    parent = np.arange(num_nodes)
    while not np.array_equal(a, b):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node of an earlier pass to its final root by resolving its root through ``later``."""
    final_roots = later.selectExpr("node AS leader", "leader AS final_leader")
    labels = lookup_join(earlier, final_roots, ["leader"]).selectExpr(
        "node", "ifnull(final_leader, leader) AS leader"
    )
    labels = materialize(labels, "leaders")
    release(later, earlier)
    return labels


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace endpoints with their roots, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        endpoint_roots = roots.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = lookup_join(edges, endpoint_roots, [endpoint], "inner")
    return (
        edges.where("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _find_partial_roots(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Map each node to the minimum-rank node it is connected to within each chunk of edges.

    Following whole paths within a chunk, rather than single edges, saves most of the passes.
    """

    def find_roots_by_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_in_memory:
                yield _find_local_roots(chunk)
                chunk = []
        if chunk:
            yield _find_local_roots(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    return ranked.mapInArrow(
        find_roots_by_chunk, f"node {node_type}, leader {node_type}"
    )


def _find_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = pc.dictionary_encode(
        pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(find_min_reachable(a, b, len(nodes)))}
    )
