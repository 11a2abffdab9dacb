"""A flat, robust-pruned proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

A graph is a matrix with one adjacency list per row, padded with self-loops. All functions are
vectorized over batches of nodes or queries.
"""

import numpy as np

from shoptrail.llm.arrays import chunks, concat_ranges

# A candidate is pruned if it is this many times closer to a selected neighbour than to the node.
_ALPHA = 1.2
_NUM_MEDOIDS = 8
_NODE_BATCH_SIZE = 512


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a graph from random edges with two passes of searching for every node and pruning the visited set."""
    nodes = np.arange(len(vectors))
    entry_points = find_medoids(vectors)
    graph = np.random.default_rng(0).integers(len(nodes), size=(len(nodes), degree))
    graph[:, 0] = np.roll(nodes, 1)
    for _ in range(2):
        for batch in chunks(len(nodes), _NODE_BATCH_SIZE):
            start_nodes = np.column_stack(
                [np.tile(entry_points, (len(nodes[batch]), 1)), nodes[batch]]
            )
            visited = greedy_search(vectors, graph, vectors[batch], start_nodes, beam)
            graph[batch] = robust_prune(
                vectors, nodes[batch], np.hstack([visited, graph[batch]]), degree
            )
        bidirectional = np.hstack(
            [
                graph,
                edges_to_graph(graph.ravel(), nodes.repeat(degree), len(nodes))[
                    :, :degree
                ],
            ]
        )
        for batch in chunks(len(nodes), _NODE_BATCH_SIZE):
            graph[batch] = robust_prune(
                vectors, nodes[batch], bidirectional[batch], degree
            )
    return graph


def edges_to_graph(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists."""
    degrees = np.bincount(sources, minlength=num_nodes)
    source_order = np.argsort(sources, kind="stable")
    graph = np.tile(np.arange(num_nodes)[:, None], max(1, degrees.max()))
    graph[sources[source_order], concat_ranges(np.zeros_like(degrees), degrees)] = (
        targets[source_order]
    )
    return graph


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoids of a few distant regions. A single one could lie in a cluster with no outgoing edges."""
    similarities = [vectors @ vectors[0]]
    for _ in range(_NUM_MEDOIDS - 1):
        similarities.append(vectors @ vectors[np.max(similarities, 0).argmin()])
    regions = np.argmax(similarities, 0)
    region_members = (
        np.flatnonzero(regions == region) for region in np.unique(regions)
    )
    return np.array(
        [
            members[(vectors[members] @ vectors[members].sum(0)).argmax()]
            for members in region_members
        ]
    )


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run beam search until each query's ``beam`` nearest candidates are expanded; return all expanded nodes.

    A beam entry packs distance, node and an "expanded" bit into one integer, so one sort maintains the beam.
    """
    sentinel = np.iinfo(np.int64).max
    seen = np.zeros((len(queries), len(vectors)), bool)
    active = np.arange(len(queries))
    beams = np.full((len(queries), beam), sentinel)
    candidates = start_nodes
    visited = []
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], candidates])
        query_indices = active[rows]
        nodes = candidates[rows, columns]
        seen[query_indices, nodes] = True
        distances = np.abs(
            1
            - np.einsum(
                "nd,nd->n", queries.take(query_indices, 0), vectors.take(nodes, 0)
            )
        )
        new_entries = np.full(candidates.shape, sentinel)
        new_entries[rows, columns] = (
            distances.astype(np.float32).view(np.int32).astype(np.int64) << 32
            | nodes << 1
        )
        beams = np.sort(np.hstack([beams, new_entries]))[:, :beam]

        unexpanded = beams & 1 == 0
        has_unexpanded = unexpanded.any(1)
        active = active[has_unexpanded]
        beams = beams[has_unexpanded]
        nearest = np.arange(len(active)), unexpanded[has_unexpanded].argmax(1)
        beams[nearest] |= 1
        visited.append(start_nodes[:, 0].copy())
        visited[-1][active] = (beams[nearest] & 0xFFFFFFFF) >> 1
        candidates = graph[visited[-1][active]]
    return np.column_stack(visited)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's nearest candidates that are not occluded by an already selected neighbour.

    Candidates closer to the node than to any selected neighbour come first, so one cluster cannot take all edges.
    """
    candidates = np.sort(candidates)
    row_indices = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]
    distances = np.maximum(
        1 - (candidate_vectors @ vectors[nodes][:, :, None])[:, :, 0], 1e-7
    )
    pairwise_distances = np.maximum(
        1 - candidate_vectors @ candidate_vectors.swapaxes(1, 2), 1e-7
    )
    occlusion = np.where(
        candidates == nodes[:, None], np.float32(np.inf), np.float32(0)
    )
    occlusion[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf

    # Cosine distance is half the squared Euclidean distance, so alpha is squared.
    neighbours = np.empty((len(nodes), degree), np.int64)
    for slot in range(degree):
        costs = np.where(
            occlusion < _ALPHA**2, distances + np.float32(4) * (occlusion >= 1), np.inf
        )
        best = costs.argmin(1)
        neighbours[:, slot] = np.where(
            np.isfinite(costs[row_indices, best]), candidates[row_indices, best], nodes
        )
        occlusion = np.maximum(
            occlusion, distances / pairwise_distances[row_indices, best]
        )
        occlusion[row_indices, best] = np.inf
    return neighbours


class RangeSearch:
    """Cosine similarity range search: a greedy search followed by breadth-first expansion of in-range nodes."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray, beam: int):
        self._vectors = vectors
        self._graph = graph
        self._beam = beam
        self._entries = find_medoids(vectors)
        adjacency = np.eye(len(vectors), dtype=bool)
        adjacency[np.arange(len(vectors))[:, None], graph] = True
        self._linked = adjacency | adjacency.T

    def within(
        self, queries: np.ndarray, query_nodes: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a mask of the nodes found in range of each query. ``query_nodes`` is -1 for queries not in the graph.

        Expansion follows edges in both directions, with no limit on the number of results.
        """
        start_nodes = np.column_stack(
            [np.tile(self._entries, (len(queries), 1)), np.maximum(query_nodes, 0)]
        )
        visited = greedy_search(
            self._vectors, self._graph, queries, start_nodes, self._beam
        )
        rows, columns = np.nonzero(
            (self._vectors[visited] @ queries[:, :, None])[:, :, 0] >= min_cosine
        )
        found = np.zeros((len(queries), len(self._vectors)), bool)
        found[rows, visited[rows, columns]] = True

        active = np.arange(len(queries))
        nodes = np.arange(len(self._vectors))
        frontier = found
        while frontier.any():
            query_mask = frontier.any(1)
            node_mask = frontier.any(0)
            active = active[query_mask]
            edges = self._linked[nodes[node_mask]]
            nodes = np.flatnonzero(edges.any(0))
            reached = frontier[query_mask][:, node_mask].astype(np.float32) @ edges[
                :, nodes
            ].astype(np.float32)
            block = np.ix_(active, nodes)
            frontier = (
                (reached > 0)
                & ~found[block]
                & (queries[active] @ self._vectors[nodes].T >= min_cosine)
            )
            found[block] |= frontier
        return found
