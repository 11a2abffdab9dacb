"""Near-duplicate detection for embeddings, using a robust-pruned graph built over overlapping shards.

Identical vectors are deduplicated into one node. Each node is assigned to its two nearest clusters,
and clusters too large for one task are hash-partitioned. Each shard builds a graph over its members,
and a node's edges from both shards are merged. Each node then queries the shards of its nearest
clusters, starting from their medoids, and the candidates are verified in double precision.

Pairs are never materialized. Each task emits per-node link counts and a spanning forest of the links.
Counting links within a clump (a dense group of distinct near-duplicates) is still quadratic in its
size, so that work is split into tiles of bounded size. A recall audit compares a sample against all
vectors. The rarer links outside clumps are, the larger the sample, up to the full dataset.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from shoptrail.llm.arrays import (
    to_list_array,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from shoptrail.llm.frames import carried, unpack_passthrough
from shoptrail.llm.proximity_graph import RangeSearch, edges_to_graph, build_graph
from shoptrail.llm.vector_cells import Cells
from shoptrail.operators.components import find_component_roots, find_min_reachable
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.session import core_count
from shoptrail.storage.scratch import materialize, release

_OVERLAP = 2
_MAX_ATTEMPTS = 4
_QUERY_BATCH_SIZE = 512
_SHARDS_PER_TASK = 32

# A node with more distinct neighbours than this is in a clump, where links are much easier to find.
_FEW_NEIGHBOURS = 8

# Fraction of the allowed recall loss budgeted for unprobed clusters; the rest is for the graph search.
_ROUTING_MISSES = 0.2
_ROUTING_TRIALS = 4096


class GraphIndex(NamedTuple):
    """Build and search parameters for the graph index.

    A shard has up to about ``shard_size`` members with ``degree`` edges each. A search keeps the
    ``beam`` nearest nodes and probes at least the query's ``probes`` nearest clusters. It probes more
    if the fitted clusters require it to reach pairs right at the similarity threshold.

    Clusters are fitted on at most ``fit_sample`` vectors, but every vector is indexed and queried.
    The recall audit starts with about ``audit_sample`` vectors and samples more until ``audit_linked``
    of them have links and are outside clumps, or all vectors have been sampled.
    """

    shard_size: int = 2048
    degree: int = 24
    beam: int = 32
    probes: int = 4
    fit_sample: int = 16_384
    audit_sample: int = 2_000
    min_recall: float = 0.95
    audit_linked: int = 400


class NearDuplicateResult(NamedTuple):
    """One output row per input row, plus the audited per-vector link recall.

    Recall is the lower of two means: over all audited vectors with links, and over those outside clumps.
    An audit that finds no links reports a recall of 1, but only after checking every vector.
    """

    vectors: DataFrame
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: GraphIndex = GraphIndex(),
    keep: Sequence[str] = ("vec_id",),
) -> NearDuplicateResult:
    """Compute ``n_links``, ``component_id`` and the ``kept`` flag for each ``vec_id`` and ``embedding``.

    Rows are linked when their cosine similarity is at least ``min_cosine``. The component id is the
    smallest id in the connected component, with nulls last. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked. Vectors of different dimensions are not
    linked to each other. A duplicate row counts as another copy.

    While the audited recall is below ``index.min_recall``, the search is retried with double the probes
    and beam width. Raises ``RuntimeError`` if recall is still too low at eight times the initial values.
    """
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    rows = embeddings.select(
        carried(keep), "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.withColumn(
        "key", expr(f"if({is_valid}, unhex(sha2(string(vector), 256)), NULL)")
    )
    by_vector = rows.where("key IS NOT NULL").groupBy("key", "vector")
    nodes = by_vector.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    links, recall = _find_links_with_recall(nodes, min_cosine, index)
    roots = find_component_roots(links.selectExpr("node AS a", "root AS b"))
    component_ids = (
        nodes.join(roots, "node")
        .groupBy("leader")
        .agg(F.min("first_id").alias("component"))
    )
    linked_nodes = lookup_join(roots, component_ids, ["leader"]).join(
        _count_links(links), "node"
    )
    per_key = nodes.join(linked_nodes, "node", "left").selectExpr(
        "key",
        "ifnull(links, 0) + copies - 1 AS links",
        "ifnull(component, first_id) AS component",
    )
    component_expr = "ifnull(component, vec_id)"
    result = unpack_passthrough(
        rows.join(per_key, "key", "left"),
        n_links="ifnull(links, 0)",
        component_id=component_expr,
        kept=f"vec_id <=> {component_expr}",
    )
    return NearDuplicateResult(result, recall)


def _find_links_with_recall(
    nodes: DataFrame, min_cosine: float, index: GraphIndex
) -> tuple[DataFrame, float]:
    """Return rows of ``node``, partial ``links`` count and local component ``root``, plus the recall."""
    if not (num_nodes := nodes.count()):
        return nodes.selectExpr("node", "copies AS links", "node AS root"), 1.0
    sample = _sample_nodes(nodes, num_nodes, index.fit_sample, "fit")["vector"]
    num_shards = math.ceil(2 * _OVERLAP * num_nodes / index.shard_size)
    cells = Cells(
        _to_normalized_matrix(
            sample, int(np.median(pc.list_value_length(sample)))
        ).astype(np.float32),
        num_shards,
    )
    num_partitions = max(
        min(num_shards, 4 * core_count(nodes.sparkSession)),
        math.ceil(num_shards / _SHARDS_PER_TASK),
    )
    routing_sample = _to_normalized_matrix(
        _sample_nodes(nodes, num_nodes, _ROUTING_TRIALS, "routing")["vector"],
        cells.width,
    ).astype(np.float32)
    required_probes = cells.probes_needed(
        routing_sample,
        min_cosine,
        _OVERLAP,
        1 - _ROUTING_MISSES * (1 - index.min_recall),
    )
    index = index._replace(probes=max(index.probes, required_probes))
    audit_tables = _build_audit_samples(nodes, num_nodes, min_cosine, index)

    for _ in range(_MAX_ATTEMPTS):
        assignments = materialize(_route_to_shards(nodes, cells, index), "visits")
        links = materialize(
            _search_all_shards(
                assignments,
                _build_merged_graph(assignments, index, num_partitions),
                min_cosine,
                index,
                num_partitions,
            ),
            "links",
        )
        release(assignments)
        recall = _compute_recall(union_by_name(*audit_tables), links)
        if recall >= index.min_recall:
            release(*audit_tables)
            return links, recall
        release(links)
        index = index._replace(probes=2 * index.probes, beam=2 * index.beam)
    raise RuntimeError(
        f"Recall stays at {recall:.3f}, below {index.min_recall}; raise degree or probes"
    )


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("links").alias("links"))


def _build_audit_samples(
    nodes: DataFrame, num_nodes: int, min_cosine: float, index: GraphIndex
) -> list[DataFrame]:
    """Return :func:`_brute_force_links` scratch tables for disjoint samples that grow up to ``fit_sample``."""
    sample_hash = _uniform_hash("audit")
    sample_size = max(1, index.audit_sample)
    audit_tables, num_sampled, num_linked = [], 0, 0
    while num_sampled < num_nodes and num_linked < max(1, index.audit_linked):
        sample = nodes.where(
            (sample_hash >= num_sampled / num_nodes)
            & (sample_hash < (num_sampled + sample_size) / num_nodes)
        )
        ground_truth = _brute_force_links(
            nodes, sample.select("node", "vector").toArrow(), min_cosine
        )
        audit_tables.append(ground_truth)
        num_linked += ground_truth.where("NOT in_clump").count()
        num_sampled = num_sampled + sample_size
        sample_size = max(sample_size, min(4 * sample_size, index.fit_sample))
    return audit_tables


def _compute_recall(ground_truth: DataFrame, links: DataFrame) -> float:
    node_recall = "least(1d, ifnull(links, 0) / true_links)"
    recall_expr = (
        f"least(avg({node_recall}), avg({node_recall}) FILTER (WHERE NOT in_clump), 1d)"
    )
    return (
        ground_truth.join(_count_links(links), "node", "left")
        .selectExpr(recall_expr)
        .first()[0]
    )


def _uniform_hash(salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "key"), lit(1 << 52)) / (1 << 52)


def _sample_nodes(
    nodes: DataFrame, num_nodes: int, sample_size: int, salt: str
) -> pa.Table:
    sample_hash = _uniform_hash(salt)
    return (
        nodes.where(sample_hash < sample_size / num_nodes)
        .orderBy(sample_hash)
        .limit(sample_size)
        .select("node", "vector")
        .toArrow()
    )


def _to_normalized_matrix(
    column: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Return L2-normalized vectors as matrix rows, then truncated or zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(column).to_numpy()
    values = pc.list_flatten(column).to_numpy()
    offsets = lengths_to_offsets(lengths)
    row_idx = offsets_to_row_indices(offsets)
    col_idx = concat_ranges(np.zeros_like(lengths), lengths)
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_idx]
    matrix = np.zeros((len(lengths), dim or lengths.max()))
    in_bounds = col_idx < matrix.shape[1]
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _route_to_shards(nodes: DataFrame, cells: Cells, index: GraphIndex) -> DataFrame:
    """Return one row per node and probed ``shard``, with ``is_member`` set if the node is indexed there."""

    @arrow_udf("array<bigint>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        points = _to_normalized_matrix(vectors, cells.width).astype(np.float32)
        num_probes = max(index.probes, _OVERLAP)
        nearest = np.vstack(
            [
                cells.nearest(points[chunk], num_probes)
                for chunk in chunks(len(points), 1024)
            ]
        )
        return to_list_array(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        )

    routed = nodes.select(
        "node", "key", "vector", "copies", nearest_cells("vector").alias("cells")
    )
    probes = routed.select(
        "*", size("vector").alias("width"), posexplode("cells").alias("rank", "cell")
    )
    split_counts = probes.groupBy("width", "cell").agg(
        ceil(count_if(col("rank") < _OVERLAP) / index.shard_size).alias("parts"),
        ceil(count("*") / (4 * index.shard_size)).alias("tiles"),
    )
    return (
        lookup_join(probes, split_counts.where("parts > 0"), ["width", "cell"], "inner")
        .selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
        .withColumn("shard", expr("concat_ws(' ', width, cell, part)"))
        .withColumn(
            "is_member",
            expr(f"rank < {_OVERLAP} AND part = pmod(xxhash64(key, cell), parts)"),
        )
        .drop("width", "rank", "part", "parts")
    )


def _build_merged_graph(
    assignments: DataFrame, index: GraphIndex, num_partitions: int
) -> DataFrame:
    """Build a graph per shard and merge each node's ``neighbours`` across the shards it belongs to."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("key")
        node_ids = members["node"].to_numpy()
        graph = build_graph(
            _to_normalized_matrix(members["vector"]).astype(np.float32),
            index.degree,
            index.beam,
        )
        is_edge = graph != np.arange(len(node_ids))[:, None]
        return pa.table(
            {
                "node": node_ids,
                "neighbours": to_list_array(
                    node_ids[graph[is_edge]], lengths_to_offsets(is_edge.sum(1))
                ),
            }
        )

    members = (
        assignments.where("is_member")
        .select("shard", "node", "key", "vector")
        .repartition(num_partitions, "shard")
    )
    graphs = members.groupBy("shard").applyInArrow(
        build_shard_graph, "node bigint, neighbours array<bigint>"
    )
    merged_neighbours = (
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
    )
    return graphs.groupBy("node").agg(expr(merged_neighbours))


def _search_all_shards(
    assignments: DataFrame,
    graph: DataFrame,
    min_cosine: float,
    index: GraphIndex,
    num_partitions: int,
) -> DataFrame:
    """Run the queries routed to each shard, one ``tile`` of queries at a time."""
    members = assignments.where("is_member").join(graph, "node")
    members = members.selectExpr("*", "explode(sequence(0L, tiles - 1)) AS tile")
    query_nodes = assignments.withColumn("tile", expr("pmod(xxhash64(key), tiles)"))

    def search_tile(rows: pa.Table) -> pa.Table:
        has_edges = pc.is_valid(rows["neighbours"])
        indexed = rows.filter(has_edges).sort_by("key")
        queries = rows.filter(pc.invert(has_edges))
        schema = pa.schema(dict.fromkeys(("node", "links", "root"), pa.int64()))
        return pa.Table.from_batches(
            _search_shard(indexed, queries, min_cosine, index.beam), schema
        )

    tiles = (
        union_by_name(members, query_nodes)
        .repartition(num_partitions, "shard", "tile")
        .groupBy("shard", "tile")
    )
    return tiles.applyInArrow(search_tile, "node bigint, links bigint, root bigint")


def _search_shard(
    members: pa.Table, query_nodes: pa.Table, min_cosine: float, beam_width: int
) -> Iterator[pa.RecordBatch]:
    """Search one shard and yield summaries of the links it owns.

    A pair is reported by the query with the smaller key or, if that query probes none of the other
    endpoint's clusters, by the query with the larger key. The owner is the other endpoint's nearest
    cluster among those the query probes. No link is reported twice, and each counts for both endpoints.
    """
    node_ids = members["node"].combine_chunks()
    vectors = _to_normalized_matrix(members["vector"])
    adjacency = members["neighbours"].combine_chunks()
    targets = _index_in(adjacency.flatten(), node_ids)
    sources = pc.list_parent_indices(adjacency).to_numpy()
    graph = edges_to_graph(sources[targets >= 0], targets[targets >= 0], len(node_ids))
    search = RangeSearch(vectors.astype(np.float32), graph, beam_width)
    member_cells = _probed_cells(members)
    in_primary_cell = member_cells[0] == members["cell"].to_numpy()

    for chunk in chunks(len(query_nodes), _QUERY_BATCH_SIZE):
        query_batch = query_nodes[chunk]
        queries = _to_normalized_matrix(query_batch["vector"])
        self_idx = _index_in(query_batch["node"], node_ids)
        # Relax the threshold so the search can traverse nodes that are just out of range.
        candidates = search.within(
            queries.astype(np.float32), self_idx, min_cosine - 0.03
        )
        rows, columns = np.flatnonzero(candidates.any(1)), np.flatnonzero(
            candidates.any(0)
        )
        verified = candidates[np.ix_(rows, columns)] & (
            queries[rows] @ vectors[columns].T >= min_cosine
        )
        query_idx, member_idx = (
            indices[positions]
            for indices, positions in zip((rows, columns), np.nonzero(verified))
        )

        combined = pa.concat_tables([members, query_batch]).select(
            ["node", "key", "copies"]
        )
        key_ranks = pc.rank(
            combined["key"].combine_chunks(), tiebreaker="dense"
        ).to_numpy()
        query_cells = _probed_cells(query_batch)
        probes_primary_cell = _probes_any(
            query_cells, query_idx, member_cells[:1, member_idx]
        )
        has_reverse_probe = _probes_any(
            member_cells, member_idx, query_cells[:_OVERLAP, query_idx]
        )
        is_owned = (
            (key_ranks[len(node_ids) + query_idx] < key_ranks[member_idx])
            | ~has_reverse_probe
        ) & (in_primary_cell[member_idx] | ~probes_primary_cell)
        yield _summarize_links(
            combined, len(node_ids) + query_idx[is_owned], member_idx[is_owned]
        )


def _probed_cells(nodes: pa.Table) -> np.ndarray:
    """Return a matrix of probed cells with one column per node, nearest cell first."""
    return pc.list_flatten(nodes["cells"]).to_numpy().reshape(len(nodes), -1).T


def _probes_any(
    probed_cells: np.ndarray, node_idx: np.ndarray, target_cells: np.ndarray
) -> np.ndarray:
    """Return whether each node in ``node_idx`` probes any cell in its column of ``target_cells``."""
    matches = np.zeros(target_cells.shape, bool)
    for cells in probed_cells:
        matches |= cells[node_idx] == target_cells
    return matches.any(0)


def _index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set), -1).to_numpy()


def _summarize_links(
    nodes: pa.Table, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Reduce links between rows ``src`` and ``dst`` to each node's linked row count and component root."""
    node_ids = nodes["node"].to_numpy()
    copies = nodes["copies"].to_numpy()
    link_counts = (
        np.bincount(src, copies[dst], len(node_ids))
        + np.bincount(dst, copies[src], len(node_ids))
    ).astype(np.int64)
    roots = node_ids[find_min_reachable(src, dst, len(node_ids))]
    return pa.record_batch(
        {"node": node_ids, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)


def _brute_force_links(
    nodes: DataFrame, sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Compare the sample against all nodes and return a scratch table of its nonzero ``true_links`` counts."""
    node_ids = sample["node"].to_numpy()
    dims = pc.list_value_length(sample["vector"]).to_numpy()
    queries_by_dim = nodes.sparkSession.sparkContext.broadcast(
        {
            dim: _to_normalized_matrix(sample["vector"].filter(dims == dim))
            for dim in np.unique(dims).tolist()
        }
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts, neighbour_counts = np.zeros((2, len(node_ids)), np.int64)
        for block in (
            batch[chunk] for batch in batches for chunk in chunks(len(batch), 128)
        ):
            for dim, queries in queries_by_dim.value.items():
                if len(
                    candidates := block.filter(
                        pc.equal(pc.list_value_length(block["vector"]), dim)
                    )
                ):
                    is_match = (
                        queries @ _to_normalized_matrix(candidates["vector"]).T
                        >= min_cosine
                    )
                    rows, columns = np.divmod(np.flatnonzero(is_match), len(candidates))
                    query_idx = np.flatnonzero(dims == dim)[rows]
                    not_self = (
                        node_ids[query_idx] != candidates["node"].to_numpy()[columns]
                    )
                    np.add.at(
                        link_counts,
                        query_idx,
                        not_self * candidates["copies"].to_numpy()[columns],
                    )
                    np.add.at(neighbour_counts, query_idx[not_self], 1)
        yield pa.record_batch(
            {"node": node_ids, "links": link_counts, "neighbours": neighbour_counts}
        ).filter(link_counts > 0)

    schema = "node bigint, links bigint, neighbours bigint"
    counts_by_node = (
        nodes.select("node", "vector", "copies")
        .mapInArrow(count_matches, schema)
        .groupBy("node")
    )
    in_clump = (F.sum("neighbours") > _FEW_NEIGHBOURS).alias("in_clump")
    ground_truth = materialize(
        counts_by_node.agg(F.sum("links").alias("true_links"), in_clump), "audit"
    )
    queries_by_dim.destroy()
    return ground_truth
