"""Tests for the proximity graph and near-duplicate embedding detection."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.embeddings import (
    GraphIndex,
    _search_shard,
    find_near_duplicate_vectors,
)
from shoptrail.llm.proximity_graph import RangeSearch, build_graph, robust_prune
from shoptrail.llm.vector_cells import Cells
from tests.llm.brute_force import near_vectors
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows, make_df


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def drawn(count: int, seed: int, dim: int = 48) -> np.ndarray:
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, dim)))


def perturb_vectors(vectors: np.ndarray, noise_scale: float, seed: int) -> np.ndarray:
    return l2_normalize(
        vectors + noise_scale * drawn(len(vectors), seed, vectors.shape[1])
    )


def make_similar_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = drawn(len(vectors), seed, vectors.shape[1])
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0, 0.1, 0.2, -0.15])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        vectors, np.array([0]), np.array([[0, 1, 1, 2, 3]]), 4
    ).tolist() == [[1, 3, 0, 0]]


def test_unindexed_queries_find_near_duplicates_and_full_cluster_from_medoids():
    random_vectors = drawn(900, 1)
    centre = drawn(1, 2)
    vectors = np.vstack(
        [random_vectors, perturb_vectors(centre.repeat(400, 0), 0.1, 3)]
    ).astype(np.float32)
    queries = np.vstack(
        [perturb_vectors(random_vectors[:300], 0.25, 4), centre]
    ).astype(np.float32)
    matches = RangeSearch(vectors, build_graph(vectors, 24, 32), 32).within(
        queries, np.full(301, -1), 0.95
    )
    assert matches[:300, :300].diagonal().mean() > 0.95
    assert matches[300, 900:].all() and not matches[300, :900].any()


def test_multiple_codebooks_create_many_cells_and_colocate_near_duplicates():
    vectors = drawn(2_000, 1).astype(np.float32)
    cells = Cells(vectors, 200, codebook_size=16)
    assigned = cells.nearest(vectors, 2)
    probed = cells.nearest(perturb_vectors(vectors, 0.2, 2), 4)
    assert len(np.unique(assigned)) > 150
    assert (assigned[:, :, None] == probed[:, None]).any((1, 2)).mean() > 0.97


def test_edge_case_vectors_match_brute_force(spark):
    rows = [
        *[
            (1, [1.0, 0.0]),
            (2, [0.951, 0.3092]),
            (3, [0.949, -0.3153]),
            (4, [0.81, 0.58]),
            (0, [1e300, 0.0]),
        ],
        *[
            (5, None),
            (6, []),
            (7, [0.0, -0.0]),
            (8, [0.0, 0.0]),
            (9, [1.0, None]),
            (10, [1.0, None]),
        ],
        *[
            (11, [np.nan, 1.0]),
            (12, [np.inf, 0.0]),
            (13, [1.0, 0.0, 0.0]),
            (14, [1e-300, 0.0, 1e-302]),
        ],
        *[
            (15, [0.0, -1.0]),
            (15, [0.0, -1.0]),
            (None, [0.0, -2.0]),
            (None, [-1.0, 0.0]),
            (None, None),
        ],
    ]
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)).vectors,
        near_vectors(rows),
    )


def test_counts_are_exact_for_cluster_exceeding_shard_size(strained_spark):
    cluster = perturb_vectors(drawn(1, 1).repeat(600, 0), 0.1, 2)
    duplicates = drawn(1, 3).repeat(300, 0)
    rows = list(
        enumerate(
            np.vstack(
                [
                    drawn(300, 4),
                    cluster,
                    duplicates,
                    perturb_vectors(duplicates[:3], 0.1, 5),
                ]
            ).tolist()
        )
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(strained_spark, rows), index=GraphIndex(shard_size=128)
    )
    assert_rows(result.vectors, near_vectors(rows))


def test_recall_audit_widens_search_when_pairs_near_threshold_are_missed(spark):
    originals = drawn(1_000, 1)
    rows = list(
        enumerate(np.vstack([originals, perturb_vectors(originals, 0.325, 2)]).tolist())
    )
    true_links = np.array([row[1] for row in near_vectors(rows)])
    low_recall_index = GraphIndex(
        shard_size=256, degree=6, beam=2, probes=2, min_recall=0
    )
    recalls = []
    for index in (low_recall_index, low_recall_index._replace(min_recall=0.9)):
        vectors, recall = find_near_duplicate_vectors(
            make_embeddings_df(spark, rows), index=index
        )
        links = vectors.sort("vec_id").toPandas().n_links.to_numpy()
        assert (links <= true_links).all() and recall == pytest.approx(
            links.sum() / true_links.sum()
        )
        recalls.append(recall)
    assert recalls[0] < 0.9 <= recalls[1]


def test_probe_count_scales_with_cells_and_codebooks_to_maintain_recall():
    sample, calibration_vectors, vectors = (
        drawn(3_000, seed).astype(np.float32) for seed in (1, 2, 3)
    )
    probe_counts = []
    for cells in (Cells(sample, 20), Cells(sample, 500), Cells(sample, 50_000)):
        probe_counts.append(cells.probes_needed(calibration_vectors, 0.95, 2, 0.99))
        assigned = cells.nearest(make_similar_vectors(vectors, 0.955, 4), 2)
        probed = cells.nearest(vectors, probe_counts[-1])
        assert (assigned[:, :, None] == probed[:, None]).any((1, 2)).mean() > 0.98
    assert probe_counts[0] < probe_counts[1] < probe_counts[2] < 500


def test_recall_audit_is_not_skewed_by_dense_cluster(spark):
    originals = drawn(40, 1)
    cluster = perturb_vectors(drawn(1, 2).repeat(1_500, 0), 0.1, 3)
    rows = list(
        enumerate(
            np.vstack(
                [
                    originals,
                    make_similar_vectors(originals, 0.952, 4),
                    drawn(400, 5),
                    cluster,
                ]
            ).tolist()
        )
    )
    low_recall_index = GraphIndex(
        shard_size=256, degree=6, beam=1, probes=2, min_recall=0
    )
    vectors, recall = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), index=low_recall_index
    )
    true_recall = vectors.where("vec_id < 80 AND n_links = 1").count() / 80
    assert true_recall < 1 and recall == pytest.approx(true_recall)


def test_recall_audit_expands_sample_when_links_are_sparse(spark):
    originals = drawn(30, 1)
    rows = list(
        enumerate(
            np.vstack(
                [originals, make_similar_vectors(originals, 0.952, 2), drawn(1_500, 3)]
            ).tolist()
        )
    )
    low_recall_index = GraphIndex(
        shard_size=256, degree=4, beam=1, probes=2, audit_sample=8, min_recall=0
    )
    vectors, recall = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), index=low_recall_index
    )
    true_recall = vectors.where("n_links = 1").count() / 60
    assert true_recall < 1 and recall == pytest.approx(true_recall)


@pytest.mark.parametrize("keys", [(b"a", b"b"), (b"b", b"a")])
@pytest.mark.parametrize(
    "other_cells", [[3, 4, 5, 6], [5, 4, 6, 7], [3, 4, 2, 6], [2, 1, 3, 4]]
)
def test_pair_is_linked_once_regardless_of_search_direction(keys, other_cells):
    pair = [
        {
            "node": 0,
            "key": keys[0],
            "vector": [1.0, 0.0],
            "copies": 1,
            "cells": [1, 2, 3, 4],
        },
        {
            "node": 1,
            "key": keys[1],
            "vector": [1.0, 0.1],
            "copies": 1,
            "cells": other_cells,
        },
    ]
    links = np.zeros(2, int)
    for cell in range(8):
        query_nodes = [
            node | {"cell": cell, "neighbours": [0, 1]}
            for node in pair
            if cell in node["cells"]
        ]
        if indexed_nodes := [node for node in query_nodes if cell in node["cells"][:2]]:
            for batch in _search_shard(
                pa.Table.from_pylist(indexed_nodes),
                pa.Table.from_pylist(query_nodes),
                0.95,
                4,
            ):
                np.add.at(links, batch["node"].to_numpy(), batch["links"].to_numpy())
    assert links.tolist() == [1, 1]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_and_single_row_tables(spark, rows):
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)).vectors,
        near_vectors(rows),
    )


def test_near_duplicate_report_on_sample_embeddings(spark, corpus_dir, corpus_table):
    rows = [(row["vec_id"], row["embedding"]) for row in corpus_table("embeddings")]
    assert_rows(
        queries.near_duplicate_embeddings(spark, corpus_dir),
        [(*row, 1.0) for row in near_vectors(rows)],
    )
