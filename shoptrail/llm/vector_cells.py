"""Partition the space of unit vectors into clusters, keeping centroid storage small at any scale."""

import math

import numpy as np

from shoptrail.llm.arrays import chunks

_K_MEANS_ITERATIONS = 8


class Cells:
    """A coarse quantizer with approximately ``num_cells`` k-means clusters, trained on a sample.

    Above ``codebook_size`` clusters, the dimensions are split across several codebooks and a cell combines
    one centroid from each (Babenko and Lempitsky, 2012), so billions of cells take only a few megabytes.
    """

    def __init__(self, sample: np.ndarray, num_cells: int, codebook_size: int = 1024):
        self.width = sample.shape[1]
        num_codebooks = min(
            self.width, max(1, math.ceil(math.log(num_cells, codebook_size)))
        )
        num_centroids = min(len(sample), math.ceil(num_cells ** (1 / num_codebooks)))
        self._codebooks = [
            _k_means(subvecs, num_centroids)
            for subvecs in np.array_split(sample, num_codebooks, 1)
        ]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells in order of distance, or all cells if there are fewer."""
        cells = np.zeros((len(vectors), 1), np.int64)
        distances = np.zeros((len(vectors), 1), np.float32)
        for centroids, subvecs in zip(
            self._codebooks, np.array_split(vectors, len(self._codebooks), 1)
        ):
            codes, code_distances = _smallest_k(_distances(subvecs, centroids), k)
            # Both lists are sorted, so the pair (i, j) has rank i * j at best; prune pairs beyond the top k.
            left, right = np.nonzero(
                np.outer(np.arange(cells.shape[1]) + 1, np.arange(codes.shape[1]) + 1)
                <= k
            )
            top_k, distances = _smallest_k(
                distances[:, left] + code_distances[:, right], k
            )
            cells = np.take_along_axis(
                cells[:, left] * len(centroids) + codes[:, right], top_k, 1
            )
        return cells

    def probes_needed(
        self, vectors: np.ndarray, cosine: float, cells_per_vector: int, recall: float
    ) -> int:
        """Estimate how many cells unit vectors must probe to find neighbours at ``cosine`` with a target ``recall``.

        Each vector gets a synthetic neighbour in a random direction, assigned to its ``cells_per_vector``
        nearest cells. The probes must also find every pair of input vectors that is at least as similar,
        since a dense cluster can span many cells.
        """
        noise = np.random.default_rng(0).normal(size=vectors.shape)
        noise -= (noise * vectors).sum(1, keepdims=True) * vectors
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        synthetic = (
            cosine * vectors + math.sqrt(max(0, 1 - cosine**2)) * noise
        ).astype(np.float32)
        assignments = self.nearest(np.vstack([vectors, synthetic]), cells_per_vector)
        cells, cell_indices = np.unique(assignments.ravel(), return_inverse=True)
        input_cells, synthetic_cells = np.split(
            cell_indices.reshape(assignments.shape), 2
        )
        probes = 16
        while True:
            synthetic_ranks, max_rank = [], 1
            for chunk in chunks(len(vectors), 256):
                probe_ranks = self._turns(vectors[chunk], cells, probes)
                synthetic_ranks.extend(
                    np.take_along_axis(probe_ranks, synthetic_cells[chunk], 1).min(1)
                )
                rows, neighbours = np.nonzero(vectors[chunk] @ vectors.T >= cosine)
                max_rank = (
                    probe_ranks[rows[:, None], input_cells[neighbours]]
                    .min(1)
                    .max(initial=max_rank)
                )
            if (
                needed := int(
                    max(
                        max_rank,
                        np.quantile(synthetic_ranks, recall, method="inverted_cdf"),
                    )
                )
            ) <= probes:
                return needed
            probes *= 2

    def _turns(self, vectors: np.ndarray, cells: np.ndarray, probes: int) -> np.ndarray:
        """Return each vector's 1-based probe rank for each of the sorted ``cells``; ``probes + 1`` if not probed."""
        probed = self.nearest(vectors, probes)
        probe_ranks = np.full((len(vectors), len(cells)), probes + 1)
        indices = np.searchsorted(cells, probed).clip(max=len(cells) - 1)
        rows, columns = np.nonzero(cells[indices] == probed)
        probe_ranks[rows, indices[rows, columns]] = columns + 1
        return probe_ranks


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(values)[:, :k]
    return indices, np.take_along_axis(values, indices, 1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's constant squared-norm term."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm. Centroids are rescaled to equal norm, or the shortest would attract most points."""
    centroids = points[:k].copy()
    mean_norm = np.linalg.norm(points, axis=1).mean()
    for _ in range(_K_MEANS_ITERATIONS):
        sums = 1e-3 * centroids
        for chunk in chunks(len(points), 4096):
            np.add.at(
                sums, _distances(points[chunk], centroids).argmin(1), points[chunk]
            )
        centroids = (
            sums
            * mean_norm
            / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        )
    return centroids
