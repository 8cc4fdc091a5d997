"""Nearest neighbour search between a block of queries and a block of vectors, pruning early to read few dimensions.

After a random rotation, the distance over the first d of D dimensions, scaled by D / d, estimates the full distance. A
candidate is pruned once that estimate exceeds the k-th best distance by a statistically significant margin (Gao and
Long, "ADSampling", SIGMOD 2023). Vectors are laid out in column blocks (Kuffo et al., "PDX", SIGMOD 2025).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Upper bound on the float32 rounding error in squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
# Above this fraction of active pairs, a dense matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 0.05
_PAIRS_PER_STEP = 8192


@dataclass(frozen=True)
class DimensionScan:
    """Prunes candidates every ``block_columns`` dimensions. A higher ``margin`` prunes later and improves recall."""

    block_columns: int = 16
    margin: float = 2.1

    def survivors(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        candidate_mask: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the query and vector indices of the pairs that may be among a query's ``k`` nearest neighbours.

        Both inputs must be rotated unit vectors. Only pairs in ``candidate_mask`` and within the per-query squared
        distance ``thresholds`` are considered. The third return value is the fraction of the candidate pairs'
        dimensions scanned before pruning.
        """
        n_dims = queries.shape[1]
        active = candidate_mask.copy()
        distances = np.zeros(candidate_mask.shape, np.float32)
        dims_scanned = 0
        for start in range(0, n_dims, self.block_columns):
            end = min(start + self.block_columns, n_dims)
            dims_scanned += np.count_nonzero(active) * (end - start)
            _accumulate_distances(
                distances,
                active,
                *(
                    np.ascontiguousarray(matrix[:, start:end])
                    for matrix in (queries, vectors)
                ),
            )
            if start == 0 or end == n_dims:
                thresholds = np.minimum(
                    thresholds,
                    _top_k_distance_bounds(
                        queries, vectors, np.where(active, distances, np.inf), k
                    ),
                )
            scale = min(end / n_dims * (1 + self.margin / np.sqrt(end)) ** 2, 1)
            active &= (
                distances
                <= (thresholds * scale + _ROUNDING_TOLERANCE).astype(np.float32)[
                    :, None
                ]
            )
        return *np.nonzero(active), dims_scanned / max(
            np.count_nonzero(candidate_mask) * n_dims, 1
        )


def cosine_similarities(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's cosine similarity. Pairs are summed separately, so equal vectors tie exactly in any block."""
    dot_products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        dot_products[chunk] = (
            queries[query_idx[chunk]] * vectors[vector_idx[chunk]]
        ).sum(axis=1)
    return dot_products / (
        np.linalg.norm(queries, axis=1)[query_idx]
        * np.linalg.norm(vectors, axis=1)[vector_idx]
    )


def _accumulate_distances(
    distances: np.ndarray, active: np.ndarray, queries: np.ndarray, vectors: np.ndarray
) -> None:
    if np.count_nonzero(active) > _DENSITY_THRESHOLD * active.size:
        distances += (
            np.square(queries).sum(axis=1)[:, None]
            + np.square(vectors).sum(axis=1)
            - 2 * queries @ vectors.T
        )
    else:
        query_idx, vector_idx = np.nonzero(active)
        distances[query_idx, vector_idx] += np.square(
            queries[query_idx] - vectors[vector_idx]
        ).sum(axis=1)


def _top_k_distance_bounds(
    queries: np.ndarray, vectors: np.ndarray, partial_distances: np.ndarray, k: int
) -> np.ndarray:
    """Bound each query's k-th nearest distance by the largest full distance among its top ``k`` by partial distance."""
    if partial_distances.shape[1] < k:
        return np.full(len(queries), np.inf)
    top_k = np.argpartition(partial_distances, k - 1, axis=1)[:, :k]
    full_distances = np.square(queries[:, None] - vectors[top_k]).sum(axis=2)
    return np.where(
        np.isinf(np.take_along_axis(partial_distances, top_k, axis=1)),
        np.inf,
        full_distances,
    ).max(axis=1)
