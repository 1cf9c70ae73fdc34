"""Exact k-nearest-neighbour search within a single task. Ties are broken by the lowest index."""

from typing import NamedTuple

import numpy as np

from doorpulse.operators.spread.tasks import batch_slices

# Sized so that each step of the search fits in the CPU cache.
_QUERY_BATCH_SIZE = 512
_PAIRS_PER_TILE = 200_000
_DISTANCE_BATCH_SIZE = 2048
_N_STRIPS = 256

# Above this many candidates per requested neighbour, float32 is too imprecise to separate them; retry in float64.
_SHORTLIST_OVERFLOW_FACTOR = 8


class SearchResult(NamedTuple):
    """Neighbour counts per query, with flat arrays of indices and distances sorted by query, then distance."""

    counts: np.ndarray
    positions: np.ndarray
    distances: np.ndarray


class Searcher:
    """Finds the ``k`` nearest rows of ``vectors`` by exact Euclidean distance.

    A float32 matrix product shortlists candidates, with a margin for rounding error. Their distances
    are then computed directly in float64, so that identical vectors tie exactly. The vectors are
    assigned round-robin to strips, and a strip is scanned only if its nearest row qualifies.
    """

    def __init__(self, vectors: np.ndarray, k: int):
        self._eligible = np.flatnonzero(~flag_excess_duplicates(vectors, k))
        self._stored, self._k = vectors[self._eligible], min(k, len(self._eligible))
        self._origin = self._stored.mean(axis=0)
        centred = self._stored - self._origin
        sq_norms = _squared_norms(centred)
        self._extent = np.sqrt(sq_norms.max())
        n_strips = min(len(sq_norms), max(_N_STRIPS, 4 * k))
        weights = np.pad(
            np.column_stack([-2 * centred, sq_norms]),
            ((0, -len(sq_norms) % n_strips), (0, 0)),
        )
        self._weights = weights.reshape(-1, n_strips, weights.shape[1]).transpose(
            0, 2, 1
        )
        with np.errstate(over="ignore"):
            self._rough_weights = np.ascontiguousarray(self._weights, np.float32)

    def search(
        self, queries: np.ndarray, radius: np.ndarray | None = None
    ) -> SearchResult:
        """Return the nearest neighbours of each query, excluding those beyond its ``radius``."""
        radius = np.full(len(queries), np.inf) if radius is None else radius
        with np.errstate(over="ignore", invalid="ignore"):
            results = [
                self._rank(queries[batch], radius[batch])
                for batch in batch_slices(len(queries), _QUERY_BATCH_SIZE)
            ]
        return SearchResult(*map(np.concatenate, zip(*results)))

    def _rank(self, queries: np.ndarray, radius: np.ndarray) -> SearchResult:
        pairs = self._shortlist(queries, radius, self._rough_weights)
        if len(pairs) > _SHORTLIST_OVERFLOW_FACTOR * self._k * len(queries):
            pairs = self._shortlist(queries, radius, self._weights)
        query_idx, vector_idx = np.divmod(pairs, len(self._stored))
        distances = np.empty(len(pairs))
        for batch in batch_slices(len(pairs), _DISTANCE_BATCH_SIZE):
            diffs = queries.take(query_idx[batch], axis=0) - self._stored.take(
                vector_idx[batch], axis=0
            )
            distances[batch] = np.linalg.norm(diffs, axis=1)
        top_k = top_k_per_query(query_idx.astype(np.uint16), distances, self._k)
        top_k = top_k[~(distances[top_k] > radius[query_idx[top_k]])]
        return SearchResult(
            np.bincount(query_idx[top_k], minlength=len(queries)),
            self._eligible[vector_idx[top_k]],
            distances[top_k],
        )

    def _shortlist(
        self, queries: np.ndarray, radius: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return candidate pairs as sorted flat indices into the (n_queries, n_vectors) matrix.

        A pair's score is its squared distance minus a per-query constant.
        """
        n_layers, n_terms, n_strips = weights.shape
        centred = queries - self._origin
        dtype_info = np.finfo(weights.dtype)
        n_vectors = len(self._stored)
        sq_norms = _squared_norms(centred)
        magnitude = (2 * np.sqrt(sq_norms) + self._extent) * self._extent
        margin = (
            2
            * (n_terms + 2)
            * (
                dtype_info.eps * magnitude
                + np.finfo(float).eps * sq_norms
                + dtype_info.tiny
            )
        )
        margin[~(magnitude + sq_norms < dtype_info.max / 4)] = np.inf
        cutoffs = (radius**2 - sq_norms + margin).astype(weights.dtype)
        augmented_queries = np.column_stack([centred, np.ones(len(queries))]).astype(
            weights.dtype
        )

        pairs = []
        for tile in batch_slices(
            len(queries), min(max(_PAIRS_PER_TILE // n_vectors, 16), 128)
        ):
            scores = augmented_queries[tile] @ weights
            cutoff = cutoffs[tile]
            scores[-1, :, n_vectors - (n_layers - 1) * n_strips :] = np.inf
            strip_minima = scores.min(axis=0)
            # The k-th smallest strip minimum is a cheap, tight upper bound on the k-th smallest score overall.
            if np.count_nonzero(strip_minima <= cutoff[:, None]) > self._k * len(
                cutoff
            ):
                cutoff = np.minimum(
                    cutoff, np.sort(strip_minima)[:, self._k - 1] + margin[tile]
                ).astype(weights.dtype)
            hits = np.flatnonzero(~(strip_minima > cutoff[:, None]))
            query_idx, strip_idx = np.divmod(hits, n_strips)
            is_candidate = ~(
                scores.reshape(n_layers, -1).take(hits, axis=1) > cutoff[query_idx]
            )
            layer_idx, hit_idx = np.divmod(
                np.flatnonzero(is_candidate), max(len(hits), 1)
            )
            vector_idx = layer_idx * n_strips + strip_idx[hit_idx]
            pairs.append(
                ((tile.start + query_idx[hit_idx]) * n_vectors + vector_idx)[
                    vector_idx < n_vectors
                ]
            )
        return np.sort(np.concatenate(pairs))


def top_k_per_query(query_idx: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, stably sorted by query, then distance."""
    order = np.lexsort((distances, query_idx))
    counts = np.bincount(query_idx)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]


def flag_excess_duplicates(vectors: np.ndarray, k: int) -> np.ndarray:
    """Flag vectors with at least ``k`` earlier duplicates. Tie-breaking always excludes them from the top ``k``."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(as_bytes, kind="stable")
    is_excess = np.zeros(len(order), bool)
    is_excess[order[k:]] = as_bytes[order[k:]] == as_bytes[order[:-k]]
    return is_excess


def drop_self_matches(
    query_ids: np.ndarray, neighbours: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop each query from its own neighbours, or drop the last neighbour if duplicates displaced the self-match."""
    keep_mask = neighbours != query_ids[:, None]
    keep_mask[keep_mask.all(axis=1), -1] = False
    shape = len(query_ids), neighbours.shape[1] - 1
    return neighbours[keep_mask].reshape(shape), distances[keep_mask].reshape(shape)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
