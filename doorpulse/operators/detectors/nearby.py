"""Single-task nearest neighbour search for datasets too large for efficient brute force."""

import math

import numpy as np

from doorpulse.operators.detectors.cells import (
    MAX_CENTRES,
    fit_centres,
    find_nearest_centres,
    allocate_probes,
)
from doorpulse.operators.detectors.search import SearchResult, Searcher, top_k_per_query
from doorpulse.operators.spread.tasks import batch_slices

_QUERY_BATCH_SIZE = 16_384


class CellSearcher:
    """A ``Searcher`` that partitions rows into cells of about ``target_cell_rows`` and prunes cells outside the radius."""

    def __init__(self, refs: np.ndarray, k: int, target_cell_rows: float):
        centres = fit_centres(
            refs, min(math.ceil(len(refs) / target_cell_rows), MAX_CENTRES), k
        )
        batches = batch_slices(len(refs), _QUERY_BATCH_SIZE)
        cell_ids = np.concatenate(
            [find_nearest_centres(refs[batch], centres) for batch in batches]
        )
        non_empty_cells, counts = np.unique(cell_ids, return_counts=True)
        self._centres = centres[non_empty_cells]
        self._k = k
        self._positions = np.split(
            np.argsort(cell_ids, kind="stable"), np.cumsum(counts)[:-1]
        )
        self._searchers = [
            Searcher(refs[positions], k) for positions in self._positions
        ]

    def search(
        self,
        queries: np.ndarray,
        radius: np.ndarray | None = None,
        probes: np.ndarray | None = None,
    ) -> SearchResult:
        """Search as in ``Searcher.search``. A finite ``probes`` value limits the number of cells searched for a query."""
        radius, probes = (
            np.full(len(queries), np.inf) if limit is None else limit
            for limit in (radius, probes)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            results = [
                self._rank(queries[s], radius[s], probes[s])
                for s in batch_slices(len(queries), _QUERY_BATCH_SIZE)
            ]
        return SearchResult(*map(np.concatenate, zip(*results)))

    def _rank(
        self, queries: np.ndarray, radius: np.ndarray, probes: np.ndarray
    ) -> SearchResult:
        """Search each query's nearest cell first, because its ``k``-th nearest row bounds the search of other cells."""
        radius, candidates = radius.copy(), []

        def probe_cells(probe_mask: np.ndarray) -> None:
            for searcher, positions, query_mask in zip(
                self._searchers, self._positions, np.ascontiguousarray(probe_mask.T)
            ):
                if len(query_indices := np.flatnonzero(query_mask)):
                    result = searcher.search(
                        queries[query_indices], radius[query_indices]
                    )
                    candidates.append(
                        (
                            np.repeat(query_indices, result.counts),
                            positions[result.positions],
                            result.distances,
                        )
                    )
                    has_k_neighbours = result.counts == self._k
                    radius[query_indices[has_k_neighbours]] = result.distances[
                        np.cumsum(result.counts)[has_k_neighbours] - 1
                    ]

        is_nearest_cell = find_nearest_centres(queries, self._centres)[
            :, None
        ] == np.arange(len(self._centres))
        probe_cells(is_nearest_cell)
        probes = np.where(np.isfinite(radius), probes, np.inf)
        probe_cells(
            (allocate_probes(queries, self._centres, radius, probes) > 0)
            & ~is_nearest_cell
        )

        query_idx, position, distance = map(np.concatenate, zip(*candidates))
        in_radius = np.flatnonzero(~(distance > radius[query_idx]))
        in_radius = in_radius[np.argsort(position[in_radius])]
        top_k = in_radius[
            top_k_per_query(
                query_idx[in_radius].astype(np.uint16), distance[in_radius], self._k
            )
        ]
        return SearchResult(
            np.bincount(query_idx[top_k], minlength=len(queries)),
            position[top_k],
            distance[top_k],
        )
