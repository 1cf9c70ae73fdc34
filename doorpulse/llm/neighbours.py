"""Exact k-nearest-neighbour search by Euclidean distance, as a block matrix join on int8-quantised vectors.

Each block of queries is broadcast, and every task multiplies it with its candidates, tile by tile. The quantised
distance differs from the true distance by at most the sum of the two quantisation errors, so most pairs can be pruned.
The rest are rescored from the original vectors and merged into one heap per query. The bounds always hold, so recall
is 1. Candidates are never shuffled; the cost is O(queries * candidates).

Rows with a null id, or a vector that is null, empty, all zeros or not entirely finite, are ignored. Only vectors of the
same dimension are compared. Candidates are not deduplicated; queries are deduplicated by id, keeping the minimum
vector.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, store
from doorpulse.operators.spread.arrow import to_matrix, positions_by_key
from doorpulse.operators.spread.ranking import top_n_per_group
from doorpulse.operators.spread.tasks import batch_slices
from doorpulse.sources.tables import empty_table

_QUANTISATION_LEVELS = 127
_MAX_BATCH_ELEMENTS = 1 << 20
# Each task emits its own top k for every query, so fewer, larger tasks produce less output.
_TASKS_PER_CORE = 4
_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class Tile:
    """A batch of vectors with their int8 ``codes``.

    ``norms`` holds the norms of the dequantised vectors (``scales * codes``), and ``errors`` bounds their error.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        scales = np.abs(vectors).max(axis=1) / _QUANTISATION_LEVELS
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms = np.linalg.norm(dequantised, axis=1)
        # The last term allows for floating-point rounding in the quantised distance.
        return cls(
            ids,
            vectors,
            codes,
            scales,
            norms,
            np.linalg.norm(vectors - dequantised, axis=1) + 1e-6 * norms,
        )


def compute_distance_bounds(
    queries: Tile, candidates: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every query-candidate distance, using only the quantised vectors."""
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    sq_dists = dot_products * np.outer(-2 * queries.scales, candidates.scales)
    sq_dists += np.add.outer(queries.norms**2, candidates.norms**2)
    distances = np.sqrt(np.maximum(sq_dists, 0, out=sq_dists))
    margin = np.add.outer(queries.errors, candidates.errors)
    return distances - margin, distances + margin


class _Search:
    """Tracks a task's ``k`` nearest candidates for each query in a tile, using one max-heap per query."""

    def __init__(self, queries: Tile, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.reach = np.full(len(queries.ids), np.inf)

    def meet(self, candidates: Tile) -> None:
        lower, upper = compute_distance_bounds(self.queries, candidates)
        is_not_self = self.queries.ids[:, None] != candidates.ids
        radius = self.reach
        if np.isinf(radius).any() and len(candidates.ids) >= self.k:
            radius = np.minimum(
                radius,
                np.partition(np.where(is_not_self, upper, np.inf), self.k - 1)[
                    :, self.k - 1
                ],
            )
        query_idx, candidate_idx = np.nonzero((lower <= radius[:, None]) & is_not_self)
        for chunk in batch_slices(
            len(query_idx), max(_MAX_BATCH_ELEMENTS // candidates.vectors.shape[1], 1)
        ):
            diffs = (
                self.queries.vectors[query_idx[chunk]]
                - candidates.vectors[candidate_idx[chunk]]
            )
            self._merge(
                query_idx[chunk],
                candidates.ids[candidate_idx[chunk]],
                np.sqrt((diffs * diffs).sum(axis=1)),
            )

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        order = np.lexsort((ids, distances, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self.k
        ]
        for row, vec_id, distance in zip(
            query_idx[top_k].tolist(), ids[top_k].tolist(), distances[top_k].tolist()
        ):
            heap = self.heaps[row]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
                heap, (-distance, -vec_id)
            )
            if len(heap) == self.k:
                self.reach[row] = -heap[0][0]

    def pairs(self) -> pa.RecordBatch:
        entries = [entry for heap in self.heaps for entry in heap]
        query_ids = np.repeat(self.queries.ids, [len(heap) for heap in self.heaps])
        return pa.record_batch(
            [
                query_ids,
                [-entry[1] for entry in entries],
                [-entry[0] for entry in entries],
            ],
            _PAIRS_SCHEMA,
        )


def find_nearest_neighbours(
    queries_df: DataFrame, candidates_df: DataFrame, k: int = 10, tile_rows: int = 512
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties are broken by the smaller id, and candidates with the
    query's own id are excluded.
    """
    spark = queries_df.sparkSession
    limits = Limits.of(queries_df)
    queries_df = store(
        _filter_valid_embeddings(queries_df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates_df = _filter_valid_embeddings(candidates_df).coalesce(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    n_queries, max_dim = queries_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    block_rows = max(
        min(2 * limits.block_rows, limits.broadcast_bytes // (8 * (max_dim or 1))), 1
    )

    result_dfs = [
        empty_table(spark, "query_id long, rank int, vec_id long, distance double")
    ]
    pending_df = queries_df
    for _ in range(0, n_queries, block_rows):
        query_block = spark.sparkContext.broadcast(
            pending_df.orderBy("vec_id").limit(block_rows).toArrow()
        )
        top_k_df = top_n_per_group(
            _search_candidates(candidates_df, query_block, k, tile_rows),
            ["query_id"],
            ["distance", "vec_id"],
            k,
        )
        result_dfs.append(
            store(
                top_k_df.select(
                    "query_id", F.col("place").alias("rank"), "vec_id", "distance"
                )
            )
        )
        pending_df = queries_df.filter(
            F.col("vec_id") > query_block.value["vec_id"][-1].as_py()
        )
        query_block.destroy()
    return reduce(DataFrame.union, result_dfs)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    is_valid = (
        (max_abs > 0) & (max_abs < float("inf")) & F.forall(embedding, F.isnotnull)
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), embedding
    )


def _search_candidates(
    candidates_df: DataFrame, query_block: Broadcast, k: int, tile_rows: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (queries,) = query_block.value.combine_chunks().to_batches()
        searches = [
            _Search(Tile.of(*rows), k)
            for rows in _iter_tiles_by_dimension(queries, tile_rows)
        ]
        for batch in batches:
            for ids, vectors in _iter_tiles_by_dimension(batch, tile_rows):
                selected_rows = _limit_duplicate_vectors(ids, vectors, k + 1)
                tile = Tile.of(ids[selected_rows], vectors[selected_rows])
                for search in searches:
                    if search.queries.vectors.shape[1] == vectors.shape[1]:
                        search.meet(tile)
        yield from (search.pairs() for search in searches)

    return candidates_df.mapInArrow(
        search_partition, "query_id long, vec_id long, distance double"
    )


def _iter_tiles_by_dimension(
    batch: pa.RecordBatch, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, rows in positions_by_key(batch["embedding"].value_lengths()):
        for chunk in batch_slices(len(rows), tile_rows):
            tile = batch.take(rows[chunk])
            yield tile["vec_id"].to_numpy(), to_matrix(tile["embedding"]).astype(
                np.float64
            )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_ids: int
) -> list[int]:
    """Return the row indices of the ``max_ids`` smallest ids for each distinct vector.

    The remaining duplicates always lose the tie-break, so their distances are not needed.
    """
    ids_by_vector: dict[bytes, set[int]] = {}
    selected_rows = []
    for row in np.argsort(ids).tolist():
        selected_ids = ids_by_vector.setdefault(vectors[row].tobytes(), set())
        if len(selected_ids) < max_ids:
            selected_ids.add(ids[row])
            selected_rows.append(row)
    return selected_rows
