"""Partition the vectors of large groups into cells of nearby vectors, each small enough for one task.

Oversized cells are split recursively around k-means centres fitted to a sample of the cell. A cell that cannot be
split because its vectors are nearly identical is salted into several shards (``share``). Each vector is assigned to
its nearest centre, so the hyperplane bisecting two centres gives a lower bound on the distance to any vector in the
other cell. This lets a search prune cells without missing a neighbour.

Vectors are always processed in blocks. Here each block also has a ``cell`` ID and its own ``block`` ID. A ``source``
is the unit that one task searches: a cell or one shard of an oversized cell. It may contain many blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise, store
from doorpulse.functions.numeric import hash_uniform
from doorpulse.operators.blocks import collect_members, target_block_rows
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.detectors.search import flag_excess_duplicates
from doorpulse.operators.spread.arrow import to_matrix
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.loads import KeyLoads
from doorpulse.operators.spread.tasks import Columns, Row, map_groups, map_rows, take

MAX_CENTRES = 256

# Excess duplicates of a vector cannot be split or selected as neighbours, so they go in a separate cell.
_DUPLICATE_CELL_PREFIX = "copies/"
IS_DUPLICATE_CELL_SQL = f"startswith(cell, '{_DUPLICATE_CELL_PREFIX}')"

# ID of a cell's first source. Only oversized cells have more than one.
FIRST_SOURCE_SQL = "concat('0:', cell)"

_SAMPLE_PER_CENTRE = 64
_KMEANS_ITERATIONS = 6

# Pruning checks the hyperplanes between a cell's centre and this many of a vector's nearest centres.
_N_PRUNING_PLANES = 3

# Relative tolerance for squared distances computed by matrix multiplication, well above the worst rounding error.
_DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CellSplit:
    """The child ``centres`` of the ``n_cells`` cells that were split in one iteration."""

    centres: DataFrame
    n_cells: int
    row_bytes: int
    failures: FailureTracker

    def route(
        self,
        blocks: DataFrame,
        assign_cells: Callable[[Row], Iterator[tuple[str, Columns]]],
    ) -> DataFrame:
        """Partition each block of a split cell into chunks. ``assign_cells`` yields each new cell ID and its members."""

        def split_block(block: Row) -> Iterator[Row]:
            if block["centres"] is None:
                yield block
                return
            for cell, members in assign_cells(block):
                if len(members["row_id"]):
                    yield {**block, "cell": cell, "members": members}

        with_centres = skew_aware_join(
            blocks, self.centres, ["cell"], "load", "left", self.n_cells, self.row_bytes
        )
        return map_rows(with_centres, self.failures.guard(split_block), blocks.schema)


@dataclass(frozen=True)
class CellIndex:
    """A spatial index of ``n_rows`` vectors: the ``blocks`` of all cells and the splits that produced them.

    A cell with at most ``cell_rows`` rows is a single source. ``n_crowded`` cells exceed that limit.
    """

    blocks: DataFrame
    n_rows: int
    divisions: tuple[CellSplit, ...]
    cell_rows: int
    n_crowded: int

    def gather(self, blocks: DataFrame) -> DataFrame:
        """Regroup the given blocks so that all members of a block belong to the same cell."""
        blocks = _assign_root_cell(blocks)
        for split in self.divisions or [None]:
            chunks = materialise(
                split.route(blocks, _assign_to_child_cells) if split else blocks
            )
            blocks = _regroup_by_cell(
                chunks, _compute_cell_loads(chunks, Limits.of(chunks).block_rows)
            )
        return blocks

    def visits(self, blocks: DataFrame) -> DataFrame:
        """Route each block's members to every ``source`` they must search. ``home`` is the block's own source."""
        blocks = _assign_root_cell(
            blocks.selectExpr("model_id", "block", "source AS home", "members")
        )
        for split in self.divisions:
            blocks = split.route(blocks, _route_to_candidate_cells)
        if self.n_crowded:
            blocks = blocks.join(
                self.blocks.select("cell", "source").distinct(), "cell"
            )
        else:
            blocks = blocks.withColumn("source", F.expr(FIRST_SOURCE_SQL))
        return blocks.select("model_id", "block", "home", "source", "members")


def build_cell_index(
    blocks: DataFrame,
    k: int,
    max_cell_rows: int,
    failures: FailureTracker,
    build_blocks: Callable[[GroupedData], DataFrame],
) -> CellIndex:
    """Build a cell index for a k-nearest-neighbour search, with at least ``k`` vectors per cell where possible.

    ``build_blocks`` aggregates the chunks, grouped by ``cell`` and ``share``, into each cell's blocks.
    """
    chunks = _assign_root_cell(blocks.select("model_id", "members"))
    loads = _compute_cell_loads(chunks, max_cell_rows)
    splits = []
    previous_skew = math.inf
    while 0 < loads.totals["crowding"] < previous_skew:
        previous_skew = loads.totals["crowding"]
        blocks = _merge_oversized_cell_chunks(chunks, loads) if splits else chunks
        splits.append(_split_cells(chunks, loads, k, max_cell_rows, failures))
        routed = splits[-1].route(
            blocks, partial(_assign_to_child_and_duplicate_cells, k=k)
        )
        chunks = materialise(routed) if len(splits) == 1 else store(routed)
        loads = _compute_cell_loads(chunks, max_cell_rows)
    sources = loads.deal(
        chunks, [F.expr("members[0].row_id")], target_block_rows(chunks, max_cell_rows)
    )
    return CellIndex(
        materialise(build_blocks(sources)),
        loads.total,
        tuple(splits),
        max_cell_rows,
        loads.totals["n_crowded"],
    )


def is_duplicate_cell(cell: str) -> bool:
    return cell.startswith(_DUPLICATE_CELL_PREFIX)


def _assign_root_cell(blocks: DataFrame) -> DataFrame:
    """Assign each block to its model's root cell.

    Child indices are prepended, as in ``3/17//unified_open``, so that no model ID can cause a cell ID collision.
    """
    return blocks.withColumn("cell", F.expr("concat('/', model_id)"))


def _compute_cell_loads(chunks: DataFrame, max_cell_rows: int) -> KeyLoads:
    """Compute cell sizes and skew statistics.

    ``crowding`` decreases whenever an oversized cell is successfully split, and is 0 when none remain.
    """
    is_oversized = f"heavy AND NOT {IS_DUPLICATE_CELL_SQL}"
    total_exprs = [
        f"count_if({is_oversized}) AS n_crowded",
        f"zeroifnull(sum(pow(load, 2)) FILTER (WHERE {is_oversized})) AS crowding",
        "max(width) AS width",
    ]
    cell_aggs = [F.expr("max(size(members[0].vector)) AS width")]
    return KeyLoads(
        chunks,
        "cell",
        F.size("members"),
        max_cell_rows,
        cell_aggs,
        list(map(F.expr, total_exprs)),
    )


def _merge_oversized_cell_chunks(chunks: DataFrame, loads: KeyLoads) -> DataFrame:
    """Merge the chunks of oversized cells before they are split again. Other chunks are not regrouped."""
    with_loads = loads.attach(chunks)
    oversized, within_limit = (
        with_loads.filter(f"load IS {null_check}").select(*chunks.columns)
        for null_check in ("NOT NULL", "NULL")
    )
    return within_limit.unionByName(_regroup_by_cell(oversized, loads).drop("block"))


def _regroup_by_cell(chunks: DataFrame, loads: KeyLoads) -> DataFrame:
    """Merge each cell's chunks into one block, or into several if the cell is oversized."""
    groups = loads.deal(
        chunks, [F.expr("members[0].row_id")], target_block_rows(chunks)
    )
    blocks = groups.agg(F.max("model_id").alias("model_id"), collect_members())
    return blocks.selectExpr(
        "model_id", "cell", "concat(share, ':', cell) AS block", "members"
    )


def _split_cells(
    chunks: DataFrame,
    loads: KeyLoads,
    k: int,
    max_cell_rows: int,
    failures: FailureTracker,
) -> CellSplit:
    """Fit k-means centres to a sample of each oversized cell.

    Cluster sizes are uneven, so the target size is well below the limit to let nearly all cells fit after one split.
    """

    def fit_cell_centres(key: tuple, sample: pa.Table) -> Iterator[Row]:
        _, cell, n_rows, n_centres = key
        vectors = to_matrix(sample.sort_by("ticket")["vector"])
        yield {
            "cell": cell,
            "load": n_rows,
            "centres": _k_means(
                vectors, n_centres, _min_samples_per_centre(vectors, n_rows, k)
            ),
        }

    target_rows = target_block_rows(chunks, max_cell_rows)
    sample = (
        loads.attach(chunks.filter(f"NOT {IS_DUPLICATE_CELL_SQL}"), "inner")
        .withColumn(
            "n_centres", F.expr(f"least(ceil(load / {target_rows}D), {MAX_CENTRES})")
        )
        .selectExpr("model_id", "cell", "load", "n_centres", "inline(members)")
        .withColumn("ticket", hash_uniform("row_id", "cell"))
        .filter(f"ticket * load < n_centres * {_SAMPLE_PER_CENTRE}")
        .groupBy("model_id", "cell", "load", "n_centres")
    )
    centres = map_groups(
        sample,
        failures.guard(fit_cell_centres),
        "cell string, load bigint, centres array<array<double>>",
    )
    row_bytes = MAX_CENTRES * 8 * (loads.totals["width"] + 4)
    return CellSplit(
        materialise(centres), loads.totals["n_crowded"], row_bytes, failures
    )


def fit_centres(vectors: np.ndarray, n_centres: int, k: int) -> np.ndarray:
    """Fit k-means centres to a deterministic sample of in-memory vectors."""
    sample = vectors[
        np.random.default_rng(0).permutation(len(vectors))[
            : n_centres * _SAMPLE_PER_CENTRE
        ]
    ]
    return _k_means(sample, n_centres, _min_samples_per_centre(sample, len(vectors), k))


def _min_samples_per_centre(sample: np.ndarray, n_rows: int, k: int) -> int:
    """Return the number of samples a centre needs for its full cell to hold ``k`` rows with a safety margin."""
    return max(math.ceil(2 * k * len(sample) / n_rows), 3)


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _relative_squared_distances(vectors, centres).argmin(axis=1)


def _relative_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each vector to each centre, minus a per-vector constant."""
    origin = centres.mean(axis=0)
    centres = centres - origin
    return (centres * centres).sum(axis=1) - 2 * (vectors - origin) @ centres.T


def _k_means(sample: np.ndarray, n_centres: int, min_cluster_size: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first distinct vectors. Undersized clusters are dropped."""
    first_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centres = sample[first_indices[:n_centres]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = find_nearest_centres(sample, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.stack(
            [np.bincount(nearest, column, len(centres)) for column in sample.T], axis=1
        )
        second_largest = np.sort(counts)[-2:][0]
        keep_mask = counts >= max(1, min(min_cluster_size, second_largest))
        centres = sums[keep_mask] / counts[keep_mask, None]
    return centres


def _assign_to_child_cells(block: Row) -> Iterator[tuple[str, Columns]]:
    nearest = find_nearest_centres(block["members"]["vector"], block["centres"])
    for child in np.unique(nearest):
        yield f"{child}/{block['cell']}", take(
            block["members"], np.flatnonzero(nearest == child)
        )


def _assign_to_child_and_duplicate_cells(
    block: Row, k: int
) -> Iterator[tuple[str, Columns]]:
    is_excess_duplicate = flag_excess_duplicates(block["members"]["vector"], k)
    yield _DUPLICATE_CELL_PREFIX + block["model_id"], take(
        block["members"], is_excess_duplicate
    )
    yield from _assign_to_child_cells(
        {**block, "members": take(block["members"], ~is_excess_duplicate)}
    )


def _route_to_candidate_cells(block: Row) -> Iterator[tuple[str, Columns]]:
    members = block["members"]
    probes = allocate_probes(
        members["vector"], block["centres"], members["bound"], members["probes"]
    )
    for child, indices in enumerate(
        map(np.flatnonzero, np.ascontiguousarray((probes > 0).T))
    ):
        yield f"{child}/{block['cell']}", take(members, indices) | {
            "probes": probes[indices, child]
        }


def allocate_probes(
    vectors: np.ndarray, centres: np.ndarray, bounds: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return each vector's probe budget for each cell, or 0 where the cell is beyond the vector's distance bound.

    A vector with a finite ``probes`` budget searches only that many of the nearest cells. If those are split further,
    the children of the nearest cell get the full budget, those of the second nearest get half, and so on.
    """
    radius = bounds[:, None]
    sq_distances = _relative_squared_distances(vectors, centres)
    nearest = np.argpartition(
        sq_distances, min(_N_PRUNING_PLANES, len(centres)) - 1, axis=1
    )[:, :_N_PRUNING_PLANES]
    pivots, pivot_indices = np.unique(nearest, return_inverse=True)
    centre_distances = np.linalg.norm(centres[pivots, None] - centres, axis=2)
    error_scale = (
        np.linalg.norm(vectors - centres.mean(axis=0), axis=1, keepdims=True)
        + radius
        + centre_distances.max()
    )
    is_pruned = np.zeros(sq_distances.shape, bool)
    with np.errstate(invalid="ignore"):
        for centre_idx, pivot_idx in zip(
            nearest.T, pivot_indices.reshape(nearest.shape).T
        ):
            # Distance to the bisecting hyperplane = difference in squared distances / (2 * distance between centres).
            pivot_sq_distance = (
                np.take_along_axis(sq_distances, centre_idx[:, None], axis=1)
                + _DOT_PRODUCT_TOLERANCE * error_scale * centre_distances.max()
            )
            is_pruned |= (
                sq_distances
                > pivot_sq_distance + 2 * radius * centre_distances[pivot_idx]
            )
    has_probe_limit = np.isfinite(probes).any()
    ranks = (
        sq_distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        if has_probe_limit
        else 1
    )
    return np.where(is_pruned, 0, np.floor(probes[:, None] / ranks))
