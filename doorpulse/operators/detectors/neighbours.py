"""Nearest neighbour search by Euclidean distance within each group. Ties are broken by lowest ``row_id``.

A group that fits in one task is searched in that task. Larger groups are partitioned into cells as large as a task
can hold, so that few rows are near a boundary. Each row first searches its own cell, which bounds the distance to its
neighbours, and is then sent only to the other cells within that bound. Only better candidates are returned.
Each task subdivides its cell locally, which needs no shuffle.

The approximate search uses small inner cells, and each row probes only the nearest few within its bound.
The cost per row is therefore almost independent of group size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, materialise, compute_num_partitions
from doorpulse.operators.blocks import (
    LargeGroups,
    TrainingSet,
    max_rows_per_task,
    unpack_members,
    explode_blocks,
    target_block_rows,
)
from doorpulse.operators.detectors.cells import (
    FIRST_SOURCE_SQL,
    IS_DUPLICATE_CELL_SQL,
    CellIndex,
    build_cell_index,
    is_duplicate_cell,
)
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.detectors.nearby import CellSearcher
from doorpulse.operators.detectors.search import (
    Searcher,
    top_k_per_query,
    drop_self_matches,
)
from doorpulse.operators.spread.arrow import to_list_array
from doorpulse.operators.spread.loads import KeyLoads
from doorpulse.operators.spread.tasks import (
    Columns,
    Row,
    concatenate_columns,
    map_cogroups,
    map_collected_groups,
    map_groups,
    map_rows,
    take,
)

N_NEIGHBOURS = 20

# Approximate search: the row count above which rows are split into cells a quarter that size, and cells probed per row.
APPROXIMATE_CELL_ROWS = 2048
APPROXIMATE_PROBES = 12

# Exact search within a task: brute force up to this many rows, and inner cells of this size above that.
_BRUTE_FORCE_MAX_ROWS = 49_152
_INNER_CELL_ROWS = 2048

# Maximum fraction of all rows in one cell. Cells are typically a quarter of that, which keeps parallelism high.
_MAX_CELL_FRACTION = 1 / 4

# Each cell's query load is estimated by sampling one row in this many. The estimate only affects load balancing.
_ROWS_PER_SAMPLED_QUERY = 16

# Each query (``seat``, ``row_id``) has ``count`` candidates, whose ``position`` is an offset across the source's blocks.
# There is one ``neighbour_id`` per distinct position, in ascending order of position.
_SEARCH_RESULT_FIELDS = """
    seat array<int>, row_id array<bigint>, count array<int>,
    position array<int>, neighbour_id array<bigint>, distance array<double>"""
_CANDIDATES_SCHEMA = (
    f"model_id string, block string, source string, {_SEARCH_RESULT_FIELDS}"
)
_LOCATION_FIELDS = (
    "model_id string, cell string, source string, block string, start int"
)
_BOUNDED_QUERIES_SCHEMA = f"""
    {_LOCATION_FIELDS}, found struct<{_SEARCH_RESULT_FIELDS}>,
    members array<struct<row_id: bigint, vector: array<double>, bound: double, probes: double, seat: int>>"""
_NEIGHBOURS_FIELD = "members array<struct<row_id: bigint, neighbour_id: array<bigint>, distance: array<double>>>"
_GRAPH_SCHEMA = f"""
    model_id string, block string, {_NEIGHBOURS_FIELD},
    links array<struct<source: string, positions: array<int>>>, n_neighbours int, slots array<int>"""


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-nearest-neighbour graph over approximately ``n_rows`` rows.

    Each member of ``blocks`` has a ``row_id`` and the arrays ``neighbour_id`` and ``distance``, sorted nearest
    first. A block's ``links`` give the reference block and position of each distinct neighbour.
    Its ``slots``, ``n_neighbours`` per member, index into the concatenated positions of its links.
    """

    blocks: DataFrame
    n_rows: int

    def fetch(
        self, ref_blocks: DataFrame, *fields: str, with_members: bool = True
    ) -> DataFrame:
        """Return the blocks with a ``known`` column holding their neighbours' ``fields``, one entry per slot.

        ``ref_blocks`` must have the same block names and member order as the searched blocks. Values are matched by
        position, so no ids are shuffled with them. ``with_members`` retains each member's ``row_id`` and ``distance``.
        """
        ref_values = ref_blocks.selectExpr(
            "block AS source", *(f"members.{name}" for name in fields)
        )
        links = self.blocks.selectExpr(
            "block", "posexplode(links) AS (no, link)"
        ).select("block", "no", "link.*")
        lookup_sql = ", ".join(
            f"transform(positions, position -> {name}[position]) AS {name}"
            for name in fields
        )
        link_values = self.join(links, ref_values, "source").selectExpr(
            "block", f"struct(no, {lookup_sql}) AS reply"
        )
        neighbour_values = (
            self._spread(link_values, "block")
            .groupBy("block")
            .agg(F.expr("sort_array(collect_list(reply)) AS replies"))
            .selectExpr(
                "block", *(f"flatten(replies.{name}) AS {name}" for name in fields)
            )
            .select("block", F.arrays_zip(*fields).alias("known"))
        )
        members = (
            ["arrays_zip(members.row_id, members.distance) AS members"]
            if with_members
            else []
        )
        return self.join(
            self.blocks.selectExpr(
                "model_id", "block", "n_neighbours", "slots", *members
            ),
            neighbour_values,
            "block",
        )

    def join(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Sort-merge join block tables. Spark underestimates the size of rows with long arrays and might broadcast them."""
        return self._spread(left, key).join(self._spread(right, key).hint("merge"), key)

    def _spread(self, blocks: DataFrame, key: str) -> DataFrame:
        return blocks.repartition(compute_num_partitions(blocks, self.n_rows), key)


def of_neighbours(block: Row) -> Columns:
    """Return each fetched field of a ``NeighbourGraph.fetch`` block as an (n_members, n_neighbours) matrix."""
    return take(block["known"], block["slots"].reshape(-1, block["n_neighbours"]))


def build_exact_searcher(refs: np.ndarray, k: int) -> Searcher | CellSearcher:
    """Build the faster searcher for this row count. Both return identical results."""
    return (
        Searcher(refs, k)
        if len(refs) <= _BRUTE_FORCE_MAX_ROWS
        else CellSearcher(refs, k, _INNER_CELL_ROWS)
    )


def nearest_others(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return nearest neighbour position and distance matrices, one row per vector, excluding self-matches."""
    n = len(vectors)
    result = build_exact_searcher(vectors, N_NEIGHBOURS + 1).search(vectors)
    return drop_self_matches(
        np.arange(n), result.positions.reshape(n, -1), result.distances.reshape(n, -1)
    )


def get_max_cell_rows(df: DataFrame, n_rows: int) -> int:
    """Return the maximum cell size for a search over ``n_rows`` rows."""
    return max_rows_per_task(df, n_rows, _MAX_CELL_FRACTION)


def build_distributed_graph(
    groups: LargeGroups, approximate: bool, failures: FailureTracker
) -> tuple[NeighbourGraph, DataFrame]:
    """Return the large groups' neighbour graph, excluding self-matches, and the reference blocks aligned with it."""
    cells = build_self_search_index(
        groups,
        approximate,
        failures,
        get_max_cell_rows(groups.blocks, groups.census.n_rows),
    )
    search = _Search.of(groups.blocks, N_NEIGHBOURS + 1)
    return (
        _search_remaining_sources(
            cells.blocks, cells, search, failures, skip_self=True
        ),
        cells.blocks,
    )


def build_self_search_index(
    groups: LargeGroups,
    approximate: bool,
    failures: FailureTracker,
    cell_rows: int | None = None,
) -> CellIndex:
    """Partition the groups into cells of ``cell_rows`` (default ``block_rows``), preparing each member as a query."""
    search = _Search.of(groups.blocks, N_NEIGHBOURS + 1)
    probes = APPROXIMATE_PROBES if approximate else math.inf

    def build_query_blocks(chunks: list[Row]) -> Iterator[Row]:
        blocks = search.in_blocks(chunks)
        if is_duplicate_cell(chunks[0]["cell"]):
            # The neighbours of excess duplicates are the first occurrences, at distance 0.
            return (_to_query_block(block, 0.0, probes) for block in blocks)
        return search.at_home(blocks, blocks, probes)

    def pack_sources(sources: GroupedData) -> DataFrame:
        return map_collected_groups(
            sources, failures.guard(build_query_blocks), _BOUNDED_QUERIES_SCHEMA
        )

    return build_cell_index(
        groups.blocks,
        search.k,
        cell_rows or Limits.of(groups.blocks).block_rows,
        failures,
        pack_sources,
    )


def find_nearest_neighbours(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    failures: FailureTracker,
    cell_rows: int | None = None,
) -> tuple[NeighbourGraph, DataFrame]:
    """For blocks of queries, find the ``k`` nearest members of the ``refs`` blocks with the same ``model_id``.

    Also returns the reference blocks as indexed for the search, preserving any additional member fields.
    They are partitioned into cells of ``cell_rows`` (default ``block_rows``).
    """
    search = _Search.of(refs, k)
    schema = f"{_LOCATION_FIELDS}, {refs.select('members').schema.toNullable().toDDL()}"

    def pack_sources(sources: GroupedData) -> DataFrame:
        return map_collected_groups(sources, failures.guard(search.in_blocks), schema)

    cells = build_cell_index(
        refs, k, cell_rows or Limits.of(refs).block_rows, failures, pack_sources
    )
    assigned_queries = materialise(
        cells.gather(queries).withColumn("source", F.expr(FIRST_SOURCE_SQL))
    )
    loads = KeyLoads(assigned_queries, "source", F.size("members"), cells.cell_rows)
    cogrouped = loads.deal(assigned_queries, ["block"]).cogroup(
        loads.copy(_select_reference_blocks(cells))
    )
    queries = materialise(
        map_cogroups(cogrouped, failures.guard(search.at_home), _BOUNDED_QUERIES_SCHEMA)
    )
    cells = replace(cells, n_rows=max(cells.n_rows, loads.total))
    return (
        _search_remaining_sources(queries, cells, search, failures, skip_self=False),
        cells.blocks,
    )


def build_neighbour_table(
    training: TrainingSet, approximate: bool = False
) -> DataFrame:
    """Return one row per training row and neighbour, with a 1-based ``neighbour_no``, ``neighbour_id`` and ``distance``."""

    def search_group(group: Row) -> Iterator[Row]:
        row_ids = group["members"]["row_id"]
        positions, distances = nearest_others(group["members"]["vector"])
        yield {
            **group,
            "members": {
                "row_id": row_ids,
                "neighbour_id": row_ids[positions],
                "distance": distances,
            },
        }

    spark = training.small.sparkSession
    training = training.all_large() if approximate else training
    graph = map_rows(
        training.small.select("model_id", "members"),
        search_group,
        f"model_id string, {_NEIGHBOURS_FIELD}",
    )
    if training.large is not None:
        failures = FailureTracker(spark)
        graph = graph.unionByName(
            build_distributed_graph(training.large, approximate, failures)[
                0
            ].blocks.select(*graph.columns)
        )
        if failure := failures.problems(spark).first():
            raise RuntimeError(
                f"the search of {failure.model_id} failed with {failure.problem}"
            )
    edges = explode_blocks(graph).selectExpr(
        "model_id", "row_id", "posexplode(arrays_zip(neighbour_id, distance))"
    )
    return edges.selectExpr("model_id", "row_id", "pos + 1 AS neighbour_no", "col.*")


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of a search for ``k`` neighbours. A source's block offsets are ``block_size`` apart."""

    k: int
    block_size: int
    unprobed_rows: int
    probed_rows: float

    @classmethod
    def of(cls, df: DataFrame, k: int) -> "_Search":
        unprobed_rows = min(Limits.of(df).block_rows, APPROXIMATE_CELL_ROWS)
        return cls(
            k,
            math.ceil(2 * target_block_rows(df)),
            unprobed_rows,
            target_block_rows(df, unprobed_rows),
        )

    def in_blocks(self, chunks: list[Row]) -> list[Row]:
        """Split a source into blocks of nearby members, which therefore share most of their neighbours."""
        members = unpack_members(chunks)
        source = f"{chunks[0]['share']}:{chunks[0]['cell']}"
        block_positions = _bisect_positions(
            members["vector"], np.arange(len(members["vector"])), self.block_size
        )
        location = {**chunks[0], "source": source}
        return [
            {
                **location,
                "block": f"{i}:{source}",
                "start": i * self.block_size,
                "members": take(members, positions),
            }
            for i, positions in enumerate(block_positions)
        ]

    def at_home(
        self, blocks: list[Row], own_source: list[Row], probes: float = math.inf
    ) -> Iterator[Row]:
        """Search the blocks' own source, storing the results in ``found`` and each ``k``-th distance in ``bound``.

        A member with too few neighbours in its own source is unbounded, and may probe every cell to find enough.
        """
        blocks = [_to_query_block(block, np.inf, probes) for block in blocks]
        if not own_source:
            yield from blocks
            return
        for block, result in zip(blocks, self._look_up(blocks, own_source)):
            bounds = np.where(
                result["count"] == self.k,
                result["distance"][np.cumsum(result["count"]) - 1],
                np.inf,
            )
            yield {
                **_to_query_block(
                    block, bounds, np.where(np.isfinite(bounds), probes, np.inf)
                ),
                "found": result,
            }

    def candidates(self, query_blocks: list[Row], source: list[Row]) -> Iterator[Row]:
        """Yield the candidate neighbours found in a source, keyed by the originating query block."""
        if source:
            results = zip(query_blocks, self._look_up(query_blocks, source))
            yield from (
                {**block, **result} for block, result in results if len(result["seat"])
            )

    def _look_up(self, query_blocks: list[Row], source: list[Row]) -> Iterator[Columns]:
        """Search a source for all queries at once, and yield the ``_SEARCH_RESULT_FIELDS`` for each query block."""
        refs = unpack_members([_add_positions(block) for block in source])
        queries = concatenate_columns([block["members"] for block in query_blocks])
        if (
            np.isfinite(queries["probes"]).any()
            and len(refs["vector"]) > self.unprobed_rows
        ):
            search = partial(
                CellSearcher(refs["vector"], self.k, self.probed_rows).search,
                probes=queries["probes"],
            )
        else:
            search = build_exact_searcher(refs["vector"], self.k).search
        del refs["vector"]
        result = search(queries.pop("vector"), queries["bound"])
        offsets = np.concatenate([[0], np.cumsum(result.counts)])
        for start, end in pairwise(
            np.cumsum([0, *(len(block["members"]["seat"]) for block in query_blocks)])
        ):
            matched = start + np.flatnonzero(result.counts[start:end])
            result_slice = slice(offsets[start], offsets[end])
            positions = refs["position"][result.positions[result_slice]]
            distinct = result.positions[result_slice][
                np.unique(positions, return_index=True)[1]
            ]
            yield {
                "seat": queries["seat"][matched],
                "row_id": queries["row_id"][matched],
                "count": result.counts[matched],
                "position": positions,
                "neighbour_id": refs["row_id"][distinct],
                "distance": result.distances[result_slice],
            }


def _bisect_positions(
    vectors: np.ndarray, positions: np.ndarray, size: int
) -> list[np.ndarray]:
    """Recursively bisect the positions on the highest-variance feature until each subset has at most ``size``."""
    if len(positions) <= size:
        return [np.sort(positions)]
    split_feature = vectors[positions[:: len(positions) // size]].var(axis=0).argmax()
    halves = np.array_split(
        positions[np.argsort(vectors[positions, split_feature], kind="stable")], 2
    )
    return [
        subset for half in halves for subset in _bisect_positions(vectors, half, size)
    ]


def _add_positions(block: Row) -> Row:
    members = block["members"]
    position = block["start"] + np.arange(len(members["row_id"]))
    return {
        "members": {
            "row_id": members["row_id"],
            "vector": members["vector"],
            "position": position,
        }
    }


def _to_query_block(
    block: Row, bounds: np.ndarray | float, probes: np.ndarray | float
) -> Row:
    """Add each member's ``bound``, ``probes`` and ``seat`` (its index in the block, used to route candidates back)."""
    n = len(block["members"]["row_id"])
    query_fields = {
        "bound": np.full(n, bounds, float),
        "probes": np.full(n, probes, float),
        "seat": np.arange(n),
    }
    return {**block, "members": block["members"] | query_fields}


def _select_reference_blocks(cells: CellIndex) -> DataFrame:
    """Select the blocks that can contain neighbours, keeping only the fields a search needs."""
    members = "arrays_zip(members.row_id, members.vector) AS members"
    return cells.blocks.filter(f"NOT {IS_DUPLICATE_CELL_SQL}").selectExpr(
        "model_id", "source", "start", members
    )


def _search_remaining_sources(
    queries: DataFrame,
    cells: CellIndex,
    search: _Search,
    failures: FailureTracker,
    skip_self: bool,
) -> NeighbourGraph:
    """Search the other sources within each query's bound, and merge the results with those from its own source."""
    sampled_queries = queries.withColumn(
        "members",
        F.expr(
            f"slice(members, 1, int(ceil(size(members) / {_ROWS_PER_SAMPLED_QUERY})))"
        ),
    )
    routed_sample, routed_queries = (
        cells.visits(blocks).filter("source != home")
        for blocks in (sampled_queries, queries)
    )
    loads = KeyLoads(
        routed_sample,
        "source",
        _ROWS_PER_SAMPLED_QUERY * F.size("members"),
        cells.cell_rows,
    )
    cogrouped = loads.deal(routed_queries, ["block"]).cogroup(
        loads.copy(_select_reference_blocks(cells))
    )
    local_candidates = queries.filter("found IS NOT NULL").select(
        "model_id", "block", "source", "found.*"
    )
    candidates = map_cogroups(
        cogrouped, failures.guard(search.candidates), _CANDIDATES_SCHEMA
    ).unionByName(local_candidates)
    by_block = candidates.repartition(
        compute_num_partitions(queries, cells.n_rows), "block"
    ).groupBy("model_id", "block")
    merge = failures.guard(
        partial(
            _merge_candidates,
            k=search.k,
            block_size=search.block_size,
            skip_self=skip_self,
        )
    )
    return NeighbourGraph(
        materialise(map_groups(by_block, merge, _GRAPH_SCHEMA)), cells.n_rows
    )


def _merge_candidates(
    key: tuple, answers: pa.Table, k: int, block_size: int, skip_self: bool
) -> Iterator[Row]:
    """Build a graph block from each member's ``k`` nearest candidates across all cells."""
    names = ("seat", "row_id", "count", "position", "neighbour_id", "distance")
    candidates = {name: pc.list_flatten(answers[name]).to_numpy() for name in names}
    counts = candidates.pop("count")
    candidates |= {
        name: np.repeat(candidates[name], counts) for name in ("seat", "row_id")
    }
    candidates["answer"] = np.repeat(
        np.arange(len(answers)), pc.list_value_length(answers["position"]).to_numpy()
    )
    candidates["neighbour_id"] = candidates["neighbour_id"][
        _deduplicate_locations(candidates)[1]
    ]
    id_order = np.argsort(candidates["neighbour_id"])
    query_indices = candidates["seat"].astype(
        np.min_scalar_type(candidates["seat"].max())
    )
    top_k = take(
        candidates,
        id_order[
            top_k_per_query(
                query_indices[id_order], candidates["distance"][id_order], k
            )
        ],
    )

    locations, top_k["slot"] = _deduplicate_locations(top_k)
    row_ids, neighbour_ids, distances, slots = (
        top_k[name].reshape(int(query_indices.max()) + 1, -1)
        for name in ("row_id", "neighbour_id", "distance", "slot")
    )
    if skip_self:
        _, slots = drop_self_matches(row_ids[:, 0], neighbour_ids, slots)
        neighbour_ids, distances = drop_self_matches(
            row_ids[:, 0], neighbour_ids, distances
        )
    yield {
        "model_id": key[0],
        "block": key[1],
        "members": {
            "row_id": row_ids[:, 0],
            "neighbour_id": neighbour_ids,
            "distance": distances,
        },
        "links": _build_links(answers["source"].to_pylist(), locations, block_size),
        "n_neighbours": slots.shape[1],
        "slots": slots.ravel(),
    }


def _deduplicate_locations(candidates: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (``answer``, ``position``) pairs, packed as integers, and each candidate's index into them."""
    return np.unique(
        candidates["answer"] << 32 | candidates["position"], return_inverse=True
    )


def _build_links(sources: list[str], locations: np.ndarray, block_size: int) -> Columns:
    """Return each block that contains a neighbour, with the neighbours' positions in it, in the order of ``locations``."""
    source_idx, position = np.divmod(locations, 1 << 32)
    block_no, position = np.divmod(position, block_size)
    block_keys, counts = np.unique(source_idx << 32 | block_no, return_counts=True)
    block_names = [
        f"{i}:{sources[source_idx]}"
        for source_idx, i in zip(*np.divmod(block_keys, 1 << 32))
    ]
    return {
        "source": block_names,
        "positions": to_list_array(position.astype(np.int32), counts),
    }
