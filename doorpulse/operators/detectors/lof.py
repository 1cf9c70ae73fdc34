"""Local outlier factor (Breunig et al., 2000): outliers have a lower local density than their neighbours.

The fitted ``outlier_factor`` of a training row excludes the row itself and determines the model's shift.
Its ``decision`` is computed as for a new row with the same vector, which matches the training row at
distance 0, so that scoring the training rows with the stored model gives the same results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.operators.blocks import (
    LargeGroups,
    TrainingSet,
    max_rows_per_task,
    explode_blocks,
)
from doorpulse.operators.detectors.base import (
    DecisionFunction,
    FitResult,
    compute_contamination_shifts,
    fit_blocks,
    fit_by_size,
    fit_gathered,
    make_vector_loader,
)
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.detectors.neighbours import (
    get_max_cell_rows,
    build_exact_searcher,
    build_distributed_graph,
    find_nearest_neighbours,
    nearest_others,
    of_neighbours,
)
from doorpulse.operators.spread.arrow import to_matrix
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.lookup import ModelLookup
from doorpulse.operators.spread.tasks import Columns, Row, map_rows
from doorpulse.settings import Settings

NAME = "lof"
DECISION_FIELDS = (
    "nearest_row_id bigint, mean_reach double, outlier_factor double, decision double"
)
_FIT_FIELDS = "k int, k_distance double, density double, outlier_factor double, shift double, decision double"

# Keeps the density finite for a cluster of duplicate vectors.
MIN_REACH_DISTANCE = 1e-10

_DENSITY_FIELDS = (
    "row_id: bigint, k_distance: double, density: double, reach_as_new: double"
)
_OUTLIER_FACTOR_FIELDS = (
    f"{_DENSITY_FIELDS}, outlier_factor: double, factor_as_new: double"
)


def fit(training: TrainingSet, settings: Settings) -> FitResult:
    """Fit one model per group. Single-row groups have no neighbours and are skipped."""
    fit_group = partial(fit_whole, contamination=settings.contamination)
    fit_gathered_groups = partial(
        fit_gathered, fit=fit_group, algorithm=NAME, fields=_FIT_FIELDS
    )
    return fit_by_size(
        training.all_large() if settings.approximate_lof else training,
        lambda blocks: fit_blocks(
            blocks.filter(F.col("n_samples") > 1), fit_group, NAME, _FIT_FIELDS
        ),
        partial(
            _fit_large,
            contamination=settings.contamination,
            approximate=settings.approximate_lof,
        ),
        None if settings.approximate_lof else fit_gathered_groups,
    )


def _compute_local_densities(
    distances: np.ndarray, neighbour_k_distance: np.ndarray
) -> Columns:
    """Compute each row's local reachability density. Both inputs have shape (n_rows, n_neighbours)."""
    k_distance = distances[:, -1]
    reach_distances = np.maximum(distances, neighbour_k_distance)
    return {
        "k_distance": k_distance,
        "density": 1 / (reach_distances.mean(axis=1) + MIN_REACH_DISTANCE),
        "reach_as_new": _mean_including_self(k_distance, reach_distances)
        + MIN_REACH_DISTANCE,
    }


def _compute_outlier_factors(own: Columns, neighbour_density: np.ndarray) -> Columns:
    """Compute the ratio of each row's mean neighbour density to its own density."""
    return {
        "outlier_factor": neighbour_density.mean(axis=1) / own["density"],
        "factor_as_new": _mean_including_self(own["density"], neighbour_density)
        * own["reach_as_new"],
    }


def _mean_including_self(own: np.ndarray, neighbour_values: np.ndarray) -> np.ndarray:
    """Return the mean over neighbours, replacing the farthest neighbour with the row itself."""
    return (own + neighbour_values[:, :-1].sum(axis=1)) / neighbour_values.shape[1]


def _decisions(
    distances: np.ndarray,
    neighbour_k_distance: np.ndarray,
    neighbour_density: np.ndarray,
    shift: float,
) -> Columns:
    mean_reach = np.maximum(distances, neighbour_k_distance).mean(axis=1)
    outlier_factor = neighbour_density.mean(axis=1) * (mean_reach + MIN_REACH_DISTANCE)
    return {
        "mean_reach": mean_reach,
        "outlier_factor": outlier_factor,
        "decision": -outlier_factor - shift,
    }


def fit_whole(group: Row, contamination: float) -> Row:
    positions, distances = nearest_others(group["members"]["vector"])
    n, k = positions.shape
    members = group["members"] | _compute_local_densities(
        distances, distances[positions, -1]
    )
    members |= _compute_outlier_factors(members, members["density"][positions])
    shift = np.quantile(-members["outlier_factor"], contamination)
    members |= {
        "k": np.full(n, k),
        "shift": np.full(n, shift),
        "decision": -members["factor_as_new"] - shift,
    }
    return {
        "artifact": {"k": k, "shift": shift, "approximate": False, "refs": members},
        "decisions": members,
    }


def _fit_large(
    groups: LargeGroups,
    failures: FailureTracker,
    contamination: float,
    approximate: bool,
) -> FitResult:
    """Run a distributed ``fit_whole`` using two neighbour graph lookups. Each graph block becomes a model part."""

    @failures.guard
    def add_densities(block: Row) -> Iterator[Row]:
        members = block["members"]
        yield {
            **block,
            "members": members
            | _compute_local_densities(
                members["distance"], of_neighbours(block)["k_distance"]
            ),
        }

    @failures.guard
    def add_outlier_factors(block: Row) -> Iterator[Row]:
        neighbour_density = of_neighbours(block)["density"]
        yield {
            **block,
            "k": neighbour_density.shape[1],
            "members": block["own"]
            | _compute_outlier_factors(block["own"], neighbour_density),
        }

    graph, ref_blocks = build_distributed_graph(groups, approximate, failures)
    k_distance_sql = "transform(members, member -> struct(member.row_id, element_at(member.distance, -1) AS k_distance))"
    fetched = graph.fetch(
        graph.blocks.selectExpr("block", f"{k_distance_sql} AS members"), "k_distance"
    )
    densities = materialise(
        map_rows(
            fetched,
            add_densities,
            f"block string, members array<struct<{_DENSITY_FIELDS}>>",
        )
    )
    fetched = graph.join(
        graph.fetch(densities, "density", with_members=False),
        densities.toDF("block", "own"),
        "block",
    )
    schema = f"model_id string, block string, k int, members array<struct<{_OUTLIER_FACTOR_FIELDS}>>"
    factors = materialise(map_rows(fetched, add_outlier_factors, schema))

    shifts = compute_contamination_shifts(
        groups, explode_blocks(factors), "outlier_factor", contamination
    )
    factors = groups.census.join(factors, shifts)
    refs_sql = "arrays_zip(vector, members.k_distance, members.density, members.row_id) AS refs"
    artifacts = graph.join(
        factors, ref_blocks.select("block", "members.vector"), "block"
    ).selectExpr(
        "model_id",
        "hash(block) AS part",
        f"struct(k, shift, {approximate} AS approximate, {refs_sql}) AS artifact",
    )
    decisions = explode_blocks(factors, "k", "shift").selectExpr(
        "*", "-factor_as_new - shift AS decision"
    )
    return FitResult(
        artifacts, decisions, failures.problems(groups.blocks.sparkSession)
    )


def load(parts: list[pa.StructScalar]) -> DecisionFunction:
    """Load a stored model. Ties are broken by order in ``refs``, or by lowest ``row_id`` for multi-part models."""
    refs, k, shift = (
        parts[0]["refs"].values,
        parts[0]["k"].as_py(),
        parts[0]["shift"].as_py(),
    )
    if len(parts) > 1:
        refs = pa.concat_arrays([part["refs"].values for part in parts]).sort(
            by="row_id"
        )
    k_distance = refs.field("k_distance").to_numpy()
    density = refs.field("density").to_numpy()
    searcher = build_exact_searcher(to_matrix(refs.field("vector")), k)

    def score(vectors: np.ndarray) -> dict:
        result = searcher.search(vectors)
        positions = result.positions.reshape(len(vectors), -1)
        distances = result.distances.reshape(len(vectors), -1)
        scores = _decisions(distances, k_distance[positions], density[positions], shift)
        return {"nearest_row_id": refs.field("row_id").take(positions[:, 0]), **scores}

    return score


def decide_in_parts(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """Score the ``queries`` blocks against stored multi-part models, returning one row per block member.

    Members whose model is corrupt are omitted. A model small enough for a single task is searched in that task.
    """
    models = materialise(
        parts.groupBy("model_id").agg(
            F.max("artifact.k").alias("k"),
            F.max("artifact.shift").alias("shift"),
            F.sum(F.size("artifact.refs.density")).alias("n_refs"),
        )
    )
    n_models, n_refs = models.agg(F.count("*"), F.zeroifnull(F.sum("n_refs"))).first()
    max_task_rows = max_rows_per_task(parts, n_refs)
    small_models = models.filter(f"n_refs <= {max_task_rows}")
    large_models = models.filter(f"n_refs > {max_task_rows}")

    def filter_by_models(df: DataFrame, selected_models: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, selected_models, ["model_id"], "n_refs", n_keys=n_models
        ).select(*df.columns)

    def score_local(blocks: DataFrame, model_parts: DataFrame) -> DataFrame:
        lookup = ModelLookup(
            model_parts.select("model_id", "artifact"),
            "model_id",
            share_rows=max_task_rows,
        )
        guarded_loader = FailureTracker(parts.sparkSession).guard_lookup(
            make_vector_loader(load)
        )
        return lookup.apply(
            explode_blocks(blocks), guarded_loader, DECISION_FIELDS, ["vector"]
        ).dropna(subset="decision")

    if large_models.isEmpty():
        return score_local(queries, parts)
    if small_models.isEmpty():
        return _score_distributed(queries, parts, models)
    queries = materialise(queries)
    scored = _score_distributed(
        filter_by_models(queries, large_models),
        filter_by_models(parts, large_models),
        large_models,
    )
    return scored.unionByName(
        score_local(
            filter_by_models(queries, small_models),
            filter_by_models(parts, small_models),
        )
    )


def _score_distributed(
    queries: DataFrame, parts: DataFrame, models: DataFrame
) -> DataFrame:
    failures = FailureTracker(queries.sparkSession)

    @failures.guard
    def score_block(block: Row) -> Iterator[Row]:
        members, k = block["members"], block["k"]
        neighbours = {
            name: values[:, :k] for name, values in of_neighbours(block).items()
        }
        scores = _decisions(
            members["distance"][:, :k],
            neighbours["k_distance"],
            neighbours["density"],
            block["shift"],
        )
        yield {
            **block,
            "members": {
                "row_id": members["row_id"],
                "nearest_row_id": neighbours["row_id"][:, 0],
                **scores,
            },
        }

    n_models, max_k, n_refs = models.agg(
        F.count("*"), F.max("k"), F.sum("n_refs")
    ).first()
    refs_sql = ", ".join(
        f"artifact.refs.{name}"
        for name in ("row_id", "vector", "k_distance", "density")
    )
    refs = parts.selectExpr("model_id", f"arrays_zip({refs_sql}) AS members")
    graph, ref_blocks = find_nearest_neighbours(
        queries, refs, max_k or 1, failures, get_max_cell_rows(parts, n_refs)
    )
    fetched = graph.fetch(ref_blocks, "row_id", "k_distance", "density")
    fetched = skew_aware_join(fetched, models, ["model_id"], "n_refs", n_keys=n_models)
    schema = f"model_id string, members array<struct<row_id bigint, {DECISION_FIELDS}>>"
    scored = materialise(map_rows(fetched, score_block, schema))
    return explode_blocks(
        scored.join(failures.problems(queries.sparkSession), "model_id", "left_anti")
    )
