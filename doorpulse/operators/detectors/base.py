"""Shared detector utilities: the fit result type and helpers for training groups small enough for one task."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, run_concurrently, materialise
from doorpulse.operators.blocks import LargeGroups, TrainingSet, unpack_members
from doorpulse.operators.detectors.failures import (
    INFRASTRUCTURE_ERRORS,
    FailureTracker,
    format_error,
)
from doorpulse.operators.spread.arrow import to_matrix
from doorpulse.operators.spread.joins import broadcast_if_small
from doorpulse.operators.spread.lookup import Evaluator
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.operators.spread.tasks import (
    Row,
    map_rows,
    map_consecutive_groups,
    batch_slices,
    take,
)
from doorpulse.schemas import ARTIFACT_CONTENT, ARTIFACT_TYPES

# Maps standardised vectors, one per row, to named output arrays, including ``decision``.
DecisionFunction = Callable[[np.ndarray], dict[str, np.ndarray]]


class FitResult(NamedTuple):
    """The result of fitting one detector to many groups.

    artifacts: ``model_id``, ``part`` and the ``artifact`` in model store format.
    decisions: ``model_id``, ``row_id``, the ``decision`` for each training row, and its intermediate values.
        A negative decision indicates an outlier.
    problems: ``model_id`` and a ``problem`` message for fits that failed or did not converge.
        These groups have no artifacts or decisions.
    """

    artifacts: DataFrame
    decisions: DataFrame
    problems: DataFrame


def fit_blocks(
    blocks: DataFrame, fit: Callable[[Row], Row], algorithm: str, fields: str
) -> FitResult:
    """Fit one model per block. ``fit`` returns the ``artifact``, and ``decisions`` with the given ``fields``.

    If a fit raises, the error is recorded in ``problems`` and the other groups are unaffected.
    """
    outcomes = map_rows(
        blocks.drop("scaler"),
        lambda block: [_try_fit(fit, block)],
        _build_outcome_schema(algorithm, fields),
    )
    return _to_fit_result(outcomes)


def fit_gathered(
    groups: LargeGroups, fit: Callable[[Row], Row], algorithm: str, fields: str
) -> FitResult:
    """Like ``fit_blocks``, for groups whose blocks are contiguous in one partition. Models are split into parts."""
    content_field = ARTIFACT_CONTENT[algorithm]
    rows_per_part = Limits.of(groups.blocks).block_rows

    def fit_and_split(blocks: list[Row]) -> Iterator[Row]:
        group = {**blocks[0], "members": unpack_members(blocks)}
        if len(group["members"]["row_id"]) != group["n_samples"]:
            raise ValueError(f"the blocks of {group['model_id']} do not lie together")
        outcome = _try_fit(fit, group)
        if "problem" in outcome:
            yield outcome
            return
        for part, row_slice in enumerate(
            batch_slices(blocks[0]["n_samples"], rows_per_part)
        ):
            part_content = take(outcome["artifact"][content_field], row_slice)
            artifact = (
                {**outcome["artifact"], content_field: part_content}
                if len(part_content["vector"])
                else None
            )
            yield {
                **outcome,
                "part": part,
                "artifact": artifact,
                "decisions": take(outcome["decisions"], row_slice),
            }

    return _to_fit_result(
        map_consecutive_groups(
            groups.blocks.drop("scaler"),
            "model_id",
            fit_and_split,
            _build_outcome_schema(algorithm, fields),
        )
    )


def _try_fit(fit: Callable[[Row], Row], group: Row) -> Row:
    try:
        outcome = fit(group)
    except INFRASTRUCTURE_ERRORS:
        raise
    except Exception as error:
        outcome = {"problem": format_error(error)}
    return {"model_id": group["model_id"], **outcome}


def _build_outcome_schema(algorithm: str, fields: str) -> str:
    return f"""
        model_id string, part int, artifact {ARTIFACT_TYPES[algorithm]},
        decisions array<struct<row_id bigint, {fields}>>, problem string"""


def _to_fit_result(outcomes: DataFrame) -> FitResult:
    materialised = materialise(outcomes)
    return FitResult(
        materialised.filter("artifact IS NOT NULL").select(
            "model_id", "part", "artifact"
        ),
        materialised.filter("problem IS NULL").selectExpr(
            "model_id", "inline(decisions)"
        ),
        materialised.filter("problem IS NOT NULL").select("model_id", "problem"),
    )


def fit_by_size(
    training: TrainingSet,
    fit_small: Callable[[DataFrame], FitResult],
    fit_large: Callable[[LargeGroups, FailureTracker], FitResult],
    fit_medium: Callable[[LargeGroups], FitResult] | None = None,
) -> FitResult:
    """Fit small and large groups concurrently, using a separate strategy for each size.

    If given, ``fit_medium`` handles the large groups that can still be collected into a single task.
    """
    if training.large is None:
        return fit_small(training.small)
    medium, large = training.large.split() if fit_medium else (None, training.large)
    strategies = (
        (fit_small, training.small),
        (fit_medium, medium),
        (partial(_fit_distributed, fit_large), large),
    )
    jobs = (partial(fit, groups) for fit, groups in strategies if groups is not None)
    return reduce(
        _union_fit_results, run_concurrently(training.small.sparkSession, *jobs)
    )


def _fit_distributed(
    fit: Callable[[LargeGroups, FailureTracker], FitResult], groups: LargeGroups
) -> FitResult:
    """Run a distributed fit, dropping the artifacts and decisions of groups that failed in any task."""
    spark = groups.blocks.sparkSession
    failures = FailureTracker(spark)
    result = fit(groups, failures)
    task_errors = failures.problems(spark)
    problems = task_errors.unionByName(
        result.problems.join(task_errors, "model_id", "left_anti")
    )
    failed_models = broadcast_if_small(problems, groups.census.n_groups, 256)
    return FitResult(
        *(df.join(failed_models, "model_id", "left_anti") for df in result[:2]),
        problems,
    )


def _union_fit_results(first: FitResult, second: FitResult) -> FitResult:
    return FitResult(
        *(
            left.unionByName(right.select(*left.columns))
            for left, right in zip(first, second)
        )
    )


def compute_contamination_shifts(
    groups: LargeGroups, df: DataFrame, score_col: str, contamination: float
) -> DataFrame:
    """Compute each group's ``shift`` so that ``-score - shift`` is negative for a ``contamination`` fraction of rows."""
    negated_scores = df.select("model_id", (-F.col(score_col)).alias("normality"))
    quantiles = {"shift": contamination}
    aggregates = {"n_samples": F.count("*")}
    return materialise(
        exact_quantiles(
            negated_scores,
            ["model_id"],
            "normality",
            quantiles,
            aggregates,
            groups.census.largest,
        )
    )


def make_vector_loader(
    load: Callable[[list[pa.StructScalar]], DecisionFunction],
) -> Callable[[pa.Table], Evaluator]:
    """Adapt a detector's ``load`` for a ``ModelLookup`` whose inputs have a ``vector`` and models an ``artifact``."""

    def load_model(model: pa.Table) -> Evaluator:
        decision_fn = load(list(model["artifact"]))
        return lambda batch: decision_fn(to_matrix(batch["vector"]))

    return load_model
