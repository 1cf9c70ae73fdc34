"""One-class support vector machine (Schölkopf et al., 2001) with a Gaussian (RBF) kernel.

Each row gets a weight ``alpha`` in [0, 1]. The weights of a group of n rows sum to contamination × n and
minimise the weighted sum of the kernel over all pairs. The ``pull`` column holds the gradient of this objective:
the weighted kernel sum at the row's vector. The weights are optimal when no row whose weight can decrease has a
larger gradient than a row whose weight can increase (the KKT conditions). ``rho`` is the gradient threshold
between those two sets, and the decision value is the gradient minus ``rho``.

Large groups are solved iteratively. Identical vectors are first deduplicated into one row whose ``capacity``
(the upper bound on its weight) is their count, and the weights are warm-started from the solutions of random
blocks. Each pass selects the rows at the threshold or on the wrong side of it, and re-solves them in working sets
of bounded size. Each subproblem assumes that all sets make the same update (Ma et al., 2015), so the updates can
safely be summed. Gradients are updated incrementally from the weights that changed. Passes continue until the
group converges or stalls; a stall fails its fit.

Only the few rows whose gradient does not exceed that of some support vector are in the active set (shrinking;
Joachims, 1999). The other rows are updated afterwards, and must also pass the convergence check.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import (
    Limits,
    ScratchTable,
    materialise,
    store,
    compute_num_partitions,
)
from doorpulse.functions.numeric import assign_bucket
from doorpulse.operators.blocks import (
    GroupStats,
    LargeGroups,
    TrainingSet,
    explode_blocks,
    target_block_rows,
)
from doorpulse.operators.detectors.base import (
    DecisionFunction,
    FitResult,
    fit_blocks,
    fit_by_size,
    fit_gathered,
    make_vector_loader,
)
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.detectors.kernel import kernel_sums, optimise
from doorpulse.operators.spread.arrow import to_matrix
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.lookup import Evaluator, ModelLookup
from doorpulse.operators.spread.tasks import Columns, Row, map_groups, map_rows, take
from doorpulse.settings import Settings

NAME = "one_class_svm"
DECISION_FIELDS = "decision double"
_FIT_FIELDS = "alpha double, decision double"

# Maximum KKT violation, scaled by the row count: for solving a whole group in one task,
# for solving a block to warm-start a large group, and for a group to count as converged.
_SOLVER_TOLERANCE = 1e-11
_WARM_START_TOLERANCE = 1e-6
CONVERGENCE_TOLERANCE = 2e-7

# A large group has stalled after this many consecutive passes with a relative objective decrease below MIN_GAIN.
MAX_IDLE_PASSES = 5
MIN_GAIN = 1e-13

# Training decision values are rounded to this many decimals. This removes the floating-point noise that matrix
# products introduce between identical vectors, and the solver's residual on rows at the decision boundary.
_DECIMALS = 10

_BYTES_PER_NUMBER = 10
_DIGEST_BYTES = 32

_ROW_KEYS = ["model_id", "row_id"]
_GAMMA_SQL = "1 / greatest(n_varying, 1) AS gamma"
_WARM_START_SCHEMA = """
    model_id string, n_samples bigint, n_varying int,
    members array<struct<row_id: bigint, vector: array<double>, alpha: double>>"""
_WEIGHT_UPDATES_SCHEMA = """
    model_id string, working_set int, gamma double,
    members array<struct<row_id: bigint, vector: array<double>, alpha: double, change: double>>"""


def fit(training: TrainingSet, settings: Settings) -> FitResult:
    """Fit one model per group. A group that does not converge is reported as a problem and gets no model."""
    fit_small = partial(_fit_local, nu=settings.contamination)
    fit_medium = partial(
        _fit_medium,
        nu=settings.contamination,
        start_rows=target_block_rows(training.small),
    )
    return fit_by_size(
        training,
        lambda blocks: fit_blocks(blocks, fit_small, NAME, _FIT_FIELDS),
        partial(_fit_large, nu=settings.contamination),
        partial(fit_gathered, fit=fit_medium, algorithm=NAME, fields=_FIT_FIELDS),
    )


def summarise_fit(fit_result: FitResult) -> DataFrame:
    """Return one row per group with its size, ``gamma``, ``rho``, final ``objective`` and support vector weights."""
    parameters = fit_result.artifacts.groupBy("model_id").agg(
        F.max("artifact.gamma").alias("gamma"), F.max("artifact.rho").alias("rho")
    )
    weight_stats = fit_result.decisions.groupBy("model_id").agg(
        F.count("*").alias("n_samples"),
        F.sum("alpha").alias("mass"),
        F.sum(F.col("alpha") * F.col("decision")).alias("weighted_decisions"),
        F.sort_array(
            F.collect_list(F.when(F.col("alpha") > 0, F.struct("row_id", "alpha")))
        ).alias("support"),
    )
    objective = (
        (F.col("weighted_decisions") + F.col("mass") * F.col("rho")) / 2
    ).alias("objective")
    return weight_stats.join(parameters, "model_id").select(
        "model_id", "n_samples", "gamma", "rho", objective, "support"
    )


def _compute_gamma(n_varying: int) -> float:
    """Return 1 / (n_features * overall variance), which is 1 / ``n_varying`` for standardised features."""
    return 1 / max(n_varying, 1)


def _solve(rows: Columns, nu: float, gamma: float, tolerance: float) -> Columns:
    """Solve for the weights and gradients of ``rows`` alone, putting the initial weight on the largest-norm vectors."""
    vectors = rows["vector"]
    n = rows["capacity"].sum()
    norm_order = np.argsort(-(vectors * vectors).sum(axis=1), kind="stable")
    alpha = np.empty(len(vectors))
    capacity = rows["capacity"][norm_order]
    alpha[norm_order] = np.clip(nu * n - (np.cumsum(capacity) - capacity), 0, capacity)
    gradient = kernel_sums(vectors, vectors[alpha > 0], alpha[alpha > 0], gamma)
    return optimise(
        rows | {"alpha": alpha, "pull": gradient},
        gamma,
        tolerance * n,
        max(tolerance, CONVERGENCE_TOLERANCE) * n,
    )


def _fit_local(group: Row, nu: float) -> Row:
    gamma = _compute_gamma(group["n_varying"])
    members = _solve(
        group["members"] | {"capacity": np.ones(group["n_samples"])},
        nu,
        gamma,
        _SOLVER_TOLERANCE,
    )
    return _build_model(members, gamma)


def _fit_medium(group: Row, nu: float, start_rows: float) -> Row:
    """Fit a group in a single task, using the same warm start and shrinking as for large groups."""
    gamma = _compute_gamma(group["n_varying"])
    n = group["n_samples"]
    vectors = group["members"]["vector"]
    alpha = np.zeros(n)
    gradient = np.zeros(n)
    delta = np.zeros(n)
    n_blocks = math.ceil(n / start_rows)
    members = group["members"] | {
        "capacity": np.ones(n),
        "alpha": alpha,
        "pull": gradient,
    }
    for block in (slice(offset, None, n_blocks) for offset in range(n_blocks)):
        alpha[block] = delta[block] = _solve(
            take(members, block), nu, gamma, _WARM_START_TOLERANCE
        )["alpha"]
    tolerance = CONVERGENCE_TOLERANCE / 4 * n
    while delta.any():
        gradient += kernel_sums(vectors, vectors[delta != 0], delta[delta != 0], gamma)
        max_support_gradient = gradient[alpha > 0].max()
        if max_support_gradient - gradient[alpha < 1].min() <= tolerance:
            return _build_model(members, gamma)
        is_active = gradient <= max_support_gradient
        previous_alpha = alpha.copy()
        alpha[is_active] = optimise(
            take(members, is_active), gamma, tolerance / 25, tolerance / 2
        )["alpha"]
        delta = alpha - previous_alpha
    raise FloatingPointError("not converged: no weight can be moved")


def _build_model(members: Columns, gamma: float) -> Row:
    alpha = members["alpha"]
    gradient = members["pull"]
    rho = (gradient[alpha < 1].min() + gradient[alpha > 0].max()) / 2
    members["decision"] = np.round(gradient - rho, _DECIMALS)
    return {
        "artifact": {"gamma": gamma, "rho": rho, "support": take(members, alpha > 0)},
        "decisions": members,
    }


def _fit_large(groups: LargeGroups, failures: FailureTracker, nu: float) -> FitResult:
    census, (deduplicated, representatives, copies), pass_numbers = (
        groups.census,
        _deduplicate_vectors(groups),
        count(1),
    )
    state = _apply_weight_updates(
        _initialise_weights(groups, representatives, nu, failures),
        deduplicated,
        failures,
    )
    convergence = store(_compute_convergence_state(state.rows, None))
    results = []
    while not (unconverged := _filter_unconverged(convergence, failures)).isEmpty():
        rows = census.join(state.rows.drop("n_samples"), unconverged)
        active_set = ScratchTable(
            rows.filter("pull <= greatest_giver").selectExpr(
                *state.rows.columns, "alpha AS was"
            )
        )
        active_set, stalled = _optimise_active_set(
            active_set, census, pass_numbers, failures
        )
        updated = _apply_weight_updates(
            _get_net_weight_updates(active_set.rows),
            rows.select(*state.rows.columns),
            failures,
        )
        finished = convergence.join(unconverged, "model_id", "left_anti")
        if not finished.isEmpty():
            results.append(_build_fit_result(state.rows, finished, copies, census))
        active_set.remove()
        state.remove()
        state = updated
        convergence = _compute_convergence_state(updated.rows, convergence).join(
            stalled, "model_id", "left"
        )
        convergence = store(
            convergence.withColumn(
                "idle_passes", F.greatest("idle_passes", "stalled")
            ).drop("stalled")
        )
    results.append(_build_fit_result(state.rows, convergence, copies, census))
    state.remove()
    return FitResult(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)))


def _deduplicate_vectors(groups: LargeGroups) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return one row per distinct vector, the subset that may represent duplicates, and that subset's source rows.

    Only those source rows are shuffled in full; for all other rows, only a hash is shuffled.
    """
    rows = groups.vectors("n_samples", "n_varying").withColumn(
        "digest", F.xxhash64("model_id", "vector")
    )
    duplicate_hashes = rows.groupBy("digest").count().filter("count > 1")
    flagged = skew_aware_join(
        rows, duplicate_hashes, ["digest"], "count", "left", row_bytes=_DIGEST_BYTES
    )
    keys = ["model_id", "n_samples", "n_varying", "vector"]
    copies = flagged.filter("count IS NOT NULL")
    representatives = copies.groupBy(*keys).agg(
        F.min("row_id").alias("row_id"), F.count("*").cast("double").alias("capacity")
    )
    representatives = store(
        representatives.repartition(
            compute_num_partitions(groups.blocks, groups.census.n_rows), "row_id"
        )
    )
    deduplicated = (
        flagged.filter("count IS NULL")
        .selectExpr(*keys, "row_id", "1D AS capacity")
        .unionByName(representatives)
    )
    return (
        deduplicated.withColumns({"alpha": F.lit(0.0), "pull": F.lit(0.0)}),
        representatives,
        copies.select(*_ROW_KEYS, "vector"),
    )


def _filter_unconverged(convergence: DataFrame, failures: FailureTracker) -> DataFrame:
    unconverged = convergence.filter(
        f"NOT converged AND idle_passes < {MAX_IDLE_PASSES}"
    )
    return unconverged.join(
        failures.problems(convergence.sparkSession), "model_id", "left_anti"
    )


def _optimise_active_set(
    active_set: ScratchTable,
    census: GroupStats,
    pass_numbers: Iterator[int],
    failures: FailureTracker,
) -> tuple[ScratchTable, DataFrame]:
    """Optimise the active set, returning its updated rows and the ``stalled`` groups with their idle pass counts."""
    convergence = store(_compute_convergence_state(active_set.rows, None))
    while not (unconverged := _filter_unconverged(convergence, failures)).isEmpty():
        rows = census.join(active_set.rows.drop("n_samples"), unconverged)
        updated = _apply_weight_updates(
            _improve(rows, census, next(pass_numbers), failures),
            active_set.rows,
            failures,
        )
        active_set.remove()
        active_set = updated
        convergence = store(_compute_convergence_state(updated.rows, convergence))
    return active_set, convergence.filter("NOT converged").selectExpr(
        "model_id", "idle_passes AS stalled"
    )


def _get_net_weight_updates(active_rows: DataFrame) -> DataFrame:
    """Return the weights that differ from their previous value (``was``), grouped into sets of bounded size."""
    working_set = assign_bucket(
        "n_samples", Limits.of(active_rows).block_rows, "row_id"
    ).alias("working_set")
    members = F.expr(
        "sort_array(collect_list(struct(row_id, vector, alpha, alpha - was AS change))) AS members"
    )
    return (
        active_rows.filter("alpha != was")
        .groupBy("model_id", working_set, F.expr(_GAMMA_SQL))
        .agg(members)
    )


def _build_fit_result(
    rows: DataFrame, convergence: DataFrame, copies: DataFrame, census: GroupStats
) -> FitResult:
    """Build the fit result for the groups in ``convergence``, materialised so it no longer depends on ``rows``."""
    rho = (F.col("least_taker") + F.col("greatest_giver")) / 2
    solved = census.join(
        rows.drop("n_samples"),
        convergence.select("model_id", "n_samples", rho.alias("rho")),
    )
    per_vector = solved.selectExpr(
        *_ROW_KEYS,
        "vector",
        "capacity",
        "alpha / capacity AS alpha",
        f"round(pull - rho, {_DECIMALS}) AS decision",
    )
    per_duplicate = skew_aware_join(
        copies,
        per_vector.filter("capacity > 1").drop("row_id"),
        ["model_id", "vector"],
        "capacity",
    )
    problem = F.format_string(
        "not converged: pulls overlap by %.3e",
        F.col("greatest_giver") - F.col("least_taker"),
    )
    return FitResult(
        materialise(_to_artifact_parts(solved.filter("alpha > 0"), census)),
        store(
            per_vector.filter("capacity = 1")
            .unionByName(per_duplicate)
            .select(*_ROW_KEYS, "alpha", "decision")
        ),
        convergence.filter("NOT converged").select(
            "model_id", problem.alias("problem")
        ),
    )


def _working_set_to_columns(working_set: pa.Table) -> Columns:
    ordered = working_set.sort_by("row_id")
    scalar_columns = {
        name: ordered[name].to_numpy()
        for name in ("row_id", "capacity", "alpha", "pull")
    }
    return scalar_columns | {"vector": to_matrix(ordered["vector"])}


def _emit_weight_updates(
    key: tuple, gamma: float, before: Columns, after: Columns
) -> Iterator[Row]:
    delta = after["alpha"] - before["alpha"]
    if delta.any():
        members = take(after | {"change": delta}, delta != 0)
        yield {
            "model_id": key[0],
            "working_set": key[1],
            "gamma": gamma,
            "members": members,
        }


def _initialise_weights(
    groups: LargeGroups, representatives: DataFrame, nu: float, failures: FailureTracker
) -> DataFrame:
    """Compute warm-start weights by solving each random block as an independent group.

    Blocks are solved without a shuffle. Only support vectors are shuffled, to sum the weights of duplicates
    onto their representative row.
    """

    @failures.guard
    def solve_block(block: Row) -> Iterator[Row]:
        members = block["members"] | {
            "capacity": np.ones(len(block["members"]["row_id"]))
        }
        solved = _solve(
            members, nu, _compute_gamma(block["n_varying"]), _WARM_START_TOLERANCE
        )
        yield {**block, "members": take(solved, solved["alpha"] > 0)}

    keys = ["model_id", "n_samples", "n_varying", "vector"]
    support = explode_blocks(
        map_rows(groups.blocks.drop("scaler"), solve_block, _WARM_START_SCHEMA),
        "n_samples",
        "n_varying",
    )
    # Sum as decimals so that the weights do not depend on row order.
    alpha = F.expr("double(sum(CAST(alpha AS decimal(28, 22)))) AS alpha")
    weights = (
        support.groupBy(*keys)
        .agg(F.min("row_id").alias("own_id"), alpha)
        .join(representatives, keys, "left")
    )
    return _get_net_weight_updates(
        weights.selectExpr(
            *keys, "coalesce(row_id, own_id) AS row_id", "alpha", "0D AS was"
        )
    )


def _improve(
    rows: DataFrame, census: GroupStats, pass_no: int, failures: FailureTracker
) -> DataFrame:
    """Re-solve the rows at the threshold or on the wrong side of it, and return the weight updates."""

    @failures.guard
    def solve_working_set(key: tuple, working_set: pa.Table) -> Iterator[Row]:
        members, (n_varying, n_samples, n_sets) = (
            _working_set_to_columns(working_set),
            key[2:],
        )
        tolerance = CONVERGENCE_TOLERANCE / 4 * n_samples / n_sets
        solved = optimise(
            members | {"pull": members["pull"] / n_sets},
            _compute_gamma(n_varying),
            tolerance / 25,
            tolerance,
        )
        return _emit_weight_updates(key, _compute_gamma(n_varying), members, solved)

    # Any row between the two gradient bounds may need updating, so include them all if they fit in one working set.
    block_rows = Limits.of(rows).block_rows
    candidates = rows.filter("pull BETWEEN least_taker AND greatest_giver")
    is_violator = F.expr(
        "(alpha < capacity AND pull <= divide) OR (alpha > 0 AND pull >= divide)"
    )
    sizes = candidates.groupBy("model_id", "n_samples").agg(
        (F.count("*") <= block_rows).alias("all_fit"),
        F.ceil(F.count_if(is_violator) / block_rows).alias("n_sets"),
    )
    keys = ["model_id", "working_set", "n_varying", "n_samples", "n_sets"]
    working_sets = (
        census.join(candidates.drop("n_samples"), sizes)
        .filter(F.col("all_fit") | is_violator)
        .withColumn("working_set", assign_bucket("n_sets", 1, "row_id", F.lit(pass_no)))
        .select(*keys, "row_id", "vector", "capacity", "alpha", "pull")
    )
    return map_groups(
        working_sets.groupBy(*keys), solve_working_set, _WEIGHT_UPDATES_SCHEMA
    )


def _apply_weight_updates(
    updates: DataFrame, rows: DataFrame, failures: FailureTracker
) -> ScratchTable:
    """Apply the new weights to ``rows`` and incrementally update their gradients.

    If a group's updates are too large for one task, they are applied in batches.
    """

    @failures.guard_lookup
    def load_updates(parts: pa.Table) -> Evaluator:
        changed = pc.list_flatten(
            parts.sort_by("working_set")["members"]
        ).combine_chunks()
        vectors = to_matrix(changed.field("vector"))
        delta = changed.field("change").to_numpy()
        gamma = parts["gamma"][0].as_py()

        def update_rows(rows: pa.Table) -> dict:
            new_alpha = changed.field("alpha").take(
                pc.index_in(rows["row_id"], changed.field("row_id"))
            )
            gradient_delta = kernel_sums(
                to_matrix(rows["vector"]), vectors, delta, gamma
            )
            return {
                "alpha": pc.coalesce(new_alpha, rows["alpha"]),
                "pull": rows["pull"].to_numpy() + gradient_delta,
            }

        return update_rows

    staged_updates = ScratchTable(updates)
    sizes = staged_updates.rows.groupBy("model_id").agg(
        F.expr(f"{_BYTES_PER_NUMBER} * sum(size(flatten(members.vector))) AS bytes"),
        F.count("*").alias("n_sets"),
    )
    total_bytes, max_bytes, max_sets = (
        sizes.agg(F.sum("bytes"), F.max("bytes"), F.max("n_sets")).fillna(0).first()
    )
    n_batches = min(math.ceil(max_bytes / Limits.of(updates).broadcast_bytes), max_sets)
    state = None if n_batches else ScratchTable(rows)
    for batch_idx in range(n_batches):
        parts = staged_updates.rows.filter(
            F.pmod(F.col("working_set") + F.crc32("model_id"), n_batches) == batch_idx
        )
        lookup = ModelLookup(parts, "model_id", total_bytes // n_batches)
        updated = lookup.apply(
            rows, load_updates, "alpha double, pull double", ["alpha", "pull"]
        )
        if state is None:
            state = ScratchTable(updated)
        else:
            state.replace(updated)
        rows = state.rows
        lookup.release()
    staged_updates.remove()
    return state


def _compute_convergence_state(
    rows: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Compute each group's gradient bounds, threshold (``divide``), objective and convergence status.

    ``least_taker`` is the minimum gradient among rows whose weight can increase, and ``greatest_giver``
    is the maximum among rows whose weight can decrease.
    """
    stats = rows.groupBy("model_id", "n_samples").agg(
        F.expr("min(pull) FILTER (WHERE alpha < capacity) AS least_taker"),
        F.expr("max(pull) FILTER (WHERE alpha > 0) AS greatest_giver"),
        # Average as decimals so that working set selection does not depend on row order.
        F.expr(
            "double(avg(try_cast(pull AS decimal(38, 14))) FILTER (WHERE alpha > 0 AND alpha < capacity)) AS free"
        ),
        F.expr("sum(alpha * pull) / 2 AS objective"),
    )
    idle_passes = "0"
    if previous is not None:
        stats = stats.join(
            previous.selectExpr("model_id", "struct(objective, idle_passes) AS last"),
            "model_id",
        )
        idle_passes = f"IF(objective < last.objective * (1 - {MIN_GAIN}), 0, last.idle_passes + 1)"
    return stats.selectExpr(
        *("model_id", "n_samples", "least_taker", "greatest_giver", "objective"),
        "least(greatest(coalesce(free, (least_taker + greatest_giver) / 2), least_taker), greatest_giver) AS divide",
        f"greatest_giver - least_taker <= {CONVERGENCE_TOLERANCE} * n_samples IS TRUE AS converged",
        f"{idle_passes} AS idle_passes",
    )


def _to_artifact_parts(support: DataFrame, census: GroupStats) -> DataFrame:
    """Pack support vectors into model artifact parts of bounded size."""
    sizes = support.groupBy("model_id").agg(F.count("*").alias("n_samples"))
    gamma = F.expr(_GAMMA_SQL)
    support_list = F.collect_list(F.struct("vector", "alpha"))
    part = assign_bucket("n_samples", Limits.of(support).block_rows, "row_id")
    return (
        census.join(support.drop("n_samples"), sizes)
        .groupBy("model_id", part.alias("part"), "n_varying", "rho")
        .agg(F.struct(gamma, "rho", support_list.alias("support")).alias("artifact"))
    )


def load(parts: list[pa.StructScalar]) -> DecisionFunction:
    """Build a decision function from some or all parts of a stored model."""
    support = pa.concat_arrays([part["support"].values for part in parts])
    gamma = parts[0]["gamma"].as_py()
    rho = parts[0]["rho"].as_py()
    vectors = to_matrix(support.field("vector"))
    alpha = support.field("alpha").to_numpy()
    return lambda queries: {
        "decision": kernel_sums(queries, vectors, alpha, gamma) - rho
    }


def decide_in_parts(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute decision values from multi-part models, returning one row per member of the ``queries`` blocks.

    Kernel sums are additive across parts, so models too large to broadcast are applied part by part. The decision
    is null if the model is corrupt.
    """
    guarded_loader = FailureTracker(queries.sparkSession).guard_lookup(
        make_vector_loader(load)
    )
    n_elements = F.expr("zeroifnull(sum(size(flatten(artifact.support.vector))))")
    n_parts, size_bytes = parts.agg(
        F.count("*"), _BYTES_PER_NUMBER * n_elements
    ).first()
    if size_bytes <= Limits.of(parts).broadcast_bytes:
        lookup = ModelLookup(
            parts.select("model_id", "artifact"), "model_id", size_bytes
        )
        return lookup.apply(
            explode_blocks(queries), guarded_loader, DECISION_FIELDS, dropped=["vector"]
        )

    keyed_parts = parts.select(
        "model_id", F.concat_ws("/", "part", "model_id").alias("piece"), "artifact"
    )
    models = keyed_parts.groupBy("model_id").agg(
        F.collect_list("piece").alias("pieces"),
        F.max("artifact.rho").alias("rho"),
        F.count("*").alias("n_parts"),
    )
    with_part_keys = skew_aware_join(
        queries, models, ["model_id"], "n_parts", n_keys=n_parts
    )
    query_part_pairs = explode_blocks(
        with_part_keys.withColumn("piece", F.explode("pieces")), "rho", "piece"
    )
    zero_rho_parts = keyed_parts.withColumn(
        "artifact", F.col("artifact").withField("rho", F.lit(0.0))
    )
    partial_sums = ModelLookup(zero_rho_parts, "piece").apply(
        query_part_pairs, guarded_loader, DECISION_FIELDS, ["vector", "piece"]
    )
    decision = F.when(
        F.count("decision") == F.count("*"), F.sum("decision") - F.max("rho")
    )
    return partial_sums.groupBy(*_ROW_KEYS).agg(decision.alias("decision"))
