"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are isolated in fewer random splits.

A forest trains on at most ``N_TREES * SAMPLE_SIZE`` rows regardless of group size. A large group therefore
sends only a random sample pool of that size to the training task, and is then scored in its existing partitions.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.functions.numeric import hash_uniform
from doorpulse.operators.blocks import LargeGroups, TrainingSet, max_rows_per_task
from doorpulse.operators.detectors.base import (
    DecisionFunction,
    FitResult,
    compute_contamination_shifts,
    fit_blocks,
    fit_by_size,
    make_vector_loader,
)
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.spread.arrow import to_list_array, to_struct_array
from doorpulse.operators.spread.lookup import ModelLookup
from doorpulse.operators.spread.tasks import Row, batch_slices
from doorpulse.settings import Settings

NAME = "isolation_forest"
DECISION_FIELDS = "mean_path double, anomaly double, decision double"

N_TREES = 200
SAMPLE_SIZE = 256
SEED = 42

LEAF = -1
NODE_BYTES = 24

# Oversample by 10%, which puts an undersized pool more than 20 standard deviations below the mean.
_POOL_ROWS = 1.1 * N_TREES * SAMPLE_SIZE
_TRAVERSAL_BATCH_SIZE = 64

# Indices are in range by construction, and bounds checks would dominate traversal time.
_gather = partial(np.take, mode="wrap")


def fit(training: TrainingSet, settings: Settings) -> FitResult:
    fit_group = partial(_fit_local, contamination=settings.contamination)
    return fit_by_size(
        training,
        lambda blocks: fit_blocks(blocks, fit_group, NAME, DECISION_FIELDS),
        partial(_fit_large, contamination=settings.contamination),
    )


def _fit_large(
    groups: LargeGroups, failures: FailureTracker, contamination: float
) -> FitResult:
    fitted = fit_blocks(
        _build_sample_pools(groups),
        lambda pool: {"artifact": _build_forest(pool)},
        NAME,
        DECISION_FIELDS,
    )
    (n_nodes,) = fitted.artifacts.selectExpr(
        "zeroifnull(sum(size(flatten(artifact.trees.feature))))"
    ).first()
    max_task_rows = max_rows_per_task(groups.blocks, groups.census.n_rows)
    forest_lookup = ModelLookup(
        fitted.artifacts, "model_id", n_nodes * NODE_BYTES, max_task_rows
    )
    guarded_loader = failures.guard_lookup(make_vector_loader(load))
    scored = materialise(
        forest_lookup.apply(
            groups.vectors(), guarded_loader, DECISION_FIELDS, dropped=["vector"]
        )
    )
    forest_lookup.release()
    shifts = compute_contamination_shifts(groups, scored, "anomaly", contamination)
    shift = F.col("shift")
    return FitResult(
        groups.census.join(fitted.artifacts, shifts).withColumn(
            "artifact", F.col("artifact").withField("shift", shift)
        ),
        groups.census.join(scored, shifts).withColumn(
            "decision", F.col("decision") - shift
        ),
        fitted.problems,
    )


def _build_sample_pools(groups: LargeGroups) -> DataFrame:
    """Return one block of randomly sampled rows per group."""
    sample_fraction = _POOL_ROWS / F.col("n_samples")
    sampled = F.filter(
        "members",
        lambda member: hash_uniform(member["row_id"], F.lit(SEED)) < sample_fraction,
    )
    return groups.blocks.groupBy("model_id", "n_samples").agg(
        F.flatten(F.collect_list(sampled)).alias("members")
    )


def _fit_local(group: Row, contamination: float) -> Row:
    forest = _build_forest(group)
    members = group["members"]
    decisions = _decider(**forest)(members["vector"])
    shift = np.quantile(decisions["decision"], contamination)
    decisions |= {
        "row_id": members["row_id"],
        "decision": decisions["decision"] - shift,
    }
    return {"artifact": {**forest, "shift": shift}, "decisions": decisions}


def _build_forest(group: Row) -> Row:
    rng = np.random.default_rng(SEED)
    samples = _draw_samples(group["members"]["row_id"], group["n_samples"], rng)
    return {
        "sample_size": samples.shape[1],
        "shift": 0.0,
        "trees": _grow_trees(group["members"]["vector"], samples, rng),
    }


def _draw_samples(
    row_ids: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each tree's training sample as row indices into the block.

    Trees sample from the whole group. A shuffled pool is a prefix of a random permutation of the group, so
    mapping each distinct draw to the next pool row gives the same distribution without needing the other rows.
    """
    if n_samples <= SAMPLE_SIZE:
        return np.tile(np.arange(n_samples), (N_TREES, 1))
    draws = np.stack(
        [rng.choice(n_samples, SAMPLE_SIZE, replace=False) for _ in range(N_TREES)]
    )
    if len(row_ids) == n_samples:
        return np.argsort(row_ids)[draws]
    return rng.permutation(np.argsort(row_ids))[
        np.unique(draws, return_inverse=True)[1].reshape(draws.shape)
    ]


def _grow_trees(
    vectors: np.ndarray, samples: np.ndarray, rng: np.random.Generator
) -> pa.StructArray:
    """Grow all trees together, level by level. ``rows`` holds the row indices, grouped by node."""
    rows = samples.ravel()
    tree_ids = np.arange(N_TREES)
    size = np.full(N_TREES, samples.shape[1])
    levels = []
    for _ in range(math.ceil(math.log2(samples.shape[1]))):
        feature, threshold, values = _choose_splits(vectors, rows, size, rng)
        is_split = feature != LEAF
        if not is_split.any():
            break
        levels.append((tree_ids, feature, threshold, size))
        in_split_node = np.repeat(is_split, size)
        child = (
            2 * np.repeat(np.cumsum(is_split) - 1, size)
            + (values > np.repeat(threshold, size))
        )[in_split_node]
        rows = rows[in_split_node][
            np.argsort(child.astype(np.min_scalar_type(child.max())), kind="stable")
        ]
        tree_ids = np.repeat(tree_ids[is_split], 2)
        size = np.bincount(child)
    levels.append((tree_ids, np.full(len(size), LEAF), np.zeros(len(size)), size))

    tree_ids, *columns = map(np.concatenate, zip(*levels))
    tree_order = np.argsort(tree_ids, kind="stable")
    node_counts = np.bincount(tree_ids)
    feature, threshold, size = (column[tree_order] for column in columns)
    # Nodes are stored breadth first, so the children of a tree's j-th split are its nodes 2j - 1 and 2j.
    is_split = feature != LEAF
    split_no = np.cumsum(is_split) - np.repeat(
        np.cumsum(node_counts // 2) - node_counts // 2, node_counts
    )
    nodes = {
        "feature": feature.astype(np.int32),
        "threshold": threshold,
        "low": np.where(is_split, 2 * split_no - 1, LEAF).astype(np.int32),
        "high": np.where(is_split, 2 * split_no, LEAF).astype(np.int32),
        "size": size.astype(np.int32),
    }
    return to_struct_array(
        **{name: to_list_array(column, node_counts) for name, column in nodes.items()}
    )


def _choose_splits(
    vectors: np.ndarray, rows: np.ndarray, size: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and threshold, and each row's value for its node's feature.

    The feature is sampled uniformly from those that are not constant in the node. The first draw usually
    succeeds, so all features are scanned only for the nodes that need resampling.
    """
    starts = np.cumsum(size) - size

    def get_values_and_range(
        feature: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _gather(vectors, rows * vectors.shape[1] + np.repeat(feature, size))
        return (
            values,
            np.minimum.reduceat(values, starts),
            np.maximum.reduceat(values, starts),
        )

    feature = rng.integers(vectors.shape[1], size=len(size))
    values, min_values, max_values = get_values_and_range(feature)
    resample = (min_values == max_values) & (size > 1)
    if resample.any():
        differs = (
            vectors[rows[np.repeat(resample, size)]]
            != vectors[np.repeat(rows[starts[resample]], size[resample])]
        )
        varies = np.logical_or.reduceat(
            differs, np.cumsum(size[resample]) - size[resample]
        )
        feature[resample] = (varies + rng.random(varies.shape)).argmax(axis=1)
        values, min_values, max_values = get_values_and_range(feature)

    is_split = min_values < max_values
    threshold = np.minimum(
        rng.uniform(min_values, max_values), np.nextafter(max_values, min_values)
    )
    return np.where(is_split, feature, LEAF), np.where(is_split, threshold, 0.0), values


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected extra depth from fully splitting a node of ``size`` rows."""
    n = np.maximum(size, 3).astype(float)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, size - 1.0
    )


def load(parts: list[pa.StructScalar]) -> DecisionFunction:
    """Load a stored forest. Its size is bounded, so it always has a single part."""
    forest = parts[0]
    return _decider(
        forest["trees"].values, forest["sample_size"].as_py(), forest["shift"].as_py()
    )


def _decider(trees: pa.StructArray, sample_size: int, shift: float) -> DecisionFunction:
    """Build a decision function, flattening the forest so that a batch of rows traverses all trees at once."""
    feature, threshold, left, right, size = (
        trees.field(name).flatten().to_numpy()
        for name in ("feature", "threshold", "low", "high", "size")
    )
    node_counts = trees.field("feature").value_lengths().to_numpy()
    roots = np.cumsum(node_counts, dtype=np.intp) - node_counts
    is_leaf = feature == LEAF
    children, root_offsets = (
        np.stack([left, right], axis=1),
        np.repeat(roots, node_counts)[:, None],
    )
    # Traversal skips bounds checks, so every child must be a non-root node of its own tree and have one parent.
    in_tree = (children > 0) & (children < np.repeat(node_counts, node_counts)[:, None])
    children = children + root_offsets
    if (
        not (node_counts.all() and in_tree[~is_leaf].all())
        or (np.bincount(children[~is_leaf].ravel()) > 1).any()
    ):
        raise ValueError("a tree is malformed")
    # Leaves point to themselves, so every traversal can run for as many steps as the deepest one needs.
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    feature = np.maximum(feature, 0).astype(np.intp)

    path_lengths, frontier, height = average_path_length(size), roots, 0
    while len(frontier := children[frontier[~is_leaf[frontier]]].ravel()):
        height += 1
        path_lengths[frontier] += height
    expected_path = float(average_path_length(sample_size))

    def traverse(vectors: np.ndarray) -> np.ndarray:
        row_starts = np.arange(len(vectors)) * vectors.shape[1]
        node = np.repeat(roots[:, None], len(vectors), axis=1)
        for _ in range(height):
            goes_right = _gather(
                vectors, _gather(feature, node) + row_starts
            ) > _gather(threshold, node)
            node = _gather(children, node + node + goes_right)
        return _gather(path_lengths, node.T).mean(axis=1)

    def score(vectors: np.ndarray) -> dict[str, np.ndarray]:
        if feature.max() >= vectors.shape[1] or len(threshold) != len(feature):
            raise ValueError("the trees do not suit the features")
        mean_path = np.concatenate(
            [
                traverse(vectors[batch])
                for batch in batch_slices(len(vectors), _TRAVERSAL_BATCH_SIZE)
            ]
        )
        anomaly = (
            np.exp2(-mean_path / expected_path)
            if expected_path
            else np.full(len(vectors), 0.5)
        )
        return {
            "mean_path": mean_path,
            "anomaly": anomaly,
            "decision": -anomaly - shift,
        }

    return score
