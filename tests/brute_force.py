"""Brute-force reference implementations of the library's computations, for small inputs on one machine."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from doorpulse.schemas import FEATURES


def compute_signal_features(samples: list[list[float]]) -> dict[str, float]:
    """Compute the features of a recording that has no missing values."""
    t, left, right = np.array(samples, dtype=float).T
    x = (left + right) / 2
    abs_diffs = np.abs(np.diff(x))
    values = [
        x.mean(),
        x.std(),
        x.max(),
        x.min(),
        np.ptp(x),
        *np.quantile(x, [0.25, 0.5, 0.75]),
        t[-1] - t[0],
        len(x),
    ]
    values += [
        abs_diffs.mean(),
        abs_diffs.max(),
        x @ x,
        math.sqrt(x @ x / len(x)),
        pd.Series(x).skew(),
        pd.Series(x).kurt(),
    ]
    values += [left.mean(), right.mean(), left.max(), right.max()]
    return {
        name: value if name == "data_points" else float(value)
        for name, value in zip(FEATURES, values)
    }


def compute_recording_features(
    rows: list[list[float | None]],
) -> dict[str, float | None]:
    """Compute the features of a recording that may have missing values."""
    if all(right is None for _, _, right in rows):
        rows = [[t, left, left] for t, left, _ in rows]
    features = compute_signal_features([row for row in rows if None not in row[:2]])
    return {
        name: None if math.isnan(value) else value for name, value in features.items()
    }


def build_training_groups(rows: list[dict]) -> dict[str, pd.DataFrame]:
    """Return the standardised feature vectors of each trainable group, indexed by ascending row_id."""
    rows_by_model = defaultdict(list)
    for row in rows:
        rows_by_model["car{car}_door{door}_{operation}".format(**row)].append(row)
        rows_by_model["unified_{operation}".format(**row)].append(row)
    groups = {}
    for model_id, group in rows_by_model.items():
        values = (
            pd.DataFrame(group)
            .set_index("row_id")
            .sort_index()[list(FEATURES)]
            .astype(float)
        )
        values = values.where(np.isfinite(values))
        if values.isna().all().any() or (
            len(values) < 10 and model_id.startswith("car")
        ):
            continue
        values = values.fillna(values.median())
        values = values.clip(
            values.mean() - 3 * values.std(), values.mean() + 3 * values.std(), axis=1
        )
        std = values.std(ddof=0)
        groups[model_id] = (values - values.mean()) / std.where(std >= 1e-9, np.inf)
    return groups


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(vectors - query, axis=1) for query in queries])


def nearest_others(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance_matrix = distances(vectors, vectors)
    np.fill_diagonal(distance_matrix, np.inf)
    neighbours = np.argsort(distance_matrix, axis=1, kind="stable")[
        :, : min(20, len(vectors) - 1)
    ]
    return neighbours, np.take_along_axis(distance_matrix, neighbours, axis=1)


def compute_outlier_factors(vectors: np.ndarray) -> np.ndarray:
    neighbours, knn_distances = nearest_others(vectors)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][neighbours]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def gaussian_kernel(vectors: np.ndarray) -> tuple[float, np.ndarray]:
    gamma = 1 / (vectors.shape[1] * vectors.var()) if vectors.var() else 1.0
    return gamma, np.exp(-gamma * distances(vectors, vectors) ** 2)


def compute_svm_kernel_sums(vectors: np.ndarray, nu: float) -> np.ndarray:
    """Compute each row's weighted kernel sum at the SVM optimum, using accelerated projected gradient descent."""
    kernel = gaussian_kernel(vectors)[1]
    n = len(vectors)

    def project(weights: np.ndarray) -> np.ndarray:
        low, high = weights.min() - 1, weights.max()
        for _ in range(55):
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if (weights - middle).clip(0, 1).sum() > nu * n
                else (low, middle)
            )
        return (weights - low).clip(0, 1)

    step_size = 1 / np.linalg.eigvalsh(kernel)[-1]
    alpha = lookahead = np.full(n, nu)
    for _ in range(2500):
        next_alpha = project(lookahead - step_size * kernel @ lookahead)
        alpha, lookahead = next_alpha, next_alpha + 0.96 * (next_alpha - alpha)
    return kernel @ alpha


def expected_path_length(size: int) -> float:
    return (
        size - 1.0
        if size <= 2
        else 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
    )


def path_length(tree: dict, vector: np.ndarray) -> float:
    node = depth = 0
    while tree["feature"][node] >= 0:
        node = tree[
            (
                "low"
                if vector[tree["feature"][node]] <= tree["threshold"][node]
                else "high"
            )
        ][node]
        depth += 1
    return depth + expected_path_length(tree["size"][node])


def compute_forest_anomaly_scores(vectors: np.ndarray, n_trees: int) -> np.ndarray:
    """Compute anomaly scores from an isolation forest built recursively with an independent RNG."""
    rng = np.random.default_rng(7)
    sample_size = min(256, len(vectors))
    path_lengths = np.zeros(len(vectors))

    def split_node(sample: np.ndarray, row_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[row_indices] += depth + expected_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            split_node(
                sample[compare(sample[:, feature], threshold)],
                row_indices[compare(vectors[row_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            vectors[rng.choice(len(vectors), sample_size, replace=False)],
            np.arange(len(vectors)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / expected_path_length(sample_size))
