"""Tests for training queries with no SQL equivalent, checked against brute force on the standard tables."""

from collections import Counter

import numpy as np
import pytest

from doorpulse.operators.training import SCORE_STATISTICS
from doorpulse.queries import jobs, training
from doorpulse.schemas import ALGORITHMS
from tests import brute_force
from tests.comparing import index_by_key, collect_rows, run_sql


@pytest.fixture(scope="module")
def history(tables):
    return run_sql(tables, "SELECT * FROM feature_history")


@pytest.fixture(scope="module")
def groups(history):
    return brute_force.build_training_groups(history)


def per_group(result_df, groups, *sort_cols):
    """Yield each group's model ID, rows sorted by ``row_id``, and vectors. Assert that the groups match exactly."""
    actual_groups = dict(
        list(
            result_df.toPandas().sort_values(["row_id", *sort_cols]).groupby("model_id")
        )
    )
    assert actual_groups.keys() == groups.keys()
    for model_id, group in groups.items():
        assert (
            actual_groups[model_id]["row_id"].unique().tolist() == group.index.tolist()
        )
        yield model_id, actual_groups[model_id], group.to_numpy()


def assert_scores_are_min_max_scaled(rows):
    value_range = np.ptp(rows["decision"])
    np.testing.assert_allclose(
        rows["score"],
        (
            (rows["decision"].max() - rows["decision"]) / value_range
            if value_range >= 1e-9
            else 0
        ),
        atol=1e-9,
    )


def compute_lof_statistics(vectors):
    """Return the mean, std, p95 and p99 of a group's LOF scores, scoring its rows as unseen data (novelty mode)."""
    knn_indices, knn_distances = brute_force.nearest_others(vectors)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][knn_indices]).mean(axis=1)
        + 1e-10
    )
    distances = brute_force.distances(vectors, vectors)
    novelty_knn = np.argsort(distances, axis=1, kind="stable")[
        :, : knn_indices.shape[1]
    ]
    reach_dist = np.maximum(
        np.take_along_axis(distances, novelty_knn, axis=1),
        knn_distances[:, -1][novelty_knn],
    ).mean(axis=1)
    factors = density[novelty_knn].mean(axis=1) * (reach_dist + 1e-10)
    scores = (
        (factors - factors.min()) / np.ptp(factors)
        if np.ptp(factors) >= 1e-9
        else 0 * factors
    )
    return [scores.mean(), scores.std(), *np.quantile(scores, [0.95, 0.99])]


def assert_models_match_groups(groups, models):
    expected = {
        (key, algo)
        for key, group in groups.items()
        for algo in ALGORITHMS
        if len(group) > 1 or algo != "lof"
    }
    assert models.keys() == expected
    for (key, algo), model in models.items():
        assert (
            model["n_samples"] == len(groups[key])
            and 0 <= model["score_p95"] <= model["score_p99"] <= 1
        )
        if algo == "lof":
            assert [model[stat] for stat in SCORE_STATISTICS] == pytest.approx(
                compute_lof_statistics(groups[key].to_numpy()), abs=1e-7
            )


def test_isolation_forest_scores_match_fitted_trees(spark, tables, groups):
    trees = index_by_key(
        training.isolation_forest_fit(spark, tables), "model_id", "tree_no"
    )
    assert Counter(model_id for model_id, _ in trees) == dict.fromkeys(groups, 200)
    for model_id, rows, vectors in per_group(
        training.isolation_forest_scores(spark, tables), groups
    ):
        forest, sample_size = [trees[model_id, tree_no] for tree_no in range(200)], min(
            256, len(vectors)
        )
        assert {(tree["sample_size"], tree["size"][0]) for tree in forest} == {
            (sample_size, sample_size)
        }
        path_lengths = np.array(
            [
                np.mean([brute_force.path_length(tree, vector) for tree in forest])
                for vector in vectors[:3]
            ]
        )
        np.testing.assert_allclose(
            rows["anomaly"][:3],
            (
                2 ** (-path_lengths / brute_force.expected_path_length(sample_size))
                if sample_size > 1
                else 0.5
            ),
        )
        np.testing.assert_allclose(
            rows["decision"],
            np.quantile(rows["anomaly"], 0.99) - rows["anomaly"],
            atol=1e-12,
        )
        assert_scores_are_min_max_scaled(rows)


def test_support_vectors_are_optimal_and_reproduce_scores(spark, tables, groups):
    models = index_by_key(training.one_class_svm_fit(spark, tables), "model_id")
    for model_id, rows, vectors in per_group(
        training.one_class_svm_scores(spark, tables), groups
    ):
        model, n, (gamma, kernel) = (
            models[model_id],
            len(vectors),
            brute_force.gaussian_kernel(vectors),
        )
        weights = {entry["row_id"]: entry["alpha"] for entry in model["support"]}
        alpha = np.array([weights.get(row_id, 0.0) for row_id in rows["row_id"]])
        decision = kernel @ alpha - model["rho"]
        assert [model["n_samples"], model["gamma"], alpha.sum()] == pytest.approx(
            [n, gamma, 0.01 * n]
        )
        assert (
            decision[alpha < 1].min() >= -1e-6 * n
            and decision[alpha > 0].max() <= 1e-6 * n
        )
        np.testing.assert_allclose(rows["decision"], decision, atol=1e-8)
        assert_scores_are_min_max_scaled(rows)


def test_approximate_queries_stay_within_error_bounds(spark, tables, groups, limit):
    limit(block_rows=100)
    unified_groups = {
        name: group
        for name, group in groups.items()
        if name.startswith("unified_") and len(group) > 1
    }
    for model_id, rows, vectors in per_group(
        training.approx_unified_neighbours(spark, tables),
        unified_groups,
        "neighbour_no",
    ):
        endpoints = [
            unified_groups[model_id].index.get_indexer(rows[id_col])
            for id_col in ("row_id", "neighbour_id")
        ]
        np.testing.assert_allclose(
            rows["distance"],
            np.linalg.norm(vectors[endpoints[0]] - vectors[endpoints[1]], axis=1),
            atol=1e-9,
        )
        approx = rows["distance"].to_numpy().reshape(len(vectors), -1)
        exact = brute_force.nearest_others(vectors)[1]
        assert (
            approx.shape == exact.shape
            and (np.diff(approx) >= 0).all()
            and (endpoints[0] != endpoints[1]).all()
        )
        assert (approx <= exact[:, -1:] + 1e-9).mean() >= 0.9

    for _, rows, vectors in per_group(
        training.approx_unified_lof(spark, tables), unified_groups
    ):
        exact = brute_force.compute_outlier_factors(vectors)
        assert (abs(rows["outlier_factor"] / exact - 1) <= 0.05).mean() >= 0.95
        assert (
            len(vectors) < 900
            or rows["is_outlier"][exact > np.quantile(exact, 0.99)].mean() >= 0.8
        )


def test_trains_separate_models_per_physical_door(spark, tables, history):
    groups = {}
    for platform in {(row["station"], row["line"]) for row in history}:
        platform_groups = brute_force.build_training_groups(
            [row for row in history if (row["station"], row["line"]) == platform]
        )
        groups |= {
            (*platform, name): group
            for name, group in platform_groups.items()
            if name.startswith("car")
        }
    models = {
        (
            (
                row["station"],
                row["line"],
                "car{car}_door{door}_{operation}".format(**row),
            ),
            row["algorithm"],
        ): row
        for row in collect_rows(training.platform_door_models(spark, tables))
    }
    assert_models_match_groups(groups, models)


def test_weekly_run_trains_on_extracted_features(spark, tables):
    feature_rows = sorted(
        collect_rows(jobs.extract_features_job(spark, tables)),
        key=lambda row: row["filename"],
    )
    groups = brute_force.build_training_groups(
        [{**row, "row_id": row_id} for row_id, row in enumerate(feature_rows)]
    )
    assert_models_match_groups(
        groups,
        index_by_key(jobs.weekly_retrain_run(spark, tables), "model_id", "algorithm"),
    )


def test_morning_run_numbers_alerts_by_severity_then_filename(spark, tables):
    rows = collect_rows(jobs.morning_check_run(spark, tables))
    alerts = sorted(
        (row for row in rows if row["label"] != "normal"),
        key=lambda row: (row["label"], row["filename"]),
    )
    assert [row["alert_no"] for row in alerts] == list(range(1, len(alerts) + 1)) != []
    assert {row["alert_no"] for row in rows if row["label"] == "normal"} == {None}
