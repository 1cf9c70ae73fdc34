"""Test the detectors against brute-force references, on single-task groups and on groups split into blocks."""

import math
import random
import time
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorpulse.operators.blocks import (
    MEMBERS_SCHEMA,
    GroupStats,
    LargeGroups,
    explode_blocks,
)
from doorpulse.operators.deciders import DetectorScorer, build_feature_array
from doorpulse.operators.detectors import cells, forest, lof, neighbours, svm
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.groups import get_fit_status, explode_model_groups
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.training import Training, train
from doorpulse.schemas import ALGORITHMS, FEATURES
from doorpulse.settings import Settings
from doorpulse.sources.models import ModelStore
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, index_by_key, collect_rows

HISTORY = made_up.make_edge_case_history()
GROUPS = brute_force.build_training_groups(HISTORY)


def make_training_set(spark, rows):
    return Scaling(explode_model_groups(made_up.features(spark, rows))).training_set()


@pytest.fixture(params=["whole groups", "groups in blocks"])
def training_set(request, spark, limit):
    if request.param == "groups in blocks":
        limit(block_rows=200, sort_values=100)
    return make_training_set(spark, HISTORY)


@cache
def plain_anomalies(model_id):
    return brute_force.compute_forest_anomaly_scores(GROUPS[model_id].to_numpy(), 600)


@cache
def plain_pulls(model_id):
    return brute_force.compute_svm_kernel_sums(GROUPS[model_id].to_numpy(), 0.01)


def get_group_column(rows, model_id, column):
    return np.array(
        [rows[model_id, row_id][column] for row_id in GROUPS[model_id].index]
    )


def test_vectors_match_brute_force_and_ignore_row_order(spark, training_set):
    vectors = index_by_key(training_set.vectors(), "model_id", "row_id")

    assert len(vectors) == sum(map(len, GROUPS.values()))
    for model_id, expected in GROUPS.items():
        np.testing.assert_allclose(
            get_group_column(vectors, model_id, "vector"), expected, atol=1e-9
        )
    shuffled = make_training_set(spark, random.Random(0).sample(HISTORY, len(HISTORY)))
    assert index_by_key(shuffled.vectors(), "model_id", "row_id") == vectors


def test_neighbours_match_brute_force(training_set):
    expected = []
    for model_id, group in GROUPS.items():
        for row_id, positions, distances in zip(
            group.index, *brute_force.nearest_others(group.to_numpy())
        ):
            nearest = zip(group.index[positions], distances.tolist())
            expected += [
                {
                    "model_id": model_id,
                    "row_id": row_id,
                    "neighbour_no": rank,
                    "neighbour_id": neighbour_id,
                    "distance": distance,
                }
                for rank, (neighbour_id, distance) in enumerate(nearest, 1)
            ]
    assert_same_rows(
        neighbours.build_neighbour_table(training_set),
        expected,
        ["model_id", "row_id", "neighbour_no"],
    )


def in_blocks(spark, vectors):
    members = [
        {"row_id": i, "vector": vector} for i, vector in enumerate(vectors.tolist())
    ]
    rows = [{"model_id": "m", "members": members[start::20]} for start in range(20)]
    return made_up.table(spark, rows, f"model_id string, {MEMBERS_SCHEMA}")


def test_distance_ties_break_by_lowest_id_across_cells(spark, limit):
    limit(block_rows=40)
    grid = (
        np.random.default_rng(0)
        .permutation([[x, y] for x in range(25) for y in range(25)])
        .astype(float)
    )
    queries = np.vstack([grid[:100], [[1e6, -1e6], [12.5, 12.5]]])

    graph, cell_blocks = neighbours.find_nearest_neighbours(
        in_blocks(spark, queries), in_blocks(spark, grid), 7, FailureTracker(spark)
    )
    actual = index_by_key(explode_blocks(graph.blocks), "row_id")
    expected = np.argsort(brute_force.distances(queries, grid), axis=1, kind="stable")[
        :, :7
    ]
    assert [actual[i]["neighbour_id"] for i in range(len(queries))] == expected.tolist()
    assert (
        explode_blocks(cell_blocks, "cell")
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_finds_neighbours_for_query_in_empty_cell(spark, limit, monkeypatch):
    limit(block_rows=40)
    monkeypatch.setattr(
        cells, "_k_means", lambda *_: np.array([[10.0], [50.0], [1000.0]])
    )
    reference_blocks = in_blocks(spark, np.arange(60.0)[:, None])

    graph, _ = neighbours.find_nearest_neighbours(
        in_blocks(spark, np.full((20, 1), 990.0)),
        reference_blocks,
        3,
        FailureTracker(spark),
    )
    assert [
        row["neighbour_id"] for row in collect_rows(explode_blocks(graph.blocks))
    ] == [[59, 58, 57]] * 20


def test_unsplittable_cell_is_searched_block_by_block(spark, limit, monkeypatch):
    limit(block_rows=60)
    monkeypatch.setattr(cells, "_k_means", lambda sample, *_: sample[:1])
    vectors = np.random.default_rng(0).normal(size=(200, 3))

    graph, cell_blocks = neighbours.find_nearest_neighbours(
        in_blocks(spark, vectors[:40]),
        in_blocks(spark, vectors),
        5,
        FailureTracker(spark),
    )
    actual = index_by_key(explode_blocks(graph.blocks), "row_id")
    expected = np.argsort(brute_force.distances(vectors[:40], vectors), axis=1)[:, :5]
    assert [actual[i]["neighbour_id"] for i in range(40)] == expected.tolist()
    assert (
        cell_blocks.select("cell").distinct().count() == 1 and cell_blocks.count() > 3
    )


def test_approximate_search_probes_fixed_number_of_cells(spark, limit):
    limit(block_rows=400)
    vectors = np.random.default_rng(0).normal(size=(8000, 20))
    groups = LargeGroups(
        in_blocks(spark, vectors), GroupStats(1, len(vectors), len(vectors))
    )

    def count_probes_per_row(approximate):
        index = neighbours.build_self_search_index(
            groups, approximate, FailureTracker(spark)
        )
        return index.visits(index.blocks).agg(F.sum(F.size("members"))).first()[
            0
        ] / len(vectors)

    assert (
        count_probes_per_row(True)
        < 1.3 * neighbours.APPROXIMATE_PROBES
        < count_probes_per_row(False) / 3
    )


def test_approximate_search_has_high_recall(spark, limit):
    limit(block_rows=400)
    rows = made_up.make_feature_rows(3000)
    vectors = brute_force.build_training_groups(rows)["unified_open"].to_numpy()
    settings = Settings(levels=("unified",), algorithms=("lof",), approximate_lof=True)
    training = train(made_up.features(spark, rows), settings)

    actual = neighbours.build_neighbour_table(
        training.rows, approximate=True
    ).toPandas()
    true_distances = np.linalg.norm(
        vectors[actual["row_id"]] - vectors[actual["neighbour_id"]], axis=1
    )
    np.testing.assert_allclose(actual["distance"], true_distances, atol=1e-9)
    assert (
        len(actual.drop_duplicates(["row_id", "neighbour_id"])) == 20 * 3000
        and true_distances.min() > 0
    )
    assert (
        true_distances
        <= brute_force.nearest_others(vectors)[1][actual["row_id"], -1] + 1e-9
    ).mean() > 0.95

    flagged = (
        training.outliers("lof", "outlier_factor").toPandas().sort_values("row_id")
    )
    exact_factors = brute_force.compute_outlier_factors(vectors)
    assert (abs(flagged["outlier_factor"] / exact_factors - 1) < 0.05).mean() > 0.98
    assert (
        flagged["is_outlier"][exact_factors > np.quantile(exact_factors, 0.99)].mean()
        >= 0.9
    )
    assert (
        training.models()
        .where("lof IS NOT NULL")
        .agg(F.bool_and("lof.approximate"))
        .first()[0]
    )


def test_outlier_factors_match_brute_force(training_set):
    decisions = index_by_key(
        lof.fit(training_set, Settings()).decisions, "model_id", "row_id"
    )

    assert {model_id for model_id, _ in decisions} == {
        name for name, group in GROUPS.items() if len(group) > 1
    }
    for model_id in {model_id for model_id, _ in decisions}:
        expected = brute_force.compute_outlier_factors(GROUPS[model_id].to_numpy())
        np.testing.assert_allclose(
            get_group_column(decisions, model_id, "outlier_factor"), expected, rtol=1e-9
        )
        np.testing.assert_allclose(
            get_group_column(decisions, model_id, "shift"),
            np.quantile(-expected, 0.01),
            rtol=1e-9,
        )


def check_subtree(tree, node, remaining_depth, samples):
    """Recursively validate a subtree against its training samples, or only their counts if ``samples`` is None."""
    feature, low, high, size = (
        tree[name][node] for name in ("feature", "low", "high", "size")
    )
    if samples is not None:
        assert size == len(samples)
        assert (feature == -1) == (
            remaining_depth == 0 or not np.ptp(samples, axis=0).any()
        )
    if feature == -1:
        assert (low, high) == (-1, -1) and size > 0
        return
    assert remaining_depth > 0 and tree["size"][low] + tree["size"][high] == size
    low_mask = (
        None if samples is None else samples[:, feature] <= tree["threshold"][node]
    )
    check_subtree(
        tree, low, remaining_depth - 1, None if samples is None else samples[low_mask]
    )
    check_subtree(
        tree, high, remaining_depth - 1, None if samples is None else samples[~low_mask]
    )


def test_forests_are_well_formed_and_match_reference_scores(spark, training_set):
    fitted = forest.fit(training_set, Settings())
    forests = index_by_key(fitted.artifacts, "model_id")
    decisions = index_by_key(fitted.decisions, "model_id", "row_id")

    assert forests.keys() == GROUPS.keys()
    for model_id, group in GROUPS.items():
        vectors, trees, sample_size = (
            group.to_numpy(),
            forests[model_id]["artifact"]["trees"],
            min(256, len(group)),
        )
        assert len(trees) == 200 and {tree["size"][0] for tree in trees} == {
            sample_size
        }
        for tree in trees:
            check_subtree(
                tree,
                0,
                math.ceil(math.log2(sample_size)),
                vectors if sample_size == len(group) else None,
            )

        mean_paths = [
            np.mean([brute_force.path_length(tree, vector) for tree in trees])
            for vector in vectors[:25]
        ]
        np.testing.assert_allclose(
            get_group_column(decisions, model_id, "mean_path")[:25], mean_paths
        )
        anomaly = get_group_column(decisions, model_id, "anomaly")
        np.testing.assert_allclose(
            get_group_column(decisions, model_id, "decision"),
            -anomaly - np.quantile(-anomaly, 0.01),
            atol=1e-12,
        )
        errors = abs(anomaly - (plain_anomalies(model_id) if sample_size > 1 else 0.5))
        assert errors.max() < 0.08 and errors.mean() < 0.015

    shuffled = make_training_set(spark, random.Random(0).sample(HISTORY, len(HISTORY)))
    assert (
        index_by_key(forest.fit(shuffled, Settings()).artifacts, "model_id") == forests
    )


def test_forest_samples_uniformly_from_large_group(spark):
    df = spark.range(150_000).select(
        F.col("id").alias("row_id"), F.lit("unified_open").alias("model_id")
    )
    training_set = Scaling(df.withColumn("energy", F.col("row_id"))).training_set()
    fitted = forest.fit(training_set, Settings())

    (model,) = collect_rows(fitted.artifacts)
    root_thresholds = [tree["threshold"][0] for tree in model["artifact"]["trees"]]
    low_fractions = [
        tree["size"][tree["low"][0]] / 256 for tree in model["artifact"]["trees"]
    ]
    assert (
        abs(np.mean(low_fractions) - (np.mean(root_thresholds) / math.sqrt(12) + 0.5))
        < 0.01
    )
    assert fitted.decisions.where("decision < 0").count() == pytest.approx(
        1500, abs=100
    )


def test_svm_converges_to_optimum(training_set):
    fitted = svm.fit(training_set, Settings())
    models = index_by_key(svm.summarise_fit(fitted), "model_id")
    decisions = index_by_key(fitted.decisions, "model_id", "row_id")

    assert models.keys() == GROUPS.keys() and fitted.problems.isEmpty()
    for model_id, group in GROUPS.items():
        model, n = models[model_id], len(group)
        gamma, kernel = brute_force.gaussian_kernel(group.to_numpy())
        weights = {entry["row_id"]: entry["alpha"] for entry in model["support"]}
        alpha = np.array([weights.get(row_id, 0.0) for row_id in group.index])
        decision = kernel @ alpha - model["rho"]

        assert [model["gamma"], alpha.sum(), model["objective"]] == pytest.approx(
            [gamma, 0.01 * n, alpha @ kernel @ alpha / 2]
        )
        assert alpha.min() >= 0 and alpha.max() <= 1
        assert (
            decision[alpha < 1].min() >= -1e-6 * n
            and decision[alpha > 0].max() <= 1e-6 * n
        )
        np.testing.assert_allclose(
            get_group_column(decisions, model_id, "decision"), decision, atol=1e-8
        )
        if model_id in ("car1_door1_open", "car1_door2_open"):
            np.testing.assert_allclose(
                kernel @ alpha, plain_pulls(model_id), atol=1e-6 * n
            )


def test_support_vectors_can_span_multiple_tasks(spark, limit):
    limit(block_rows=150)
    rows = made_up.make_feature_rows(900)
    settings = Settings(levels=("unified",), algorithms=(svm.NAME,), contamination=0.4)
    fitted = train(made_up.features(spark, rows), settings).fits[svm.NAME]

    (model,) = collect_rows(svm.summarise_fit(fitted))
    alpha = fitted.decisions.toPandas().sort_values("row_id")["alpha"].to_numpy()
    _, kernel = brute_force.gaussian_kernel(
        brute_force.build_training_groups(rows)["unified_open"].to_numpy()
    )
    decision = kernel @ alpha - model["rho"]
    assert fitted.artifacts.count() >= 3 and alpha.sum() == pytest.approx(360)
    assert decision[alpha < 1].min() >= -9e-4 and decision[alpha > 0].max() <= 9e-4


@pytest.fixture
def pass_times(monkeypatch):
    """Record the start time of each solver pass in a large-group SVM fit."""
    start_times, original_improve = [], svm._improve
    monkeypatch.setattr(
        svm,
        "_improve",
        lambda *args: start_times.append(time.monotonic()) or original_improve(*args),
    )
    return start_times


def test_svm_converges_over_many_passes_without_slowdown(spark, limit, pass_times):
    limit(block_rows=42)
    rows = made_up.make_feature_rows(1500)
    fitted = train(
        made_up.features(spark, rows),
        Settings(levels=("unified",), algorithms=(svm.NAME,)),
    ).fits[svm.NAME]

    (model,) = collect_rows(svm.summarise_fit(fitted))
    actual = fitted.decisions.toPandas().sort_values("row_id")
    _, kernel = brute_force.gaussian_kernel(
        brute_force.build_training_groups(rows)["unified_open"].to_numpy()
    )
    alpha = actual["alpha"].to_numpy()
    pass_durations = np.diff(pass_times)
    decision = kernel @ alpha - model["rho"]
    np.testing.assert_allclose(actual["decision"], decision, atol=1e-8)
    assert decision[alpha < 1].min() >= -1.5e-3 and decision[alpha > 0].max() <= 1.5e-3
    assert len(pass_times) >= 15 and np.median(pass_durations[-5:]) < 3 * np.median(
        pass_durations[:5]
    )


def test_duplicates_on_decision_boundary_do_not_stall_svm(spark, limit, pass_times):
    limit(block_rows=400)
    rows = made_up.make_feature_rows(2000)
    rows += [
        {**rows[0], **dict.fromkeys(FEATURES[:6], 60.0), "row_id": row_id}
        for row_id in range(2000, 6000)
    ]
    settings = Settings(levels=("unified",), algorithms=(svm.NAME,))
    fitted = train(made_up.features(spark, rows), settings).fits[svm.NAME]

    (model,) = collect_rows(svm.summarise_fit(fitted))
    vectors = brute_force.build_training_groups(rows)["unified_open"].to_numpy()
    alpha = fitted.decisions.toPandas().sort_values("row_id")["alpha"].to_numpy()
    kernel = np.exp(
        -model["gamma"] * brute_force.distances(vectors, vectors[alpha > 0]) ** 2
    )
    decision = kernel @ alpha[alpha > 0] - model["rho"]
    assert (
        fitted.problems.isEmpty()
        and alpha[2000:].sum() > 1
        and alpha.sum() == pytest.approx(60)
    )
    assert (
        decision[alpha < 1].min() >= -6e-3
        and decision[alpha > 0].max() <= 6e-3
        and len(pass_times) < 8
    )


def test_skips_large_group_with_all_null_feature(spark, limit):
    limit(block_rows=50)
    rows = made_up.make_feature_rows(80, energy=None) + made_up.make_feature_rows(
        5, 100, operation="close"
    )
    training = train(made_up.features(spark, rows))

    assert index_by_key(training.distributions, "model_id", "algorithm").keys() == {
        ("unified_close", a) for a in ALGORITHMS
    }
    assert training.model_set().models.count() == 1 + len(ALGORITHMS)


def test_unconverged_fit_is_reported_and_not_deployed(spark, limit, monkeypatch):
    limit(block_rows=100)
    original_improve = svm._improve
    monkeypatch.setattr(svm, "_improve", lambda *args: original_improve(*args).limit(0))
    training = train(
        made_up.features(spark, made_up.make_feature_rows(400)),
        Settings(algorithms=(svm.NAME,)),
    )
    problems = index_by_key(training.problems(), "model_id")
    assert problems.keys() == {"car1_door1_open", "unified_open"}
    assert (
        problems["unified_open"]["problem"].startswith("not converged")
        and training.model_set().models.isEmpty()
    )


def test_large_group_task_failure_is_isolated_to_its_model(spark, limit, monkeypatch):
    limit(block_rows=100)
    rows = made_up.make_feature_rows(150)
    # Each detector gets a group with a different constant feature, which triggers its injected failure.
    for feature_index, name in enumerate(ALGORITHMS):
        rows += made_up.make_feature_rows(
            150,
            1000 * (feature_index + 1),
            operation=name,
            **{FEATURES[feature_index]: 1.0},
        )

    def inject_failure(func, feature_index):
        def wrapper(vectors, *args):
            if not vectors[:, feature_index].any():
                raise RuntimeError("made to fail")
            return func(vectors, *args)

        return wrapper

    original_decider = forest._decider
    monkeypatch.setattr(
        forest, "_decider", lambda *args: inject_failure(original_decider(*args), 0)
    )
    monkeypatch.setattr(neighbours, "Searcher", inject_failure(neighbours.Searcher, 1))
    monkeypatch.setattr(svm, "kernel_sums", inject_failure(svm.kernel_sums, 2))
    training = train(made_up.features(spark, rows), Settings(levels=("unified",)))

    failed = {
        (f"unified_{name}", name): "RuntimeError: made to fail" for name in ALGORITHMS
    }
    assert {
        key: row["problem"]
        for key, row in index_by_key(
            training.problems(), "model_id", "algorithm"
        ).items()
    } == failed
    planned = {
        (f"unified_{operation}", name)
        for operation in ("open", *ALGORITHMS)
        for name in ALGORITHMS
    }
    assert (
        index_by_key(training.distributions, "model_id", "algorithm").keys()
        == planned - failed.keys()
    )
    stored = {
        (row["model_id"], name)
        for row in collect_rows(training.model_set().models)
        for name in ALGORITHMS
        if row[name]
    }
    assert stored == planned - failed.keys()


def test_fit_failure_is_recorded_without_affecting_other_fits(spark, monkeypatch):
    original_search = lof.nearest_others

    def failing_search(vectors):
        if len(vectors) == 40:
            raise ValueError("made to fail")
        return original_search(vectors)

    monkeypatch.setattr(lof, "nearest_others", failing_search)
    training = Training(make_training_set(spark, HISTORY), Settings())

    assert collect_rows(training.problems()) == [
        {
            "model_id": "car1_door2_open",
            "algorithm": "lof",
            "problem": "ValueError: made to fail",
        }
    ]
    planned = index_by_key(
        get_fit_status(made_up.features(spark, HISTORY)).where("status = 'ok'"),
        "model_id",
        "algorithm",
    )
    fitted = index_by_key(training.distributions, "model_id", "algorithm")
    assert fitted.keys() == planned.keys() - {("car1_door2_open", "lof")}


@pytest.mark.parametrize(
    "limits", [{}, {"block_rows": 200}, {"block_rows": 200, "broadcast_bytes": 2048}]
)
def test_stored_models_reproduce_training_scores(spark, tmp_path, limit, limits):
    limit(**limits)
    # Scoring does not clip, so keep the features well within three standard deviations.
    rows = [
        {**row, **{name: math.sin(row[name]) for name in FEATURES[:8]}}
        for row in made_up.make_feature_rows(450)
    ]
    features = made_up.features(spark, rows).drop(*FEATURES[8:])
    training = train(features, Settings(levels=("unified",)))
    store = ModelStore(spark, str(tmp_path))
    store.save(training.model_set())

    queries = explode_model_groups(features, ["unified"]).select(
        "model_id", "row_id", build_feature_array(features).alias("values")
    )
    decisions = index_by_key(
        DetectorScorer(store.load().models).decide(queries), "row_id"
    )
    distributions = index_by_key(store.load().distributions, "algorithm")
    for name in ALGORITHMS:
        scores = training.scores(name).toPandas().sort_values("row_id")
        np.testing.assert_allclose(
            [decisions[i][name]["decision"] for i in range(450)],
            scores["decision"],
            atol=1e-8,
        )
        expected = [
            scores["score"].mean(),
            scores["score"].std(ddof=0),
            *np.quantile(scores["score"], [0.95, 0.99]),
        ]
        assert [
            distributions[name][f"score_{s}"] for s in ("mean", "std", "p95", "p99")
        ] == pytest.approx(expected)
        assert distributions[name]["feature_cols"] == list(FEATURES[:8])
