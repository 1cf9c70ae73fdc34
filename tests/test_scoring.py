"""Tests for scores, labels and the ensemble, using models small enough to verify by hand."""

import math
from datetime import datetime

import pytest

from doorpulse.operators.coverage import compute_model_coverage, without_door_model
from doorpulse.operators.platforms import (
    get_platform_models,
    train_network,
    with_network_keys,
)
from doorpulse.operators.scoring import Ensemble
from doorpulse.operators.training import SCORE_STATISTICS, ModelSet, train
from doorpulse.schemas import FEATURES, MODEL_STORE, SCORE_DISTRIBUTIONS
from doorpulse.settings import Settings, Thresholds
from doorpulse.sources.models import ModelStore
from tests import made_up
from tests.comparing import assert_same_rows, index_by_key, collect_rows

IDENTITY_SCALER = {"center": [0.0] * 20, "scale": [1.0] * 20}


def make_constant_model(model_id, decision, **artifacts):
    """Build a model that returns ``decision`` for every row, using a support vector too distant to contribute."""
    svm = {
        "gamma": 1.0,
        "rho": -decision,
        "support": [{"vector": [1e6] * 20, "alpha": 1.0}],
    }
    return {
        "model_id": model_id,
        "scaler": IDENTITY_SCALER,
        "one_class_svm": svm,
        **artifacts,
    }


def make_model_set(spark, models, distributions=()):
    dist_rows = [
        {"algorithm": "one_class_svm", "n_samples": 10, **row} for row in distributions
    ]
    return ModelSet(
        made_up.table(spark, models, MODEL_STORE),
        made_up.table(spark, dist_rows, SCORE_DISTRIBUTIONS),
    )


def make_one_row_per_door(spark, n_doors):
    return made_up.features(
        spark,
        [
            made_up.make_feature_rows(1, door, door=str(door))[0]
            for door in range(n_doors)
        ],
    )


def test_converts_decisions_to_scores_and_labels(spark):
    def logistic(z):
        return round(1 / (1 + math.exp(-0.5 * (z - 2))), 4)

    cases = [
        (0.0, None, 0.5, "normal"),
        (-7.0, None, 1.0, "danger"),
        (7.0, None, 0.0, "normal"),
        (-0.59999, None, 0.8, "warning"),
        (0.3, {"score_mean": 0.3, "score_std": 0.1}, 0.2689, "normal"),
        (0.8, {"score_mean": 0.3, "score_std": 0.1}, logistic(5), "danger"),
        (-9.0, {"score_mean": 0.3, "score_std": 0.0}, 0.0, "normal"),
        (-3.0, {"score_mean": None, "score_std": float("nan")}, logistic(3), "warning"),
    ]
    models = [
        make_constant_model(f"car1_door{door}_open", case[0])
        for door, case in enumerate(cases)
    ]
    distributions = [
        {"model_id": f"car1_door{door}_open", **case[1]}
        for door, case in enumerate(cases)
        if case[1]
    ]
    scores_df = Ensemble(make_model_set(spark, models, distributions)).model_scores(
        make_one_row_per_door(spark, len(cases)), ["row_id"]
    )

    actual = collect_rows(scores_df.filter("score IS NOT NULL").orderBy("row_id"))
    assert [(row["score"], row["label"]) for row in actual] == [
        case[2:] for case in cases
    ]
    assert scores_df.filter("score IS NULL AND label = 'unknown'").count() == 5 * len(
        cases
    )


def test_ensemble_score_is_exact_decimal_mean(spark):
    models = [
        make_constant_model("unified_open", -0.4),
        make_constant_model("car1_door0_open", -0.8),
        make_constant_model("car1_door1_open", -0.7998),
    ]
    features_df = make_one_row_per_door(spark, 3)

    actual = collect_rows(
        Ensemble(make_model_set(spark, models))
        .judge(features_df, ["row_id"])
        .orderBy("row_id")
    )
    assert [(row["n_models"], row["score"], row["label"]) for row in actual] == [
        (2, 0.8, "danger"),
        (2, 0.8, "warning"),
        (1, 0.7, "warning"),
    ]
    strict_ensemble = Ensemble(
        make_model_set(spark, models), Settings(thresholds=Thresholds(0.4, 0.65))
    )
    assert {
        row["label"] for row in collect_rows(strict_ensemble.judge(features_df, []))
    } == {"danger"}


def test_unusable_models_return_unknown_label(spark):
    empty_artifacts = {
        "isolation_forest": {"sample_size": 9, "shift": 0.0, "trees": []},
        "lof": {"k": 3, "shift": 0.0, "refs": []},
    }
    models = [
        make_constant_model("car1_door0_open", -1.0, scaler=None),
        make_constant_model(
            "car1_door1_open", -1.0, one_class_svm=None, **empty_artifacts
        ),
    ]
    model_set = make_model_set(spark, models)
    features_df = make_one_row_per_door(spark, 3)

    actual = collect_rows(Ensemble(model_set).judge(features_df, []))
    assert {(row["n_models"], row["score"], row["label"]) for row in actual} == {
        (0, 0.0, "normal")
    }
    assert {
        (entry["score"], entry["label"])
        for row in actual
        for entry in row["model_details"]
    } == {(None, "unknown")}
    coverage_df = compute_model_coverage(features_df, model_set.models)
    assert [row["coverage"] for row in collect_rows(coverage_df)] == ["none"] * 3
    assert without_door_model(features_df, coverage_df).count() == 3


def test_corrupt_scaler_makes_its_models_unusable(spark):
    scalers = [
        {"center": [], "scale": []},
        {**IDENTITY_SCALER, "scale": None},
        {**IDENTITY_SCALER, "center": [None] * 20},
    ]
    models = [
        make_constant_model(f"car1_door{door}_open", -1.0, scaler=scaler)
        for door, scaler in enumerate(scalers)
    ]
    models.append(
        make_constant_model(
            "car1_door3_open", -1.0, feature_cols=["retired", *FEATURES[1:]]
        )
    )

    actual = collect_rows(
        Ensemble(make_model_set(spark, models)).judge(
            make_one_row_per_door(spark, 4), []
        )
    )
    assert [row["n_models"] for row in actual] == [0] * 4


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 64}])
def test_corrupt_detector_returns_unknown_without_affecting_others(
    spark, limit, limits
):
    limit(**limits)
    tree = {
        "feature": [0, -1, -1],
        "threshold": [0.0] * 3,
        "low": [1, -1, -1],
        "high": [2, -1, -1],
        "size": [2, 1, 1],
    }
    valid_artifacts = {
        "isolation_forest": {"sample_size": 2, "shift": 0.0, "trees": [tree]},
        "lof": {
            "k": 1,
            "shift": 0.0,
            "refs": [
                {"vector": [0.0] * 20, "k_distance": 1.0, "density": 1.0, "row_id": 0}
            ],
        },
    }
    # Deliberately corrupt artifacts: vectors that are too short, a tree with a cycle, and an unknown feature index.
    truncated_svm = {
        "gamma": 1.0,
        "rho": 0.0,
        "support": [{"vector": [0.0] * 16, "alpha": 1.0}],
    }
    truncated_lof = {
        **valid_artifacts["lof"],
        "refs": [{**valid_artifacts["lof"]["refs"][0], "vector": [0.0] * 16}],
    }
    cases = [
        ("one_class_svm", truncated_svm, None),
        ("one_class_svm", truncated_svm, 0),
        ("lof", truncated_lof, None),
        ("lof", truncated_lof, 0),
        (
            "isolation_forest",
            {
                **valid_artifacts["isolation_forest"],
                "trees": [{**tree, "low": [0, -1, -1]}],
            },
            None,
        ),
        (
            "isolation_forest",
            {
                **valid_artifacts["isolation_forest"],
                "trees": [{**tree, "feature": [20, -1, -1]}],
            },
            None,
        ),
    ]
    models = [make_constant_model("unified_open", 0.0, **valid_artifacts)]
    for door, (algorithm, artifact, part) in enumerate(cases):
        models.append(
            make_constant_model(f"car1_door{door}_open", 0.0, **valid_artifacts)
            | {algorithm: None}
        )
        models.append(
            {"model_id": f"car1_door{door}_open", algorithm: artifact, "part": part}
        )

    actual = index_by_key(
        Ensemble(make_model_set(spark, models)).judge(
            make_one_row_per_door(spark, len(cases)), ["row_id"]
        ),
        "row_id",
    )
    unknown_detectors = [
        [
            entry["name"]
            for entry in actual[door]["model_details"]
            if entry["label"] == "unknown"
        ]
        for door in range(6)
    ]
    assert unknown_detectors == [
        [f"individual_{algorithm}"] for algorithm, _, _ in cases
    ]


def test_handles_degenerate_models_and_missing_columns(spark):
    leaf_tree = {
        "feature": [-1],
        "threshold": [0.0],
        "low": [-1],
        "high": [-1],
        "size": [1],
    }
    refs = [
        {"vector": [3.0] + [0.0] * 19, "k_distance": 1.0, "density": 2.0},
        {"vector": [-3.0] + [0.0] * 19, "k_distance": 1.0, "density": 100.0},
    ]
    door_model = make_constant_model(
        "car1_door1_open",
        0.0,
        isolation_forest={"sample_size": 1, "shift": -0.4, "trees": [leaf_tree]},
    )
    door_model["lof"] = {"k": 1, "shift": -1.0, "refs": refs}
    unified_model = make_constant_model(
        "unified_open", 0.0, lof={"k": 20, "shift": 0.0, "refs": refs}
    )
    partial_df = made_up.table(
        spark,
        [{"energy": float("inf"), "max_diff": 0.0}],
        "energy double, max_diff double",
    )
    ensemble = Ensemble(make_model_set(spark, [door_model, unified_model]))

    decisions = [
        row["decision"] for row in collect_rows(ensemble.model_scores(partial_df, []))
    ]
    assert decisions == pytest.approx([-0.1, -5.0, 0.0, None, -153.0, 0.0])
    (result,) = collect_rows(ensemble.judge(partial_df, []))
    assert (result["result_id"], result["features"]) == (
        "_1_1_open",
        [{"name": "max_diff", "value": 0.0}],
    )


def test_calibrated_scoring_detects_injected_faults_with_few_false_positives(spark):
    healthy_rows = made_up.make_feature_rows(200, 1000, seed=5)
    faulty_rows = [
        {**row, **{name: row[name] + 14 for name in FEATURES[:8]}}
        for row in made_up.make_feature_rows(20, 2000, seed=6)
    ]
    models = train(made_up.features(spark, made_up.make_feature_rows(800))).model_set()
    ensemble = Ensemble(models, Settings(calibrated=True))

    predictions = index_by_key(
        ensemble.judge(made_up.features(spark, healthy_rows + faulty_rows), ["row_id"]),
        "row_id",
    )
    assert all(predictions[row["row_id"]]["label"] != "normal" for row in faulty_rows)
    assert (
        sum(predictions[row["row_id"]]["label"] != "normal" for row in healthy_rows)
        <= 10
    )


def test_loaded_platform_models_match_standalone_training(spark, tmp_path):
    station = 'a/b,"c"\n%'
    platform_rows = made_up.make_feature_rows(30, station=station, line="")
    other_rows = made_up.make_feature_rows(
        30, 100, seed=1, station="a", line="b"
    ) + made_up.make_feature_rows(9, 200, station="few")
    trained_at = datetime(2026, 3, 2, 2)
    store = ModelStore(spark, str(tmp_path))
    store.save(
        train_network(made_up.features(spark, platform_rows + other_rows)).model_set()
    )

    assert {
        row["station"]
        for row in collect_rows(with_network_keys(store.load().distributions))
    } == {station, "a"}
    actual = get_platform_models(store.load(), station, "")
    expected = train(
        made_up.features(spark, platform_rows),
        Settings(levels=("individual",)),
        trained_at,
    ).model_set()
    columns = ["model_id", "algorithm", *SCORE_STATISTICS]
    assert_same_rows(
        actual.distributions.select(columns),
        expected.distributions.select(columns),
        columns[:2],
    )
    features_df = made_up.features(spark, other_rows)
    assert_same_rows(
        Ensemble(actual).judge(features_df, ["row_id"]),
        Ensemble(expected).judge(features_df, ["row_id"]),
        ["row_id"],
    )
