"""Tests for support vector machine (SVM) training on groups that span multiple blocks."""

import numpy as np
import pytest

from doorpulse.cluster import ScratchTable
from doorpulse.operators.detectors import svm
from doorpulse.operators.groups import explode_model_groups
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.training import train
from doorpulse.schemas import FEATURES
from doorpulse.settings import Settings
from tests import brute_force, made_up
from tests.comparing import index_by_key
from tests.traffic import measure_shuffle_bytes


def test_solver_passes_do_not_rewrite_every_vector(spark, limit, monkeypatch):
    limit(block_rows=300)
    rows = []
    for door, size in enumerate([400, 450, 1500, 2000]):
        rows += made_up.make_feature_rows(size, len(rows), door=str(door))
    rows += [{**row, "row_id": len(rows) + i} for i, row in enumerate(rows[::10])]
    vector_write_counts = []
    original_replace = ScratchTable.replace

    def replace_and_count(table, df):
        original_replace(table, df)
        vector_write_counts.append(table.rows.count() if "vector" in df.columns else 0)

    monkeypatch.setattr(ScratchTable, "replace", replace_and_count)
    settings = Settings(levels=("individual",), algorithms=(svm.NAME,))
    fitted = train(made_up.features(spark, rows), settings).fits[svm.NAME]

    models = index_by_key(svm.summarise_fit(fitted), "model_id")
    decisions = fitted.decisions.toPandas().set_index("row_id")
    assert len(decisions) == len(rows) and fitted.problems.isEmpty()
    for model_id, model in models.items():
        group = brute_force.build_training_groups(rows)[model_id]
        alpha, n = decisions["alpha"][group.index].to_numpy(), len(group)
        decision = (
            brute_force.gaussian_kernel(group.to_numpy())[1] @ alpha - model["rho"]
        )
        np.testing.assert_allclose(
            decisions["decision"][group.index], decision, atol=1e-8
        )
        assert alpha.sum() == pytest.approx(0.01 * n)
        assert (
            decision[alpha < 1].min() >= -1e-6 * n
            and decision[alpha > 0].max() <= 1e-6 * n
        )
    # The two groups that need solver passes are written in full only after initialisation and after the final pass.
    assert [n for n in vector_write_counts if n >= 3500] == [3500, 3500]


def test_distributed_fit_avoids_shuffling_most_vectors(spark, limit):
    limit(block_rows=8000)
    n = 16_000
    training = Scaling(
        explode_model_groups(
            made_up.features(spark, made_up.make_feature_rows(n)), ["unified"]
        )
    ).training_set()

    fitted, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: svm.fit(training, Settings())
    )
    decisions = fitted.decisions.toPandas()
    assert len(decisions) == n and decisions.alpha.sum() == pytest.approx(0.01 * n)
    assert (
        decisions.decision[decisions.alpha < 1].min() >= -1e-6 * n
        and decisions.decision[decisions.alpha > 0].max() <= 1e-6 * n
    )
    assert shuffle_bytes < 0.5 * (n * 8 * len(FEATURES))
