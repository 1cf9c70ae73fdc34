"""Test isolation forests on groups that span multiple blocks."""

from doorpulse.operators.detectors import forest
from doorpulse.operators.groups import explode_model_groups
from doorpulse.operators.scaling import Scaling
from doorpulse.schemas import FEATURES
from doorpulse.settings import Settings
from tests import made_up
from tests.traffic import measure_shuffle_bytes


def test_rows_are_not_reshuffled_when_forests_fit_broadcast_limit(spark, limit):
    limit(block_rows=500, broadcast_bytes=2_000_000)
    features = made_up.features(spark, made_up.make_feature_rows(3000))
    training_set = Scaling(explode_model_groups(features, ["unified"])).training_set()

    fitted, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: forest.fit(training_set, Settings())
    )
    assert fitted.decisions.count() == 3000
    assert shuffle_bytes < 1.5 * (3000 * 8 * len(FEATURES))
