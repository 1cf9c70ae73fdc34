"""Test that groups spanning a few blocks are scaled and fitted with a single shuffle."""

from doorpulse.operators.deciders import DetectorScorer, build_feature_array
from doorpulse.operators.groups import explode_model_groups
from doorpulse.operators.training import train
from doorpulse.schemas import FEATURES
from doorpulse.settings import Settings
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes

SETTINGS = Settings(levels=("individual",), algorithms=("lof",))


def test_groups_with_few_blocks_are_shuffled_once(spark, limit):
    rows = [
        row
        for door in range(10)
        for row in made_up.make_feature_rows(900, 900 * door, door, door=str(door))
    ]
    features = made_up.features(spark, rows)
    columns = ["model_id", "row_id", "decision", "score"]
    expected = collect_rows(train(features, SETTINGS).scores("lof").select(*columns))

    limit(block_rows=600, broadcast_bytes=100_000)
    training, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: train(features, SETTINGS)
    )
    assert_same_rows(training.scores("lof").select(*columns), expected, ["row_id"])
    assert shuffle_bytes < 1.5 * (len(rows) * 8 * len(FEATURES))

    # The models are stored in parts; decisions must match whether the parts are shuffled or broadcast.
    sample_df = explode_model_groups(
        features.filter("row_id % 50 = 0"), SETTINGS.levels
    )
    queries = sample_df.select(
        "row_id", "model_id", build_feature_array(sample_df).alias("values")
    )
    shuffle_decisions = collect_rows(
        DetectorScorer(training.models(), ["lof"])
        .decide(queries)
        .select("row_id", "lof.*")
        .dropna()
    )
    limit(broadcast_bytes=64 << 20)
    broadcast_decisions = (
        DetectorScorer(training.models(), ["lof"])
        .decide(queries)
        .select("row_id", "lof.*")
    )
    assert_same_rows(broadcast_decisions, shuffle_decisions, ["row_id"])
