"""Intermediate results must be written only to the checkpoint directory shared by all executors."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from doorpulse.cluster import run_concurrently, materialise, get_checkpoint_dir


def session(master, **conf):
    """Return a mock SparkSession with no checkpoint directory set yet."""
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, getCheckpointDir=Mock(return_value=None)),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master))


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_uses_configured_checkpoint_dir(master):
    mock_spark = session(master, **{"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_materialise_computes_once_and_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    materialised_df = materialise(
        spark.range(100, numPartitions=4).mapInArrow(count_rows, "id bigint")
    )
    assert [materialised_df.count(), materialised_df.count(), rows_computed.value] == [
        100
    ] * 3
    assert len(set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files) == 4


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
