"""Tests that skew-aware operations return exact results when one hot key holds most of the rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.lookup import ModelLookup
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.operators.spread.ranking import number_rows
from tests.comparing import index_by_key, is_close, collect_rows
from tests.made_up import table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 3000 rows, two thirds of which have the key ``hot``."""
    key = F.when(F.col("id") % 3 > 0, "hot").otherwise(
        (F.col("id") % 50).cast("string")
    )
    return spark.range(3000, numPartitions=5).select(key.alias("key"), "id")


@pytest.mark.parametrize("sort_values", [100_000, 50])
def test_quantiles_match_numpy(spark, limit, sort_values):
    limit(sort_values=sort_values)
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=20_001).tolist(),
        "heavy tail": (rng.pareto(0.2, size=5000) * rng.choice([-1, 1], 5000)).tolist(),
        "mostly one value": [7.0] * 6000 + rng.normal(7, size=300).tolist(),
        "two values": [0.0, 1.0] * 2000,
        "mostly null": [None] * 4000 + [1.0, 2.0, 4.0],
        "all null": [None] * 100,
        "single": [3.0],
    }
    probabilities = {"q0": 0.0, "q01": 0.01, "q50": 0.5, "q95": 0.95, "q100": 1.0}
    df = table(
        spark,
        [{"key": key, "x": x} for key, xs in groups.items() for x in xs],
        "key string, x double",
    )

    actual = index_by_key(
        exact_quantiles(
            df.repartition(13), ["key"], "x", probabilities, {"n": F.count("*")}
        ),
        "key",
    )
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected = {
            name: float(np.quantile(non_null, q)) if non_null else None
            for name, q in probabilities.items()
        }
        assert is_close(actual[key], {"key": key, "n": len(values), **expected}, 1e-12)


@pytest.mark.parametrize("sort_values", [100_000, 50])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rows_are_numbered_without_gaps(skewed, limit, sort_values, keys):
    limit(sort_values=sort_values)
    numbered_rows = collect_rows(
        number_rows(skewed.withColumn("name", F.hex("id")), keys, ["name"], "number")
    )

    group_sizes = Counter(tuple(row[key] for key in keys) for row in numbered_rows)
    running_counts = Counter()
    assert len(numbered_rows) == 3000
    for row in sorted(numbered_rows, key=lambda row: row["name"]):
        group_key = tuple(row[key] for key in keys)
        running_counts[group_key] += 1
        assert (row["number"], row["group_rows"]) == (
            running_counts[group_key],
            group_sizes[group_key],
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1024, 0])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_standard_join(skewed, limit, broadcast_bytes, how):
    limit(broadcast_bytes=broadcast_bytes)
    counts_df = skewed.filter("key != '3'").groupBy("key").count()
    joined_df = skew_aware_join(skewed, counts_df, ["key"], "count", how)
    assert index_by_key(joined_df, "id") == index_by_key(
        skewed.join(counts_df, "key", how), "id"
    )


@pytest.mark.parametrize("size_bytes", [100, None])
def test_lookup_applies_all_model_parts_to_each_row(spark, skewed, limit, size_bytes):
    limit(block_rows=200)
    models_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 5), ("unused", 9)], "key string, bonus bigint"
    )

    def load_model(model):
        bonus = sum(model["bonus"].to_pylist())
        return lambda batch: {
            "total": batch["id"].to_numpy() + bonus,
            "batch": [len(batch)] * len(batch),
        }

    actual = index_by_key(
        ModelLookup(models_df, "key", size_bytes).apply(
            skewed, load_model, "total bigint, batch bigint"
        ),
        "id",
    )
    bonuses = {"hot": 3, "7": 5}
    assert len(actual) == 3000
    assert all(
        row["total"] == (i + bonuses[row["key"]] if row["key"] in bonuses else None)
        for i, row in actual.items()
    )
    if size_bytes is None:
        assert max(row["batch"] or 0 for row in actual.values()) < 300
