"""Streaming aggregates per day and per door.

Days and doors have low cardinality, so their aggregates stay in Spark's state store indefinitely. There is
no watermark, because results and feature rows can arrive weeks late and must still be included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.operators.alerts import label_counts
from doorpulse.operators.drift import compute_feature_sums, measure_drift
from doorpulse.operators.spread.ranking import top_n_per_group
from doorpulse.sources.versions import KeyedTable
from doorpulse.streaming.arrivals import StreamSink, StreamingTable


def _with_recorded_date(df: DataFrame) -> DataFrame:
    return df.filter(F.col("recorded_at").isNotNull()).withColumn(
        "recorded_on", F.col("recorded_at").cast("date")
    )


def daily_label_counts(results: DataFrame, destination: StreamSink) -> StreamingTable:
    """Count results by label for each recording date."""
    counts_df = _with_recorded_date(results).groupBy("recorded_on").agg(*label_counts())
    return _start_upsert_stream(
        counts_df.withColumn("danger_rate", F.col("danger") / F.col("total")),
        ["recorded_on"],
        destination,
    )


def daily_drift(
    features: DataFrame, baseline: DataFrame, destination: StreamSink
) -> StreamingTable:
    """Measure the drift of daily feature means from a fixed baseline."""
    keys = ["recorded_on", "feature"]
    drift_df = measure_drift(
        compute_feature_sums(_with_recorded_date(features), ["recorded_on"]), baseline
    )
    return _start_upsert_stream(
        drift_df.select(*keys, "n_present", "current_mean", "drift_sigma", "status"),
        keys,
        destination,
    )


def door_status(results: DataFrame, destination: StreamSink) -> StreamingTable:
    """Track the latest result for each door and operation, and when it was last labelled as danger."""
    keys = ["car", "door", "operation"]
    is_danger = F.col("label") == "danger"
    result_struct = F.struct("result_no", "recorded_at", "score", "label")
    status_df = (
        results.filter(F.col("recorded_at").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max_by(
                result_struct, F.struct("recorded_at", "predicted_at", "result_no")
            ).alias("newest"),
            F.count("*").alias("n_results"),
            F.count_if(is_danger).alias("n_danger"),
            F.max(F.when(is_danger, F.col("recorded_at"))).alias("last_danger_at"),
        )
    )
    return _start_upsert_stream(
        status_df.select(*keys, "newest.*", "n_results", "n_danger", "last_danger_at"),
        keys,
        destination,
    )


def _start_upsert_stream(
    aggregates_df: DataFrame, keys: list[str], destination: StreamSink
) -> StreamingTable:
    """Upsert each micro-batch's changed rows. The highest batch ID per key is kept, so replays are idempotent."""
    table = KeyedTable(
        aggregates_df.sparkSession,
        destination.path,
        lambda df: top_n_per_group(df, keys, [F.desc("batch_id")], 1).drop("place"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint(
                "rebalance"
            )
        )

    return StreamingTable(
        destination.start(aggregates_df, upsert_batch, "update"),
        lambda: table.read().drop("batch_id"),
    )
