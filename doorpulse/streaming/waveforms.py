"""Keep recording features up to date when samples arrive late, duplicated or split across batches.

Exact quartiles and successive differences need all samples of a recording, and late samples can arrive at
any time. Samples are therefore stored in a table rather than in streaming state, and each micro-batch
recomputes only the affected recordings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.operators.features import waveform_features
from doorpulse.operators.samples import READING_COLUMNS, pack_segments
from doorpulse.operators.spread.ranking import top_n_per_group
from doorpulse.sources.samples import SampleStore
from doorpulse.sources.versions import KeyedTable
from doorpulse.streaming.arrivals import StreamSink, StreamingTable, batch_tag


def current_features(points: DataFrame, destination: StreamSink) -> StreamingTable:
    """Maintain one feature row per recording. Samples are append-only, so rows never need to be deleted."""
    spark = points.sparkSession
    sample_store = SampleStore(spark, f"{destination.path}/samples")
    table = KeyedTable(
        spark,
        f"{destination.path}/features",
        lambda df: top_n_per_group(df, ["recording_id"], [F.desc("batch_id")], 1).drop(
            "place"
        ),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        samples_df = sample_store.add(batch_df, tag)
        table.upsert(
            waveform_features(pack_segments(samples_df)).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            ),
            tag,
        )

    query = destination.start(
        points.select("recording_id", "seq", *READING_COLUMNS), upsert_batch
    )
    return StreamingTable(query, lambda: table.read().drop("batch_id"))
