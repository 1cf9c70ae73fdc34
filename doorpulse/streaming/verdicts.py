"""Score recordings as they arrive and deduplicate alerts.

There is one key per recording and keys never expire, so these jobs avoid streaming state: each
micro-batch is reduced independently and merged into the stored table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import ScratchTable, materialise, ensure_min_partitions
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.functions.verdicts import is_alert
from doorpulse.operators.extraction import Extraction
from doorpulse.operators.scoring import Ensemble
from doorpulse.schemas import LOGGER_FILES
from doorpulse.sources.features import newest_per_file
from doorpulse.sources.logger_files import parse_files
from doorpulse.sources.logger_folder import (
    is_archive,
    list_folder,
    filter_recording_files,
    assign_processing_order,
    with_content,
)
from doorpulse.sources.tables import empty_table
from doorpulse.sources.versions import KeyedTable, VersionedFolder
from doorpulse.streaming.arrivals import (
    StreamSink,
    StreamingTable,
    batch_tag,
    stream_parquet,
    stream_ticks,
)


def score_files(
    spark: SparkSession,
    source: str,
    ensemble: Ensemble,
    destination: StreamSink,
    files_per_batch: int | None = None,
) -> StreamingTable:
    """Process each new file once, appending to ``features`` and ``results``, or to ``rejects`` with a reason.

    A raw folder is polled on every trigger for files not yet in the tables, so files must be moved in atomically.
    """
    tables = VersionedFolder(spark, destination.path)

    def score_and_append(files_df: DataFrame, tag: str | None = None) -> None:
        extraction = Extraction(parse_files(files_df))
        with tables.draft(adding=True, tag=tag) as staged:
            staged.write(
                {"features": extraction.features(), "rejects": extraction.rejects()}
            )
            results_df = ensemble.judge(
                ensure_min_partitions(staged.read("features")),
                ["filename", "station", "line"],
            )
            staged.write(
                {
                    "results": results_df.withColumn(
                        "predicted_at", timestamp_ntz_literal(datetime.now())
                    )
                }
            )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if not tables.holds(batch_tag(batch_id)):
            score_and_append(files_df, batch_tag(batch_id))

    def poll_folder(*_: object) -> None:
        new_files = ScratchTable(
            assign_processing_order(
                list_folder(spark, source).join(
                    processed_paths.rows, "path", "left_anti"
                )
            )
        )
        if n_new := new_files.rows.count():
            batch_size = files_per_batch or n_new
            for offset in range(0, n_new, batch_size):
                files_df = new_files.rows.filter(
                    F.col("file_no").between(offset + 1, offset + batch_size)
                )
                score_and_append(
                    with_content(
                        files_df.select("path", "modified_at", "size_bytes"), source
                    )
                )
            processed_paths.replace(
                processed_paths.rows.union(new_files.rows.select("path"))
            )
        new_files.remove()

    if is_archive(source):
        query = destination.start(
            filter_recording_files(
                stream_parquet(spark, source, LOGGER_FILES, files_per_batch)
            ),
            process_batch,
        )
    else:
        processed_paths = ScratchTable(_read_processed_paths(spark, tables))
        query = destination.start(stream_ticks(spark), poll_folder)
    return StreamingTable(query, lambda: tables.read("results"))


def _read_processed_paths(spark: SparkSession, tables: VersionedFolder) -> DataFrame:
    if not tables.exists():
        return empty_table(spark, "path string")
    return (
        tables.read("rejects")
        .select("path")
        .union(tables.read("features").select("filename"))
    )


def score_features(
    features: DataFrame, ensemble: Ensemble, destination: StreamSink
) -> StreamingTable:
    """Maintain one result per recording file, scored from its latest feature row regardless of arrival order."""
    table = KeyedTable(features.sparkSession, destination.path, newest_per_file)
    keys = ["filename", "row_id", "run_date"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = ensemble.judge(
            ensure_min_partitions(materialise(newest_per_file(batch_df))), keys
        )
        table.upsert(
            results_df.select(*keys, "result_id", "score", "label"), batch_tag(batch_id)
        )

    return StreamingTable(destination.start(features, upsert_batch), table.read)


def first_alerts(results: DataFrame, destination: StreamSink) -> StreamingTable:
    """Deduplicate warning and danger alerts by movement and label, keeping the earliest and an occurrence count."""
    detail_cols = ["result_no", "predicted_at", "car", "door", "action", "score"]

    def deduplicate_alerts(df: DataFrame) -> DataFrame:
        first_alert = F.min_by(
            F.struct(*detail_cols), F.struct("predicted_at", "result_no")
        ).alias("first")
        merged_df = df.groupBy("result_id", "label").agg(
            first_alert, F.sum("n_reports").alias("n_reports")
        )
        return merged_df.select("result_id", "label", "first.*", "n_reports")

    table = KeyedTable(results.sparkSession, destination.path, deduplicate_alerts)
    alerts_df = results.filter(is_alert(F.col("label"))).select(
        "result_id", "label", *detail_cols, F.lit(1).alias("n_reports")
    )
    query = destination.start(
        alerts_df,
        lambda batch_df, batch_id: table.upsert(
            deduplicate_alerts(batch_df), batch_tag(batch_id)
        ),
    )
    return StreamingTable(query, table.read)
