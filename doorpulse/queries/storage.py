"""Queries that write a table in one of the library's storage layouts and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path, ensure_min_partitions
from doorpulse.sources.features import FeatureSnapshots, FeatureTable, read_feature_csv
from doorpulse.sources.formats import csv_writer
from doorpulse.sources.results import ResultStore
from doorpulse.sources.tables import read_table

INITIAL_LOAD_END = date(2026, 1, 1)


def feature_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one snapshot per run date, rewrite the latest one, and return the snapshot inventory."""
    history = read_table(spark, sf_dir, "feature_history")
    snapshots = FeatureSnapshots(spark, new_scratch_path(spark))
    snapshots.save(history)
    for last_date in snapshots.run_dates()[-1:]:
        snapshots.save(history.filter(F.col("run_date") == last_date.isoformat()))
    return snapshots.inventory()


def feature_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feature table as CSV and read it back, preserving types and values."""
    path = f"{new_scratch_path(spark)}/features.csv"
    csv_writer(
        ensure_min_partitions(
            read_table(spark, sf_dir, "feature_history").drop("run_date")
        )
    ).save(path)
    return read_feature_csv(spark, path)


def feature_table_upsert(
    spark: SparkSession, sf_dir: str, initial_load_end: date = INITIAL_LOAD_END
) -> DataFrame:
    """Load runs before ``initial_load_end`` into a table keyed by filename, then upsert the remaining runs."""
    history = read_table(spark, sf_dir, "feature_history")
    is_initial_load = F.col("run_date") < initial_load_end.isoformat()
    table = FeatureTable(spark, new_scratch_path(spark))
    table.merge(history.filter(is_initial_load))
    table.merge(history.filter(~is_initial_load))
    return table.read()


def results_json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the results as nested JSON with run summaries, and read them back as downstream jobs do."""
    store = ResultStore(spark, new_scratch_path(spark))
    store.save_as_json(read_table(spark, sf_dir, "result_history"))
    return store.results()
