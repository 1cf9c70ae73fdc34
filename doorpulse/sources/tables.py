"""The standard input tables, each stored as a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession

from doorpulse import schemas

TABLE_SCHEMAS = {
    "logger_files": schemas.LOGGER_FILES,
    "recordings": schemas.RECORDINGS,
    "waveform_points": schemas.WAVEFORM_POINTS,
    "feature_history": schemas.FEATURE_HISTORY,
    "result_history": schemas.RESULTS,
    "platform_doors": schemas.PLATFORM_DOORS,
    "stored_baseline": schemas.BASELINE,
    "model_store": schemas.MODEL_STORE,
    "stored_score_dists": schemas.SCORE_DISTRIBUTIONS,
    "stored_decision_ranges": schemas.DECISION_RANGES,
    "site_documents": schemas.SITE_DOCUMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser recognise it as empty."""
    return spark.createDataFrame([], schema).limit(0)
