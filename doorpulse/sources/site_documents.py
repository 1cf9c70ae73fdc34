"""Baseline and model comparison JSON files saved by standalone site deployments.

A site is a station and line pair. Its files are read from a ``SITE_DOCUMENTS`` table, or individually by path.
"""

import json
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.numeric import finite_or_null
from doorpulse.schemas import FEATURES, SITE_KEYS
from doorpulse.sources.filesystem import HadoopPath

# Document paths, relative to the site's folder.
BASELINE_PATH = "models/baseline_stats.json"
COMPARISON_PATH = "reports/model_comparison.json"

# Maps each feature statistic's JSON field name to its column in the baseline table.
STATISTIC_COLUMNS = {name: name for name in ("mean", "std", "p25", "p50", "p75")} | {
    "min": "min_value",
    "max": "max_value",
}

_BASELINE_SCHEMA = f"""
    created_at string, n_samples decimal(38, 0), feature_cols array<string>,
    stats map<string, struct<{", ".join(f"{name} double" for name in STATISTIC_COLUMNS)}>>"""
_COMPARISON_SCHEMA = """
    generated_at string, individual_model_count decimal(38, 0), unified_model_count decimal(38, 0),
    recommendation string"""


def readable_text(content: bytes | None) -> str | None:
    """Return the decoded text if it is exactly one UTF-8 JSON object, else None. Bare NaN and Infinity are allowed.

    Spark's parser cannot validate this: it accepts the first of two objects and replaces invalid bytes.
    """
    try:
        text = (content or b"").decode()
        return text if isinstance(json.loads(text), dict) else None
    except (ValueError, RecursionError):
        return None


def _parse_content(schema: str) -> Column:
    """Parse the ``content`` column as JSON with the given schema. Malformed documents become null."""

    def decode_documents(contents: pa.Array) -> pa.Array:
        return pa.array(map(readable_text, contents.to_pylist()), pa.string())

    return F.from_json(
        F.arrow_udf(decode_documents, "string").asNondeterministic()("content"), schema
    )


def read_document(
    spark: SparkSession,
    file_path: str,
    relative_path: str,
    site: tuple[str, str] = ("", ""),
) -> DataFrame:
    """Read a file as a single site document row whose ``path`` column is ``relative_path``."""
    fields = {"document_id": 0, **dict(zip(SITE_KEYS, site)), "path": relative_path}
    content = (
        F.lit(HadoopPath(spark, file_path).read_bytes()).cast("binary").alias("content")
    )
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in fields.items()), content
    )


def validate_baselines(documents_df: DataFrame) -> DataFrame:
    """Parse baseline documents into ``baseline``, recording any validation failure in ``problem``."""
    baselines_df = documents_df.filter(F.col("path") == BASELINE_PATH)
    problem = F.when(F.col("baseline").isNull(), "unreadable").when(
        F.size("baseline.stats") > 0, None
    )
    parsed_df = baselines_df.select(
        "document_id", *SITE_KEYS, _parse_content(_BASELINE_SCHEMA).alias("baseline")
    )
    return parsed_df.withColumn("problem", problem.otherwise("no_stats"))


def get_first_valid_baselines(validated_df: DataFrame) -> DataFrame:
    """Return each site's first valid baseline, with the site keys followed by the ``BASELINE`` columns."""
    first_baseline = F.min_by("baseline", "document_id").alias("baseline")
    sites_df = (
        validated_df.filter("problem IS NULL").groupBy(*SITE_KEYS).agg(first_baseline)
    )
    return sites_df.select("*", F.explode("baseline.stats")).select(
        *SITE_KEYS,
        F.col("key").alias("feature"),
        *(
            finite_or_null(f"value.{name}").alias(column)
            for name, column in STATISTIC_COLUMNS.items()
        ),
        F.col("baseline.n_samples").try_cast("bigint").alias("n_samples"),
        F.col("baseline.created_at").try_cast("timestamp_ntz").alias("created_at"),
    )


def read_baseline_document(spark: SparkSession, file_path: str) -> DataFrame:
    """Read the baseline from one file. Return an empty DataFrame if it is invalid."""
    return get_first_valid_baselines(
        validate_baselines(read_document(spark, file_path, BASELINE_PATH))
    ).drop(*SITE_KEYS)


def write_baseline_document(
    baseline_df: DataFrame, file_path: str, created_at: datetime | None = None
) -> bool:
    """Write a baseline (one row per feature) as JSON unless the file exists. Return whether it was written.

    A partially written file is overwritten. ``created_at`` must be supplied as a column or as the argument.
    Missing statistics are written as bare NaN.
    """
    target = HadoopPath(baseline_df.sparkSession, file_path)
    if target.exists() and not _is_partially_written(target.read_bytes()):
        return False
    feature_order = F.nullifzero(
        F.expr(f"array_position(array{FEATURES}, feature)")
    ).asc_nulls_last()
    filled_df = baseline_df.fillna(float("nan"), list(STATISTIC_COLUMNS.values()))
    rows = (
        filled_df.coalesce(1)
        .sortWithinPartitions(feature_order, "feature")
        .toArrow()
        .to_pylist()
    )
    created_at = created_at or rows[0]["created_at"]
    document = {
        "created_at": created_at and created_at.isoformat(),
        "n_samples": rows[0]["n_samples"],
        "feature_cols": [row["feature"] for row in rows],
        "stats": {
            row["feature"]: {
                name: row[column] for name, column in STATISTIC_COLUMNS.items()
            }
            for row in rows
        },
    }
    target.publish(json.dumps(document, ensure_ascii=False, indent=2).encode())
    return True


def _is_partially_written(content: bytes | None) -> bool:
    if content is None or readable_text(content):
        return False
    return not content or (
        content.startswith(b"{") and content.count(b"{") > content.count(b"}")
    )


def read_baseline_values(spark: SparkSession, file_path: str) -> DataFrame:
    """Flatten a baseline document to one row per value, with a JSON pointer in ``location``. NaN becomes null."""
    document_df = validate_baselines(
        read_document(spark, file_path, BASELINE_PATH)
    ).select("baseline.*")

    def build_value(
        location: Column, text: Column | None = None, number: Column | None = None
    ) -> Column:
        number_value = F.nanvl(F.lit(number).cast("double"), F.lit(None)).alias(
            "number_value"
        )
        return F.struct(
            location.alias("location"),
            F.lit(text).cast("string").alias("text_value"),
            number_value,
        )

    def build_feature_name_value(name: Column, position: Column) -> Column:
        return build_value(F.format_string("/feature_cols/%d", position), name)

    def build_statistic_values(entry: Column) -> Column:
        locations = {
            name: F.format_string(f"/stats/%s/{name}", entry["key"])
            for name in STATISTIC_COLUMNS
        }
        return F.array(
            *(
                build_value(location, number=entry["value"][name])
                for name, location in locations.items()
            )
        )

    values = F.concat(
        F.array(build_value(F.lit("/created_at"), document_df["created_at"])),
        F.array(build_value(F.lit("/n_samples"), number=document_df["n_samples"])),
        F.transform("feature_cols", build_feature_name_value),
        F.flatten(F.transform(F.map_entries("stats"), build_statistic_values)),
    )
    return document_df.select(F.inline(values))


def get_latest_comparisons(documents_df: DataFrame) -> DataFrame:
    """Return each site's latest comparison report and its ``report_status``: read, unreadable or absent."""
    report_id = F.when(F.col("path") == COMPARISON_PATH, F.col("document_id"))
    status = F.when(F.col("document_id").isNull(), "absent").when(
        F.col("report").isNull(), "unreadable"
    )
    return (
        documents_df.groupBy(*SITE_KEYS)
        .agg(
            F.max(report_id).alias("document_id"),
            F.max_by("content", report_id).alias("content"),
        )
        .withColumn("report", _parse_content(_COMPARISON_SCHEMA))
        .select(
            *SITE_KEYS,
            "document_id",
            status.otherwise("read").alias("report_status"),
            F.col("report.generated_at")
            .try_cast("timestamp_ntz")
            .alias("generated_at"),
            F.col("report.individual_model_count").alias("individual_groups"),
            F.col("report.unified_model_count").alias("unified_groups"),
            "report.recommendation",
        )
    )
