"""Read and write results as standalone JSON documents for web pages and other tools.

Documents use objects keyed by name, such as ``{"features": {"energy": 4.2}}``, where the tables use arrays.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.numeric import finite_or_null_sql
from doorpulse.functions.times import format_run_name, format_timestamp
from doorpulse.operators.alerts import summarise_runs
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.ranking import number_rows

# Keeps each document at about 1 MB, small enough for a browser to load quickly.
RESULTS_PER_DOCUMENT = 1000

_DETAIL_FIELDS = "score: double, label: string, source: string"
_RESULT_NO_COMPARATOR = (
    "(a, b) -> int(a.result_no > b.result_no) - int(a.result_no < b.result_no)"
)

# Model details and features are first read as raw JSON strings because they may be either arrays or objects.
_RESULT_DOCUMENT_SCHEMA = """
    predicted_at string,
    results array<struct<
        result_no: bigint, result_id: string, id: string, recorded_at: string, datetime: string, car: string,
        door: string, side: string, operation: string, action: string, score: double, label: string,
        model_details: string, features: string>>"""


def read_result_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read results from the documents at or under ``path``, each with one run's ``predicted_at`` and ``results``.

    Entries may follow the result table schema or the ``build_result_documents`` format. A missing
    ``result_no`` defaults to the entry's 1-based position.
    """
    documents = spark.read.json(
        path,
        _RESULT_DOCUMENT_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    entries = documents.select("predicted_at", F.posexplode("results"))
    detail_exprs = "entry.value.score, entry.value.label, entry.value.source"
    return entries.select("predicted_at", "pos", "col.*").selectExpr(
        "coalesce(result_no, pos + 1) AS result_no",
        "CAST(predicted_at AS timestamp_ntz)",
        "coalesce(result_id, id) AS result_id",
        "try_cast(coalesce(recorded_at, datetime) AS timestamp_ntz) AS recorded_at",
        *("car", "door", "side", "operation", "action", "score", "label"),
        _json_to_array_sql(
            "model_details", _DETAIL_FIELDS, f"struct<{_DETAIL_FIELDS}>", detail_exprs
        ),
        _json_to_array_sql("features", "value: double", "double", "entry.value"),
    )


def build_result_documents(
    results: DataFrame, per_document: int = RESULTS_PER_DOCUMENT
) -> DataFrame:
    """Paginate each run into numbered JSON documents, each with the run's counts and one page of results.

    The output is strict JSON: non-finite numbers become null, and duplicate names keep their first entry.
    """
    detail_expr = f"struct({finite_or_null_sql('entry.score')} AS score, entry.label, entry.source)"
    entry = F.struct(
        "result_no",
        F.col("result_id").alias("id"),
        format_timestamp(F.col("recorded_at")).alias("datetime"),
        *("car", "door", "side", "operation", "action"),
        F.expr(f"{finite_or_null_sql('score')} AS score"),
        "label",
        F.expr(_array_to_map_sql("model_details", detail_expr)),
        F.expr(_array_to_map_sql("features", finite_or_null_sql("entry.value"))),
    )
    pages = (
        number_rows(results, ["predicted_at"], ["result_no"], "position")
        .groupBy(
            "predicted_at",
            F.ceil(F.col("position") / per_document).alias("document_no"),
        )
        .agg(F.expr("count(*) AS n_results"), F.collect_list(entry).alias("entries"))
    )
    summaries = summarise_runs(results)
    document = F.struct(
        *summaries.columns,
        "document_no",
        F.ceil(F.col("total") / per_document).alias("n_documents"),
        F.expr(f"array_sort(entries, {_RESULT_NO_COMPARATOR}) AS results"),
    )
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return skew_aware_join(pages, summaries, ["predicted_at"], "total").select(
        "predicted_at",
        "document_no",
        "n_results",
        F.to_json(document, options).alias("document"),
    )


def document_writer(documents: DataFrame) -> DataFrameWriter:
    """Return a writer for the output of ``build_result_documents``.

    Each document is written as the only file in its ``run=<run>/document_no=<number>`` partition.
    """
    files = documents.select(
        format_run_name(F.col("predicted_at")).alias("run"), "document_no", "document"
    )
    return files.write.format("text").partitionBy("run", "document_no")


def _json_to_array_sql(
    column: str, element_fields: str, map_value_type: str, map_value_exprs: str
) -> str:
    """Build SQL that parses a JSON array of named entries, or an object keyed by name, into an array of structs."""
    map_entries = f"map_entries(from_json({column}, 'map<string, {map_value_type}>'))"
    return f"""IF(
        startswith({column}, '{{'),
        transform({map_entries}, entry -> struct(entry.key AS name, {map_value_exprs})),
        from_json({column}, 'array<struct<name: string, {element_fields}>>')) AS {column}"""


def _array_to_map_sql(column: str, value_expr: str) -> str:
    """Build SQL that converts an array of structs to a map of name to ``value_expr``, using each name's first entry."""
    deduplicated = f"filter({column}, (entry, i) -> array_position({column}.name, entry.name) = i + 1)"
    all_distinct = (
        f"size(array_except({column}.name, array(string(NULL)))) = size({column})"
    )
    entries = f"IF({all_distinct}, {column}, {deduplicated})"
    return f"map_from_entries(transform({entries}, entry -> struct(entry.name, {value_expr}))) AS {column}"
