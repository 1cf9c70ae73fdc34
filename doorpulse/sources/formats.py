"""CSV and JSON readers and writers configured for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreNullFields": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer with a header, RFC 4180 quoting and no whitespace trimming."""
    return df.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that parses empty fields as null and quoted empty fields as empty strings.

    Spark only distinguishes the two if ``nullValue`` is a sentinel that never occurs in the data.
    """
    return spark.read.options(multiLine=True, nullValue="\x00null\x00", **_CSV_OPTIONS)


def json_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 JSON Lines writer that preserves null fields and microsecond precision."""
    return df.write.format("json").options(**_JSON_OPTIONS)


def read_json(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read JSON Lines recursively from ``paths``. Malformed records fail the read instead of becoming nulls."""
    return (
        spark.read.options(recursiveFileLookup=True, mode="FAILFAST", **_JSON_OPTIONS)
        .schema(schema)
        .json(paths)
    )
