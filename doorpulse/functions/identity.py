"""Parse recording metadata from file names and preambles, and derive ids from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorpulse.functions.times import format_timestamp

UNKNOWN = "unknown"

# Keywords that loggers and staff use for the two door operations. Open takes precedence if a file name has both.
OPEN_KEYWORD = "開動作"
CLOSE_KEYWORD = "閉動作"

_FILENAME_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def or_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def parse_filename_timestamp(filename: Column) -> Column:
    """Parse the ``yyyyMMddHHmmss`` prefix before the first underscore; null if missing or invalid."""
    prefix = F.substring_index(filename, "_", 1)
    timestamp_str = F.regexp_replace(
        prefix, _FILENAME_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    )
    return F.when(
        prefix.rlike(_FILENAME_TIMESTAMP_PATTERN),
        timestamp_str.try_cast("timestamp_ntz"),
    )


def parse_operation(filename: Column, operation_raw: Column) -> Column:
    """Parse ``open`` or ``close`` from the file name, falling back to the raw preamble value."""
    return (
        F.when(filename.contains(OPEN_KEYWORD), "open")
        .when(filename.contains(CLOSE_KEYWORD), "close")
        .otherwise(or_unknown(operation_raw))
    )


def format_operation(operation: Column) -> Column:
    """Format the operation for display in notifications and the dashboard."""
    return (
        F.when(operation == "open", OPEN_KEYWORD)
        .when(operation == "close", CLOSE_KEYWORD)
        .otherwise(operation)
    )


def model_id(level: str) -> Column:
    """Build the model id for the given level from the ``car``, ``door`` and ``operation`` columns."""
    if level == "individual":
        return F.concat(
            F.lit("car"), "car", F.lit("_door"), "door", F.lit("_"), "operation"
        )
    return F.concat(F.lit("unified_"), "operation")


def get_model_level(model: Column) -> Column:
    return F.when(model.startswith("unified_"), "unified").otherwise("individual")


def result_id() -> Column:
    """Build the id of a scored door operation. It is not unique across duplicate files or across stations."""
    return F.concat_ws(
        "_",
        F.coalesce(format_timestamp(F.col("recorded_at")), F.lit("")),
        "car",
        "door",
        "operation",
    )
