"""Validate, deduplicate and sort raw samples into an ordered signal for each recording.

Samples are packed into arrays before the shuffle, which moves one row per recording instead of hundreds.
Recordings too long for one row are deduplicated and then split into *segments*, bounded runs of consecutive
samples, so the output of a logger that never stops is distributed across many tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from doorpulse.cluster import Limits, materialise
from doorpulse.functions.numeric import (
    alias_columns,
    finite_or_null,
    finite_or_null_sql,
)
from doorpulse.operators.spread.arrow import drop_null_elements
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.ranking import number_rows
from doorpulse.schemas import READING_COLUMNS

# Recordings with fewer valid samples are too short to analyse.
MIN_SAMPLES = 10

# A valid sample has a finite time and left-channel current; the right channel is optional.
_IS_VALID_SQL = f"({finite_or_null_sql('t')} IS NOT NULL AND {finite_or_null_sql('current_left')} IS NOT NULL)"

# Array expressions for each signal in a segment. Non-nullable elements let Spark sort without boxing.
_RIGHT_CURRENT_SQL = "IF(borrowed, current_left, current_right)"
SIGNALS = {
    "current_left": "current_left",
    "current_right": _RIGHT_CURRENT_SQL,
    "combined": f"zip_with(current_left, {_RIGHT_CURRENT_SQL}, (l, r) -> coalesce((l + r) / 2, double('NaN')))",
}


@dataclass(frozen=True)
class Segments:
    """Recordings packed into arrays of sorted valid samples: one row each in ``whole``, several in ``split``.

    Columns in addition to the recording keys:
        seq, t, current_left, current_right: arrays with one element per sample, sorted by ascending seq.
            A missing right-channel current is stored as NaN because ``collect_list`` drops nulls.
        borrowed: true if the recording has no right channel, in which case the left is used instead.
        n_before: the number of valid samples in preceding segments.
        previous_left, previous_right: the currents of the last valid sample before this segment.
    """

    whole: DataFrame
    split: DataFrame | None = None

    def rows(self) -> DataFrame:
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def mark_as_whole(packed_df: DataFrame) -> DataFrame:
    """Add default segment context to unsplit recordings that already have sample arrays and ``borrowed``."""
    return packed_df.selectExpr(
        "*",
        "0L AS n_before",
        "double(NULL) AS previous_left",
        "double(NULL) AS previous_right",
    )


def pack_segments(
    points: DataFrame, carried: Sequence[str] = (), batchwise: bool = False
) -> Segments:
    """Pack recordings with enough valid samples into segments, passing through the ``carried`` columns.

    ``batchwise`` produces the same rows with less disk spill, at the cost of transferring data to Python.
    """
    max_samples = Limits.of(points).segment_samples
    oversized_df = materialise(
        points.groupBy("recording_id").count().where(f"count > {max_samples}")
    )
    n_oversized = oversized_df.count()

    def pack_whole_recordings(df: DataFrame) -> DataFrame:
        return mark_as_whole(
            _collect_sample_arrays(
                df, ["recording_id"], carried, MIN_SAMPLES, batchwise
            )
        )

    if not n_oversized:
        return Segments(pack_whole_recordings(points))

    keys = ["recording_id", "segment"]
    joined_df = skew_aware_join(
        points, oversized_df, ["recording_id"], "count", "left", n_oversized
    )
    deduplicated_df = materialise(
        joined_df.where("count IS NOT NULL").dropDuplicates(["recording_id", "seq"])
    )
    ranked_df = number_rows(deduplicated_df, ["recording_id"], ["seq"], "rank")
    packed_df = materialise(
        _collect_sample_arrays(
            ranked_df.withColumn("segment", F.ceil(F.col("rank") / max_samples)),
            keys,
            carried,
            0,
        )
    )
    split_df = skew_aware_join(
        packed_df.drop("borrowed"),
        _compute_segment_context(packed_df),
        keys,
        "n_before",
    )
    return Segments(
        pack_whole_recordings(joined_df.where("count IS NULL")),
        split_df.drop("segment"),
    )


def _collect_sample_arrays(
    points: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str],
    min_samples: int,
    batchwise: bool = False,
) -> DataFrame:
    """Collect each group's valid samples into arrays, sorted and deduplicated by ``seq``.

    Collecting one array per column is several times cheaper than collecting an array of structs.
    Higher-order array functions are interpreted, so arrays are only sorted and filtered when necessary.
    """
    column_exprs = {name: name for name in ("seq", *READING_COLUMNS, *carried)}
    column_exprs["current_right"] = (
        f"coalesce({finite_or_null_sql('current_right')}, double('NaN'))"
    )
    sort_sql = f"sort_array(arrays_zip({', '.join(column_exprs)}))"
    deduplicate_sql = (
        "filter(ranked, (sample, i) -> i = 0 OR sample.seq != ranked[i - 1].seq)"
    )
    samples = points.selectExpr(
        *keys,
        f"{_IS_VALID_SQL} AS valid",
        f"{finite_or_null_sql('current_right')} IS NULL AS borrowed",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
    aggregates = {
        name: F.expr(f"collect_list(IF(valid, {name}, NULL))") for name in column_exprs
    }
    if batchwise:
        samples = _collect_per_batch(samples, [*keys, "valid"], list(column_exprs))
        aggregates = {name: F.flatten(expr) for name, expr in aggregates.items()}
    return (
        samples.groupBy(*keys)
        .agg(F.expr("bool_and(borrowed) AS borrowed"), *alias_columns(aggregates))
        .selectExpr("*", "size(array_distinct(seq)) AS n_valid")
        .where(f"n_valid >= {min_samples}")
        .selectExpr(
            "*",
            f"IF(n_valid = size(seq) AND seq = sort_array(seq), NULL, {sort_sql}) AS ranked",
        )
        .selectExpr(
            "*", f"IF(n_valid = size(seq), ranked, {deduplicate_sql}) AS repaired"
        )
        .selectExpr(
            *keys,
            "borrowed",
            *(f"coalesce(repaired.{name}, {name}) AS {name}" for name in column_exprs),
        )
    )


def _collect_per_batch(
    samples: DataFrame, keys: list[str], value_columns: list[str]
) -> DataFrame:
    """Pre-aggregate samples within each Arrow batch so Spark does not sort individual rows and spill them to disk."""
    agg_columns = (F.collect_list(name).alias(name) for name in value_columns)
    schema = (
        samples.groupBy(*keys)
        .agg(F.bool_and("borrowed").alias("borrowed"), *agg_columns)
        .schema
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = pa.table(batch).group_by(keys, use_threads=False)
            packed_table = groups.aggregate(
                [("borrowed", "all"), *((name, "list") for name in value_columns)]
            )
            list_arrays = (
                drop_null_elements(packed_table[f"{name}_list"].combine_chunks())
                for name in value_columns
            )
            columns = [
                *(packed_table[name] for name in (*keys, "borrowed_all")),
                *list_arrays,
            ]
            yield from pa.Table.from_arrays(columns, schema=arrow_schema).to_batches()

    return samples.mapInArrow(aggregate_batches, schema)


def _compute_segment_context(packed_df: DataFrame) -> DataFrame:
    """Compute each segment's ``borrowed`` flag, sample offset and preceding currents without shuffling sample arrays."""
    recording_window = Window.partitionBy("recording_id")
    preceding_window = recording_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_sample_sql = "struct(element_at(current_left, -1) AS previous_left, element_at(current_right, -1) AS previous_right)"
    summaries = packed_df.selectExpr(
        "recording_id",
        "segment",
        "borrowed",
        "size(seq) AS n_valid",
        f"IF(size(seq) > 0, {last_sample_sql}, NULL) AS last",
    )
    context_df = summaries.select(
        "recording_id",
        "segment",
        F.bool_and("borrowed").over(recording_window).alias("borrowed"),
        F.coalesce(F.sum("n_valid").over(preceding_window), F.lit(0)).alias("n_before"),
        F.last("last", ignorenulls=True).over(preceding_window).alias("previous"),
        F.sum("n_valid").over(recording_window).alias("n_total"),
    )
    return context_df.where(f"n_total >= {MIN_SAMPLES}").selectExpr(
        "* EXCEPT (previous, n_total)", "previous.*"
    )


def unpack_segments(segments: DataFrame, steps: bool = False) -> DataFrame:
    """Explode segments into one row per valid sample, with ``point_no``, the three ``SIGNALS`` and ``right_from_left``.

    If ``steps`` is set, add a ``<signal>_step`` column per signal with its difference from the previous valid sample.
    """
    array_exprs = {
        field.name: field.name
        for field in segments.schema
        if isinstance(field.dataType, ArrayType)
    }
    context_columns = ("borrowed", "n_before", "previous_left", "previous_right")
    keys = [
        name
        for name in segments.columns
        if name not in (*array_exprs, *context_columns)
    ]
    sample_columns = [name for name in array_exprs if name != "current_right"]
    right = "nanvl(current_right, NULL)"
    right_before = "nanvl(right_before, NULL)"
    derived_exprs = [
        f"{right} AS current_right",
        f"(current_left + {right}) / 2 AS combined",
    ]
    array_exprs["current_right"] = _RIGHT_CURRENT_SQL
    if steps:
        previous_right = "IF(borrowed, previous_left, previous_right)"
        array_exprs["left_before"] = (
            "slice(concat(array(previous_left), current_left), 1, size(t))"
        )
        array_exprs["right_before"] = (
            f"slice(concat(array({previous_right}), {_RIGHT_CURRENT_SQL}), 1, size(t))"
        )
        derived_exprs += [
            "current_left - left_before AS current_left_step",
            f"{right} - {right_before} AS current_right_step",
            f"(current_left + {right}) / 2 - (left_before + {right_before}) / 2 AS combined_step",
        ]
    passthrough_columns = [*keys, "borrowed", "n_before"]
    return (
        segments.selectExpr(
            *passthrough_columns,
            *(f"{expr} AS {name}" for name, expr in array_exprs.items()),
        )
        .selectExpr(
            *passthrough_columns,
            f"posexplode(arrays_zip({', '.join(array_exprs)})) AS (index, sample)",
        )
        .selectExpr(
            *keys,
            "n_before + index + 1 AS point_no",
            "borrowed AS right_from_left",
            "sample.*",
        )
        .selectExpr(
            *keys, "point_no", "right_from_left", *sample_columns, *derived_exprs
        )
    )


def compute_quality_by_door(points: DataFrame) -> DataFrame:
    """Compute data quality counts per door: duplicate and invalid samples, and dropped or incomplete recordings.

    Distinct samples are counted using 64-bit bitmaps, which keeps the shuffle small.
    """
    is_valid = F.expr(_IS_VALID_SQL)
    has_right = finite_or_null("current_right").isNotNull()
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("seq", F.lit(64)).cast("int")
    )
    bucket_stats = points.groupBy(
        "door_id", "recording_id", F.shiftright("seq", 6)
    ).agg(
        F.count("*").alias("n_rows"),
        F.bit_count(F.bit_or(bit_mask)).alias("n_samples"),
        F.bit_count(F.bit_or(F.when(is_valid, bit_mask).otherwise(0))).alias("n_valid"),
        F.bool_or(has_right).alias("has_right"),
        F.bool_or(is_valid & ~has_right).alias("has_gap"),
    )
    recording_stats = bucket_stats.groupBy("door_id", "recording_id").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_samples", "n_valid")),
        F.when(F.sum("n_valid") < MIN_SAMPLES, "too_short")
        .when(~F.bool_or("has_right"), "one_channel")
        .when(F.bool_or("has_gap"), "right_gaps")
        .otherwise("complete")
        .alias("condition"),
    )
    return recording_stats.groupBy("door_id").agg(
        F.sum("n_samples").alias("n_samples"),
        (F.sum("n_rows") - F.sum("n_samples")).alias("repeated_rows"),
        (F.sum("n_samples") - F.sum("n_valid")).alias("invalid_samples"),
        F.count("*").alias("n_recordings"),
        *(
            F.count_if(F.col("condition") == condition).alias(condition)
            for condition in ("too_short", "one_channel", "right_gaps", "complete")
        ),
    )
