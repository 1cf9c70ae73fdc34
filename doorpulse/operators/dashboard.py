"""Build the dashboard tables: paginated lists, filter counts, score charts and detail panels."""

from dataclasses import asdict, dataclass, fields
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorpulse.cluster import Limits
from doorpulse.functions.identity import or_unknown
from doorpulse.functions.numeric import finite_or_null, round_half_up
from doorpulse.functions.times import format_timestamp
from doorpulse.functions.verdicts import (
    bar_percent,
    valid_label_or_default,
    score_or_zero,
    shown_score,
)
from doorpulse.operators.spread.joins import broadcast_if_small
from doorpulse.operators.spread.ranking import number_rows, top_n_per_group

PAGE_SIZE = 20
TREND_POINTS = 40

RESULT_LIST_SCHEMA = """
    result_no bigint, predicted_at timestamp_ntz, position bigint, page bigint, pages bigint, shown_time string,
    car string, door string, side string, action string, shown_score double, bar_percent double, badge string"""


@dataclass(frozen=True)
class ResultFilter:
    """Exact-match filters on results. An empty field matches any value."""

    action: str = ""
    car: str = ""
    label: str = ""
    side: str = ""

    def condition(self) -> Column:
        return reduce(
            and_,
            (F.col(name) == value for name, value in asdict(self).items() if value),
            F.lit(True),
        )


def _page_number(position_col: str) -> Column:
    return F.ceil(F.col(position_col) / PAGE_SIZE)


def paginate_results(results: DataFrame) -> DataFrame:
    """Format results for display and assign row and page numbers within each run."""
    formatted = results.select(
        "result_no",
        "predicted_at",
        F.coalesce(format_timestamp(F.col("recorded_at")), F.lit("-")).alias(
            "shown_time"
        ),
        *("car", "door", "side", "action"),
        shown_score("score").alias("shown_score"),
        bar_percent("score").alias("bar_percent"),
        valid_label_or_default(F.col("label")).alias("badge"),
    )
    pagination_cols = (
        "position",
        _page_number("position").alias("page"),
        _page_number("group_rows").alias("pages"),
    )
    numbered = number_rows(formatted, ["predicted_at"], ["result_no"], "position")
    return numbered.select(
        *formatted.columns[:2], *pagination_cols, *formatted.columns[2:]
    )


def get_result_page(
    results: DataFrame, result_filter: ResultFilter, page: int
) -> DataFrame:
    """Return one page of matching results across all runs. Early pages use a top-N query to avoid a full sort."""
    if page < 1:
        raise ValueError("pages are numbered from 1")
    columns = [
        "result_no",
        "recorded_at",
        "car",
        "door",
        "side",
        "action",
        "score",
        "label",
    ]
    matches = results.filter(result_filter.condition()).select(*columns)
    page_end = page * PAGE_SIZE
    if page_end <= min(Limits.of(results).sort_values, 50 * PAGE_SIZE):
        numbered = top_n_per_group(matches, [], ["result_no"], page_end).withColumns(
            {
                "position": F.col("place").cast("bigint"),
                "group_rows": matches.agg(F.count("*")).scalar(),
            }
        )
    else:
        numbered = number_rows(matches, [], ["result_no"], "position")
    return numbered.filter(
        F.col("position").between(page_end - PAGE_SIZE + 1, page_end)
    ).select(
        "position",
        *columns,
        F.col("group_rows").alias("n_matches"),
        _page_number("group_rows").alias("pages"),
    )


def count_results_by_filter(results: DataFrame) -> DataFrame:
    """Count results and pages per run for every filter combination with at least one match.

    Results are pre-aggregated by the filter columns, so only the counts are exploded into filter combinations.
    """
    filter_cols = [field.name for field in fields(ResultFilter)]
    counts = (
        results.fillna("", filter_cols).groupBy("predicted_at", *filter_cols).count()
    )
    for name in filter_cols:
        counts = counts.withColumn(
            name, F.explode(F.array_distinct(F.array(F.lit(""), name)))
        )
    totals = counts.groupBy("predicted_at", *filter_cols).agg(
        F.sum("count").alias("n_results")
    )
    return totals.withColumn("pages", _page_number("n_results"))


def get_run_trend(results: DataFrame, n_points: int = TREND_POINTS) -> DataFrame:
    """Return the last ``n_points`` results of each run for its score chart."""
    return _get_trend_points(results, ["predicted_at"], ["result_no"], n_points)


def get_door_trend(results: DataFrame, n_points: int = TREND_POINTS) -> DataFrame:
    """Return the last ``n_points`` recordings per door and operation, each with its latest prediction."""
    latest = top_n_per_group(
        results, ["result_id"], [F.desc("predicted_at"), F.desc("result_no")], 1
    ).drop("place")
    timestamped = latest.filter(F.col("recorded_at").isNotNull())
    return _get_trend_points(
        timestamped,
        ["car", "door", "operation"],
        ["recorded_at", "result_no"],
        n_points,
    )


def _get_trend_points(
    results: DataFrame, keys: list[str], order_cols: list[str], n_points: int
) -> DataFrame:
    return top_n_per_group(
        results, keys, [F.desc(name) for name in order_cols], n_points
    ).select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(F.desc("place")))
        .alias("point_no"),
        "result_no",
        "recorded_at",
        score_or_zero("score").alias("score"),
        valid_label_or_default(F.col("label"), otherwise="normal").alias("label"),
    )


def build_model_panel(results: DataFrame) -> DataFrame:
    """Return one row per model score of each result."""
    name = F.col("name")
    prefix = F.concat("source", F.lit("_"))
    return _explode_entries(results, "model_details").select(
        "result_no",
        "entry_no",
        "source",
        F.when(name.startswith(prefix), F.substr(name, F.length(prefix) + 1))
        .otherwise(name)
        .alias("algorithm"),
        round_half_up("score", 3).alias("shown_score"),
        bar_percent("score").alias("bar_percent"),
        or_unknown(F.nullif("label", F.lit(""))).alias("label"),
    )


def build_feature_panel(results: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row per feature of each result, with its z-score relative to the baseline."""
    entries = _explode_entries(results, "features").withColumnRenamed("name", "feature")
    deviation = finite_or_null("value") - finite_or_null("mean")
    z_score = F.when(deviation.isNotNull() & (F.col("std") == 0), 0.0).otherwise(
        F.try_divide(deviation, finite_or_null("std"))
    )
    display_value = round_half_up("value", 3).alias("shown_value")
    return entries.join(
        broadcast_if_small(baseline, baseline.count(), 256), "feature", "left"
    ).select(
        "result_no",
        "entry_no",
        "feature",
        display_value,
        z_score.alias("baseline_sigma"),
    )


def _explode_entries(results: DataFrame, column: str) -> DataFrame:
    return results.select("result_no", F.posexplode(column)).selectExpr(
        "result_no", "pos + 1 AS entry_no", "col.*"
    )
