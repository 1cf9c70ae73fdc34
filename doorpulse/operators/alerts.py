"""Scoring run reports for the maintenance crew: label counts, alert lists and the morning notification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.identity import or_unknown
from doorpulse.functions.numeric import finite_or_null, finite_or_null_sql
from doorpulse.functions.verdicts import (
    is_alert,
    valid_label_or_default,
    score_to_label,
    shown_score,
)
from doorpulse.operators.drift import get_baseline_stats
from doorpulse.operators.spread.ranking import number_rows, top_n_per_group
from doorpulse.schemas import ALGORITHMS, LEVELS
from doorpulse.settings import Thresholds

# Morning notification text, for runs with and without a danger result.
SUBJECT_PREFIX = {True: "【異常予兆あり】", False: "【正常】"}
STATUS_TEXT = {True: "異常の予兆が検出されました", False: "異常なし（正常範囲内）"}
COUNT_TITLES = {
    "total": "総判定数",
    "normal": "正常",
    "warning": "要注意",
    "danger": "異常予兆",
}
DOOR_TITLE = "%s号車%s番ドア"
SCORE_TEXT = "スコア: %.3f"

MAX_HEADLINE_DANGERS = 3


def label_counts() -> list[Column]:
    """Return aggregates that count results by label. Anything other than warning or danger counts as normal."""
    total = F.count("*")
    warning = F.count_if(F.col("label") == "warning")
    danger = F.count_if(F.col("label") == "danger")
    return [
        total.alias("total"),
        (total - warning - danger).alias("normal"),
        warning.alias("warning"),
        danger.alias("danger"),
        (danger > 0).alias("has_anomaly"),
    ]


def summarise_runs(results: DataFrame) -> DataFrame:
    return results.groupBy("predicted_at").agg(*label_counts())


def list_alerts(results: DataFrame) -> DataFrame:
    """Return each run's alerts, numbered by severity (danger before warning) and then in scoring order."""
    alerts = results.filter(is_alert(F.col("label"))).select(
        "result_no",
        "predicted_at",
        "label",
        "recorded_at",
        "car",
        "door",
        F.coalesce("side", F.lit("")).alias("side"),
        "action",
        shown_score("score").alias("score"),
    )
    prioritised = alerts.withColumn(
        "urgency", F.when(F.col("label") == "danger", 1).otherwise(2)
    )
    numbered = number_rows(
        prioritised, ["predicted_at"], ["urgency", "result_no"], "alert_no"
    )
    return numbered.select(*alerts.columns[:2], "alert_no", *alerts.columns[2:])


def build_notification_headlines(results: DataFrame) -> DataFrame:
    """Return the label counts, subject prefix and first few danger results for each run."""
    dangers = top_n_per_group(
        results.filter(F.col("label") == "danger"),
        ["predicted_at"],
        ["result_no"],
        MAX_HEADLINE_DANGERS,
    )
    item = F.struct("car", "door", shown_score("score").alias("score"))
    first_dangers = dangers.groupBy("predicted_at").agg(
        F.sort_array(F.collect_list(F.struct("place", item.alias("item"))))[
            "item"
        ].alias("first_dangers")
    )
    return (
        summarise_runs(results)
        .withColumn("subject_prefix", _anomaly_status_text(SUBJECT_PREFIX))
        .join(first_dangers, "predicted_at", "left")
        .withColumn("first_dangers", F.coalesce("first_dangers", F.array()))
    )


def build_notification_facts(headlines: DataFrame) -> DataFrame:
    """Explode headlines into numbered title/value pairs with a status line, for display in a chat card."""

    def build_fact(title: Column, value: Column) -> Column:
        return F.struct(title.alias("title"), value.alias("value"))

    count_facts = F.array(
        *(
            build_fact(F.lit(title), F.col(name).cast("string"))
            for name, title in COUNT_TITLES.items()
        )
    )
    door_facts = F.transform(
        "first_dangers",
        lambda d: build_fact(
            F.format_string(DOOR_TITLE, d["car"], d["door"]),
            F.format_string(SCORE_TEXT, d["score"]),
        ),
    )
    facts = headlines.select("*", F.posexplode(F.concat(count_facts, door_facts)))
    status = _anomaly_status_text(STATUS_TEXT).alias("status_text")
    return facts.select(
        "predicted_at", status, (F.col("pos") + 1).alias("fact_no"), "col.*"
    )


def _anomaly_status_text(messages: dict[bool, str]) -> Column:
    return F.when(F.col("has_anomaly"), messages[True]).otherwise(messages[False])


def get_highest_risk_doors(results: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` doors by danger score for each run, breaking ties by earliest result."""
    doors = (
        results.filter(
            (F.col("label") == "danger") & finite_or_null("score").isNotNull()
        )
        .groupBy("predicted_at", "car", "door")
        .agg(
            F.max("score").alias("top_score"),
            F.count("*").alias("n_danger"),
            F.min_by("result_no", F.struct(-F.col("score"), "result_no")).alias(
                "result_no"
            ),
        )
    )
    top_doors = top_n_per_group(
        doors, ["predicted_at"], [F.desc("top_score"), "result_no"], top_n
    )
    return top_doors.select(
        "predicted_at", "place", "car", "door", "top_score", "n_danger", "result_no"
    )


def get_top_deviating_features(
    results: DataFrame, baseline: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the features with the largest absolute z-score against the baseline for each warning or danger result.

    A score alone does not explain a door's fault. These features tell the crew what to inspect first.
    """
    result_cols = ["result_no", "predicted_at", "car", "door", "label"]
    entry = F.struct("feature", F.struct("baseline_mean", "baseline_std"))
    baseline_lookup = (
        get_baseline_stats(baseline)
        .agg(F.map_from_entries(F.collect_list(entry)))
        .scalar()
    )
    z_score = f"try_divide({finite_or_null_sql('f.value')} - known[f.name].baseline_mean, known[f.name].baseline_std)"
    deviations = f"transform(features, f -> struct(-abs({z_score}) AS nearness, f.name, f.value, {z_score} AS sigma))"
    top_deviations = (
        f"slice(sort_array(filter({deviations}, f -> f.sigma IS NOT NULL)), 1, {top_n})"
    )
    return (
        results.filter(is_alert(F.col("label")))
        .withColumn("known", baseline_lookup)
        .selectExpr(*result_cols, f"posexplode({top_deviations})")
        .selectExpr(
            *result_cols,
            "pos + 1 AS place",
            "col.name AS feature",
            "col.value",
            "col.sigma AS baseline_sigma",
        )
    )


def count_label_transitions(results: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count each run's results and doors by current label and the label they would get under ``thresholds``."""
    return results.groupBy(
        "predicted_at",
        valid_label_or_default(F.col("label")).alias("old_label"),
        score_to_label(
            finite_or_null_sql("score"), thresholds.warning, thresholds.danger
        ).alias("new_label"),
    ).agg(
        F.count("*").alias("n_results"),
        F.count_distinct("car", "door").alias("n_doors"),
    )


def suggest_thresholds(results: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Return the approximate 95th and 99th percentiles of historical scores per door, operation and model."""
    keys = ["car", "door", "operation"]
    scores = results.select(*keys, F.inline("model_details"))
    percentiles = F.percentile_approx("score", [0.95, 0.99], round(1 / relative_error))
    return (
        scores.filter(F.col("name").isNotNull() & finite_or_null("score").isNotNull())
        .groupBy(*keys, F.col("name").alias("model_name"))
        .agg(
            F.count("*").alias("n_scores"),
            F.max("score").alias("max_score"),
            percentiles[0].alias("threshold_warning"),
            percentiles[1].alias("threshold_danger"),
        )
    )


def get_model_detail(name: str) -> Column:
    """Return a result's first ``model_details`` entry with the given name, such as ``unified_lof``."""
    return F.get(F.filter("model_details", lambda entry: entry["name"] == name), 0)


def compute_level_agreement(results: DataFrame) -> DataFrame:
    """Count each pair of labels from the individual (per-door) and unified (pooled) models, by algorithm."""
    pairs = (
        F.struct(
            F.lit(name).alias("algorithm"),
            *(get_model_detail(f"{level}_{name}").alias(level) for level in LEVELS),
        )
        for name in ALGORITHMS
    )
    score_diff = finite_or_null("individual.score") - finite_or_null("unified.score")
    return (
        results.select(F.inline(F.array(*pairs)))
        .groupBy(
            "algorithm",
            *(or_unknown(f"{level}.label").alias(f"{level}_label") for level in LEVELS),
        )
        .agg(F.count("*").alias("n_results"), F.avg(score_diff).alias("mean_gap"))
    )
