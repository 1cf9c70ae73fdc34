"""Group each door's consecutive alerts into episodes to distinguish persistent faults from isolated anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.functions.numeric import finite_or_null
from doorpulse.functions.verdicts import is_alert
from doorpulse.operators.spread.ranking import number_rows
from doorpulse.schemas import MODEL_KEYS


def find_alert_episodes(results: DataFrame) -> DataFrame:
    """Return one row per streak of warning or danger results for each door and operation, across all scoring runs.

    Results are deduplicated to the latest verdict per movement, and those without a timestamp are dropped.
    Episodes are found with the gaps-and-islands technique: the difference between the row number over all results
    and the row number over alerts is constant within an episode. Both row numbers are computed over sorted ranges,
    so even the busiest door does not have to fit in a single task.
    """
    result_columns = [*MODEL_KEYS, "recorded_at", "result_no", "label", "score"]
    latest_result = F.max_by(
        F.struct(*result_columns), F.struct("predicted_at", "result_no")
    ).alias("newest")
    movements = (
        results.groupBy("result_id")
        .agg(latest_result)
        .select("newest.*")
        .filter("recorded_at IS NOT NULL")
    )
    numbered = materialise(
        number_rows(
            materialise(movements), MODEL_KEYS, ["recorded_at", "result_no"], "position"
        )
    )
    alerts = numbered.filter(is_alert(F.col("label"))).drop("group_rows")
    numbered_alerts = number_rows(alerts, MODEL_KEYS, ["position"], "alert_no")
    episodes = numbered_alerts.groupBy(
        *MODEL_KEYS, (F.col("position") - F.col("alert_no")).alias("others_before")
    ).agg(
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("ended_at"),
        F.count("*").alias("n_alerts"),
        F.count_if(F.col("label") == "danger").alias("n_danger"),
        F.max(finite_or_null("score")).alias("top_score"),
        (F.max("position") + 1).alias("position"),
    )
    next_results = numbered.select(
        *MODEL_KEYS, "position", F.col("recorded_at").alias("cleared_at")
    )
    with_cleared_at = materialise(
        episodes.join(next_results, [*MODEL_KEYS, "position"], "left")
    )
    return number_rows(with_cleared_at, MODEL_KEYS, ["position"], "episode_no").select(
        *MODEL_KEYS,
        "episode_no",
        "started_at",
        "ended_at",
        "n_alerts",
        "n_danger",
        "top_score",
        "cleared_at"
    )
