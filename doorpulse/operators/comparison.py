"""Compare trained models by the standard deviation of their training scores and recommend the most stable one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.numeric import finite_or_null
from doorpulse.operators.spread.ranking import number_rows
from doorpulse.schemas import LEVELS

# Display text for the recommendation and the retraining notification.
LEVEL_NAMES = {"individual": "個別モデル", "unified": "統合モデル"}
RECOMMENDATION = "推奨: %s / %s （score_std=%.4f が最小で最も安定）"
NO_RECOMMENDATION = "データ不足のため推奨不可"
FACT_TITLES = {
    "individual_groups": "個別モデル数",
    "unified_groups": "統合モデル数",
    "recommendation": "推奨",
}
FACT_PLACEHOLDERS = {
    "individual_groups": "-",
    "unified_groups": "-",
    "recommendation": "情報なし",
}

REPORT_ORDER = ("model_level", "model_id", "algorithm")


def _most_stable_model() -> Column:
    """Return an aggregate that selects the model with the lowest ``score_std``, breaking ties by report order."""
    return F.min(
        F.when(
            finite_or_null("score_std").isNotNull(),
            F.struct("score_std", *REPORT_ORDER),
        )
    )


def _group_counts() -> list[Column]:
    """Return aggregates that count the distinct model groups at each level."""
    return [
        F.count_distinct(
            F.when(F.col("model_level") == level, F.col("model_id"))
        ).alias(f"{level}_groups")
        for level in LEVELS
    ]


def build_comparison_report(distributions: DataFrame) -> DataFrame:
    """Return one numbered row per model, with p95 and p99 scores as suggested thresholds for individual models."""
    is_individual = F.col("model_level") == "individual"
    most_stable = distributions.agg(_most_stable_model()).scalar()
    return number_rows(distributions, [], REPORT_ORDER, "row_no").select(
        "row_no",
        *REPORT_ORDER,
        "score_mean",
        "score_std",
        F.when(is_individual, F.col("score_p95")).alias("threshold_warning"),
        F.when(is_individual, F.col("score_p99")).alias("threshold_danger"),
        F.struct("score_std", *REPORT_ORDER)
        .eqNullSafe(most_stable)
        .alias("recommended"),
    )


def _level_name() -> Column:
    return F.when(
        F.col("model_level") == "individual", LEVEL_NAMES["individual"]
    ).otherwise(LEVEL_NAMES["unified"])


def comparison_sheet(report: DataFrame) -> DataFrame:
    """Format the report for staff, sorted by row number and with display names for the model levels."""
    metric_names = ("score_mean", "score_std", "threshold_warning", "threshold_danger")
    metric_cols = (finite_or_null(name).alias(name) for name in metric_names)
    return report.orderBy("row_no").select(
        _level_name().alias("type"), "model_id", "algorithm", *metric_cols
    )


def build_comparison_summary(
    distributions: DataFrame, group_counts: Sequence[Column] | None = None
) -> DataFrame:
    """Return exactly one row with the group count per level and the recommended model, if any qualifies.

    A training run passes its own ``group_counts``, which include groups whose fits all failed.
    """
    recommendation = F.format_string(
        RECOMMENDATION, _level_name(), "algorithm", F.round("score_std", 4)
    )
    return (
        distributions.agg(
            *(group_counts or _group_counts()), _most_stable_model().alias("steadiest")
        )
        .select(*(f"{level}_groups" for level in LEVELS), "steadiest.*")
        .select(*(f"{level}_groups" for level in LEVELS), *REPORT_ORDER, "score_std")
        .withColumn(
            "recommendation",
            F.when(F.col("score_std").isNull(), NO_RECOMMENDATION).otherwise(
                recommendation
            ),
        )
    )


def with_placeholders(summaries: DataFrame) -> DataFrame:
    """Cast the summary fact columns to strings, using placeholders for nulls and missing columns."""
    fact_cols = {
        name: F.col(name) if name in summaries.columns else F.lit(None)
        for name in FACT_TITLES
    }
    return summaries.withColumns(
        {
            name: F.coalesce(value.cast("string"), F.lit(FACT_PLACEHOLDERS[name]))
            for name, value in fact_cols.items()
        }
    )


def build_retrain_facts(summaries: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot comparison summaries into numbered title/value rows, retaining ``id_cols``."""
    stack_args = ", ".join(
        f"{number}, '{title}', {name}"
        for number, (name, title) in enumerate(FACT_TITLES.items(), 1)
    )
    stack_expr = f"stack({len(FACT_TITLES)}, {stack_args}) AS (fact_no, title, value)"
    return with_placeholders(summaries).selectExpr(*id_cols, stack_expr)


def summarise_by_algorithm(distributions: DataFrame) -> DataFrame:
    """Aggregate score means and standard deviations by algorithm and model level (individual or unified)."""
    std = finite_or_null("score_std")
    return distributions.groupBy("algorithm", "model_level").agg(
        F.count("*").alias("n_models"),
        F.sum("n_samples").alias("n_samples"),
        F.avg(finite_or_null("score_mean")).alias("mean_score"),
        F.avg(std).alias("mean_std"),
        F.min(std).alias("min_std"),
        F.max(std).alias("max_std"),
        _most_stable_model()["model_id"].alias("steadiest_model_id"),
    )
