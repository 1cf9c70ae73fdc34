"""Convert detector decision values to scores between 0 and 1, labels and display values.

Numeric arguments are passed as column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorpulse.functions.identity import UNKNOWN
from doorpulse.functions.numeric import (
    finite_or_null,
    finite_or_null_sql,
    round_half_up,
)
from doorpulse.schemas import LABELS

# Smaller differences are floating-point noise: features are treated as constant and decision values as equal.
EPSILON = 1e-9


def _clamp_unit(expr: str) -> str:
    """Build SQL that clamps a value to [0, 1]. ``greatest`` skips nulls, so null becomes 0."""
    return f"least(greatest({expr}, 0D), 1D)"


def _normalise_decision_sql(decision: str, lower: str, upper: str) -> str:
    return f"IF({upper} - {lower} >= {EPSILON}, 1 - ({decision} - {lower}) / ({upper} - {lower}), NULL)"


def _logistic_score_sql(z_score: str) -> str:
    """Build SQL that applies a logistic curve to a z-score: 0.27 at z = 0 and 0.5 at z = 2."""
    return f"1 / (1 + exp(-0.5D * ({z_score} - 2)))"


def normalise_decision(decision: str) -> Column:
    """Min-max scale by the training range: 1 at ``decision_min``, 0 at ``decision_max``; null if they are equal."""
    return F.expr(_normalise_decision_sql(decision, "decision_min", "decision_max"))


def training_score(decision: str) -> Column:
    """Score a training row as in ``normalise_decision``, clamped to [0, 1]; 0 if its group's decisions are all equal."""
    return F.expr(
        _clamp_unit(_normalise_decision_sql(decision, "decision_min", "decision_max"))
    )


def score_distribution() -> Column:
    """Build a struct of scoring statistics from a ``SCORE_DISTRIBUTIONS`` row, with null for non-finite values."""
    stat_columns = ("score_mean", "score_std", "decision_min", "decision_max")
    return F.struct(*(finite_or_null(name).alias(name) for name in stat_columns))


def two_sided_score(decision: str, distribution: str) -> Column:
    """Score a raw decision value by its absolute distance from the mean training score.

    The mean defaults to 0 and the standard deviation to 1. Without a ``score_distribution``, the decision value
    is mapped linearly. A distribution with zero variance gives a score of 0.
    """
    mean = f"coalesce({distribution}.score_mean, 0D)"
    std = f"coalesce({distribution}.score_std, 1D)"
    return F.expr(f"""CASE
        WHEN {decision} IS NULL THEN NULL
        WHEN {distribution} IS NULL THEN {_clamp_unit(f"0.5D - 0.5D * {decision}")}
        WHEN {std} = 0 THEN 0D
        ELSE {_logistic_score_sql(f"abs({decision} - {mean}) / {std}")} END""")


def calibrated_score(decision: str, distribution: str) -> Column:
    """Compute a one-sided anomaly score from a decision value normalised to the model's training range.

    Return null if a statistic is missing or the training range is empty, and 0 if the variance is zero.
    """
    normalised = _normalise_decision_sql(
        decision, f"{distribution}.decision_min", f"{distribution}.decision_max"
    )
    deviation = f"({normalised} - {distribution}.score_mean)"
    std = f"{distribution}.score_std"
    return F.expr(f"""CASE
        WHEN {finite_or_null_sql(decision)} + {deviation} + {std} IS NULL THEN NULL
        WHEN {std} > 0 THEN {_logistic_score_sql(f"greatest({deviation} / {std}, 0D)")}
        ELSE 0D END""")


def score_to_label(
    score: str, warning_threshold: str | float, danger_threshold: str | float
) -> Column:
    """Map a score to a label using inclusive lower thresholds; a null score maps to unknown."""
    return F.expr(f"""CASE
        WHEN {score} IS NULL THEN '{UNKNOWN}'
        WHEN {score} >= double({danger_threshold}) THEN 'danger'
        WHEN {score} >= double({warning_threshold}) THEN 'warning'
        ELSE 'normal' END""")


def valid_label_or_default(label: Column, otherwise: str = UNKNOWN) -> Column:
    return F.when(label.isin(*LABELS), label).otherwise(otherwise)


def is_alert(label: Column) -> Column:
    return label.isin("danger", "warning")


def score_or_zero(score: str) -> Column:
    return F.zeroifnull(finite_or_null(score))


def shown_score(score: str) -> Column:
    return F.zeroifnull(round_half_up(score, 3))


def bar_percent(score: str) -> Column:
    """Convert the score to a whole percentage, capped at 100. Round before scaling so 0.285 gives 29, not 28."""
    return F.rint(F.least(F.zeroifnull(round_half_up(score, 2)), F.lit(1.0)) * 100)
