"""Score feature rows with stored models, averaging up to three detectors at each of two model levels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, materialise
from doorpulse.functions.identity import (
    format_operation,
    get_model_level,
    model_id,
    result_id,
)
from doorpulse.functions.numeric import alias_columns, round_half_up_sql
from doorpulse.functions.verdicts import (
    calibrated_score,
    score_to_label,
    score_distribution,
    two_sided_score,
)
from doorpulse.operators.deciders import DetectorScorer, build_feature_array
from doorpulse.operators.platforms import get_platform_models
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.training import ModelSet
from doorpulse.schemas import ALGORITHMS, FEATURES, LEVELS
from doorpulse.settings import Settings

# Default values for key columns that are missing from the feature table.
DEFAULT_KEYS = {"car": "1", "door": "1", "operation": "open"}

# The six models that score a row, keyed by the name used in the results.
_MODELS = {f"{level}_{name}": (level, name) for level in LEVELS for name in ALGORITHMS}

# Scores are rounded to four decimals; scaling them to whole numbers makes their sum exact.
_SCORE_UNITS = 10_000


class Ensemble:
    """The deployed models of both levels with their score distributions.

    When ``Settings.calibrated`` is set, a model stored without its decision value range produces a null score.
    """

    def __init__(self, model_set: ModelSet, settings: Settings = Settings()):
        self._settings = settings
        if settings.platform:
            model_set = get_platform_models(model_set, *settings.platform)
        is_unified = get_model_level(F.col("model_id")) == "unified"
        distributions_df = (
            model_set.distributions.withColumn("described", score_distribution())
            .groupBy("model_id")
            .agg(
                F.max("n_samples").alias("_weight"),
                *(
                    F.expr(
                        f"max(described) FILTER (WHERE algorithm = '{name}') AS _{name}"
                    )
                    for name in ALGORITHMS
                ),
            )
        )

        def load_distributions() -> tuple[DataFrame, int]:
            materialised_df = materialise(distributions_df)
            return materialised_df, materialised_df.count()

        individual, unified, (self._distributions, self._n_groups) = run_concurrently(
            model_set.models.sparkSession,
            partial(DetectorScorer, model_set.models.filter(~is_unified)),
            partial(DetectorScorer, model_set.models.filter(is_unified)),
            load_distributions,
        )
        self._deciders = {"individual": individual, "unified": unified}

    def model_scores(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return six rows per feature row, with each model's raw ``decision``, ``score`` and ``label``."""
        stack_args = ", ".join(
            f"'{lv}', '{name}', {m}_decision, {m}_score, {m}_label"
            for m, (lv, name) in _MODELS.items()
        )
        return self._verdicts(features_df, passthrough_cols).selectExpr(
            *passthrough_cols,
            f"stack({len(_MODELS)}, {stack_args}) AS (model_level, algorithm, decision, score, label)",
        )

    def judge(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the nested ensemble result for each row. Rows without models score 0."""
        thresholds = self._settings.thresholds
        n_models = " + ".join(f"int({model}_score IS NOT NULL)" for model in _MODELS)
        scaled_sum = " + ".join(
            f"zeroifnull(rint({model}_score * {_SCORE_UNITS}))" for model in _MODELS
        )
        details = ", ".join(
            f"struct('{model}' AS name, {model}_score AS score, {model}_label AS label, '{level}' AS source)"
            for model, (level, _) in _MODELS.items()
        )
        to_struct = f"(name, value) -> IF(value IS NULL, NULL, struct(name, {round_half_up_sql('value', 4)} AS value))"
        mean_score = f"units / (greatest(n_models, 1) * {_SCORE_UNITS})"
        return (
            self._verdicts(features_df, passthrough_cols)
            .selectExpr("*", f"{n_models} AS n_models", f"{scaled_sum} AS units")
            .select(
                *passthrough_cols,
                result_id().alias("result_id"),
                "recorded_at",
                *DEFAULT_KEYS,
                format_operation(F.col("operation")).alias("action"),
                F.expr(
                    f"floor(units / greatest(n_models, 1) + 0.5D) / {_SCORE_UNITS} AS score"
                ),
                score_to_label(mean_score, thresholds.warning, thresholds.danger).alias(
                    "label"
                ),
                F.expr(f"array({details}) AS model_details"),
                F.expr(
                    f"array_compact(zip_with(array{FEATURES}, values, {to_struct})) AS features"
                ),
                "n_models",
            )
        )

    def _verdicts(
        self, features_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return the rows with ``<model>_decision``, ``<model>_score`` and ``<model>_label`` for each model.

        Both levels are scored on the same row, so rows never need to be duplicated and regrouped.
        """
        defaults = {"recorded_at": "CAST(NULL AS timestamp_ntz)"} | {
            k: f"'{v}'" for k, v in DEFAULT_KEYS.items()
        }
        key_exprs = [
            name if name in features_df.columns else f"{default} AS {name}"
            for name, default in defaults.items()
        ]
        df = features_df.select(
            *passthrough_cols,
            *map(F.expr, key_exprs),
            build_feature_array(features_df).alias("values"),
        )
        df = self._decisions(df)
        score_fn = calibrated_score if self._settings.calibrated else two_sided_score
        for level in LEVELS:
            keyed_df = df.withColumn("model_id", model_id(level))
            joined_df = skew_aware_join(
                keyed_df,
                self._distributions,
                ["model_id"],
                "_weight",
                "left",
                self._n_groups,
            )
            scores = {
                f"{level}_{name}": score_fn(f"{level}_{name}_decision", f"_{name}")
                for name in ALGORITHMS
            }
            df = joined_df.select(*df.columns, *alias_columns(scores))
        thresholds = self._settings.thresholds
        return df.withColumns(
            {f"{model}_score": F.round(model, 4) for model in _MODELS}
            | {
                f"{model}_label": score_to_label(
                    model, thresholds.warning, thresholds.danger
                )
                for model in _MODELS
            }
        )

    def _decisions(self, df: DataFrame) -> DataFrame:
        """Add each model's raw decision value.

        Levels with broadcast models share one JVM-to-Python round trip, which transfers only keys and values.
        """
        udf_cols = {
            level: scorer.in_place(model_id(level))
            for level, scorer in self._deciders.items()
        }
        result_df = df
        for level, scorer in self._deciders.items():
            if udf_cols[level] is None:
                scored_df = scorer.decide(
                    result_df.withColumn("model_id", model_id(level))
                )
                result_df = scored_df.select(
                    *result_df.columns, F.struct(*ALGORITHMS).alias(level)
                )
        result_df = result_df.withColumns(
            {level: column for level, column in udf_cols.items() if column is not None}
        )
        decisions = (
            f"{level}.{name}.decision AS {model}_decision"
            for model, (level, name) in _MODELS.items()
        )
        return result_df.selectExpr(*df.columns, *decisions)
