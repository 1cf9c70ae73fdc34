"""Train the chosen detectors on all groups, and describe how they score their own training rows."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, materialise
from doorpulse.functions.identity import get_model_level
from doorpulse.functions.numeric import alias_columns
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.functions.verdicts import EPSILON, training_score
from doorpulse.operators.blocks import TrainingSet
from doorpulse.operators.detectors import DETECTORS
from doorpulse.operators.detectors.base import FitResult
from doorpulse.operators.groups import (
    explode_model_groups,
    filter_lookback_window,
    with_row_ids,
)
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.schemas import ALGORITHMS, MODEL_STORE_TYPES
from doorpulse.settings import Settings

SCORE_STATISTICS = ("score_mean", "score_std", "score_p95", "score_p99")

_TAIL_QUANTILES = {"p05": 0.05, "p01": 0.01}
DECISION_SUMMARY_COLUMNS = (
    "decision_min",
    "decision_max",
    "mean",
    "std",
    *_TAIL_QUANTILES,
)


@dataclass(frozen=True)
class ModelSet:
    """Everything that scoring needs: rows of ``MODEL_STORE`` and of ``SCORE_DISTRIBUTIONS``."""

    models: DataFrame
    distributions: DataFrame

    def updated_with(self, newer: "ModelSet") -> "ModelSet":
        """Keep every group that ``newer`` lacks, and take the others wholly from it.

        A detector only makes sense with the scaler it was fitted under, so groups are never mixed.
        """
        renewed = newer.distributions.select(
            F.col("model_id").alias("renewed_id")
        ).distinct()
        is_renewed = F.col("model_id") == F.col("renewed_id")
        stale = is_renewed & F.col("algorithm").isin(*ALGORITHMS)
        return ModelSet(
            self.models.join(renewed, is_renewed, "left_anti").unionByName(
                newer.models
            ),
            self.distributions.join(renewed, stale, "left_anti").unionByName(
                newer.distributions
            ),
        )


class Training:
    """The detectors of ``settings``, fitted side by side to every group of a training set."""

    def __init__(
        self, rows: TrainingSet, settings: Settings, trained_at: datetime | None = None
    ):
        self.rows = rows
        self._trained_at = trained_at or datetime.now()
        fitting = (
            partial(DETECTORS[name].fit, rows, settings) for name in settings.algorithms
        )
        self.fits = dict(
            zip(
                settings.algorithms, run_concurrently(rows.small.sparkSession, *fitting)
            )
        )

    def scores(self, algorithm: str) -> DataFrame:
        """A detector's decisions on its training rows with their ``score``: 1 for a group's most unusual row."""
        decisions = self.fits[algorithm].decisions
        ranges = decisions.groupBy("model_id").agg(
            *alias_columns(_decision_range_aggregates())
        )
        return self.rows.census.join(decisions, ranges).withColumn(
            "score", training_score("decision")
        )

    def outliers(
        self, algorithm: str, unusualness: str, quantile: float = 0.99
    ) -> DataFrame:
        """A detector's training rows with ``is_outlier``: whether a number exceeds its quantile in the group."""
        decisions = self.fits[algorithm].decisions
        census = self.rows.census
        sizes = {"n_samples": F.count("*")}
        limits = exact_quantiles(
            decisions,
            ["model_id"],
            unusualness,
            {"limit": quantile},
            sizes,
            census.largest,
        )
        return census.join(decisions, limits).withColumn(
            "is_outlier", F.col(unusualness) > F.col("limit")
        )

    @cached_property
    def distributions(self) -> DataFrame:
        """One row of ``SCORE_DISTRIBUTIONS`` per fitted model.

        A score falls linearly as its decision rises, so one pass over the decisions describes both.
        """
        decisions = self._of_all_fits(
            lambda fit: fit.decisions.select("model_id", "decision")
        )
        totals = {
            **_decision_range_aggregates(),
            "mean": F.avg("decision"),
            "std": F.stddev_pop("decision"),
        }
        keys = ["model_id", "algorithm"]
        summary = exact_quantiles(
            decisions,
            keys,
            "decision",
            _TAIL_QUANTILES,
            totals,
            self.rows.census.largest,
        )
        described = summary.select(
            "model_id",
            "algorithm",
            get_model_level(F.col("model_id")).alias("model_level"),
            "n_samples",
            self._feature_cols(),
            *score_statistics(),
            timestamp_ntz_literal(self._trained_at).alias("trained_at"),
            "decision_min",
            "decision_max",
        )
        return materialise(described)

    def models(self) -> DataFrame:
        """Rows of ``MODEL_STORE``: each group's scaler and its fitted detectors."""
        return self._store_rows(self.rows.scalers())

    def model_set(self) -> ModelSet:
        """What can be deployed. A group whose fits all failed is left out, scaler included."""
        scalers = self.rows.scalers().join(self.distributions, "model_id", "left_semi")
        return ModelSet(self._store_rows(scalers), self.distributions)

    def problems(self) -> DataFrame:
        """The fits that failed or did not converge."""
        return self._of_all_fits(lambda fit: fit.problems).select(
            "model_id", "algorithm", "problem"
        )

    def _of_all_fits(self, table: Callable[[FitResult], DataFrame]) -> DataFrame:
        return _union_all(
            table(fit).withColumn("algorithm", F.lit(name))
            for name, fit in self.fits.items()
        )

    def _store_rows(self, scalers: DataFrame) -> DataFrame:
        detectors = (
            fit.artifacts.withColumnRenamed("artifact", name)
            for name, fit in self.fits.items()
        )
        return _union_all(
            map(
                _to_store_schema,
                [scalers.select("*", self._feature_cols()), *detectors],
            )
        )

    def _feature_cols(self) -> Column:
        return F.lit(list(self.rows.feature_names)).alias("feature_cols")


def select_training_rows(
    features: DataFrame, settings: Settings, as_of: datetime
) -> DataFrame:
    """The rows and columns of a feature table that the settings admit to a training at ``as_of``."""
    return filter_lookback_window(features, as_of, settings.train_days).drop(
        *settings.excluded_features
    )


def train(
    features: DataFrame, settings: Settings = Settings(), as_of: datetime | None = None
) -> Training:
    """Train on a feature table: on the levels, and the days before ``as_of``, that the settings ask for."""
    as_of = as_of or datetime.now()
    rows = with_row_ids(select_training_rows(features, settings, as_of))
    return Training(
        Scaling(explode_model_groups(rows, settings.levels)).training_set(),
        settings,
        as_of,
    )


def summarise_decisions(decisions: np.ndarray) -> dict[str, float]:
    """Inside a task, the ``DECISION_SUMMARY`` of all of one model's training decisions."""
    tails = np.quantile(decisions, list(_TAIL_QUANTILES.values()))
    return dict(
        zip(
            DECISION_SUMMARY_COLUMNS,
            (
                decisions.min(),
                decisions.max(),
                decisions.mean(),
                decisions.std(),
                *tails,
            ),
        )
    )


def score_statistics() -> list[Column]:
    """The ``SCORE_STATISTICS`` of a model, from its ``DECISION_SUMMARY``."""
    spread = F.col("decision_max") - F.col("decision_min")
    return [
        training_score("mean").alias("score_mean"),
        F.when(spread >= EPSILON, F.col("std") / spread)
        .otherwise(0.0)
        .alias("score_std"),
        training_score("p05").alias("score_p95"),
        training_score("p01").alias("score_p99"),
    ]


def _decision_range_aggregates() -> dict[str, Column]:
    return {
        "n_samples": F.count("*"),
        "decision_min": F.min("decision"),
        "decision_max": F.max("decision"),
    }


def _to_store_schema(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("model_level", get_model_level(F.col("model_id")))
    absent = {
        name: f"CAST(NULL AS {kind})"
        for name, kind in MODEL_STORE_TYPES.items()
        if name not in rows.columns
    }
    return rows.selectExpr(
        *(f"{absent.get(name, name)} AS {name}" for name in MODEL_STORE_TYPES)
    )


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
