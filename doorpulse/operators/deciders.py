"""Apply stored detectors to feature rows. Each row names its model, which brings its own scaler."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits, run_concurrently, materialise
from doorpulse.functions.numeric import finite_or_null_array
from doorpulse.operators.blocks import target_block_rows
from doorpulse.operators.detectors import DETECTORS, forest
from doorpulse.operators.detectors.failures import INFRASTRUCTURE_ERRORS, format_error
from doorpulse.operators.spread.arrow import (
    to_matrix,
    to_struct_array,
    matrix_to_list_array,
)
from doorpulse.operators.spread.joins import broadcast_if_small, skew_aware_join
from doorpulse.operators.spread.lookup import Evaluator, ModelLookup
from doorpulse.schemas import ALGORITHMS, ARTIFACT_CONTENT, FEATURES

_VECTOR_BYTES = 8 * (len(FEATURES) + 4)


def build_feature_array(rows: DataFrame) -> Column:
    """All features in order, null where a value or a whole column is missing."""
    columns = set(rows.columns)
    return finite_or_null_array(
        [name if name in columns else "NULL" for name in FEATURES]
    )


def artifact_bytes(algorithm: str) -> str:
    """SQL for a stored detector's size in memory, measured on a single one of its nested columns."""
    entries, entry_bytes = {
        "isolation_forest": (
            "flatten(isolation_forest.trees.feature)",
            forest.NODE_BYTES,
        ),
        "lof": ("lof.refs.density", _VECTOR_BYTES),
        "one_class_svm": ("one_class_svm.support.alpha", _VECTOR_BYTES),
    }[algorithm]
    return f"greatest(size({entries}), 0) * {entry_bytes}L"


class DetectorScorer:
    """Stored detectors, ready to be applied to any number of tables or stream batches.

    The store is measured first. One within the broadcast limit is applied where the rows lie. A larger one
    meets the rows in a shuffle, and its detectors that are cut into parts then run as jobs of their own.
    """

    def __init__(self, models: DataFrame, algorithms: Sequence[str] = ALGORITHMS):
        self._parts = models.filter("part IS NOT NULL")
        row_bytes = " + ".join(
            [str(2 * _VECTOR_BYTES), *map(artifact_bytes, algorithms)]
        )
        measured = models.selectExpr(
            "count(part) AS n_parts",
            f"zeroifnull(sum({row_bytes})) AS all_bytes",
            f"zeroifnull(sum({row_bytes}) FILTER (WHERE part IS NULL)) AS whole_bytes",
            *(
                f"bool_or(part IS NOT NULL AND {artifact_bytes(name)} > 0) AS {name}"
                for name in algorithms
            ),
        ).first()
        self._n_parts = measured["n_parts"]
        self._in_parts = []
        size_bytes = measured["all_bytes"]
        if size_bytes > Limits.of(models).broadcast_bytes:
            self._in_parts = [name for name in algorithms if measured[name]]
            models = models.filter("part IS NULL")
            size_bytes = measured["whole_bytes"]
        used = models.select("model_id", "feature_cols", "scaler", *algorithms)
        self._lookup = ModelLookup(used, "model_id", size_bytes)
        self._added = ", ".join(
            f"{name} struct<{DETECTORS[name].DECISION_FIELDS}>" for name in algorithms
        )
        self._load = partial(
            load_model, loaders={name: DETECTORS[name].load for name in algorithms}
        )

    def in_place(self, model_id: Column) -> Column | None:
        """What ``decide`` would add, as one struct; None if the store is too large for that."""
        if self._in_parts or not self._lookup.is_broadcast:
            return None
        return self._lookup.column(
            F.struct(model_id.alias("model_id"), "values"), self._load, self._added
        )

    def decide(self, rows: DataFrame) -> DataFrame:
        """For rows with ``model_id`` and ``values``, add one struct of numbers per detector, named after it.

        A detector that is absent, empty or damaged, or whose scaler is, leaves its struct null.
        """
        if not self._in_parts:
            return self._lookup.apply(rows, self._load, self._added)

        decided = self._lookup.apply(
            rows, self._load, f"{self._added}, vector array<double>"
        )
        decided = materialise(
            decided.withColumn("_row", F.monotonically_increasing_id())
        )
        queries = decided.filter("vector IS NOT NULL").selectExpr(
            "model_id", "_row AS row_id", "vector"
        )
        searches = (
            partial(self._decide_in_parts, name, queries) for name in self._in_parts
        )
        for name, answers in zip(
            self._in_parts, run_concurrently(rows.sparkSession, *searches)
        ):
            answered = decided.join(answers, "_row", "left")
            decided = answered.withColumn(name, F.coalesce(name, "_answer")).drop(
                "_answer"
            )
        return decided.drop("_row", "vector")

    def _decide_in_parts(self, algorithm: str, queries: DataFrame) -> DataFrame:
        parts = self._parts.filter(f"{algorithm} IS NOT NULL").withColumnRenamed(
            algorithm, "artifact"
        )
        sound = materialise(_filter_valid_models(parts, ARTIFACT_CONTENT[algorithm]))
        parts = parts.join(
            broadcast_if_small(sound, self._n_parts, 256), "model_id", "left_semi"
        )
        # Rows are numbered in the order in which they lie, so ranges of numbers make blocks of bounded size.
        blocks = (
            skew_aware_join(queries, sound, ["model_id"], "count", n_keys=self._n_parts)
            .groupBy("model_id", F.floor(F.col("row_id") / target_block_rows(queries)))
            .agg(F.collect_list(F.struct("row_id", "vector")).alias("members"))
            .select("model_id", "members")
        )
        answers = (
            DETECTORS[algorithm]
            .decide_in_parts(blocks, parts)
            .dropna(subset="decision")
        )
        return answers.selectExpr(
            "row_id AS _row", "struct(* EXCEPT (model_id, row_id)) AS _answer"
        )


def _filter_valid_models(parts: DataFrame, content: str) -> DataFrame:
    """The models, with their ``count`` of parts, whose parts all hold vectors, and all of one width."""
    widths = F.expr(
        f"array_distinct(transform(artifact.{content}.vector, vector -> size(vector)))"
    )
    is_sound = (
        (F.count_distinct(widths) == 1) & F.bool_and(F.size(widths) == 1)
    ).alias("is_sound")
    return (
        parts.groupBy("model_id")
        .agg(F.count("*").alias("count"), is_sound)
        .filter("is_sound")
    )


def _is_scaler_compatible(scaler: pa.StructScalar, names: Sequence[str]) -> bool:
    """Whether a stored scaler has a centre and a scale for each of the named features, and these are known."""
    if not names or not set(names) <= set(FEATURES):
        return False
    center, scale = (
        np.array(scaler[name].as_py() or [], float) for name in ("center", "scale")
    )
    return (
        len(center) == len(scale) == len(names)
        and np.isfinite([center, scale]).all()
        and scale.all()
    )


@contextmanager
def _suppress_artifact_errors(algorithm: str) -> Iterator[None]:
    """A store may come from anywhere, and damage shows in many ways. It must cost only that detector's verdict."""
    try:
        yield
    except INFRASTRUCTURE_ERRORS:
        raise
    except Exception as error:
        logging.getLogger(__name__).warning(
            "a stored %s is unusable: %s", algorithm, format_error(error)
        )


def load_model(model: pa.Table, loaders: Mapping[str, Callable]) -> Evaluator:
    """Missing features count as 0, and nothing is clipped: an extreme value should look extreme."""

    def stored(column: str) -> list[pa.Scalar]:
        return [value for value in model[column] if value.is_valid]

    names = next((listed.as_py() for listed in stored("feature_cols")), FEATURES)
    scaler = next(
        (scaler for scaler in stored("scaler") if _is_scaler_compatible(scaler, names)),
        None,
    )
    if scaler is None:
        return lambda rows: {}
    used = [FEATURES.index(name) for name in names]
    center = scaler["center"].values.to_numpy()
    scale = scaler["scale"].values.to_numpy()
    deciders = {}
    for algorithm, load in loaders.items():
        if parts := [
            part
            for part in stored(algorithm)
            if part[ARTIFACT_CONTENT[algorithm]].values
        ]:
            with _suppress_artifact_errors(algorithm):
                deciders[algorithm] = load(parts)

    def evaluate(rows: pa.Table) -> dict:
        vectors = (
            np.nan_to_num(to_matrix(rows["values"]).take(used, axis=1)) - center
        ) / scale
        columns = {"vector": matrix_to_list_array(vectors)}
        for algorithm, decide in deciders.items():
            with _suppress_artifact_errors(algorithm):
                numbers = decide(vectors)
                columns[algorithm] = pc.if_else(
                    np.isnan(numbers["decision"]), None, to_struct_array(**numbers)
                )
        return columns

    return evaluate
