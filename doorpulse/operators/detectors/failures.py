"""Isolate fit failures per model, so that an error in any task does not stop the other models."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession

from doorpulse.operators.spread.lookup import Evaluator
from doorpulse.operators.spread.tasks import Row

# These errors come from the executor rather than the model, so they propagate and let Spark retry the task.
INFRASTRUCTURE_ERRORS = (MemoryError, OSError)


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


class _FirstErrorAccumulatorParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, existing_errors: dict, new_errors: dict) -> dict:
        return new_errors | existing_errors


class FailureTracker:
    """Track the first error for each model in a distributed fit.

    A guarded step that raises records the error and emits no further output for that model. Later steps run on the
    model's remaining data and may also fail; the model is dropped at the end. Recording an error is idempotent.
    """

    def __init__(self, spark: SparkSession):
        self._noted = spark.sparkContext.accumulator({}, _FirstErrorAccumulatorParam())

    def guard(
        self, task_fn: Callable[..., Iterable[Row]]
    ) -> Callable[..., Iterable[Row]]:
        """Wrap a task function to record model errors instead of raising them.

        Its first argument must be a block, a list of blocks, or a key tuple starting with ``model_id``.
        """

        def guarded(first_arg: Row | list[Row] | tuple, *args: object) -> Iterator[Row]:
            block_or_id = first_arg if isinstance(first_arg, dict) else first_arg[0]
            with self._watching(
                block_or_id["model_id"]
                if isinstance(block_or_id, dict)
                else block_or_id
            ):
                yield from task_fn(first_arg, *args)

        return guarded

    def guard_lookup(
        self, load: Callable[[pa.Table], Evaluator]
    ) -> Callable[[pa.Table], Evaluator]:
        """Wrap the ``load`` of a ``ModelLookup`` keyed by ``model_id`` to record loading and evaluation errors."""

        def guarded_load(model: pa.Table) -> Evaluator | None:
            model_id = model["model_id"][0].as_py()

            def guarded_evaluate(batch: pa.Table) -> dict:
                with self._watching(model_id):
                    return evaluate(batch)
                return {}

            with self._watching(model_id):
                evaluate = load(model)
                return guarded_evaluate
            return None

        return guarded_load

    def problems(self, spark: SparkSession) -> DataFrame:
        """Return ``model_id`` and ``problem`` for the failures so far. Materialise the guarded steps first."""
        errors = self._noted.value
        columns = {
            "model_id": pa.array(errors.keys(), pa.string()),
            "problem": pa.array(errors.values(), pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    @contextmanager
    def _watching(self, model_id: str) -> Iterator[None]:
        try:
            yield
        except INFRASTRUCTURE_ERRORS:
            raise
        except Exception as error:
            self._noted.add({model_id: format_error(error)})
