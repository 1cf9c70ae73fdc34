"""Co-locate rows with their key's model in a task, without copying the model onto every row."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorpulse.cluster import Limits, materialise
from doorpulse.operators.spread.arrow import positions_by_key
from doorpulse.operators.spread.loads import KeyLoads

# Computes output columns, keyed by name, for a batch of rows that share a model.
Evaluator = Callable[[pa.Table], dict]


class ModelLookup:
    """Models keyed by a string column. Each model is a few rows that together fit in one task.

    If ``size_bytes``, the measured size of all models, is within the broadcast limit, the models are broadcast
    and the rows are not shuffled. Otherwise both sides are shuffled: the rows of a hot key are salted into
    buckets of ``share_rows`` (default ``block_rows``), and the model is replicated to each bucket.
    """

    def __init__(
        self,
        models: DataFrame,
        key: str,
        size_bytes: int | None = None,
        share_rows: int | None = None,
    ):
        self._models = models
        self._key = key
        self._share_rows = share_rows
        self.is_broadcast = (
            size_bytes is not None and size_bytes <= Limits.of(models).broadcast_bytes
        )
        if self.is_broadcast:
            self._broadcast = models.sparkSession.sparkContext.broadcast(
                models.toArrow()
            )

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only after all results of ``apply`` are materialised."""
        if self.is_broadcast:
            self._broadcast.destroy()

    def apply(
        self,
        df: DataFrame,
        load_model: Callable[[pa.Table], Evaluator],
        output_ddl: str,
        dropped: Sequence[str] = (),
    ) -> DataFrame:
        """Append the columns declared in ``output_ddl`` to ``df`` and remove the ``dropped`` columns.

        ``load_model`` builds an evaluator from a model's rows. Output columns that the evaluator omits are null,
        as are all output columns for rows without a model.
        """
        passthrough_fields = [
            field for field in df.schema.toNullable() if field.name not in dropped
        ]
        schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)
        arrow_schema = to_arrow_schema(schema)
        if self.is_broadcast:
            predict_batch = self._answerer(load_model, arrow_schema)

            def predict_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in filter(len, batches):
                    yield from predict_batch(batch).to_batches()

            return df.mapInArrow(predict_partition, schema)

        def predict_bucket(bucket: pa.Table, model: pa.Table) -> pa.Table:
            return _append_predictions(
                bucket,
                load_model(model) if len(bucket) and len(model) else None,
                arrow_schema,
            )

        df = materialise(df)
        loads = KeyLoads(df, self._key, F.lit(1), self._share_rows)
        return (
            loads.deal(df, df.columns)
            .cogroup(loads.copy(self._models))
            .applyInArrow(predict_bucket, schema)
        )

    def column(
        self,
        input_struct: Column,
        load_model: Callable[[pa.Table], Evaluator],
        output_ddl: str,
    ) -> Column:
        """Compute an ``output_ddl`` struct from a struct of the key and model inputs. Requires broadcast models."""
        schema = StructType.fromDDL(output_ddl)
        predict_batch = self._answerer(load_model, to_arrow_schema(schema))

        def evaluate(rows: pa.Array) -> pa.Array:
            return (
                predict_batch(pa.RecordBatch.from_struct_array(rows))
                .to_struct_array()
                .combine_chunks()
            )

        return F.arrow_udf(evaluate, schema)(input_struct)

    def _answerer(
        self, load_model: Callable, schema: pa.Schema
    ) -> Callable[[pa.RecordBatch], pa.Table]:
        """Build a batch prediction function that preserves row order and loads each model once per task."""
        broadcast = self._broadcast
        key = self._key
        model_indices = {}
        evaluators = {}

        def predict_batch(batch: pa.RecordBatch) -> pa.Table:
            models = broadcast.value
            if not model_indices:
                model_indices.update(positions_by_key(models[key].combine_chunks()))
            predictions, row_indices = [], []
            for model_key, positions in positions_by_key(batch[key]):
                if model_key in model_indices and model_key not in evaluators:
                    evaluators[model_key] = load_model(
                        pa.concat_tables(
                            models.slice(i, 1) for i in model_indices[model_key]
                        )
                    )
                predictions.append(
                    _append_predictions(
                        pa.table(batch.take(positions)),
                        evaluators.get(model_key),
                        schema,
                    )
                )
                row_indices.append(positions)
            return pa.concat_tables(predictions).take(
                np.argsort(np.concatenate(row_indices))
            )

        return predict_batch


def _append_predictions(
    table: pa.Table, evaluate: Evaluator | None, schema: pa.Schema
) -> pa.Table:
    columns = dict(zip(table.column_names, table.columns)) | (
        evaluate(table) if evaluate else {}
    )
    arrays = [
        (
            columns[field.name]
            if field.name in columns
            else pa.nulls(len(table), field.type)
        )
        for field in schema
    ]
    return pa.Table.from_arrays(arrays, schema=schema)
