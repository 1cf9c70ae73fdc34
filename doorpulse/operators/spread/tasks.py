"""Run numpy code on DataFrame rows that each hold a bounded batch of data in array columns.

A task function receives each row as a dict. A numeric array becomes a vector, an array of equal-length
arrays a matrix, and an array of structs a dict of such columns. Numeric nulls are converted to and from NaN.
The function yields rows in the same format; fields that are not in the output schema are ignored, and schema
fields missing from a row are null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorpulse.operators.spread.arrow import (
    to_list_array,
    to_matrix,
    to_single_list_array,
)

Row = dict[str, Any]
Columns = dict[str, np.ndarray]


def map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[Row]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each row and return the rows it yields."""
    schema, arrow_schema = _resolve_schemas(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _read_rows(batch):
                yield from _write_rows(func(row), arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_consecutive_groups(
    df: DataFrame, key: str, func: Callable[[list[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``func`` to each run of consecutive rows with the same key. Each run must fit in memory."""
    schema, arrow_schema = _resolve_schemas(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            chain.from_iterable(map(_read_rows, batches)), itemgetter(key)
        ):
            yield from _write_rows(func(list(group)), arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[tuple, pa.Table], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group's key and Arrow table. Each group must fit in memory."""
    schema, arrow_schema = _resolve_schemas(schema)

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _write_rows(
            func(tuple(part.as_py() for part in key), group), arrow_schema
        )

    return groups.applyInArrow(process_group, schema)


def map_collected_groups(
    groups: GroupedData, func: Callable[[list[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a list of rows. Each group must fit in memory."""
    return map_groups(groups, lambda _, group: func(list(_read_rows(group))), schema)


def map_cogroups(
    cogroups: PandasCogroupedOps,
    func: Callable[[list[Row], list[Row]], Iterable[Row]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right rows of each cogroup, skipping keys with no rows on the left."""
    schema, arrow_schema = _resolve_schemas(schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = (
            func(list(_read_rows(left)), list(_read_rows(right))) if len(left) else ()
        )
        return _write_rows(rows, arrow_schema)

    return cogroups.applyInArrow(process_cogroup, schema)


def make_table_writer(schema: str) -> Callable[[Iterable[Row]], pa.Table]:
    """Return a function that tasks can use to convert rows to an Arrow table with the given schema."""
    arrow_schema = _resolve_schemas(schema)[1]
    return lambda rows: _write_rows(rows, arrow_schema)


def take(columns: Columns, indexer: np.ndarray | slice) -> Columns:
    return {name: column[indexer] for name, column in columns.items()}


def concatenate_columns(parts: Sequence[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _resolve_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return schema, to_arrow_schema(schema)


def _read_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[Row]:
    for values in zip(*batch.columns):
        yield dict(zip(batch.column_names, map(_read_value, values)))


def _read_value(value: pa.Scalar) -> Any:
    if value.is_valid and pa.types.is_list(value.type):
        return _read_column(value.values)
    return value.as_py()


def _read_column(column: pa.Array) -> np.ndarray | Columns:
    if pa.types.is_struct(column.type):
        return {
            field.name: _read_column(child)
            for field, child in zip(column.type, column.flatten())
        }
    return (
        to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _write_rows(rows: Iterable[Row], schema: pa.Schema) -> pa.Table:
    rows = list(rows)
    columns = [
        pa.chunked_array(
            [_write_value(row.get(f.name), f.type) for row in rows], f.type
        )
        for f in schema
    ]
    return pa.Table.from_arrays(columns, schema=schema).combine_chunks()


def _write_value(value: Any, dtype: pa.DataType) -> pa.Array:
    if value is None:
        return pa.nulls(1, dtype)
    if pa.types.is_struct(dtype):
        return pa.StructArray.from_arrays(
            [_write_value(value.get(f.name), f.type) for f in dtype], fields=list(dtype)
        )
    if pa.types.is_list(dtype):
        return to_single_list_array(_write_column(value, dtype.value_type))
    return pa.array([value], dtype, from_pandas=True)


def _write_column(
    column: np.ndarray | Columns | pa.Array | list, dtype: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    if pa.types.is_struct(dtype):
        return pa.StructArray.from_arrays(
            [_write_column(column[f.name], f.type) for f in dtype], fields=list(dtype)
        )
    if isinstance(column, np.ndarray) and column.ndim == 2:
        return to_list_array(
            _write_column(column.ravel(), dtype.value_type),
            np.full(len(column), column.shape[1]),
        )
    return pa.array(column, dtype, from_pandas=True)
