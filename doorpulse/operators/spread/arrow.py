"""Conversions between Arrow columns and numpy arrays inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(
    values: ArrayLike | pa.Array, lengths: ArrayLike, is_null: ArrayLike | None = None
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def to_single_list_array(values: ArrayLike | pa.Array) -> pa.ListArray:
    return to_list_array(values, [len(values)])


def drop_null_elements(list_array: pa.ListArray) -> pa.ListArray:
    """Remove the null elements from each list."""
    values = list_array.flatten()
    if not values.null_count:
        return list_array
    parent_indices = (
        pc.list_parent_indices(list_array).filter(values.is_valid()).to_numpy()
    )
    return to_list_array(
        values.drop_null(), np.bincount(parent_indices, minlength=len(list_array))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: ArrayLike | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def positions_by_key(keys: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Return each distinct key with its row indices in ascending order."""
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    end_offsets = np.cumsum(np.bincount(codes))
    return zip(
        encoded.dictionary.to_pylist(),
        np.split(np.argsort(codes, kind="stable"), end_offsets[:-1]),
    )
