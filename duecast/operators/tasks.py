"""Helpers for the few operators that run NumPy on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import duecast

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(duecast)


def arrow_type(ddl: str) -> pa.DataType:
    """Return the Arrow type that Spark expects from a task for the given SQL type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length ``array<double>`` values to a matrix with one row per array. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(batches: Iterable[pa.Array], min_rows: int) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach ``min_rows``, to amortise high per-batch overhead."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= min_rows:
            yield pa.concat_arrays(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_arrays(buffer)
