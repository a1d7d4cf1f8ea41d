"""Embedding vectors as exact integers, and matrices of integers in binary columns.

A component x counts as floor(256 * x), within +-LIMIT, so that sums of products of long vectors still fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
LIMIT = 1 << 26


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and no component is null, NaN or infinite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd, F.lit(False))


def fixed_point(values: np.ndarray) -> np.ndarray:
    """Components as integers."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def integer_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column, all of the same width, as rows of integers."""
    return fixed_point(vectors.flatten().to_numpy(zero_copy_only=False)).reshape(len(vectors), width)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    matrix = np.ascontiguousarray(matrix)
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix)])


def from_binary(column: pa.Array, kind: np.dtype, width: int) -> np.ndarray:
    """The matrix of a binary column without nulls."""
    if not len(column):
        return np.zeros((0, width), kind)
    _, ends, data = column.buffers()
    start = int(np.frombuffer(ends, np.int32)[column.offset])
    return np.frombuffer(data, kind, len(column) * width, start).reshape(len(column), width)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of integers, in floating point where that is exact and so much faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * b.shape[0]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64)
