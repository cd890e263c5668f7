"""Arrays of equal length as literals in a plan and as matrices inside a task."""

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """A constant array. It reaches the JVM as one value, where ``lit`` would send each element apart."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """View Arrow lists of ``width`` numbers as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Turn the rows of a matrix into Arrow lists."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(height + 1) * width, pa.int32()), matrix.ravel()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], height: int
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``height`` at a time and without a copy."""
    return (
        batch.slice(first, height)
        for batch in batches
        for first in range(0, len(batch), height)
    )
