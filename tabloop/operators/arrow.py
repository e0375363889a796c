"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by the integer columns ``keys``.

    For many small groups this is much cheaper than ``applyInArrow``, which makes a JVM round trip per group.
    """
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            if buffer and key_values[start].tolist() != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            current_key = key_values[start].tolist()
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.Table.from_batches(buffer)
