"""Int8 quantisation of unit vectors, with a guaranteed error bound on pairwise cosine similarity.

A unit vector x is stored as ``scale * codes``, and ``error`` is the L2 norm of the residual. For quantised
vectors x' and y', ``x.y - x'.y' = (x - x').y + x'.(y - y')``. By Cauchy-Schwarz, and since the norm of x'
is at most ``1 + error(x)``, this is at most ``error(x) + (1 + error(x)) * error(y)``.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

MAX_CODE = 127
# Tolerance for rounding error in the few single-precision operations, on values near 1, that apply the bound.
ROUNDING_SLACK = 1e-5
MAX_PRODUCTS_PER_STRIP = 2**20


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, dividing by the largest component first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        scales = np.abs(unit_vectors).max(axis=1) / MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(array[indices] for array in self))


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the row indices of all pairs whose cosine similarity may reach ``threshold``.

    If ``right`` is None, self-join ``left`` and yield each pair of distinct rows at most once.
    """
    other = left if right is None else right
    if not len(other.codes):
        return
    # BLAS has no int8 matrix multiplication, but floats represent these integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * MAX_CODE**2 <= 2**24 else np.float64
    codes, scales, errors = (array.astype(dtype) for array in other)
    batch_size = max(MAX_PRODUCTS_PER_STRIP // len(codes), 1)
    for row_start in range(0, len(left.codes), batch_size):
        left_codes, left_scales, left_errors = (
            array[row_start : row_start + batch_size].astype(dtype) for array in left
        )
        col_start = row_start if right is None else 0
        products = left_codes @ codes[col_start:].T
        products *= scales[col_start:]
        # Using the other side's maximum error prunes nearly all pairs with a single comparison.
        row_thresholds = threshold - ROUNDING_SLACK - left_errors
        min_products = (row_thresholds - (1 + left_errors) * errors.max()) / left_scales
        rows, columns = np.divmod(
            np.flatnonzero(products >= min_products[:, None]), products.shape[1]
        )
        bounds = (
            products[rows, columns] * left_scales[rows]
            + (1 + left_errors[rows]) * errors[col_start + columns]
        )
        is_candidate = (bounds >= row_thresholds[rows]) & (
            rows < columns if right is None else True
        )
        yield row_start + rows[is_candidate], col_start + columns[is_candidate]
