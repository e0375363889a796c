"""Vectorised best-split search over the sparse histograms of many leaves."""

from typing import NamedTuple

import numpy as np

from tabloop.ml.ensemble import Split
from tabloop.ml.tree_params import FOREST, TreeParams

# Without a minimum gain, perfectly separable classes would be split indefinitely for ever smaller gains.
MIN_CLASS_GAIN = 0.1
CATEGORY_SMOOTHING_ROWS = 10
EPSILON = 1e-12


class SplitCandidate(NamedTuple):
    """A leaf's best split. ``merit`` is its gain minus the gain expected from noise."""

    merit: float
    split: Split


class Histograms(NamedTuple):
    """Concatenated histograms, one per leaf and each of its ``features``. Only non-empty ``cells`` are stored.

    A cell's ``sums`` hold the negative gradient of each output, followed by the cell's weight (the Hessian).
    ``n_rows`` and ``squares`` hold each leaf's row count and sum of squared gradients.
    """

    features: np.ndarray
    n_rows: np.ndarray
    squares: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


def _order_categories(
    sums: np.ndarray, hist_ids: np.ndarray, totals: np.ndarray, row_weights: np.ndarray
) -> np.ndarray:
    """Return the indices that sort each histogram's cells by mean negative gradient.

    Means are smoothed to shrink rare categories, and are taken from the output on which the cells differ most.
    """
    centred = sums[:-1] - sums[-1] * (totals[:-1] / totals[-1])[:, hist_ids]
    smoothed = centred / (sums[-1] + CATEGORY_SMOOTHING_ROWS * row_weights[hist_ids])
    best_output = np.argmax(
        [
            np.bincount(hist_ids, spread, len(row_weights))
            for spread in centred * smoothed
        ],
        axis=0,
    )
    return np.lexsort(
        (smoothed[best_output[hist_ids], np.arange(len(hist_ids))], hist_ids)
    )


def find_best_splits(
    histograms: Histograms,
    bin_counts: np.ndarray,
    categories: frozenset[int],
    n_classes: int,
    params: TreeParams,
) -> list[SplitCandidate | None]:
    """Return each leaf's best split, or None if it has none. Missing numeric values are tried on both sides.

    Categories are sorted by mean negative gradient before splitting. Noise alone then gains about one dispersion
    per category, which is subtracted to avoid a bias towards high-cardinality columns. Categories absent from
    the leaf go to the child with the greater weight.
    """
    features, n_rows, squares, cells, sums = histograms
    candidates = [None] * len(features)
    l2_penalty = EPSILON if params.family == FOREST else max(params.l2_penalty, EPSILON)
    if not len(cells):
        return candidates
    bin_offsets = np.append(0, bin_counts[features].cumsum())
    sizes = np.diff(cells.searchsorted(bin_offsets))
    non_empty = np.flatnonzero(sizes)
    leaf, feature, sizes = (
        non_empty // features.shape[1],
        features.ravel()[non_empty],
        sizes[non_empty],
    )
    first_cell = sizes.cumsum() - sizes
    bins = cells - bin_offsets[non_empty].repeat(sizes)
    totals = np.add.reduceat(sums, first_cell, axis=1)
    is_category = np.zeros(len(bin_counts), bool)
    is_category[list(categories)] = True
    is_category = is_category[feature]
    totals[-1] = np.maximum(totals[-1], EPSILON)
    row_weights = totals[-1] / np.maximum(n_rows[leaf], 1)
    min_child_weight = (
        row_weights * (params.min_leaf_rows - 0.5)
        if params.min_leaf_rows > 1
        else np.full(len(non_empty), -np.inf)
    )

    left = sums.copy()
    cell_idx = np.flatnonzero(is_category.repeat(sizes))
    hist_ids = np.flatnonzero(is_category).repeat(sizes[is_category])
    order = cell_idx[
        _order_categories(sums.take(cell_idx, 1), hist_ids, totals, row_weights)
    ]
    left[:, cell_idx], bins[cell_idx] = sums.take(order, 1), bins[order]
    left[:, first_cell[1:]] -= totals[:, :-1]
    left.cumsum(axis=1, out=left)

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", node_sums[:-1], node_sums[:-1]) / (
            np.abs(node_sums[-1]) + l2_penalty
        )

    def score_splits(left: np.ndarray, subset: np.ndarray | slice) -> np.ndarray:
        right = totals[:, subset].repeat(sizes[subset], axis=1) - left
        return (score_node(left) + score_node(right)) * (
            np.minimum(left[-1], right[-1])
            >= min_child_weight[subset].repeat(sizes[subset])
        )

    scores = score_splits(left, slice(None))
    missing_goes_right = np.zeros(len(cells), bool)
    has_missing = ~is_category & (bins[first_cell] == 0)
    cell_idx = np.flatnonzero(has_missing.repeat(sizes))
    missing_right_scores = score_splits(
        left.take(cell_idx, 1)
        - sums[:, first_cell[has_missing]].repeat(sizes[has_missing], axis=1),
        has_missing,
    )
    missing_goes_right[cell_idx] = (missing_right_scores > scores[cell_idx]) & (
        bins[cell_idx] > 0
    )
    scores[missing_goes_right] = missing_right_scores[missing_goes_right[cell_idx]]
    scores[first_cell + sizes - 1] = 0

    gains = np.maximum.reduceat(scores, first_cell) - score_node(totals)
    sum_sq_dev = np.maximum(
        squares[leaf] - (totals[:-1] ** 2).sum(axis=0) / n_rows[leaf],
        1e-6 * squares[leaf],
    )
    adjusted_gains = np.zeros(features.size)
    adjusted_gains[non_empty] = gains - params.noise_margin * sum_sq_dev / totals[
        -1
    ] * np.where(is_category, sizes - 1, 1)
    best_hists = adjusted_gains.reshape(features.shape).argmax(axis=1) + np.arange(
        0, features.size, features.shape[1]
    )
    best_hists = best_hists[
        adjusted_gains[best_hists]
        > params.noise_margin * MIN_CLASS_GAIN * (n_classes > 0)
    ]
    for index in non_empty.searchsorted(best_hists).tolist():
        start = first_cell[index]
        stop = first_cell[index] + sizes[index]
        last_left = start + scores[start:stop].argmax()
        if is_category[index]:
            goes_right = np.full(
                bin_counts[feature[index]], 2 * left[-1, last_left] < totals[-1, index]
            )
            threshold = None
            goes_right[bins[start:stop]] = np.arange(start, stop) > last_left
        else:
            goes_right = missing_goes_right[last_left]
            threshold = int(
                bins[last_left] and (bins[last_left] + bins[last_left + 1] - 1) // 2
            )
        split = Split(
            0, int(feature[index]), float(gains[index]), goes_right.tobytes(), threshold
        )
        candidates[leaf[index]] = SplitCandidate(
            float(adjusted_gains[non_empty[index]]), split
        )
    return candidates
