"""Mergeable feature summaries over the full dataset, and the bin edges derived from them.

A summary counts rows per grid cell and per *level* of their initial gradient: the class, or the bucket of a
numeric target. Merging summaries on the same grid is exact and order-independent, so partitioning does not affect
the result. The initial grid is logarithmic and data-independent. Cells that prove too coarse are subdivided for
another pass, which keeps a summary small regardless of the row count.

Half of the bin edges are quantiles, spaced more densely in the tails, and a few are the best splits of the
full range. The rest subdivide those bins wherever the gradients within a bin differ significantly.
"""

from typing import NamedTuple

import numpy as np

from tabloop.ml.ensemble import MISSING_SENTINEL

# The initial grid ignores the lowest 47 of a double's 52 mantissa bits, which leaves 32 cells per power of two.
IGNORED_BITS = 47
CELLS_PER_BIN = 16
CELLS_AT_GRADIENT_EDGE = 256
# Maximum row count of a cell next to a gradient edge, as a fraction of the smaller adjacent bin.
EDGE_TOLERANCE = 0.02
# Bucket boundaries for a numeric target, in standard deviations from its mean.
TARGET_BANDS = (-2.0, -0.7, 0.0, 0.7, 2.0)


class FeatureSummary(NamedTuple):
    """The non-empty cells in ascending order, with each cell's minimum, maximum and ``counts`` by level."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray


class Grid(NamedTuple):
    """The logarithmic grid, with the interval beginning at each of ``starts`` subdivided into uniform ``steps``."""

    starts: np.ndarray = np.zeros(1)
    steps: np.ndarray = np.full(1, np.inf)

    def separates(self, values: np.ndarray) -> np.ndarray:
        """Return whether each consecutive pair of the sorted ``values`` falls into different cells."""
        interval = np.maximum(self.starts.searchsorted(values, "right") - 1, 0)
        step = np.floor((values - self.starts[interval]) / self.steps[interval])
        return (
            (np.diff(values.view(np.int64) >> IGNORED_BITS) != 0)
            | (np.diff(interval) != 0)
            | (np.diff(step) != 0)
        )


def _find_cell_starts(low: np.ndarray, grid: Grid | None) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(low) > 0, grid.separates(low) if grid else low[1:] != low[:-1])
    )


def ascending(values: np.ndarray) -> np.ndarray:
    """Return the indices of the non-missing values, in ascending order of value."""
    return values.argsort()[np.count_nonzero(values <= MISSING_SENTINEL) :]


def summarise(
    values: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    n_levels: int,
    grid: Grid | None,
) -> FeatureSummary:
    """Summarise the non-missing values. Without a grid, each distinct value gets its own cell."""
    return summarise_rows(ascending(values), values, levels, weights, n_levels, grid)


def summarise_rows(
    order: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    n_levels: int,
    grid: Grid | None,
) -> FeatureSummary:
    """Summarise a subset of the indices returned by ``ascending``, so that one sort can be reused across subsets."""
    values = values[order] + 0.0
    starts = _find_cell_starts(values, grid)
    sizes = np.diff(starts, append=len(values))
    flat_indices = levels[order] * len(starts) + np.arange(len(starts)).repeat(sizes)
    counts = np.bincount(flat_indices, weights[order], n_levels * len(starts)).reshape(
        n_levels, -1
    )
    return FeatureSummary(values[starts], values[starts + sizes - 1], counts)


def merge_summaries(
    first: FeatureSummary, second: FeatureSummary, grid: Grid | None
) -> FeatureSummary:
    low, high, counts = map(np.hstack, zip(first, second))
    order = low.argsort()
    starts = _find_cell_starts(low[order], grid)
    return FeatureSummary(
        low[order][starts],
        np.maximum.reduceat(high[order], starts),
        np.add.reduceat(counts[:, order], starts, axis=1),
    )


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    return (
        counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
    ).sum(axis=0)


def _find_gradient_boundaries(
    cum_counts: np.ndarray, boundaries: np.ndarray, max_added: int
) -> np.ndarray:
    """Return up to ``max_added`` new boundaries. Each iteration splits the bins with the most significant splits."""
    n_levels, n_cells = cum_counts.shape
    added = np.zeros(0, int)
    candidates = np.arange(1, n_cells - 1)
    while len(added) < max_added and len(candidates):
        all_boundaries = np.sort(np.append(boundaries, added))
        bins = all_boundaries.searchsorted(candidates, "right") - 1
        totals = np.diff(cum_counts[:, all_boundaries])
        left = cum_counts.take(candidates, 1) - cum_counts.take(all_boundaries[bins], 1)
        gains = (
            _log_likelihood(left)
            + _log_likelihood(totals.take(bins, 1) - left)
            - _log_likelihood(totals)[bins]
        )
        ranked = np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains > np.log(n_cells) + 1.5 * n_levels)
        ]
        significant_bins, best = np.unique(bins[ranked], return_index=True)
        added = np.append(
            added,
            candidates[ranked[np.sort(best)]][: (max_added - len(added) + 1) // 2],
        )
        candidates = candidates[np.isin(bins, significant_bins)]
    return added


def choose_bin_edges(
    summary: FeatureSummary, max_bins: int
) -> tuple[np.ndarray, Grid | None]:
    """Return a numeric feature's upper bin edges, and a finer grid for another pass if they are too imprecise."""
    low, high, counts = summary
    subdivisions = np.zeros(len(low))
    if len(low) < max_bins:
        boundaries, subdivisions[:] = np.arange(
            len(low) + 1
        ), CELLS_PER_BIN * max_bins // max(len(low), 1)
    else:
        cum_counts = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))
        cum_rows = cum_counts.sum(axis=0)
        n_quantiles = max_bins // 2
        scale = np.arccos(1 - 2 * cum_rows / cum_rows[-1]) / np.pi * n_quantiles
        quantile_bounds = (
            np.interp(np.arange(n_quantiles + 1), scale, np.arange(len(scale)))
            .round()
            .astype(int)
        )
        # A value frequent enough to fill a bin gets a bin of its own.
        heavy_hitters = np.flatnonzero(np.diff(scale) > 2)
        global_splits = _find_gradient_boundaries(
            cum_counts, np.array([0, len(low)]), max_bins // 32
        )
        coarse_bounds = np.unique(
            np.concatenate(
                [quantile_bounds, heavy_hitters, heavy_hitters + 1, global_splits]
            )
        )
        gradient_bounds = _find_gradient_boundaries(
            cum_counts, coarse_bounds, max_bins - len(coarse_bounds)
        )
        boundaries = np.sort(np.append(coarse_bounds, gradient_bounds))

        bin_sizes = np.diff(cum_rows[boundaries])
        positions = boundaries.searchsorted(gradient_bounds)
        for adjacent_cells in (gradient_bounds - 1, gradient_bounds):
            exceeds_tolerance = np.diff(cum_rows)[adjacent_cells] > np.maximum(
                EDGE_TOLERANCE
                * np.minimum(bin_sizes[positions - 1], bin_sizes[positions]),
                2,
            )
            subdivisions[adjacent_cells[exceeds_tolerance]] = CELLS_AT_GRADIENT_EDGE
        subdivisions = np.maximum(
            subdivisions, CELLS_PER_BIN * np.floor(np.diff(scale))
        )

    edges = np.append(
        MISSING_SENTINEL, high[boundaries[1:-1] - 1] / 2 + low[boundaries[1:-1]] / 2
    )
    is_coarse = (subdivisions > 0) & (low < high)
    steps = np.maximum(
        (high - low) / np.maximum(subdivisions, 1), np.finfo(float).smallest_subnormal
    )
    return edges, (
        Grid(low, np.where(is_coarse, steps, np.inf)) if is_coarse.any() else None
    )


def compute_bin_edges(
    vectors: np.ndarray, labels: np.ndarray, categories: frozenset[int], max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges from in-memory rows with binary ``labels``.

    Counting is skipped for features where every distinct value gets its own bin.
    """
    sorted_values = np.sort(vectors.T) + 0.0
    edges = []
    is_first_occurrence = sorted_values > MISSING_SENTINEL
    is_first_occurrence[:, 1:] &= sorted_values[:, 1:] != sorted_values[:, :-1]
    for slot, column in enumerate(vectors.T):
        values = sorted_values[slot][is_first_occurrence[slot]]
        if slot in categories:
            edges.append(values)
        elif len(values) < max_bins:
            edges.append(
                np.concatenate([[MISSING_SENTINEL], values[:-1] / 2 + values[1:] / 2])
            )
        else:
            edges.append(
                choose_bin_edges(
                    summarise(column, labels, np.ones(len(labels)), 2, None), max_bins
                )[0]
            )
    return edges
