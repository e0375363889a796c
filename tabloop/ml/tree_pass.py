"""Task-side work for one model in a training pass: aggregating gradients over blocks of rows.

Per-block sums are additive, so a pass is an aggregation whose result size depends only on the model, not on the
number of rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple, Self

import numpy as np

from tabloop.ml.ensemble import assign_leaves, lookup_clipped, outputs
from tabloop.ml.split_search import Histograms, find_best_splits
from tabloop.ml.tree_params import FOREST, TreeParams
from tabloop.operators.metrics import MIN_PROBABILITY

# The shifts and multipliers of the SplitMix64 hash.
SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Poisson sampling uses the normal approximation for means at or above this value.
NORMAL_APPROX_THRESHOLD = 50
# The CDF of Poisson(1), evaluated at 0, 1, 2 and so on.
UNIT_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(5)]
).tolist()
# Minimum block size, and minimum average rows per overlay region, for trees to share a scan.
MIN_SHARED_ROWS, MIN_OVERLAY_ROWS = 8_000, 200
# Below this row count, call overhead dominates, so all features are accumulated in a single call.
SMALL_ROW_COUNT = 1_000
# Minimum average rows per leaf combination for trees to share the scan that computes their leaf totals.
MIN_COMBINATION_ROWS = 16
# Minimum fraction of rows a constant-bin run must cover to be worth aggregating separately.
MIN_RUN_SHARE = 0.1


class BinnedBlock(NamedTuple):
    """A block of binned examples, with row hashes (``tickets``) and per-row ``trains`` and ``validates`` counts.

    For a merged block, ``pieces`` holds the number and row indices of each source block. ``extents`` holds, for
    each feature, the row index from which its bin is constant.
    """

    number: int
    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    trains: np.ndarray
    validates: np.ndarray
    pieces: Sequence[tuple[int, np.ndarray]] = ()
    extents: np.ndarray | None = None


class HistogramRequest(NamedTuple):
    """A request for a growing tree's leaf totals and for histograms of its unevaluated (``fresh``) leaves.

    ``features`` has one row per unevaluated leaf. Trees with the same ``draw`` use the same random row sample.
    """

    draw: int
    output: int | None
    splits: list[tuple]
    fresh: list[int]
    features: np.ndarray


def rows_of(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select the ascending indices ``rows`` along the last axis. Clipping is faster than bounds checking."""
    return (
        columns
        if len(rows) == columns.shape[-1]
        else columns.take(rows, axis=-1, mode="clip")
    )


def order_for_runs(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row order in which features end in long constant-bin runs, and the start of each feature's run.

    Zeros, defaults and missing values tend to occur in the same rows across many features, so a scan can aggregate
    those rows once for all such features. Runs are chosen greedily: each is the longest nested in the previous one.
    """
    n_rows = bins.shape[1]
    extents, n_runs, in_run = (
        np.full(len(bins), n_rows),
        np.zeros(n_rows, np.int32),
        np.ones(n_rows, bool),
    )
    mode_masks = {
        feature: column == np.bincount(column).argmax()
        for feature, column in enumerate(bins)
        if n_rows >= MIN_SHARED_ROWS
    }
    while run_lengths := {
        feature: np.count_nonzero(mask & in_run) for feature, mask in mode_masks.items()
    }:
        if (
            run_lengths[feature := max(run_lengths, key=run_lengths.get)]
            < MIN_RUN_SHARE * n_rows
        ):
            break
        in_run &= mode_masks.pop(feature)
        n_runs += in_run
        extents[feature] -= run_lengths[feature]
    return n_runs.argsort(kind="stable"), extents


def _select_bins(block: BinnedBlock, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins and extents for the ascending indices ``rows``."""
    if block.extents is None:
        return rows_of(block.bins, rows), np.full(len(block.bins), len(rows))
    if len(rows) == len(block.labels):
        return block.bins, block.extents
    bins = np.empty((len(block.bins), len(rows)), block.bins.dtype)
    extents = rows.searchsorted(block.extents)
    for column, selected, extent in zip(block.bins, bins, extents.tolist()):
        column.take(rows[:extent], out=selected[:extent], mode="clip")
        selected[extent:] = column[-1]
    return bins, extents


def _pack_complex(real: np.ndarray, imaginary: np.ndarray) -> np.ndarray:
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imaginary
    return packed


def _add_at(totals: np.ndarray, places: np.ndarray, amounts: np.ndarray) -> None:
    """Scatter-add ``amounts`` into ``totals`` at the indices ``places``.

    The view is needed because NumPy's fast path requires the identical dtype object, which unpickled arrays lack.
    """
    np.add.at(totals, places, amounts.view(totals.dtype))


def _hash_to_uniform(tickets: np.ndarray, *salt: int) -> np.ndarray:
    mixed = tickets.view(np.uint64) + np.random.SeedSequence(salt).generate_state(
        1, np.uint64
    )
    for shift, multiplier in SPLITMIX64_STEPS:
        mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
    return (mixed >> 11) * 2.0**-53


def _poisson(tickets: np.ndarray, means: np.ndarray, *salt: int) -> np.ndarray:
    remainder = _hash_to_uniform(tickets, *salt, 1)
    pmf = np.exp(-means)
    counts = np.zeros(len(means))
    rows = np.flatnonzero((remainder > pmf) & (means < NORMAL_APPROX_THRESHOLD))
    approx_rows = np.flatnonzero(means >= NORMAL_APPROX_THRESHOLD)
    normal = np.sqrt(-2 * np.log1p(-remainder[approx_rows])) * np.cos(
        2 * np.pi * _hash_to_uniform(tickets[approx_rows], *salt, 2)
    )
    counts[approx_rows] = np.maximum(
        np.round(means[approx_rows] + normal * np.sqrt(means[approx_rows])), 0
    )
    while len(rows):
        remainder[rows] -= pmf[rows]
        counts[rows] += 1
        pmf[rows] *= means[rows] / counts[rows]
        rows = rows[(remainder[rows] > pmf[rows]) & (pmf[rows] > 0)]
    return counts


def bootstrap_counts(tickets: np.ndarray, means: np.ndarray, *salt: int) -> np.ndarray:
    """Sample Poisson bootstrap counts that depend only on each row's hash (``tickets``), its mean and the salt.

    Most rows have a mean of 1 and a small count, which is looked up in a CDF table. The rest fall back to ``_poisson``.
    """
    uniforms = _hash_to_uniform(tickets, *salt, 1)
    has_positive_mean = means > 0
    counts = (
        sum((uniforms > threshold).view(np.uint8) for threshold in UNIT_POISSON_CDF)
        * has_positive_mean
    )
    fallback_rows = np.flatnonzero(
        (has_positive_mean & (means != 1)) | (counts == len(UNIT_POISSON_CDF))
    )
    counts = counts.astype(float)
    counts[fallback_rows] = _poisson(
        tickets[fallback_rows], means[fallback_rows], *salt
    )
    return counts


class _RowSample(NamedTuple):
    """A sample of training rows, with negative gradients (``pulls``) and hessians (``weights``) per output.

    For a forest classifier, both hold the sample weights instead, and ``classes`` gives the class each row counts
    towards.
    """

    bins: np.ndarray
    extents: np.ndarray
    copies: np.ndarray
    pulls: np.ndarray
    weights: np.ndarray
    classes: np.ndarray | None


class TrainingPass(NamedTuple):
    """The model state a task needs for one pass.

    A forest averages over ``n_averaged`` trees and computes regression residuals relative to ``mean``.
    """

    probes: list[HistogramRequest]
    widths: np.ndarray
    categories: frozenset[int]
    class_weights: np.ndarray
    mean: float
    n_averaged: int
    params: TreeParams

    def plain(self) -> tuple:
        """Convert to built-in types, so that tasks can receive the pass without its class definitions."""
        return list(map(tuple, self.probes)), *self[1:-1], vars(self.params)

    @classmethod
    def of(cls, serialized: tuple) -> Self:
        requests, *other_fields, params = serialized
        return cls(
            list(map(HistogramRequest._make, requests)),
            *other_fields,
            TreeParams(**params),
        )

    def loss(self, block: BinnedBlock, predicted: np.ndarray) -> np.ndarray:
        """Return the total log-loss or squared error of the validation rows, and their count."""
        rows = np.flatnonzero(block.validates)
        if len(self.class_weights):
            losses = -np.log(
                np.maximum(
                    predicted[block.labels[rows].astype(int), rows], MIN_PROBABILITY
                )
            )
        else:
            losses = (predicted[0, rows] - block.labels[rows]) ** 2
        return np.array([(losses * block.validates[rows]).sum(), block.validates.sum()])

    def drawn(
        self, block: BinnedBlock, predicted: np.ndarray, sample_id: int
    ) -> _RowSample:
        params = self.params
        n_classes = len(self.class_weights)
        counts = block.trains
        if params.family == FOREST:
            counts = bootstrap_counts(
                block.tickets, params.subsample * counts, params.seed, sample_id
            )
        elif params.subsample < 1:
            counts = counts.copy()
            for block_id, block_rows in block.pieces or [(block.number, slice(None))]:
                counts[block_rows] = np.random.default_rng(
                    [params.seed, sample_id, block_id]
                ).binomial(counts[block_rows], params.subsample)
        rows = np.flatnonzero(counts)
        binned = _select_bins(block, rows)
        labels = rows_of(block.labels, rows)
        counts = rows_of(counts, rows).astype(float)
        weights = (
            counts * self.class_weights[labels.astype(int)]
            if (self.class_weights != 1).any()
            else counts
        )[None]
        if params.family == FOREST and n_classes:
            return _RowSample(*binned, counts, weights, weights, labels.astype(int))
        if not n_classes:
            residuals = labels - (
                self.mean if params.family == FOREST else predicted[0, rows]
            )
            return _RowSample(*binned, counts, weights * residuals, weights, None)
        classes = np.arange(n_classes == 2, n_classes)
        probs = rows_of(predicted[classes[0] :], rows)
        neg_gradients = weights * ((classes[:, None] == labels) - probs)
        return _RowSample(
            *binned, counts, neg_gradients, weights * probs * (1 - probs), None
        )

    def sums(self, block: BinnedBlock, margins: np.ndarray) -> tuple:
        """Return the ``Tally.sums`` for a single block."""
        accumulator = Tally(self)
        accumulator.add(block, margins)
        return accumulator.sums()

    def add(self, first: tuple, second: tuple) -> tuple:
        """Merge two partial aggregates in the format returned by ``sums``."""
        losses, totals, cells, sums = zip(first, second)
        is_occupied = np.zeros(
            max(partial_cells.max(initial=0) for partial_cells in cells) + 1, bool
        )
        is_occupied[cells[0]] = is_occupied[cells[1]] = True
        occupied = np.flatnonzero(is_occupied)
        positions = np.empty(len(is_occupied), int)
        positions[occupied], merged_sums = np.arange(len(occupied)), np.zeros(
            (len(sums[0]), len(occupied))
        )
        for partial_positions, partial_sums in zip(map(positions.take, cells), sums):
            for total, amounts in zip(merged_sums, partial_sums):
                _add_at(total, partial_positions, amounts)
        return sum(losses), list(map(np.add, *totals)), occupied, merged_sums

    def finish(
        self, aggregate: tuple
    ) -> tuple[float, list[np.ndarray], list[tuple | None]]:
        """Finalize the aggregate over all blocks.

        Return the mean loss, the leaf totals, and the score and best split of each ``fresh`` leaf (None if it has none).
        """
        (loss, n_valid), totals, cells, sums = aggregate
        loss = float(loss / max(n_valid, 1))
        if not self.probes:
            return loss, [], []
        n_rows, squared_gradients = np.hstack(
            [
                tree_totals[-2:, request.fresh]
                for tree_totals, request in zip(totals, self.probes)
            ]
        )
        histograms = Histograms(
            np.vstack([request.features for request in self.probes]),
            n_rows,
            squared_gradients,
            cells,
            sums,
        )
        best_splits = find_best_splits(
            histograms,
            self.widths,
            self.categories,
            len(self.class_weights),
            self.params,
        )
        return (
            loss,
            totals,
            [best and (best.merit, *best.split[1:]) for best in best_splits],
        )


class _Overlay(NamedTuple):
    """The intersection of the unevaluated leaves of one or more trees, which divides the rows into regions.

    ``probes`` holds the trees' request indices and ``parts`` the region of each row. ``owners`` maps each request
    and region to the unevaluated leaf that contains the region, or to -1 if there is none.
    """

    probes: list[int]
    parts: np.ndarray
    owners: np.ndarray

    def crossed(self, other: "_Overlay") -> "_Overlay":
        """Intersect two overlays. Empty regions are dropped, unless there are too few regions to justify the check."""
        n_other_regions = other.owners.shape[1]
        region_ids = np.arange(self.owners.shape[1] * n_other_regions)
        row_regions = (
            self.parts.astype(np.min_scalar_type(len(region_ids))) * n_other_regions
            + other.parts
        )
        if len(region_ids) * 2 * MIN_OVERLAY_ROWS > len(row_regions):
            is_occupied = np.zeros(len(region_ids), bool)
            indices = row_regions.astype(np.intp)
            is_occupied[indices] = True
            region_ids = region_ids[is_occupied]
            row_regions = (
                (is_occupied.cumsum() - 1)
                .astype(row_regions.dtype)
                .take(indices, mode="clip")
            )
        region_leaves = np.vstack(
            [
                self.owners[:, region_ids // n_other_regions],
                other.owners[:, region_ids % n_other_regions],
            ]
        )
        return _Overlay(self.probes + other.probes, row_regions, region_leaves)


def _sum_by_leaf(
    leaf_ids: list[np.ndarray], leaf_counts: list[int], amounts: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the per-leaf sums of ``amounts`` for each tree, sharing each scan among as many trees as possible."""
    n_rows, start = len(leaf_ids[0]), 0
    max_cells = n_rows // MIN_COMBINATION_ROWS if n_rows >= MIN_SHARED_ROWS else 0
    while start < len(leaf_ids):
        cells = leaf_ids[start]
        n_cells = leaf_counts[start]
        stop = start + 1
        while stop < len(leaf_ids) and n_cells * leaf_counts[stop] <= max_cells:
            n_cells *= leaf_counts[stop]
            cells = (
                cells.astype(np.min_scalar_type(n_cells)) * leaf_counts[stop]
                + leaf_ids[stop]
            )
            stop = stop + 1
        sums = np.zeros((len(amounts), n_cells), complex)
        cells = cells.astype(np.intp)
        for total, values in zip(sums, amounts):
            _add_at(total, cells, values)
        for tree in range(start, stop):
            yield sums.reshape(
                len(sums), math.prod(leaf_counts[start:tree]), leaf_counts[tree], -1
            ).sum(axis=(1, 3))
        start = stop


def _merge_overlays(overlays: Sequence[_Overlay]) -> Iterator[_Overlay]:
    """Greedily merge single-tree overlays, coarsest first, while the regions stay large enough on average."""
    current, *remaining = sorted(overlays, key=lambda overlay: overlay.owners.size)
    for other in remaining:
        merged = (
            current.crossed(other) if len(current.parts) >= MIN_SHARED_ROWS else None
        )
        if merged is None or merged.owners.shape[1] * MIN_OVERLAY_ROWS > len(
            current.parts
        ):
            yield current
            merged = other
        current = merged
    yield current


class Tally:
    """Accumulates the sums of a ``TrainingPass`` over the blocks of one task.

    Boosted trees for the same output share the same gradients, so a single scan builds the histograms of their
    overlay's regions. These are then rolled up into each tree's leaf histograms.
    """

    def __init__(self, plan: TrainingPass):
        self.plan = plan
        self._is_forest = plan.params.family == FOREST
        self._n_classes = self._is_forest * len(plan.class_weights)
        self._starts = np.append(0, plan.widths.cumsum())
        self._loss = 0
        self._totals = [0] * len(plan.probes)
        self._histograms = list(map(self._blank, plan.probes))
        self._alike: dict[int, dict[int, list[int]]] = {}
        for index, request in enumerate(plan.probes):
            self._alike.setdefault(request.draw, {}).setdefault(
                request.output or 0, []
            ).append(index)

    def _blank(self, request: HistogramRequest) -> np.ndarray:
        """Allocate a zeroed histogram.

        A forest classifier stores weights by cell and class. Other models pack the negative gradient and hessian
        into one complex number, so that both are accumulated in a single operation.
        """
        if not self._is_forest:
            return np.zeros((len(request.fresh), self._starts[-1]), complex)
        n_cells = self.plan.widths[request.features].sum()
        return (
            np.zeros((n_cells, self._n_classes))
            if self._n_classes
            else np.zeros(n_cells, complex)
        )

    def add(
        self, block: BinnedBlock, margins: np.ndarray, others: Sequence["Tally"] = ()
    ) -> None:
        """Add a block to this accumulator and to ``others``, which cover the same model and reuse its row samples."""
        predicted = outputs(margins, len(self.plan.class_weights), self.plan.n_averaged)
        loss = self.plan.loss(block, predicted)
        get_sample = lru_cache(1)(partial(self.plan.drawn, block, predicted))
        for accumulator in (self, *others):
            accumulator._add_draws(loss, get_sample)

    def _add_draws(
        self, loss: np.ndarray, get_sample: Callable[[int], _RowSample]
    ) -> None:
        self._loss += loss
        for sample_id, by_output in self._alike.items():
            sample = get_sample(sample_id)
            for output, request_indices in by_output.items():
                neg_gradients = sample.pulls[output]
                gradient_stats = _pack_complex(neg_gradients, sample.weights[output])
                variance_stats = _pack_complex(
                    sample.copies, neg_gradients**2 / sample.copies
                )
                overlays = list(
                    self._add_totals(
                        request_indices, sample, gradient_stats, variance_stats
                    )
                )
                if self._is_forest:
                    for overlay in overlays:
                        self._sweep_by_leaf(overlay, sample, gradient_stats)
                elif overlays:
                    for overlay in _merge_overlays(overlays):
                        self._sweep(overlay, sample, gradient_stats)

    def _add_totals(
        self, numbers: list[int], sample: _RowSample, *amounts: np.ndarray
    ) -> Iterator[_Overlay]:
        """Accumulate per-leaf negative gradients, hessians, row counts and squared gradients.

        ``numbers`` holds the indices of the requests to process. Yield an overlay for each one with ``fresh`` leaves.
        """
        requests = [self.plan.probes[index] for index in numbers]
        leaf_ids = [assign_leaves(request.splits, sample.bins) for request in requests]
        sums = _sum_by_leaf(
            leaf_ids, [len(request.splits) + 1 for request in requests], amounts
        )
        for index, request, row_leaves, (gradient_sums, variance_sums) in zip(
            numbers, requests, leaf_ids, sums
        ):
            neg_gradients = gradient_sums.real
            n_leaves = len(gradient_sums)
            n_unevaluated = len(request.fresh)
            if self._n_classes:
                neg_gradients = np.bincount(
                    sample.classes * n_leaves + row_leaves,
                    sample.pulls[0],
                    self._n_classes * n_leaves,
                )
            self._totals[index] += np.concatenate(
                [
                    neg_gradients,
                    gradient_sums.imag,
                    variance_sums.real,
                    variance_sums.imag,
                ]
            ).reshape(-1, n_leaves)
            if n_unevaluated:
                leaf_regions = np.full(
                    n_leaves, n_unevaluated, np.min_scalar_type(n_unevaluated)
                )
                leaf_regions[request.fresh] = np.arange(n_unevaluated)
                yield _Overlay(
                    [index],
                    lookup_clipped(leaf_regions, row_leaves),
                    np.array([[*range(n_unevaluated), -1][:n_leaves]]),
                )

    def _sweep(
        self, overlay: _Overlay, sample: _RowSample, amounts: np.ndarray
    ) -> None:
        """Accumulate histograms for boosted trees, where all leaves of a tree use the same features."""
        (request_indices, row_regions, region_leaves), bins, total_bins = (
            overlay,
            sample.bins,
            self._starts[-1],
        )
        rows = np.flatnonzero(
            lookup_clipped((region_leaves >= 0).any(axis=0), row_regions)
        )
        histogram = (
            np.zeros((region_leaves.shape[1], total_bins), complex)
            if len(request_indices) > 1
            else self._histograms[request_indices[0]]
        )
        row_regions = rows_of(row_regions, rows).astype(np.intp)
        amounts = rows_of(amounts, rows)
        cells = histogram.ravel()
        features = list(
            {
                feature
                for index in request_indices
                for feature in self.plan.probes[index].features[0].tolist()
            }
        )
        if len(rows) < SMALL_ROW_COUNT:
            cell_indices = (
                self._starts[features, None]
                + rows_of(bins, rows)[features]
                + row_regions * total_bins
            )
            _add_at(
                cells,
                cell_indices.ravel(),
                amounts[None].repeat(len(features), axis=0).ravel(),
            )
        else:
            region_offsets = row_regions * total_bins
            extents = rows.searchsorted(sample.extents).tolist()
            run_sums = np.zeros(len(histogram), complex)
            run_start = len(rows)
            for feature in sorted(features, key=extents.__getitem__, reverse=True):
                bin_offset = self._starts[feature]
                extent = extents[feature]
                varying_bins = rows_of(
                    bins[feature, : sample.extents[feature]], rows[:extent]
                )
                _add_at(
                    cells[bin_offset:],
                    region_offsets[:extent] + varying_bins,
                    amounts[:extent],
                )
                if extent < len(rows):
                    _add_at(
                        run_sums,
                        row_regions[extent:run_start],
                        amounts[extent:run_start],
                    )
                    histogram[:, bin_offset + bins[feature, -1]] += run_sums
                    run_start = extent
        if len(request_indices) > 1:
            leaf_counts = [len(self._histograms[index]) for index in request_indices]
            in_leaf = np.vstack(
                [
                    leaves == np.arange(n_leaves)[:, None]
                    for leaves, n_leaves in zip(region_leaves, leaf_counts)
                ]
            )
            leaf_histograms = (in_leaf.astype(float) @ histogram.view(float)).view(
                complex
            )
            for index, tree_histogram in zip(
                request_indices, np.split(leaf_histograms, np.cumsum(leaf_counts))
            ):
                self._histograms[index] += tree_histogram

    def _sweep_by_leaf(
        self, overlay: _Overlay, sample: _RowSample, amounts: np.ndarray
    ) -> None:
        """Accumulate histograms for a forest tree, where each leaf has its own feature subset."""
        [index], row_regions, _ = overlay
        features = self.plan.probes[index].features
        histogram = self._histograms[index].ravel()
        rows = np.flatnonzero(row_regions < len(features))
        widths = self.plan.widths[features]
        row_leaves = row_regions[rows].astype(np.intp)
        bin_offsets = widths.cumsum().reshape(widths.shape) - widths
        amounts, classes = (
            (sample.weights[0, rows], sample.classes[rows])
            if self._n_classes
            else (amounts[rows], 0)
        )
        for leaf_bin_offsets, feature_offsets in zip(
            bin_offsets.T, features.T * sample.bins.shape[1]
        ):
            bins = sample.bins.take(
                feature_offsets.take(row_leaves, mode="clip") + rows, mode="clip"
            )
            cells = leaf_bin_offsets.take(row_leaves, mode="clip") + bins
            _add_at(
                histogram,
                cells * self._n_classes + classes if self._n_classes else cells,
                amounts,
            )

    def _asked_for(
        self, request: HistogramRequest, histogram: np.ndarray
    ) -> np.ndarray:
        if not self._is_forest and request.features.shape[1] < len(self.plan.widths):
            is_requested = np.zeros(len(self.plan.widths), bool)
            is_requested[request.features] = True
            histogram = histogram.compress(
                is_requested.repeat(self.plan.widths), axis=1
            )
        return histogram.ravel()

    def sums(self) -> tuple:
        """Return the validation loss, per-request leaf totals, and concatenated histograms as sparse cells and sums."""
        if not self.plan.probes:
            return self._loss, [], np.zeros(0, int), np.zeros((2, 0))
        histogram = np.concatenate(
            list(map(self._asked_for, self.plan.probes, self._histograms))
        )
        if self._n_classes:
            histogram = histogram.reshape(-1, self._n_classes)
            cells = np.flatnonzero(histogram @ np.ones(self._n_classes) != 0)
            by_class = histogram.take(cells, axis=0).T.copy()
            return (
                self._loss,
                self._totals,
                cells,
                np.vstack([by_class, by_class.sum(axis=0)]),
            )
        cells = np.flatnonzero((histogram.view(float) != 0).view(np.uint16) != 0)
        return (
            self._loss,
            self._totals,
            cells,
            histogram[cells].view(float).reshape(-1, 2).T.copy(),
        )
