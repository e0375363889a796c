"""Tests for binning, split selection and tree growth order, checked against exhaustive search."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.ml.ensemble import MISSING_SENTINEL, assign_leaves
from tabloop.ml.summaries import Grid, choose_bin_edges, merge_summaries, summarise
from tabloop.ml.tree_growth import TrainingGroup, ModelTrainingState
from tabloop.ml.tree_params import FOREST, TreeParams
from tabloop.ml.tree_pass import bootstrap_counts
from tests.local_trees import make_binning, train_local_ensemble

BASE_TREE_PARAMS = TreeParams(
    n_trees=1,
    patience=None,
    colsample=1.0,
    noise_margin=0.0,
    min_leaf_rows=1,
    rounds_at_once=1,
)


def make_summary(values, labels, grid):
    return summarise(
        np.asarray(values, float),
        np.asarray(labels, int),
        np.ones(len(values)),
        2,
        grid,
    )


def compute_refined_edges(values, labels, max_bins):
    grid, summary_sizes = Grid(), []
    while grid:
        partial_summaries = (
            make_summary(*partition, grid)
            for partition in zip(np.array_split(values, 3), np.array_split(labels, 3))
        )
        merged_summary = reduce(
            lambda acc, summary: merge_summaries(acc, summary, grid), partial_summaries
        )
        edges, grid = choose_bin_edges(merged_summary, max_bins)
        summary_sizes.append(len(merged_summary.low))
    return edges, summary_sizes


def test_binning_preserves_order_and_reserves_bin_for_missing_and_unseen_values():
    binning = make_binning(
        np.array([[-5.0, 7], [220, 9], [254, 9], [MISSING_SENTINEL, 7]]), [1]
    )
    features = np.array([[MISSING_SENTINEL, 8], [-1e300, 7], [221, 9], [253, 10]])
    assert binning.apply(features).tolist() == [[0, 1, 2, 3], [0, 1, 2, 0]]


@given(
    st.lists(st.tuples(st.floats(-1e300, 1e300), st.booleans()), max_size=30),
    st.sampled_from([Grid(), None]),
)
def test_merged_summaries_equal_summary_of_all_rows(rows, grid):
    full_summary, *partial_summaries = (
        make_summary(*np.reshape(subset, (-1, 2)).T, grid)
        for subset in (rows, rows[::2], rows[1::2])
    )
    assert all(
        map(np.array_equal, full_summary, merge_summaries(*partial_summaries, grid))
    )


def test_closely_spaced_low_cardinality_values_get_separate_bins():
    values = 1.7e9 + np.arange(200.0).repeat(3)
    edges, _ = compute_refined_edges(values, np.zeros(600), 255)
    assert len(set(edges.searchsorted(values))) == 200


@pytest.mark.parametrize(("low", "high"), [(0.9999, 1.0), (0.5, 0.5002)])
def test_bin_refinement_isolates_narrow_range_of_positives(low, high):
    values = np.random.default_rng(4).lognormal(size=500_000)
    is_positive = (values >= np.quantile(values, low)) & (
        values <= np.quantile(values, high)
    )
    edges, summary_sizes = compute_refined_edges(values, is_positive, 32)
    bins = edges.searchsorted(values)
    is_predicted_positive = (np.bincount(bins, is_positive) > np.bincount(bins) / 2)[
        bins
    ]
    assert (
        (is_predicted_positive != is_positive).sum() <= 2
        and len(edges) < 32
        and len(summary_sizes) <= 4
        and max(summary_sizes) < 2_000
    )


@pytest.mark.parametrize("slope", [0.2, 2.0])
def test_stump_split_matches_exhaustive_search(slope):
    rng = np.random.default_rng(1)
    features = rng.integers(6, size=(300, 2)).astype(float)
    labels = (
        slope * features[:, 0]
        + 3 * np.isin(features[:, 1], [1, 4])
        + rng.normal(size=300)
    )
    model, _ = train_local_ensemble(
        features,
        labels,
        TreeParams(n_trees=1, max_depth=1, colsample=1.0),
        categories=[1],
    )
    category_subsets = (
        np.flatnonzero([bits >> n & 1 for n in range(6)]) for bits in range(64)
    )
    split_masks = [
        *(features[:, 0] > threshold for threshold in range(6)),
        *(np.isin(features[:, 1], subset) for subset in category_subsets),
    ]
    residuals = labels - labels.mean()
    gains = [
        sum(residuals[child].sum() ** 2 / (child.sum() + 1) for child in (mask, ~mask))
        for mask in split_masks
    ]
    assert model.trees[0].splits[0].gain == pytest.approx(max(gains))


def reference_leafwise_boosting(features, labels, params):
    """Return leaf-wise boosting margins, searching all leaves, features, thresholds and missing-value directions per split."""
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    threshold_masks = [
        (column > threshold, column == MISSING_SENTINEL)
        for column in features.T
        for threshold in np.unique(column)
    ]
    split_masks = [
        above | (missing & missing_goes_right)
        for above, missing in threshold_masks
        for missing_goes_right in (False, True)
    ]
    for _ in range(params.n_trees):
        probs, leaves = 1 / (1 + np.exp(-margins)), [np.ones(len(labels), bool)]

        def compute_leaf_score(mask, power=1):
            return (labels - probs)[mask].sum() ** power / (
                (probs * (1 - probs))[mask].sum() + params.l2_penalty
            )

        while len(leaves) < params.max_leaves:
            candidates = [
                (i, leaf & split_mask, leaf & ~split_mask)
                for i, leaf in enumerate(leaves)
                for split_mask in split_masks
            ]
            gains = [
                compute_leaf_score(right, 2)
                + compute_leaf_score(left, 2)
                - compute_leaf_score(right | left, 2)
                for _, right, left in candidates
            ]
            if max(gains) < 1e-9:
                break
            leaf_index, *children = candidates[np.argmax(gains)]
            leaves[leaf_index : leaf_index + 1] = children
        margins = margins + sum(
            params.learning_rate * compute_leaf_score(leaf) * leaf for leaf in leaves
        )
    return margins


def test_pass_based_growth_matches_leafwise_reference():
    rng = np.random.default_rng(5)
    features = rng.integers(12, size=(1_500, 3)).astype(float)
    labels = 1.0 * (
        np.sin(features[:, 0]) + features[:, 1] / 6 + rng.normal(size=1_500) > 1.5
    )
    features[(features > 9) & (rng.random(features.shape) < 0.5)] = MISSING_SENTINEL
    params = replace(
        BASE_TREE_PARAMS, n_trees=3, max_depth=None, max_leaves=12, l2_penalty=6.3
    )
    model, n_passes = train_local_ensemble(features, labels, params, n_classes=2)
    assert np.allclose(
        model.margins(model.binning.apply(features))[0],
        reference_leafwise_boosting(features, labels, params),
    )
    assert n_passes < 3 * 9 and any(
        split.moves[0] for tree in model.trees for split in tree.splits
    )


def test_overlapping_rounds_approach_sequential_loss_in_fewer_passes():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(12_000, 6))
    odds = np.exp(
        2 * np.sin(2 * features[:, 0])
        + np.abs(features[:, 1]) * features[:, 2]
        + features[:, 3]
    )
    labels = 1.0 * (rng.random(12_000) < odds / (1 + odds))
    losses = {}
    pass_counts = {}
    for concurrency in (1, None):
        params = TreeParams(n_trees=40, patience=None, rounds_at_once=concurrency)
        model, pass_counts[concurrency] = train_local_ensemble(
            features[:6_000], labels[:6_000], params, n_classes=2
        )
        losses[concurrency] = -np.log(
            model.predict(features[6_000:])[
                np.arange(6_000), labels[6_000:].astype(int)
            ]
        ).mean()
    assert (
        losses[None] < 1.02 * losses[1]
        and pass_counts[None] == 45
        and pass_counts[1] > 180
    )


def test_bootstrap_counts_are_poisson_and_deterministic_per_row():
    row_keys = np.arange(-50_000, 50_000)
    for mean in (0.6, 1.0, 7.0, 400.0):
        counts = bootstrap_counts(row_keys, np.full(len(row_keys), mean), 1, 2)
        assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.03)
        assert (
            bootstrap_counts(row_keys[::-7], np.full(len(row_keys[::-7]), mean), 1, 2)
            == counts[::-7]
        ).all()
        assert (
            abs(
                np.corrcoef(
                    counts,
                    bootstrap_counts(row_keys, np.full(len(row_keys), mean), 1, 3),
                )[0, 1]
            )
            < 0.02
        )


def test_forest_tree_selects_best_gini_split_on_bootstrap_sample():
    rng = np.random.default_rng(7)
    features = rng.integers(9, size=(900, 3)).astype(float)
    labels = (features[:, 1] + rng.integers(3, size=900)) // 4
    params = replace(BASE_TREE_PARAMS, family=FOREST, max_depth=1)
    model, _ = train_local_ensemble(features, labels, params, n_classes=3)
    sample_weights = bootstrap_counts(np.arange(1, 901), np.ones(900), params.seed, 0)

    def count_by_class(mask):
        return np.bincount(labels[mask].astype(int), sample_weights[mask], 3)

    split_masks = [
        column > threshold for column in features.T for threshold in range(8)
    ]
    best_mask = max(
        split_masks,
        key=lambda mask: sum(
            (count_by_class(child) ** 2).sum() / count_by_class(child).sum()
            for child in (mask, ~mask)
        ),
    )
    assert (
        assign_leaves(model.trees[0].splits, model.binning.apply(features)) == best_mask
    ).all()
    assert np.allclose(
        model.predict(features[best_mask][:1]),
        count_by_class(best_mask) / count_by_class(best_mask).sum(),
    )


@pytest.mark.parametrize(("patience", "n_rounds", "best"), [(2, 6, 4), (None, 7, 7)])
def test_early_stopping_patience_counts_from_first_minimum_loss(
    patience, n_rounds, best
):
    state = ModelTrainingState(
        make_binning(np.zeros((1, 1))), np.zeros(0), 0.0, TreeParams(patience=patience)
    )
    state.curve, group = [3, 2, 4, 1, 5, 1, 2], TrainingGroup([state])
    group.update()
    assert (group.losses, group.best_round) == (state.curve[:n_rounds], best)
