"""Tests that vectorized inference over stacked trees matches per-tree inference."""

import numpy as np
import pytest

from tabloop.ml import tree_stack
from tabloop.ml.binned_table import _TrainingState
from tabloop.ml.ensemble import MISSING_SENTINEL, Ensemble
from tabloop.ml.tree_params import FOREST, TreeParams, resolve_family_params
from tabloop.ml.tree_pass import BinnedBlock
from tabloop.ml.tree_stack import Predictor
from tests.local_trees import train_local_ensemble

TREE_CONFIGS = {
    "boosted": TreeParams(n_trees=30, patience=None),
    "unsplit": TreeParams(n_trees=2, patience=None, min_leaf_rows=10_000),
    "deep forest": resolve_family_params(
        FOREST,
        n_trees=3,
        max_depth=12,
        min_leaf_rows=1,
        noise_margin=0.0,
        colsample=0.7,
    ),
}


def examples():
    rng = np.random.default_rng(11)
    features = rng.integers([9, 300, 40, 5], size=(3_001, 4)).astype(float)
    labels = (
        features[:, 0] // 3
        + features[:, 1] % 2
        + (features[:, 2] > 30)
        + rng.integers(2, size=3_001)
    ) % 3
    features[(features[:, 2] > 30) & (rng.random(3_001) < 0.5), 2] = MISSING_SENTINEL
    return features, labels


@pytest.mark.parametrize("n_classes", [0, 2, 3])
@pytest.mark.parametrize("name", TREE_CONFIGS)
def test_stacked_predictions_match_per_tree_predictions_exactly(
    name, n_classes, monkeypatch
):
    features, labels = examples()
    model, _ = train_local_ensemble(
        features,
        labels % (n_classes or 3),
        TREE_CONFIGS[name],
        n_classes,
        categories=[1, 3],
    )
    model, features[:5, 1] = Ensemble.from_json(model.to_json()), 999
    for rows in (features, features[:1], features[:0]):
        assert np.array_equal(Predictor.of(model).predict(rows), model.predict(rows))
    monkeypatch.setattr(tree_stack, "LEAVES_PER_STACK", 100)
    monkeypatch.setattr(tree_stack, "BITS_AT_ONCE", 100_000)
    assert np.array_equal(
        Predictor.of(model).predict(features), model.predict(features)
    )


def test_split_conditions_are_deduplicated_across_trees():
    features, labels = examples()
    model, _ = train_local_ensemble(
        features[:, :1], labels, TREE_CONFIGS["boosted"], n_classes=3
    )
    [stack] = Predictor.of(model).stacks
    thresholds = [split.cut for tree in model.trees for split in tree.splits]
    assert (
        stack.tests.max()
        == len(set(thresholds))
        < len(thresholds)
        == np.count_nonzero(stack.tests)
    )


@pytest.mark.parametrize("n_stored", [0, 7, 30])
def test_cached_margins_plus_new_trees_match_full_model_margins(n_stored):
    features, labels = examples()
    model, _ = train_local_ensemble(
        features, labels, TREE_CONFIGS["boosted"], n_classes=3, categories=[1, 3]
    )
    block = BinnedBlock(0, model.binning.apply(features), *[labels] * 4)
    partial_model = model.first_rounds(n_stored)
    compute_margins = _TrainingState(
        5, 0, model.base, model.trees[len(partial_model.trees) :]
    ).margins()
    assert np.array_equal(
        compute_margins(
            {5: partial_model.margins(block.bins)} if n_stored else {}, block
        ),
        model.margins(block.bins),
    )
