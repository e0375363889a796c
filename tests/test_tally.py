"""Tests that gradient histograms shared across trees and blocks match those computed separately."""

import numpy as np
import pytest

from tabloop.ml import tree_pass
from tabloop.ml.tree_growth import ModelTrainingState
from tabloop.ml.tree_params import BOOSTED, FOREST, TreeParams, resolve_family_params
from tests.local_trees import make_binning, train_local_ensemble


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(20_000, 20))
    return features, np.digitize(
        features[:, :3].sum(axis=1) + rng.normal(size=20_000), [-1, 1]
    ).astype(float)


def test_overlapping_rounds_share_scans_without_changing_predictions(
    examples, monkeypatch
):
    params = TreeParams(n_trees=12, patience=None, colsample=0.9)
    original_add_at = tree_pass._add_at
    update_sizes = []
    monkeypatch.setattr(
        tree_pass,
        "_add_at",
        lambda *arrays: update_sizes.append(len(arrays[1])) or original_add_at(*arrays),
    )
    shared_model, _ = train_local_ensemble(*examples, params, n_classes=3)
    n_shared_updates = sum(update_sizes)
    monkeypatch.setattr(tree_pass, "MIN_SHARED_ROWS", np.inf)
    unshared_model, _ = train_local_ensemble(*examples, params, n_classes=3)
    assert np.allclose(
        shared_model.predict(examples[0]),
        unshared_model.predict(examples[0]),
        rtol=0,
        atol=1e-12,
    )
    assert n_shared_updates < 0.55 * (sum(update_sizes) - n_shared_updates)


@pytest.mark.parametrize("family", [BOOSTED, FOREST])
def test_accumulated_histograms_equal_sum_of_block_histograms(examples, family):
    (features, labels), ones = examples, np.ones(20_000, int)
    state = ModelTrainingState(
        make_binning(features),
        np.bincount(labels.astype(int)),
        0.0,
        resolve_family_params(family, n_trees=3),
    )
    columns = state.model.binning.apply(features), labels, ones.cumsum(), ones, ones
    blocks = [
        tree_pass.BinnedBlock(0, *(column[..., row_slice] for column in columns))
        for row_slice in (slice(300), slice(300, None))
    ]
    for _ in range(4):
        [plan] = state.plan()
        accumulator = tree_pass.Tally(plan)
        block_sums = []
        for block in blocks:
            accumulator.add(block, state.model.margins(block.bins))
            block_sums.append(plan.sums(block, state.model.margins(block.bins)))
        (loss, totals, cells, sums), expected = accumulator.sums(), plan.add(
            *block_sums
        )
        assert np.array_equal(cells, expected[2]) and np.allclose(sums, expected[3])
        assert np.allclose(loss, expected[0]) and all(
            map(np.allclose, totals, expected[1])
        )
        state.advance([plan.finish(expected)])
