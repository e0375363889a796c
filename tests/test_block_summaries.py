"""Tests for computing a block's feature summaries across multiple views."""

import numpy as np
import pytest

from tabloop.ml import binned_table, summaries
from tabloop.ml.ensemble import MISSING_SENTINEL
from tabloop.ml.summaries import TARGET_BANDS, Grid


@pytest.mark.parametrize("n_classes", [0, 3])
def test_sorts_each_feature_once_and_counts_rows_per_view(monkeypatch, n_classes):
    rng = np.random.default_rng(1)
    original_ascending = summaries.ascending
    sort_calls = []
    columns = np.where(
        rng.random((2, 500)) < 0.1, MISSING_SENTINEL, rng.normal(size=(2, 500)).round(2)
    )
    labels = rng.integers(3, size=500).astype(float)
    row_weights = rng.integers(3, size=(3, 2, 500), dtype="u1")
    row_weights[2] = 0
    bands = [np.array(TARGET_BANDS) + view for view in range(3)]
    keys = [
        (view, feature_idx, grid)
        for feature_idx, grid in enumerate([Grid(), None])
        for view in range(3)
    ]
    monkeypatch.setattr(
        summaries,
        "ascending",
        lambda values: sort_calls.append(1) or original_ascending(values),
    )
    results = list(
        binned_table._summarise_block(
            (0, columns, labels, None, row_weights), keys, bands, n_classes
        )
    )
    assert len(sort_calls) == 2
    for (view, feature_idx, grid), actual in zip(keys, results, strict=True):
        row_indices = np.flatnonzero(row_weights[view, 0])
        levels = (
            labels[row_indices].astype(int)
            if n_classes
            else bands[view].searchsorted(labels[row_indices])
        )
        expected = summaries.summarise(
            columns[feature_idx, row_indices],
            levels,
            row_weights[view, 0, row_indices],
            n_classes or 6,
            grid,
        )
        assert all(map(np.array_equal, actual, expected))
