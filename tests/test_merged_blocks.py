"""Tests that compare merged, sorted blocks with the original unmerged blocks."""

import numpy as np
import pytest

from tabloop.ml import binned_table, tree_pass
from tabloop.ml.tree_growth import ModelTrainingState
from tabloop.ml.tree_params import BOOSTED, FOREST, resolve_family_params
from tabloop.ml.tree_pass import BinnedBlock
from tests.local_trees import make_binning


@pytest.mark.parametrize(("family", "share_of_work"), [(BOOSTED, 0.7), (FOREST, 1.0)])
def test_merged_block_gives_same_sums_and_aggregates_shared_zeros_once(
    family, share_of_work, monkeypatch
):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(40_000, 20))
    vectors[rng.random(40_000) < 0.6, 2:] = 0
    vectors[rng.random(40_000) < 0.9, 15:] = 0
    labels = np.digitize(
        vectors[:, :4].sum(axis=1) + rng.normal(size=40_000), [-1, 1]
    ).astype(float)
    params = resolve_family_params(family, n_trees=8, subsample=0.7)
    state = ModelTrainingState(
        make_binning(vectors), np.bincount(labels.astype(int)), 0.0, params
    )
    columns = (
        state.model.binning.apply(vectors),
        labels,
        np.arange(40_000),
        rng.integers(3, size=(1, 2, 40_000)),
    )
    raw_blocks = [
        (block_id, *(column[..., block_id::2].copy() for column in columns))
        for block_id in range(2)
    ]
    blocks = [BinnedBlock(*raw_block[:4], *raw_block[4][0]) for raw_block in raw_blocks]
    pieces, extents, *sorted_columns, row_counts, _ = binned_table._merge_blocks(
        raw_blocks
    )
    merged = BinnedBlock(0, *sorted_columns, *row_counts[0], pieces, extents)

    add_at = tree_pass._add_at
    sizes = []
    n_merged = 0
    n_unmerged = 0
    monkeypatch.setattr(
        tree_pass,
        "_add_at",
        lambda *arrays: sizes.append(len(arrays[1])) or add_at(*arrays),
    )
    for _ in range(7):
        [plan] = state.plan()
        expected = plan.add(
            *(plan.sums(block, state.model.margins(block.bins)) for block in blocks)
        )
        n_unmerged, sizes[:] = n_unmerged + sum(sizes), []
        loss, totals, cells, sums = plan.sums(merged, state.model.margins(merged.bins))
        n_merged, sizes[:] = n_merged + sum(sizes), []
        assert np.array_equal(cells, expected[2]) and np.allclose(sums, expected[3])
        assert np.allclose(loss, expected[0]) and all(
            map(np.allclose, totals, expected[1])
        )
        state.advance([plan.finish(expected)])
    assert n_merged <= share_of_work * n_unmerged


def test_views_use_own_bins_and_share_identically_binned_columns():
    fine_bins = np.array([[0, 1, 2, 3], [3, 2, 1, 0]])
    identity = np.arange(4)
    halved = np.arange(4) // 2
    mappings, view_indices = binned_table._deduplicate_bin_mappings(
        [[identity, identity], [identity, halved], [halved, halved]]
    )
    block = binned_table._merge_blocks(
        [(0, fine_bins, np.zeros(4), np.arange(4), np.ones((3, 2, 4), int))]
    )
    mapped_block = binned_table._apply_bin_mappings(block, mappings)
    view_bins = [
        binned_table._select_view_block(mapped_block, view_indices, view).bins.tolist()
        for view in range(3)
    ]
    assert (
        view_bins
        == [fine_bins.tolist(), [[0, 1, 2, 3], [1, 1, 0, 0]], (fine_bins // 2).tolist()]
        and len(mappings) == 4
    )
