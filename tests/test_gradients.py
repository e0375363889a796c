"""Tests for the gradient computation at the start of a training pass."""

import numpy as np

from tabloop.ml.ensemble import outputs
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.tree_pass import BinnedBlock, TrainingPass


def test_binary_outputs_match_softmax_with_one_exp_per_row(monkeypatch):
    margins = np.array(
        [[0.0, -0.0, 800.0, -800.0, *np.random.default_rng(1).normal(0, 5, 500)]]
    )
    logits = np.vstack([0 * margins, margins])
    original_exp = np.exp
    input_sizes = []
    exp_logits = original_exp(logits - logits.max(axis=0))
    monkeypatch.setattr(
        np,
        "exp",
        lambda values: input_sizes.append(values.size) or original_exp(values),
    )
    assert np.array_equal(
        outputs(margins, 2), exp_logits / exp_logits.sum(axis=0)
    ) and input_sizes == [margins.size]


def test_block_is_not_copied_when_all_rows_are_used_for_training():
    bins = np.array([[1, 2, 2]], np.uint8)
    labels = np.array([0.0, 1.0, 1.0])
    counts = np.array([1, 2, 1])
    block = BinnedBlock(
        0, bins, labels, np.arange(3), counts, 0 * counts, extents=np.array([1])
    )
    training_pass = TrainingPass(
        [], np.array([3]), frozenset(), np.ones(2), 0.0, 0, TreeParams()
    )
    sample = training_pass.drawn(block, np.array([[0.75] * 3, [0.25] * 3]), 0)
    assert sample.bins is bins and sample.extents.tolist() == [1]
    assert sample.pulls.tolist() == [
        [-0.25, 1.5, 0.75]
    ] and sample.weights.tolist() == [[0.1875, 0.375, 0.1875]]
