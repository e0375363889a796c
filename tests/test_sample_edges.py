"""Tests that compare bin edges computed from a small sample with those chosen from its summaries."""

import numpy as np
import pytest

from tabloop.ml import summaries
from tabloop.ml.ensemble import MISSING_SENTINEL
from tabloop.ml.summaries import choose_bin_edges, summarise


@pytest.mark.parametrize("n_rows", [0, 1, 30, 500])
def test_only_features_with_more_distinct_values_than_bins_are_summarised(
    monkeypatch, n_rows
):
    rng = np.random.default_rng(9)
    summarise_calls = []
    low_cardinality = rng.choice(
        [MISSING_SENTINEL, -0.0, 0.0, 1.5, 7.0], size=(n_rows, 2)
    )
    vectors = np.column_stack(
        [low_cardinality, rng.normal(size=n_rows), np.full(n_rows, MISSING_SENTINEL)]
    )
    labels = rng.integers(2, size=n_rows)
    category_summary, *numeric_summaries = (
        summarise(column, labels, np.ones(n_rows), 2, None) for column in vectors.T
    )
    expected = [
        category_summary.low,
        *(choose_bin_edges(summary, 32)[0] for summary in numeric_summaries),
    ]
    monkeypatch.setattr(
        summaries,
        "summarise",
        lambda *args: summarise_calls.append(1) or summarise(*args),
    )
    actual = summaries.compute_bin_edges(vectors, labels, frozenset([0]), 32)
    assert [edges.tolist() for edges in actual] == [
        edges.tolist() for edges in expected
    ] and len(summarise_calls) == (n_rows > 32)
