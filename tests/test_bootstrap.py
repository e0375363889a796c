"""Tests for the lookup-table fast path in random forest Poisson bootstrap sampling."""

import numpy as np

from tabloop.ml import tree_pass


def test_bootstrap_counts_mostly_use_lookup_table_and_match_direct_computation(
    monkeypatch,
):
    row_hashes = np.arange(100_000)
    original_poisson = tree_pass._poisson
    fallback_sizes = []
    means = np.random.default_rng(2).choice(
        [1, 0, 0.5, 3, 80], len(row_hashes), p=[0.77, 0.2, 0.01, 0.01, 0.01]
    )
    monkeypatch.setattr(
        tree_pass,
        "_poisson",
        lambda hashes, *args: fallback_sizes.append(len(hashes))
        or original_poisson(hashes, *args),
    )
    counts = tree_pass.bootstrap_counts(row_hashes, means, 7, 3)
    assert (
        np.array_equal(counts, original_poisson(row_hashes, means, 7, 3))
        and sum(fallback_sizes) < 4_000
    )
    assert counts[means == 1].max() > len(tree_pass.UNIT_POISSON_CDF)
