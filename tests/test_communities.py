"""Tests for community detection, which groups batches by traffic pattern. The planted batches are synthetic."""

import numpy as np
import pandas as pd
import pytest

from tabloop.ml.communities import find_communities
from tabloop.plans import drift
from tabloop.problems import Features
from tabloop.sources.outputs import Workspace
from tests.support import frame, to_pandas, collect_sorted_tuples

FEATURES = Features.of(["time", "x"], ["c"])
ROWS_SCHEMA = "g string, batch string, c string, time double, x double"


@pytest.fixture(scope="module")
def planted(spark):
    """Communities that differ by category share, numeric mean or a small time offset, plus tiny intermediate batches."""
    rng = np.random.default_rng(8)

    def make_batch(name, size, share=0.8, start=0, shift=0):
        states = rng.choice(["u", "v", None], size, p=[share, 0.95 - share, 0.05])
        numeric_columns = 1.7e9 + start + rng.random(size), rng.normal(shift, size=size)
        return [("p", name, *row) for row in zip(states, *numeric_columns)]

    patterns = {
        "usual": {},
        "state": {"share": 0.2},
        "shift": {"shift": 1.5},
        "later": {"start": 2},
    }
    rows = [
        row
        for pattern, kwargs in patterns.items()
        for n in range(12)
        for row in make_batch(f"{pattern} {n}", 100 + 20 * n, **kwargs)
    ]
    rows += [
        row
        for n in range(60)
        for row in make_batch(f"tiny {n}", 1 + n % 8, share=0.5, shift=0.75)
    ]
    return frame(spark, [*rows, ("q", "alone", None, None, float("nan"))], ROWS_SCHEMA)


@pytest.mark.parametrize("tile_nodes", [512, 16])
def test_detects_communities_without_merging_them_through_tiny_batches(
    planted, tile_nodes
):
    result = to_pandas(find_communities(planted, FEATURES, "g", "batch", tile_nodes))
    large_batches = result[result.n_rows >= 100]
    communities_by_pattern = large_batches.groupby(
        large_batches.batch.str[:5]
    ).community
    assert len(result) == 109 and result.n_rows.sum() == planted.count()
    assert (
        set(communities_by_pattern.nunique()) == {1}
        and large_batches.community.nunique() == 4
    )
    assert (
        result.groupby(["g", "community"]).batch.transform("min") == result.community
    ).all()


def test_empty_input_returns_no_communities(planted):
    assert find_communities(planted.limit(0), FEATURES, "g", "batch").collect() == []


def test_drifted_batches_are_excluded_from_main_community(
    spark, data_dir, duck, work_dir
):
    communities_df = drift.batch_communities(spark, data_dir, work_dir)
    idle_share_sql = "SELECT prob_id, batch_id, count_if(feature4 = 'IDL') / count(*) AS idle FROM captured_rows GROUP BY ALL"
    joined = pd.merge(to_pandas(communities_df), duck.sql(idle_share_sql).df())
    large_batches = joined[joined.n_rows >= 100]
    assert (
        not large_batches.is_main[large_batches.idle < 0.3].any()
        and large_batches.is_main[large_batches.idle > 0.45].mean() > 0.9
    )
    minority_df = Workspace(spark, work_dir).table("communities/minority").read()
    assert (
        collect_sorted_tuples(minority_df)
        == collect_sorted_tuples(
            communities_df.where("not is_main"), *minority_df.columns
        )
        != []
    )
