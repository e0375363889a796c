"""Tests for how stored blocks are assigned to tasks in an aggregation pass."""

import pickle

import numpy as np
import pytest
from pyspark import TaskContext

from tabloop.ml import block_table
from tabloop.ml.block_table import OPEN_COST_CONF, BLOCK_SCHEMA, BlockTable
from tabloop.operators.frames import union_all
from tabloop.sources.files import Location
from tests.support import frame


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_large_blocks_produce_no_empty_tasks(spark, n_blocks):
    blocks = [
        (np.random.default_rng(seed).bytes(9_000_000),) for seed in range(n_blocks)
    ]
    original_open_cost = spark.conf.get(OPEN_COST_CONF)
    table = BlockTable(
        union_all(
            frame(spark, [(pickle.dumps(block),)], BLOCK_SCHEMA) for block in blocks
        )
    )
    sizes = table.aggregate(
        [[0], [1]],
        lambda block, _: [(len(block[0]),)],
        lambda _, a, b: (a[0] + b[0],),
        lambda _, total: total,
    )
    table.drop()
    assert table.n_tasks == n_blocks and sizes == dict.fromkeys(
        [0, 1], (9_000_000 * n_blocks,)
    )
    assert spark.conf.get(OPEN_COST_CONF) == original_open_cost


@pytest.mark.parametrize(
    ("max_bytes", "is_cached"), [(block_table.MAX_MOUNTED_BYTES, False), (0, True)]
)
def test_mounted_files_and_spark_cache_give_same_aggregates(
    spark, tmp_path, monkeypatch, max_bytes, is_cached
):
    temp_dirs = (Location(spark, tmp_path / f"50% é #{i}") for i in range(2))
    monkeypatch.setattr(block_table, "temporary_folder", lambda *_: next(temp_dirs))
    monkeypatch.setattr(block_table, "MAX_MOUNTED_BYTES", max_bytes)
    blocks_df = frame(
        spark, [(pickle.dumps((i,)),) for i in range(10)], BLOCK_SCHEMA
    ).repartition(3)
    table = BlockTable(blocks_df).rewritten(lambda block: (block[0] + 1,))
    sums = table.aggregate(
        [[1], [2]],
        lambda block, keys: [(block[0] ** keys[0],)],
        lambda _, a, b: (a[0] + b[0],),
        lambda _, total: total,
    )
    assert sums == {1: (55,), 2: (385,)} and table._rows.is_cached == is_cached
    table.drop()


def test_large_aggregates_use_fewer_tasks_with_same_result(spark):
    table = BlockTable(
        union_all(frame(spark, [(pickle.dumps((i,)),)], BLOCK_SCHEMA) for i in range(4))
    )
    agg_fns = (
        lambda blocks, keys: [(keys[0] * sum(sum(blocks, ())),)],
        lambda _, a, b: a + b,
        lambda _, partials: partials,
    )
    file_counts = [
        table.files_per_task(*args) for args in [(0, 9), (10**6, 3), (10**6, 9)]
    ]
    results = [
        table.aggregate_by_task([[1], [2], [3]], *agg_fns, n_files)
        for n_files in file_counts
    ]
    table.drop()
    assert file_counts == [1, 2, 4] and [len(result[3]) for result in results] == [
        4,
        2,
        1,
    ]
    assert all(
        {key: sum(partials) for key, partials in result.items()} == {1: 6, 2: 12, 3: 18}
        for result in results
    )


@pytest.mark.parametrize("fan_in", [2, 16])
def test_small_aggregates_are_finalized_on_driver_with_same_merge_order(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(block_table, "FAN_IN", fan_in)
    table = BlockTable(
        union_all(frame(spark, [(pickle.dumps((i,)),)], BLOCK_SCHEMA) for i in range(3))
    )
    agg_fns = (
        lambda blocks, _: [tuple(blocks)],
        lambda _, a, b: (a, b),
        lambda _, total: (total, bool(TaskContext.get())),
    )
    small_result, large_result = (
        table.aggregate_by_task([[0], [1]], *agg_fns, n_numbers=size)
        for size in (10, 10**7)
    )
    table.drop()
    assert small_result == {
        key: (total, False) for key, (total, _) in large_result.items()
    }
    assert [ran_on_executor for _, ran_on_executor in large_result.values()] == [
        True,
        True,
    ]
