from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.llm.sharding import assign_shards, jump_hash, plan_shard_moves
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)
from tests.support import frame, setting, collect_sorted_tuples


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, n_shards):
    assert jump_hash(np.array(keys, np.int64), n_shards).tolist() == [
        reference_jump_hash(k, n_shards) for k in keys
    ]


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    df = spark.range(20_000)
    assert np.bincount(jump_hash(np.arange(20_000), 8)) == pytest.approx(2_500, rel=0.1)
    move_counts = Counter(
        row.new_shard for row in plan_shard_moves(df, "id", 8, 10).collect()
    )
    assert move_counts == pytest.approx({8: 2_000, 9: 2_000}, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("concat('key', id) as name")
    assignments = collect_sorted_tuples(
        assign_shards(df, "name", 3), "shard", "slot", "name"
    )
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    with setting(spark, "spark.sql.shuffle.partitions", "11"):
        assert (
            collect_sorted_tuples(
                assign_shards(df.repartition(5), "name", 3), "shard", "slot", "name"
            )
            == assignments
        )


def test_preserves_rows_and_columns_with_null_and_duplicate_keys(spark):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (5, "long " * 100_000),
        (5, "b"),
        (5, "b"),
    ]
    input_df = with_conflicting_columns(
        frame(spark, rows, DOCS_SCHEMA), "shard", "slot"
    )
    sharded_df = assign_shards(input_df, "doc_id", 40)
    null_key_rows = [(None, 0, slot) for slot in range(len(EDGE_CASE_TEXTS))]
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "shard", "slot"
    ) == null_key_rows + [(5, reference_jump_hash(5, 40), n) for n in range(3)]
    assert_extra_columns_preserved(sharded_df, input_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(frame(spark, [], DOCS_SCHEMA), "doc_id", 4).collect() == []
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(spark.range(1), "id", 0)
