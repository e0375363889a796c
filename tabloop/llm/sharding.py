"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table to maintain.
When shards are added, rows move only to the new shards, and only as many as are needed to rebalance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabloop.functions.columns import quoted
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shuffle_partitions

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = 2862933555777941757
STRIPES_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key. Vectorised over all keys, with about ``log(n_shards)`` iterations."""
    shards = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        target = (shards[active_idx] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = target < n_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shards[active_idx] = target[in_range]
    return shards


def compute_shard_id(df: DataFrame, key_col: str, n_shards: int) -> Column:
    """Return a column with each row's zero-based shard ID.

    Integer keys are used as is, for compatibility with other implementations of the algorithm. Keys of
    other types are hashed first. Null keys always map to shard 0.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"cannot make {n_shards} shards")

    def hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    key = F.col(quoted(key_col))
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    numeric_key = F.when(
        key.isNotNull(), key.cast("long") if is_integer else F.xxhash64(key)
    ).otherwise(0)
    return F.arrow_udf(hash_batch, "int")(numeric_key)


def assign_shards(df: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """Add ``shard`` (see ``compute_shard_id``) and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, so a shard is read in a shuffled but deterministic order. To avoid sorting
    a whole shard in one task, each hash range (stripe) is ranked separately and offset by the row count of
    the preceding stripes.

    All rows are returned. Rows with duplicate keys get adjacent slots in nondeterministic order. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input returns an empty DataFrame.
    """
    n_stripes = STRIPES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key = F.col(quoted(key_col))
    striped_df = df.select(
        F.struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        compute_shard_id(df, key_col, n_shards).alias("shard"),
        F.shiftright(F.xxhash64(key), 63 - (n_stripes // n_shards).bit_length()).alias(
            "stripe"
        ),
        key.alias("key"),
    )
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", stripe_offset.alias("start"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy(F.xxhash64("key"), "key")
    )
    ranked_df = LookupTable.of(offsets_df).join(
        striped_df.withColumn("rank", rank), ["shard", "stripe"]
    )
    return ranked_df.selectExpr("row.*", "shard", "start + rank - 1 as slot")


def plan_shard_moves(
    df: DataFrame, key_col: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that must move when resharding to ``new_n_shards``, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": compute_shard_id(df, key_col, n_shards),
        "new_shard": compute_shard_id(df, key_col, new_n_shards),
    }
    return df.withColumns(shard_cols).where("shard != new_shard")
