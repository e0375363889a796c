"""Joins between a large, possibly skewed table and a lookup table whose size is not known in advance.

Every table broadcast in the library goes through ``LookupTable``, which estimates its size first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tabloop.functions.columns import literal, quoted
from tabloop.operators.frames import align_columns, checkpoint
from tabloop.session import get_shuffle_partitions

BROADCAST_THRESHOLD_CONF = "spark.tabloop.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
ENTRY_OVERHEAD_BYTES = 32
SALT_BUCKETS_PER_PARTITION = 4
MAX_PUSHDOWN_VALUES = 1_000


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in a hash table, in bytes."""
    match data_type:
        case StructType():
            return " + ".join(
                _estimate_bytes_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
                for f in data_type
            )
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({value_sql}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"16L + 8L * coalesce(array_size({value_sql}), 0)"
        case ArrayType() | MapType():
            return f"16L + 4L * coalesce(octet_length(to_json({value_sql})), 0)"
    return "8L"


def _estimate_total_bytes(df: DataFrame) -> Column:
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(quoted(f.name), f.dataType) for f in df.schema
    )
    return F.expr(f"coalesce(sum({ENTRY_OVERHEAD_BYTES} + {row_bytes_sql}), 0) as size")


@dataclass(frozen=True)
class LookupTable:
    """The right side of a join. Uses a broadcast join if its estimated size is small, and a salted join otherwise."""

    frame: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint a DataFrame and estimate its size in the same pass."""
        observation = Observation()
        checkpointed_df = checkpoint(df.observe(observation, _estimate_total_bytes(df)))
        # Spark may report no metrics for a DataFrame that it can prove to be empty.
        return (
            cls._sized(checkpointed_df, observation.get["size"])
            if observation.get
            else cls.stored(checkpointed_df)
        )

    @classmethod
    def stored(cls, df: DataFrame) -> Self:
        """Estimate the size of a DataFrame that is cheap to rescan, without checkpointing it."""
        [[size_bytes]] = df.select(_estimate_total_bytes(df)).collect()
        return cls._sized(df, size_bytes)

    @classmethod
    def _sized(cls, df: DataFrame, size_bytes: int) -> Self:
        return cls(
            df,
            size_bytes
            <= int(
                df.sparkSession.conf.get(
                    BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_BYTES)
                )
            ),
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that cannot increase the lookup's size, such as a filter or a rename."""
        return replace(self, frame=transform(self.frame))

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df`` (the left side) to the lookup, placing the lookup's non-key columns last."""
        if self.is_small:
            joined_df = df.join(F.broadcast(self.frame), list(keys), how)
        else:
            joined_df = salted_join(df, self.frame, keys, how)
        return align_columns(
            joined_df, list(dict.fromkeys([*df.columns, *joined_df.columns]))
        )

    def matching(self, df: DataFrame, keys: Sequence[str], prune_by: str) -> DataFrame:
        """Return the rows of ``df`` whose keys are in the lookup (a left semi join).

        A join alone scans all of ``df``. If the lookup has few distinct values of the string or integer key
        ``prune_by``, they are also pushed down as a filter, so the scan can skip non-matching files and pages.
        """
        if self.is_small:
            values = (
                self.frame.select(prune_by)
                .dropna()
                .distinct()
                .take(MAX_PUSHDOWN_VALUES + 1)
            )
            if len(values) <= MAX_PUSHDOWN_VALUES:
                in_list_sql = ", ".join(literal(value) for [value] in values) or "null"
                df = df.where(f"{quoted(prune_by)} in ({in_list_sql})")
        return self.join(df, keys, "left_semi")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` in proportion to its row count.

    Keys are split into salt buckets of a quarter of the average partition size. Fewer than four keys per
    partition can exceed that size, so the hot key list is safe to broadcast, and only the matching rows of
    ``lookup_df`` are replicated. ``how`` is one of inner, left, left_semi and left_anti.
    """
    n_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(quoted(key)).try_cast(dtypes[key]) for key in keys))
    df = df.withColumn("_key", key_hash)
    lookup_df = lookup_df.withColumn("_key", key_hash)

    key_counts_df = df.groupBy("_key").agg(F.count("*").alias("n"))
    bucket_size = key_counts_df.select(F.sum("n") / n_buckets).scalar()
    salt_counts_df = key_counts_df.select(
        "_key", F.ceil(F.col("n") / bucket_size).alias("_salts")
    )
    hot_keys_df = F.broadcast(checkpoint(salt_counts_df.where("_salts > 1")))

    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID separates identical rows across partitions and, unlike a row number, is stable on task retry.
    row_hash = F.xxhash64("*", F.spark_partition_id())
    left_df = df.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0)
    )
    right_df = lookup_df.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined_df = left_df.drop("_key", "_salts").join(
        right_df.drop("_key", "_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to every row. They are null for rows with a null key.

    Uses a join because a window would shuffle each group into a single task.
    """
    return LookupTable.of(df.groupBy(*keys).agg(*agg_exprs)).join(df, keys)
