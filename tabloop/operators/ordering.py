"""Running totals and row positions for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.operators.frames import checkpoint, get_num_partitions
from tabloop.operators.joins import LookupTable

_RANGE_KEYS = ["_group", "_range"]


def _with_range_offsets(partitioned_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add each weight's sum over the group's preceding range partitions and over the whole group."""
    group_window = Window.partitionBy("_group")
    totals = [F.sum(w).over(group_window).alias(f"{w}_total") for w in weights]
    if get_num_partitions(partitioned_df) <= 1:
        return partitioned_df.select(
            "*", *(F.lit(0).alias(f"{w}_before") for w in weights), *totals
        )
    range_sums_df = partitioned_df.groupBy(*_RANGE_KEYS).agg(
        *(F.sum(w).alias(w) for w in weights)
    )
    offsets = (
        (F.sum(w).over(group_window.orderBy("_range")) - F.col(w)).alias(f"{w}_before")
        for w in weights
    )
    return LookupTable.of(range_sums_df.select(*_RANGE_KEYS, *offsets, *totals)).join(
        partitioned_df, _RANGE_KEYS, "inner"
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    Rows are split into range partitions of roughly equal size. Each partition is summed independently
    and offset by the total of the preceding ones. The checkpoint fixes each row's partition, so both
    reads of the data are consistent even if tasks are retried.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*groups, *order_by).withColumns(
            {"_group": F.struct(F.lit(0), *groups), "_range": F.spark_partition_id()}
        )
    )
    running_window = (
        Window.partitionBy(*_RANGE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{w}_before": F.col(f"{w}_before") + F.sum(w).over(running_window) - F.col(w)
        for w in weights
    }
    return (
        _with_range_offsets(partitioned_df, weights)
        .withColumns(prefix_sums)
        .drop(*_RANGE_KEYS)
    )


def positions(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``."""
    totals_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), groups, order_by, ["_one"]
    )
    return totals_df.withColumnsRenamed(
        {"_one_before": "position", "_one_total": "group_size"}
    ).drop("_one")
