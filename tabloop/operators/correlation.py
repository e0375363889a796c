"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import finite_or_null, item_at
from tabloop.operators.encoders import MAX_INDICATORS
from tabloop.operators.frames import (
    align_columns,
    checkpoint,
    collect_bounded,
    nullify_non_finite,
)
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shuffle_partitions

STRONG_CORRELATION = 0.8
# A centered sum of squares below this fraction of the raw sum has lost too much precision and is recomputed.
CANCELLATION_LIMIT = 1e-4
_PARTIAL_SUMS = (
    "n",
    "anchor_a",
    "offset_a",
    "spread_a",
    "anchor_b",
    "offset_b",
    "spread_b",
    "joint",
)


class _Moments(NamedTuple):
    """Moment matrices where entry [a, b] describes column a over the rows in which both a and b are non-null.

    The mean is ``anchor + offset``, stored as two terms to preserve small differences between large values.
    ``spread`` is the centered sum of squares and ``joint`` is the centered sum of cross-products.
    """

    n: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    spread: np.ndarray
    joint: np.ndarray


def _compute_block_moments(block: pa.RecordBatch) -> _Moments:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in block.columns]
    )
    is_present = ~np.isnan(values)
    weights = is_present.astype(float)
    first_values = np.nan_to_num(
        values[is_present.argmax(axis=0), np.arange(block.num_columns)]
    )
    shifted = np.where(is_present, values - first_values, 0.0)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_sum_squares = (shifted**2).T @ weights
    anchor = np.tile(first_values[:, None], block.num_columns)
    offset = sums / np.maximum(n, 1)
    sum_squares = raw_sum_squares - sums * offset
    cross_products = shifted.T @ shifted - sums.T * offset
    for a, b in zip(*np.nonzero(sum_squares < CANCELLATION_LIMIT * raw_sum_squares)):
        pair = values[:, [a, b]][is_present[:, a] & is_present[:, b]]
        deltas = pair - pair[0]
        x, y = (deltas - deltas.mean(axis=0)).T
        anchor[a, b], offset[a, b], sum_squares[a, b] = (
            pair[0, 0],
            deltas[:, 0].mean(),
            x @ x,
        )
        cross_products[a, b] = cross_products[b, a] = x @ y
    return _Moments(n, anchor, offset, sum_squares, cross_products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    anchor = np.where(left.n > 0, left.anchor, right.anchor)
    delta = (right.anchor - anchor) + (right.offset - left.offset)
    mean_shift = delta * right.n / np.maximum(n, 1)
    sum_squares = left.spread + right.spread + left.n * mean_shift * delta
    return _Moments(
        n,
        anchor,
        left.offset + mean_shift,
        sum_squares,
        left.joint + right.joint + left.n * mean_shift * delta.T,
    )


def _compute_partition_moments(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = (_compute_block_moments(block) for block in blocks if block.num_rows)
    if (first := next(moments, None)) is not None:
        merged = reduce(_merge_moments, moments, first)
        a, b = np.triu_indices(len(merged.n))
        column_moments = [
            matrix[index]
            for index in ((a, b), (b, a))
            for matrix in (merged.anchor, merged.offset, merged.spread)
        ]
        yield pa.record_batch(
            [a, b, merged.n[a, b], *column_moments, merged.joint[a, b]],
            ["a", "b", *_PARTIAL_SUMS],
        )


def _mirror_pairs(pairs: DataFrame) -> DataFrame:
    both_orderings = "array(struct(column_a, column_b), struct(column_b as column_a, column_a as column_b))"
    return pairs.selectExpr(f"inline(array_distinct({both_orderings}))", "n", "r")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered column pair; ``r`` is null if either is constant on their shared rows.

    Forty columns produce about 800 pairs, too many for one aggregate expression each. Instead, each task computes
    partial moments with a few matrix products, and Spark merges them.
    """
    schema = ", ".join(
        ["a long", "b long", *(f"{name} double" for name in _PARTIAL_SUMS)]
    )
    partial_moments = nullify_non_finite(
        align_columns(df, columns), columns
    ).mapInArrow(_compute_partition_moments, schema)
    largest_first = Window.partitionBy("a", "b").orderBy(F.desc("n"))

    def delta_from_largest_partition(name: str) -> Column:
        return F.col(name) - F.first(name).over(largest_first)

    partial_moments = partial_moments.withColumns(
        {
            f"step_{side}": delta_from_largest_partition(f"anchor_{side}")
            + delta_from_largest_partition(f"offset_{side}")
            for side in "ab"
        }
    )
    merged_moments = partial_moments.groupBy("a", "b").agg(
        F.expr("bigint(sum(n)) as n"),
        *(
            F.expr(
                f"sum({moment} + n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n)) as {moment}"
            )
            for moment, x, y in [
                ("spread_a", "step_a", "step_a"),
                ("spread_b", "step_b", "step_b"),
                ("joint", "step_a", "step_b"),
            ]
        ),
    )
    r = "greatest(least(joint / (sqrt(spread_a) * sqrt(spread_b)), 1d), -1d)"
    correlations = merged_moments.select(
        *(
            item_at(F.col(side).cast("int"), columns).alias(f"column_{side}")
            for side in "ab"
        ),
        "n",
        F.expr(f"if(spread_a > 0 and spread_b > 0, if(a = b, 1d, {r}), null) as r"),
    )
    return _mirror_pairs(correlations).withColumn(
        "is_correlated", F.coalesce(F.col("r") > threshold, F.lit(False))
    )


def find_correlated_columns(matrix: DataFrame) -> DataFrame:
    """List the strongly correlated columns for each column in a correlation matrix."""
    correlated_columns = F.sort_array(
        F.collect_list(F.when(F.col("is_correlated"), F.col("column_b")))
    )
    return matrix.groupBy(F.col("column_a").alias("column_name")).agg(
        correlated_columns.alias("correlated")
    )


def find_redundant_columns(
    matrix: DataFrame, columns: Sequence[str], dropped: Collection[str] = ()
) -> dict[str, str]:
    """Map each redundant column to the first earlier retained column that it is strongly correlated with.

    A column is retained unless it is in ``dropped`` or is itself redundant.
    """
    pairs = matrix.where("is_correlated").select("column_a", "column_b")
    correlated_pairs = set(
        map(tuple, collect_bounded(pairs, "correlated pairs", len(columns) ** 2))
    )
    retained, redundant = [], {}
    for name in columns:
        if correlated_columns := [
            earlier for earlier in retained if (name, earlier) in correlated_pairs
        ]:
            redundant[name] = correlated_columns[0]
        elif name not in dropped:
            retained.append(name)
    return redundant


def indicator_correlations(df: DataFrame, column: str, label: str) -> DataFrame:
    """Correlate the one-hot indicators ``<column>=<category>`` with each other and with a numeric label.

    The indicators are mutually exclusive, so all correlations can be derived from per-category aggregates. The
    result contains every pair of indicators, so their number is capped at ``MAX_INDICATORS``.
    """
    y = F.expr(finite_or_null(label))
    [[n_rows, n_labelled, label_mean, label_stddev]] = df.select(
        F.count("*"), F.count(y), F.avg(y), F.stddev_pop(y)
    ).collect()
    categories = df.dropna(subset=column).groupBy(
        F.concat(F.lit(f"{column}="), F.col(column)).alias("column_a")
    )
    categories = checkpoint(
        categories.agg(
            F.sqrt(F.try_divide(F.count("*"), n_rows - F.count("*"))).alias(
                "root_odds"
            ),
            F.sqrt(F.try_divide(F.count(y), n_labelled - F.count(y))).alias(
                "labelled_root_odds"
            ),
            F.try_divide(
                F.avg(y) - F.lit(label_mean), F.lit(label_stddev).cast("double")
            ).alias("lift"),
        )
    )
    if categories.count() > MAX_INDICATORS:
        raise ValueError(f"more than {MAX_INDICATORS} indicator columns")
    indicators = categories.selectExpr(
        "column_a", "root_odds", "column_a is not null as in_grid"
    )
    indicator_lookup = LookupTable.stored(
        indicators.toDF("column_b", "other_root_odds", "in_grid")
    )
    root_odds_product = F.col("root_odds") * F.col("other_root_odds")
    indicator_pairs = indicator_lookup.join(
        indicators.repartition(get_shuffle_partitions(df.sparkSession), "column_a"),
        ["in_grid"],
        "inner",
    )
    indicator_pairs = indicator_pairs.select(
        "column_a",
        "column_b",
        F.lit(n_rows).cast("long").alias("n"),
        F.when(root_odds_product.isNotNull() & F.expr("column_a = column_b"), 1.0)
        .otherwise(-root_odds_product)
        .alias("r"),
    )
    label_self_pair = df.sparkSession.range(1).select(
        F.lit(label), F.lit(1.0 if label_stddev else None)
    )
    label_pairs = categories.selectExpr(
        "column_a", "lift * labelled_root_odds as r"
    ).union(label_self_pair)
    label_pairs = label_pairs.withColumns(
        {"column_b": F.lit(label), "n": F.lit(n_labelled).cast("long")}
    )
    return indicator_pairs.unionByName(_mirror_pairs(label_pairs))
