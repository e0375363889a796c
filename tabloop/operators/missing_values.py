"""Null injection for training data, to make models robust to missing values in live traffic.

Sampling is stratified, with an exact row count per class. Unlabelled rows are never sampled.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import matching_condition_names, quoted
from tabloop.functions.numbers import portion_ceiled, portion_rounded
from tabloop.operators.frames import with_sql_columns
from tabloop.operators.sampling import SEED, CutPoints, assign_random_parts, first

# Shares of rows with missing values, as observed in live traffic.
PATTERN_SHARE = 0.02
COLUMN_SHARE = 0.009
BLOCK_SHARE = Fraction(1, 25)
OUTSIDE_BLOCK_SHARE = Fraction(1, 15)


def _blank(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Set each column to null where its SQL condition holds, and list the affected columns in ``blanked``."""
    mask_exprs = {
        name: f"if({condition}, null, {quoted(name)})"
        for name, condition in conditions.items()
    }
    return with_sql_columns(
        df.withColumn("blanked", matching_condition_names(conditions)), mask_exprs
    )


def inject_pattern_nulls(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    columns: Sequence[str],
    shares: float | Sequence[float] = PATTERN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Set each non-empty subset of ``columns`` to null, largest first, in a share of the rows not yet sampled.

    ``shares`` is either a single value or one value per subset size, from all columns down to one.
    """
    subset_sizes = range(len(columns), 0, -1)
    shares = shares if isinstance(shares, Sequence) else [shares] * len(columns)
    share_by_size = dict(zip(subset_sizes, shares, strict=True))
    patterns = [
        pattern for size in subset_sizes for pattern in combinations(columns, size)
    ]

    def compute_cut_points(class_size: Column) -> Column:
        def append_cut_point(acc: Column, share: Column) -> Column:
            n_assigned = F.coalesce(F.array_max(acc), F.lit(0))
            sample_size = (class_size - n_assigned).cast("decimal(19,0)") * share
            return F.array_append(acc, n_assigned + F.bround(sample_size).cast("long"))

        pattern_shares = F.lit(
            [float(share_by_size[len(pattern)]) for pattern in patterns]
        )
        return F.aggregate(
            pattern_shares.cast("array<decimal(13,12)>"),
            F.array().cast("array<long>"),
            append_cut_point,
        )

    def build_mask_condition(column: str) -> str:
        pattern_ids = ", ".join(
            str(index) for index, pattern in enumerate(patterns) if column in pattern
        )
        return f"_pattern in ({pattern_ids})"

    assigned_df = assign_random_parts(
        df,
        keys,
        [label],
        CutPoints(len(patterns), compute_cut_points),
        ["_pattern"],
        seed,
    )
    return _blank(
        assigned_df, {column: build_mask_condition(column) for column in columns}
    ).drop("_pattern")


def inject_independent_nulls(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    columns: Sequence[str],
    share: float | Fraction = COLUMN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Set each column to null in ``share`` of each class's rows, sampled independently per column."""
    split_cols = {column: f"_blank_{column}" for column in columns}
    assigned_df = assign_random_parts(
        df,
        keys,
        [label],
        first(portion_rounded, share),
        list(split_cols.values()),
        seed,
    )
    masked_df = _blank(
        assigned_df,
        {
            column: f"{quoted(split_col)} = 0"
            for column, split_col in split_cols.items()
        },
    )
    return masked_df.drop(*split_cols.values())


def inject_block_nulls(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    columns: Sequence[str],
    block_share: float | Fraction = BLOCK_SHARE,
    column_share: float | Fraction = OUTSIDE_BLOCK_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Set all ``columns`` to null in one sampled block of rows (``in_block``), and each independently in the rest."""
    split_cols = {column: f"_blank_{column}" for column in columns}
    blocks_df = assign_random_parts(
        df, keys, [label], first(portion_ceiled, block_share), ["_block"], seed
    )
    cut_points = first(portion_ceiled, column_share)
    assigned_df = assign_random_parts(
        blocks_df, keys, [label, "_block"], cut_points, list(split_cols.values()), seed
    )
    assigned_df = assigned_df.withColumn("in_block", F.expr("_block <=> 0"))
    masked_df = _blank(
        assigned_df,
        {
            column: f"in_block or {quoted(split_col)} = 0"
            for column, split_col in split_cols.items()
        },
    )
    return masked_df.drop("_block", *split_cols.values())
