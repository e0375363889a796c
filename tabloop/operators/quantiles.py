"""Exact quartiles for many columns, without a full sort or collecting a column into one task.

Spark's exact ``percentile`` holds every distinct value of a group in one task. Instead, a first pass
builds a histogram with narrow logarithmic bins to locate the bins containing the quartiles. A second
pass shuffles only the distinct values in those bins, typically about 1% of the total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import literal_array
from tabloop.operators.frames import fill_missing_report_rows, unpivot_numeric
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Doubles span about 2,100 powers of two on each side of zero, so a column has under 270,000 bins.
BINS_PER_DOUBLING = 64
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _summarise_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and ``brackets`` per key.

    Each bracket holds the value range containing one quartile and the count of values below that range.
    """
    bins_df = values_df.groupBy(
        *keys,
        F.expr("signum(value)"),
        F.expr(f"floor({BINS_PER_DOUBLING} * log2(abs(value)))"),
    ).agg(
        F.count("value").alias("size"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.expr("if(min(value) = max(value), min(value), avg(value)) as centre"),
        F.var_pop("value").alias("variance"),
    )
    window = Window.partitionBy(*keys)
    bins_df = bins_df.select(
        "*",
        (F.sum("size").over(window.orderBy("lowest")) - F.col("size")).alias("below"),
        F.sum("size").over(window).alias("total"),
        F.try_divide(
            F.sum(F.expr("size * centre")).over(window), F.sum("size").over(window)
        ).alias("grand_mean"),
    )

    def build_bracket_sql(quantile: float) -> str:
        contains_quantile = f"below <= ceil({quantile} * (total - 1)) and below + size > floor({quantile} * (total - 1))"
        return (
            f"struct(min(lowest) filter (where {contains_quantile}) as low, max(highest) filter (where {contains_quantile}) as high,"
            f" min(below) filter (where {contains_quantile}) as below)"
        )

    sum_of_squares = "sum(size * (variance + pow(centre - grand_mean, 2)))"
    return bins_df.groupBy(*keys).agg(
        F.sum("size").alias("n"),
        F.max("grand_mean").alias("mean"),
        F.expr(
            f"sqrt(try_divide(if(min(lowest) = max(highest), 0d, {sum_of_squares}), sum(size) - 1)) as std"
        ),
        F.min("lowest").alias("minimum"),
        F.max("highest").alias("maximum"),
        F.expr(
            f"array({', '.join(map(build_bracket_sql, QUARTILES.values()))}) as brackets"
        ),
    )


def _compute_exact_quartiles(
    values_df: DataFrame, summary_lookup: LookupTable, keys: Sequence[str]
) -> DataFrame:
    """Rank the values within each bracket and interpolate linearly at position ``quantile * (n - 1)``."""

    def in_bracket(index: int | str) -> str:
        return f"value between brackets[{index}].low and brackets[{index}].high"

    position_sql = f"{literal_array(QUARTILES.values())}[quartile] * (n - 1) - brackets[quartile].below"
    candidates_df = (
        summary_lookup.join(values_df, keys, "inner")
        .where(" or ".join(map(in_bracket, range(len(QUARTILES)))))
        .withColumn("quartile", F.explode(F.lit(list(range(len(QUARTILES))))))
        .where(in_bracket("quartile"))
        .groupBy(*keys, "quartile", "value")
        .agg(F.count("*").alias("copies"), F.expr(f"max({position_sql}) as position"))
    )

    def build_interpolation_sql(index: int) -> str:
        quartile_filter = f"quartile = {index}"
        low, high = (
            f"max(value) filter (where {quartile_filter} and copies_before <= {round_fn}(position))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + max(position % 1) filter (where {quartile_filter}) * ({high} - {low})"

    ranked_df = with_running_totals(
        candidates_df, [*keys, "quartile"], ["value"], ["copies"]
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.expr(build_interpolation_sql(index)).alias(name)
            for index, name in enumerate(QUARTILES)
        )
    )


def _unpivot_with_positional_keys(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Unpivot ``columns``, drop rows with null group keys, and return the result and its key columns.

    Group columns are renamed by position to avoid name collisions.
    """
    keys = [*(f"group{index}" for index in range(len(group_cols))), "column_name"]
    return (
        unpivot_numeric(df, columns, group_cols)
        .toDF(*keys, "value")
        .dropna(subset=keys),
        keys,
    )


def _describe_values(values_df: DataFrame, keys: list[str]) -> DataFrame:
    summary_lookup = LookupTable.of(_summarise_values(values_df, keys))
    stats_df = summary_lookup.frame.join(
        _compute_exact_quartiles(values_df, summary_lookup, keys), keys, "left"
    )
    return stats_df.select(*keys, "n", "mean", "std", "minimum", *QUARTILES, "maximum")


def describe(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of finite values."""
    values_df, keys = _unpivot_with_positional_keys(df, columns, group_cols)
    stats_df = _describe_values(values_df, keys).withColumnsRenamed(
        dict(zip(keys, group_cols))
    )
    return (
        stats_df
        if group_cols
        else fill_missing_report_rows(stats_df, "column_name", columns, counts=["n"])
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics. Whiskers extend to the furthest values within 1.5 * IQR of the box."""
    values_df, keys = _unpivot_with_positional_keys(df, columns, group_cols)
    box_lookup = LookupTable.of(
        _describe_values(values_df, keys).select(*keys, "n", "mean", *QUARTILES)
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset - FENCE_TOLERANCE,
        F.col("q3") + fence_offset + FENCE_TOLERANCE,
    )
    bounds_df = (
        box_lookup.join(values_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lowest"),
            F.max(F.when(is_inlier, F.col("value"))).alias("highest"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
    whisker_cols = [
        F.least("lowest", "q1").alias("whisker_low"),
        F.greatest("highest", "q3").alias("whisker_high"),
    ]
    stats_df = box_lookup.frame.join(bounds_df, keys).select(
        *box_lookup.frame.columns, *whisker_cols, "n_outliers"
    )
    return stats_df.withColumnsRenamed(dict(zip(keys, group_cols)))
