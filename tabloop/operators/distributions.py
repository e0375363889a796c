"""Distributions of numeric columns: histograms, kernel density estimates and the Kolmogorov-Smirnov test."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.numbers import equal_width_bin
from tabloop.operators.frames import (
    unpivot_finite,
    fill_missing_report_rows,
    aggregate_per_column,
)
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import with_running_totals

GRID_MARGIN = 3
# Beyond this many bandwidths a Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_CUTOFF = 39
# Below this scaled statistic the p-value is 1 to twelve decimals; above it the series converges quickly.
KS_SERIES_MIN_Z = 0.2
KS_SERIES_TERMS = 100


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins."""
    padding_sql = "if(min(value) = max(value), 0.5d, 0d)"
    bounds = LookupTable.of(
        aggregate_per_column(
            df,
            columns,
            low=f"min(value) - {padding_sql}",
            high=f"max(value) + {padding_sql}",
        ).dropna()
    )
    low, high = F.col("low"), F.col("high")
    counts_df = (
        bounds.join(unpivot_finite(df, columns), ["column_name"], "inner")
        .groupBy(
            "column_name", equal_width_bin(F.col("value"), low, high, bins).alias("bin")
        )
        .agg(F.count("*").alias("n_rows"))
    )
    all_bins_df = bounds.frame.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("upper_edge"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def density_curve(df: DataFrame, column: str, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth. The result is empty with fewer than two distinct values.

    Each distinct value contributes only to grid points within the kernel cutoff, and the contributions
    are partially aggregated before the shuffle.
    """
    values_df = unpivot_finite(df, [column])
    [[n, stddev, min_value, max_value]] = values_df.selectExpr(
        "count(*)", "stddev_samp(value)", "min(value)", "max(value)"
    ).collect()
    if min_value == max_value:
        return df.sparkSession.createDataFrame(
            [], "grid_idx int, x double, density double"
        )
    bandwidth = stddev * n ** (-1 / 5)
    start = min_value - GRID_MARGIN * bandwidth
    step = (max_value + GRID_MARGIN * bandwidth - start) / (n_points - 1)
    x = start + F.col("grid_idx") * step

    nearest_idx = F.round((F.col("value") - start) / step).cast("int")
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / step) + 1
    neighbor_indices = F.sequence(
        F.greatest(nearest_idx - radius, F.lit(0)),
        F.least(nearest_idx + radius, F.lit(n_points - 1)),
    )
    kernel = F.exp(-(((x - F.col("value")) / bandwidth) ** 2) / 2)
    value_counts_df = values_df.groupBy("value").agg(F.count("*").alias("weight"))
    exploded_df = value_counts_df.withColumn("grid_idx", F.explode(neighbor_indices))
    kernel_sums_df = exploded_df.groupBy("grid_idx").agg(
        F.sum(F.col("weight") * kernel).alias("mass")
    )

    grid_df = df.sparkSession.sql(
        f"select explode(sequence(0, {n_points - 1})) as grid_idx"
    )
    density = F.coalesce("mass", F.lit(0.0)) / (n * bandwidth * math.sqrt(2 * math.pi))
    return grid_df.join(kernel_sums_df, "grid_idx", "left").select(
        "grid_idx", x.alias("x"), density.alias("density")
    )


def _kolmogorov_survival(z: Column) -> Column:
    term_indices = F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS))
    series = F.aggregate(
        term_indices,
        F.lit(0.0),
        lambda acc, k: acc - F.pow(-1.0, k) * F.exp(-2 * k * k * z * z),
    )
    return F.when(z < KS_SERIES_MIN_Z, 1.0).otherwise(2 * series)


def ks_two_sample(
    df: DataFrame, columns: Sequence[str], label: str, classes: tuple = (0, 1)
) -> DataFrame:
    """Compute each column's KS statistic (maximum distance between two classes' ECDFs) and its p-value."""
    values_df = unpivot_finite(df.where(F.col(label).isin(*classes)), columns, [label])
    value_counts_df = values_df.groupBy("column_name", "value").agg(
        *(
            F.count_if(F.col(label) == class_label).alias(f"n{index}")
            for index, class_label in enumerate(classes)
        )
    )
    ecdf_distance = F.expr(
        "abs(try_divide(n0_before + n0, n0_total) - try_divide(n1_before + n1, n1_total))"
    )
    statistics_df = (
        with_running_totals(value_counts_df, ["column_name"], ["value"], ["n0", "n1"])
        .groupBy("column_name")
        .agg(
            F.sum("n0").alias("n0"),
            F.sum("n1").alias("n1"),
            F.max(ecdf_distance).alias("statistic"),
        )
    )
    report_df = fill_missing_report_rows(
        statistics_df, "column_name", columns, counts=["n0", "n1"]
    )
    z = F.expr("statistic * sqrt(try_divide(double(n0) * n1, n0 + n1))")
    return report_df.withColumn("p_value", _kolmogorov_survival(z))
