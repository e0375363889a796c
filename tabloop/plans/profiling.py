"""Profiling jobs for the training tables and captured traffic. Chart jobs return the data to plot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import FLOW_FEATURES, MULTICLASS_PROBLEM, PAYMENT_FEATURES
from tabloop.functions.columns import finite_or_null
from tabloop.functions.columns import index_in, item_at
from tabloop.operators import correlation, distributions, profiles, quantiles
from tabloop.operators.encoders import category_shares
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace

UNTAGGED = "untagged"
MAX_ZERO_SHARE = 0.9
SLICES = {
    "unknown_service": "feature3 = 'unknown' and not (feature2 <=> 'null' or feature4 <=> 'null')",
    "no_categories": "feature2 is null and feature3 is null and feature4 is null",
    "only_protocol_null": "feature2 is null and feature3 is not null and feature4 is not null",
    "short_open": f"feature4 in ('OPN', 'CHT') and {finite_or_null('feature1')} < 0.5",
    "file_services": "startswith(feature3, 'filer')",
}


def describe_numeric(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric flow feature."""
    return quantiles.describe(
        InputReader(spark, data_dir, spread=True).table(table), FLOW_FEATURES.numeric
    )


def box_stats(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric flow feature, overall and per label."""
    df = InputReader(spark, data_dir, spread=True).table(table)
    return quantiles.box_stats(
        profiles.explode_scopes(df, "label"), FLOW_FEATURES.numeric, ["scope"]
    )


def class_means(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute the mean of each numeric flow feature per label."""
    return profiles.class_means(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES.numeric, "label"
    )


def profile_captured_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per problem and version in a single pass, using approximate aggregates."""
    captured = (
        InputReader(spark, data_dir, spread=True)
        .captured()
        .fillna(UNTAGGED, ["captured_version"])
    )
    return profiles.approx_profile(
        captured, FLOW_FEATURES.numeric, ["prob_id", "captured_version"]
    )


def value_shares(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute the row count and share of each category and label, overall and per label. Nulls count only towards the total."""
    scoped_df = profiles.explode_scopes(
        InputReader(spark, data_dir).table(table), "label"
    )
    shares = category_shares(scoped_df, [*FLOW_FEATURES.categories, "label"], ["scope"])
    return shares.dropna(subset="category").drop("total_rows")


def contingency(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Cross-tabulate each categorical column against the label."""
    return profiles.contingency_table(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES.categories, "label"
    )


def column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, distinct values and unencodable categories per feature, in training data and traffic."""
    inputs = InputReader(spark, data_dir, spread=True)
    return profiles.column_health(
        inputs.table("train_multi"), inputs.traffic(MULTICLASS_PROBLEM), FLOW_FEATURES
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic rows by their combination of missing features."""
    return profiles.missing_patterns(
        InputReader(spark, data_dir).traffic(), FLOW_FEATURES, ["prob_id"]
    )


def co_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of features is missing from the same traffic row."""
    return profiles.co_missing_counts(
        InputReader(spark, data_dir).traffic(), FLOW_FEATURES, ["prob_id"]
    )


def zero_heavy_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "train_binary",
    max_zeros: int = profiles.MAX_ZEROS,
) -> DataFrame:
    """Count the zeros in each numeric flow feature and flag features that are too sparse to be useful."""
    return profiles.zero_counts(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES.numeric, max_zeros
    )


def slice_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each problem's traffic that falls into each of the monitored ``SLICES``."""
    slices = {name: F.expr(condition) for name, condition in SLICES.items()}
    return profiles.slice_shares(
        InputReader(spark, data_dir).traffic(), slices, ["prob_id"]
    )


def histogram(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of each numeric payment feature."""
    return distributions.histogram(
        InputReader(spark, data_dir).table("train_payments"),
        PAYMENT_FEATURES.numeric,
        bins,
    )


def density_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "train_multi",
    column: str = "feature6",
    points: int = 200,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate of one feature on a regular grid."""
    return distributions.density_curve(
        InputReader(spark, data_dir).table(table), column, points
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud and non-fraud payments on each numeric feature with the two-sample Kolmogorov-Smirnov statistic."""
    return distributions.ks_two_sample(
        InputReader(spark, data_dir).table("train_payments"),
        PAYMENT_FEATURES.numeric,
        "label",
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute the pairwise correlations of the numeric flow features."""
    return correlation.correlation_matrix(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES.numeric
    )


def correlated_columns(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """For each numeric flow feature, list the features whose positive correlation with it is high enough to be redundant."""
    return correlation.find_correlated_columns(
        correlation_matrix(spark, data_dir, table=table)
    )


def prune_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "train_multi",
    max_zero_share: float = MAX_ZERO_SHARE,
) -> DataFrame:
    """Write a flow table without the numeric columns that are almost always zero or redundant with an earlier column.

    Returns one row per numeric feature indicating whether it was dropped.
    """
    df = InputReader(spark, data_dir).table(table)
    zero_shares = checkpoint(
        profiles.zero_counts(df, FLOW_FEATURES.numeric).select(
            "column_name", "zero_share"
        )
    )
    sparse_columns = [
        column_name
        for column_name, _ in collect_bounded(
            zero_shares.where(F.col("zero_share") > max_zero_share), "columns"
        )
    ]
    redundant_columns = correlation.find_redundant_columns(
        correlation.correlation_matrix(df, FLOW_FEATURES.numeric),
        FLOW_FEATURES.numeric,
        sparse_columns,
    )
    Workspace(spark, work_dir).table(f"pruned/{table}").replace(
        df.drop(*sparse_columns, *redundant_columns)
    )
    column_name = F.col("column_name")
    redundant_with = item_at(
        index_in(column_name, FLOW_FEATURES.numeric),
        [redundant_columns.get(feature) for feature in FLOW_FEATURES.numeric],
    ).cast("string")
    return zero_shares.withColumns(
        {
            "repeats": redundant_with,
            "is_dropped": column_name.isin([*sparse_columns, *redundant_columns]),
        }
    )
