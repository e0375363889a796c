"""Feature encoders for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import finite_or_null
from tabloop.operators.dictionary import category_counts
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.operators.joins import LookupTable, with_group_aggregates

RARE_SHARE_THRESHOLD = 0.0005
OTHER_CATEGORY = "other"
MAX_INDICATORS = 10_000


def fit_target_means(train_df: DataFrame, column: str, target: str) -> DataFrame:
    """Compute each category's row count (``group_rows``) and unsmoothed target mean (``target_rate``)."""
    grouped = train_df.where(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(
        F.count("*").alias("group_rows"),
        F.avg(F.expr(finite_or_null(target))).alias("target_rate"),
    )


def target_encode(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Add ``<column>_rate``, the category's target mean in ``train_df``. Null and unseen categories get null."""
    for column in columns:
        rates_df = fit_target_means(train_df, column, target)
        rates_df = rates_df.select(column, F.col("target_rate").alias(f"{column}_rate"))
        df = LookupTable.of(rates_df).join(df, [column])
    return df


def category_rates(df: DataFrame, column: str, target: str) -> DataFrame:
    """Return ``fit_target_means`` with ``is_top_rate`` set on all categories tied for the highest rate."""
    rates_df = checkpoint(fit_target_means(df, column, target))
    is_top_rate = F.col("target_rate") == rates_df.select(F.max("target_rate")).scalar()
    return rates_df.withColumn("is_top_rate", F.coalesce(is_top_rate, F.lit(False)))


def add_group_mean_features(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add ``<column>_mean_<key>`` computed from ``train_df``. Rows with a null or unseen key are dropped."""
    for key in keys:
        mean_exprs = (
            F.avg(F.expr(finite_or_null(column))).alias(f"{column}_mean_{key}")
            for column in columns
        )
        df = LookupTable.of(train_df.groupBy(key).agg(*mean_exprs)).join(
            df, [key], "inner"
        )
    return df


def one_hot_encode(df: DataFrame, column: str) -> DataFrame:
    """Add a 0.0/1.0 indicator column ``<column>_<code>`` per category. Null is encoded as all zeros.

    Columns are named by code because Spark column names are case-insensitive. The original
    category is stored in each column's metadata.
    """
    categories_df = df.select(column).dropna().distinct()
    categories = sorted(
        row[0]
        for row in collect_bounded(categories_df, "indicator columns", MAX_INDICATORS)
    )
    indicators = (
        F.when(F.col(column) == value, 1.0)
        .otherwise(0.0)
        .alias(f"{column}_{code}", metadata={"category": value})
        for code, value in enumerate(categories)
    )
    return df.select("*", *indicators)


def replace_unlisted_values(
    value: Column, allowed: Sequence, fill_value: str | None = None
) -> Column:
    """Cast ``allowed`` values to string and replace the rest with ``fill_value``. Nulls are preserved."""
    return F.when(value.isin(list(allowed)), value.cast("string")).when(
        value.isNotNull(), F.lit(fill_value)
    )


def category_shares(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return ``category_counts`` with the group's ``total_rows`` and each category's ``share`` of that total."""
    counts_df = checkpoint(category_counts(df, columns, groups))
    totals_df = with_group_aggregates(
        counts_df, [*groups, "column_name"], F.sum("n_rows").alias("total_rows")
    )
    return totals_df.withColumn("share", F.col("n_rows") / F.col("total_rows"))


def collapse_rare_categories(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = RARE_SHARE_THRESHOLD,
    also: Sequence[str] = (),
) -> DataFrame:
    """Replace categories with a share below ``min_share``, and any listed in ``also``, with 'other'."""
    is_retained = (F.col("share") >= min_share) & ~F.col("category").isin(list(also))
    retained = category_shares(df, columns).dropna(subset="category").where(is_retained)
    retained = collect_bounded(
        retained.select("column_name", "category"), "common categories"
    )

    def collapse_column(column: str) -> Column:
        allowed = [row.category for row in retained if row.column_name == column]
        return replace_unlisted_values(
            F.col(column).cast("string"), allowed, OTHER_CATEGORY
        )

    return df.withColumns({column: collapse_column(column) for column in columns})
