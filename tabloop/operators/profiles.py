"""Data profiling: value distributions, missing values, zero counts and slice sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import cells, is_finite, literal, literal_array, quoted
from tabloop.operators.dictionary import category_counts
from tabloop.operators.frames import (
    checkpoint,
    fill_missing_report_rows,
    nullify_non_finite,
    unpivot_numeric,
    aggregate_per_column,
    union_with_tag,
)
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.operators.ordering import positions
from tabloop.operators.quantiles import QUARTILES
from tabloop.problems import Features

MAX_ZEROS = 40_000
# Some clients send a missing category as this string.
NULL_TEXT = "null"
QUANTILE_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 14


def explode_scopes(df: DataFrame, label_col: str) -> DataFrame:
    """Emit each row with ``scope`` 'all' and, if it is labelled, again with '<label_col>=<value>'."""
    scopes = F.array(
        F.lit("all"), F.concat(F.lit(f"{label_col}="), F.col(label_col).cast("string"))
    )
    return df.withColumn("scope", F.explode(scopes)).dropna(subset="scope")


def class_means(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Return the count and mean of each column's finite values per label."""
    labelled_df = df.where(F.col(label_col).isNotNull())
    return aggregate_per_column(
        labelled_df, columns, [label_col], n="count(value)", mean="avg(value)"
    )


def zero_counts(
    df: DataFrame, columns: Sequence[str], max_zeros: int = MAX_ZEROS
) -> DataFrame:
    """Count zeros per column and set ``eliminate`` for columns with more than ``max_zeros``."""
    counts_df = aggregate_per_column(
        df,
        columns,
        n_zeros="count_if(value = 0)",
        zero_share="count_if(value = 0) / count(*)",
    )
    report_df = fill_missing_report_rows(
        counts_df, "column_name", columns, counts=["n_zeros"]
    )
    return report_df.withColumn("eliminate", F.col("n_zeros") > max_zeros)


def approx_profile(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact count, min and max plus approximate distinct counts and quartiles in one pass.

    Spark falls back to sort-based aggregation once a task holds sketches for more than 128 keys.
    To avoid that, the columns are aggregated in wide format and only the result is unpivoted.
    """

    def build_summary_sql(column: str) -> str:
        quoted_col = quoted(column)
        sketch_sql = f"hll_sketch_agg(if({quoted_col} is null, null, xxhash64({quoted_col})), {DISTINCT_SKETCH_BITS})"
        return f"""struct(
            {literal(column)} as column_name, count({quoted_col}) as n, hll_sketch_estimate({sketch_sql}) as n_distinct,
            min({quoted_col}) as minimum, max({quoted_col}) as maximum,
            percentile_approx({quoted_col}, {literal_array(QUARTILES.values())}, {QUANTILE_ACCURACY}) as quartiles)"""

    summaries = F.expr(
        f"array({', '.join(map(build_summary_sql, columns))}) as summaries"
    )
    profile_df = (
        nullify_non_finite(df, columns)
        .groupBy(*group_cols)
        .agg(summaries)
        .select(*group_cols, F.inline("summaries"))
    )
    quartile_cols = (
        F.get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    return profile_df.select(
        *group_cols,
        "column_name",
        "n",
        "n_distinct",
        "minimum",
        *quartile_cols,
        "maximum",
    )


def column_health(
    train_df: DataFrame, captured_df: DataFrame, features: Features
) -> DataFrame:
    """Report missing values, exact distinct counts and unencodable categories per ``source`` and column.

    A category cannot be encoded if it is null or was not seen in training.
    """

    def unpivot_features(df: DataFrame) -> DataFrame:
        categorical_df = df.select(cells(features.categories, "string", "text"))
        return unpivot_numeric(df, features.numeric).unionByName(
            categorical_df, allowMissingColumns=True
        )

    sources = {
        "train": unpivot_features(train_df),
        "captured": unpivot_features(captured_df),
    }
    counts_df = (
        union_with_tag(sources, "source")
        .groupBy("column_name", "value", "text")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
    )
    is_missing = F.col("value").isNull() & F.col("text").isNull()
    is_categorical = F.col("column_name").isin(list(features.categories))

    def aggregate_totals(source: str) -> Column:
        return F.struct(
            F.sum(source).alias("n_rows"),
            F.sum(F.when(is_missing, F.col(source))).alias("n_missing"),
            F.count_if(~is_missing & (F.col(source) > 0)).alias("n_distinct"),
            F.sum(F.when(is_missing | (F.col("train") == 0), F.col(source))).alias(
                "n_uncoded"
            ),
        ).alias(source)

    totals_df = fill_missing_report_rows(
        counts_df.groupBy("column_name").agg(*map(aggregate_totals, sources)),
        "column_name",
        features.names,
    )
    report_df = totals_df.unpivot("column_name", list(sources), "source", "totals")
    report_df = report_df.select("source", "column_name", "totals.*").fillna(0)
    return report_df.select(
        "source",
        "column_name",
        "n_rows",
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
        "n_distinct",
        F.when(is_categorical, F.try_divide("n_uncoded", "n_rows")).alias(
            "uncoded_share"
        ),
    )


def _count_missing_patterns(
    df: DataFrame, features: Features, group_cols: Sequence[str]
) -> DataFrame:
    def name_if_missing(name: str) -> str:
        is_present = (
            f"{quoted(name)} != {literal(NULL_TEXT)}"
            if name in features.categories
            else is_finite(name)
        )
        return f"if({is_present}, null, {literal(name)})"

    pattern = F.expr(
        f"concat_ws(',', {', '.join(map(name_if_missing, features.names))}) as pattern"
    )
    return df.groupBy(*group_cols, pattern).agg(F.count("*").alias("n_rows"))


def _pattern_columns() -> Column:
    return F.array_remove(F.split("pattern", ","), "")


def missing_patterns(
    df: DataFrame, features: Features, group_cols: Sequence[str]
) -> DataFrame:
    """Count rows per group and ``pattern``, the comma-separated features that are missing together."""
    counts_df = checkpoint(_count_missing_patterns(df, features, group_cols))
    return with_group_aggregates(
        counts_df, group_cols, F.sum("n_rows").alias("total")
    ).select(
        *group_cols,
        "pattern",
        F.size(_pattern_columns()).alias("n_columns"),
        "n_rows",
        F.expr("n_rows / total share"),
    )


def co_missing_counts(
    df: DataFrame, features: Features, group_cols: Sequence[str]
) -> DataFrame:
    """Count how often ``other_column`` is missing in rows where ``given_column`` is missing.

    Column pairs are exploded from the aggregated patterns rather than from the input rows.
    """
    pairs_df = (
        _count_missing_patterns(df, features, group_cols)
        .withColumn("given_column", F.explode(_pattern_columns()))
        .withColumn("other_column", F.explode(_pattern_columns()))
    )
    counts_df = checkpoint(
        pairs_df.groupBy(*group_cols, "given_column", "other_column").agg(
            F.sum("n_rows").alias("n_both")
        )
    )
    with_totals_df = with_group_aggregates(
        counts_df, [*group_cols, "given_column"], F.max("n_both").alias("n_given")
    )
    return with_totals_df.withColumn("share", F.col("n_both") / F.col("n_given"))


def slice_shares(
    df: DataFrame, slices: dict[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and share of rows matching each named condition per group, in one pass."""
    slice_stats = (
        F.struct(
            F.lit(name).alias("slice_name"),
            F.count_if(condition).alias("n_rows"),
            F.try_divide(F.count_if(condition), F.count("*")).alias("share"),
        )
        for name, condition in slices.items()
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*slice_stats).alias("reports"))
        .select(*group_cols, F.inline("reports"))
    )


def contingency_table(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Cross-tabulate counts and shares by category and label, ranking categories by frequency.

    Combinations that never occur have a null count and share.
    """
    category_keys = ["column_name", "category"]
    counts_df = checkpoint(
        category_counts(df, columns, [label_col]).dropna(subset=["category", label_col])
    )
    totals_df = counts_df.groupBy(*category_keys).agg(F.sum("n_rows").alias("total"))
    ranked_df = positions(totals_df, ["column_name"], [F.desc("total"), "category"])
    grid_df = LookupTable.of(
        counts_df.select("column_name", label_col).distinct()
    ).join(ranked_df, ["column_name"], "inner")
    return grid_df.join(counts_df, [*category_keys, label_col], "left").selectExpr(
        *category_keys,
        quoted(label_col),
        "n_rows",
        "n_rows / total as share",
        "int(position + 1) as category_rank",
    )
