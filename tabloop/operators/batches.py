"""Profile captured batches for duplicate feature vectors and categories absent from the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS
from tabloop.functions.columns import has_complete_features, feature_vector_hash
from tabloop.operators.dictionary import category_counts
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.problems import Features


def batch_profile(df: DataFrame, features: Features) -> DataFrame:
    """Count the rows, distinct feature vectors and duplicated feature vectors in each batch.

    Also count the problem's batches: those with the same row count, those with the same duplicate count, and all.
    """
    vector_hash = F.when(
        has_complete_features(features), feature_vector_hash(features)
    ).alias("vector")
    vector_counts = (
        df.select(*BATCH_KEYS, vector_hash)
        .groupBy(*BATCH_KEYS, "vector")
        .agg(F.count("*").alias("copies"))
    )
    batch_stats = checkpoint(
        vector_counts.groupBy(*BATCH_KEYS).agg(
            F.sum("copies").alias("n_rows"),
            F.count("vector").alias("n_vectors"),
            F.expr("count_if(vector is not null and copies > 1) as n_repeated"),
        )
    )
    for name, group_keys in {
        "same_size": ["n_rows"],
        "same_repeats": ["n_repeated"],
        "n_batches": [],
    }.items():
        batch_stats = with_group_aggregates(
            batch_stats, ["prob_id", *group_keys], F.count("*").alias(name)
        )
    return batch_stats


def find_cross_batch_duplicates(
    df: DataFrame, drift_flags: DataFrame, features: Features
) -> DataFrame:
    """Return one row per duplicated feature vector, identified by its first occurrence.

    ``drift_flags`` provides the ``drift`` flag for each batch.
    """
    vectors = df.where(has_complete_features(features)).select(
        *BATCH_KEYS, "row_pos", feature_vector_hash(features).alias("vector")
    )
    batch_counts = vectors.groupBy(*BATCH_KEYS, "vector").agg(
        F.count("*").alias("copies"), F.min("row_pos").alias("row_pos")
    )
    drifted_batches = LookupTable.of(
        drift_flags.where("drift = 1").select(*BATCH_KEYS, "drift")
    )
    vector_counts = (
        drifted_batches.join(batch_counts, BATCH_KEYS)
        .groupBy("prob_id", "vector")
        .agg(
            F.min(F.struct("batch_id", "row_pos")).alias("first"),
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_batches"),
            F.count("drift").alias("n_drifted"),
        )
    )
    return vector_counts.where("n_rows > 1").selectExpr(
        "prob_id",
        "first.*",
        "n_rows",
        "n_batches",
        "n_drifted",
        "n_drifted between 1 and n_batches - 1 as in_both",
    )


def find_unseen_categories(
    captured_df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    match_keys: Sequence[str] = (),
) -> DataFrame:
    """Return captured categories that are absent from the training rows with the same ``match_keys`` values."""
    join_keys = [*match_keys, "column_name", "category"]
    batch_counts = category_counts(
        captured_df, columns, [*BATCH_KEYS, *match_keys]
    ).dropna(subset="category")
    captured_counts = batch_counts.groupBy("prob_id", *join_keys).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_batches")
    )
    unseen = captured_counts.join(
        category_counts(train_df, columns, match_keys), join_keys, "left_anti"
    )
    return unseen.select("prob_id", "column_name", "category", "n_rows", "n_batches")


def filter_latest_version(df: DataFrame) -> DataFrame:
    """Keep the rows with each problem's most recently captured non-null ``captured_version``.

    The result is a plain filter, so predicate pushdown can skip the files of all other versions.
    """
    by_version = df.dropna(subset="captured_version").groupBy(
        "prob_id", "captured_version"
    )
    latest_version = F.max(F.struct("last_at", "captured_version"))["captured_version"]
    latest_per_problem = (
        by_version.agg(F.max("captured_at").alias("last_at"))
        .groupBy("prob_id")
        .agg(latest_version)
    )
    is_latest = F.lit(False)
    for prob_id, version in collect_bounded(latest_per_problem, "problems"):
        is_latest |= (F.col("prob_id") == prob_id) & (
            F.col("captured_version") == version
        )
    return df.where(is_latest)
