"""Deduplication and label conflict resolution for rows with identical feature vectors.

The data may be heavily skewed towards one vector, so rows are aggregated before they are shuffled and
no window is partitioned by vector. Unlabelled rows are ignored. So are rows with a missing feature,
unless ``keep_incomplete`` is set, in which case missing values compare as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import has_complete_features, feature_vector_hash
from tabloop.operators.frames import checkpoint, nullify_non_finite
from tabloop.operators.joins import LookupTable
from tabloop.problems import Features

MAJORITY_RANK = 0
RUNNER_UP_RANK = 1
MAX_PIVOTED_LABELS = 24


def _prepare_voting_rows(
    rows: DataFrame, features: Features, label: str, keep_incomplete: bool
) -> DataFrame:
    rows = rows.where(F.col(label).isNotNull())
    rows = (
        nullify_non_finite(rows, features.numeric)
        if keep_incomplete
        else rows.where(has_complete_features(features))
    )
    return rows.withColumn("_vector", feature_vector_hash(features))


def _count_label_votes(
    rows: DataFrame,
    features: Features,
    label: str,
    row_key: Column,
    keep_incomplete: bool,
    keyed: bool = True,
) -> DataFrame:
    """Return one row per vector with ``ballot``, an array of (votes, label, first) sorted in descending order.

    Rows are grouped by the ``_vector`` hash if ``keyed`` is set, and by the feature columns otherwise.
    Low-cardinality labels are pivoted, which takes one shuffle. High-cardinality labels take two.
    """
    labels = [
        row[0]
        for row in rows.select(label).dropna().distinct().take(MAX_PIVOTED_LABELS + 1)
    ]
    rows = _prepare_voting_rows(rows, features, label, keep_incomplete)
    vector_cols = ["_vector"] if keyed else features.names
    if 0 < len(labels) <= MAX_PIVOTED_LABELS:
        vote_structs = [
            F.struct(
                F.count_if(F.col(label) == value).alias("votes"),
                F.lit(value).cast(rows.schema[label].dataType).alias("label"),
                F.min(F.when(F.col(label) == value, row_key)).alias("first"),
            )
            for value in labels
        ]
        label_votes = F.filter(F.array(*vote_structs), lambda entry: entry["votes"] > 0)
    else:
        rows = rows.groupBy(*vector_cols, label).agg(
            F.count("*").alias("votes"), F.min(row_key).alias("first")
        )
        label_votes = F.collect_list(
            F.struct("votes", F.col(label).alias("label"), "first")
        )
    return rows.groupBy(*vector_cols).agg(
        F.sort_array(label_votes, asc=False).alias("ballot")
    )


def _total_votes() -> Column:
    return F.expr("aggregate(ballot.votes, 0L, (total, votes) -> total + votes)")


def dedup_by_vote(
    rows: DataFrame,
    features: Features,
    label: str = "label",
    keys: Sequence[str] = ("row_id",),
    keep_rank: int = MAJORITY_RANK,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Deduplicate to at most one row per vector, with the ``votes`` for its label and its total ``n_rows``.

    A vector with a single label is always kept. One with conflicting labels takes the label at ``keep_rank``,
    and is dropped if that label ties with the next or the rank does not exist (e.g. -1). The output row
    uses the lowest ``keys`` among the rows with the selected label.
    """
    is_composite = len(keys) > 1
    row_key = F.struct(*keys) if is_composite else F.col(keys[0])
    votes_df = _count_label_votes(
        rows, features, label, row_key, keep_incomplete, keyed=False
    )
    rank = F.when(F.size("ballot") == 1, 0).otherwise(keep_rank)
    selected = F.get("ballot", rank)
    next_ranked = F.get("ballot", rank + 1)
    is_unambiguous = selected["votes"] > F.coalesce(next_ranked["votes"], F.lit(0))
    return votes_df.where(is_unambiguous).select(
        *(
            (selected["first"][key] if is_composite else selected["first"]).alias(key)
            for key in keys
        ),
        *features.names,
        selected["label"].alias(label),
        selected["votes"].alias("votes"),
        _total_votes().alias("n_rows"),
    )


def find_label_conflicts(
    rows: DataFrame,
    features: Features,
    label: str = "label",
    key: str = "row_id",
    keep_incomplete: bool = False,
) -> DataFrame:
    """Return one row per label for each vector with conflicting labels, identified by its lowest ``key``."""
    conflicts_df = _count_label_votes(
        rows, features, label, F.col(key), keep_incomplete
    ).where(F.size("ballot") > 1)
    return conflicts_df.select(
        "ballot", F.posexplode("ballot").alias("label_rank", "entry")
    ).select(
        F.array_min("ballot.first").alias("vector_id"),
        F.col("entry.label").alias(label),
        F.col("entry.votes").alias("n_rows"),
        F.size("ballot").alias("n_labels"),
        "label_rank",
        F.get("ballot.votes", F.col("label_rank") + 1).alias("next_rows"),
    )


def drop_conflicts(
    rows: DataFrame,
    features: Features,
    label: str = "label",
    keep_incomplete: bool = False,
) -> DataFrame:
    """Drop all rows of vectors with more than one label. Consistently labelled duplicates are kept."""
    hashed_df = _prepare_voting_rows(rows, features, label, keep_incomplete)
    conflict_flags_df = hashed_df.groupBy("_vector").agg(
        (F.min(label) != F.max(label)).alias("conflicted")
    )
    conflict_lookup = LookupTable.of(
        conflict_flags_df.where("conflicted").select("_vector")
    )
    return conflict_lookup.join(hashed_df, ["_vector"], "left_anti").drop("_vector")


def keep_majority_rows(
    rows: DataFrame,
    features: Features,
    label: str = "label",
    keep_incomplete: bool = False,
) -> DataFrame:
    """Keep all rows with their vector's most frequent label, breaking ties by the smallest label."""
    conflicts_df = _count_label_votes(
        rows, features, label, F.lit(0), keep_incomplete
    ).where(F.size("ballot") > 1)
    majority_label = F.expr(
        "array_min(filter(ballot, entry -> entry.votes = ballot[0].votes).label)"
    )
    minority_labels_df = conflicts_df.select(
        "_vector",
        F.explode(F.array_remove("ballot.label", majority_label)).alias(label),
    )
    hashed_df = _prepare_voting_rows(rows, features, label, keep_incomplete)
    return (
        LookupTable.of(minority_labels_df)
        .join(hashed_df, ["_vector", label], "left_anti")
        .drop("_vector")
    )


def distinct_vectors(
    rows: DataFrame, features: Features, groups: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct complete vectors, with their counts in ``n_rows``."""
    complete_df = rows.where(has_complete_features(features))
    return complete_df.groupBy(*groups, *features.names).agg(
        F.count("*").alias("n_rows")
    )


def vector_overlap(
    train: DataFrame,
    captured: DataFrame,
    features: Features,
    label: str = "label",
    key: str = "row_id",
) -> DataFrame:
    """Return vectors in both tables. ``conflicted_total`` counts captured rows matching one with conflicting labels."""
    train_vectors_df = _count_label_votes(
        train, features, label, F.col(key), keep_incomplete=False
    ).select(
        "_vector",
        F.array_min("ballot.first").alias("vector_id"),
        _total_votes().alias("n_train"),
        F.size("ballot").alias("n_labels"),
    )
    captured_vectors_df = captured.where(has_complete_features(features)).select(
        feature_vector_hash(features).alias("_vector")
    )
    captured_vectors_df = captured_vectors_df.groupBy("_vector").agg(
        F.count("*").alias("n_captured")
    )
    overlap_df = checkpoint(
        train_vectors_df.join(captured_vectors_df, "_vector").drop("_vector")
    )
    conflict_total_df = overlap_df.where("n_labels > 1").select(
        F.coalesce(F.sum("n_captured"), F.lit(0))
    )
    return overlap_df.withColumn("conflicted_total", conflict_total_df.scalar())
