"""Jobs that analyse and remove duplicate feature vectors in training tables and captured traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import FLOW_FEATURES, MULTICLASS_PROBLEM
from tabloop.operators import batches, duplicates
from tabloop.operators.share_drift import flag_low_share_batches
from tabloop.sources.inputs import InputReader


def dedup_by_vote(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "train_multi",
    keep_rank: int = duplicates.MAJORITY_RANK
) -> DataFrame:
    """Deduplicate to one row per feature vector, keeping the label that is strictly most frequent among its duplicates.

    ``keep_rank=1`` keeps the runner-up label instead, and ``keep_rank=-1`` drops every vector with conflicting labels.
    """
    return duplicates.dedup_by_vote(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES, keep_rank=keep_rank
    )


def drop_conflicts(
    spark: SparkSession, data_dir: str, *, table: str = "train_binary"
) -> DataFrame:
    """Return the complete, labelled rows whose feature vector has a single label, including duplicates."""
    return duplicates.drop_conflicts(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES
    )


def keep_majority_rows(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Return the complete, labelled rows that have their feature vector's most frequent label."""
    return duplicates.keep_majority_rows(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES
    )


def label_conflicts(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """List the conflicting labels of each feature vector, ranked by row count."""
    return duplicates.find_label_conflicts(
        InputReader(spark, data_dir).table(table), FLOW_FEATURES
    )


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's distinct complete feature vectors in captured traffic, with row counts."""
    return duplicates.distinct_vectors(
        InputReader(spark, data_dir).traffic(), FLOW_FEATURES, ["prob_id"]
    )


def train_capture_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature vectors shared by training and traffic, and how much traffic matches those with label conflicts."""
    inputs = InputReader(spark, data_dir)
    return duplicates.vector_overlap(
        inputs.table("train_multi"), inputs.traffic(MULTICLASS_PROBLEM), FLOW_FEATURES
    )


def cross_batch_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feature vectors in traffic and report whether they occur in both drifted and normal batches."""
    traffic = InputReader(spark, data_dir).traffic()
    drift_flags = flag_low_share_batches(
        traffic,
        domain.STATE_FEATURE,
        F.lit(domain.IDLE_STATE),
        domain.lookup_by_problem(domain.IDLE_MIN_THRESHOLDS),
    )
    return batches.find_cross_batch_duplicates(traffic, drift_flags, FLOW_FEATURES)


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch's size and duplicate vectors, and how typical they are for its problem."""
    return batches.batch_profile(InputReader(spark, data_dir).traffic(), FLOW_FEATURES)
