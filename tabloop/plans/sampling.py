"""Sampling, splitting and null injection jobs. Results are deterministic per seed, regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS, FLOW_FEATURES, STATE_FEATURE
from tabloop.ml.trees import balanced_class_weight
from tabloop.operators import missing_values, sampling
from tabloop.operators.frames import nullify_non_finite
from tabloop.operators.sampling import SEED, VALIDATION_SEED
from tabloop.sources.inputs import InputReader


def stratified_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Sample an exact fraction of the traffic, stratified by problem and state."""
    traffic_df = (
        InputReader(spark, data_dir)
        .traffic()
        .select(*BATCH_KEYS, "row_pos", STATE_FEATURE)
    )
    return sampling.stratified_sample(
        traffic_df, [*BATCH_KEYS, "row_pos"], ["prob_id", STATE_FEATURE], share, seed
    )


def group_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.2,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Split each problem's traffic into train and test sets, keeping the rows of a batch together."""
    traffic_df = InputReader(spark, data_dir).traffic().select(*BATCH_KEYS, "row_pos")
    return sampling.group_split(
        traffic_df, ["batch_id"], share, seed, within=["prob_id"]
    )


def pseudo_aware_kfold(
    spark: SparkSession,
    data_dir: str,
    *,
    pseudo_table: str = "train_external",
    folds: int = sampling.N_FOLDS,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Assign ground-truth rows to stratified folds and pseudo-labelled rows to the training-only fold -1."""
    reader = InputReader(spark, data_dir)
    ground_truth_df, pseudo_df = (
        reader.table(name).select("row_id", "label").dropna()
        for name in ("train_multi", pseudo_table)
    )
    return sampling.with_pseudo_rows(
        sampling.stratified_kfold(ground_truth_df, ["row_id"], "label", folds, seed),
        pseudo_df,
    )


def balanced_weights(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Compute a balanced class weight for each labelled row, as an alternative to resampling."""
    labelled_df = (
        InputReader(spark, data_dir)
        .table(table)
        .select("row_id", "label")
        .dropna(subset="label")
    )
    return labelled_df.withColumn("weight", balanced_class_weight(labelled_df, "label"))


def inject_missing_patterns(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Null each combination of categorical columns in a disjoint 2% of flows; ``pattern`` lists the feature numbers."""
    flows_df = InputReader(spark, data_dir).table("train_multi")
    masked_df = missing_values.inject_pattern_nulls(
        flows_df, ["row_id"], "label", FLOW_FEATURES.categories, seed=seed
    )
    pattern = F.regexp_replace(F.array_join("blanked", ""), r"\D", "").alias("pattern")
    return masked_df.select("row_id", "label", pattern, *FLOW_FEATURES.categories)


def inject_missing_independent(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Null each numeric column in 0.9% of the flows of each class, sampling independently per column."""
    flows_df = nullify_non_finite(
        InputReader(spark, data_dir).table("train_multi"), FLOW_FEATURES.numeric
    )
    masked_df = missing_values.inject_independent_nulls(
        flows_df, ["row_id"], "label", FLOW_FEATURES.numeric, seed=seed
    )
    return masked_df.select("row_id", "label", "blanked", *FLOW_FEATURES.numeric)


def inject_missing_blocks(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Null all categorical columns in 1/25 of the flows, and each one individually in 1/15 of the rest."""
    flows_df = InputReader(spark, data_dir).table("train_binary")
    masked_df = missing_values.inject_block_nulls(
        flows_df, ["row_id"], "label", FLOW_FEATURES.categories, seed=seed
    )
    return masked_df.select(
        "row_id", "label", "in_block", "blanked", *FLOW_FEATURES.categories
    )
