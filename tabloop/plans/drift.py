"""Drift detection jobs for captured traffic, from category share thresholds to classifier two-sample tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import (
    BATCH_KEYS,
    FLOW_FEATURES,
    MULTICLASS_PROBLEM,
    SERVED_PHASE,
    STATE_FEATURE,
)
from tabloop.ml import batch_comparison
from tabloop.ml.communities import find_communities
from tabloop.ml.signature import ModelSignature
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.trees import fit_trees
from tabloop.ml.two_sample import MAX_FIT_ROWS
from tabloop.operators import components, share_drift
from tabloop.operators.batches import filter_latest_version
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.operators.frames import checkpoint, union_with_tag
from tabloop.operators.joins import LookupTable
from tabloop.operators.pairing import (
    PARTNERS_PER_BATCH,
    SAMPLE_SIZE,
    sample_batches,
    sample_pairs,
)
from tabloop.operators.sampling import SEED, VALIDATION_SEED, random_split
from tabloop.operators.share_drift import CategoryProfile
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace

VERSION_KEYS = ("prob_id", "captured_version")
N_INSPECTED_BATCHES = 20
LINK_PARTNERS = 5
LINK_ACCURACY_THRESHOLD = 0.95


def build_served_profile(inputs: InputReader) -> CategoryProfile:
    """Fit category profiles on the training data of both served problems."""
    return CategoryProfile.fit(
        inputs.served_training(FLOW_FEATURES.categories),
        FLOW_FEATURES.categories,
        ["problem"],
    )


def drift_share_rule(
    spark: SparkSession, data_dir: str, *, watched_code: int = domain.IDLE_STATE_CODE
) -> DataFrame:
    """Flag captured batches where the share of the state encoded as ``watched_code`` is below its threshold."""
    inputs = InputReader(spark, data_dir)
    state_codes = CategoryDictionary.fit(
        inputs.served_training([STATE_FEATURE]), [STATE_FEATURE], ["problem"]
    ).table
    state_by_problem = dict(
        state_codes.where(F.col("code") == watched_code)
        .select("problem", "category")
        .collect()
    )
    watched_state = domain.lookup_by_problem(
        {prob_id: state_by_problem.get(prob_id) for prob_id in domain.TRAIN_TABLES}
    ).cast("string")
    return share_drift.flag_low_share_batches(
        inputs.captured(),
        STATE_FEATURE,
        watched_state,
        domain.lookup_by_problem(domain.IDLE_MIN_THRESHOLDS),
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline category shares from training: one per category above 1%, plus one bucket for the rest."""
    return (
        build_served_profile(InputReader(spark, data_dir))
        .shares()
        .withColumnRenamed("problem", "prob_id")
    )


def drift_l1(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = share_drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the per-column L1 distance between each batch's category shares and its problem's training profile."""
    inputs = InputReader(spark, data_dir)
    profile = build_served_profile(inputs)
    return profile.distances(
        profile.count(
            inputs.traffic().withColumn("problem", domain.resolve_served_problem())
        ),
        threshold,
    )


def drift_survey(
    spark: SparkSession,
    data_dir: str,
    *,
    phase: str = SERVED_PHASE,
    prob: str = MULTICLASS_PROBLEM,
) -> DataFrame:
    """Compare each category's training share with its mean share in drifted and in normal batches."""
    inputs = InputReader(spark, data_dir)
    problem = inputs.problem(phase, prob)
    profile = CategoryProfile.fit(inputs.training(problem), problem.features.categories)
    return share_drift.compare_drifted_shares(inputs.problem_traffic(problem), profile)


def batch_share_components(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = share_drift.N_NEIGHBOURS,
    max_distance: float = share_drift.MAX_LINK_DISTANCE,
) -> DataFrame:
    """Group neighbouring batches with similar state shares into connected components and mark the largest as main."""
    batches, edges = share_drift.link_neighbouring_batches(
        InputReader(spark, data_dir).traffic(), STATE_FEATURE, neighbours, max_distance
    )
    batches = batches.join(
        components.node_degrees(edges, ["prob_id"], "batch_id"),
        list(BATCH_KEYS),
        "left",
    ).fillna(0)
    return components.mark_main_component(
        components.connected_components(batches, edges, *BATCH_KEYS), "prob_id"
    )


def sample_batch_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = SAMPLE_SIZE,
    partners: int = PARTNERS_PER_BATCH,
    seed: int = SEED,
) -> DataFrame:
    """Sample the batch pairs that the drift monitors compare within each version."""
    versioned_df = (
        InputReader(spark, data_dir).captured().dropna(subset="captured_version")
    )
    return sample_pairs(versioned_df, VERSION_KEYS, sample_size, partners, seed)


def drift_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prob: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    partners: int = PARTNERS_PER_BATCH,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Run classifier two-sample tests on random batch pairs from each problem's latest version.

    The scores overwrite that version's rows in the ``drift_scores`` table. Each pair's boosted trees are
    fitted on at most ``max_fit_rows`` random rows per batch (None or 0 disables the limit) and evaluated on
    the full holdout set. The other batch comparison jobs accept the same option.
    """
    latest_df = filter_latest_version(InputReader(spark, data_dir).captured(prob))
    pairs = sample_pairs(latest_df, VERSION_KEYS, sample_size, partners, seed).drop(
        "partner_no"
    )
    scores = checkpoint(
        batch_comparison.pair_accuracies(
            latest_df,
            pairs,
            FLOW_FEATURES,
            VERSION_KEYS,
            seed,
            max_fit_rows=max_fit_rows,
        )
    )
    Workspace(spark, work_dir).table("drift_scores").swap(
        LookupTable.stored(scores.select(*VERSION_KEYS)), scores
    )
    return scores


def dissimilarity_histogram(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    max_fit_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Count the drift monitor's accuracies in bins of 0.02. A bimodal histogram indicates two distributions."""
    scores = drift_monitor(spark, data_dir, work_dir, max_fit_rows=max_fit_rows)
    return batch_comparison.accuracy_histogram(scores, VERSION_KEYS)


def drift_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    n_pairs: int = N_INSPECTED_BATCHES,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation and gain feature importance per problem from classifiers fitted on random batch pairs."""
    traffic = InputReader(spark, data_dir).traffic()
    pairs = sample_pairs(traffic, ["prob_id"], n_pairs, 1, seed)
    return batch_comparison.compute_feature_importance(
        traffic, pairs, FLOW_FEATURES, ["prob_id"], seed, max_fit_rows
    )


def separate_distributions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prob: str = MULTICLASS_PROBLEM,
    partners: int = LINK_PARTNERS,
    link_below: float = LINK_ACCURACY_THRESHOLD,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Group batches a classifier cannot distinguish into connected components, and write the main and minority batches."""
    traffic = InputReader(spark, data_dir, spread=True).traffic(prob)
    batches = checkpoint(traffic.groupBy(*BATCH_KEYS).agg(F.count("*").alias("n_rows")))
    pairs = sample_pairs(batches, ["prob_id"], None, partners, seed)
    scores = batch_comparison.pair_accuracies(
        traffic, pairs, FLOW_FEATURES, ["prob_id"], seed, max_fit_rows=max_fit_rows
    )
    scores = checkpoint(scores)
    edges = scores.where(F.col("accuracy") < link_below).selectExpr(
        "prob_id", "batch_a as src", "batch_b as dst"
    )

    nodes = batch_comparison.with_partner_lists(batches, scores)
    components_df = components.mark_main_component(
        components.connected_components(nodes, edges, *BATCH_KEYS), "prob_id"
    )

    workspace = Workspace(spark, work_dir)
    for name, condition in {
        "main": F.col("is_main"),
        "minority": ~F.col("is_main"),
    }.items():
        workspace.table(f"distributions/{prob}/{name}").replace(
            components_df.where(condition).select("batch_id", "component")
        )
    return components_df.select(
        "batch_id", "n_rows", "partners", "accuracies", "component", "is_main"
    )


def batch_communities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster each problem's batches by traffic type, without letting small or mixed batches bridge clusters.

    A ``community`` is identified by its minimum batch ID, and the one with the most batches is the main community.
    The main and minority batches are written with their communities under ``communities``.
    """
    batches = find_communities(
        InputReader(spark, data_dir, spread=True).traffic(), FLOW_FEATURES, *BATCH_KEYS
    )
    communities_df = components.mark_main_component(
        batches.withColumnRenamed("community", "component"), "prob_id"
    )
    communities_df = communities_df.withColumnsRenamed(
        {"component": "community", "component_size": "community_size"}
    )
    workspace = Workspace(spark, work_dir)
    for name, condition in {
        "main": F.col("is_main"),
        "minority": ~F.col("is_main"),
    }.items():
        workspace.table(f"communities/{name}").replace(
            communities_df.where(condition).select(*BATCH_KEYS, "community"),
            ["prob_id"],
        )
    return communities_df


def support_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = N_INSPECTED_BATCHES,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate how many training flows resemble each sampled batch, and whether those are still separable from it."""
    train = InputReader(spark, data_dir, spread=True).table("train_multi")
    traffic = InputReader(spark, data_dir).traffic(MULTICLASS_PROBLEM)
    batches = sample_batches(traffic, ["prob_id"], n_batches, seed)
    return batch_comparison.estimate_support_overlap(
        train, traffic, batches, FLOW_FEATURES, seed=seed, max_fit_rows=max_fit_rows
    )


def row_drift_model(
    spark: SparkSession, data_dir: str, *, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Train a row-level drift classifier and count the drift-like rows in each batch and training table.

    The split is by batch, with 20% of batches held out. Drift-like rows in a training table indicate
    that the drift predates the model.
    """
    inputs = InputReader(spark, data_dir, spread=True)
    traffic = inputs.traffic(MULTICLASS_PROBLEM)
    drift_flags = share_drift.flag_low_share_batches(
        traffic,
        STATE_FEATURE,
        F.lit(domain.IDLE_STATE),
        F.lit(domain.IDLE_MIN_THRESHOLDS[MULTICLASS_PROBLEM]),
    )
    batch_splits = LookupTable.of(
        random_split(
            checkpoint(drift_flags.select("batch_id", "drift")), ["batch_id"], seed=seed
        )
    )
    labelled_df = batch_splits.join(traffic, ["batch_id"], "inner")

    train = labelled_df.where("split = 'train'")
    signature = ModelSignature.of(
        FLOW_FEATURES,
        "drift",
        (0, 1),
        CategoryDictionary.fit(train, FLOW_FEATURES.categories),
    )
    model = fit_trees(
        signature.examples(train, encoded=False), signature, TreeParams(seed=seed)
    )

    training_tables = union_with_tag(
        {
            name: inputs.table(name).select(*FLOW_FEATURES.names)
            for name in ("train_multi", "train_external")
        },
        "name",
    )
    sources = {
        "batch": labelled_df.selectExpr(
            "batch_id as name",
            "drift",
            "split = 'test' as held_out",
            *FLOW_FEATURES.names,
        ),
        "table": training_tables.selectExpr(
            "*", "int(null) as drift", "boolean(null) as held_out"
        ),
    }
    grouped_scores = model.score(union_with_tag(sources, "source")).groupBy(
        "source", "name", "drift", "held_out"
    )
    return grouped_scores.agg(
        F.count("*").alias("n_rows"), F.sum("predicted").alias("n_drift_like")
    )
