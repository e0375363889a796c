"""Jobs that build and store train and test sets, with their dictionaries, from a problem's raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import (
    BINARY_PROBLEM,
    MULTICLASS_PROBLEM,
    NEAR_DISCRETE_FEATURES,
    SERVED_PHASE,
)
from tabloop.functions.numbers import truncated
from tabloop.ml.datasets import STACKED_FEATURE, PreparationConfig
from tabloop.ml.training import Trainer
from tabloop.ml.tree_params import TreeParams
from tabloop.operators.duplicates import RUNNER_UP_RANK, MAJORITY_RANK
from tabloop.operators.missing_values import (
    inject_independent_nulls,
    inject_pattern_nulls,
)
from tabloop.operators.sampling import N_FOLDS, SEED
from tabloop.plans.project import Project, default_variant
from tabloop.problems import Problem


def truncate_near_discrete(
    rows: DataFrame, problem: Problem, keys: Sequence[str], seed: int
) -> DataFrame:
    """Hook: truncate near-discrete features to remove fractional noise from their integer values."""
    return rows.withColumns(
        {name: truncated(F.col(name)).cast("double") for name in NEAR_DISCRETE_FEATURES}
    )


def imitate_live_gaps(
    rows: DataFrame, problem: Problem, keys: Sequence[str], seed: int
) -> DataFrame:
    """Hook: inject nulls to mimic live traffic, in patterns for categorical features and independently for numeric ones."""
    rows = inject_pattern_nulls(
        rows, keys, problem.target, problem.features.categories, seed=seed
    )
    return inject_independent_nulls(
        rows, keys, problem.target, problem.features.numeric, seed=seed
    )


PHASE_HOOKS = {"phase-2": truncate_near_discrete, "phase-3": imitate_live_gaps}


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    phase: str = SERVED_PHASE,
    prob: str = MULTICLASS_PROBLEM,
    external_table: str | None = None,
    duplicates: str = "keep",
    keep_rank: int = MAJORITY_RANK,
    phase_hook: bool = False,
    stack_model: str | None = None,
    folds: int | None = None,
    test_share: float = 0.2,
    seed: int = SEED,
    variant: str | None = None,
) -> DataFrame:
    """Clean, encode and split a problem's table, store it as ``variant``, and return the stored rows.

    By default the labelled rows are only encoded and split 80/20, stratified by class. ``duplicates``
    may be 'vote' or 'drop_conflicts'; ``phase_hook`` applies the phase's entry in ``PHASE_HOOKS``;
    ``stack_model`` names a registered binary model whose score is added as a feature.
    """
    project = Project(spark, data_dir, work_dir, phase, prob)
    config = PreparationConfig(
        duplicates=duplicates,
        keep_rank=keep_rank,
        hook=PHASE_HOOKS[phase] if phase_hook else None,
        stack_model=(
            project.registry.resolve(stack_model).model if stack_model else None
        ),
        folds=folds,
        test_share=test_share,
        seed=seed,
    )
    return project.prepare(
        variant or default_variant(folds), config, external_table
    ).rows()


def prepare_cleaned_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Combine the multiclass and external flows, deduplicate by feature vector, and inject nulls to mimic live traffic."""
    options = {
        "external_table": "train_external",
        "duplicates": "vote",
        "phase_hook": True,
        "variant": "cleaned",
    }
    df = prepare_dataset(spark, data_dir, work_dir, **options)
    source = F.when(F.col("is_external"), "external").otherwise("main")
    return df.select(source.alias("source"), "*").drop("is_external", "label_idx")


def prepare_fold_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode the binary problem's flows and store them as five stratified folds."""
    return prepare_dataset(
        spark, data_dir, work_dir, prob=BINARY_PROBLEM, folds=N_FOLDS
    ).drop("label_idx")


def prepare_label_drift_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate label drift in training data by assigning the runner-up label to each vector with conflicting labels."""
    df = prepare_dataset(
        spark,
        data_dir,
        work_dir,
        duplicates="vote",
        keep_rank=RUNNER_UP_RANK,
        variant="label_drift",
    )
    return df.drop("label_idx")


def prepare_stacked_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the binary model, then prepare the multiclass flows with its score as an additional feature."""
    binary_project = Project(spark, data_dir, work_dir, SERVED_PHASE, BINARY_PROBLEM)
    registered_model = Trainer(
        binary_project.registry, binary_project.training_set()
    ).on_all_rows(TreeParams())
    options = {
        "stack_model": f"{registered_model.name}@{registered_model.version}",
        "variant": "stacked",
    }
    df = prepare_dataset(
        spark, data_dir, binary_project.workspace.folder.path, **options
    )
    return df.select("row_id", "label", STACKED_FEATURE, "split")
