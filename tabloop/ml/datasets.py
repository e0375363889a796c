"""Prepare and store encoded train and test sets from a raw labelled table."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import is_finite
from tabloop.ml.signature import ModelSignature
from tabloop.ml.trees import TreeModel
from tabloop.operators import sampling
from tabloop.operators.dictionary import CategoryDictionary, dictionary_entries
from tabloop.operators.duplicates import MAJORITY_RANK, dedup_by_vote, drop_conflicts
from tabloop.operators.frames import (
    align_columns,
    checkpoint,
    collect_bounded,
    nullify_non_finite,
    union_with_tag,
)
from tabloop.problems import Features, Problem
from tabloop.session import run_concurrently
from tabloop.sources.outputs import Workspace

STACKED_FEATURE = "feature_pred"
DUPLICATE_RULES = ("keep", "vote", "drop_conflicts")

type Hook = Callable[[DataFrame, Problem, Sequence[str], int], DataFrame]


@dataclass(frozen=True)
class PreparationConfig:
    """Options for preparing a dataset.

    ``duplicates`` is 'keep', 'vote' (one row per feature vector, with the label ranked ``keep_rank``) or
    'drop_conflicts'. ``hook`` is called with the rows, the problem, the key columns and the seed.
    ``stack_model`` is a binary classifier whose score is added as a feature. If ``folds`` is set, the
    rows are assigned to that many folds instead of a train/test split.
    """

    only_labels: tuple | None = None
    duplicates: str = "keep"
    keep_rank: int = MAJORITY_RANK
    hook: Hook | None = None
    stack_model: TreeModel | None = None
    folds: int | None = None
    test_share: float = sampling.TEST_SHARE
    seed: int = sampling.SEED

    def __post_init__(self):
        if self.duplicates not in DUPLICATE_RULES:
            raise ValueError(
                f"duplicates must be one of {DUPLICATE_RULES}, not {self.duplicates!r}"
            )


class PreparedDataset:
    """A stored revision of a problem's prepared rows, with the dictionaries used to encode them.

    Rows are stored once, partitioned by split or fold, so loading a subset reads only its partitions.
    """

    def __init__(
        self,
        workspace: Workspace,
        problem: Problem,
        variant: str,
        revision: int | None = None,
    ):
        self.problem = problem
        self.variant = variant
        self._rows = workspace.table(f"prepared/{problem.name}/{variant}/rows")
        self._dictionary = workspace.table(
            f"prepared/{problem.name}/{variant}/dictionary"
        )
        self.revision = revision or self._rows.journal.latest()

    def save(
        self,
        rows: DataFrame,
        dictionary: CategoryDictionary,
        features: Features,
        **metadata,
    ) -> None:
        """Write a new revision.

        The rows are written last and reference their dictionary revision, so an interrupted write stays consistent.
        """
        metadata |= {
            "dictionary": self._dictionary.pin(
                self._dictionary.replace(dictionary.table)
            ),
            **asdict(features),
        }
        partition_col = "fold" if "fold" in rows.columns else "split"
        rows = align_columns(
            rows,
            [*(name for name in rows.columns if name != partition_col), partition_col],
        )
        self.revision = self._rows.replace(rows, [partition_col], **metadata)

    def pin(self) -> None:
        """Retain this revision so it can still be loaded after the dataset is prepared again."""
        self._rows.pin(self.revision)

    @cached_property
    def _notes(self) -> dict:
        return self._rows.journal.read(self.revision)["notes"]

    @property
    def keys(self) -> list[str]:
        return self._notes["keys"]

    @property
    def source(self) -> str | None:
        """The source identifier that was passed to ``prepare``."""
        return self._notes.get("source") if self.revision else None

    @cached_property
    def dictionary(self) -> CategoryDictionary:
        """The dictionaries for the categorical columns and the label."""
        return CategoryDictionary.stored(
            self._dictionary.read(self._notes["dictionary"])
        )

    @cached_property
    def signature(self) -> ModelSignature:
        features = Features(
            tuple(self._notes["names"]), tuple(self._notes["categories"])
        )
        target, classes = self.problem.target, None
        if self.problem.is_classification:
            label = F.col("category").cast(self.rows().schema[target].dataType)
            labels = self.dictionary.table.where(F.col("column_name") == target).select(
                label
            )
            classes = sorted(
                name for [name] in collect_bounded(labels, f"classes in {target}")
            )
        return ModelSignature.of(features, target, classes, self.dictionary)

    def rows(self, fold: int | None = None) -> DataFrame:
        """Return all rows. For a k-fold dataset, passing ``fold`` adds a ``split`` column with that fold as the test set."""
        rows = self._rows.read(self.revision)
        if fold is None:
            return rows
        return rows.withColumn(
            "split", F.when(F.col("fold") == fold, "test").otherwise("train")
        )

    def train(self, fold: int | None = None) -> DataFrame:
        return self.rows(fold).where("split = 'train'")

    def test(self, fold: int | None = None) -> DataFrame:
        return self.rows(fold).where("split = 'test'")

    def with_pseudo_rows(
        self, real_df: DataFrame, pseudo_df: DataFrame | None
    ) -> DataFrame:
        """Encode raw pseudo-labelled rows with this dataset's dictionary and append them as training-only rows."""
        if pseudo_df is None:
            return real_df.withColumn("is_pseudo", F.lit(False))
        features = self.signature.features
        # Encode first, while the row keys are still available to spread duplicate feature vectors across tasks.
        encoded_df = self.dictionary.encode(pseudo_df, features.categories)
        return sampling.with_pseudo_rows(
            real_df, align_columns(encoded_df, [*features.names, self.problem.target])
        )


def filter_labelled_rows(
    rows: DataFrame, problem: Problem, only_labels: Sequence | None = None
) -> DataFrame:
    """Keep rows with a valid target, and replace non-finite numeric feature values with null."""
    target = F.col(problem.target)
    has_valid_target = (
        target.isNotNull()
        if problem.is_classification
        else F.expr(is_finite(problem.target))
    )
    rows = rows.where(
        has_valid_target if only_labels is None else target.isin(*only_labels)
    )
    return nullify_non_finite(rows, problem.features.numeric)


def append_external(rows: DataFrame, external_df: DataFrame) -> DataFrame:
    """Union external rows by column name and flag them with ``is_external``. Their extra columns are ignored."""
    return union_with_tag(
        {False: rows, True: align_columns(external_df, rows.columns)}, "is_external"
    )


def _resolve_duplicates(
    rows: DataFrame, problem: Problem, keys: Sequence[str], recipe: PreparationConfig
) -> DataFrame:
    if recipe.duplicates == "vote":
        deduplicated_df = dedup_by_vote(
            rows, problem.features, problem.target, keys, recipe.keep_rank
        )
        return checkpoint(align_columns(deduplicated_df, rows.columns))
    if recipe.duplicates == "drop_conflicts":
        return checkpoint(drop_conflicts(rows, problem.features, problem.target))
    return rows


def assign_folds(
    rows: DataFrame, problem: Problem, keys: Sequence[str], n_folds: int, seed: int
) -> DataFrame:
    if problem.is_classification:
        return sampling.stratified_kfold(rows, keys, problem.target, n_folds, seed)
    return sampling.random_kfold(rows, keys, n_folds, seed)


def _assign_splits(
    rows: DataFrame, problem: Problem, keys: Sequence[str], recipe: PreparationConfig
) -> DataFrame:
    if recipe.folds:
        return assign_folds(rows, problem, keys, recipe.folds, recipe.seed)
    if problem.is_classification:
        return sampling.stratified_split(
            rows, keys, problem.target, recipe.test_share, recipe.seed
        )
    return sampling.random_split(rows, keys, recipe.test_share, recipe.seed)


def prepare(
    workspace: Workspace,
    problem: Problem,
    raw_df: DataFrame,
    variant: str = "holdout",
    recipe: PreparationConfig = PreparationConfig(),
    external: DataFrame | None = None,
    source: str | None = None,
) -> PreparedDataset:
    """Append external rows, resolve duplicates, apply the hook, split, add the stacked feature, encode and save."""
    keys = [problem.key]
    rows = filter_labelled_rows(raw_df, problem, recipe.only_labels)
    if external is not None:
        keys = ["is_external", problem.key]
        rows = append_external(
            rows, filter_labelled_rows(external, problem, recipe.only_labels)
        )
    labelled_df = rows

    rows = _resolve_duplicates(rows, problem, keys, recipe)
    if recipe.hook:
        rows = checkpoint(
            align_columns(recipe.hook(rows, problem, keys, recipe.seed), rows.columns)
        )
    feature_cols = problem.features.names
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    categorical_cols = tuple(
        name
        for name in feature_cols
        if name in (*problem.features.categories, *string_cols)
    )
    if rows is labelled_df:
        entries = dictionary_entries(rows, [*categorical_cols, *problem.label_columns])
    else:
        entries = dictionary_entries(rows, categorical_cols).unionByName(
            dictionary_entries(labelled_df, problem.label_columns)
        )
    dictionary, rows = run_concurrently(
        workspace.spark,
        partial(CategoryDictionary.from_entries, entries),
        partial(_assign_splits, rows, problem, keys, recipe),
    )

    if recipe.stack_model:
        rows = recipe.stack_model.score(rows).select(
            *rows.columns, F.col("score").alias(STACKED_FEATURE)
        )
        feature_cols = (*feature_cols, STACKED_FEATURE)
    rows = dictionary.encode(
        dictionary.encode(rows, categorical_cols), problem.label_columns, suffix="_idx"
    )

    prepared = PreparedDataset(workspace, problem, variant)
    prepared.save(
        rows,
        dictionary,
        Features(feature_cols, categorical_cols),
        keys=keys,
        source=source,
    )
    return prepared
