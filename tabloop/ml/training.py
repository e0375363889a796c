"""Train models on a prepared dataset, register them and write their reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.ml.binned_table import SplitView
from tabloop.ml.datasets import PreparedDataset, assign_folds
from tabloop.ml.registry import ModelRegistry, StoredModel
from tabloop.ml.signature import LABEL_COLUMN, FEATURES_COLUMN, ModelSignature
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.trees import (
    TreeModel,
    fit_models_jointly,
    fit_trees,
    build_fold_views,
    predict_by_fold,
    validation_score,
)
from tabloop.ml.tuning import SearchConfig, Trial, tune_on_folds, tune_on_holdout
from tabloop.operators.frames import checkpoint_as_table
from tabloop.operators.metrics import confusion_matrix
from tabloop.operators.sampling import (
    TRAIN_ONLY_FOLD,
    N_FOLDS,
    VALIDATION_SEED,
    count_rows_per_class,
)
from tabloop.problems import Problem
from tabloop.session import map_concurrently, run_concurrently


def model_name(problem: Problem, params: TreeParams, *tags: str) -> str:
    """Build a model name such as ``phase-3_prob-1_forest_balanced_fold2``."""
    return "_".join(
        [problem.name, params.family, *(["balanced"] if params.balanced else []), *tags]
    )


def _predict_out_of_fold(
    examples: DataFrame, fold_models: dict[int, TreeModel], signature: ModelSignature
) -> DataFrame:
    """Compute out-of-fold predictions and checkpoint them without the feature vector and label columns."""
    return checkpoint_as_table(
        predict_by_fold(fold_models, examples, signature).drop(
            FEATURES_COLUMN, LABEL_COLUMN
        )
    )


@dataclass(frozen=True)
class TuningResult:
    """The result of a hyperparameter search. ``sizes`` holds the example count per split or per fold."""

    stored: StoredModel
    trials: list[Trial]
    best: Trial
    sizes: dict


class Trainer:
    """Trains and registers models on one prepared dataset, plus optional pseudo-labelled rows."""

    def __init__(
        self,
        registry: ModelRegistry,
        prepared: PreparedDataset,
        pseudo_df: DataFrame | None = None,
    ):
        self.registry = registry
        self.prepared = prepared
        self.problem = prepared.problem
        self.signature = prepared.signature
        self.pseudo = pseudo_df

    def _examples(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        return self.signature.examples(
            self.prepared.with_pseudo_rows(df, self.pseudo), keep_columns
        )

    def scored_on(self, eval_split: str | int | None = None) -> str:
        """Return the identifier recorded for runs scored on ``eval_split``, which defaults to the test set."""
        return f"{self.prepared.variant}@{self.prepared.revision}/{'test' if eval_split is None else eval_split}"

    def _register(
        self,
        name: str,
        model: TreeModel,
        predictions: DataFrame,
        eval_split: str | int | None,
    ) -> StoredModel:
        saved, score = run_concurrently(
            self.registry.spark,
            partial(self.registry.save, name, model),
            partial(validation_score, predictions, self.signature),
        )
        return self.registry.add_version(
            self.problem, name, model, saved, score, self.scored_on(eval_split)
        )

    def _record(self, name: str, trials: Sequence[Trial], metric: str) -> None:
        for trial in trials:
            results = {
                "trial_score": trial.score,
                "best_n_trees": trial.params.n_trees,
                "n_rounds": trial.n_rounds,
            }
            run_name = f"{name}_trial{trial.number}"
            self.registry.record_run(
                self.problem, name, run_name, trial.params, metric=metric, **results
            )

    def on_holdout(
        self, params: TreeParams, name: str | None = None, fold: int | None = None
    ) -> StoredModel:
        """Fit on the training set, using the test set (or ``fold``) for early stopping and scoring."""
        examples = self._examples(self.prepared.rows(fold), "split")
        train_df = examples.where("split = 'train'")
        test_df = examples.where("split = 'test'")
        model = fit_trees(train_df, self.signature, params, stop_on=test_df)
        return self._register(
            name or model_name(self.problem, params),
            model,
            model.predict(test_df),
            fold,
        )

    def candidates_on_holdout(
        self, param_sets: Sequence[TreeParams]
    ) -> list[StoredModel]:
        """Like ``on_holdout``, but for several families that share feature assembly, binning and training passes.

        Runs are recorded in the order given, so the last candidate wins when scores are tied.
        """
        examples = self._examples(self.prepared.rows(), "split")
        is_test = F.col("split") == "test"
        fitted = fit_models_jointly(
            examples, self.signature, param_sets, [SplitView(~is_test, is_test)]
        )
        return [
            self._register(
                model_name(self.problem, model.params),
                model,
                model.predict(examples.where(is_test)),
                None,
            )
            for [model] in fitted
        ]

    def on_all_rows(self, params: TreeParams, *tags: str) -> StoredModel:
        """Fit on the full dataset. No rows are held out, so the model has no validation score."""
        model = fit_trees(self._examples(self.prepared.rows()), self.signature, params)
        name = model_name(self.problem, params, "all_rows", *tags)
        return self.registry.register(self.problem, name, model, score=None)

    def on_folds(
        self, param_sets: Sequence[TreeParams], folds: int = N_FOLDS
    ) -> dict[tuple[str, int], StoredModel]:
        """Fit one model per family and fold of a dataset with assigned folds, and score it on its held-out fold.

        All models share the same training passes. Boosted models use a common number of rounds: the one that is
        best across all folds on the held-out examples that have no duplicate in the training data.
        """
        examples = self._examples(self.prepared.rows(), "fold")
        fitted = fit_models_jointly(
            examples,
            self.signature,
            param_sets,
            build_fold_views(range(folds), only_unseen=True),
        )
        models = {
            (model.params.family, fold): model
            for fold_models in fitted
            for fold, model in enumerate(fold_models)
        }
        oof_by_family = {
            fold_models[0].params.family: _predict_out_of_fold(
                examples, dict(enumerate(fold_models)), self.signature
            )
            for fold_models in fitted
        }

        def register_fold_model(key: tuple[str, int]) -> StoredModel:
            model, fold = models[key], key[1]
            predictions = oof_by_family[model.params.family].where(
                F.col("fold") == fold
            )
            return self._register(
                model_name(self.problem, model.params, f"fold{fold}"),
                model,
                predictions,
                fold,
            )

        return dict(
            zip(
                models,
                map_concurrently(self.registry.spark, register_fold_model, models),
            )
        )

    def tuned_on_holdout(
        self, search: SearchConfig, name: str | None = None, fold: int | None = None
    ) -> TuningResult:
        """Tune on the test set, train the best configuration until early stopping, and register that model."""
        name = name or model_name(self.problem, search.base, "tuned")
        examples = self._examples(self.prepared.rows(fold), "split")
        is_test = F.col("split") == "test"
        trials, best_trial, model = tune_on_holdout(
            examples, is_test, self.signature, search
        )
        self._record(name, trials, self.signature.metric)
        stored = self._register(
            name, model, model.predict(examples.where(is_test)), fold
        )
        return TuningResult(
            stored,
            trials,
            best_trial,
            {"train": 0, "test": 0} | count_rows_per_class(examples, "split"),
        )

    def tuned_on_folds(
        self, search: SearchConfig, name: str | None = None, folds: int = N_FOLDS
    ) -> TuningResult:
        """Cross-validate on all rows that are not pseudo-labelled, then refit the best configuration on all data.

        The refitted model has seen every row, so its score comes from the out-of-fold predictions. These are
        saved with the model as the ``out_of_fold`` table.
        """
        name = name or model_name(self.problem, search.base, "cv")
        df = self.prepared.rows()
        keys = self.prepared.keys
        if "fold" not in df.columns:
            df = assign_folds(df, self.problem, keys, folds, VALIDATION_SEED)
        examples = self._examples(df, "fold", *keys)
        fold_sizes = count_rows_per_class(examples, "fold")
        validation_folds = [fold for fold in fold_sizes if fold != TRAIN_ONLY_FOLD]
        trials, best_trial, refitted = tune_on_folds(
            examples, validation_folds, self.signature, search
        )
        self._record(
            name, trials, "log_loss" if self.problem.is_classification else "rmse"
        )
        out_of_fold = _predict_out_of_fold(
            examples, best_trial.fold_models, self.signature
        )
        stored = self._register(name, refitted, out_of_fold, "out_of_fold")
        stored.table("out_of_fold").replace(out_of_fold)
        return TuningResult(stored, trials, best_trial, fold_sizes)


def write_reports(stored: StoredModel, predictions: DataFrame) -> None:
    """Save a model's split and gain feature importances and, for a classifier, its confusion matrix."""
    reports = {"importances": stored.importances}
    if stored.signature.classes is not None:
        outcomes = predictions.select(
            F.col(stored.signature.target).alias("actual"), "predicted"
        )
        reports["confusion_matrix"] = lambda: confusion_matrix(outcomes)
    map_concurrently(
        predictions.sparkSession,
        lambda name: stored.table(name).replace(reports[name]()),
        reports,
    )
