"""Boosted trees and random forests for binary classification, multiclass classification and regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import index_in, item_at
from tabloop.functions.probabilities import argmax_index, label_probability
from tabloop.ml.binned_table import BinnedTable, SplitView
from tabloop.ml.ensemble import Ensemble
from tabloop.ml.signature import LABEL_COLUMN, FEATURES_COLUMN, ModelSignature
from tabloop.ml.tree_growth import TrainingGroup
from tabloop.ml.tree_params import FOREST, TreeParams
from tabloop.ml.tree_stack import Predictor
from tabloop.operators import metrics
from tabloop.operators.arrow import matrix_to_lists, lists_to_matrix
from tabloop.operators.frames import union_with_tag
from tabloop.operators.sampling import count_rows_per_class
from tabloop.sources.files import Location

STOPPING_ONE_IN = 5


def balanced_class_weight(train: DataFrame, label: str) -> Column:
    """Return row weights that give every class in ``train`` the same total weight: ``n / (classes * n_class)``."""
    class_counts = count_rows_per_class(train, label)
    weights = [
        sum(class_counts.values()) / (len(class_counts) * count)
        for count in class_counts.values()
    ]
    return item_at(index_in(F.col(label), list(class_counts)), weights)


@dataclass(frozen=True)
class FittedTrees:
    """A fitted ensemble and its learning ``curve``, the validation loss of every boosting round that was run."""

    ensemble: Ensemble
    curve: list[float]

    def save(self, folder: Location) -> None:
        (folder / "trees.json").write_json(
            {"ensemble": self.ensemble.to_json(), "curve": self.curve}
        )

    @classmethod
    def load(cls, folder: Location) -> Self:
        document = (folder / "trees.json").read_json()
        return cls(Ensemble.from_json(document["ensemble"]), document["curve"])


def _mean_outputs(ensembles: list[Ensemble]) -> Column:
    """Return an array column of the models' mean class probabilities, or their single mean regression output."""
    predictors = list(map(Predictor.of, ensembles))
    n_features = len(ensembles[0].binning.edges)

    @F.arrow_udf("array<double>")
    def predict_udf(vectors: pa.Array) -> pa.Array:
        matrix = np.asfortranarray(lists_to_matrix(vectors, n_features))
        return matrix_to_lists(
            sum(predictor.predict(matrix) for predictor in predictors) / len(predictors)
        )

    return predict_udf(FEATURES_COLUMN)


def _with_predictions(
    examples: DataFrame, outputs: Column, signature: ModelSignature
) -> DataFrame:
    if signature.classes is None:
        return examples.withColumn("predicted", F.get(outputs, 0))
    predictions = examples.withColumn("probs", outputs)
    predictions = predictions.withColumn(
        "predicted", item_at(argmax_index(F.col("probs")), signature.classes)
    )
    if signature.is_binary:
        return predictions.withColumn(
            "score", label_probability(F.col("probs"), F.lit(1), signature.classes)
        )
    return predictions


@dataclass(frozen=True)
class TreeModel:
    """Fitted trees with their model signature and hyperparameters."""

    signature: ModelSignature
    params: TreeParams
    trees: FittedTrees

    @property
    def n_trees(self) -> int:
        """The best boosting round, or the number of trees in the forest."""
        return self.trees.ensemble.n_rounds

    def score(self, rows: DataFrame, encoded: bool = False) -> DataFrame:
        """Add ``predicted``, plus ``probs`` for classifiers and ``score``, P(1), for 0/1 labels."""
        return self.predict(self.signature.with_vector(rows, encoded)).drop(
            FEATURES_COLUMN
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Like ``score``, but for rows whose feature vector is already assembled."""
        return _with_predictions(
            examples, _mean_outputs([self.trees.ensemble]), self.signature
        )


def vote(models: Sequence[TreeModel], examples: DataFrame) -> DataFrame:
    """Classify by soft voting, using the unweighted mean probabilities of models that share a signature."""
    signature = models[0].signature
    if any(model.signature != signature for model in models):
        raise ValueError(
            "models can only vote together if they have the same inputs, dictionaries and classes"
        )
    return _with_predictions(
        examples, _mean_outputs([model.trees.ensemble for model in models]), signature
    )


def predict_by_fold(
    models: dict[int, TreeModel], examples: DataFrame, signature: ModelSignature
) -> DataFrame:
    """Score each example with the model for its ``fold`` in a single pass, dropping folds that have no model."""
    predictors = {
        fold: Predictor.of(model.trees.ensemble) for fold, model in models.items()
    }
    n_features, _, n_classes = signature.shape

    @F.arrow_udf("array<double>")
    def predict_udf(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(vectors, n_features)
        predictions = np.zeros((len(vectors), max(n_classes, 1)))
        for fold in folds.unique().to_pylist():
            fold_mask = folds.to_numpy() == fold
            predictions[fold_mask] = predictors[fold].predict(
                np.asfortranarray(matrix[fold_mask])
            )
        return matrix_to_lists(predictions)

    return _with_predictions(
        examples.where(F.col("fold").isin(list(models))),
        predict_udf(FEATURES_COLUMN, "fold"),
        signature,
    )


def build_tree_models(
    cohort: TrainingGroup, signature: ModelSignature, n_rounds: int | None = None
) -> list[TreeModel]:
    return [
        TreeModel(signature, cohort.params, FittedTrees(*fit))
        for fit in cohort.fits(n_rounds)
    ]


def build_fold_views(
    folds: Sequence[int], only_unseen: bool = False
) -> list[SplitView]:
    """Return one view per ``fold`` value that validates on that fold and trains on all other examples."""
    return [
        SplitView(F.col("fold") != fold, F.col("fold") == fold, only_unseen)
        for fold in folds
    ]


def fit_models_jointly(
    examples: DataFrame,
    signature: ModelSignature,
    param_sets: Sequence[TreeParams],
    views: Sequence[SplitView],
) -> list[list[TreeModel]]:
    """Fit one model per parameter set and view of ``ModelSignature.examples``, sharing passes over the data.

    All boosted models of a parameter set are truncated at the round with the lowest mean validation loss.
    """
    n_boosted = max(sum(params.family != FOREST for params in param_sets), 1)
    with BinnedTable(
        examples, signature.shape, views, param_sets[0].max_bins, n_boosted
    ) as table:
        groups = [table.cohort(params, range(len(views))) for params in param_sets]
        table.grow(groups)
    return [build_tree_models(group, signature) for group in groups]


def is_early_stopping_holdout(seed: int) -> Column:
    """Flag the fifth of the feature vectors held out for early stopping when no validation set is given."""
    return F.pmod(F.xxhash64(F.lit(seed), FEATURES_COLUMN), F.lit(STOPPING_ONE_IN)) == 0


def fit_trees(
    examples: DataFrame,
    signature: ModelSignature,
    params: TreeParams,
    stop_on: DataFrame | None = None,
) -> TreeModel:
    """Fit on ``ModelSignature.examples``, using the loss on ``stop_on`` only to choose the number of boosting rounds.

    Without ``stop_on``, the number is chosen by a second model, trained alongside with a fifth of the feature
    vectors held out.
    """
    views = [SplitView(F.lit(True), F.lit(False))]
    if params.family != FOREST and stop_on is not None:
        examples = union_with_tag(
            {
                False: examples.select(FEATURES_COLUMN, LABEL_COLUMN),
                True: stop_on.select(FEATURES_COLUMN, LABEL_COLUMN),
            },
            "stops",
        )
        views = [SplitView(~F.col("stops"), F.col("stops"))]
    elif params.family != FOREST and params.patience is not None:
        views.append(
            SplitView(
                ~is_early_stopping_holdout(params.seed),
                is_early_stopping_holdout(params.seed),
            )
        )
    return fit_models_jointly(examples, signature, [params], views)[0][0]


def validation_score(scored: DataFrame, signature: ModelSignature) -> float | None:
    """Return ROC AUC for 0/1 labels, accuracy for other class labels, or RMSE for regression."""
    actual = F.col(signature.target)
    if signature.is_binary:
        return metrics.roc_auc(scored, actual == 1, F.col("score")).collect()[0].auc
    metric_fn = metrics.rmse if signature.classes is None else metrics.accuracy
    return scored.select(metric_fn(actual, F.col("predicted"))).collect()[0][0]
