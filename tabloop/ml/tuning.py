"""Seeded random search over tree hyperparameters with successive halving (Jamieson and Talwalkar, 2016).

All trials train on one binned table and share passes over it, so extra trials add no Spark jobs. After a few
rounds the worse half is pruned and the round budget doubles for the rest, repeating until one trial remains.
That trial trains until it stops improving.
"""

import math
import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.ml.binned_table import BinnedTable, SplitView
from tabloop.ml.signature import ModelSignature
from tabloop.ml.tree_growth import TrainingGroup
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.trees import (
    TreeModel,
    build_fold_views,
    build_tree_models,
    validation_score,
)
from tabloop.operators.frames import checkpoint
from tabloop.session import map_concurrently

BUDGET_SECONDS = 20.0
MIN_TRIALS = 2


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter's sampling range. Integer bounds yield integers unless ``log``; equal bounds fix the value."""

    low: float
    high: float
    log: bool = False

    def draw(self, rng: random.Random) -> float:
        if self.log:
            return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
        if isinstance(self.low, int) and isinstance(self.high, int):
            return rng.randint(self.low, self.high)
        return rng.uniform(self.low, self.high)


SEARCH_SPACE = {
    "max_depth": ParamRange(8, 15),
    "max_leaves": ParamRange(10, 40),
    "subsample": ParamRange(0.6, 0.9),
    "colsample": ParamRange(0.6, 0.9),
}


@dataclass(frozen=True)
class Trial:
    """A parameter set trained for ``n_rounds``. ``params.n_trees`` is the best tree count within those rounds."""

    number: int
    params: TreeParams
    score: float | None
    n_rounds: int
    fold_models: dict[int, TreeModel] | None = None
    fold_scores: dict[int, float] | None = None


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Trials start in batches of ``at_once`` until the time budget expires; a zero budget runs two.

    Trials are first compared after ``first_rounds`` rounds. Later trials compete with earlier ones at every rung.
    """

    base: TreeParams
    space: dict[str, ParamRange]
    budget_seconds: float = BUDGET_SECONDS
    at_once: int = 8
    first_rounds: int = 4

    @property
    def n_trials(self) -> int:
        """The number of trials started per batch."""
        return max(self.at_once * (self.budget_seconds > 0), MIN_TRIALS)

    def params(self, trial_number: int) -> TreeParams:
        rng = random.Random(f"{self.base.seed}:{trial_number}")
        return replace(
            self.base, **{name: bounds.draw(rng) for name, bounds in self.space.items()}
        )

    def _survivor(
        self, table: BinnedTable, groups: list[TrainingGroup]
    ) -> TrainingGroup:
        n_rounds = self.first_rounds
        while len(groups) > 1:
            table.grow(groups, n_rounds)
            groups = sorted(groups, key=lambda group: min(group.losses[:n_rounds]))[
                : math.ceil(len(groups) / 2)
            ]
            n_rounds *= 2
        return groups[0]

    def run(
        self,
        table: BinnedTable,
        view_indices: Sequence[int],
        finish_training: Callable[[TrainingGroup], None],
    ) -> list[TrainingGroup]:
        """Run the search on the given views and return one training group per trial.

        ``finish_training`` must train the survivor of each successive halving run to completion.
        """
        deadline, groups = time.monotonic() + self.budget_seconds, []
        while not groups or time.monotonic() < deadline:
            groups += [
                table.cohort(self.params(len(groups) + i), view_indices)
                for i in range(self.n_trials)
            ]
            finish_training(self._survivor(table, groups))
        return groups


def select_best_trial(trials: Sequence[Trial], higher_is_better: bool) -> Trial:
    """Return the best-scoring trial, taking the first in case of a tie."""
    sign = -1 if higher_is_better else 1
    return min(
        trials,
        key=lambda trial: math.inf if trial.score is None else sign * trial.score,
    )


def tune_on_holdout(
    examples: DataFrame,
    is_held_out: Column,
    signature: ModelSignature,
    search: SearchConfig,
) -> tuple[list[Trial], Trial, TreeModel]:
    """Tune on a holdout set and return all trials, the best trial and its fully trained model.

    Trials are pruned by loss but scored by the signature's metric on the holdout set. If the metric favours a
    pruned trial, that trial is also trained to completion. The holdout set is checkpointed separately, so scoring
    a trial does not scan the training examples.
    """
    validation_df = checkpoint(examples.where(is_held_out))

    def evaluate_trial(trial_number: int) -> Trial:
        [model] = build_tree_models(groups[trial_number], signature)
        score = validation_score(model.predict(validation_df), signature)
        return Trial(
            trial_number,
            replace(model.params, n_trees=model.n_trees),
            score,
            len(groups[trial_number].losses),
        )

    views = [SplitView(~is_held_out, is_held_out)]
    with BinnedTable(
        examples, signature.shape, views, search.base.max_bins, search.n_trials
    ) as table:
        groups = search.run(table, [0], lambda survivor: table.grow([survivor]))
        trials = map_concurrently(
            examples.sparkSession, evaluate_trial, range(len(groups))
        )
        while not groups[
            (
                best_trial := select_best_trial(trials, signature.classes is not None)
            ).number
        ].is_done:
            table.grow([groups[best_trial.number]])
            trials[best_trial.number] = evaluate_trial(best_trial.number)
    return (
        trials,
        best_trial,
        build_tree_models(groups[best_trial.number], signature)[0],
    )


def tune_on_folds(
    examples: DataFrame,
    folds: Sequence[int],
    signature: ModelSignature,
    search: SearchConfig,
) -> tuple[list[Trial], Trial, TreeModel]:
    """Tune by cross-validation and return all trials, the best trial and its model refit on all examples.

    Each trial is scored by its mean log-loss or RMSE across folds, at the round where that mean is lowest.
    Examples outside ``folds`` are always used for training. The refit shares its passes over the data with the
    surviving trial's fold models.
    """

    def evaluate_trial(trial_number: int) -> Trial:
        group = groups[trial_number]
        fold_models = dict(zip(folds, build_tree_models(group, signature)))
        fold_scores = {
            fold: model.trees.curve[group.best_round - 1]
            for fold, model in fold_models.items()
        }
        params = replace(group.params, n_trees=fold_models[folds[0]].n_trees)
        return Trial(
            trial_number,
            params,
            fmean(fold_scores.values()),
            len(group.losses),
            fold_models,
            fold_scores,
        )

    views = [*build_fold_views(folds), SplitView(F.lit(True), F.lit(False))]
    with BinnedTable(
        examples, signature.shape, views, search.base.max_bins, search.n_trials
    ) as table:
        get_refit_group = cache(
            lambda group: table.cohort(
                replace(group.params, patience=None), [len(folds)]
            )
        )
        groups = search.run(
            table,
            range(len(folds)),
            lambda survivor: table.grow([survivor], along=[get_refit_group(survivor)]),
        )
        best_group = min(groups, key=lambda group: group.losses[group.best_round - 1])
        table.grow([best_group], along=[get_refit_group(best_group)])
        table.grow([get_refit_group(best_group)], best_group.best_round)
    trials = list(map(evaluate_trial, range(len(groups))))
    best_trial, [refit_model] = trials[groups.index(best_group)], build_tree_models(
        get_refit_group(best_group), signature, best_group.best_round
    )
    return (
        trials,
        best_trial,
        replace(refit_model, params=replace(best_trial.params, patience=None)),
    )
