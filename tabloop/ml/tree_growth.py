"""Training state for tree models: plan each pass over the data and grow the trees from its results.

Trees grow best-first (leaf-wise). Each pass finds the best split of every leaf that could still end up in the
tree, so a tree needs one pass per level rather than one per leaf. All trees of a forest grow concurrently.
Boosting is pipelined: each pass starts a new round and finishes the oldest. Splits are therefore chosen while a
few earlier trees are still growing, but a tree's leaf values come from its last pass and account for all
preceding trees.
"""

import heapq
import logging
import math
from collections.abc import Callable, Sequence
from statistics import fmean

import numpy as np

from tabloop.ml.ensemble import Binning, Ensemble, Split, Tree
from tabloop.ml.split_search import EPSILON
from tabloop.ml.tree_params import FOREST, TreeParams
from tabloop.ml.tree_pass import TrainingPass, HistogramRequest

log = logging.getLogger(__name__)

# A model's histogram requests are batched into passes of roughly this many histogram values.
MAX_VALUES_PER_PASS = 1_000_000


class GrowingTree:
    """A tree under construction. The root is node 1, and the children of node n are 2n and 2n + 1."""

    def __init__(
        self, tree_index: int, output: int | None, n_features: int, params: TreeParams
    ):
        self.number = tree_index
        self.output = output
        self.params = params
        self.splits: list[tuple] = []
        self.fresh = [0]
        self._nodes = [1]
        self._candidates = {}
        self._random = np.random.default_rng([params.seed, tree_index, output or 0])
        self._lots = self._random.random((1, n_features))

    def probe(self, sample_id: int) -> HistogramRequest:
        shape = len(self.fresh), self._lots.shape[1]
        random_keys = (
            self._random.random(shape) if self.params.family == FOREST else self._lots
        )
        features = np.sort(
            random_keys.argsort()[:, : math.ceil(self.params.colsample * shape[1])]
        )
        return HistogramRequest(
            sample_id,
            self.output,
            self.splits,
            self.fresh,
            np.resize(features, (shape[0], features.shape[1])),
        )

    def learn(self, candidates: list[tuple | None]) -> bool:
        """Record the best split of each ``fresh`` leaf and rebuild the tree. Return whether it is unchanged."""
        self._candidates |= zip((self._nodes[leaf] for leaf in self.fresh), candidates)
        previous_splits, self.fresh = self.splits, []
        if any(candidates):
            self._choose()
        return self.splits == previous_splits

    def _choose(self) -> None:
        """Rebuild the tree best-first from the known split candidates, adding unevaluated leaves to ``fresh``."""
        self.splits, self._nodes, split_heap, new_leaves = [], [1], [], [0]
        while len(self._nodes) < (self.params.max_leaves or math.inf):
            for leaf in new_leaves:
                if (node := self._nodes[leaf]).bit_length() > (
                    self.params.max_depth or math.inf
                ):
                    continue
                if node not in self._candidates:
                    self.fresh.append(leaf)
                elif self._candidates[node]:
                    heapq.heappush(split_heap, (-self._candidates[node][0], node, leaf))
            if not split_heap:
                break
            _, node, leaf = heapq.heappop(split_heap)
            self.splits.append((leaf, *self._candidates[node][1:]))
            new_leaves, self._nodes[leaf] = [leaf, len(self._nodes)], 2 * node
            self._nodes.append(2 * node + 1)


class ModelTrainingState:
    """The training state of one model. For regression, ``class_counts`` is empty and ``mean`` is the base score.

    ``curve`` holds the validation log-loss or RMSE after each round. A forest has a single entry, added once all
    its trees are complete.
    """

    def __init__(
        self,
        binning: Binning,
        class_counts: np.ndarray,
        mean: float,
        params: TreeParams,
    ):
        self.params, self.curve = params, []
        class_weights = np.ones(len(class_counts))
        if params.balanced and class_counts.any():
            class_weights = (
                class_counts.sum()
                / np.count_nonzero(class_counts)
                / np.maximum(class_counts, 1)
            )
        self._masses = np.maximum(class_counts * class_weights, 0.5)
        base_scores = (
            np.diff(np.log(self._masses))
            if len(class_weights) == 2
            else np.log(self._masses)
        ).tolist() or [mean]
        if params.family == FOREST:
            base_scores = [0.0] * max(len(class_weights), 1)
        self.model = Ensemble(
            binning, len(class_weights), base_scores, [], params.family == FOREST
        )
        self._pass = TrainingPass(
            [], binning.widths, binning.categories, class_weights, mean, 0, params
        )
        self._rounds: list[list[GrowingTree]] = []
        self._probed: list[GrowingTree] = []
        self._n_finished = 0

    @property
    def max_rounds(self) -> int:
        return 1 if self.model.is_forest else self.params.n_trees

    def _start_round(self) -> None:
        params = self.params
        round_index = self._n_finished + len(self._rounds)
        if round_index < self.max_rounds and len(self._rounds) < (
            params.rounds_at_once or math.inf
        ):
            tree_keys = (
                (round_index, output) for output in range(len(self.model.base))
            )
            if self.model.is_forest:
                tree_keys = ((tree_index, None) for tree_index in range(params.n_trees))
            self._rounds.append(
                [GrowingTree(*key, len(self._pass.widths), params) for key in tree_keys]
            )

    def plan(self) -> list[TrainingPass]:
        """Plan the next pass over the data. Always return at least one ``TrainingPass``, to measure the loss."""
        self._start_round()
        is_forest = self.model.is_forest
        self._probed = [
            tree
            for position, round_trees in enumerate(self._rounds)
            for tree in round_trees
            if tree.fresh or not position
        ]
        batches, batch_size = [[]], 0
        for tree in self._probed:
            if batch_size > MAX_VALUES_PER_PASS:
                batches, batch_size = [*batches, []], 0
            batches[-1].append(
                tree.probe(tree.number if is_forest else self._n_finished)
            )
            batch_size += self.histogram_size(batches[-1][-1])
        return [
            self._pass._replace(
                probes=requests, n_averaged=is_forest * len(self.model.trees)
            )
            for requests in batches
        ]

    def histogram_size(self, request: HistogramRequest) -> int:
        return int(self._pass.widths[request.features].sum()) * (
            len(self.model.base) + 1 if self.model.is_forest else 2
        )

    def advance(self, results: list[tuple]) -> None:
        """Apply each planned pass's ``TrainingPass.finish`` result. Finalize the oldest round if it is unchanged."""
        if len(self.curve) < self._n_finished:
            loss = results[0][0]
            self.curve.append(loss if self.model.n_classes else math.sqrt(loss))
        totals = [
            tree_totals
            for _, batch_totals, _ in results
            for tree_totals in batch_totals
        ]
        candidates = (
            candidate
            for *_, batch_candidates in results
            for candidate in batch_candidates
        )
        unchanged = [
            tree.learn([next(candidates) for _ in tree.fresh]) for tree in self._probed
        ]
        if self._rounds and all(unchanged[: len(self._rounds[0])]):
            self.model.trees.extend(map(self._tree, self._rounds.pop(0), totals))
            self._n_finished += 1

    def _tree(self, tree: GrowingTree, totals: np.ndarray) -> Tree:
        neg_gradients, (weights, n_rows, _), params = (
            totals[:-3],
            totals[-3:],
            self.params,
        )
        if not self.model.is_forest:
            # Zero out a tree with no splits, or tiny loss improvements would keep early stopping from triggering.
            skip_update = not tree.splits and params.patience is not None
            values = (
                (not skip_update)
                * params.learning_rate
                * neg_gradients[0]
                / np.maximum(weights + params.l2_penalty, EPSILON)
            )
        elif self.model.n_classes:
            weighted_counts = np.where(
                weights > 0, neg_gradients, self._masses[:, None]
            )
            values = weighted_counts / weighted_counts.sum(axis=0)
        else:
            values = self._pass.mean + neg_gradients / np.maximum(weights, EPSILON)
        return Tree(
            tree.output,
            list(map(Split._make, tree.splits)),
            values.tolist(),
            tuple(map(int, n_rows)),
        )


class TrainingGroup:
    """Models with the same parameters, such as fold models, that share early stopping on their mean ``losses``."""

    def __init__(self, states: Sequence[ModelTrainingState]):
        self.growths = states
        self.params = states[0].params
        self.losses: list[float] = []
        self.best_round = 0

    @property
    def has_stalled(self) -> bool:
        return (
            bool(self.params.patience)
            and len(self.losses) - self.best_round >= self.params.patience
        )

    @property
    def is_done(self) -> bool:
        return self.has_stalled or len(self.losses) == self.growths[0].max_rounds

    def update(self) -> None:
        """Record the mean loss of each round that all models have finished.

        The best round is the earliest with the lowest loss, or the latest round if ``patience`` is not set.
        """
        while not self.is_done and all(
            len(state.curve) > len(self.losses) for state in self.growths
        ):
            self.losses.append(
                fmean(state.curve[len(self.losses)] for state in self.growths)
            )
            if (
                not (self.best_round and self.params.patience)
                or self.losses[-1] < self.losses[self.best_round - 1]
            ):
                self.best_round = len(self.losses)
            if (
                self.is_done
                and self.params.patience
                and self.params.family != FOREST
                and not self.has_stalled
            ):
                log.warning(
                    "boosting reached its ceiling of %d rounds before the loss stalled",
                    len(self.losses),
                )

    def fits(self, n_rounds: int | None = None) -> list[tuple[Ensemble, list[float]]]:
        """Return each model truncated to ``n_rounds`` (by default the best round), with its loss curve."""
        rounds_to_keep = (
            self.params.n_trees
            if self.params.family == FOREST
            else n_rounds or self.best_round
        )
        return [
            (state.model.first_rounds(rounds_to_keep), state.curve[: len(self.losses)])
            for state in self.growths
        ]


def grow(
    groups: Sequence[TrainingGroup],
    run_passes: Callable[
        [dict[ModelTrainingState, list[TrainingPass]]],
        dict[ModelTrainingState, list[tuple]],
    ],
    max_rounds: float = math.inf,
    along: Sequence[TrainingGroup] = (),
) -> None:
    """Train ``groups`` in shared passes, executed by ``run_passes``, until each is done or reaches ``max_rounds``.

    Groups in ``along`` are trained in the same passes but never trigger an additional pass.
    """
    while active_groups := [
        group
        for group in groups
        if not group.is_done and len(group.losses) < max_rounds
    ]:
        active_groups += along
        states = [state for group in active_groups for state in group.growths]
        for state, results in run_passes(
            {s: s.plan() for s in states if len(s.curve) < s.max_rounds}
        ).items():
            state.advance(results)
        for group in active_groups:
            group.update()
