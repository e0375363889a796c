"""Training examples that are binned once and used to train any number of tree models in shared passes.

MLlib's boosting supports only two classes and has no leaf limit or early-stopping patience, its forests depend on
the partitioning, and each of its models scans the data separately. Here, examples are deduplicated with their
counts and stored once, in blocks. A *view* selects a model's training and validation examples, so folds and trials
need no copies. Each view has its own bins, computed from its training rows only; a block stores a column once for
all views that bin it identically.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache, partial
from itertools import accumulate, groupby
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.ml import summaries
from tabloop.ml.block_table import (
    BLOCK_SCHEMA,
    Batches,
    BlockTable,
    SerialisedFunction,
    block_row,
    choose_task_count,
)
from tabloop.ml.ensemble import Binning, DatasetSpec
from tabloop.ml.signature import LABEL_COLUMN, FEATURES_COLUMN
from tabloop.ml.summaries import TARGET_BANDS, Grid
from tabloop.ml.tree_growth import TrainingGroup, ModelTrainingState, grow
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.tree_pass import BinnedBlock, TrainingPass, Tally, order_for_runs
from tabloop.ml.tree_stack import add_stack_margins, stacked
from tabloop.operators.arrow import lists_to_matrix, iter_sorted_groups

BLOCK_ROWS = 32_768
# After binning, a task's blocks are merged as long as their row and margin counts stay within these limits.
MERGED_ROWS, MERGED_MARGINS = 100_000, 2_000_000
# Tasks apply the newest trees on the fly. The stored margins are rewritten after this many rounds.
ROUNDS_PER_REWRITE = 24
# They are rewritten sooner once applying the trees has cost as much as a rewrite, measured in splits applied to one block.
REWRITE_COST_PER_TASK = 40_000
REWRITE_COST_PER_BLOCK = 1_000
REWRITE_COST_PER_MARGIN = 150
# Approximate upper limit on the number of histogram values held by one task.
VALUES_PER_TASK = 16_000_000
# With fewer passes per group than this, the load would be too skewed to keep all cores busy.
MIN_PASSES_PER_MODEL_GROUP = 3


class SplitView(NamedTuple):
    """Predicates that select the training (``trains``) and validation (``validates``) examples.

    With ``only_unseen``, examples that have a duplicate in the training set are excluded from validation to
    prevent leakage.
    """

    trains: Column
    validates: Column
    only_unseen: bool = False


class _Totals(NamedTuple):
    n_train: int
    class_sizes: list[int]
    mean: float
    deviation: float


class _TrainingState(NamedTuple):
    """A model's ``newest`` trees, which are not yet included in the margins stored under its ``number``."""

    number: int
    view: int
    base: list[float]
    newest: list[tuple]

    def margins(self) -> Callable[[dict[int, np.ndarray], BinnedBlock], np.ndarray]:
        """Return a function that computes the model's current margins from a block's stored margins."""
        stacks = stacked(self.newest)

        def compute_margins(
            stored: dict[int, np.ndarray], block: BinnedBlock
        ) -> np.ndarray:
            initial = (
                stored[self.number]
                if self.number in stored
                else np.outer(self.base, np.ones(len(block.labels)))
            )
            return add_stack_margins(initial, stacks, block.bins)

        return compute_margins


def _totals(
    flagged: DataFrame, n_views: int, n_classes: int
) -> tuple[int, list[_Totals]]:
    view_labels = flagged.selectExpr(LABEL_COLUMN, "posexplode(sides) as (view, side)")
    view_labels = view_labels.selectExpr(
        "view", f"if(side.trains, {LABEL_COLUMN}, null) as label"
    )
    class_counts = f"array({', '.join(f'count_if(label = {index})' for index in range(n_classes))})"
    moments = (f"nvl({name}(label), 0)" for name in ("avg", "stddev_pop"))
    stats = view_labels.groupBy("view").agg(
        *map(F.expr, ["count(*)", "count(label)", class_counts, *moments])
    )
    n_rows = 0
    totals = [_Totals(0, [0] * n_classes, 0.0, 0.0)] * n_views
    for view, n_rows, *counts, mean, stddev in stats.collect():
        # Round for reproducibility: the last digits of a floating-point sum depend on row order.
        totals[view] = _Totals(*counts, float(f"{mean:.10g}"), float(f"{stddev:.6g}"))
    return n_rows, totals


def _split_counts_sql(view_index: int, view: SplitView) -> str:
    train_count, valid_count = (
        f"count_if(sides[{view_index}].{field})" for field in ("trains", "validates")
    )
    return (
        f"{train_count}, if({view.only_unseen} and {train_count} > 0, 0, {valid_count})"
    )


def _build_raw_blocks(batches: Batches, width: int, n_views: int) -> Batches:
    for rows in iter_sorted_groups(batches, ["block"]):
        counts = lists_to_matrix(rows["copies"], 2 * n_views).T.reshape(n_views, 2, -1)
        counts = np.ascontiguousarray(counts, np.min_scalar_type(counts.max()))
        columns = (
            lists_to_matrix(rows[FEATURES_COLUMN], width).T.copy(),
            rows[LABEL_COLUMN].to_numpy(),
            rows["ticket"].to_numpy(),
        )
        yield block_row((rows["block"][0].as_py(), *columns, counts))


def _summarise_block(
    block: tuple, keys: list[tuple], band_edges: list[np.ndarray], n_classes: int
) -> Iterator[tuple]:
    """Yield a raw block's summary for each (view, feature, grid) key. Adjacent keys of one feature share a sort."""
    _, columns, labels, _, counts = block
    get_target_levels = cache(
        lambda view: (
            labels.astype(int) if n_classes else band_edges[view].searchsorted(labels)
        )
    )
    for feature, feature_keys in groupby(keys, lambda key: key[1]):
        order = summaries.ascending(columns[feature])
        for view, _, grid in feature_keys:
            target_args = (
                get_target_levels(view),
                counts[view, 0],
                n_classes or len(TARGET_BANDS) + 1,
            )
            yield tuple(
                summaries.summarise_rows(
                    order[counts[view, 0][order] > 0],
                    columns[feature],
                    *target_args,
                    grid,
                )
            )


def _merge_blocks(blocks: list[tuple]) -> tuple:
    block_ids, *columns = zip(*blocks)
    bins, labels, row_hashes, counts = (
        np.concatenate(arrays, axis=-1) for arrays in columns
    )
    order, extents = order_for_runs(bins)
    positions = np.split(
        order.argsort().astype(np.int32),
        np.cumsum([len(block_labels) for block_labels in columns[1]]),
    )
    reordered = (
        array.take(order, axis=-1) for array in (bins, labels, row_hashes, counts)
    )
    return list(zip(block_ids, positions)), extents, *reordered, {}


def _bin_blocks(raw: Iterator[tuple], fine: Binning, max_rows: int) -> Iterator[tuple]:
    buffer, n_rows = [], 0
    for block_id, columns, labels, *rest in raw:
        if buffer and n_rows + len(labels) > max_rows:
            yield _merge_blocks(buffer)
            buffer, n_rows = [], 0
        buffer.append((block_id, fine.apply(columns.T), labels, *rest))
        n_rows += len(labels)
    if buffer:
        yield _merge_blocks(buffer)


def _deduplicate_bin_mappings(
    view_mappings: list[list[np.ndarray]],
) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """Return the distinct (feature, fine-to-view bin mapping) pairs, and each view's index into them per feature."""
    mappings = []
    index_by_key = {}
    indices = np.zeros((len(view_mappings), len(view_mappings[0])), int)
    for view, feature in np.ndindex(indices.shape):
        indices[view, feature] = index_by_key.setdefault(
            (feature, *view_mappings[view][feature].tolist()), len(mappings)
        )
        if len(index_by_key) > len(mappings):
            mappings.append((feature, view_mappings[view][feature]))
    return mappings, indices


def _apply_bin_mappings(block: tuple, mappings: list[tuple[int, np.ndarray]]) -> tuple:
    source_blocks, extents, fine_bins, *rest = block
    return (
        source_blocks,
        extents,
        np.array(
            [
                mapping.take(fine_bins[feature], mode="clip")
                for feature, mapping in mappings
            ]
        ),
        *rest,
    )


def _select_view_block(stored: tuple, picks: np.ndarray, view: int) -> BinnedBlock:
    """Return a stored block with the binned columns and example counts of one view."""
    source_blocks, extents, columns, labels, row_hashes, counts, _ = stored
    bins = columns[picks[view]] if len(picks) > 1 else columns
    return BinnedBlock(
        source_blocks[0][0],
        bins,
        labels,
        row_hashes,
        *counts[view].astype(np.int64),
        source_blocks,
        extents,
    )


def _measure(
    passes: list[tuple],
    progress: list[tuple],
    picks: np.ndarray,
    blocks: Iterator[tuple],
    team: Sequence[int],
) -> Iterator[tuple]:
    """Compute the partial sums over a task's blocks for the passes indexed by ``team``."""
    accumulators = {key: Tally(TrainingPass.of(passes[key])) for key in team}
    keys_by_model = groupby(team, lambda key: _TrainingState(*progress[key]))
    models = [
        (model.view, model.margins(), list(keys)) for model, keys in keys_by_model
    ]
    for stored in blocks:
        get_view_block = lru_cache(1)(partial(_select_view_block, stored, picks))
        for view, margins_fn, (first, *rest) in models:
            accumulators[first].add(
                get_view_block(view),
                margins_fn(stored[-1], get_view_block(view)),
                [accumulators[key] for key in rest],
            )
    return (accumulators.pop(key).sums() for key in team)


def _call_pass(method: str, passes: list[tuple], key: int, *sums: tuple) -> tuple:
    return getattr(TrainingPass.of(passes[key]), method)(*sums)


class BinnedTable:
    """Binned training data, used as a context manager that deletes its files on exit.

    ``examples`` must have a feature vector and a label. An example's hash determines its block and position, so
    the models do not depend on the input partitioning. Blocks are sized to hold the margins of ``n_groups``
    training groups that are boosted concurrently.
    """

    def __init__(
        self,
        examples: DataFrame,
        spec: DatasetSpec,
        views: Sequence[SplitView],
        max_bins: int,
        n_groups: int = 1,
    ):
        self.shape, self.max_bins = spec, max_bins
        split_flags = F.array(
            *(
                F.struct(view.trains.alias("trains"), view.validates.alias("validates"))
                for view in views
            )
        )
        flagged = examples.select(
            FEATURES_COLUMN, LABEL_COLUMN, split_flags.alias("sides")
        )
        flagged = flagged.where(
            "array_contains(sides.trains, true) or array_contains(sides.validates, true)"
        )
        n_rows, self.totals = _totals(flagged, len(views), spec.n_classes)
        if not any(view_totals.n_train for view_totals in self.totals):
            raise ValueError("there are no rows to train on")

        counts_sql = ", ".join(
            _split_counts_sql(view_index, view) for view_index, view in enumerate(views)
        )
        deduplicated = flagged.groupBy(FEATURES_COLUMN, LABEL_COLUMN).agg(
            F.expr(f"array({counts_sql}) as copies")
        )
        n_blocks = math.ceil(n_rows / BLOCK_ROWS)
        row_hash = F.xxhash64(FEATURES_COLUMN, LABEL_COLUMN)
        partitioned = deduplicated.withColumns(
            {"ticket": row_hash, "block": F.pmod(row_hash, F.lit(n_blocks)).cast("int")}
        )
        partitioned = partitioned.repartitionById(
            choose_task_count(examples.sparkSession, n_blocks), F.col("block")
        )
        build_blocks = partial(_build_raw_blocks, width=spec.width, n_views=len(views))
        self._blocks = BlockTable(
            partitioned.sortWithinPartitions("block", "ticket").mapInArrow(
                build_blocks, BLOCK_SCHEMA
            )
        )
        self.binnings = self._choose_bins()
        n_margins = n_groups * len(views) * max(spec.n_classes, 1)
        self._picks = self._apply_bins(min(MERGED_ROWS, MERGED_MARGINS // n_margins))
        self._models: dict[ModelTrainingState, tuple[int, int]] = {}
        self._n_stored_trees: dict[ModelTrainingState, int] = {}
        self._plain_trees: dict[ModelTrainingState, list[tuple]] = {}
        self._n_blocks = n_blocks
        self._n_splits_applied = 0
        self._measure = SerialisedFunction(_measure)
        self._call_pass = SerialisedFunction(_call_pass)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.drop()

    def _teams(
        self, costs: Sequence[float], min_groups: int = 1, files_per_task: int = 1
    ) -> list[list[int]]:
        """Split keys into contiguous groups of similar cost, using more groups if the blocks alone would leave cores idle."""
        n_readers = (
            self._blocks.spark.sparkContext.defaultParallelism // self._blocks.n_tasks
        )
        n_groups = files_per_task * max(
            n_readers, math.ceil(min_groups / files_per_task)
        )
        group_ids = [
            (end - cost / 2) * n_groups // sum(costs)
            for end, cost in zip(accumulate(costs), costs)
        ]
        return [
            list(group)
            for _, group in groupby(range(len(costs)), group_ids.__getitem__)
        ]

    def _summarised(
        self, grids: dict[tuple[int, int], Grid | None]
    ) -> list[tuple[np.ndarray, tuple | None]]:
        """Compute, in one pass, the bin edges of each (view, feature) key and a finer grid where one is needed."""
        keys = [(*key, grid) for key, grid in grids.items()]
        max_bins = self.max_bins
        n_classes = self.shape.n_classes
        band_edges = [
            view_totals.mean + view_totals.deviation * np.array(TARGET_BANDS)
            for view_totals in self.totals
        ]

        def summarise(block: tuple, team: Sequence[int]) -> Iterator[tuple]:
            return _summarise_block(
                block, [keys[key] for key in team], band_edges, n_classes
            )

        def merge(key: int, left: tuple, right: tuple) -> tuple:
            return tuple(summaries.merge_summaries(left, right, keys[key][2]))

        def finalise(key: int, summary: tuple) -> tuple:
            edges, finer_grid = (
                summaries.choose_bin_edges(summary, max_bins)
                if keys[key][2]
                else (summary[0], None)
            )
            return edges, finer_grid and tuple(finer_grid)

        results = self._blocks.aggregate(
            self._teams([1] * len(keys)), summarise, merge, finalise
        )
        return [results[key] for key in range(len(keys))]

    def _choose_bins(self) -> list[Binning]:
        (width, categories, _), views, edges = self.shape, range(len(self.totals)), {}
        grids = {
            (view, feature): None if feature in categories else Grid()
            for feature in range(width)
            for view in views
        }
        while grids:
            results = dict(zip(grids, self._summarised(grids)))
            edges |= {key: feature_edges for key, (feature_edges, _) in results.items()}
            grids = {
                key: Grid(*finer_grid)
                for key, (_, finer_grid) in results.items()
                if finer_grid
            }
        return [
            Binning([edges[view, feature] for feature in range(width)], categories)
            for view in views
        ]

    def _apply_bins(self, max_rows: int) -> np.ndarray:
        """Rewrite the blocks with the bins of all views, and return each view's indices into the stored columns."""
        width, categories, _ = self.shape
        edges = [
            np.unique(
                np.concatenate([binning.edges[feature] for binning in self.binnings])
            )
            for feature in range(width)
        ]
        bin_values = [
            np.insert(values, 0 if feature in categories else len(values), np.inf)
            for feature, values in enumerate(edges)
        ]
        mappings, column_indices = _deduplicate_bin_mappings(
            [
                [
                    binning.bins_of(feature, bin_values[feature]).astype(binning.dtype)
                    for feature in range(width)
                ]
                for binning in self.binnings
            ]
        )
        bin_blocks = partial(
            _bin_blocks, fine=Binning(edges, categories), max_rows=max_rows
        )
        self._blocks = self._blocks.rewritten_by_task(
            lambda raw: (
                _apply_bin_mappings(block, mappings) for block in bin_blocks(raw)
            )
        )
        return column_indices

    def cohort(self, params: TreeParams, views: Sequence[int]) -> TrainingGroup:
        """Create a training group with one new model for each of the given views."""
        if params.max_bins != self.max_bins:
            raise ValueError("models that grow together must agree on max_bins")
        states = []
        for view in views:
            _, class_sizes, mean, _ = self.totals[view]
            states.append(
                ModelTrainingState(
                    self.binnings[view], np.array(class_sizes), mean, params
                )
            )
            self._models[states[-1]] = len(self._models), view
        return TrainingGroup(states)

    def grow(
        self,
        groups: Sequence[TrainingGroup],
        rounds: float = math.inf,
        along: Sequence[TrainingGroup] = (),
    ) -> None:
        """Run ``tree_growth.grow`` with one Spark job per pass, regardless of the number of models."""
        grow(groups, self._run, rounds, along)

    def _progress(self, state: ModelTrainingState) -> _TrainingState:
        trees = self._plain_trees.setdefault(state, [])
        for output, splits, values, _ in state.model.trees[len(trees) :]:
            trees.append((output, list(map(tuple, splits)), values, ()))
        return _TrainingState(
            *self._models[state],
            state.model.base,
            trees[self._n_stored_trees.get(state, 0) :],
        )

    def _store_margins(self, states: list[ModelTrainingState]) -> None:
        """Update the stored margins of the given models and drop those of all other models."""
        models = list(map(self._progress, states))
        column_indices = self._picks

        def update_margins(blocks: Iterator[tuple]) -> Iterator[tuple]:
            updates = [(model.number, model.view, model.margins()) for model in models]
            for stored in blocks:
                get_view_block = lru_cache(1)(
                    partial(_select_view_block, stored, column_indices)
                )
                yield *stored[:-1], {
                    model_id: margins_fn(stored[-1], get_view_block(view))
                    for model_id, view, margins_fn in updates
                }

        self._blocks = self._blocks.rewritten_by_task(update_margins)
        self._n_stored_trees = {state: len(state.model.trees) for state in states}
        self._n_splits_applied = 0

    def _catch_up(self, states: list[ModelTrainingState]) -> None:
        """Rewrite the given models' stored margins before the next pass if the round or cost limit is reached."""
        pending_trees = {state: self._progress(state).newest for state in states}
        self._n_splits_applied += sum(
            len(splits) + 1
            for trees in pending_trees.values()
            for _, splits, *_ in trees
        )
        rewrite_cost = (
            REWRITE_COST_PER_TASK * self._blocks.n_tasks / self._n_blocks
            + REWRITE_COST_PER_BLOCK
        )
        rewrite_cost += REWRITE_COST_PER_MARGIN * sum(
            state.model.trees_per_round for state in states
        )
        is_stale = any(
            len(trees) >= ROUNDS_PER_REWRITE * state.model.trees_per_round
            for state, trees in pending_trees.items()
        )
        if is_stale or (states and self._n_splits_applied > rewrite_cost):
            self._store_margins(states)

    def _run(
        self, passes_by_model: dict[ModelTrainingState, list[TrainingPass]]
    ) -> dict[ModelTrainingState, list[tuple]]:
        states = sorted(passes_by_model, key=lambda state: self._models[state][1])
        self._catch_up([state for state in states if not state.model.is_forest])
        pass_states, passes = zip(
            *(
                (state, training_pass)
                for state in states
                for training_pass in passes_by_model[state]
            )
        )
        pass_tuples = [training_pass.plain() for training_pass in passes]
        compute_sums = partial(
            self._measure,
            pass_tuples,
            [tuple(self._progress(state)) for state in pass_states],
            self._picks,
        )
        merge, finalise = (
            partial(self._call_pass, method, pass_tuples)
            for method in ("add", "finish")
        )

        n_values = sum(
            state.histogram_size(probe)
            for state, training_pass in zip(pass_states, passes)
            for probe in training_pass.probes
        )
        costs = [len(training_pass.probes) + 1 for training_pass in passes]
        min_groups = math.ceil(n_values / VALUES_PER_TASK) or 1
        n_files = self._blocks.files_per_task(
            n_values, len(passes) // MIN_PASSES_PER_MODEL_GROUP
        )
        pass_groups = self._teams(costs, min_groups, n_files)
        results = self._blocks.aggregate_by_task(
            pass_groups, compute_sums, merge, finalise, n_files, n_values
        )
        results_by_model = {state: [] for state in states}
        for key, state in enumerate(pass_states):
            results_by_model[state].append(results[key])
        return results_by_model
