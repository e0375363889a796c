"""Plain-data representation of a tree ensemble: feature binning, trees and prediction."""

import sys
from typing import NamedTuple, Self

import numpy as np

# Trees do not accept NaN, so it is replaced by a sentinel below all other values. Bin 0 is reserved for it.
MISSING_SENTINEL = -sys.float_info.max / 4


class DatasetSpec(NamedTuple):
    """Feature vector ``width``, categorical feature indices (``categories``) and ``n_classes`` (0 for regression)."""

    width: int
    categories: frozenset[int]
    n_classes: int


class Binning(NamedTuple):
    """Upper bin ``edges`` per feature. For a categorical feature they are its values, and bin 0 holds all others."""

    edges: list[np.ndarray]
    categories: frozenset[int]

    @property
    def widths(self) -> np.ndarray:
        return np.fromiter(map(len, self.edges), np.int64) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.widths.max())

    def bins_of(self, slot: int, values: np.ndarray) -> np.ndarray:
        edges = self.edges[slot]
        indices = edges.searchsorted(values)
        if slot in self.categories and len(edges):
            return (indices + 1) * (edges.take(indices, mode="clip") == values)
        return indices

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bin indices of the vectors, with shape (n_features, n_rows)."""
        return np.array(
            [self.bins_of(slot, column) for slot, column in enumerate(vectors.T)],
            self.dtype,
        )


class Split(NamedTuple):
    """A split that moves rows from ``leaf`` to a new leaf based on their bin for ``feature``.

    For a categorical feature, ``moves`` is a mask with one byte per bin. For a numeric feature, bins above ``cut``
    move, and ``moves`` is a single byte indicating whether missing values move too.
    """

    leaf: int
    feature: int
    gain: float
    moves: bytes
    cut: int | None = None


def lookup_clipped(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up ``indices`` in ``table``, clipping to its last entry. Byte arrays use the much faster ``translate``."""
    if table.itemsize > 1 or indices.itemsize > 1:
        return table.take(indices, mode="clip")
    entries = table[:256].tobytes()
    return np.frombuffer(
        bytearray(indices.data).translate(entries.ljust(256, entries[-1:])), table.dtype
    )


def moves_to_new_leaf(
    bins: np.ndarray, move_mask: bytes, threshold: int | None
) -> np.ndarray:
    if threshold is None:
        return lookup_clipped(np.frombuffer(move_mask, bool), bins)
    return (bins > threshold) | (bins == 0) if move_mask[0] else bins > threshold


def assign_leaves(splits: list[tuple], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, in the smallest dtype that fits. Rows start in leaf 0; split n creates leaf n.

    Splits are sent to tasks as plain tuples, which pickle many times faster than named tuples.
    """
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, _, move_mask, threshold) in enumerate(splits, 1):
        should_move = moves_to_new_leaf(bins[feature], move_mask, threshold)
        should_move &= leaves == leaf
        leaves += should_move.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


class Tree(NamedTuple):
    """A decision tree whose leaf values are added to the margin for ``output``.

    If ``output`` is None, ``values`` has one row per output. ``n_rows`` is the training row count of each leaf.
    """

    output: int | None
    splits: list[Split]
    values: list
    n_rows: tuple[int, ...] = ()


def add_tree_margins(
    margins: np.ndarray, trees: list[Tree], bins: np.ndarray
) -> np.ndarray:
    margins = margins.copy()
    for output, splits, values, _ in trees:
        margins[... if output is None else output] += np.take(
            values, assign_leaves(splits, bins), axis=-1, mode="clip"
        )
    return margins


def outputs(margins: np.ndarray, n_classes: int, n_averaged: int = 0) -> np.ndarray:
    """Convert margins to class probabilities or regression predictions. Forests average over ``n_averaged`` trees.

    Boosted classifiers use softmax. In the binary case only the second class has a margin; that of the first is 0.
    """
    if n_averaged or not n_classes:
        return margins / max(n_averaged, 1)
    if n_classes == 2 and len(margins) == 1:
        # The more likely class has odds of 1, so each row needs only one exponential.
        odds = np.maximum(
            np.exp(-np.abs(margins)), np.vstack([margins <= 0, margins > 0])
        )
    else:
        odds = np.exp(margins - margins.max(axis=0))
    return odds / sum(odds)


class Ensemble(NamedTuple):
    """A boosted or random forest model.

    ``n_classes`` is 0 for regression. Boosted ``trees`` are ordered by round, with one per margin in ``base``.
    """

    binning: Binning
    n_classes: int
    base: list[float]
    trees: list[Tree]
    is_forest: bool = False

    @property
    def trees_per_round(self) -> int:
        return 1 if self.is_forest else len(self.base)

    @property
    def n_rounds(self) -> int:
        return len(self.trees) // self.trees_per_round

    def first_rounds(self, n_rounds: int) -> Self:
        return self._replace(trees=self.trees[: n_rounds * self.trees_per_round])

    def margins(self, bins: np.ndarray) -> np.ndarray:
        return add_tree_margins(
            np.outer(self.base, np.ones(bins.shape[1])), self.trees, bins
        )

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Return class probabilities or a single regression prediction for each vector."""
        return outputs(
            self.margins(self.binning.apply(vectors)),
            self.n_classes,
            self.is_forest * len(self.trees),
        ).T

    def used_features(self) -> set[int]:
        return {split.feature for tree in self.trees for split in tree.splits}

    def to_json(self) -> dict:
        """Return the model as a JSON-serialisable dict, omitting the bin edges of unused features."""
        used = self.used_features()
        return {
            "edges": [
                edges.tolist() if slot in used else []
                for slot, edges in enumerate(self.binning.edges)
            ],
            "categories": sorted(self.binning.categories),
            "n_classes": self.n_classes,
            "base": self.base,
            "trees": [
                (
                    output,
                    [split._replace(moves=split.moves.hex()) for split in splits],
                    *leaf_fields,
                )
                for output, splits, *leaf_fields in self.trees
            ],
            "is_forest": self.is_forest,
        }

    @classmethod
    def from_json(cls, document: dict) -> Self:
        binning = Binning(
            [np.array(edges) for edges in document["edges"]],
            frozenset(document["categories"]),
        )
        trees = [
            Tree(
                output,
                [
                    Split(*split[:3], bytes.fromhex(split[3]), *split[4:])
                    for split in splits
                ],
                *leaf_fields
            )
            for output, splits, *leaf_fields in document["trees"]
        ]
        return cls(
            binning,
            document["n_classes"],
            document["base"],
            trees,
            document["is_forest"],
        )
