"""Many finished trees applied to many rows at once.

A set of rows is a string of bits. Each distinct test is made once, however many trees ask for it, and the n-th
splits of a group of trees move their rows in a single step. The margins are exactly those of ``add_trees``.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple, Self

import numpy as np

from tabloop.ml.ensemble import Ensemble, outputs

LEAVES_PER_STACK = 65_536
ROWS_AT_ONCE, TREES_AT_ONCE = 32_768, 24
# Fewer rows and trees go together if their tests or leaves would take more bits than this.
BITS_AT_ONCE = 2**27


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1)


def _assign_leaves(
    parents: np.ndarray, tests: np.ndarray, passed: np.ndarray, n_rows: int
) -> np.ndarray:
    """By tree and row, the leaf. The n-th split of a tree takes the rows of its parent that passed its test."""
    n_trees = len(parents)
    n_leaves = parents.shape[1] + 1
    members = np.empty((n_leaves, n_trees, passed.shape[1]), np.uint8)
    members[0], by_place = 255, members.reshape(n_leaves * n_trees, -1)
    for moving, places, own in zip(
        members[1:], parents.T * n_trees + np.arange(n_trees), tests.T
    ):
        staying = by_place.take(places, axis=0)
        np.bitwise_and(staying, passed.take(own, axis=0), out=moving)
        by_place[places] = staying ^ moving
    leaves = np.zeros((n_trees, n_rows), np.min_scalar_type(n_leaves - 1))
    for digit in reversed(range((n_leaves - 1).bit_length())):
        members, upper = members[: 2**digit], members[2**digit :]
        members[: len(upper)] |= upper
        leaves += leaves
        leaves += np.unpackbits(np.bitwise_or.reduce(upper), axis=-1, count=n_rows)
    return leaves


class TreeStack(NamedTuple):
    """Trees as arrays: by tree and split its leaf, one of ``parents``, and the number of its test.

    Test 0 pads the smaller trees, and no row passes it. Then come those on ``numbers``, per feature with their
    cuts and the places of those that missing values pass, and those on ``categories``, eight to a lookup table.
    """

    numbers: list[tuple[int, np.ndarray, np.ndarray]]
    categories: list[tuple[int, np.ndarray]]
    parents: np.ndarray
    tests: np.ndarray
    outputs: list[int | None]
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[tuple]) -> Self:
        asked = {
            (cut is None, feature, cut or 0, moves)
            for tree in trees
            for _, feature, _, moves, cut in tree[1]
        }
        numbers, categories, places, n_tests = [], [], {}, 1
        for (is_category, feature), own in groupby(
            sorted(asked), lambda test: test[:2]
        ):
            own = [
                (feature, moves, None if is_category else cut) for *_, cut, moves in own
            ]
            places.update((test, place) for place, test in enumerate(own, n_tests))
            moves = np.frombuffer(b"".join(test[1] for test in own), bool).reshape(
                len(own), -1
            )
            if is_category:
                categories.append(
                    (feature, np.packbits(moves, axis=0, bitorder="little"))
                )
            else:
                numbers.append(
                    (
                        feature,
                        np.array([test[2] for test in own]),
                        np.flatnonzero(moves[:, 0]),
                    )
                )
            n_tests += 8 * len(categories[-1][1]) if is_category else len(own)

        n_splits = max(len(tree[1]) for tree in trees)
        parents, tests = np.zeros((2, len(trees), n_splits), np.int32)
        values = np.zeros((len(trees), *np.shape(trees[0][2])[:-1], n_splits + 1))
        for number, (_, splits, own_values, _) in enumerate(trees):
            parents[number, : len(splits)] = [split[0] for split in splits]
            tests[number, : len(splits)] = [
                places[feature, moves, cut] for _, feature, _, moves, cut in splits
            ]
            values[number, ..., : len(splits) + 1] = own_values
        return cls(
            numbers, categories, parents, tests, [tree[0] for tree in trees], values
        )

    def _passed(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        yield _pack_bits(np.zeros((1, bins.shape[1]), bool))
        for feature, cuts, with_missing in self.numbers:
            passed = _pack_bits(bins[feature] > cuts.astype(bins.dtype)[:, None])
            if len(with_missing):
                passed[with_missing] |= _pack_bits(bins[feature] == 0)
            yield passed
        each_bit = 1 << np.arange(8, dtype=np.uint8)[:, None]
        for feature, tables in self.categories:
            column = bins[feature].astype(np.intp)
            yield from (
                _pack_bits(table.take(column, mode="clip") & each_bit)
                for table in tables
            )

    def add_to(self, margins: np.ndarray, bins: np.ndarray) -> None:
        n_leaves = self.values.shape[-1]
        n_rows = min(
            ROWS_AT_ONCE, BITS_AT_ONCE // int(self.tests.max(initial=n_leaves)) + 1
        )
        n_trees = min(TREES_AT_ONCE, BITS_AT_ONCE // (n_leaves * n_rows) + 1)
        for start in range(0, bins.shape[1], n_rows):
            own = margins[:, start : start + n_rows]
            passed = np.concatenate(list(self._passed(bins[:, start : start + n_rows])))
            for first in range(0, len(self.outputs), n_trees):
                trees = slice(first, first + n_trees)
                found = _assign_leaves(
                    self.parents[trees], self.tests[trees], passed, own.shape[1]
                )
                for output, values, leaves in zip(
                    self.outputs[trees], self.values[trees], found
                ):
                    total = own if output is None else own[output]
                    total += values.take(leaves.astype(np.intp), axis=-1, mode="wrap")


def stacked(trees: Sequence[tuple]) -> list[TreeStack]:
    n_leaves = max((len(tree[1]) for tree in trees), default=0) + 1
    return list(map(TreeStack.of, batched(trees, max(LEAVES_PER_STACK // n_leaves, 1))))


def add_stack_margins(
    margins: np.ndarray, stacks: Sequence[TreeStack], bins: np.ndarray
) -> np.ndarray:
    margins = margins.copy()
    for stack in stacks:
        stack.add_to(margins, bins)
    return margins


class Predictor(NamedTuple):
    """An ``Ensemble`` in the form that tasks score with: the ``model`` without its trees, which are in ``stacks``."""

    model: Ensemble
    stacks: list[TreeStack]
    n_averaged: int

    @classmethod
    def of(cls, model: Ensemble) -> Self:
        return cls(
            model.first_rounds(0),
            stacked(model.trees),
            model.is_forest * len(model.trees),
        )

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        bins = self.model.binning.apply(vectors)
        return outputs(
            add_stack_margins(self.model.margins(bins), self.stacks, bins),
            self.model.n_classes,
            self.n_averaged,
        ).T
