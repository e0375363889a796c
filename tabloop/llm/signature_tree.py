"""Signature trees and dual-tree traversal for a similarity join over the token sets of one tile.

Each node stores the bitwise OR of its leaves' token bitmaps and the range of their set sizes. A pair of nodes
therefore bounds the overlap of any two sets in their subtrees, so most pairs are pruned without being compared.
Every token shared by two sets in the tile has its own bit, so the bound is exact for two leaves.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from tabloop.llm.shingles import unique_with_counts


class Node:
    """A tree node. ``component`` is the component of one of its leaves, or of all of them once ``is_united``."""

    def __init__(
        self,
        bitmap: int,
        min_size: int,
        max_size: int,
        component: int,
        children: tuple["Node", ...] = (),
    ):
        self.bitmap = bitmap
        self.smallest = min_size
        self.largest = max_size
        self.component = component
        self.children = children
        self.is_united = not children
        self.n_leaves = sum(child.n_leaves for child in children) or 1


def make_leaves(
    token_sets: Sequence[np.ndarray], sizes: Sequence[int], components: Sequence[int]
) -> list[Node]:
    """Build one leaf per set. Tokens unique to a set may be omitted from it, but must be counted in its size."""
    tokens, counts = unique_with_counts(np.concatenate(token_sets))
    is_shared = counts > 1
    bit_positions = np.cumsum(is_shared) - 1
    n_bits = int(is_shared.sum())
    leaves = []
    for token_set, size, component in zip(token_sets, sizes, components):
        token_idx = tokens.searchsorted(token_set)
        bits = np.zeros(n_bits, bool)
        bits[bit_positions[token_idx[is_shared[token_idx]]]] = True
        leaves.append(
            Node(int.from_bytes(np.packbits(bits).tobytes()), size, size, component)
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree whose adjacent leaves are similar in component, tokens and size.

    A leaf's highest set bit is a MinHash of its tokens, so sorting by it clusters similar sets.
    """
    component_sizes = Counter(leaf.component for leaf in leaves)

    def sort_key(leaf: Node) -> tuple:
        return (
            leaf.component if component_sizes[leaf.component] > 1 else -1,
            leaf.bitmap.bit_length(),
            leaf.smallest,
        )

    def make_parent(a: Node, b: Node) -> Node:
        return Node(
            a.bitmap | b.bitmap,
            min(a.smallest, b.smallest),
            max(a.largest, b.largest),
            a.component,
            (a, b),
        )

    level = sorted(leaves, key=sort_key)
    while len(level) > 1:
        level = [
            *map(make_parent, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


class SimilarityTraversal:
    """Merges the components of sets with a Jaccard similarity of at least ``share / whole``, using union-find.

    Subtrees already in the same component are skipped, so n near-duplicates take about n steps.
    """

    def __init__(self, share: int, whole: int):
        self.share = share
        self.whole = whole
        self.n_visits = 0
        self._parents: dict[int, int] = {}

    def within(self, node: Node) -> None:
        """Self-join a tree."""
        if node.children:
            for child in node.children:
                self.within(child)
            self.across(*node.children)

    def across(self, a: Node, b: Node) -> None:
        """Join two trees."""
        self.n_visits += 1
        overlap = min((a.bitmap & b.bitmap).bit_count(), a.largest, b.largest)
        union = max(a.smallest, overlap) + max(b.smallest, overlap) - overlap
        if self.whole * overlap < self.share * union or self._are_united(a, b):
            return
        if a.n_leaves < b.n_leaves:
            a, b = b, a
        for child in a.children:
            self.across(child, b)
        if not a.children:
            min_root, max_root = sorted(
                [self._root(a.component), self._root(b.component)]
            )
            self._parents[max_root] = min_root

    def links(self) -> list[tuple[int, int]]:
        """Return ``(component, root)`` for each merged non-root component. The root is its group's smallest ID."""
        return [(component, self._root(component)) for component in self._parents]

    def _root(self, component: int) -> int:
        parents = self._parents
        while component in parents:
            parents[component] = parents.get(parents[component], parents[component])
            component = parents[component]
        return component

    def _are_united(self, a: Node, b: Node) -> bool:
        if self._root(a.component) != self._root(b.component):
            return False
        for node in (a, b):
            node.is_united = node.is_united or self._are_united(*node.children)
            if not node.is_united:
                return False
        return True
