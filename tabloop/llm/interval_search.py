"""Exact top-k search within one index segment, using best-first branch and bound over document intervals.

Each posting list has a sparse table that returns its maximum impact in any interval with two lookups. Summed over
a query's terms, these maxima give an upper bound on every score in the interval. The intervals with the highest
bounds are split at the document with the highest weighted impact, which is then scored. Intervals whose bound
cannot reach the top k are pruned without being scanned. Queries are batched so that every step is vectorised.
"""

from typing import NamedTuple, Self

import numpy as np

from tabloop.llm.batches import lengths_to_offsets

POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
FIRST_ROUND_SIZE = 4


class RangeMaxTable:
    """Sparse tables for range maximum queries over lists of the given ``sizes``, concatenated in ``values`` longest first.

    Level j holds the maximum of every window of 2**j values, and omits the lists shorter than that.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        spans = [2**level for level in range(int(sizes[0]).bit_length())]
        lengths = [sizes[sizes >= span].sum() - span + 1 for span in spans]
        self._starts = lengths_to_offsets(lengths)
        self._table = np.empty(sum(lengths), values.dtype)
        levels = np.split(self._table, self._starts[1:-1])
        levels[0][:] = values
        for span, prev_level, level in zip(spans, levels, levels[1:]):
            np.maximum(
                prev_level[: len(level)],
                prev_level[span : span + len(level)],
                out=level,
            )

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the maximum of each ``values[low:high]``. Each range must be non-empty and lie within one list."""
        level = np.frexp(high - low)[1] - 1
        start = self._starts[level]
        return np.maximum(
            self._table[start + low], self._table[start + high - (1 << level)]
        )


class Intervals(NamedTuple):
    """Unexplored document intervals, each starting at document ``first`` and to be split at ``pivot``.

    Each interval has ``n_terms`` consecutive columns in ``ranges``. A column holds the start, stop and weight of
    one query term's postings within the interval.
    """

    query: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    n_terms: np.ndarray
    ranges: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return Intervals(
            *(field[mask] for field in self[:-1]),
            self.ranges.compress(mask.repeat(self.n_terms), 1),
        )


def _rank_within_query(
    query: np.ndarray, score: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return each entry's zero-based rank within its query, by descending score and then ascending position."""
    order = np.lexsort((position, -score, query))
    ranks = np.empty_like(query)
    ranks[order] = (
        np.arange(len(order)) - lengths_to_offsets(np.bincount(query))[query[order]]
    )
    return ranks


class IndexSegment:
    """Posting lists of the given ``sizes``, longest first, with ascending document positions (``places``) and ``impacts``."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.n_scored = 0
        self._ends = lengths_to_offsets(sizes)
        self._impacts = impacts
        self._keys = np.arange(len(sizes)).repeat(sizes) << POSITION_BITS | places
        # Break ties between equal impacts randomly. Otherwise a run of duplicates would be split one document at a time.
        self._place_of_lot = np.random.default_rng(0).permutation(places.max() + 1)
        self._maxima = RangeMaxTable(
            impacts << POSITION_BITS | self._place_of_lot.argsort()[places], sizes
        )

    def _bounded(
        self,
        query: np.ndarray,
        first: np.ndarray,
        interval_ids: np.ndarray,
        ranges: np.ndarray,
    ) -> Intervals:
        """Compute the upper bound and pivot of each interval, dropping intervals without postings.

        ``interval_ids`` maps each range to its interval and must be sorted in ascending order.
        """
        has_postings = ranges[0] < ranges[1]
        ranges, n_terms = ranges.compress(has_postings, 1), np.bincount(
            interval_ids[has_postings], minlength=len(query)
        )
        query, first, n_terms = (
            field[n_terms > 0] for field in (query, first, n_terms)
        )
        packed_maxima = self._maxima.between(ranges[0], ranges[1])
        starts = lengths_to_offsets(n_terms)[:-1]
        term_bounds = (packed_maxima >> POSITION_BITS) * ranges[2]
        is_highest = term_bounds == np.maximum.reduceat(term_bounds, starts).repeat(
            n_terms
        )
        pivot = self._place_of_lot[
            np.maximum.reduceat((packed_maxima & POSITION_MASK) * is_highest, starts)
        ]
        return Intervals(
            query, first, np.add.reduceat(term_bounds, starts), pivot, n_terms, ranges
        )

    def _split(self, intervals: Intervals) -> tuple[np.ndarray, Intervals]:
        """Return the score of each pivot and the subintervals on either side of it."""
        (low, high, weight), n_intervals = intervals.ranges, len(intervals.query)
        interval_ids = np.arange(n_intervals).repeat(intervals.n_terms)
        pivot_keys = self._keys[low] & ~POSITION_MASK | intervals.pivot[interval_ids]
        split_idx = self._keys.searchsorted(pivot_keys)
        is_hit = self._keys.take(split_idx, mode="clip") == pivot_keys
        term_scores = weight * self._impacts.take(split_idx, mode="clip") * is_hit
        child_ranges = np.block(
            [[low, split_idx + is_hit], [split_idx, high], [weight, weight]]
        )
        child_starts = np.append(intervals.first, intervals.pivot + 1)
        child_ids = np.append(interval_ids, interval_ids + n_intervals)
        self.n_scored += n_intervals
        scores = np.add.reduceat(
            term_scores, lengths_to_offsets(intervals.n_terms)[:-1]
        )
        return scores, self._bounded(
            np.tile(intervals.query, 2), child_starts, child_ids, child_ranges
        )

    def top(
        self,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the query, score and position of each query's top k documents that reach its minimum score.

        Query ``query[i]`` assigns ``weight[i]`` to posting list ``term[i]``, and ``query`` must be sorted in ascending
        order. Ties are broken by the lower document position.
        """
        ranges = np.stack([self._ends[term], self._ends[term + 1], weight])
        frontier = self._bounded(
            np.arange(len(min_scores)), np.zeros_like(min_scores), query, ranges
        )
        cutoff_score = min_scores.copy()
        cutoff_position = np.full_like(min_scores, POSITION_MASK)
        top_hits = np.zeros((3, 0), np.int64)
        round_size = FIRST_ROUND_SIZE

        def beats_cutoff(
            query: np.ndarray, score: np.ndarray, position: np.ndarray
        ) -> np.ndarray:
            return score + (position < cutoff_position[query]) > cutoff_score[query]

        while (
            is_competitive := beats_cutoff(
                frontier.query, frontier.bound, frontier.first
            )
        ).any():
            is_next = (
                _rank_within_query(frontier.query, frontier.bound, frontier.first)
                < round_size
            )
            selected = frontier.where(is_competitive & is_next)
            deferred = frontier.where(is_competitive & ~is_next)
            scores, children = self._split(selected)
            frontier = Intervals(*map(np.hstack, zip(deferred, children)))
            round_size = 1.5 * round_size

            new_hits = np.stack([selected.query, scores, selected.pivot])
            top_hits = np.hstack([top_hits, new_hits[:, beats_cutoff(*new_hits)]])
            ranks = _rank_within_query(*top_hits)
            kth_query, kth_score, kth_position = top_hits[:, ranks == k - 1]
            cutoff_score[kth_query], cutoff_position[kth_query], top_hits = (
                kth_score,
                kth_position,
                top_hits[:, ranks < k],
            )
        return top_hits
