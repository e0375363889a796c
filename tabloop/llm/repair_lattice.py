"""Dynamic programming lattice for the minimum-cost repair of role order within one chunk of rows.

A role sequence is valid if it is empty, or consists of user/assistant pairs after at most one system turn.
Each row is encoded as one *symbol*: its role's initial (``o`` for any other role), upper-cased if the row is
truncated, or ``x`` if the row must be deleted. A ``.`` marks the end of a conversation.

A *cost vector* holds the minimum remaining cost from each of the four states. Only the differences between
states matter, so vectors are normalised to a minimum of 0 and those that differ by a constant compare equal.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the initial of the expected role, and the next state after that role.
DUE = "uuau"
FOLLOWING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
DOOMED, END = "x", "."

CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row costs 0, and ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """The ``edits`` that consume one symbol and the ``roles`` expected at each edit, both as strings of initials."""

    edits: str
    roles: str
    cost: int
    state: int


class Lattice:
    """Computes minimum-cost edits. Steps are memoised because few distinct cost vectors occur."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._best, self._before = cache(self._best_move), cache(self._vector_before)

    def _moves(self, state: int, symbol: str) -> Iterator[Transition]:
        """Yield transitions of up to two inserts followed by an edit of the row. More inserts reach no new state."""
        roles = ""
        for inserts in ("", "I", "II"):
            base_cost = len(inserts) * self.costs.insert
            if symbol == END and state in (START, AFTER_ASSISTANT):
                yield Transition(inserts, roles, base_cost, START)
            roles += DUE[state]
            if symbol != END:
                yield Transition(
                    f"{inserts}D", roles, base_cost + self.costs.delete, state
                )
            if symbol not in (END, DOOMED):
                base_cost += symbol.isupper() * self.costs.truncated
                yield Transition(
                    f"{inserts}R",
                    roles,
                    base_cost + self.costs.rerole,
                    FOLLOWING[state],
                )
                if symbol.lower() == DUE[state]:
                    yield Transition(f"{inserts}K", roles, base_cost, FOLLOWING[state])
                elif symbol.lower() == "s" and state == START:
                    yield Transition("K", "s", base_cost, AFTER_SYSTEM)
            state = FOLLOWING[state]

    def _best_move(self, state: int, symbol: str, next_costs: CostVector) -> Transition:
        return min(
            self._moves(state, symbol),
            key=lambda move: (move.cost + next_costs[move.state], move.edits),
        )

    def _vector_before(self, symbol: str, next_costs: CostVector) -> CostVector:
        totals = [
            move.cost + next_costs[move.state]
            for move in (self._best(state, symbol, next_costs) for state in STATES)
        ]
        return tuple(total - min(totals) for total in totals)

    def backward(
        self,
        symbols: str,
        boundary: CostVector,
        previous_pass: Sequence[CostVector] = (),
    ) -> list[CostVector]:
        """Run the backward pass and return the cost vector before each symbol, followed by ``boundary``.

        If this pass converges with a ``previous_pass`` from another boundary, the remaining vectors would be
        identical, so it stops early and reuses them.
        """
        vectors, position = [boundary], len(symbols)
        while position and not (
            previous_pass and previous_pass[position] == vectors[-1]
        ):
            position -= 1
            vectors.append(self._before(symbols[position], vectors[-1]))
        return [*previous_pass[:position], *reversed(vectors)]

    def trace(
        self, symbols: str, vectors: Sequence[CostVector], state: int
    ) -> list[Transition]:
        """Return the minimum-cost transitions starting from ``state``, breaking ties alphabetically by ``edits``."""
        moves = []
        for symbol, next_costs in zip(symbols, vectors[1:]):
            moves.append(self._best(state, symbol, next_costs))
            state = moves[-1].state
        return moves
