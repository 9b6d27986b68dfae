"""Find the minimum-cost edits that make a conversation's role order valid, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. The search runs a
four-state automaton over the turns. It is depth-first, tries edits in edit-code order, and prunes any path whose cost
plus a lower bound on the remaining cost exceeds the current bound. The bound is then raised to the lowest pruned cost.
The first solution found therefore has minimum cost, with ties broken by the ASCII order of the edit codes.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Edit costs, plus the penalty for a truncated turn that is not deleted. Keeping a turn is otherwise free.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# Maps each state to its expected role and next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


class Edit(NamedTuple):
    """A single edit: delete ('D'), insert ('I'), keep ('K') or reassign the role ('R').

    ``place`` is the turn index (None for an insertion) and ``role`` is the new role (None if unchanged).
    """

    edit: str
    place: int | None
    role: str | None
    cost: int


def total_edit_cost(edits: Sequence[Edit]) -> int:
    return sum(edit.cost for edit in edits)


def edit_codes(edits: Sequence[Edit]) -> str:
    return "".join(edit.edit for edit in edits)


def closing_insertions(state: int) -> list[Edit]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    if state in (START, AFTER_ASSISTANT):
        return []
    role, next_state = _EXPECTED_TRANSITIONS[state]
    return [Edit("I", None, role, INSERT), *closing_insertions(next_state)]


class EditSearch:
    """Search for edits to ``shape`` that end in state ``goal``, or in a complete conversation if ``goal`` is None.

    A shape encodes each turn as one character: '-' (must be deleted), 's' (system), 'u' (user), 'a' (assistant)
    or 'o' (any other role). Upper case marks a truncated turn.
    """

    def __init__(self, shape: str, goal: int | None = None):
        self._shape, self._goal = shape, goal
        min_costs = (
            DELETE if turn == "-" else min(DELETE, TRUNCATED * turn.isupper())
            for turn in reversed(shape)
        )
        self._least_left = list(accumulate(min_costs, initial=0))[::-1]
        # Transposition table: maps each failed (index, state) to the minimum budget that could still succeed.
        self._failed: dict[tuple[int, int], float] = {}

    def cheapest(self, start_state: int = START) -> list[Edit] | None:
        """Return the minimum-cost edits from ``start_state``, or None if the goal is unreachable."""
        bound = self._estimate(0, start_state)
        while bound < inf:
            if (edits := self._descend(0, start_state, bound)) is not None:
                return edits
            bound = self._estimate(0, start_state)
        return None

    def _estimate(self, index: int, state: int) -> float:
        """Return a lower bound on the remaining cost. The bound is exact after the last turn."""
        if index == len(self._shape):
            return (
                total_edit_cost(closing_insertions(state))
                if self._goal is None
                else 0 if state == self._goal else inf
            )
        if self._goal in (START, AFTER_SYSTEM) and state > self._goal:
            return inf
        return self._failed.get((index, state), self._least_left[index])

    def _moves(self, index: int, state: int) -> Iterator[tuple[list[Edit], int]]:
        """Yield the (edits, next state) candidates that consume one turn, in ASCII order of their edit codes.

        Consecutive insertions are skipped because they only help at the end of the conversation. Insert-then-delete
        is skipped because the equivalent delete-then-insert sorts first.
        """
        turn = self._shape[index]
        yield [Edit("D", index, None, DELETE)], state
        if turn == "-":
            return
        penalty, (inserted_role, after_insertion) = (
            TRUNCATED * turn.isupper(),
            _EXPECTED_TRANSITIONS[state],
        )
        for prefix, current_state in (
            ([Edit("I", None, inserted_role, INSERT)], after_insertion),
            ([], state),
        ):
            role, next_state = _EXPECTED_TRANSITIONS[current_state]
            if turn.lower() == role[0]:
                yield [*prefix, Edit("K", index, None, penalty)], next_state
                continue
            if turn.lower() == "s" and current_state == START:
                yield [Edit("K", index, None, penalty)], AFTER_SYSTEM
            yield [*prefix, Edit("R", index, role, REROLE + penalty)], next_state

    def _descend(self, index: int, state: int, budget: float) -> list[Edit] | None:
        if index == len(self._shape):
            return closing_insertions(state) if self._goal is None else []
        min_budget = inf
        for edits, next_state in self._moves(index, state):
            remaining = budget - total_edit_cost(edits)
            if self._estimate(index + 1, next_state) <= remaining:
                if (
                    suffix := self._descend(index + 1, next_state, remaining)
                ) is not None:
                    return edits + suffix
            min_budget = min(
                min_budget, budget - remaining + self._estimate(index + 1, next_state)
            )
        self._failed[index, state] = min_budget
        return None
