"""State machine for valid conversation turn order, and the edits that repair invalid sequences.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant turn pairs.
Roles are identified by their first letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from duecast.llm.lightest_paths import Transition, shortest_path

# Each state is the role of the previous turn, or the start or end of the conversation.
OPENING, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"

EDITS_TYPE = "array<struct<edit: string, at: int, new_role: string, cost: bigint>>"


class EditCosts(NamedTuple):
    """Costs of reassigning a row's role, deleting a row, inserting an empty turn and keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """A single edit operation. ``at`` is the index of the edited input row, or ``None`` for an inserted turn."""

    edit: str
    at: int | None
    new_role: str | None
    cost: int


class TurnOrderAligner:
    """Repairs turn order as a shortest-path problem. Each step covers one row's edit and any insertions before it.

    Every label therefore ends at its first non-insert operation, so comparing paths label by label is equivalent
    to comparing their concatenated labels.
    """

    def __init__(self, costs: EditCosts) -> None:
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )
        self.costs = costs
        self.closing = [
            Transition(start, CLOSED, n * costs.insert, INSERT * n)
            for start, state, n in _insertion_transitions()
            if state in (OPENING, ASSISTANT)
        ]
        row_types = (
            (role_initial, fault)
            for role_initial in ("s", "u", "a", None)
            for fault in (*FAULTS, None)
        )
        self.moves = {row_type: list(self._moves(*row_type)) for row_type in row_types}

    def steps(
        self,
        role_initials: Sequence[str],
        faults: Sequence[str | None],
        is_last_block: bool,
    ) -> list[list[Transition]]:
        """Return the candidate transitions for each row in a block, plus a closing step for the last block."""
        steps = [
            self.moves.get((role_initial, fault), self.moves[None, fault])
            for role_initial, fault in zip(role_initials, faults)
        ]
        return [*steps, self.closing] if is_last_block else steps

    def edits(
        self,
        role_initials: Sequence[str],
        faults: Sequence[str | None],
        start_state: int,
        end_state: int,
    ) -> list[Edit]:
        """Return a block's minimum-cost edits between two states, breaking ties lexicographically."""
        edits = []
        for row_index, transition in enumerate(
            shortest_path(
                self.steps(role_initials, faults, end_state == CLOSED),
                start_state,
                end_state,
            )
        ):
            state = transition.start
            row_cost = (
                transition.cost - transition.label.count(INSERT) * self.costs.insert
            )
            for op in transition.label:
                role, state = _next_turn(state)
                if op == INSERT:
                    edits.append(Edit(op, None, role, self.costs.insert))
                else:
                    edits.append(
                        Edit(op, row_index, role if op == REROLE else None, row_cost)
                    )
        return edits

    def _moves(
        self, role_initial: str | None, fault: str | None
    ) -> Iterator[Transition]:
        for start, state, n_inserted in _insertion_transitions():
            cost = n_inserted * self.costs.insert
            label = INSERT * n_inserted
            yield Transition(start, state, cost + self.costs.delete, label + DELETE)
            if fault not in (BLANK, DUPLICATE):
                role, next_state = _next_turn(state)
                cost += self.costs.truncated * (fault == TRUNCATED)
                yield Transition(
                    start, next_state, cost + self.costs.rerole, label + REROLE
                )
                if role_initial == role[0]:
                    yield Transition(start, next_state, cost, label + KEEP)
                elif role_initial == "s" and state == OPENING:
                    yield Transition(start, SYSTEM, cost, label + KEEP)


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _insertion_transitions() -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, state, n_inserted)`` for 0 to 2 insertions. A third would reach the same state as the first."""
    for start in (OPENING, SYSTEM, USER, ASSISTANT):
        state = start
        for n_inserted in range(3):
            yield start, state, n_inserted
            _, state = _next_turn(state)
