"""Find the minimum-cost edits that make a role sequence valid, using dynamic programming.

The state machine tracks the role of the last message. A turn can be kept, relabelled or merged into
that message, and empty messages can be inserted before the turn or at the end.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

START, FINAL = "start", "assistant"
# The roles that may follow each state. A conversation must end in the FINAL state.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
ROLES = tuple(state for state in ALLOWED_TRANSITIONS if state != START)
# Only relabel to these roles, so text never gains the authority of a system prompt or tool result.
SPEAKERS = ("user", "assistant")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Merging a turn into another role's message also relabels it."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3
    relabel_unknown: int = 1


class Edit(NamedTuple):
    """The empty messages to insert before a turn, its assigned role and whether it is merged."""

    inserted: tuple[str, ...]
    role: str | None = None
    merged: bool = False


class Transition(NamedTuple):
    """A state transition with its cost, target state and label."""

    cost: int
    state: str
    label: Any


# Outgoing transitions for each state, in order of preference.
Step = Mapping[str, Sequence[Transition]]


def build_turn_steps(costs: EditCosts) -> dict[str | None, Step]:
    """Build the transition table for a turn of each role; ``None`` is an unknown role."""
    return {
        role: {
            state: _get_turn_transitions(state, role, costs)
            for state in ALLOWED_TRANSITIONS
        }
        for role in (*ROLES, None)
    }


def build_closing_step(costs: EditCosts) -> Step:
    """Build the transition table that ends a conversation."""
    insertions = (
        (state, _find_min_insertions(state)[FINAL]) for state in ALLOWED_TRANSITIONS
    )
    return {
        state: [Transition(costs.insert * len(roles), FINAL, Edit(roles))]
        for state, roles in insertions
    }


def find_min_cost_paths(start_state: str, steps: Iterable[Step]) -> list[Transition]:
    """Return the minimum-cost path through ``steps`` to each reachable state, with its labels.

    Ties go to the path that takes a preferred transition earliest, and results are returned in that
    same order. They can therefore be used as a step themselves: solving slices first and combining
    them produces an identical path.
    """
    paths = [Transition(0, start_state, None)]
    for step in steps:
        best: dict[str, Transition] = {}
        for path_cost, state, backpointer in paths:
            for cost, next_state, label in step[state]:
                if next_state not in best or path_cost + cost < best[next_state].cost:
                    best.pop(next_state, None)
                    best[next_state] = Transition(
                        path_cost + cost, next_state, (backpointer, label)
                    )
        paths = list(best.values())
    return [path._replace(label=_backtrack(path.label)) for path in paths]


def _backtrack(backpointer: tuple | None) -> list:
    labels = []
    while backpointer:
        backpointer, label = backpointer
        labels.append(label)
    return labels[::-1]


def _get_turn_transitions(
    state: str, role: str | None, costs: EditCosts
) -> list[Transition]:
    relabel_cost = costs.relabel if role else costs.relabel_unknown
    role_costs = dict.fromkeys(SPEAKERS, relabel_cost) | ({role: 0} if role else {})
    transitions = [
        Transition(
            costs.insert * len(inserted) + role_costs[new_role],
            new_role,
            Edit(inserted, new_role),
        )
        for prev_state, inserted in _find_min_insertions(state).items()
        for new_role in ALLOWED_TRANSITIONS[prev_state]
        if new_role in role_costs
    ]
    if state in role_costs:
        transitions.append(
            Transition(
                costs.merge + role_costs[state], state, Edit((), state, merged=True)
            )
        )
    return sorted(transitions, key=lambda transition: transition.cost)


def _find_min_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Find the fewest empty messages needed to get from ``state`` to each reachable state (BFS)."""
    insertions, queue = {state: ()}, [state]
    for current in queue:
        for role in ALLOWED_TRANSITIONS[current]:
            if role not in insertions:
                insertions[role] = (*insertions[current], role)
                queue.append(role)
    return insertions
