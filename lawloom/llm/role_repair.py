"""A state machine of valid chat role transitions, and minimum-cost repair of turn sequences that violate it."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, TypeVar

# A state is the role of the latest message, or one of these two sentinels.
START, END = "<start>", "<end>"

ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}

Choice = TypeVar("Choice")
# Maps each state to its outgoing transitions as (next state, cost, choice) tuples.
TransitionOptions = Mapping[str, Sequence[tuple[str, float, Choice]]]


class Move(NamedTuple):
    """The edit for one turn: empty messages ``inserted`` before it, its final ``role``, and whether it is ``merged``."""

    inserted: tuple[str, ...]
    role: str
    merged: bool = False


class Crossing(NamedTuple):
    """The minimum cost of a path through a segment of turns from state ``entry`` to state ``exit``."""

    entry: str
    exit: str
    cost: float


@dataclass(frozen=True)
class RoleAutomaton:
    """The allowed role transitions and the cost of each edit.

    A turn can only be relabelled to a role in ``assignable``. If its original role is null or unknown, that costs
    ``assign_cost`` rather than ``relabel_cost``. A turn that is relabelled and merged incurs both costs.
    """

    legal_turns: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    assignable: Sequence[str] = ("user", "assistant")
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 6
    assign_cost: int = 1

    def known_role(self, role: str | None) -> str | None:
        """Return the trimmed, lowercased role, or ``None`` if it is not recognized."""
        normalized = (role or "").strip().lower()
        return (
            normalized
            if normalized in self.legal_turns and normalized != START
            else None
        )

    def repairs(
        self, roles: Sequence[str | None], start_state: str, ends: bool
    ) -> dict[str, tuple[float, list[Move]]]:
        """Return the minimum cost and one move per turn for each final state reachable from ``start_state``.

        If ``ends`` is true, the conversation ends after these turns and a final move to ``END`` is added.
        """
        steps = [self._options[self.known_role(role)] for role in roles]
        return find_min_cost_paths(
            [*steps, self._options[END]] if ends else steps, start_state
        )

    def crossings(self, roles: Sequence[str | None]) -> list[Crossing]:
        """Return the minimum cost for each feasible pair of entry and exit states, including exits to ``END``."""
        return [
            Crossing(entry_state, exit_state, cost)
            for entry_state in self.legal_turns
            for ends in (False, True)
            for exit_state, (cost, _) in self.repairs(roles, entry_state, ends).items()
        ]

    @cached_property
    def _options(self) -> dict[str | None, TransitionOptions[Move]]:
        input_roles = [None, END, *(role for role in self.legal_turns if role != START)]
        return {
            role: {state: self._moves(state, role) for state in self.legal_turns}
            for role in input_roles
        }

    def _moves(
        self, state: str, input_role: str | None
    ) -> list[tuple[str, float, Move]]:
        change_cost = self.relabel_cost if input_role else self.assign_cost
        role_costs = {input_role: 0} if input_role else {}
        role_costs |= {
            role: change_cost
            for role in self.assignable
            if input_role not in (role, END)
        }
        insertions = self._fillers(state)
        moves = []
        for role, cost in role_costs.items():
            if role == state:
                moves.append(
                    (role, cost + self.merge_cost, Move((), role, merged=True))
                )
            if role in insertions:
                moves.append(
                    (
                        role,
                        cost + self.insert_cost * len(insertions[role]),
                        Move(insertions[role], role),
                    )
                )
        return moves

    def _fillers(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the fewest empty messages needed to reach each role from ``state``, using breadth-first search."""
        insertions = dict.fromkeys(self.legal_turns[state], ())
        queue = list(insertions)
        for role in queue:
            for next_role in self.legal_turns.get(role, ()):
                if next_role not in insertions:
                    insertions[next_role] = (*insertions[role], role)
                    queue.append(next_role)
        return insertions


def find_min_cost_paths(
    steps: Sequence[TransitionOptions[Choice]], start_state: str
) -> dict[str, tuple[float, list[Choice]]]:
    """Return the cost and choices of a minimum-cost path to each reachable state, using dynamic programming.

    Ties go to the first path found, so results are deterministic.
    """
    best_paths: dict[str, tuple[float, tuple | None]] = {start_state: (0, None)}
    for transitions in steps:
        next_paths: dict[str, tuple[float, tuple | None]] = {}
        for state, (path_cost, backpointer) in best_paths.items():
            for next_state, step_cost, choice in transitions.get(state, ()):
                if path_cost + step_cost < next_paths.get(next_state, (math.inf,))[0]:
                    next_paths[next_state] = (
                        path_cost + step_cost,
                        (choice, backpointer),
                    )
        best_paths = next_paths
    return {
        state: (path_cost, _reconstruct_path(backpointer))
        for state, (path_cost, backpointer) in best_paths.items()
    }


def joined_crossings(stretches: Sequence[Sequence[Crossing]]) -> list[Crossing]:
    """Combine the entry-to-exit costs of consecutive segments into minimum costs for the whole sequence."""
    steps = list(map(_to_transition_options, stretches))
    return [
        Crossing(entry_state, exit_state, cost)
        for entry_state in steps[0]
        for exit_state, (cost, _) in find_min_cost_paths(steps, entry_state).items()
    ]


def states_between(
    stretches: Sequence[Sequence[Crossing]], first: str, last: str
) -> list[tuple[str, str]]:
    """Return each segment's entry and exit states on the minimum-cost path from state ``first`` to ``last``."""
    return list(
        pairwise(
            [
                first,
                *find_min_cost_paths(
                    list(map(_to_transition_options, stretches)), first
                )[last][1],
            ]
        )
    )


def _to_transition_options(crossings: Sequence[Crossing]) -> TransitionOptions[str]:
    transitions = defaultdict(list)
    for entry_state, exit_state, cost in crossings:
        transitions[entry_state].append((exit_state, cost, exit_state))
    return transitions


def _reconstruct_path(backpointer: tuple | None) -> list:
    choices = []
    while backpointer:
        choice, backpointer = backpointer
        choices.append(choice)
    return choices[::-1]
