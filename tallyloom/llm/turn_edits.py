"""Find the minimum-cost edits that give a conversation segment a valid role sequence.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A segment is encoded
as a *role pattern* with one character per row: the role's initial (``x`` for anything but ``s``, ``u`` and ``a``), in
upper case if the row is truncated, or ``-`` if the row must be deleted. ``$`` marks the end of the conversation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from tallyloom.llm.derivations import Edge, Weight, find_min_weight_derivations

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
END, MUST_GO = "$", "-"

# State machine: current state -> role initial or end marker -> next state.
_VALID_TRANSITIONS = {
    OPENING: {"s": AFTER_SYSTEM, "u": AFTER_USER, END: CLOSED},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER, END: CLOSED},
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for a ``truncated`` row that is not deleted. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost may be negative, and inserting may not be free")


class SegmentTransition(NamedTuple):
    """Minimum edit cost of traversing a segment from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def find_min_cost_edits(
    role_pattern: str, entry_state: int, exit_state: int, costs: EditCosts
) -> Weight:
    """Return the minimum cost and its edit script (K, R, D or I per edit). Ties go to the lexicographically smallest."""
    goal = entry_state, (len(role_pattern), exit_state)
    return find_min_weight_derivations(_build_edit_edges(role_pattern, costs), {goal})[
        goal
    ]


def apply_edits(
    role_pattern: str, entry_state: int, edit_script: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each resulting turn's source row index (None if inserted) and new role (None if unchanged)."""
    state = entry_state
    row_indices = iter(range(len(role_pattern)))
    for edit in edit_script:
        row_index = None if edit == "I" else next(row_indices)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _VALID_TRANSITIONS[state][
                role[0] if role else role_pattern[row_index].lower()
            ]
            yield row_index, role


def compute_segment_transitions(
    role_pattern: str, costs: EditCosts
) -> list[SegmentTransition]:
    """Return all feasible transitions through a segment, sorted by edit script."""
    return _solve_transitions(_build_edit_edges(role_pattern, costs), len(role_pattern))


def compose_segment_transitions(
    segments: Sequence[Sequence[SegmentTransition]],
) -> list[SegmentTransition]:
    """Return all feasible transitions through consecutive segments, sorted by edit script."""
    return _solve_transitions(_build_transition_edges(segments), len(segments))


def select_min_cost_transitions(
    segments: Sequence[Sequence[SegmentTransition]], entry_state: int, exit_state: int
) -> list[SegmentTransition]:
    """Return each segment's transition on the minimum-cost path through all segments."""
    goal = entry_state, (len(segments), exit_state)
    encoded_ranks = find_min_weight_derivations(
        _build_transition_edges(segments), {goal}
    )[goal].audit
    return [
        transitions[ord(encoded_rank)]
        for transitions, encoded_rank in zip(segments, encoded_ranks)
    ]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _build_edit_edges(role_pattern: str, costs: EditCosts) -> Iterator[Edge]:
    for position, symbol in enumerate(role_pattern):
        truncation_penalty = costs.truncated if symbol.isupper() else 0
        for state, next_states in _VALID_TRANSITIONS.items():
            node = (position, state)
            expected_state = next_states[_expected_role(state)[0]]
            yield Edge(node, (position, expected_state), costs.insert, "I")
            if symbol.lower() in next_states:
                yield Edge(
                    node,
                    (position + 1, next_states[symbol.lower()]),
                    truncation_penalty,
                    "" if symbol == END else "K",
                )
            if symbol != END:
                yield Edge(node, (position + 1, state), costs.delete, "D")
            if symbol not in (END, MUST_GO):
                yield Edge(
                    node,
                    (position + 1, expected_state),
                    costs.rerole + truncation_penalty,
                    "R",
                )


def _build_transition_edges(
    segments: Sequence[Sequence[SegmentTransition]],
) -> Iterator[Edge]:
    """Yield one edge per segment transition, labeled with its rank instead of its edit script.

    Turns are only inserted before a row, so a segment's scripts are prefix-free and the first differing rank breaks ties.
    """
    for position, transitions in enumerate(segments):
        for rank, (entry_state, exit_state, cost) in enumerate(transitions):
            yield Edge(
                (position, entry_state), (position + 1, exit_state), cost, chr(rank)
            )


def _solve_transitions(edges: Iterator[Edge], length: int) -> list[SegmentTransition]:
    min_weights = find_min_weight_derivations(
        edges,
        {
            (entry_state, (length, exit_state))
            for entry_state in _VALID_TRANSITIONS
            for exit_state in (*_VALID_TRANSITIONS, CLOSED)
        },
    )
    ranked = sorted(
        (edit_script, entry_state, exit_state, cost)
        for (entry_state, (_, exit_state)), (cost, edit_script) in min_weights.items()
    )
    return [SegmentTransition(*transition) for _, *transition in ranked]
