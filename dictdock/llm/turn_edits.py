"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using square-root checkpointing.

Each row is encoded as one *mark*: the initial of its role (``s``, ``u``, ``a``, or ``x`` for any other), in upper case
if the row is truncated, or ``DOOMED`` if it must be deleted. A backward dynamic programming pass computes the remaining
cost from each of the four states, and checkpoints that vector once per block of about sqrt(n) rows. The forward pass
recomputes one block at a time and takes the alphabetically first edit that preserves the minimum cost. An edit's letter
determines the next state, so this greedy choice yields the lexicographically smallest minimum-cost edit script.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf, isqrt
from typing import NamedTuple

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1
DOOMED, END = "-", "$"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# The expected role and the next state, indexed by current state.
_EXPECTED_TRANSITIONS = [
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
]

type Costs = Sequence[float]
type Crossing = tuple[int, int, int]


class Edit(NamedTuple):
    """An edit operation: its ``letter`` code, ``cost``, resulting ``state``, and the ``role`` it assigns, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


def _candidate_row_edits(mark: str, state: int) -> list[Edit]:
    """Return the edits that consume a row, sorted by letter. ``END`` can only be consumed in an accepting state."""
    if mark == END:
        return [Edit("", 0, state)] if state in (START, AFTER_ASSISTANT) else []
    edits = [Edit("D", DELETE_COST, state)]
    if mark != DOOMED:
        (role, next_state), truncation_cost = (
            _EXPECTED_TRANSITIONS[state],
            TRUNCATION_COST * mark.isupper(),
        )
        if mark.lower() == role[0]:
            edits.append(Edit("K", truncation_cost, next_state))
        elif mark.lower() == "s" and state == START:
            edits.append(Edit("K", truncation_cost, AFTER_SYSTEM))
        edits.append(Edit("R", REROLE_COST + truncation_cost, next_state, role))
    return edits


_INSERT_EDITS = [
    Edit("I", INSERT_COST, next_state, role)
    for role, next_state in _EXPECTED_TRANSITIONS
]
_ROW_EDITS_BY_MARK = {
    mark: [_candidate_row_edits(mark, state) for state in STATES]
    for mark in "suaxSUAX" + DOOMED + END
}


def find_min_cost_edits(
    marks: str, start_state: int = START, end_state: int | None = None
) -> Iterator[Edit]:
    """Yield the minimum-cost edits from ``start_state`` to ``end_state``, or nothing if it is unreachable.

    If ``end_state`` is omitted, these rows end the conversation, which may require trailing inserts.
    """
    if end_state is None:
        marks += END
    block_size = isqrt(len(marks)) + 1
    checkpoints = []
    costs = [0 if end_state in (None, state) else inf for state in STATES]
    for offset in reversed(range(0, len(marks), block_size)):
        checkpoints.append(costs)
        costs = _compute_row_costs(marks[offset : offset + block_size], costs)[0]
    if costs[start_state] == inf:
        return
    state = start_state
    for offset in range(0, len(marks), block_size):
        block_marks = marks[offset : offset + block_size]
        row_costs = _compute_row_costs(block_marks, checkpoints.pop())
        for mark, before, after in zip(block_marks, row_costs, row_costs[1:]):
            while (
                edit := _first_optimal_edit(mark, state, before, after)
            ).letter == "I":
                state = edit.state
                yield edit
            state = edit.state
            if mark != END:
                yield edit


def crossings(marks: str) -> list[Crossing]:
    """Return each feasible (start state, end state, cost) transition over a segment of rows, sorted by edit script."""
    paths = (
        (list(find_min_cost_edits(marks, start, end)), start, end)
        for start in STATES
        for end in STATES
    )
    scripts = (
        ("".join(e.letter for e in edits), *states, sum(e.cost for e in edits))
        for edits, *states in paths
        if edits
    )
    return [entry[1:] for entry in sorted(scripts)]


def resolve_boundary_states(
    segments: Sequence[Sequence[Crossing]],
) -> list[tuple[int, int | None]]:
    """Return each segment's start and end state in a conversation's optimal repair, given their ``crossings``."""

    def compute_segment_costs(after: Costs, transitions: Sequence[Crossing]) -> Costs:
        return [
            min(
                (
                    cost + after[end]
                    for start, end, cost in transitions
                    if start == state
                ),
                default=inf,
            )
            for state in STATES
        ]

    checkpoints = [
        *accumulate(
            reversed(segments),
            compute_segment_costs,
            initial=_compute_previous_costs([0] * len(STATES), END),
        )
    ][::-1]
    states = [START]
    for transitions, before, after in zip(segments[:-1], checkpoints, checkpoints[1:]):
        state = states[-1]
        states.append(
            next(
                end
                for start, end, cost in transitions
                if start == state and cost + after[end] == before[state]
            )
        )
    return list(zip(states, [*states[1:], None]))


def _compute_row_costs(marks: str, after: Costs) -> list[Costs]:
    """Return the remaining-cost vectors before each row and after the last one."""
    return [*accumulate(reversed(marks), _compute_previous_costs, initial=after)][::-1]


def _compute_previous_costs(after: Costs, mark: str) -> Costs:
    costs = [
        min([edit.cost + after[edit.state] for edit in edits], default=inf)
        for edits in _ROW_EDITS_BY_MARK[mark]
    ]
    # Inserts lead to AFTER_USER, and further inserts only cycle back to it, so that state is finalized first.
    for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
        costs[state] = min(
            costs[state], INSERT_COST + costs[_INSERT_EDITS[state].state]
        )
    return costs


def _first_optimal_edit(mark: str, state: int, before: Costs, after: Costs) -> Edit:
    optimal_edits = [
        edit
        for edit in _ROW_EDITS_BY_MARK[mark][state]
        if edit.cost + after[edit.state] == before[state]
    ]
    if INSERT_COST + before[_INSERT_EDITS[state].state] == before[state]:
        optimal_edits.append(_INSERT_EDITS[state])
    return min(optimal_edits)
