"""Find the minimum-cost edits that make roles alternate, using depth-first branch and bound.

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs.
Each turn is a *stage* that defines transitions between the states of that grammar. A solved run of
turns is also a stage, so the same search combines the runs of a long conversation.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from typing import NamedTuple

START, INSTRUCTED, ASKED, ANSWERED, END = STATES = range(5)

DELETE, INSERT, KEEP, REROLE = "DIKR"
# A *shape* encodes a run of turns: each turn's role initial followed by one of these status marks.
SOUND, TRUNCATED, UNUSABLE = "+", "~", "-"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping is free; ``truncated`` is added for a retained truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Move(NamedTuple):
    before: int
    audit: str
    after: int
    cost: int


# Outgoing moves per state, sorted by audit. Within a state, no audit is a prefix of another.
Stage = list[list[Move]]
# The best path through a run for each pair of states, as (before, after, cost) in audit order.
TransitionCosts = list[tuple[int, int, int]]


def find_min_cost_path(
    stages: Sequence[Stage], entry: int, goal: int
) -> tuple[int, str] | None:
    """Return the minimum ``(cost, audit)`` through all stages, or None if no path exists.

    Prefixes are popped in audit order, so one that reaches a node at no lower cost than an earlier
    prefix is dominated. A node is reopened only for a lower cost.
    """
    bounds = _suffix_bounds(stages, goal)
    if entry not in bounds[0]:
        return None
    incumbent = _find_greedy_path(stages, bounds, entry)
    best_costs: list[dict[int, int]] = [{} for _ in bounds]
    stack = [(0, entry, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        if (cost + bounds[depth][state], audit) >= incumbent:
            continue
        if cost >= best_costs[depth].get(state, math.inf):
            continue
        best_costs[depth][state] = cost
        if depth == len(stages):
            incumbent = (cost, audit)
            continue
        for move in reversed(stages[depth][state]):
            if move.after in bounds[depth + 1]:
                stack.append(
                    (depth + 1, move.after, cost + move.cost, audit + move.audit)
                )
    return incumbent


def build_turn_stages(shape: str, is_last: bool, costs: EditCosts) -> list[Stage]:
    """Build one stage per turn, plus a terminal stage for a conversation's last run."""
    stages = [_build_turn_stage(*turn, costs) for turn in zip(shape[::2], shape[1::2])]
    if is_last:
        missing_turns = {START: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}.items()
        final_moves = (
            Move(state, INSERT * n, END, n * costs.insert) for state, n in missing_turns
        )
        stages.append(_build_stage(final_moves))
    return stages


def build_run_stages(runs: Iterable[TransitionCosts]) -> list[Stage]:
    """Build one stage per solved run, encoding each audit as one order-preserving character."""
    return [
        _build_stage(
            Move(source, chr(i), target, cost)
            for i, (source, target, cost) in enumerate(run)
        )
        for run in runs
    ]


def compute_transition_costs(stages: Sequence[Stage]) -> TransitionCosts:
    """Solve a run for every pair of entry and goal states, since its neighbours are unknown."""
    transitions = [
        Move(source, best[1], target, best[0])
        for source in range(END)
        for target in STATES
        if (best := find_min_cost_path(stages, source, target))
    ]
    return [(move.before, move.after, move.cost) for move in sorted(transitions)]


def boundaries(
    runs: Sequence[TransitionCosts], entry: int, goal: int
) -> list[tuple[int, int]]:
    """Return the entry and goal states of each consecutive run on the optimal path."""
    _, codes = find_min_cost_path(build_run_stages(runs), entry, goal)
    return [tuple(run[ord(code)][:2]) for run, code in zip(runs, codes)]


def replay_audit(
    shape: str, entry: int, audit: str
) -> list[tuple[str, int | None, str | None]]:
    """Apply an audit and return the resulting turns as (edit, original index, new role if any)."""
    turns, state, index = [], entry, 0
    for edit in audit:
        if edit == KEEP:
            turns.append((edit, index, None))
            state = _state_after_keep(state, shape[2 * index])
        elif edit != DELETE:
            turns.append(
                (edit, index if edit == REROLE else None, _expected_role(state))
            )
            state = _state_after_expected_role(state)
        index += edit != INSERT
    return turns


def _suffix_bounds(stages: Sequence[Stage], goal: int) -> list[dict[int, int]]:
    """Compute a lower bound on the remaining cost for each depth and state that can reach the goal.

    The bound only tracks which role is next, so it ignores where a system turn is allowed.
    """
    bounds = [{goal: 0}]
    for stage in reversed(stages):
        next_bounds = bounds[-1]
        min_costs = {
            state: min(costs)
            for state, moves in enumerate(stage)
            if (
                costs := [
                    move.cost + next_bounds[move.after]
                    for move in moves
                    if move.after in next_bounds
                ]
            )
        }
        user_turn_bound = min(
            (cost for state, cost in min_costs.items() if state != ASKED), default=0
        )
        bounds.append(
            {
                state: cost if state == ASKED else user_turn_bound
                for state, cost in min_costs.items()
            }
        )
    return bounds[::-1]


def _find_greedy_path(
    stages: Sequence[Stage], bounds: list[dict[int, int]], state: int
) -> tuple[int, str]:
    """Find an initial incumbent by always taking the move with the lowest estimated total cost."""
    cost, audit = 0, ""
    for stage, next_bounds in zip(stages, bounds[1:]):
        feasible = (move for move in stage[state] if move.after in next_bounds)
        move = min(
            feasible,
            key=lambda candidate: candidate.cost + next_bounds[candidate.after],
        )
        state, cost, audit = move.after, cost + move.cost, audit + move.audit
    return cost, audit


@lru_cache(maxsize=256)
def _build_turn_stage(initial: str, mark: str, costs: EditCosts) -> Stage:
    """Build the moves for one turn, with up to two insertions before it. More are never optimal."""
    penalty = costs.truncated if mark == TRUNCATED else 0

    def generate_moves(source: int) -> Iterator[Move]:
        state = source
        for num_inserts in range(3):
            audit = INSERT * num_inserts
            cost = num_inserts * costs.insert
            yield Move(source, audit + DELETE, state, cost + costs.delete)
            if mark != UNUSABLE:
                yield Move(
                    source,
                    audit + REROLE,
                    _state_after_expected_role(state),
                    cost + costs.rerole + penalty,
                )
                if (next_state := _state_after_keep(state, initial)) is not None:
                    yield Move(source, audit + KEEP, next_state, cost + penalty)
            state = _state_after_expected_role(state)

    all_moves = (move for source in range(END) for move in generate_moves(source))
    worst_first = sorted(
        all_moves, key=lambda move: (move.cost, move.audit), reverse=True
    )
    return _build_stage(
        {(move.before, move.after): move for move in worst_first}.values()
    )


def _build_stage(moves: Iterable[Move]) -> Stage:
    sorted_moves = sorted(moves)
    return [
        [move for move in sorted_moves if move.before == state] for state in range(END)
    ]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _state_after_keep(state: int, initial: str) -> int | None:
    if state == START and initial == "s":
        return INSTRUCTED
    return (
        _state_after_expected_role(state)
        if initial == _expected_role(state)[0]
        else None
    )
