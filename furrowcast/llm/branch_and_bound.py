"""Depth-first branch-and-bound search over a sequence of steps in a small state space."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition within a step. `label` is unique among those with the same source."""

    label: str | int
    cost: int
    target: int


class Route(NamedTuple):
    """A path with one transition per step. Routes sort by cost, then lexicographically by label."""

    cost: int
    moves: tuple[Transition, ...]


# Maps each state to its outgoing transitions.
Step = Mapping[int, Sequence[Transition]]


def suffix_bounds(steps: Sequence[Step]) -> list[float]:
    """Return a lower bound on the cost of each suffix of `steps`.

    The suffix is partitioned into single steps and pairs, each relaxed to start in any state.
    The partition with the highest total cost gives the bound.
    """
    bounds = [0.0] * (len(steps) + 1)
    for i in reversed(range(len(steps))):
        moves = [move for outgoing in steps[i].values() for move in outgoing]
        bounds[i] = bounds[i + 1] + min(move.cost for move in moves)
        if i + 1 < len(steps):
            pair_costs = (
                a.cost + b.cost for a in moves for b in steps[i + 1].get(a.target, ())
            )
            bounds[i] = max(
                bounds[i], bounds[i + 2] + min(pair_costs, default=math.inf)
            )
    return bounds


def best_route(
    steps: Sequence[Step], lower_bounds: Sequence[float], source: int, target: int
) -> Route | None:
    """Return the minimum-cost route from `source` to `target`, or None if no route exists.

    A search node is a (depth, state) pair. A prefix is pruned if another reached the same node with
    a smaller (cost, labels), or if its cost plus the lower bound on the remaining steps cannot beat
    the incumbent. The incumbent is optimal once the stack is empty.
    """
    incumbent: Route | None = None
    best_prefixes: dict[tuple[int, int], Route] = {}
    stack = [(Route(0, ()), source)]
    while stack:
        prefix, state = stack.pop()
        depth = len(prefix.moves)
        if incumbent and (prefix.cost + lower_bounds[depth], prefix.moves) >= incumbent:
            continue
        if best_prefixes.get((depth, state), prefix) < prefix:
            continue
        best_prefixes[depth, state] = prefix
        if depth == len(steps):
            incumbent = prefix if state == target else incumbent
            continue
        children = [
            (Route(prefix.cost + move.cost, (*prefix.moves, move)), move.target)
            for move in steps[depth].get(state, ())
        ]
        stack += sorted(children, reverse=True)
    return incumbent
