"""Knuth's algorithm for minimum-weight derivations in a weighted hypergraph (Information Processing Letters, 1977).

There are two kinds of item. A *move* is an edge: a series of edits from one (position, state) node to another.
A *prefix* asserts that the sequence before a position can be edited to lead from an entry state to another state.
Moves and empty prefixes are the axioms, and the only inference rule has two premises:

    prefix(entry, a)    move(a, b)
    ------------------------------    (cost, audit) = (sum of the costs, concatenation of the audits)
           prefix(entry, b)

The agenda is a priority queue ordered by cost, then kind (moves before prefixes), then audit. A conclusion never weighs
less than its premises, and lowering a premise's weight never raises the conclusion's, because two equal-cost audits of
the same item are never prefixes of each other. The rule is therefore a superior function, and an item's weight is final
the first time it is popped.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# (position in the sequence, state)
Node = tuple[int, int]

_MOVE, _PREFIX = range(2)


class Weight(NamedTuple):
    cost: int
    audit: str


class Edge(NamedTuple):
    source: Node
    target: Node
    cost: int
    audit: str


def find_min_weight_derivations(
    edges: Iterable[Edge], goals: Collection[tuple[int, Node]]
) -> dict[tuple[int, Node], Weight]:
    """Return the minimum weight of each derivable goal. A goal is a prefix, identified by its entry state and end node.

    The search stops as soon as all goals are finalized.
    """
    agenda = [
        (edge.cost, _MOVE, edge.audit, edge.source, edge.target) for edge in edges
    ]
    agenda += [
        (0, _PREFIX, "", entry_state, (0, entry_state))
        for entry_state in {entry_state for entry_state, _ in goals}
    ]
    heapify(agenda)
    edges_by_source = defaultdict(dict)
    prefixes_by_node = defaultdict(dict)
    goal_weights = {}
    while agenda and len(goal_weights) < len(goals):
        cost, kind, audit, origin, node = heappop(agenda)
        if kind == _MOVE and node not in edges_by_source[origin]:
            edges_by_source[origin][node] = Weight(cost, audit)
            for entry_state, prefix in prefixes_by_node[origin].items():
                heappush(
                    agenda,
                    (
                        prefix.cost + cost,
                        _PREFIX,
                        prefix.audit + audit,
                        entry_state,
                        node,
                    ),
                )
        elif kind == _PREFIX and origin not in prefixes_by_node[node]:
            prefixes_by_node[node][origin] = Weight(cost, audit)
            if (origin, node) in goals:
                goal_weights[origin, node] = Weight(cost, audit)
            for target, edge in edges_by_source[node].items():
                heappush(
                    agenda,
                    (cost + edge.cost, _PREFIX, audit + edge.audit, origin, target),
                )
    return goal_weights
