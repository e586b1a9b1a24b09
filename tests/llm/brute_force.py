"""Plain Python reference implementations shared by the corpus operator tests."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from itertools import combinations, cycle

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def all_pairs_components(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def reference_allocation(sizes):
    """Compute per-source targets for cyclic weights 1, 2, 3, capping one source at a time."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = [name for name in uncapped if targets[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | capped
        capped[over_cap[0]] = 3 * sizes[over_cap[0]]


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else 1), rule_index, kind, match.end(1))
        for rule_index, (kind, pattern, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
