"""Brute-force reference implementations of the operators."""

from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def find_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
