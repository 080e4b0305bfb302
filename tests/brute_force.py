"""Brute-force reference implementations of the library's algorithms."""

import json
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np


def parse_json_object(text: str) -> dict | None:
    """Parse `text` as a JSON object, allowing single quotes. Return None if it is not a valid object."""

    def to_double_quoted(literal: re.Match) -> str:
        replacements = {"\\'": "'", '"': '\\"'}
        return (
            '"'
            + re.sub(
                r'\\.|"',
                lambda match: replacements.get(match[0], match[0]),
                literal[0][1:-1],
            )
            + '"'
        )

    try:
        value = json.loads(
            re.sub(r"""(["'])(?:\\.|(?!\1)[^\\])*\1""", to_double_quoted, text),
            parse_constant=int,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1_rad, lat2_rad, delta_lat, delta_lon = map(
        math.radians, (lat1, lat2, lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        math.sin(delta_lat / 2) ** 2
        + math.cos(lat1_rad) * math.cos(lat2_rad) * math.sin(delta_lon / 2) ** 2
    )
    return math.asin(math.sqrt(min(max(haversine, 0), 1))) * 12756


def nearest(
    point: tuple[float, float], sites: Sequence[tuple[str, float, float]]
) -> tuple:
    """Return (km, site) for the nearest site. Distances are rounded so sites at a pole tie regardless of longitude."""
    return min(
        ((round(km(*point, lat, lon), 9), site) for site, lat, lon in sites),
        default=(None, None),
    )


def simplify_track(
    track: Sequence[tuple[int, float, float]], tolerance_km: float
) -> list[tuple]:
    """Simplify a time-ordered track, returning (time, lat, lon, dropped_before) for each retained point."""

    def interpolation_error(first: int, index: int, last: int) -> float:
        (start, lat1, lon1), (time, lat, lon), (end, lat2, lon2) = (
            track[first],
            track[index],
            track[last],
        )
        fraction = (time - start) / (end - start)
        return km(
            lat,
            lon,
            lat1 + fraction * (lat2 - lat1),
            lon1 + fraction * ((lon2 - lon1 + 180) % 360 - 180),
        )

    def simplify_segment(first: int, last: int) -> list[int]:
        farthest = max(
            range(first + 1, last),
            key=lambda index: interpolation_error(first, index, last),
            default=None,
        )
        if (
            farthest is None
            or interpolation_error(first, farthest, last) <= tolerance_km
        ):
            return []
        return [
            *simplify_segment(first, farthest),
            farthest,
            *simplify_segment(farthest, last),
        ]

    retained_indices = sorted({0, len(track) - 1, *simplify_segment(0, len(track) - 1)})
    return [
        (*track[index], index - previous - 1)
        for previous, index in zip([-1, *retained_indices], retained_indices)
    ]


def pagerank(weights: Mapping[tuple[str, str], int]) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def shortest_paths(
    lengths: Mapping[tuple[str, str], float], start: str
) -> dict[str, float]:
    distances, frontier = {}, {start: 0.0}
    while frontier:
        node = min(frontier, key=frontier.get)
        distances[node] = frontier.pop(node)
        for (src, dst), length in lengths.items():
            if src == node and dst not in distances:
                frontier[dst] = min(
                    frontier.get(dst, math.inf), distances[node] + length
                )
    return distances


def modularity(
    weights: Mapping[tuple[str, str], int], community: Mapping[str, object]
) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    strength = Counter()
    for (src, dst), weight in weights.items():
        internal_weight += weight * (community[src] == community[dst])
        strength[community[src]] += weight
        strength[community[dst]] += weight
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )
