"""Assemble the boundary edges of one map tile into polygons. Points are (lon, lat) in degrees."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

Point = tuple[float, float]
Ring = list[Point]


def assemble_polygons(edges: Iterable[tuple[Point, Point]]) -> list[list[Ring]]:
    """Build polygons (shell first, then holes) from directed edges with the interior on the left."""
    rings = sorted(_trace_rings(edges), key=area_on_sphere)
    polygons = [[ring] for ring in rings if area_on_sphere(ring) > 0]
    for hole in rings[: len(rings) - len(polygons)]:
        edge_midpoint = np.mean(hole[:2], axis=0)
        for (
            polygon
        ) in (
            polygons
        ):  # Smallest first, so each hole goes to the innermost enclosing shell.
            if _contains_point(polygon[0], edge_midpoint):
                polygon.append(hole)
                break
    return polygons[::-1]


def area_on_sphere(ring: Ring) -> float:
    """Return the signed area in equatorial square degrees; negative for a clockwise ring."""
    lon, lat = np.array([*ring, ring[0]]).T
    lon, lat = lon - lon[0], np.radians(lat)
    midpoint_terms = (lon[1:] + lon[:-1]) / 2 * np.cos((lat[1:] + lat[:-1]) / 2)
    vertex_terms = lon * np.cos(lat)
    # Green's theorem, with Simpson's rule along each edge.
    return math.degrees(
        np.sum(
            (vertex_terms[1:] + 4 * midpoint_terms + vertex_terms[:-1])
            / 6
            * np.diff(lat)
        )
    )


def to_wkt(rings: list[Ring]) -> str:
    """Format a polygon as well-known text (WKT)."""
    closed_rings = (
        ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) for ring in rings
    )
    return f"POLYGON (({'), ('.join(closed_rings)}))"


def _trace_rings(edges: Iterable[tuple[Point, Point]]) -> Iterator[Ring]:
    """Yield simple closed rings, taking the leftmost turn where boundaries share a vertex."""
    successors = defaultdict(list)
    for start, end in sorted(edges):
        successors[start].append(end)
    for start in list(successors):
        path, prev_point, point = {start: None}, start, start
        while successors[point]:
            next_point = max(
                successors[point],
                key=lambda candidate: _turn_angle(prev_point, point, candidate),
            )
            successors[point].remove(next_point)
            if next_point in path:
                ring = []
                while next_point in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[next_point] = None
            prev_point, point = point, next_point


def _turn_angle(prev_point: Point, point: Point, next_point: Point) -> float:
    ax = point[0] - prev_point[0]
    ay = point[1] - prev_point[1]
    bx = next_point[0] - point[0]
    by = next_point[1] - point[1]
    return math.atan2(ax * by - ay * bx, ax * bx + ay * by)


def _contains_point(ring: Ring, point: np.ndarray) -> bool:
    x, y = (np.array([*ring, ring[0]]) - point).T
    crosses = (y[:-1] > 0) != (y[1:] > 0)
    on_right = (x[:-1] * y[1:] - x[1:] * y[:-1]) * np.diff(y) > 0
    return bool(np.count_nonzero(crosses & on_right) % 2)
