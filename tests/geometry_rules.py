"""Pure-Python reference implementations of the boundary rules, used to verify the Spark jobs."""

import json
import math
from collections import defaultdict
from fractions import Fraction
from itertools import groupby, pairwise


def parse_usable_polygons(text):
    """Parse GeoJSON text into a list of polygons, or return None if the geometry is unusable."""

    def is_position(position):
        return isinstance(position, list) and [
            type(coord) in (int, float) for coord in position
        ] == [True, True]

    def is_ring(ring):
        return (
            isinstance(ring, list)
            and len(ring) >= 4
            and ring[0] == ring[-1]
            and all(map(is_position, ring))
        )

    try:
        geometry = json.loads(text, parse_constant=str)
        polygons = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }[geometry["type"]]
        return (
            polygons
            if polygons
            and all(rings and all(map(is_ring, rings)) for rings in polygons)
            else None
        )
    except (TypeError, ValueError, KeyError):
        return None


def _distance_to_segment(point, start, end):
    direction = (end[0] - start[0], end[1] - start[1])
    length_sq = direction[0] ** 2 + direction[1] ** 2
    t = (
        ((point[0] - start[0]) * direction[0] + (point[1] - start[1]) * direction[1])
        / length_sq
        if length_sq
        else 0
    )
    t = min(1, max(0, t))
    return math.dist(point, (start[0] + t * direction[0], start[1] + t * direction[1]))


def simplify_ring_indices(ring, tolerance=0.003):
    """Return the indices of the vertices retained by Douglas-Peucker simplification."""

    def simplify_range(first, last):
        farthest = max(
            range(first + 1, last),
            key=lambda i: _distance_to_segment(ring[i], ring[first], ring[last]),
            default=first,
        )
        if _distance_to_segment(ring[farthest], ring[first], ring[last]) <= tolerance:
            return []
        return [
            *simplify_range(first, farthest),
            farthest,
            *simplify_range(farthest, last),
        ]

    retained = [0, *simplify_range(0, len(ring) - 1), len(ring) - 1]
    return retained if len(retained) >= 4 else list(range(len(ring)))


def snap_rings(polygons, grid_size=0.0001):
    """Simplify and snap rings to a grid, returning the remaining rings keyed by (polygon index, ring index)."""
    snapped_rings = {}
    for polygon_idx, rings in enumerate(polygons):
        for ring_idx, ring in enumerate(rings):
            points = [
                tuple(round(degrees / grid_size) for degrees in ring[i])
                for i in simplify_ring_indices(ring)
            ]
            points = [
                point
                for point, previous in zip(points, [None, *points])
                if point != previous
            ]
            if len(points) >= 4 and (
                ring_idx == 0 or (polygon_idx, 0) in snapped_rings
            ):
                snapped_rings[polygon_idx, ring_idx] = points
    return snapped_rings


def simplify_shared_border_indices(rings, tolerance=0.003):
    """Return the retained vertex indices for each ring of a layer, simplifying shared borders consistently."""
    rings, neighbors = [list(map(tuple, ring)) for ring in rings], defaultdict(set)
    for start, end in (
        edge for ring in rings for edge in pairwise(ring) if edge[0] != edge[1]
    ):
        neighbors[start].add(end)
        neighbors[end].add(start)
    junctions = {ring[0] for ring in rings} | {
        point for point, adjacent in neighbors.items() if len(adjacent) > 2
    }

    def simplify_range(ring, first, last):
        candidates = [
            (
                -_distance_to_segment(ring[i], *sorted([ring[first], ring[last]])),
                ring[i],
                i,
            )
            for i in range(first + 1, last)
        ]
        if not candidates or -min(candidates)[0] <= tolerance:
            return []
        return [
            *simplify_range(ring, first, farthest := min(candidates)[2]),
            farthest,
            *simplify_range(ring, farthest, last),
        ]

    def split_into_arcs(ring):
        for first, last in pairwise(
            i for i, point in enumerate(ring) if point in junctions
        ):
            points = tuple(point for point, _ in groupby(ring[first : last + 1]))
            yield min(points, points[::-1]), range(first + 1, last + 1), [
                *simplify_range(ring, first, last),
                last,
            ]

    arcs_by_ring = [list(split_into_arcs(ring)) for ring in rings]
    preserved_arcs = {
        arc
        for arcs in arcs_by_ring
        if sum(len(retained) for _, _, retained in arcs) < 3
        for arc, _, _ in arcs
    }
    return [
        [
            0,
            *[
                i
                for arc, indices, retained in arcs
                for i in (indices if arc in preserved_arcs else retained)
            ],
        ]
        for arcs in arcs_by_ring
    ]


def contains(polygons, x, y):
    """Return whether a point is inside a multipolygon or on its boundary, using exact arithmetic."""

    def locate_point(ring):
        crossings = 0
        for start, end in (
            edge for edge in pairwise(ring) if min(edge[0][1], edge[1][1]) <= y
        ):
            (y1, x1), (y2, x2) = sorted(
                (Fraction(point[1]), Fraction(point[0])) for point in (start, end)
            )
            if y1 == y == y2 and x1 <= x <= x2:
                return "on"
            if y <= y2 and y1 < y2:
                if (crossing_x := x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)) == x:
                    return "on"
                crossings += y < y2 and crossing_x < x
        return "inside" if crossings % 2 else "outside"

    return any(
        locate_point(exterior) != "outside" and "inside" not in map(locate_point, holes)
        for exterior, *holes in polygons
    )
