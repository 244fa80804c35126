"""Convert a location's boundary edges to a well-known text (WKT) geometry."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthgrid.functions.hexgrid import MICRODEGREES_PER_DEGREE
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

HALF_GLOBE = 180 * MICRODEGREES_PER_DEGREE
SHAPE_TYPE = pa.struct(
    {"geom": pa.string(), "n_pieces": pa.int32(), "n_holes": pa.int32()}
)

Vertex = tuple[int, int]
Ring = list[Vertex]


def _trace_rings(successor: dict[Vertex, Vertex]) -> Iterator[Ring]:
    """Yield closed rings, each starting at its smallest (x, y) vertex, sorted by that vertex."""
    for start in sorted(successor):
        ring = [start]
        while ring[-1] in successor:
            ring.append(successor.pop(ring[-1]))
        if len(ring) > 1:
            yield ring


def _is_shell(ring: Ring) -> bool:
    """Return whether the ring is counter-clockwise, i.e. turns left at its smallest vertex."""
    (ax, ay), (bx, by), (cx, cy) = ring[-2], ring[0], ring[1]
    return (bx - ax) * (cy - by) > (by - ay) * (cx - bx)


def _contains_point(shell: np.ndarray, point: Vertex) -> bool:
    """Return whether the point is inside the shell, using ray casting (even-odd rule)."""
    x, y = (shell - point).T
    crosses_axis = (y[:-1] > 0) != (y[1:] > 0)
    right_of_point = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return bool(np.count_nonzero(crosses_axis & right_of_point) % 2)


def _group_into_polygons(rings: list[Ring]) -> list[list[Ring]]:
    """Group rings into polygons, each a shell followed by its holes.

    A hole belongs to its innermost enclosing shell, which is the one that starts furthest east.
    """
    polygons = [[ring] for ring in rings if _is_shell(ring)]
    holes = [ring for ring in rings if not _is_shell(ring)]
    if len(polygons) == 1:
        return [polygons[0] + holes]
    if holes:
        shells = [np.array(polygon[0]) for polygon in polygons]
        bbox_mins = np.array([shell.min(axis=0) for shell in shells])
        bbox_maxs = np.array([shell.max(axis=0) for shell in shells])
        for hole in holes:
            candidates = np.flatnonzero(
                ((bbox_mins < hole[0]) & (hole[0] < bbox_maxs)).all(axis=1)
            )
            shell_index = next(
                i for i in candidates[::-1] if _contains_point(shells[i], hole[0])
            )
            polygons[shell_index].append(hole)
    return polygons


def _format_degrees(microdegrees: np.ndarray) -> pa.Array:
    """Format microdegrees as degree strings with six decimal places."""
    return (
        pa.array(microdegrees)
        .cast(pa.decimal128(19, 0))
        .view(pa.decimal128(19, 6))
        .cast(pa.string())
    )


def _build_geometry(
    starts: list[Vertex], ends: list[Vertex], wkt_coords: list[str]
) -> tuple[str, int, int]:
    polygons = _group_into_polygons(list(_trace_rings(dict(zip(starts, ends)))))
    vertex_to_wkt = dict(zip(starts, wkt_coords)).get
    parts = [
        "), (".join(", ".join(map(vertex_to_wkt, ring)) for ring in polygon)
        for polygon in polygons
    ]
    body = f"(({')), (('.join(parts)}))"
    geom = f"POLYGON {body}" if len(parts) == 1 else f"MULTIPOLYGON ({body})"
    return geom, len(polygons), sum(len(polygon) - 1 for polygon in polygons)


def _build_geometries(outlines: pa.Array) -> pa.Array:
    """Build a geometry for each outline in a batch.

    Longitude shifting and coordinate formatting are vectorized; only ring assembly runs in Python.
    """
    x, y, to_x, to_y = (
        field.to_numpy().astype(np.int64) for field in outlines.flatten().flatten()
    )
    edge_counts = outlines.value_lengths().to_numpy()
    offsets = np.cumsum(edge_counts) - edge_counts
    crosses_antimeridian = (
        np.maximum.reduceat(x, offsets) - np.minimum.reduceat(x, offsets) > HALF_GLOBE
    )
    x, to_x = (
        lng
        + 2 * HALF_GLOBE * (np.repeat(crosses_antimeridian, edge_counts) & (lng < 0))
        for lng in (x, to_x)
    )
    wkt_coords = pc.binary_join_element_wise(
        _format_degrees(x), _format_degrees(y), " "
    )

    def build_shape(edge_slice: slice) -> tuple[str, int, int]:
        endpoints = (
            list(zip(a[edge_slice].tolist(), b[edge_slice].tolist()))
            for a, b in ((x, y), (to_x, to_y))
        )
        return _build_geometry(*endpoints, np.asarray(wkt_coords[edge_slice]).tolist())

    return pa.array(
        [
            build_shape(slice(offset, offset + n))
            for offset, n in zip(offsets, edge_counts)
        ],
        SHAPE_TYPE,
    )


def edges_to_geometry(edges: Column) -> Column:
    """Convert an array of (x, y, to_x, to_y) edges to a struct of `geom`, `n_pieces` and `n_holes`.

    Coordinates are in microdegrees, with the interior to the left of each edge. At most three
    cells meet at a vertex, so each vertex has one outgoing edge and rings never touch. Geometries
    that cross the antimeridian are written with longitudes above 180.
    """
    return F.arrow_udf(_build_geometries, "geom string, n_pieces int, n_holes int")(
        edges
    )
