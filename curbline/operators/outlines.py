"""Topology-preserving simplification of zone outlines for web maps.

Rings are split at border junctions, and each arc is simplified with Douglas-Peucker in a fixed
direction, so adjacent zones keep the same vertices and no gaps appear. A shortcut that would move
a retained vertex of any ring to its other side is reverted, which preserves holes and islands
(A. Saalfeld, "Topologically Consistent Line Simplification with the Douglas-Peucker Algorithm",
1999). Adjacent zones must have identical vertices along their shared border.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.distributed.kernels import ring_significance
from curbline.distributed.scratch import checkpoint
from curbline.functions import geometry
from curbline.functions.sql import column_map, aliased_columns

# Zoom level at which a whole city fits on the dashboard map.
MAP_ZOOM = 9

_RING_KEY = ("objectid", "polygon_no", "ring_no")
_RING_WINDOW = f"PARTITION BY {', '.join(_RING_KEY)}"
_METRES_PER_PIXEL_AT_ZOOM_0 = 156_543.034


def metres_per_pixel(zoom: float, latitude: float) -> float:
    """Return the ground resolution of a web map with 256-pixel tiles."""
    return _METRES_PER_PIXEL_AT_ZOOM_0 * math.cos(math.radians(latitude)) / 2**zoom


def simplify_for_zoom(layer: DataFrame, zoom: float = MAP_ZOOM) -> DataFrame:
    """Simplify a map layer with coordinates in degrees, using a one-pixel tolerance at ``zoom``."""
    vertices = f"flatten(flatten({geometry.drop_null_parts('geometry')}))"
    # A pixel spans the fewest degrees at the latitude that is farthest from the equator.
    (latitude,) = (
        layer.selectExpr(f"inline({vertices})").selectExpr("max(abs(y))").first()
    )
    pixel_degrees = (
        360 / 256 * metres_per_pixel(zoom, latitude or 0) / _METRES_PER_PIXEL_AT_ZOOM_0
    )
    indexed = checkpoint(
        layer.withColumns(column_map(_row="monotonically_increasing_id()"))
    )
    shapes = indexed.selectExpr("_row AS objectid", "geometry")
    simplified = simplify_zone_outlines(shapes, pixel_degrees).selectExpr(
        "objectid _row", "geometry"
    )
    return indexed.drop("geometry").join(simplified, "_row").select(*layer.columns)


def simplify_zone_outlines(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify ``geometry`` with a maximum deviation of ``tolerance``, in coordinate units.

    All polygons and rings are preserved. Rings are closed and keep at least three vertices if they
    had that many. Null and empty parts are dropped. Adds ``n_vertices_before`` and
    ``n_vertices_after``.
    """
    vertices = _propagate_kept_vertices(
        _simplify_rings(_flag_junctions(_explode_ring_vertices(shapes)), tolerance)
    )
    while not (unsafe_spans := checkpoint(_find_unsafe_shortcuts(vertices))).isEmpty():
        flagged = vertices.join(unsafe_spans, [*_RING_KEY, "span"], "left")
        vertices = _propagate_kept_vertices(
            flagged.withColumns(column_map(kept="kept OR unsafe IS NOT NULL"))
        )

    def count_vertices(column: str) -> str:
        return f"size(flatten(flatten({geometry.drop_null_parts(column)})))"

    return (
        shapes.join(_assemble_geometry(vertices.filter("kept")), "objectid", "left")
        .withColumns(
            column_map(
                geometry="if(geometry IS NULL, NULL, coalesce(thinned, array()))",
                n_vertices_before=count_vertices("geometry"),
                n_vertices_after=count_vertices("thinned"),
            )
        )
        .drop("thinned")
    )


def _explode_ring_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per vertex with its ``neighbours``, dropping closing and repeated vertices."""
    prev_vertex = "ring[pmod(vertex_no - 1, size(ring))]"
    next_vertex = "ring[pmod(vertex_no + 1, size(ring))]"
    deduped_ring = f"filter(ring, (v, vertex_no) -> v <> {next_vertex})"
    return (
        shapes.selectExpr(
            "objectid",
            f"posexplode({geometry.drop_null_parts('geometry')}) AS (polygon_no, rings)",
        )
        .selectExpr("objectid", "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .withColumns(
            column_map(
                ring=f"coalesce(nullif({deduped_ring}, array()), slice(ring, 1, 1))"
            )
        )
        .selectExpr(
            *_RING_KEY,
            f"""inline(transform(ring, (v, vertex_no) -> named_struct(
                'vertex_no', vertex_no, 'x', v.x, 'y', v.y,
                'neighbours', sort_array(array({prev_vertex}, {next_vertex})))))""",
        )
    )


def _flag_junctions(vertices: DataFrame) -> DataFrame:
    """Add ``pinned``, which is true at junctions where rings sharing a vertex diverge."""
    point_window = "OVER (PARTITION BY x, y)"
    is_junction = f"min(neighbours) {point_window} <> max(neighbours) {point_window}"
    return vertices.withColumns(column_map(pinned=is_junction))


def _simplify_rings(vertices: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ring independently, flagging the retained vertices as ``kept``."""

    def simplify_ring(ring: pa.Table) -> pa.Table:
        ring = ring.sort_by("vertex_no")
        points = ring["x"].to_numpy() + 1j * ring["y"].to_numpy()
        significance = ring_significance(points, ring["pinned"].to_numpy())
        keep_mask = significance > tolerance
        # Restore vertices while the ring has zero area (too few vertices, or all collinear).
        for vertex_index in np.argsort(-significance, kind="stable"):
            offsets = points[keep_mask] - points[0]
            if (
                abs((offsets.conj() * np.roll(offsets, -1)).imag.sum())
                > 1e-9 * tolerance**2
            ):
                break
            keep_mask[vertex_index] = True
        return ring.append_column("kept", pa.array(keep_mask))

    vertices = vertices.drop("neighbours")
    return vertices.groupBy(*_RING_KEY).applyInArrow(
        simplify_ring, f"{vertices.schema.toDDL()}, kept boolean"
    )


def _propagate_kept_vertices(vertices: DataFrame) -> DataFrame:
    """Keep a point in every ring if any ring keeps it, and assign each vertex to a span.

    A vertex's ``span`` is the index of the nearest kept vertex at or before it on the ring.
    """
    last_kept_index = "max(if(kept, vertex_no, NULL))"
    span = (
        f"coalesce({last_kept_index} OVER ({_RING_WINDOW} ORDER BY vertex_no), "
        f"{last_kept_index} OVER ({_RING_WINDOW}))"
    )
    return checkpoint(
        vertices.selectExpr(
            *_RING_KEY,
            "vertex_no",
            "x",
            "y",
            "bool_or(kept) OVER (PARTITION BY x, y) AS kept",
        ).withColumns(column_map(span=span))
    )


def _find_shortcuts(vertices: DataFrame) -> DataFrame:
    """Find spans that skip vertices, with each span's full original polyline as ``course``."""
    span_window = f"OVER ({_RING_WINDOW} ORDER BY span)"
    end_vertex = (
        f"coalesce(lead(course[0]) {span_window}, first(course[0]) {span_window})"
    )
    return (
        vertices.groupBy(*_RING_KEY, "span")
        .agg(
            *aliased_columns(
                course=_collect_ordered(
                    "struct(vertex_no < span, vertex_no)", "struct(x, y)"
                )
            )
        )
        .withColumns(column_map(course=f"array_append(course, {end_vertex})"))
        .filter("size(course) > 2")
    )


def _find_unsafe_shortcuts(vertices: DataFrame) -> DataFrame:
    """Find spans that enclose a kept point between their shortcut and their original polyline.

    The spatial join uses a grid with cells just larger than each span's bounding box, so a span
    overlaps at most four cells regardless of its length.
    """

    def explode_cells(axis: str) -> str:
        first, last = (
            f"floor(array_{bound}(course.{axis}) / cell)" for bound in ("min", "max")
        )
        return f"explode(sequence({first}, {last})) AS cell_{axis}"

    width, height = (
        f"array_max(course.{axis}) - array_min(course.{axis})" for axis in "xy"
    )
    cell_size = column_map(cell=f"pow(2, ceil(log2(greatest({width}, {height}))))")
    shortcuts = checkpoint(_find_shortcuts(vertices).withColumns(cell_size))
    points = (
        vertices.filter("kept")
        .withColumn("cell_sizes", shortcuts.selectExpr("collect_set(cell)").scalar())
        .selectExpr("struct(x, y) AS point", "explode(cell_sizes) AS cell")
        .withColumns(
            column_map(cell_x="floor(point.x / cell)", cell_y="floor(point.y / cell)")
        )
    )
    return (
        shortcuts.selectExpr("*", explode_cells("x"))
        .selectExpr("*", explode_cells("y"))
        .join(points, ["cell", "cell_x", "cell_y"])
        .filter("NOT array_contains(course, point)")
        .filter(geometry.ring_contains_point("course", "point.x", "point.y"))
        .selectExpr(*_RING_KEY, "span", "true AS unsafe")
        .distinct()
    )


def _assemble_geometry(vertices: DataFrame) -> DataFrame:
    """Assemble the vertices into one ``thinned`` geometry per shape, closing every ring."""
    return (
        vertices.repartition("objectid")
        .groupBy(*_RING_KEY)
        .agg(*aliased_columns(ring=_collect_ordered("vertex_no", "struct(x, y)")))
        .groupBy("objectid", "polygon_no")
        .agg(
            *aliased_columns(
                polygon=_collect_ordered("ring_no", "array_append(ring, ring[0])")
            )
        )
        .groupBy("objectid")
        .agg(*aliased_columns(thinned=_collect_ordered("polygon_no", "polygon")))
    )


def _collect_ordered(sort_key: str, value: str) -> str:
    """Build an aggregate expression collecting ``value`` into an array ordered by ``sort_key``."""
    return f"sort_array(collect_list(struct({sort_key} AS position, {value} AS part))).part"
