"""Expressions over geometries stored as nested arrays: polygons, rings and ``(x, y)`` vertices."""


def vertex(x: str, y: str) -> str:
    """Build a vertex struct from the given coordinates."""
    return f"named_struct('x', {x}, 'y', {y})"


def map_vertices(geometry: str, *transforms: str) -> str:
    """Apply the transforms to every vertex in order; each is an expression of the vertex ``v``.

    Spark does not eliminate common subexpressions inside a lambda, so a value that is used
    several times is best computed in a separate transform.
    """
    ring = "ring"
    for transform in transforms:
        ring = f"transform({ring}, v -> {transform})"
    return f"transform({geometry}, polygon -> transform(polygon, ring -> {ring}))"


def drop_null_parts(geometry: str) -> str:
    """Drop null polygons, null rings and vertices with a null coordinate."""
    vertices = "filter(ring, v -> v.x IS NOT NULL AND v.y IS NOT NULL)"
    rings = f"transform(array_compact(polygon), ring -> {vertices})"
    return (
        f"coalesce(transform(array_compact({geometry}), polygon -> {rings}), array())"
    )


def is_open(ring: str) -> str:
    """Check whether a ring is non-empty and its first and last vertices differ."""
    return f"(get({ring}, 0) <> get({ring}, size({ring}) - 1)) IS TRUE"


def ring_area(ring: str) -> str:
    """Compute the shoelace area of a ring, open or closed, in either winding order.

    Coordinates are taken relative to the first vertex. That avoids catastrophic cancellation
    and makes the closing edge's term zero.
    """
    origin = f"get({ring}, 0)"
    next_vertex = f"get({ring}, i + 1)"
    cross_product = (
        f"(v.x - {origin}.x) * ({next_vertex}.y - {origin}.y)"
        f" - ({next_vertex}.x - {origin}.x) * (v.y - {origin}.y)"
    )
    return f"abs({_total(f'transform({ring}, (v, i) -> coalesce({cross_product}, 0))')}) / 2"


def planar_area(geometry: str) -> str:
    """Sum the area of each polygon's exterior (first) ring minus its interior rings (holes)."""
    signed_areas = (
        f"transform(polygon, (ring, n) -> if(n = 0, 1, -1) * {ring_area('ring')})"
    )
    return _total(f"transform({geometry}, polygon -> {_total(signed_areas)})")


def ring_contains_point(ring: str, x: str, y: str) -> str:
    """Test point-in-polygon by ray casting (even-odd rule), treating the ring as closed."""
    next_vertex = f"{ring}[(i + 1) % size({ring})]"
    crossing_x = f"v.x + try_divide(({y} - v.y) * ({next_vertex}.x - v.x), {next_vertex}.y - v.y)"
    crosses = f"(v.y > {y}) <> ({next_vertex}.y > {y}) AND {x} < {crossing_x}"
    return f"size(filter({ring}, (v, i) -> {crosses})) % 2 = 1"


def _total(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"
