"""Tests that simplified outlines stay within tolerance, remain closed and preserve shared borders."""

import itertools
import math

import numpy as np
import pytest

from curbline.functions.geometry import drop_null_parts
from curbline.operators.outlines import (
    MAP_ZOOM,
    metres_per_pixel,
    simplify_zone_outlines,
)
from curbline.queries import zones as zone_queries
from tests.support import collect_sorted, ring, make_shapes_df


def collect_rings(shapes_df):
    """Collect non-empty rings as lists of complex numbers, keyed by (objectid, ring index)."""
    rows = shapes_df.selectExpr(
        "objectid", f"flatten({drop_null_parts('geometry')})"
    ).collect()
    return {
        (objectid, ring_index): [complex(*point) for point in points]
        for objectid, rings in rows
        for ring_index, points in enumerate(filter(None, rings))
    }


def max_distance_to_line(points, line):
    starts = np.array(line[:-1])
    segments = np.diff(line)
    offsets = np.array(points)[:, None] - starts
    projections = np.clip((offsets / np.where(segments == 0, 1, segments)).real, 0, 1)
    return np.abs(offsets - projections * segments).min(axis=1).max()


def find_crossing_rings(rings):
    """Return the key pairs of rings whose edges cross, including self-intersections."""
    edges = {
        key: (np.array(points), np.roll(points, -1)) for key, points in rings.items()
    }

    def straddles(a, b, c, d):
        return (np.conj(b - a) * (c - a)).imag * (np.conj(b - a) * (d - a)).imag < -1e-3

    def rings_cross(first_key, second_key):
        (a, b), (c, d) = (endpoints[:, None] for endpoints in edges[first_key]), edges[
            second_key
        ]
        x_ranges_disjoint = a.real.min() > c.real.max() or c.real.min() > a.real.max()
        return (
            not x_ranges_disjoint
            and (straddles(a, b, c, d) & straddles(c, d, a, b)).any()
        )

    pairs = itertools.combinations_with_replacement(sorted(rings), 2)
    return {pair for pair in pairs if rings_cross(*pair)}


@pytest.fixture(scope="module")
def before(tables):
    return collect_rings(tables.read("zone_shapes"))


@pytest.fixture(scope="module", params=[MAP_ZOOM, 12])
def zoom(request):
    return request.param


@pytest.fixture(scope="module")
def after(spark, awkward_dir, tables, zoom):
    if zoom == MAP_ZOOM:
        simplified_df = zone_queries.simplify_zone_outlines(spark, awkward_dir)
    else:
        simplified_df = simplify_zone_outlines(
            tables.read("zone_shapes"), metres_per_pixel(zoom, 35)
        )
    assert collect_sorted(simplified_df, "objectid") == collect_sorted(
        tables.read("zone_shapes"), "objectid"
    )
    return collect_rings(simplified_df)


def test_simplified_rings_stay_closed_and_within_one_pixel(before, after, zoom):
    assert after.keys() == before.keys()
    assert sum(map(len, after.values())) < 0.4 * sum(map(len, before.values()))
    for key, simplified in after.items():
        assert simplified[0] == simplified[-1] and set(simplified) <= set(before[key])
        assert len(set(simplified)) >= min(3, len(set(before[key])))
        assert max_distance_to_line(before[key], simplified) <= metres_per_pixel(
            zoom, latitude=35
        )


def test_adjacent_zones_retain_same_border_vertices(before, after):
    retained_vertices = set().union(*after.values())
    for key, original in before.items():
        assert set(original) & retained_vertices == set(after[key])


def test_large_tolerance_introduces_no_new_crossings(tables, before):
    simplified_rings = collect_rings(
        simplify_zone_outlines(tables.read("zone_shapes"), 1500)
    )
    for pair in find_crossing_rings(simplified_rings):
        assert pair in find_crossing_rings({key: before[key] for key in pair})


def test_protrusion_containing_hole_is_preserved(spark):
    outline = ring(
        (0, 0), (100, 0), (100, 100), (60, 100), (50, 108), (40, 100), (0, 100), (0, 0)
    )
    hole = ring((49, 102), (51, 102), (50, 104), (49, 102))

    without_hole = collect_rings(
        simplify_zone_outlines(make_shapes_df(spark, [[[outline]]]), 10)
    )
    assert without_hole[1, 0] == [0, 100, 100 + 100j, 100j, 0]
    with_hole = collect_rings(
        simplify_zone_outlines(make_shapes_df(spark, [[[outline, hole]]]), 10)
    )
    assert 50 + 108j in with_hole[1, 0] and len(with_hole[1, 1]) == 4


def test_simplification_cost_is_independent_of_segment_length(spark):
    outline = ring((0, 0), (1e7, 0), (1e7, 1e7), (5e6, 5e6))
    simplified_rings = collect_rings(
        simplify_zone_outlines(make_shapes_df(spark, [[[outline]]]), 0.001)
    )
    assert simplified_rings[1, 0] == [0, 1e7, 1e7 + 1e7j, 0]


def test_simplified_enclave_matches_enclosing_hole(spark):
    circle = [(50 + 20 * math.cos(n / 8), 50 + 20 * math.sin(n / 8)) for n in range(50)]
    outer_polygon = [ring((0, 0), (100, 0), (100, 100), (0, 100)), ring(*circle)]
    enclave = [ring(*reversed(circle[17:] + circle[:17]))]

    simplified_rings = collect_rings(
        simplify_zone_outlines(make_shapes_df(spark, [[outer_polygon], [enclave]]), 50)
    )
    assert (
        set(simplified_rings[1, 1]) == set(simplified_rings[2, 0])
        and len(simplified_rings[2, 0]) == 4
    )
