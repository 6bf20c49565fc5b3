"""Tests for loading and projecting zone geometries. The malformed GeoJSON is synthetic."""

import json

import numpy as np
import pytest

from curbline.functions.geometry import drop_null_parts
from curbline.functions.projection import Geographic, LambertConformalConic
from curbline.functions.sql import column_map
from curbline.operators.zones import zone_area_layer, zone_geometry_check
from curbline.queries import zones as zone_queries
from curbline.sources.geojson import parse_zone_features, scan_zones
from tests import brute_force
from tests.awkward_data import EDGE_CASE_GEOMETRIES
from tests.support import (
    assert_same_rows,
    collect_sorted,
    make_df,
    ring,
    make_shapes_df,
)

TRIANGLE = [[0, 0], [1.5, 0, 99], [0, 1e3]]


def make_geojson_feature(
    geometry_type="Polygon", coordinates=(TRIANGLE,), **properties
):
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps({"properties": properties, "geometry": geometry})


def collect_vertices(shapes_df):
    vertices_df = shapes_df.selectExpr(
        f"inline(flatten(flatten({drop_null_parts('geometry')})))"
    )
    return vertices_df.toPandas().to_numpy().T


def test_geojson_values_of_wrong_type_become_null(spark):
    triangle = [[ring((0, 0), (1.5, 0), (0, 1000))]]
    expected = {
        make_geojson_feature(LocationID=7, Shape_Area=2): (7, 2.0, triangle),
        make_geojson_feature("MultiPolygon", [[TRIANGLE]], Shape_Area=1e-5): (
            None,
            1e-5,
            triangle,
        ),
        make_geojson_feature(LocationID="7", Shape_Area="2"): (None, None, triangle),
        make_geojson_feature(LocationID=7.5, Shape_Area=True): (None, None, triangle),
        make_geojson_feature(LocationID=2**70, shape_area=1): (None, None, triangle),
        make_geojson_feature("MultiPolygon", []): (None, None, []),
        make_geojson_feature("Polygon", []): (None, None, [[]]),
        make_geojson_feature("polygon", LocationID=1): (1, None, None),
        make_geojson_feature("Point", [1, 2]): (None, None, None),
        make_geojson_feature("MultiPolygon"): (None, None, None),
        make_geojson_feature("Polygon", [[TRIANGLE]]): (None, None, None),
        make_geojson_feature("Polygon", [[[1]]]): (None, None, None),
        make_geojson_feature("Polygon", [[["1", 2]]]): (None, None, None),
        make_geojson_feature("Polygon", [None]): (None, None, None),
        ' {"properties": [1], "geometry": "none"} ': (None, None, None),
        '{"note": 1, "note": 2, "properties": {"LocationID": 3}}': (3, None, None),
        '{"geometry": [{"a": []}], "properties": {"LocationID": 4}}': (4, None, None),
        '{"Properties": {"LocationID": 5}, "geometry": {"type": {}}}': (
            None,
            None,
            None,
        ),
        "{}": (None, None, None),
    }
    invalid_lines = [
        "",
        "null",
        "[{}]",
        "{} trailing",
        "{},{}",
        "{'a': 1}",
        make_geojson_feature()[:-1],
    ]
    lines = [*expected, *invalid_lines]

    parsed_rows = (
        parse_zone_features(make_df(spark, line=lines, line_text=lines))
        .toArrow()
        .to_pylist()
    )
    assert {row.pop("line"): tuple(row.values()) for row in parsed_rows} == expected


def test_zones_round_trip_through_geojson_and_parquet(spark, tmp_path):
    (tmp_path / "zones.geojson").write_text(
        make_geojson_feature(LocationID=1) + "\n\n" + make_geojson_feature(LocationID=2)
    )
    zones_df = scan_zones(spark, str(tmp_path / "zones.geojson"))
    assert collect_sorted(zones_df, "locationid") == [1, 2]
    zones_df.write.parquet(str(tmp_path / "zones"))
    assert_same_rows(scan_zones(spark, str(tmp_path / "zones"), "parquet"), zones_df)


def test_geojson_export_preserves_geometry_and_closes_rings(spark, awkward_dir):
    layer_df = zone_queries.zone_area_layer(spark, awkward_dir)
    round_trip_df = parse_zone_features(
        zone_queries.export_zone_geojson(spark, awkward_dir)
    )

    before_df = zone_geometry_check(layer_df)
    after_df = zone_geometry_check(round_trip_df)
    closed_ring_cols = column_map(
        n_vertices="n_vertices + n_open_rings", n_open_rings="0"
    )
    assert_same_rows(after_df, before_df.withColumns(closed_ring_cols))
    assert set(zip(*collect_vertices(round_trip_df))) == set(
        zip(*collect_vertices(layer_df))
    )


@pytest.mark.parametrize(
    ("projection", "stored", "degrees"),
    [
        (LambertConformalConic(), (1894410.9, 1564649.5), (-75, 35)),
        (LambertConformalConic(), (0, 0), (-96, 23)),
        (
            LambertConformalConic(
                false_easting=1e6, false_northing=-5.0, metres_per_unit=0.3048
            ),
            (1894410.9 / 0.3048 + 1e6, 1564649.5 / 0.3048 - 5),
            (-75, 35),
        ),
        (
            LambertConformalConic(standard_parallels=(-33, -45), origin_latitude=-23),
            (1894410.9, -1564649.5),
            (-75, -35),
        ),
        (LambertConformalConic(standard_parallels=(40, 40)), (0, 0), (-96, 23)),
        (Geographic(), (-75, 35), (-75, 35)),
    ],
)
def test_projection_matches_control_points(spark, projection, stored, degrees):
    layer_df = zone_area_layer(make_shapes_df(spark, [[[ring(stored)]]]), projection)
    assert collect_vertices(layer_df).ravel() == pytest.approx(degrees, abs=1e-6)


def test_forward_projection_recovers_source_coordinates(spark, awkward_dir, tables):
    sources_by_query = {
        zone_queries.zone_area_layer: tables.read("zone_shapes"),
        zone_queries.reproject_zones: zone_queries.load_zone_geojson(
            spark, awkward_dir
        ),
    }
    for query, source_df in sources_by_query.items():
        projected_metres = brute_force.project_lambert(
            *collect_vertices(query(spark, awkward_dir))
        )
        assert (
            np.abs(np.array(projected_metres) - collect_vertices(source_df)).max()
            < 1e-4
        )


def test_projection_preserves_null_and_empty_parts(spark):
    layer_df = zone_area_layer(make_shapes_df(spark, EDGE_CASE_GEOMETRIES)).orderBy(
        "objectid"
    )
    projected = layer_df.toArrow()["geometry"].to_pylist()
    assert projected[:3] == EDGE_CASE_GEOMETRIES[:3]
    assert [part and len(part) for part in projected[3][0]] == [None, 5, [], 4]
    assert projected[4][0][0][1::2] == ring(None, (None, None), (None, None))
