"""Zone map layers, and consistency checks across shapes, the zone lookup table and trips."""

from pyspark.sql import DataFrame

from curbline.distributed.lookups import materialize_lookup
from curbline.functions import geometry, money
from curbline.functions.projection import LambertConformalConic, Projection
from curbline.functions.sql import (
    inline_records,
    column_map,
    double,
    pushdown_barrier,
    case_when,
    aliased_columns,
)
from curbline.operators.panels import slice_trips
from curbline.settings import Selection

METRES_PER_MILE = 1609.344


def reproject_zones(
    shapes: DataFrame, projection: Projection = LambertConformalConic()
) -> DataFrame:
    """Convert every vertex of ``geometry`` to longitude and latitude, preserving vertex order."""
    return shapes.withColumns(column_map(geometry=projection.to_degrees("geometry")))


def zone_area_layer(
    shapes: DataFrame, projection: Projection = LambertConformalConic()
) -> DataFrame:
    """Build a map layer with each shape's IDs, stored area and geometry in degrees."""
    id_cols = [name for name in ("objectid", "locationid") if name in shapes.columns]
    return reproject_zones(
        shapes.select(*id_cols, "shape_area", "geometry"), projection
    )


def zone_traffic(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per ``locationid``, attributing income to the pickup zone."""
    endpoints = inline_records(
        [
            {"locationid": "pulocationid", "starts": "true", "amount": "total_amount"},
            {"locationid": "dolocationid", "starts": "false", "amount": "double(NULL)"},
        ]
    )
    aggregates = aliased_columns(
        n_pickups="count_if(starts)",
        n_dropoffs="count_if(NOT starts)",
        income=money.sum_dollars("amount"),
    )
    return (
        trips.selectExpr(endpoints)
        .dropna(subset="locationid")
        .groupBy("locationid")
        .agg(*aggregates)
    )


def zone_demand_layer(
    clean: DataFrame, shapes: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return each mapped zone's area, with the selection's traffic, income and pickup density."""
    areas = (
        shapes.dropna(subset="locationid")
        .groupBy("locationid")
        .agg(*aliased_columns(area_km2="sum(shape_area) / 1000000"))
    )
    return (
        areas.join(zone_traffic(slice_trips(clean, selection)), "locationid", "left")
        .fillna(0, ["n_pickups", "n_dropoffs", "income"])
        .withColumns(
            column_map(pickups_per_km2="if(area_km2 > 0, n_pickups / area_km2, NULL)")
        )
    )


def zone_reference_check(
    trips: DataFrame, zone_lookup: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return a referential integrity ``status`` for each zone ID in the trips, lookup or shapes."""
    lookup_ids = zone_lookup.selectExpr("locationid", "true AS in_lookup")
    shape_counts = shapes.groupBy("locationid").agg(
        *aliased_columns(n_shapes="count(*)")
    )
    status = case_when(
        [
            ("NOT in_lookup", "'unlisted'"),
            ("n_shapes = 0", "'no_shape'"),
            ("n_shapes > 1", "'many_shapes'"),
            ("n_pickups + n_dropoffs = 0", "'unused'"),
        ],
        "'ok'",
    )
    return (
        lookup_ids.join(shape_counts, "locationid", "full")
        .join(zone_traffic(trips).drop("income"), "locationid", "full")
        .dropna(subset="locationid")
        .fillna({"in_lookup": False, "n_shapes": 0, "n_pickups": 0, "n_dropoffs": 0})
        .withColumns(column_map(status=status))
    )


def zone_geometry_check(shapes: DataFrame) -> DataFrame:
    """Report each shape's part counts, open rings, planar area and stored-to-planar area ratio."""
    parts = pushdown_barrier(geometry.drop_null_parts("geometry"))
    metrics = aliased_columns(
        n_polygons="size(parts)",
        n_rings="size(flatten(parts))",
        n_vertices="size(flatten(flatten(parts)))",
        n_open_rings=f"size(filter(flatten(parts), ring -> {geometry.is_open('ring')}))",
        area_m2=geometry.planar_area("parts"),
    )
    return (
        shapes.selectExpr("*", f"{parts} AS parts")
        .select("objectid", "locationid", "shape_area", *metrics)
        .withColumns(
            column_map(area_ratio="if(area_m2 > 0, shape_area / area_m2, NULL)")
        )
        .drop("shape_area")
    )


def compute_zone_bounding_boxes(shapes: DataFrame) -> DataFrame:
    """Return each zone's bounding ``box``, with ``west``, ``east``, ``south`` and ``north``."""
    vertices = f"inline(flatten(flatten({geometry.drop_null_parts('geometry')})))"
    bbox = "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north)"
    return (
        shapes.selectExpr("locationid", vertices)
        .groupBy("locationid")
        .agg(*aliased_columns(box=bbox))
    )


def audit_distance_against_zones(clean: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return trips shorter than ``min_miles``, the distance between their zones' bounding boxes."""
    bboxes = materialize_lookup(compute_zone_bounding_boxes(shapes))
    dx = "greatest(pu_box.west - do_box.east, do_box.west - pu_box.east, 0)"
    dy = "greatest(pu_box.south - do_box.north, do_box.south - pu_box.north, 0)"
    min_miles = f"sqrt({dx} * {dx} + {dy} * {dy}) / {double(METRES_PER_MILE)}"
    return (
        clean.join(bboxes.toDF("pulocationid", "pu_box"), "pulocationid")
        .join(bboxes.toDF("dolocationid", "do_box"), "dolocationid")
        .withColumns(column_map(min_miles=min_miles))
        .filter("trip_distance < min_miles")
        .drop("pu_box", "do_box")
    )
