"""Queries that build the zone map layers and validate zone geometries."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import outlines, zones
from curbline.queries.shared import clean, raw, table
from curbline.schemas import ROUTE
from curbline.sources.geojson import format_zone_features, parse_zone_features


def load_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse line-delimited GeoJSON into a typed zone table."""
    return parse_zone_features(table(spark, data_dir, "zone_geojson_lines"))


def reproject_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the GeoJSON zone geometries to longitude and latitude."""
    return zones.reproject_zones(load_zone_geojson(spark, data_dir))


def zone_area_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer with each zone's ID, stored area and geometry in longitude and latitude."""
    return zones.zone_area_layer(_read_shapes(spark, data_dir))


def export_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the zone area layer as GeoJSON Features for web maps."""
    return format_zone_features(zone_area_layer(spark, data_dir))


def zone_demand_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups, drop-offs, income and density per zone with default dashboard filters."""
    return zones.zone_demand_layer(
        clean(spark, data_dir), _read_shapes(spark, data_dir)
    )


def simplify_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the geometries, in projected metres, to a one-pixel tolerance at city-wide zoom."""
    tolerance = outlines.metres_per_pixel(outlines.MAP_ZOOM, latitude=35)
    return outlines.simplify_zone_outlines(_read_shapes(spark, data_dir), tolerance)


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of zone IDs across trips, the zone lookup and the shapes."""
    lookup = table(spark, data_dir, "zone_lookup")
    return zones.zone_reference_check(
        raw(spark, data_dir), lookup, _read_shapes(spark, data_dir)
    )


def zone_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each geometry's parts and computed area against the stored area used by the map."""
    return zones.zone_geometry_check(_read_shapes(spark, data_dir))


def audit_distance_against_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips shorter than the minimum distance from pickup zone to drop-off zone."""
    audit_df = zones.audit_distance_against_zones(
        clean(spark, data_dir), _read_shapes(spark, data_dir)
    )
    return audit_df.select("trip_id", *ROUTE, "trip_distance", "min_miles")


def _read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone geometries, in projected metres."""
    return table(spark, data_dir, "zone_shapes")
