"""Parse and serialize zone geometries as line-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.geometry import drop_null_parts, is_open, map_vertices, vertex
from curbline.functions.sql import all_of, column_map, string
from curbline.sources.parquet import scan_parquet

ZONE_COLUMNS = ("locationid", "shape_area", "geometry")

# Variants preserve each value's JSON type and support coordinates of any nesting depth.
_FEATURE_SCHEMA = (
    "properties struct<LocationID: variant, Shape_Area: variant>, "
    "geometry struct<type: string, coordinates: variant>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# from_json ignores content after the first value, so wrap the line in an array to detect it.
_IS_SINGLE_JSON_OBJECT = all_of(
    r"line_text RLIKE r'\A\s*\{'",
    f"size(from_json('[' || line_text || ',0]', 'array<string>', {_STRICT_JSON_OPTIONS})) = 2",
)
_IS_MALFORMED = """
    exists(geometry, polygon -> polygon IS NULL OR
        exists(polygon, ring -> ring IS NULL OR
            exists(ring, v -> v.x IS NULL OR v.y IS NULL)))"""


def scan_zones(
    spark: SparkSession, path: str, file_format: str = "geojson"
) -> DataFrame:
    """Read zones from text files with one GeoJSON Feature per line, or from a Parquet table."""
    if file_format == "geojson":
        return parse_zone_features(
            spark.read.text(path).selectExpr("value AS line_text")
        )
    if file_format == "parquet":
        return scan_parquet(spark, path).select(*ZONE_COLUMNS)
    raise ValueError(f"file_format must be 'geojson' or 'parquet', not {file_format!r}")


def parse_zone_features(lines: DataFrame) -> DataFrame:
    """Parse the GeoJSON Feature in each ``line_text`` and replace it with the zone columns.

    Lines that are not exactly one complete JSON object are dropped. A Polygon becomes an array of
    one polygon. Unsupported geometry types, or coordinates that do not match the type, produce a
    null geometry. Properties that are missing or have the wrong JSON type are null.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    polygons = """
        CASE geometry.type
            WHEN 'Polygon' THEN array(try_cast(geometry.coordinates AS array<array<variant>>))
            WHEN 'MultiPolygon' THEN try_cast(geometry.coordinates AS array<array<array<variant>>>)
        END"""
    x, y = (_cast_json_number(f"try_variant_get(v, '$[{axis}]')") for axis in (0, 1))
    fields = column_map(
        locationid=_cast_json_number("properties.LocationID", "bigint"),
        shape_area=_cast_json_number("properties.Shape_Area"),
        geometry=map_vertices(polygons, vertex(x, y)),
    )
    return (
        lines.filter(_IS_SINGLE_JSON_OBJECT)
        .selectExpr(
            *passthrough_cols,
            f"inline(array(from_json(line_text, {string(_FEATURE_SCHEMA)})))",
        )
        .withColumns(fields)
        .withColumns(column_map(geometry=f"if({_IS_MALFORMED}, NULL, geometry)"))
        .select(*passthrough_cols, *ZONE_COLUMNS)
    )


def format_zone_features(zones: DataFrame) -> DataFrame:
    """Serialize each zone as a MultiPolygon Feature in ``line_text``.

    This is the inverse of :func:`parse_zone_features`. Incomplete vertices are dropped and open
    rings are closed, because GeoJSON allows neither.
    """
    closed_ring = f"if({is_open('ring')}, array_append(ring, ring[0]), ring)"
    rings = (
        f"transform(polygon, ring -> transform({closed_ring}, v -> array(v.x, v.y)))"
    )
    coordinates = f"transform({drop_null_parts('geometry')}, polygon -> {rings})"
    feature = f"""struct(
        'Feature' AS type,
        struct(locationid AS LocationID, shape_area AS Shape_Area) AS properties,
        if(geometry IS NULL, NULL, struct('MultiPolygon' AS type, {coordinates} AS coordinates))
            AS geometry)"""
    feature_json = f"to_json({feature}, map('ignoreNullFields', 'false'))"
    return zones.withColumns(column_map(line_text=feature_json)).drop(*ZONE_COLUMNS)


def _cast_json_number(value: str, data_type: str = "double") -> str:
    """Build SQL that casts a variant if it holds a JSON number and returns null otherwise.

    A plain cast would also accept ``"7"`` and ``true``.
    """
    type_pattern = "BIGINT" if data_type == "bigint" else "BIGINT|DECIMAL|DOUBLE"
    is_number = f"schema_of_variant({value}) RLIKE '^({type_pattern})'"
    return f"if({is_number}, try_cast({value} AS {data_type}), NULL)"
