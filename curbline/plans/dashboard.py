"""Jobs that publish the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions import money
from curbline.functions.projection import LambertConformalConic, Projection
from curbline.functions.sql import string
from curbline.operators import outlines, panels, trends, zones
from curbline.operators.combining import union_by_name
from curbline.settings import Selection
from curbline.sources.parquet import publish, publish_all, require_columns, scan_parquet

PANEL_COLUMNS = (
    *panels.POINT_COLUMNS,
    "payment",
    "passenger_count",
    "pu_month",
    "pu_date",
    "pu_day",
    "pu_hour",
    "total_amount",
)

_CONTROL_TOTALS = {
    "heatmap": f"sum({' + '.join(f'coalesce({hour}, 0)' for hour in panels.HOUR_COLUMNS)})",
    "income": money.sum_dollars("income"),
    "orders": "coalesce(sum(order_per_month), 0)",
    "points": "NULL",
    "zones": "coalesce(sum(shape_area), 0)",
}


def refresh_dashboard(
    spark: SparkSession,
    clean_dir: str,
    shapes: DataFrame,
    panel_dir: str,
    selection: Selection = Selection(),
    projection: Projection = LambertConformalConic(),
    zoom: float | None = None,
) -> DataFrame:
    """Publish all five panels for one selection, overwriting any existing output.

    Returns one row per ``panel`` with ``n_rows`` and a ``control_total`` for reconciliation.

    Args:
        zoom: Map zoom level to simplify the zone polygons for. If None, every vertex is kept.
    """
    clean = require_columns(scan_parquet(spark, clean_dir), PANEL_COLUMNS, clean_dir)
    zone_layer = zones.zone_area_layer(shapes, projection)
    if zoom is not None:
        zone_layer = outlines.simplify_for_zoom(zone_layer, zoom)
    tables = {**panels.build_trip_panels(clean, selection), "zones": zone_layer}
    return union_by_name(
        panel.selectExpr(
            f"{string(name)} AS panel",
            "count(*) AS n_rows",
            f"double({_CONTROL_TOTALS[name]}) AS control_total",
        )
        for name, panel in publish_all(tables, panel_dir).items()
    )


def publish_slice_cube(clean: DataFrame, cube_dir: str) -> DataFrame:
    """Write a pre-aggregated cube that rolls up to the monthly panels for any selection."""
    return publish(trends.slice_cube(clean), cube_dir)


def publish_monthly_sample(
    clean: DataFrame,
    sample_dir: str,
    selection: Selection = Selection(),
    per_month: int = 1000,
) -> DataFrame:
    """Write a weighted sample of each month's selected trips for fast approximate queries."""
    return publish(trends.sample_priced_trips(clean, selection, per_month), sample_dir)
