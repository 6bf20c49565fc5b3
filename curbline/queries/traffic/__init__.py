"""Traffic queries: speeds, peak demand and flows between zones."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import flows, speeds, spells, trends
from curbline.queries.shared import clean, table
from curbline.schemas import ROUTE


def speed_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical speed and the count of implausible speeds per weekday and hour."""
    return speeds.speed_by_day_hour(clean(spark, data_dir))


def clipped_speed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive plausible speed bounds per hour from the data instead of using fixed thresholds."""
    return speeds.clipped_speed_bounds(clean(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose duration is an outlier for their route."""
    outliers = speeds.route_duration_outliers(clean(spark, data_dir))
    return outliers.select("trip_id", *ROUTE, "trip_dur_second", "q1", "q3")


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for each pickup zone, per month and overall."""
    return speeds.approx_duration_percentiles(clean(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips for each day of the year."""
    return trends.peak_trips_in_progress(clean(spark, data_dir))


def zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups into periods of continuous demand per zone, in batch mode."""
    return spells.zone_busy_spells(clean(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, income and typical duration by origin and destination borough."""
    return flows.borough_flow_matrix(
        clean(spark, data_dir), table(spark, data_dir, "zone_lookup")
    )


def top_routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return flows.top_routes_per_zone(clean(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by steady-state share of cabs, assuming each picks up where it dropped off."""
    return flows.zone_flow_rank(clean(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-hop travel times between zones, including pairs with no direct trips."""
    return flows.zone_travel_times(clean(spark, data_dir))
