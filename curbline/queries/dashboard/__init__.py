"""Dashboard queries for the default selection or the full request log.

The default selection is any vendor, payment by card or cash, and one or two passengers.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.distributed import sampling
from curbline.distributed.scratch import new_scratch_path
from curbline.operators import features, panels, requests, trends
from curbline.plans import dashboard
from curbline.plans.cleaning import write_clean_trips
from curbline.queries.shared import clean, table
from curbline.settings import Rules, Selection
from curbline.sources.tables import Tables


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, publish all five panels from it, and return their control totals."""
    tables = Tables(spark, data_dir)
    clean_dir = new_scratch_path(spark, "clean")
    panel_dir = new_scratch_path(spark, "panels")
    write_clean_trips(tables.raw, tables.codes, clean_dir, keep=["trip_id"])
    return dashboard.refresh_dashboard(
        spark, clean_dir, tables.read("zone_shapes"), panel_dir
    )


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-by-hour matrix of pickup counts for the selected trips."""
    return panels.demand_heatmap(clean(spark, data_dir))


def income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income and priced order counts for the selected trips."""
    return panels.income_report(clean(spark, data_dir))


def orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected trips by month."""
    return panels.orders_report(clean(spark, data_dir))


def distance_duration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of at most 50,000 selected trips for the scatter plot."""
    return panels.distance_duration_points(clean(spark, data_dir))


def distance_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all selected trips by distance and duration for a scatter plot without sampling."""
    return panels.distance_duration_density(clean(spark, data_dir))


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected trips by payment type, ignoring the payment filter."""
    return panels.sort_payment_counts(panels.payment_counts(clean(spark, data_dir)))


def trip_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum distance and duration of all clean trips for the scatter plot's axes."""
    return panels.trip_extents(clean(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selection's daily orders and income, with a weekly mean and cumulative income."""
    return trends.daily_demand_trend(clean(spark, data_dir))


def slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders and income for every combination of filters and month, with subtotals."""
    return dashboard.publish_slice_cube(
        clean(spark, data_dir), new_scratch_path(spark, "cube")
    )


def sampled_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sample of up to 1,000 selected trips per month, and estimate monthly income."""
    trips = _build_clean_table(spark, data_dir)
    sample = dashboard.publish_monthly_sample(trips, new_scratch_path(spark, "sample"))
    return trends.estimate_monthly_income(sample)


def request_monthly_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly income and orders panels for every logged request."""
    request_log = table(spark, data_dir, "slice_requests")
    return requests.request_monthly_panels(clean(spark, data_dir), request_log)


def request_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekday-by-hour panel for every logged request."""
    request_log = table(spark, data_dir, "slice_requests")
    return requests.request_heatmaps(clean(spark, data_dir), request_log)


def request_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged request's date range is valid, and total its trips and income."""
    request_log = table(spark, data_dir, "slice_requests")
    return requests.request_date_ranges(clean(spark, data_dir), request_log)


def slice_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean table by the default selection."""
    return panels.slice_trips(_build_clean_table(spark, data_dir))


def slice_any_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean table by the default selection, ignoring payment type."""
    return panels.slice_any_payment(_build_clean_table(spark, data_dir))


def slice_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clean table to pickups within the date picker's range."""
    return panels.slice_pickup_dates(_build_clean_table(spark, data_dir))


def sample_at_most(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of at most 50,000 rows from the full clean table."""
    return sampling.sample_at_most(_build_clean_table(spark, data_dir), key="trip_id")


def pickups_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clean trips by pickup weekday and hour."""
    return panels.pickups_by_day_hour(clean(spark, data_dir))


def pivot_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pickup counts for all clean trips to one row per weekday and one column per hour."""
    return panels.pivot_day_hour(pickups_by_day_hour(spark, data_dir))


def order_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-by-hour matrix of all clean trips, sorted from Monday to Sunday."""
    return panels.order_weekdays(pivot_day_hour(spark, data_dir))


def monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate priced orders and income for all clean trips by year and month."""
    return panels.monthly_income(clean(spark, data_dir), by_year=True)


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clean trips by year and month."""
    return panels.monthly_orders(clean(spark, data_dir), by_year=True)


def sort_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clean trips by payment type, sorted for the bar chart."""
    selection = Selection(passengers=(1, Rules.max_passengers))
    return panels.sort_payment_counts(
        panels.payment_counts(clean(spark, data_dir), selection)
    )


def _build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the clean trips to their published schema."""
    return features.project_stage(clean(spark, data_dir), "clean", keep=["trip_id"])
