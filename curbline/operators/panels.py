"""Build dashboard panel datasets from the clean table and the selected filters."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbline.distributed.sampling import sample_at_most
from curbline.distributed.scratch import measured_checkpoint
from curbline.functions import clock, money
from curbline.functions.sql import inline_records, column_map, aliased_columns, string
from curbline.operators.combining import fill_missing_keys
from curbline.settings import DateRange, Selection

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))
POINT_COLUMNS = ("trip_dur_minute", "trip_distance", "fare_amount", "vendor")
MAX_POINTS = 50_000
WEEKDAY_ROWS = inline_records(
    {"day_index": index, "pu_day": string(day)}
    for index, day in enumerate(clock.WEEKDAYS, start=1)
)


def slice_trips(clean: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Filter trips by the dashboard selection."""
    min_passengers, max_passengers = selection.passengers
    trips = clean.filter(
        f"passenger_count >= {min_passengers:d} AND passenger_count <= {max_passengers:d}"
    )
    for column, labels in (
        ("vendor", selection.vendors),
        ("payment", selection.payments),
    ):
        if labels is not None:
            trips = trips.filter(col(column).isin(list(labels)))
    return (
        trips if selection.dates is None else slice_pickup_dates(trips, selection.dates)
    )


def slice_any_payment(
    clean: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Filter trips by the dashboard selection, ignoring the payment filter."""
    return slice_trips(clean, replace(selection, payments=None))


def slice_pickup_dates(clean: DataFrame, dates: DateRange = DateRange()) -> DataFrame:
    """Filter trips to an inclusive range of pickup dates."""
    trips = clean.filter(
        col("pu_date").between(dates.start.isoformat(), dates.end.isoformat())
    )
    if not {"pu_year", "pu_month"} <= set(clean.columns):
        return trips
    # Redundant with the date filter, but needed for partition pruning on month-partitioned tables.
    start_month, end_month = (
        100 * day.year + day.month for day in (dates.start, dates.end)
    )
    return trips.filter(
        expr("100 * pu_year + pu_month").between(start_month, end_month)
    )


def pickups_by_day_hour(clean: DataFrame) -> DataFrame:
    """Return ``pu_count`` for each weekday and hour that has pickups, sorted by both."""
    keys = ["pu_day", "pu_hour"]
    return _aggregate_panel(clean, keys, pu_count="count(*)").orderBy(*keys)


def pivot_day_hour(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot hours into columns, grouped by weekday and ``keys``. Hours without trips are null."""
    hour_exprs = {
        name: f"sum(if(pu_hour = {hour}, pu_count, NULL))"
        for hour, name in enumerate(HOUR_COLUMNS)
    }
    return counts.groupBy(*keys, "pu_day").agg(*aliased_columns(**hour_exprs))


def order_weekdays(matrix: DataFrame) -> DataFrame:
    """Return seven rows, Monday first, with ``day_index``. Missing days are filled with nulls."""
    weekdays = matrix.sparkSession.sql(f"SELECT {WEEKDAY_ROWS}")
    value_columns = [name for name in matrix.columns if name != "pu_day"]
    return (
        fill_missing_keys(weekdays, [matrix], ["pu_day"])
        .selectExpr("day_index", "pu_day", *value_columns)
        .filter("day_index IS NOT NULL")
        .orderBy("day_index")
    )


def monthly_income(clean: DataFrame, by_year: bool = False) -> DataFrame:
    """Return ``income`` and the count of trips with a valid total (``num_orders``) by pickup month.

    Unless ``by_year`` is set, pickups on the previous New Year's Eve count towards this December.
    """
    month_keys = _month_columns(by_year)
    n_priced = money.count_valid_amounts("total_amount")
    income = money.sum_dollars("total_amount")
    return _aggregate_panel(
        clean, month_keys, num_orders=n_priced, income=income
    ).orderBy(*month_keys)


def monthly_orders(clean: DataFrame, by_year: bool = False) -> DataFrame:
    """Count trips by pickup month as ``order_per_month``, including those without a total."""
    month_keys = _month_columns(by_year)
    return _aggregate_panel(clean, month_keys, order_per_month="count(*)").orderBy(
        *month_keys
    )


def payment_counts(clean: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return the ``count`` of selected trips per payment label, ignoring the payment filter."""
    return _aggregate_panel(
        slice_any_payment(clean, selection), ["payment"], count="count(*)"
    )


def sort_payment_counts(counts: DataFrame) -> DataFrame:
    """Sort labels in descending order, since bars are drawn bottom-up, and add ``row_no``."""
    numbered = counts.withColumns(
        column_map(row_no="row_number() OVER (ORDER BY payment DESC)")
    )
    return numbered.orderBy("row_no")


def trip_extents(clean: DataFrame) -> DataFrame:
    """Return the maximum distance and duration for the scatter plot axes."""
    return clean.agg(
        *aliased_columns(
            max_distance="max(trip_distance)", max_minutes="max(trip_dur_minute)"
        )
    )


def demand_heatmap(clean: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Build the weekday-by-hour matrix of pickup counts for the selected trips."""
    return order_weekdays(
        pivot_day_hour(pickups_by_day_hour(slice_trips(clean, selection)))
    )


def income_report(
    clean: DataFrame, selection: Selection = Selection(), by_year: bool = False
) -> DataFrame:
    """Return monthly income and order counts for the selected trips with a valid total."""
    return monthly_income(slice_trips(clean, selection), by_year)


def orders_report(
    clean: DataFrame, selection: Selection = Selection(), by_year: bool = False
) -> DataFrame:
    """Count the selected trips by month."""
    return monthly_orders(slice_trips(clean, selection), by_year)


def build_trip_panels(
    clean: DataFrame, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    """Build ``heatmap``, ``income`` and ``orders`` in one scan, and ``points`` in a second."""
    metrics = aliased_columns(
        pu_count="count(*)",
        n_priced=money.count_valid_amounts("total_amount"),
        cents=money.sum_cents("total_amount"),
    )
    selected = slice_trips(clean, selection)
    aggregated = selected.groupBy("pu_month", "pu_day", "pu_hour").agg(*metrics)
    aggregated, totals = measured_checkpoint(aggregated, n="nvl(sum(pu_count), 0)")
    by_month = aggregated.dropna(subset="pu_month").groupBy("pu_month")
    income_metrics = aliased_columns(
        num_orders="sum(n_priced)", income=money.cents_to_dollars("sum(cents)")
    )
    return {
        "heatmap": order_weekdays(pivot_day_hour(aggregated)),
        "income": by_month.agg(*income_metrics).orderBy("pu_month"),
        "orders": by_month.agg(
            *aliased_columns(order_per_month="sum(pu_count)")
        ).orderBy("pu_month"),
        "points": distance_duration_points(clean, selection, n_selected=totals["n"]),
    }


def distance_duration_points(
    clean: DataFrame,
    selection: Selection = Selection(),
    size: int = MAX_POINTS,
    seed: int | None = None,
    n_selected: int | None = None,
) -> DataFrame:
    """Uniformly sample at most ``size`` selected trips for the scatter plot.

    If the table has a ``trip_id``, it is included and the sample is deterministic across
    refreshes. Pass ``n_selected``, the number of selected trips, to avoid counting them.
    """
    key = "trip_id" if "trip_id" in clean.columns else None
    points = slice_trips(clean, selection).select(*filter(None, [key]), *POINT_COLUMNS)
    return sample_at_most(points, size, seed, key, n_selected)


def distance_duration_density(
    clean: DataFrame,
    selection: Selection = Selection(),
    bin_miles: int = 1,
    bin_minutes: int = 5,
) -> DataFrame:
    """Bin all selected trips by distance and duration, returning each bin's count and mean fare."""
    bins = aliased_columns(
        miles_from=f"floor(trip_distance / {bin_miles:d}) * {bin_miles:d}",
        minutes_from=f"floor(trip_dur_minute / {bin_minutes:d}) * {bin_minutes:d}",
    )
    metrics = aliased_columns(
        n_trips="count(*)", mean_fare=f"{money.sum_dollars('fare_amount')} / count(*)"
    )
    return slice_trips(clean, selection).groupBy(*bins).agg(*metrics)


def _month_columns(by_year: bool) -> list[str]:
    return ["pu_year", "pu_month"] if by_year else ["pu_month"]


def _aggregate_panel(trips: DataFrame, keys: list[str], **metrics: str) -> DataFrame:
    """Aggregate ``metrics`` by ``keys``, excluding groups with a null key.

    These are dropped after aggregation because filtering first would evaluate the keys twice.
    """
    groups = trips.groupBy(*keys).agg(
        *aliased_columns(**metrics, placed=f"count({', '.join(keys)})")
    )
    return groups.filter("placed > 0").drop("placed")
